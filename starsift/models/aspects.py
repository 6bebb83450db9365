"""Multi-label aspect classification for review comments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sort_array,
)

from starsift.functions.strings import empty_string_array
from starsift.models.features import with_terms
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import repartition_by_keys
from starsift.operators.rows import drop_blank, explode_words
from starsift.operators.text import word_counts
from starsift.storage.folders import write_table
from starsift.storage.scratch import materialize


@dataclass(frozen=True)
class AspectTagger:
    """Decision list (Yarowsky, 1994) that maps cue terms to aspects with a confidence score.

    ``cues`` has the columns ``term, aspect, confidence`` and can be reviewed and edited by hand.
    Training is count-based, so it takes a single pass regardless of the number of aspects.
    """

    cues: DataFrame

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        labels: DataFrame,
        smoothing: float = 2,
        min_confidence: float = 0.5,
    ) -> "AspectTagger":
        """Train on ``review_id, comment_text`` (one row per review) and ``review_id, aspect`` rows.

        A cue's confidence is the fraction of reviews containing its term that have its aspect, with
        ``smoothing`` added to the denominator. Cues below ``min_confidence`` are dropped as
        uninformative.
        """
        # Also count each labelled review under a null aspect to get the per-term totals.
        aspect = explode(array("aspect", lit(None))).alias("aspect")
        aspects = drop_blank(labels, ["aspect"]).select("review_id", aspect).distinct()
        examples = with_terms(repartition_by_keys(comments, "review_id")).join(
            aspects, "review_id"
        )
        counts = materialize(
            word_counts(examples, ["aspect"], "terms").toDF("aspect", "term", "n")
        )
        totals = counts.filter(col("aspect").isNull()).select(
            "term", col("n").alias("n_all")
        )
        confidence = (col("n") / (col("n_all") + smoothing)).alias("confidence")
        cues = skew_safe_join(counts.filter(col("aspect").isNotNull()), totals, "term")
        return cls(
            cues.select("term", "aspect", confidence).filter(
                col("confidence") >= min_confidence
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AspectTagger":
        """Load a saved model."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        write_table(self.cues, path)

    def predict(self, comments: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Return ``review_id`` and the sorted ``predicted_aspects`` for each review.

        An aspect is predicted if a matching cue has a confidence of at least ``threshold``. If none
        qualifies, the aspects with the highest confidence are used instead.
        """
        terms = explode_words(with_terms(comments), ["review_id"], "terms", "term")
        aspect_scores = (
            skew_safe_join(terms, self.cues, "term", "inner")
            .groupBy("review_id", "aspect")
            .agg(F.max("confidence").alias("confidence"))
            .withColumn(
                "strongest", F.max("confidence").over(Window.partitionBy("review_id"))
            )
        )
        selected = (
            aspect_scores.filter(
                col("confidence") >= least("strongest", lit(threshold))
            )
            .groupBy("review_id")
            .agg(sort_array(collect_list("aspect")).alias("aspects"))
        )
        predicted = coalesce("aspects", empty_string_array()).alias("predicted_aspects")
        return comments.join(selected, "review_id", "left").select(
            "review_id", predicted
        )
