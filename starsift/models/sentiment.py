"""Binary sentiment classification for unlabelled review rows."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from starsift.functions.strings import or_empty, trimmed
from starsift.models.features import with_terms
from starsift.operators.partitioning import estimate_num_tasks
from starsift.operators.rows import filter_polar_reviews
from starsift.storage.folders import Folder
from starsift.storage.scratch import materialize

# Each character yields about one term, which takes 12 bytes in the cache read on every iteration.
CHARS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on a row's comment, aspect and category.

    Uses feature hashing, so the model size is independent of the vocabulary.
    """

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        n_features: int = 1 << 17,
        reg_param: float = 0.008,
        passes: int = 25,
    ) -> "SentimentModel":
        """Train on the positive and negative rows with balanced class weights."""
        label = (col("sentiment") == "positive").cast("double").alias("label")
        input_cols = ["comment_text", "category", "aspect"]
        row_id = monotonically_increasing_id()
        texts = materialize(
            filter_polar_reviews(reviews).select(
                label, *input_cols, row_id.alias("number")
            )
        )
        agg_exprs = (
            count("*"),
            F.sum("label"),
            F.sum(length(concat_ws("", *input_cols))),
        )
        n_rows, n_positive, n_chars = (
            value or 0 for value in texts.agg(*agg_exprs).first()
        )
        # Repartition before feature extraction, since the text is much smaller than its features.
        repartitioned = texts.repartition(
            estimate_num_tasks(texts.sparkSession, n_chars, CHARS_PER_TASK), "number"
        )
        labelled = _with_features(repartitioned).select("label", "terms")
        # Add one empty example per class as a prior, so training succeeds if a class has no rows.
        prior = reviews.sparkSession.range(0, 2, 1, 1).select(
            col("id").cast("double"), array()
        )
        examples = _hash_features(labelled.union(prior), n_features)
        positive_rate = (n_positive + 1) / (n_rows + 2)
        class_weight = when(col("label") == 1, 1 - positive_rate).otherwise(
            positive_rate
        )
        estimator = LogisticRegression(
            regParam=reg_param,
            maxIter=passes,
            standardization=False,
            weightCol="weight",
        )
        # Each task produces a full gradient, so use a deeper tree to sum most of them on executors.
        estimator.setAggregationDepth(3)
        return cls(estimator.fit(examples.withColumn("weight", class_weight)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        with Folder(SparkSession.active(), path).publishing() as staging_path:
            self.regression.save(staging_path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_sentiment`` and the probability ``p_positive`` to every row."""
        featurized = _hash_features(
            _with_features(reviews), self.regression.numFeatures
        )
        p_positive = vector_to_array("probability")[1]
        sentiment = when(p_positive >= 0.5, "positive").otherwise("negative")
        return self.regression.transform(featurized).select(
            *reviews.columns,
            sentiment.alias("predicted_sentiment"),
            p_positive.alias("p_positive"),
        )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add ``terms`` with the comment's terms, term-category crosses, the category and the aspect.

    The crosses are needed because one comment can be positive on price but negative on hygiene.
    """
    category = concat(lit("category:"), trimmed(or_empty("category")), lit(":"))
    aspect = concat(lit("aspect:"), trimmed(or_empty("aspect")))
    tokenized = with_terms(reviews).withColumn("_category", category)
    crossed_terms = transform("terms", lambda term: concat("_category", term))
    categorical_terms = array("_category", aspect)
    return tokenized.withColumn(
        "terms", concat("terms", crossed_terms, categorical_terms)
    )


def _hash_features(df: DataFrame, n_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hasher.transform(df)
