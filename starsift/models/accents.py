"""Accent (diacritic) restoration for comments typed without accents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    unhex,
)

from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.text import without_accents, words
from starsift.operators.joins import skew_safe_join
from starsift.storage.folders import write_table


@dataclass(frozen=True)
class AccentModel:
    """Decision list (Yarowsky, 1994) that spells each syllable by its highest-confidence rule.

    ``rules`` has the columns ``context, spelling, confidence``. A context is an unaccented syllable
    between its unaccented neighbours, such as ``rat dep *``, where ``*`` matches any syllable.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, smoothing: float = 0.2) -> "AccentModel":
        """Learn the most frequent spelling per context from the comments that contain accents."""
        accented = with_unaccented_text(reviews).filter("has_accents")
        examples = _explode_syllables(accented).withColumn(
            "spelling", get("words", "place")
        )
        counts = (
            examples.select("spelling", _contexts())
            .groupBy("context", "spelling")
            .count()
        )
        return cls(
            counts.groupBy("context").agg(
                F.max(struct("count", "spelling"))["spelling"].alias("spelling"),
                (F.max("count") / (F.sum("count") + smoothing)).alias("confidence"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AccentModel":
        """Load a saved model."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        write_table(self.rules, path)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``restored_text`` based on ``plain_text``. Unknown syllables are left unaccented."""
        text_id = unhex(md5("plain_text")).alias("text_id")
        syllables = _explode_syllables(texts.select(text_id, "plain_text").distinct())
        contexts = syllables.select("text_id", "place", "syllable", _contexts())
        best_spelling = F.max(struct("confidence", "spelling"))["spelling"]
        ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
        restored = (
            skew_safe_join(contexts, self.rules, "context")
            .groupBy("text_id", "place", "syllable")
            .agg(coalesce(best_spelling, "syllable").alias("word"))
            .groupBy("text_id")
            .agg(array_join(ordered_words, " ").alias("restored_text"))
        )
        joined = skew_safe_join(texts.select("*", text_id), restored, "text_id").drop(
            "text_id"
        )
        return joined.fillna("", ["restored_text"])


def with_unaccented_text(reviews: DataFrame) -> DataFrame:
    """Add each comment's ``words``, their unaccented form ``plain_text``, and ``has_accents``."""
    text = array_join("words", " ")
    return (
        reviews.withColumn("words", with_pushdown_barrier(words("comment_text")))
        .withColumn("plain_text", without_accents(text))
        .withColumn("has_accents", length(text) < octet_length(text))
    )


def _explode_syllables(texts: DataFrame) -> DataFrame:
    """Explode ``plain_text`` into one row per ``syllable``, at index ``place`` in ``syllables``."""
    tokenized = texts.withColumn(
        "syllables", array_remove(split("plain_text", " "), "")
    )
    return tokenized.select("*", posexplode("syllables").alias("place", "syllable"))


def _contexts() -> Column:
    prev_syllable, next_syllable = (
        coalesce(get("syllables", col("place") + offset), lit("."))
        for offset in (-1, 1)
    )
    wildcard = lit("*")
    contexts = [
        concat_ws(" ", left, "syllable", right)
        for left in (prev_syllable, wildcard)
        for right in (next_syllable, wildcard)
    ]
    return explode(array(*contexts)).alias("context")
