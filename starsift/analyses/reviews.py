"""Label and word counts for reviews. ``cleaned`` is the output of ``clean_reviews``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count, posexplode, when

from starsift.functions.strings import trimmed
from starsift.functions.text import tokens
from starsift.operators.aggregates import segment_counts
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.rows import POLARITIES, drop_blank, filter_polar_reviews
from starsift.operators.text import (
    FREQUENT_WORD_THRESHOLD,
    clean_word_counts,
    tokenize,
    word_counts,
)


def review_stats(
    cleaned: DataFrame, threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    """Count rows per aspect, rows per category and word occurrences in a single pass.

    Only words that occur more than ``threshold`` times are returned.
    """
    values = concat(
        array(trimmed("aspect"), trimmed("category")), tokens("comment_text")
    )
    kind = (
        when(col("pos") == 0, "aspect")
        .when(col("pos") == 1, "category")
        .otherwise("word")
    )
    counts = (
        cleaned.select(posexplode(values).alias("pos", "value"))
        .filter(col("value") != "")
        .groupBy(kind.alias("kind"), "value")
        .agg(count("*").alias("n"))
    )
    return counts.filter((col("kind") != "word") | (col("n") > threshold))


def aspect_sentiment(reviews: DataFrame) -> DataFrame:
    """Count positive and negative rows per aspect. Accepts raw or cleaned reviews."""
    return segment_counts(
        filter_polar_reviews(reviews, "aspect"), ["aspect"], "sentiment", POLARITIES
    )


def top_words_by_sentiment(
    reviews: DataFrame, k: int = TOP_K, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most frequent words per category and sentiment (positive or negative).

    Pass cleaned reviews, or raw reviews with ``stopwords``, which is faster than cleaning first.
    """
    return _top_words(
        filter_polar_reviews(reviews, "category"),
        ["category", "sentiment"],
        k,
        stopwords,
    )


def top_words_by_category(
    reviews: DataFrame, k: int = TOP_K, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most frequent words per category, regardless of sentiment.

    Accepts the same inputs as ``top_words_by_sentiment``.
    """
    return _top_words(drop_blank(reviews, ["category"]), ["category"], k, stopwords)


def _top_words(
    reviews: DataFrame, keys: list[str], k: int, stopwords: DataFrame | None
) -> DataFrame:
    if stopwords is None:
        counts = word_counts(tokenize(reviews, "comment_text"), keys)
    else:
        counts = clean_word_counts(reviews, keys, stopwords)
    return top_k_per_group(counts, keys, "n", "word", k).select(
        *keys, "place", "word", "n"
    )
