"""Feature extraction for the review text models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    min_by,
    regexp_replace,
    transform,
)

from starsift.functions.text import ANY_LETTER, to_bigrams, words


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``terms``: the comment's distinct syllable unigrams and bigrams.

    Unlike in text cleaning, punctuation is treated as a word separator, and stop words are kept
    because they carry negation.
    """
    text = regexp_replace("comment_text", r"\p{Punct}", " ")
    bigrams = transform(to_bigrams("terms"), _joined)
    tokenized = reviews.withColumn("terms", words(text, ANY_LETTER))
    return tokenized.withColumn("terms", array_distinct(concat("terms", bigrams)))


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``, keeping the first row's ``comment_text`` and ``posted_at``."""
    valid_reviews = reviews.filter(col("review_id").isNotNull())
    first_values = [
        min_by(name, "row_no").alias(name) for name in ("comment_text", "posted_at")
    ]
    return valid_reviews.groupBy("review_id").agg(*first_values)


def _joined(pair: Column) -> Column:
    return concat_ws(" ", pair["first_word"], pair["second_word"])
