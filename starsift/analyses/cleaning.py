"""Review text cleaning and stopword removal statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    posexplode,
    size,
)

from starsift.functions.text import ANY_LETTER, VIETNAMESE_ALPHABET, words
from starsift.operators.stopwords import candidate_stopwords, remove_stop_phrases
from starsift.operators.text import with_clean_words


def clean_reviews(
    reviews: DataFrame, stopwords: DataFrame, alphabet: str = VIETNAMESE_ALPHABET
) -> DataFrame:
    """Lowercase and tokenize each comment, remove stopwords, and rejoin with single spaces.

    Other columns are unchanged, and rows whose comment becomes empty are kept. The operation is
    idempotent.
    """
    return _join_words_into_comment(with_clean_words(reviews, stopwords, alphabet))


def clean_multilingual_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Like ``clean_reviews``, but keep letters from any script and add an ``n_words`` column."""
    cleaned = with_clean_words(reviews, stopwords, ANY_LETTER)
    return _join_words_into_comment(cleaned.withColumn("n_words", size("words")))


def clean_stop_phrases(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Like ``clean_reviews``, but also remove multi-token stop phrases and add ``n_removed``."""
    tokenized = reviews.withColumn("words", words("comment_text"))
    with_token_count = tokenized.withColumn("n_tokens", size("words"))
    cleaned = remove_stop_phrases(with_token_count, "words", stopwords)
    with_removed_count = cleaned.withColumn(
        "n_removed", col("n_tokens") - size("words")
    )
    return _join_words_into_comment(with_removed_count).drop("n_tokens")


def stopword_impact(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the tokens removed and rows affected per stopword; both are 0 if it never matches."""
    tokenized = reviews.select(
        candidate_stopwords(words("comment_text"), stopwords).alias("words")
    )
    # Append each row's distinct tokens to its full token list to get both counts in one pass.
    exploded_tokens = posexplode(concat("words", array_distinct("words")))
    occurrences = tokenized.select(size("words").alias("n_tokens"), exploded_tokens)
    is_original_token = col("pos") < col("n_tokens")
    counts = occurrences.groupBy(col("col").alias("word")).agg(
        count_if(is_original_token).alias("n_removed"),
        count_if(~is_original_token).alias("n_rows"),
    )
    return stopwords.join(counts, "word", "left").fillna(0)


def _join_words_into_comment(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("comment_text", array_join("words", " ")).drop("words")
