"""Text normalization, tokenization and word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, inline, split

from starsift.functions.text import (
    VIETNAMESE_ALPHABET,
    to_bigrams,
    normalized,
    tokens,
    words,
)
from starsift.operators.rows import explode_words
from starsift.operators.stopwords import remove_stopwords, without_stopwords

# A word is frequent when its count exceeds this threshold.
FREQUENT_WORD_THRESHOLD = 500


def normalize_text(
    df: DataFrame, col: str, alphabet: str = VIETNAMESE_ALPHABET
) -> DataFrame:
    """Lowercase ``col`` and remove all characters except ``alphabet`` and whitespace."""
    return df.withColumn(col, normalized(col, alphabet))


def tokenize(df: DataFrame, col: str, output_col: str = "words") -> DataFrame:
    """Tokenize ``col`` into ``output_col``. Vietnamese tokens are syllables, not whole words."""
    return df.withColumn(output_col, tokens(col))


def with_clean_words(
    reviews: DataFrame, stopwords: DataFrame, alphabet: str = VIETNAMESE_ALPHABET
) -> DataFrame:
    """Add ``words``: the normalized tokens of ``comment_text`` in order, without stop words."""
    tokenized = reviews.withColumn("words", words("comment_text", alphabet))
    return remove_stopwords(tokenized, "words", stopwords)


def explode_clean_words(
    reviews: DataFrame, keys: Sequence[str], stopwords: DataFrame
) -> DataFrame:
    """Clean the raw comments and explode them into one row per ``word``, keeping ``keys``."""
    return explode_words(with_clean_words(reviews, stopwords), keys, "words")


def word_counts(
    df: DataFrame, keys: Sequence[str], tokens_col: str = "words"
) -> DataFrame:
    """Count each ``word`` per group as ``n``, including repeats within a comment."""
    return (
        explode_words(df, keys, tokens_col)
        .groupBy(*keys, "word")
        .agg(count("*").alias("n"))
    )


def frequent_words(
    df: DataFrame, tokens_col: str = "words", threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    """Return the words that occur strictly more than ``threshold`` times in the whole corpus."""
    return word_counts(df, [], tokens_col).filter(F.col("n") > threshold)


def clean_word_counts(
    reviews: DataFrame, keys: Sequence[str], stopwords: DataFrame
) -> DataFrame:
    """Compute ``word_counts`` of ``with_clean_words`` directly from the raw comments.

    Cleaning never crosses a space, so the raw space-delimited tokens are counted first and each
    distinct token is cleaned once rather than at every occurrence.
    """
    raw_counts = word_counts(
        reviews.withColumn("words", split("comment_text", " ")), keys
    )
    cleaned = raw_counts.withColumn("word", explode(words("word")))
    counts = cleaned.groupBy(*keys, "word").agg(F.sum("n").alias("n"))
    return without_stopwords(counts, stopwords, "word")


def word_pair_counts(
    df: DataFrame, keys: Sequence[str], tokens_col: str = "words"
) -> DataFrame:
    """Count each ``first_word, second_word`` bigram per group as ``n``."""
    bigrams = df.select(*keys, inline(to_bigrams(tokens_col)))
    return bigrams.groupBy(*keys, "first_word", "second_word").agg(
        count("*").alias("n")
    )


def phrase_counts(
    reviews: DataFrame, keys: Sequence[str], stopwords: DataFrame
) -> DataFrame:
    """Count bigrams in the raw comments, excluding any that contain or would span a stop word."""
    bigram_counts = word_pair_counts(
        reviews.withColumn("words", words("comment_text")), keys
    )
    return without_stopwords(bigram_counts, stopwords, "first_word", "second_word")
