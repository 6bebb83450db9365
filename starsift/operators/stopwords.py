"""Stop word and stop phrase removal.

A stop list is a DataFrame with one ``word`` column, as returned by ``normalize_stopwords``. Lists
of up to ``MAX_INLINE_ENTRIES`` entries are inlined in the query plan as a hash set, which avoids
shuffling the text. Longer lists are joined with the tokens instead.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    when,
)

from starsift.functions.strings import trim_and_lower
from starsift.functions.text import tokens
from starsift.operators.joins import skew_safe_join
from starsift.storage.scratch import materialize

MAX_INLINE_ENTRIES = 10_000


def normalize_stopwords(entries: DataFrame, col: str = "word") -> DataFrame:
    """Trim, lowercase and deduplicate the entries. No other characters are removed."""
    return entries.select(trim_and_lower(col).alias("word")).dropna().distinct()


def without_stopwords(df: DataFrame, stopwords: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of the single-word columns ``cols`` is a stop word."""
    for col in cols:
        df = skew_safe_join(
            df, stopwords.select(F.col("word").alias(col)), col, "left_anti"
        )
    return df


def remove_stopwords(
    df: DataFrame,
    tokens_col: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Remove tokens that are stop words, preserving the order and duplicates of the rest.

    Multi-syllable entries never match a single token; use ``remove_stop_phrases`` for those.
    """
    unigrams = stopwords.filter(F.col("word").rlike(r"\A\S+\z"))
    return _remove_phrases(
        df, tokens_col, unigrams.select(array("word").alias("phrase")), max_inline
    )


def candidate_stopwords(
    token_list: Column, stopwords: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> Column:
    """Return the tokens in the stop list, or all tokens if the list is too long to inline."""
    inline_words = [row.word for row in stopwords.take(max_inline + 1)]
    if len(inline_words) > max_inline:
        return token_list
    return F.filter(token_list, lambda token: token.isin(inline_words))


def remove_stop_phrases(
    df: DataFrame,
    tokens_col: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Remove every token that is part of an n-gram matching a stop list entry.

    Matches are found in the original tokens and may overlap, so entry order doesn't matter.
    """
    phrases = stopwords.select(tokens("word").alias("phrase")).filter(
        size("phrase") > 0
    )
    return _remove_phrases(df, tokens_col, phrases, max_inline)


def _remove_phrases(
    df: DataFrame, col: str, phrases: DataFrame, max_inline: int
) -> DataFrame:
    inline_phrases = [row.phrase for row in phrases.take(max_inline + 1)]
    if len(inline_phrases) > max_inline:
        return _remove_phrases_by_join(df, col, phrases)
    if not inline_phrases:
        return df
    if all(len(phrase) == 1 for phrase in inline_phrases):
        unigrams = [phrase[0] for phrase in inline_phrases]
        return df.withColumn(col, F.filter(col, lambda token: ~token.isin(unigrams)))
    return _remove_phrases_inline(df, col, inline_phrases)


def _remove_phrases_inline(
    df: DataFrame, col: str, phrases: list[list[str]]
) -> DataFrame:
    phrases_by_length = defaultdict(list)
    for phrase in phrases:
        phrases_by_length[len(phrase)].append(" ".join(phrase))
    first_tokens = sorted({phrase[0] for phrase in phrases})

    def find_longest_match(token: Column, start: Column) -> Column:
        match_lengths = [
            when(array_join(F.slice(col, start + 1, length), " ").isin(texts), length)
            for length, texts in sorted(phrases_by_length.items(), reverse=True)
        ]
        end = start + coalesce(*match_lengths) - 1
        return when(token.isin(first_tokens), sequence(start, end))

    matched_positions = flatten(array_compact(transform(col, find_longest_match)))
    return df.withColumn(col, _drop_positions(col, matched_positions))


def _remove_phrases_by_join(df: DataFrame, col: str, phrases: DataFrame) -> DataFrame:
    # Materialize first, since recomputing a lost partition could assign different row ids.
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    lengths = phrases.agg(collect_set(size("phrase"))).scalar()
    ngrams = (
        indexed.select("_row", F.col(col).alias("tokens"), lengths.alias("lengths"))
        .withColumn("length", explode("lengths"))
        .withColumn("start", explode(_array_positions("tokens")))
        .filter(F.col("start") + F.col("length") <= size("tokens"))
        .withColumn("phrase", F.slice("tokens", F.col("start") + 1, "length"))
    )
    span = sequence("start", F.col("start") + F.col("length") - 1)
    matches = (
        skew_safe_join(ngrams, phrases, "phrase", "left_semi")
        .groupBy("_row")
        .agg(flatten(collect_list(span)).alias("_covered"))
    )
    remaining = coalesce(_drop_positions(col, F.col("_covered")), col)
    return (
        indexed.join(matches, "_row", "left")
        .withColumn(col, remaining)
        .select(*df.columns)
    )


def _array_positions(col: str) -> Column:
    return transform(col, lambda _, position: position)


def _drop_positions(col: str, positions: Column) -> Column:
    remaining_positions = array_except(_array_positions(col), positions)
    return transform(remaining_positions, lambda position: get(col, position))
