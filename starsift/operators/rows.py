"""Operators that filter, reshape or combine rows without a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, explode_outer

from starsift.functions.numbers import is_finite, to_number
from starsift.functions.segments import band
from starsift.functions.strings import trim_and_lower, or_empty, trimmed

POLARITIES = ("positive", "negative")
LIKE_THRESHOLD = 4.0


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicate rows."""
    if not dfs:
        raise ValueError("at least one input is needed")
    return reduce(lambda left, right: left.unionByName(right), dfs)


def drop_unparsable(df: DataFrame, col: str, dtype: str = "double") -> DataFrame:
    """Cast ``col`` to ``dtype``, dropping rows where it doesn't parse as a finite number."""
    return df.withColumn(col, to_number(col, dtype)).filter(F.col(col).isNotNull())


def drop_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim ``cols`` and drop rows where any of them is empty or null."""
    for col in cols:
        df = df.withColumn(col, trimmed(col)).filter(F.col(col) != "")
    return df


def keep_labels(
    df: DataFrame, col: str, labels: Sequence[str] = POLARITIES
) -> DataFrame:
    """Trim and lowercase ``col``, and keep rows where it is one of ``labels``."""
    return df.withColumn(col, trim_and_lower(col)).filter(F.col(col).isin(*labels))


def bucketize(
    df: DataFrame,
    col: str,
    bounds: Sequence[float],
    labels: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Bin ``col`` into labeled buckets. Upper bounds are inclusive and nulls get no bucket."""
    return df.withColumn(output_col, band(col, bounds, labels))


def explode_words(
    df: DataFrame, keys: Sequence[str], col: str, output_col: str = "word"
) -> DataFrame:
    """Explode an expensive array column into one row per non-null element, keeping ``keys``.

    A plain ``explode`` makes Spark filter out empty arrays first, evaluating each one three times.
    """
    return df.select(*keys, explode_outer(col).alias(output_col)).filter(
        F.col(output_col).isNotNull()
    )


def explode_tags(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Explode ``col`` into one row per trimmed element, keeping duplicate and empty elements."""
    exploded = df.withColumn(output_col, explode(col))
    return exploded.withColumn(output_col, trimmed(or_empty(output_col))).drop(
        *{col} - {output_col}
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a non-null ``movie_id`` and a finite value. The range is not checked."""
    return ratings.filter(F.col("movie_id").isNotNull() & is_finite("rating"))


def filter_ratings_with_user(ratings: DataFrame) -> DataFrame:
    """Keep valid ratings with a non-null ``user_id``."""
    return filter_valid_ratings(ratings).filter(F.col("user_id").isNotNull())


def filter_liked_ratings(
    ratings: DataFrame, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Keep valid ratings that have a ``user_id`` and are at least ``threshold``."""
    return filter_ratings_with_user(ratings).filter(F.col("rating") >= threshold)


def filter_polar_reviews(reviews: DataFrame, *required_cols: str) -> DataFrame:
    """Normalize labels and keep positive and negative reviews with non-blank ``required_cols``."""
    return drop_blank(keep_labels(reviews, "sentiment"), required_cols)
