"""Grouped aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from starsift.operators.rows import drop_blank


def mean_and_count(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "rating",
    mean_col: str = "avg_rating",
    count_col: str = "n_ratings",
) -> DataFrame:
    """Compute the unrounded mean and the count of ``value_col`` per group."""
    return df.groupBy(*keys).agg(
        avg(value_col).alias(mean_col), count(value_col).alias(count_col)
    )


def rating_totals(ratings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per group. Unlike means, these are additive."""
    return ratings.groupBy(*keys).agg(
        count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def pooled_rating_columns() -> list[Column]:
    """Return aggregate expressions that roll up ``rating_totals`` rows into a count and a mean."""
    return [
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
    ]


def with_avg_rating(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` to the output of ``rating_totals``."""
    return totals.withColumn("avg_rating", try_divide("rating_sum", "n_ratings"))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every non-key column."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def replace_rows(
    stored: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changed`` into ``stored`` on ``keys``, scanning each input once."""
    values = struct(*changed.drop(*keys).columns)
    combined = changed.select(*keys, values.alias("values"), lit(1).alias("age")).union(
        stored.select(*keys, values, lit(2))
    )
    latest = combined.groupBy(*keys).agg(min_by("values", "age").alias("values"))
    return latest.select(*keys, "values.*")


def segment_mean_columns(
    segment_col: str,
    labels: Mapping[str, str],
    value_col: str = "rating",
    fill: float | None = 0.0,
) -> list[Column]:
    """Return the ``segment_means`` expressions, to combine with other aggregates in one pass."""
    return [
        coalesce(
            avg(when(F.col(segment_col) == label, F.col(value_col))), lit(fill)
        ).alias(name)
        for label, name in labels.items()
    ]


def segment_means(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    labels: Mapping[str, str],
    value_col: str = "rating",
    fill: float | None = 0.0,
) -> DataFrame:
    """Compute the mean of ``value_col`` per group, pivoted on ``segment_col``.

    ``labels`` maps each label to its output column, which is ``fill`` if there are no values. Rows
    with other labels are excluded from the means, but their group still appears in the output.
    """
    return df.groupBy(*keys).agg(
        *segment_mean_columns(segment_col, labels, value_col, fill)
    )


def segment_counts(
    df: DataFrame, keys: Sequence[str], segment_col: str, labels: Sequence[str]
) -> DataFrame:
    """Count the rows per group for each label of ``segment_col``, as ``n_<label>`` columns."""
    return df.groupBy(*keys).agg(
        *[count_if(F.col(segment_col) == label).alias(f"n_{label}") for label in labels]
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count each column's trimmed, non-blank values in one pass, returning ``kind, value, n``."""
    unpivoted = df.unpivot([], list(cols), "kind", "value")
    return (
        drop_blank(unpivoted, ["value"])
        .groupBy("kind", "value")
        .agg(count("*").alias("n"))
    )


def last_per_key(
    df: DataFrame, key: str, order_col: str, cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null ``key``, with each column's last non-null value by ``order_col``.

    Columns are resolved independently, so a null in a later row doesn't overwrite an earlier value.
    """
    latest_values = [
        max_by(col, when(F.col(col).isNotNull(), F.col(order_col))).alias(col)
        for col in cols
    ]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*latest_values)
