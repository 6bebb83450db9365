"""Sorting, row numbering and running totals that avoid moving a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starsift.functions.columns import ColumnOrName
from starsift.operators.joins import skew_safe_join
from starsift.storage.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_IDS_PER_PARTITION = 1 << 33


def order_by_key(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort by ``keys``. Strings sort by UTF-8 bytes: ``10`` precedes ``2``."""
    return df.orderBy(*keys)


def number_rows(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, ordered by ``keys``.

    Each range partition numbers its rows locally and adds the row count of the preceding
    partitions as an offset. Only the per-partition counts are collected to the driver.
    """
    partitioned = _sort_into_range_partitions(df, keys)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = lit(list(accumulate(ordered_sizes, initial=0)))
    row_number = get(offsets, "_range") + col("_position") + 1
    return partitioned.withColumn(output_col, row_number).drop("_range", "_position")


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, ordered by ``order_col``.

    A large group spans several range partitions. Each is summed separately and then offset by
    the group's total in the preceding partitions. ``keys`` must not be null.
    """
    partitioned = _sort_into_range_partitions(df, [*keys, order_col])
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *range_keys, F.sum("_subtotal").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*range_keys).orderBy("_position")
    )
    return (
        skew_safe_join(
            partitioned.withColumn(output_col, local_sum), offsets, range_keys
        )
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_range", "_position", "_carried")
    )


def _sort_into_range_partitions(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
    position = monotonically_increasing_id().bitwiseAND(_IDS_PER_PARTITION - 1)
    index_cols = {"_range": spark_partition_id(), "_position": position}
    return checkpoint(order_by_key(df, keys).withColumns(index_cols))
