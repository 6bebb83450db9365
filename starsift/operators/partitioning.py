"""Partitioning for compute-heavy stages, where Spark's size-based partitions leave cores idle."""

import math

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.columns import ColumnOrName

ROWS_PER_TASK = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the number of cores if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(
    spark: SparkSession, amount: int, per_task: int | None = None
) -> int:
    """Return the task count for ``amount`` units at ``per_task`` each, with at least one per core.

    The default suits tasks that explode each row several times over and then aggregate.
    """
    n_tasks = math.ceil(amount / (per_task or ROWS_PER_TASK))
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE won't coalesce small, costly partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized table across all cores if it has too few partitions.

    Text compresses so well that a modest corpus fits in one file split, leaving most cores idle.
    A table that already has enough splits is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
