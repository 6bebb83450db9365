"""Data quality checks on incoming batches, to surface records that reports would silently skip."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.analyses.drift import drift, field_counts
from starsift.analyses.quality import (
    INPUT_NAMES,
    get_malformed_lines,
    profile_lines,
    count_lines_by_status,
)
from starsift.operators.joins import skew_safe_join
from starsift.sources.files import read_lines, read_ratings, read_reviews
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import Folder, Paths, validate_paths, write_table
from starsift.storage.scratch import materialize

_BLOCK_KEYS = ("file", "copy", "block")


def audit_lines(inputs: Mapping[str, DataFrame], quarantine_path: str) -> DataFrame:
    """Write malformed ``line_no, line`` rows to a new table, and return line counts by status."""
    line_profile = materialize(profile_lines(inputs))
    write_table(get_malformed_lines(line_profile), quarantine_path)
    return count_lines_by_status(line_profile)


def audit_delivery(
    spark: SparkSession,
    output: str,
    ratings: Paths = (),
    movies: Paths = (),
    users: Paths = (),
    reviews: Paths = (),
) -> None:
    """Count input lines by validation status and quarantine the malformed ones.

    Writes the tables ``verdicts`` and ``quarantine``; the latter includes file and line number.
    """
    validate_paths(spark, ratings, movies, users, reviews, output=output)
    inputs = {
        name: read_lines(spark, paths)
        .select("position.*", "line")
        .toDF(*_BLOCK_KEYS, "line_no", "line")
        for name, paths in zip(INPUT_NAMES, (ratings, movies, users, reviews))
        if paths
    }
    line_profile = materialize(profile_lines(inputs, by=_BLOCK_KEYS))
    with Folder(spark, output).publishing() as staging_dir:
        count_lines_by_status(line_profile).write.parquet(f"{staging_dir}/verdicts")
        _assign_file_line_numbers(
            get_malformed_lines(line_profile), line_profile
        ).write.parquet(f"{staging_dir}/quarantine")


def measure_drift(
    spark: SparkSession, warehouse: str, ratings: str, reviews: str, output: str
) -> DataFrame:
    """Compare a new batch's rating and review label distributions with the historical data.

    ``ratings`` and ``reviews`` are each a file, directory or glob. Returns the output table.
    """
    validate_paths(spark, warehouse, ratings, reviews, output=output)
    history = Warehouse(spark, warehouse)
    batch_counts = field_counts(
        read_ratings(spark, ratings), read_reviews(spark, reviews)
    )
    return write_table(
        drift(field_counts(history.ratings, history.reviews), batch_counts), output
    )


def _assign_file_line_numbers(lines: DataFrame, line_profile: DataFrame) -> DataFrame:
    """Convert task-local line numbers to file line numbers by adding a per-block offset."""
    block_keys = ["input_name", *_BLOCK_KEYS]
    cumulative_lines = F.sum("n").over(
        Window.partitionBy(*block_keys[:-1]).orderBy("block")
    )
    offsets = (
        line_profile.groupBy(*block_keys)
        .agg(F.sum("n").alias("n"), F.max("line_no").alias("last"))
        .select(*block_keys, (cumulative_lines - col("last")).alias("shift"))
    )
    renumbered = skew_safe_join(lines, offsets, block_keys).withColumn(
        "line_no", col("line_no") + col("shift")
    )
    return renumbered.drop("copy", "block", "shift")
