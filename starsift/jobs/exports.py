"""Export stored reviews to the text format that the review jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.analyses.quality import export_lines
from starsift.storage.folders import Folder, validate_paths


def write_review_export(reviews: DataFrame, output: str) -> DataFrame:
    """Write rows that round-trip losslessly as text, and quarantine the rest in a table.

    ``<output>/reviews`` and ``<output>/quarantine`` are published atomically, so an interrupted
    export leaves neither and can be retried. Returns every row with its ``line`` or
    ``reject_reason``.
    """
    validated = export_lines(reviews)
    is_valid = col("reject_reason").isNull()
    with Folder(reviews.sparkSession, output).publishing() as staging_dir:
        validated.filter(is_valid).select("line").write.text(f"{staging_dir}/reviews")
        validated.filter(~is_valid).drop("line").write.parquet(
            f"{staging_dir}/quarantine"
        )
    return validated


def export_reviews(spark: SparkSession, table: str, output: str) -> None:
    """Export a Parquet table of reviews as text files, quarantining rows that don't round-trip.

    Writes the text directory ``reviews`` and the table ``quarantine``.
    """
    validate_paths(spark, table, output=output)
    write_review_export(spark.read.parquet(table), output)
