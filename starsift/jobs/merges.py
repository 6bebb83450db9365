"""Upsert an incoming movie or user file into its target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from starsift.sources import files
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import validate_paths
from starsift.storage.scratch import materialize
from starsift.storage.tables import SnapshotTable


def merge_attributes(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning one row per key found on either side.

    Nulls in ``updates`` never overwrite existing values. ``outcome`` is ``inserted`` for a new key,
    ``kept`` for a key absent from ``updates``, and otherwise ``unchanged`` or ``updated``.
    """
    attributes = [name for name in existing.columns if name != key]
    joined = existing.select(key, struct(*attributes).alias("old")).join(
        updates.select(key, struct(*attributes).alias("new")), key, "full"
    )
    merged_cols = [
        coalesce(f"new.{name}", f"old.{name}").alias(name) for name in attributes
    ]
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(struct(*merged_cols) == col("old"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(key, *merged_cols, outcome.alias("outcome"))


def merge_into(
    path: str, history: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Upsert ``updates`` into the ``SnapshotTable`` at ``path``, and return rows with outcomes.

    ``history`` is read only to initialize a missing table. The merge is atomic and idempotent: an
    interrupted run leaves the old or the new snapshot, and reapplying a batch changes no values.
    """
    table = SnapshotTable(history.sparkSession, path)
    existing = table.read() if table.exists() else table.publish(history)
    merged = materialize(merge_attributes(existing, updates, key))
    table.publish(merged.drop("outcome"))
    return merged


def merge_movies(
    spark: SparkSession, warehouse: str, movies: str, table: str
) -> DataFrame:
    """Upsert a movie file into a table initialized from the warehouse's movies."""
    validate_paths(spark, warehouse, movies)
    history = Warehouse(spark, warehouse).movies
    return merge_into(table, history, files.read_movies(spark, movies), "movie_id")


def merge_users(
    spark: SparkSession, warehouse: str, users: str, table: str
) -> DataFrame:
    """Upsert a user file into a table initialized from the warehouse's users."""
    validate_paths(spark, warehouse, users)
    history = Warehouse(spark, warehouse).users
    return merge_into(table, history, files.read_users(spark, users), "user_id")
