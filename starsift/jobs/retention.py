"""Retention jobs that list a table's current and superseded directories."""

from pyspark.sql import SparkSession

from starsift.storage.folders import Paths, validate_paths, to_path_list
from starsift.storage.partitions import PartitionedTableReader
from starsift.storage.tables import SnapshotTable


def list_current(spark: SparkSession, table: str) -> None:
    """Print the current directories of a stream's partitioned table, for any Parquet reader."""
    validate_paths(spark, table)
    for path in sorted(PartitionedTableReader(spark, table).current().values()):
        print(path)


def list_superseded(spark: SparkSession, tables: Paths) -> None:
    """Print the superseded directories of the given tables, one per line.

    A job only expires data it wrote in the same run. Pass this list to your own retention tool to
    delete the rest, once no reader can still be using it.
    """
    validate_paths(spark, tables)
    for table in to_path_list(tables):
        for table_cls in (PartitionedTableReader, SnapshotTable):
            for path in table_cls(spark, table).superseded():
                print(path)
