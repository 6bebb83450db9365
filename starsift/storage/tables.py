"""Snapshot and append-only Parquet tables, stored as numbered directories.

Each write commits one new directory with an atomic rename, so readers and restarted jobs never see
a partial write. A table supports only one writer at a time.
Committed directories are immutable, and those from earlier runs are never deleted.
"""

import re
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.storage.folders import Folder


class SnapshotTable:
    """A table stored as full snapshots at ``<path>/version=N/rows``. The highest N is current.

    A version can include side tables, such as a ledger, that are committed atomically with it.
    Only the latest ``keep`` versions written by this instance are retained, which lets in-flight
    reads finish while bounding the disk usage of long-running streams.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 10):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keep = max(keep, 1)
        self._published: deque[Folder] = deque()

    def version(self) -> int:
        """Return the current version number, or -1 if there is none."""
        return max(self._versions(), default=-1)

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the current one."""
        return [
            f"{self.folder.path}/version={version}" for version in self._versions()[:-1]
        ]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def read(self, table_name: str = "rows") -> DataFrame:
        """Read the current version's main table, or one of its side tables."""
        version = self.version()
        if version < 0:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        return self.spark.read.parquet(
            f"{self.folder.path}/version={version}/{table_name}"
        )

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        **side_tables: DataFrame,
    ) -> DataFrame:
        """Commit ``df`` as ``version`` (by default the next version) and read it back."""
        version_dir = (
            self.folder
            / f"version={self.version() + 1 if version is None else version}"
        )
        with version_dir.publishing() as staging_path:
            df.write.parquet(
                f"{staging_path}/rows", partitionBy=list(partition_by) or None
            )
            for name, side_df in side_tables.items():
                side_df.write.parquet(f"{staging_path}/{name}")
        self._published.append(version_dir)
        if len(self._published) > self.keep:
            self._published.popleft().withdraw()
        snapshot_df = self.spark.read.schema(df.schema).parquet(
            f"{version_dir.path}/rows"
        )
        return snapshot_df.select(*df.columns)

    def _versions(self) -> list[int]:
        matches = (
            re.fullmatch("version=([0-9]+)", name) for name in self.folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)


class AppendTable:
    """An append-only table that writes each batch to ``<path>/batch=N`` at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return (self.folder / f"batch={batch_id}").exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as a batch, unless an earlier attempt already committed it."""
        if not self.holds(batch_id):
            with (self.folder / f"batch={batch_id}").publishing() as staging_path:
                df.write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all batches, with the batch ID in a ``batch`` column."""
        return self.spark.read.parquet(self.folder.path)
