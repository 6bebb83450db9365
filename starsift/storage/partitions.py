"""Partitioned Parquet tables that are too large to overwrite in full on every batch.

A batch rewrites each affected partition in full, to ``batch=N/<column>=<value>``. The current table
consists of the latest version of each partition: plain Parquet files that need no merge on read.
Batches are published as in ``storage.tables``.
"""

import re
from collections import deque
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starsift.operators.partitioning import get_shuffle_partitions
from starsift.storage.folders import Folder
from starsift.storage.scratch import checkpoint

N_BUCKETS = 16


class PartitionSpec(NamedTuple):
    """Partition rows by the ``value`` expression and sort each file by ``keys``.

    ``column`` is the partition column name used in directory names. It encodes the partitioning
    settings, which can't change once the table is created.
    """

    column: str
    value: Column
    keys: Sequence[str]


def hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """Return a bucket ID in ``[0, n_buckets)`` computed from a hash of ``keys``."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def partition_by_bucket(keys: Sequence[str], n_buckets: int) -> PartitionSpec:
    """Return a spec that hashes keys evenly into buckets. One bucket means a full overwrite."""
    return PartitionSpec(f"bucket_of_{n_buckets}", hash_bucket(keys, n_buckets), keys)


class PartitionedTableReader:
    """Read a partitioned table by resolving the latest version of each partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._newest: dict[str, int] = {}
        self._last_listed = -1

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._batches(), default=-1)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id <= self.last_batch()

    def current(self) -> dict[str, str]:
        """Map each partition value to the path of that partition's latest version."""
        return {
            _parse_partition_value(name): self._path(batch_id, name)
            for name, batch_id in self._newest_batches().items()
        }

    def written_by(self, batch_id: int) -> set[str]:
        """Return the values of the partitions overwritten by a recent batch."""
        return set(map(_parse_partition_value, self._names(batch_id)))

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, or the batch path if it is fully superseded."""
        latest_batches, paths = self._newest_batches(), []
        active_batch_ids = set(latest_batches.values())
        for batch_id in (n for n in self._batches() if n < self._last_listed):
            if batch_id in active_batch_ids:
                superseded_names = (
                    name
                    for name in self._names(batch_id)
                    if latest_batches[name] != batch_id
                )
                paths += (self._path(batch_id, name) for name in superseded_names)
            else:
                paths.append(f"{self.folder.path}/batch={batch_id}")
        return paths

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if not self.holds(0):
            raise FileNotFoundError(f"no batch has been stored at {self.folder.path}")
        return self.spark.read.parquet(*self.current().values())

    def read_partitions(
        self, partition_values: Collection[str], schema: StructType | str
    ) -> DataFrame:
        """Read the latest version of the given partitions, skipping any that don't exist yet."""
        paths = [
            path for value, path in self.current().items() if value in partition_values
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest_batches(self) -> dict[str, int]:
        for batch_id in self._batches():
            if batch_id > self._last_listed:
                self._newest |= dict.fromkeys(self._names(batch_id), batch_id)
                self._last_listed = batch_id
        return self._newest

    def _batches(self) -> list[int]:
        matches = (re.fullmatch("batch=([0-9]+)", name) for name in self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _names(self, batch_id: int) -> list[str]:
        return [
            name for name in (self.folder / f"batch={batch_id}").names() if "=" in name
        ]

    def _path(self, batch_id: int, name: str) -> str:
        return f"{self.folder.path}/batch={batch_id}/{name}"


class PartitionedTable(PartitionedTableReader):
    """The single writer of a partitioned table. Batch IDs are consecutive, starting at 0.

    A partition version that this instance wrote and later superseded is retained for ``keep`` more
    batches, so in-flight reads can finish. Directories from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: PartitionSpec,
        keep: int = 10,
    ):
        super().__init__(spark, path)
        self.partitioning = partitioning
        self.keep = max(keep, 1)
        self._published: dict[int, Folder] = {}
        self._replaced: deque[dict[str, int]] = deque()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values_df = df.select(self.partitioning.value.cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def update(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite affected partitions with ``merge_fn(existing_df, changes_df)``, idempotently."""
        if not self.holds(batch_id):
            changes_df = checkpoint(changes_df)
            affected_partitions = self.partitions_of(changes_df)
            merged_df = merge_fn(
                self.read_partitions(affected_partitions, changes_df.schema), changes_df
            )
            self.replace(affected_partitions, merged_df, batch_id)

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: int
    ) -> None:
        """Overwrite the given partitions with ``df``, unless the batch is already committed."""
        column, value, keys = self.partitioning
        next_batch_id = self.last_batch() + 1
        previous_batches = dict(self._newest_batches())
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(f"batch {batch_id} doesn't follow the last stored batch")
        if any(not name.startswith(f"{column}=") for name in previous_batches):
            raise ValueError(f"{self.folder.path} isn't partitioned by {column}")

        # Write a file even for an empty table so that readers can infer the schema.
        dir_names = {
            f"{column}={partition}"
            for partition in (partitions if partitions or previous_batches else ["0"])
        }
        n_files = max(
            get_shuffle_partitions(df.sparkSession) // max(len(partitions), 1), 1
        )
        file_index = pmod(F.hash(*keys), lit(n_files))
        repartitioned_df = df.withColumn(column, value).repartition(column, file_index)
        batch_dir = self.folder / f"batch={batch_id}"
        with batch_dir.publishing() as staging_path:
            repartitioned_df.sortWithinPartitions(column, *keys).write.parquet(
                staging_path, partitionBy=column
            )
            for empty_partition in dir_names.difference(
                Folder(self.spark, staging_path).names()
            ):
                df.limit(0).write.parquet(f"{staging_path}/{empty_partition}")
        self._published[batch_id] = batch_dir
        self._replaced.append(
            {
                name: previous_batches[name]
                for name in dir_names & previous_batches.keys()
            }
        )
        if len(self._replaced) > self.keep:
            self._expire(self._replaced.popleft(), batch_id - self.keep)

    def _expire(
        self, superseded_partitions: dict[str, int], superseding_batch_id: int
    ) -> None:
        for name, batch_id in superseded_partitions.items():
            if batch_id in self._published:
                self._published[batch_id].withdraw(name)
        for batch_id in self._published.keys() & {
            *superseded_partitions.values(),
            superseding_batch_id,
        }:
            if not self._names(batch_id):
                self._published.pop(batch_id).withdraw()


def _parse_partition_value(name: str) -> str:
    return name.partition("=")[2]
