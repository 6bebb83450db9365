"""Shared support for streaming jobs: file sources, directory layout and exactly-once writes.

After a restart, Spark may replay a micro-batch with the same ID and rows. Every job commits its
output atomically under the batch ID and skips IDs that are already committed, so no row is lost or
double-counted.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starsift.operators.aggregates import replace_rows, sum_by, with_avg_rating
from starsift.storage.folders import Folder
from starsift.storage.partitions import N_BUCKETS, PartitionedTable, partition_by_bucket

UNLIMITED_FILE_AGE_DAYS = 36_500

# Spark's default state store keeps every key on the heap. RocksDB uses local disk, with one bounded
# cache per executor. Disabling row tracking avoids the lookup that checks whether a key is new.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_text_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = UNLIMITED_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream text files moved into ``input_dir`` as a single ``line`` column.

    Spark tracks seen file names in memory for ``max_file_age_days`` and ignores files with an older
    modification time. Lower it if files arrive soon after they are written.
    """
    return (
        _build_stream_reader(spark, files_per_batch, max_file_age_days)
        .text(str(input_dir))
        .toDF("line")
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = UNLIMITED_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream Parquet files moved into ``input_dir``. See ``read_text_stream`` for the options."""
    return (
        _build_stream_reader(spark, files_per_batch, max_file_age_days)
        .schema(schema)
        .parquet(str(input_dir))
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under ``root``.

    To resume from the checkpoint, create the job with the same ``root`` and start it again.
    The job's ``settings`` are defaults for any config keys that the session has not set.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformations whose output is passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval such as ``"1 minute"``."""
        checkpoint_dir, table_dir = (
            Folder(self.spark, self.root) / name for name in ("checkpoint", "table")
        )
        if table_dir.exists() and not checkpoint_dir.exists():
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{table_dir.path} can't be continued without {checkpoint_dir.path}"
            )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        with _with_default_conf(stream_df.sparkSession, self.settings):
            return writer.start()


class KeyedStreamJob(StreamJob):
    """A job whose output table has one row per key and is hash-bucketed by ``keys``.

    Each batch rewrites only the affected buckets. The bucket count is fixed by the first batch.
    """

    keys: list[str]

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = N_BUCKETS):
        super().__init__(spark, root)
        self.table = PartitionedTable(
            spark, f"{root}/table", partition_by_bucket(self.keys, n_buckets)
        )


class RunningAggregateJob(KeyedStreamJob):
    """A job that aggregates in Spark's state store and upserts changed rows into its table."""

    output_mode = "update"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            consume_batch(batch_df)
        self.table.update(
            batch_df,
            batch_id,
            lambda existing_df, updates_df: replace_rows(
                existing_df, updates_df, self.keys
            ),
        )

    def current(self) -> DataFrame:
        return self.table.read()


class RatingTotalsJob(KeyedStreamJob):
    """A job that aggregates each batch separately and adds it to the totals stored with each mean.

    Lookups then run as ordinary batch joins, where Spark can split skewed keys. That optimization
    is unavailable in stateful streaming queries.
    """

    @abstractmethod
    def totals(self, batch_df: DataFrame) -> DataFrame:
        """Return ``n_ratings`` and ``rating_sum`` per key for one batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return with_avg_rating(
                sum_by(existing_df.unionByName(updates_df), self.keys)
            )

        self.table.update(self.totals(batch_df), batch_id, merge_totals)

    def current(self) -> DataFrame:
        return self.table.read().drop("rating_sum")


def consume_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark saves state only as rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys. A streaming query copies the config when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None, max_file_age_days: int
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{max_file_age_days}d"
    )
    return (
        reader
        if files_per_batch is None
        else reader.options(maxFilesPerTrigger=files_per_batch)
    )
