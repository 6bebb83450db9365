"""Streaming sessionization of each user's ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from starsift.functions.dates import time_bucket
from starsift.operators.aggregates import with_avg_rating
from starsift.operators.rows import filter_ratings_with_user, union_inputs
from starsift.storage.partitions import PartitionedTable, PartitionSpec, hash_bucket
from starsift.storage.scratch import checkpoint
from starsift.streaming.base import StreamJob

_SECONDS_PER_DAY = 86_400
_SESSION_KEYS = ["user_id", "started_at"]


class SessionizationStream(StreamJob):
    """Groups each user's ratings into sessions, split by inactivity longer than ``gap_minutes``.

    Late data is never dropped, and can extend a stored session or merge two. Spark's session
    windows only support that in complete output mode, so the output table serves as the state.

    Ratings are pre-aggregated per user into time buckets as wide as the gap, since ratings in one
    bucket always share a session. This bounds a user's rows by time range, not by rating volume.

    The table is partitioned by session start, in periods of ``period_days``, and into ``n_buckets``
    by user. The rare sessions longer than a day go to separate partitions. Each batch reads those
    and the periods around its ratings, and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_minutes: int = 30,
        period_days: int = 7,
        n_buckets: int = 1,
    ):
        super().__init__(spark, root)
        self.gap_seconds = 60 * gap_minutes
        self.period_days = period_days
        self.n_buckets = n_buckets
        start = unix_seconds("started_at")
        end = unix_seconds("ended_at")
        partition_expr = self._partition(
            when(end - start <= _SECONDS_PER_DAY, self._period(start))
        )
        partition_col = f"days_{period_days}_bucket_of_{n_buckets}"
        partition_spec = PartitionSpec(partition_col, partition_expr, _SESSION_KEYS)
        self.table = PartitionedTable(spark, f"{root}/table", partition_spec)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_ratings_with_user(stream_df).filter(
            col("rated_at").isNotNull()
        )
        return valid_df.select("user_id", "rated_at", "rating")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            return
        spans_df = checkpoint(self._spans(batch_df))
        session_parts_df = checkpoint(
            self._parts_of_new_sittings(spans_df, self._within_reach(spans_df))
        )
        superseded_df = session_parts_df.filter(~col("is_new")).select(
            *spans_df.columns
        )
        sessions_df = session_parts_df.groupBy("user_id", "sitting").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")],
        )
        new_sessions_df = sessions_df.drop("sitting")
        affected_partitions = self.table.partitions_of(
            union_inputs(superseded_df, new_sessions_df)
        )
        unchanged_df = self.table.read_partitions(
            affected_partitions, spans_df.schema
        ).join(superseded_df, _SESSION_KEYS, "left_anti")
        self.table.replace(
            affected_partitions,
            with_avg_rating(union_inputs(unchanged_df, new_sessions_df)),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self.table.read().drop("rating_sum")

    def _period(self, epoch_seconds: Column) -> Column:
        return floor(epoch_seconds / (self.period_days * _SECONDS_PER_DAY))

    def _partition(self, period: Column) -> Column:
        """Return a partition value such as ``2024-01-04_0``, or ``long_0`` for a null period."""
        period_start = date_from_unix_date(
            (period * self.period_days).cast("int")
        ).cast("string")
        bucket = hash_bucket(["user_id"], self.n_buckets)
        return concat_ws("_", coalesce(period_start, lit("long")), bucket)

    def _spans(self, batch_df: DataFrame) -> DataFrame:
        time_slot = time_bucket("rated_at", self.gap_seconds).alias("slot")
        spans_df = batch_df.groupBy("user_id", time_slot).agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        return spans_df.drop("slot")

    def _within_reach(self, spans_df: DataFrame) -> DataFrame:
        """Read these users' stored sessions, pruned to partitions that could merge with a span."""
        first_period = self._period(
            unix_seconds("started_at") - self.gap_seconds - _SECONDS_PER_DAY
        )
        last_period = self._period(unix_seconds("ended_at") + self.gap_seconds)
        periods = explode(
            array_append(sequence(first_period, last_period), lit(None).cast("long"))
        )
        partitions_df = spans_df.withColumn("period", periods).select(
            self._partition(col("period"))
        )
        partitions = {value for (value,) in partitions_df.distinct().collect()}
        existing_df = self.table.read_partitions(partitions, spans_df.schema)
        return existing_df.join(
            spans_df.select("user_id").distinct(), "user_id", "left_semi"
        )

    def _parts_of_new_sittings(
        self, spans_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Return new spans and the sessions they merge with, with a session ID in ``sitting``."""
        session_window = Window.partitionBy("user_id", "sitting")
        user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
        max_previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("started_at") - unix_micros(max_previous_end)
        is_session_start = coalesce(
            gap_micros > self.gap_seconds * 1_000_000, lit(True)
        )
        return (
            existing_df.withColumn("is_new", lit(False))
            .unionByName(spans_df.withColumn("is_new", lit(True)))
            .withColumn("opens", is_session_start)
            .withColumn("sitting", count_if("opens").over(user_window))
            .withColumn("touched", bool_or("is_new").over(session_window))
            .filter("touched")
        )
