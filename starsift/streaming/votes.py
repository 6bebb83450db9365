"""Streaming average ratings, deduplicated to the latest rating per user and movie."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from starsift.operators.aggregates import replace_rows, sum_by
from starsift.operators.rows import filter_ratings_with_user, union_inputs
from starsift.storage.partitions import N_BUCKETS, PartitionedTable, partition_by_bucket
from starsift.storage.scratch import checkpoint
from starsift.streaming.base import ROCKSDB_STATE_STORE_CONF, StreamJob

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


class LatestRatingStream(StreamJob):
    """Maintains each movie's distinct rater count and the mean of those users' latest ratings.

    The latest rating is chosen by event time. Null timestamps sort first and ties go to the higher
    rating, so duplicates and out-of-order arrival don't affect the result.

    Latest ratings are upserted in Spark's state store, which avoids rewriting the full history. The
    state also provides the previous rating, as long as the user has given the movie only one
    distinct value. The few users who changed their rating are looked up in the ``revotes`` table.

    Means are derived from ``counts``, a histogram of rating values per movie. Retracting a rating
    from a count is exact, whereas a running sum would accumulate floating-point error.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = N_BUCKETS):
        super().__init__(spark, root)
        movie_partition_spec = partition_by_bucket(["movie_id"], n_buckets)
        self.revotes = PartitionedTable(
            spark, f"{root}/revotes", partition_by_bucket(_USER_MOVIE_KEYS, n_buckets)
        )
        self.counts = PartitionedTable(spark, f"{root}/counts", movie_partition_spec)
        self.table = PartitionedTable(spark, f"{root}/table", movie_partition_spec)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        batch_time = current_timestamp()
        arrival = struct("batch", "rating")
        grouped_ratings = (
            filter_ratings_with_user(stream_df)
            .withColumn("batch", batch_time)
            .groupBy(*_USER_MOVIE_KEYS)
        )
        aggregated_df = grouped_ratings.agg(
            F.max(struct("rated_at", "rating")).alias("vote"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
            (F.min("rating") != F.max("rating")).alias("is_revote"),
        )
        arrival_bounds = col("first"), col("last")
        previous_rating = coalesce(
            *[
                when(bound["batch"] != batch_time, bound["rating"])
                for bound in arrival_bounds
            ]
        )
        return aggregated_df.select(
            *_USER_MOVIE_KEYS,
            "vote.rating",
            previous_rating.alias("earlier"),
            "is_revote",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings_df = checkpoint(batch_df)
        revised_df = ratings_df.filter("is_revote").select(*_USER_MOVIE_KEYS, "rating")
        # Update the counts first, since they depend on the revotes table as of the previous batch.
        self.counts.update(
            self._count_changes(ratings_df, revised_df), batch_id, _merge_counts
        )
        self.revotes.update(
            revised_df, batch_id, partial(replace_rows, keys=_USER_MOVIE_KEYS)
        )

        affected_partitions = self.counts.written_by(batch_id)
        counts_df = self.counts.read_partitions(
            affected_partitions, "movie_id string, rating double, n long"
        )
        avg_ratings_df = counts_df.groupBy("movie_id").agg(
            F.sum("n").alias("n_raters"),
            (F.sum(col("n") * col("rating")) / F.sum("n")).alias("avg_rating"),
        )
        self.table.replace(affected_partitions, avg_ratings_df, batch_id)

    def current(self) -> DataFrame:
        return self.table.read()

    def standing(self) -> DataFrame:
        """Read the latest ratings from the state store as ``user_id, movie_id, rated_at, rating``."""
        state_df = self.spark.read.format("statestore").load(f"{self.root}/checkpoint")
        indexed_fields = enumerate(state_df.schema["value"].dataType)
        fields_ddl = ", ".join(
            f"f{i}: {field.dataType.simpleString()}" for i, field in indexed_fields
        )
        latest_rating = col("value").cast(f"struct<{fields_ddl}>")["f0"]
        return state_df.select("key.*", latest_rating.alias("vote")).select(
            *_USER_MOVIE_KEYS, "vote.*"
        )

    def _count_changes(self, ratings_df: DataFrame, revised_df: DataFrame) -> DataFrame:
        """Return the count delta (additions minus retractions) per movie and rating value."""
        previous_df = self.revotes.read_partitions(
            self.revotes.partitions_of(revised_df), revised_df.schema
        )
        joined_df = ratings_df.join(
            previous_df.withColumnRenamed("rating", "before"), _USER_MOVIE_KEYS, "left"
        )
        signed_ratings = (col("rating"), 1), (coalesce("before", "earlier"), -1)
        deltas = array(
            *[
                struct(rating.alias("rating"), lit(sign).alias("n"))
                for rating, sign in signed_ratings
            ]
        )
        return _merge_counts(joined_df.select("movie_id", inline(deltas)).dropna())


def _merge_counts(*counts: DataFrame) -> DataFrame:
    return sum_by(union_inputs(*counts), ["movie_id", "rating"]).filter(col("n") != 0)
