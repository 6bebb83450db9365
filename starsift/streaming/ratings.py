"""Streaming jobs that incrementally maintain average ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff

from starsift.analyses.ratings import explode_genres
from starsift.functions.dates import utc_date
from starsift.operators.aggregates import mean_and_count, rating_totals, sum_by
from starsift.operators.joins import attach_audience, attach_titles
from starsift.operators.rows import filter_valid_ratings
from starsift.sources.records import parse_ratings
from starsift.storage.partitions import N_BUCKETS
from starsift.storage.scratch import materialize
from starsift.storage.tables import AppendTable
from starsift.streaming.base import RatingTotalsJob, RunningAggregateJob


class MovieRatingStream(RunningAggregateJob):
    """Maintains each movie's title, rating count and mean from a stream of raw rating lines.

    A movie's title is refreshed from ``movies`` whenever a rating updates its row.
    """

    keys = ["movie_id"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        movies: DataFrame,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, root, n_buckets)
        self.movies = materialize(movies.select("movie_id", "title"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return mean_and_count(filter_valid_ratings(parse_ratings(stream_df)), self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = attach_titles(batch_df, self.movies)
        super().apply(
            enriched_df.select("movie_id", "title", "n_ratings", "avg_rating"), batch_id
        )


class SegmentRatingStream(RatingTotalsJob):
    """Maintains the rating count and mean per movie, gender and age band from a ratings stream."""

    keys = ["movie_id", "gender", "age_band"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        users: DataFrame,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, root, n_buckets)
        self.users = materialize(users.select("user_id", "gender", "age"))

    def totals(self, batch_df: DataFrame) -> DataFrame:
        return rating_totals(
            attach_audience(filter_valid_ratings(batch_df), self.users), self.keys
        )


class GenreDailyStream(RatingTotalsJob):
    """Maintains the rating count and mean per genre and UTC day from a ratings stream.

    A rating is on time if it was delivered 0 to ``max_delay_days`` days after its event date. All
    others, including those with null dates, are quarantined in ``set_aside``. Lateness thus depends
    only on the row. A watermark would make it depend on batch boundaries and silently drop rows.

    The table grows with the date range rather than the input size, so each batch rewrites it fully.
    """

    keys = ["genre", "rated_on"]

    def __init__(
        self, spark: SparkSession, root: str, movies: DataFrame, max_delay_days: int = 7
    ):
        super().__init__(spark, root, n_buckets=1)
        self.movies = materialize(movies.select("movie_id", "genres"))
        self.max_delay_days = max_delay_days
        self.set_aside = AppendTable(spark, f"{root}/set_aside")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df).withColumn(
            "rated_on", utc_date("rated_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.append(batch_df.filter(~self._is_timely()), batch_id)
        super().apply(batch_df.filter(self._is_timely()), batch_id)

    def totals(self, batch_df: DataFrame) -> DataFrame:
        daily_totals_df = explode_genres(
            rating_totals(batch_df, ["movie_id", "rated_on"]), self.movies
        )
        return sum_by(daily_totals_df.drop("movie_id"), self.keys)

    def _is_timely(self) -> Column:
        delay_days = datediff("delivered_on", "rated_on")
        return delay_days.isNotNull() & delay_days.between(0, self.max_delay_days)
