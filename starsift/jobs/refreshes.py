"""Incrementally update stored aggregates from new batches, without rescanning historical data.

A shard is either a file, identified by its full path, or a ``shard=NAME`` directory, identified by
that name regardless of location. Applied shards are recorded in the same snapshot as the totals,
so resubmitting one is a no-op, in any order and after any failure. Shard sizes are recorded too:
a name seen with two different sizes is rejected, since it refers to different data.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, isnotnull, try_divide

from starsift.operators.aggregates import rating_totals, sum_by, with_avg_rating
from starsift.operators.rows import drop_blank, filter_valid_ratings
from starsift.operators.text import clean_word_counts
from starsift.sources.files import list_shards, escape_glob_paths, read_lines
from starsift.sources.records import parse_ratings, parse_reviews
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import Paths, validate_paths
from starsift.storage.scratch import checkpoint
from starsift.storage.tables import SnapshotTable


class ShardTotals(ABC):
    """Incremental sums per key. ``<measure>_before`` holds each measure's historical baseline."""

    keys: list[str]

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines into rows that match the historical data's schema."""

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into measures per key."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the current totals."""

    def start(self, history: DataFrame) -> None:
        """Initialize the table with the totals of ``history``, unless it already exists."""
        if not self.table.exists():
            empty_shards = history.limit(0).selectExpr("'' AS shard", "0L AS n_bytes")
            totals = self.summarize(history)
            baseline_cols = {
                f"{name}_before": col(name) for name in totals.drop(*self.keys).columns
            }
            self.table.publish(totals.withColumns(baseline_cols), applied=empty_shards)

    def applied(self) -> DataFrame:
        """Return ``shard, n_bytes`` for each shard already included in the totals."""
        return self.table.read("applied").select("shard", "n_bytes")

    def fold(self, paths: Paths, shards_per_step: int = 10_000) -> None:
        """Add new shards under ``paths`` to the totals. Already applied shards are never read."""
        spark = self.table.spark
        input_shards = checkpoint(list_shards(spark, paths))
        while True:
            batch = checkpoint(self._outstanding(input_shards).limit(shards_per_step))
            shards = batch.collect()
            if not shards:
                return
            if conflicts := [shard.shard for shard in shards if shard.is_reused]:
                raise ValueError(
                    f"{conflicts[0]} names different data than elsewhere or before"
                )
            lines = read_lines(
                spark, escape_glob_paths([f for shard in shards for f in shard.files])
            )
            batch_totals = self.summarize(self.parse(lines))
            totals = sum_by(
                self.table.read().unionByName(batch_totals, allowMissingColumns=True),
                self.keys,
            )
            applied = self.applied().union(batch.select("shard", "n_bytes"))
            self.table.publish(totals.fillna(0), applied=applied)
            if len(shards) < shards_per_step:
                return

    def _outstanding(self, input_shards: DataFrame) -> DataFrame:
        """Return shards with conflicting sizes first, then the deduplicated pending shards."""
        by_shard = input_shards.unionByName(
            self.applied(), allowMissingColumns=True
        ).groupBy("shard")
        shards = by_shard.agg(
            F.min("files").alias("files"),
            F.min("n_bytes").alias("n_bytes"),
            (F.min("n_bytes") < F.max("n_bytes")).alias("is_reused"),
            bool_and(isnotnull("files")).alias("is_new"),
        )
        return shards.filter("is_reused or is_new").orderBy(desc("is_reused"), "shard")


class MovieTotals(ShardTotals):
    """Rating count and average rating per movie."""

    keys = ["movie_id"]

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_ratings(lines)

    def summarize(self, df: DataFrame) -> DataFrame:
        return rating_totals(filter_valid_ratings(df), self.keys)

    def current(self) -> DataFrame:
        return with_avg_rating(self.table.read()).select(
            "movie_id",
            col("n_ratings_before").alias("n_before"),
            try_divide("rating_sum_before", "n_ratings_before").alias("avg_before"),
            "n_ratings",
            "avg_rating",
        )


class WordTotals(ShardTotals):
    """Counts of cleaned words per category."""

    keys = ["category", "word"]

    def __init__(self, spark: SparkSession, path: str, stopwords: DataFrame):
        super().__init__(spark, path)
        self.stopwords = stopwords

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_reviews(lines)

    def summarize(self, df: DataFrame) -> DataFrame:
        return clean_word_counts(
            drop_blank(df, ["category"]), ["category"], self.stopwords
        )

    def current(self) -> DataFrame:
        return self.table.read().select("category", "word", "n_before", "n")


def refresh_ratings(
    spark: SparkSession, warehouse: str, ratings: Paths, table: str
) -> DataFrame:
    """Apply new rating shards to per-movie totals initialized from the warehouse."""
    validate_paths(spark, warehouse, ratings)
    return _refresh(
        MovieTotals(spark, table), Warehouse(spark, warehouse).ratings, ratings
    )


def refresh_words(
    spark: SparkSession, warehouse: str, reviews: Paths, table: str
) -> DataFrame:
    """Apply new review files to word counts initialized from the warehouse."""
    validate_paths(spark, warehouse, reviews)
    history = Warehouse(spark, warehouse)
    return _refresh(
        WordTotals(spark, table, history.stopwords), history.corpus, reviews
    )


def _refresh(totals: ShardTotals, history: DataFrame, paths: Paths) -> DataFrame:
    totals.start(history)
    totals.fold(paths)
    return totals.current()
