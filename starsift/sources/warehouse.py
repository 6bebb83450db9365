"""Parquet tables holding the historical data and the raw lines of the latest delivery."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.aggregates import last_per_key
from starsift.operators.partitioning import ensure_parallelism
from starsift.operators.stopwords import normalize_stopwords

SCHEMAS = {
    "ratings": (
        "user_id string, movie_id string, rating double, rated_at timestamp, delivered_on date"
    ),
    "movies": "row_no bigint, movie_id string, title string, genres array<string>",
    "raters": "row_no bigint, user_id string, gender string, age int",
    "reviews": (
        "row_no bigint, review_id string, comment_text string, category string, aspect string, "
        "sentiment string, hotel_id string, posted_at timestamp"
    ),
    "stopwords": "word string",
    "rating_lines": "line_no bigint, shard string, line string",
    "movie_lines": "line_no bigint, line string",
    "user_lines": "line_no bigint, line string",
    "review_lines": "line_no bigint, line string",
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables in ``SCHEMAS``, each a file or directory ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema and no transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def ratings(self) -> DataFrame:
        """All ingested ratings."""
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        """One row per movie, with the latest non-null title and genres."""
        return last_per_key(
            self.table("movies"), "movie_id", "row_no", ["title", "genres"]
        )

    @property
    def users(self) -> DataFrame:
        """One row per user, with the latest non-null gender and age."""
        return last_per_key(
            self.table("raters"), "user_id", "row_no", ["gender", "age"]
        )

    @property
    def reviews(self) -> DataFrame:
        """One row per labelled opinion. Rows from the same review repeat its ID and comment."""
        return self.table("reviews")

    @property
    def corpus(self) -> DataFrame:
        """``reviews`` with enough partitions to process the comment text in parallel."""
        return ensure_parallelism(self.reviews)

    @property
    def stopwords(self) -> DataFrame:
        """The normalized stopwords."""
        return normalize_stopwords(self.table("stopwords"))
