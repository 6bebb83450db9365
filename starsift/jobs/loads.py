"""Load raw text files into typed Parquet tables. Each job reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.segments import age_band
from starsift.sources import files
from starsift.storage.folders import Paths, validate_paths, write_table


def load_ratings(spark: SparkSession, ratings: Paths, output: str) -> DataFrame:
    """Load rating shards into one table, with null for an unparsable rating."""
    validate_paths(spark, ratings, output=output)
    return write_table(files.read_ratings(spark, ratings), output)


def load_movies(spark: SparkSession, movies: str, output: str) -> DataFrame:
    """Load a movie file into a table with one row per id."""
    validate_paths(spark, movies, output=output)
    return write_table(files.read_movies(spark, movies), output)


def load_users(spark: SparkSession, users: str, output: str) -> DataFrame:
    """Load a user file into a table of each user's gender, age and age band."""
    validate_paths(spark, users, output=output)
    users_df = files.read_users(spark, users).withColumn("age_band", age_band("age"))
    return write_table(users_df, output)


def load_reviews(spark: SparkSession, reviews: Paths, output: str) -> DataFrame:
    """Load review files into a table, keeping any extra fields."""
    validate_paths(spark, reviews, output=output)
    return write_table(files.read_reviews(spark, reviews), output)
