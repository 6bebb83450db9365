"""Plans that compute approximate aggregates over the stored data using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import estimates
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import write_table
from starsift.storage.scratch import new_scratch_path


def approx_genre_audience(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate monthly and all-time raters per genre."""
    tables = Warehouse(spark, data_dir)
    sketches_df = estimates.monthly_genre_audiences(tables.ratings, tables.movies)
    stored_df = write_table(
        sketches_df, table or new_scratch_path(spark, "genre_audiences")
    )
    return estimates.genre_audience(stored_df)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of the users who like each pair of genres."""
    tables = Warehouse(spark, data_dir)
    return estimates.audience_overlap(tables.ratings, tables.movies)


def approx_rater_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-user mean ratings by gender and age band."""
    tables = Warehouse(spark, data_dir)
    return estimates.rater_quantiles(tables.ratings, tables.users)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the corpus with memory independent of vocabulary size."""
    tables = Warehouse(spark, data_dir)
    return estimates.dominant_words(tables.corpus, tables.stopwords)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and distinct reviews per category."""
    tables = Warehouse(spark, data_dir)
    return estimates.vocabulary_sizes(tables.corpus, tables.stopwords)
