"""Batch scoring jobs that apply saved models to new Parquet tables.

The plans in ``plans.learning`` train these models and save them to their ``model`` path.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.models.accents import AccentModel, with_unaccented_text
from starsift.models.aspects import AspectTagger
from starsift.models.features import deduplicate_reviews
from starsift.models.rating_prediction import RatingModel
from starsift.models.sentiment import SentimentModel
from starsift.storage.folders import validate_paths, write_table


def score_ratings(
    spark: SparkSession, model: str, table: str, output: str
) -> DataFrame:
    """Add a predicted rating to a table of user-movie pairs."""
    validate_paths(spark, model, table, output=output)
    return write_table(
        RatingModel.load(spark, model).predict(spark.read.parquet(table)), output
    )


def score_sentiment(
    spark: SparkSession, model: str, table: str, output: str
) -> DataFrame:
    """Add a predicted sentiment to a table of review rows."""
    validate_paths(spark, model, table, output=output)
    return write_table(
        SentimentModel.load(spark, model).predict(spark.read.parquet(table)), output
    )


def score_aspects(
    spark: SparkSession, model: str, table: str, output: str
) -> DataFrame:
    """Predict the aspects mentioned in each review of a table."""
    validate_paths(spark, model, table, output=output)
    reviews_df = deduplicate_reviews(spark.read.parquet(table))
    return write_table(AspectTagger.load(spark, model).predict(reviews_df), output)


def score_accents(
    spark: SparkSession, model: str, table: str, output: str
) -> DataFrame:
    """Restore the accents of every comment in a table of review rows."""
    validate_paths(spark, model, table, output=output)
    unaccented_df = with_unaccented_text(spark.read.parquet(table)).drop("words")
    return write_table(AccentModel.load(spark, model).predict(unaccented_df), output)
