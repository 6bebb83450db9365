"""Plans that train models on the stored data before a cutoff and run inference on later data."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starsift.functions.strings import or_empty, trimmed
from starsift.models import clauses, recommendation, tastes, topics, word_vectors
from starsift.models.accents import AccentModel, with_unaccented_text
from starsift.models.aspects import AspectTagger
from starsift.models.features import deduplicate_reviews
from starsift.models.rating_prediction import RatingModel
from starsift.models.sentiment import SentimentModel
from starsift.operators.rows import filter_ratings_with_user
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import write_table
from starsift.storage.scratch import materialize, new_scratch_path

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a rating model, then score the user-movie pairs rated since the cutoff."""
    model = model or new_scratch_path(spark, "rating_model")
    ratings_df = filter_ratings_with_user(Warehouse(spark, data_dir).ratings)
    RatingModel.fit(ratings_df.filter(col("rated_at") < cutoff)).save(model)
    test_df = (
        ratings_df.filter(col("rated_at") >= cutoff)
        .select("user_id", "movie_id")
        .distinct()
    )
    return RatingModel.load(spark, model).predict(test_df)


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Write five recommendations per active user, excluding movies they rated before the cutoff."""
    train_df = Warehouse(spark, data_dir).ratings.filter(col("rated_at") < cutoff)
    recommendations_df = recommendation.recommend_movies(train_df)
    return write_table(
        recommendations_df, table or new_scratch_path(spark, "recommendations")
    )


def rater_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genres they rate."""
    tables = Warehouse(spark, data_dir)
    return tastes.rater_taste_clusters(tables.ratings, tables.movies)


def classify_sentiment(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a sentiment model, then score unlabelled rows and those since the cutoff."""
    model = model or new_scratch_path(spark, "sentiment_model")
    df = Warehouse(spark, data_dir).corpus
    SentimentModel.fit(df.filter(col("posted_at") < cutoff)).save(model)
    unseen_df = df.filter(
        (col("posted_at") >= cutoff) | (trimmed(or_empty("sentiment")) == "")
    )
    predictions_df = SentimentModel.load(spark, model).predict(unseen_df)
    return predictions_df.select("row_no", "predicted_sentiment", "p_positive")


def tag_review_aspects(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save an aspect tagger, then tag the reviews posted since the cutoff."""
    model = model or new_scratch_path(spark, "aspect_tagger")
    labels_df = Warehouse(spark, data_dir).reviews
    comments_df = materialize(deduplicate_reviews(labels_df))
    AspectTagger.fit(comments_df.filter(col("posted_at") < cutoff), labels_df).save(
        model
    )
    return AspectTagger.load(spark, model).predict(
        comments_df.filter(col("posted_at") >= cutoff)
    )


def opinion_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the comment clause that each labelled row refers to."""
    tables = Warehouse(spark, data_dir)
    return clauses.opinion_clauses(tables.corpus, tables.stopwords)


def restore_accents(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save an accent model, then apply it to unaccented or post-cutoff comments."""
    model = model or new_scratch_path(spark, "accent_model")
    reviews_df = Warehouse(spark, data_dir).corpus
    AccentModel.fit(reviews_df.filter(col("posted_at") < cutoff)).save(model)
    lacks_accents = (size("words") > 0) & ~col("has_accents")
    input_df = with_unaccented_text(reviews_df).filter(
        (col("posted_at") >= cutoff) | lacks_accents
    )
    return AccentModel.load(spark, model).predict(
        materialize(input_df.select("row_no", "plain_text"))
    )


def review_topics(
    spark: SparkSession, data_dir: str, model: str | None = None, n_topics: int = 10
) -> DataFrame:
    """Fit a topic model, returning each topic's top words and each review's topic distribution."""
    tables = Warehouse(spark, data_dir)
    return topics.review_topics(tables.reviews, tables.stopwords, n_topics, model)


def related_words(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Train word embeddings and return each word's five nearest neighbours.

    Neighbours include synonyms, abbreviations and misspellings. If ``model`` is given, the
    embeddings are written as a table at that path.
    """
    tables = Warehouse(spark, data_dir)
    vectors = word_vectors.train_word_vectors(tables.corpus, tables.stopwords)
    return word_vectors.find_nearest_words(
        vectors if model is None else write_table(vectors, model)
    )
