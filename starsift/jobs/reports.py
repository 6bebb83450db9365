"""Batch jobs that read raw text files and write text reports, one job per report.

Each job validates its paths up front and fails if an input is missing or the output directory
already exists. Lines with missing fields or unparsable numbers are skipped; ``jobs.audits`` counts
them.
"""

from pyspark.sql import SparkSession

from starsift.analyses import ratings as rating_analyses
from starsift.analyses import reviews as review_analyses
from starsift.analyses.cleaning import clean_reviews
from starsift.functions.text import ANY_LETTER, VIETNAMESE_ALPHABET
from starsift.operators.ranking import MIN_RATINGS, TOP_K
from starsift.operators.text import FREQUENT_WORD_THRESHOLD
from starsift.sources import files
from starsift.sources.reports import format_report, write_report
from starsift.storage.folders import Paths, validate_paths


def movie_report(
    spark: SparkSession,
    movies: str,
    ratings: Paths,
    output: str,
    min_count: int = MIN_RATINGS,
) -> None:
    """Report each movie's mean rating, followed by the top-rated movie.

    Unlike the other reports, this one truncates titles at the first comma.
    """
    validate_paths(spark, movies, ratings, output=output)
    stats = rating_analyses.movie_ratings(
        files.read_ratings(spark, ratings),
        files.read_movies(spark, movies, "first_field"),
    )
    write_report(format_report(stats, "movie", min_count=min_count), output)


def genre_report(spark: SparkSession, movies: str, ratings: Paths, output: str) -> None:
    """Report each genre's mean rating and rating count."""
    validate_paths(spark, movies, ratings, output=output)
    stats = rating_analyses.genre_ratings(
        files.read_ratings(spark, ratings), files.read_movies(spark, movies)
    )
    write_report(format_report(stats, "genre"), output)


def gender_report(
    spark: SparkSession, movies: str, users: str, ratings: Paths, output: str
) -> None:
    """Report each movie's mean rating for male and female users."""
    validate_paths(spark, movies, users, ratings, output=output)
    stats = rating_analyses.ratings_by_gender(
        files.read_ratings(spark, ratings),
        files.read_users(spark, users),
        files.read_movies(spark, movies),
    )
    write_report(format_report(stats, "gender"), output)


def age_report(
    spark: SparkSession, movies: str, users: str, ratings: Paths, output: str
) -> None:
    """Report each movie's mean rating in four age bands."""
    validate_paths(spark, movies, users, ratings, output=output)
    stats = rating_analyses.ratings_by_age(
        files.read_ratings(spark, ratings),
        files.read_users(spark, users),
        files.read_movies(spark, movies),
    )
    write_report(format_report(stats, "age"), output)


def clean_review_files(
    spark: SparkSession,
    stopwords: str,
    reviews: Paths,
    output: str,
    any_language: bool = False,
) -> None:
    """Clean review comments and write them as input for the word frequency reports."""
    validate_paths(spark, stopwords, reviews, output=output)
    cleaned = clean_reviews(
        files.read_reviews(spark, reviews),
        files.read_stopwords(spark, stopwords),
        ANY_LETTER if any_language else VIETNAMESE_ALPHABET,
    )
    files.write_reviews(cleaned, output)


def review_stats_report(
    spark: SparkSession,
    cleaned: Paths,
    output: str,
    threshold: int = FREQUENT_WORD_THRESHOLD,
) -> None:
    """Report row counts per aspect and per category, and the frequent words."""
    validate_paths(spark, cleaned, output=output)
    counts = review_analyses.review_stats(files.read_reviews(spark, cleaned), threshold)
    write_report(format_report(counts, "stats", threshold=threshold), output)


def aspect_report(spark: SparkSession, reviews: Paths, output: str) -> None:
    """Report positive and negative counts per aspect, followed by the top aspect for each."""
    validate_paths(spark, reviews, output=output)
    counts = review_analyses.aspect_sentiment(files.read_reviews(spark, reviews))
    write_report(format_report(counts, "aspects"), output)


def sentiment_words_report(
    spark: SparkSession, cleaned: Paths, output: str, k: int = TOP_K
) -> None:
    """Report the most frequent words per category and polarity."""
    validate_paths(spark, cleaned, output=output)
    top_words = review_analyses.top_words_by_sentiment(
        files.read_reviews(spark, cleaned), k
    )
    write_report(format_report(top_words, "sentiment_words", k=k), output)


def category_words_report(
    spark: SparkSession, cleaned: Paths, output: str, k: int = TOP_K
) -> None:
    """Report the most frequent words per category."""
    validate_paths(spark, cleaned, output=output)
    top_words = review_analyses.top_words_by_category(
        files.read_reviews(spark, cleaned), k
    )
    write_report(format_report(top_words, "category_words", k=k), output)
