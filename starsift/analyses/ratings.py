"""Mean ratings by movie, genre, gender and age."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    sqrt,
    transform,
    try_divide,
    when,
)

from starsift.functions.dates import utc_month
from starsift.functions.numbers import finite_or_null
from starsift.functions.segments import AGE_BANDS
from starsift.functions.strings import empty_string_array, or_empty, trimmed
from starsift.operators.aggregates import (
    mean_and_count,
    pooled_rating_columns,
    rating_totals,
    segment_mean_columns,
    segment_means,
)
from starsift.operators.joins import (
    attach_audience,
    attach_genres,
    attach_titles,
    skew_safe_join,
)
from starsift.operators.ordering import running_total
from starsift.operators.ranking import MIN_RATINGS, best_rated
from starsift.operators.rows import explode_tags, filter_valid_ratings
from starsift.storage.scratch import checkpoint

GENDER_COLUMNS = {"M": "male_avg", "F": "female_avg"}
AGE_COLUMNS = dict(
    zip(AGE_BANDS, ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"))
)


def movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each rated movie's mean rating and count, keeping ids missing from ``movies``."""
    stats = attach_titles(
        mean_and_count(filter_valid_ratings(ratings), ["movie_id"]), movies
    )
    return stats.select("movie_id", "title", "avg_rating", "n_ratings")


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's mean rating and count, over individual ratings rather than movies."""
    return aggregate_genre_totals(
        rating_totals(filter_valid_ratings(ratings), ["movie_id"]), movies
    )


def aggregate_genre_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``genre_ratings`` from pre-aggregated per-movie totals."""
    genre_stats = (
        explode_genres(totals, movies).groupBy("genre").agg(*pooled_rating_columns())
    )
    return genre_stats.select("genre", "avg_rating", "n_ratings")


def explode_genres(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode per-movie rows into one row per ``genre``, including empty and duplicate genres.

    Pre-aggregating means that the join and explode run on movies rather than individual ratings.
    """
    return explode_tags(attach_genres(totals, movies), "genres", "genre")


def ratings_by_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each movie's mean rating for male and female users, or 0 for a group with none."""
    return _means_by_segment(ratings, users, movies, "gender", GENDER_COLUMNS)


def ratings_by_age(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each movie's mean rating in four age bands, or 0 for a band without ratings."""
    return _means_by_segment(ratings, users, movies, "age_band", AGE_COLUMNS)


def movie_statistics(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute totals and overall, gender and age means per non-null movie id in a single pass."""
    segmented = attach_audience(_nullify_invalid_ratings(ratings), users)
    return segmented.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("n_ratings"),
        avg("rating").alias("avg_rating"),
        *segment_mean_columns("gender", GENDER_COLUMNS),
        *segment_mean_columns("age_band", AGE_COLUMNS),
    )


def movie_scorecard(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Return ``movie_statistics`` with titles and an ``is_best`` flag on the best-rated movie."""
    stats = checkpoint(movie_statistics(ratings, users).drop("rating_sum"))
    best_movie_id = best_rated(stats, min_count).select("movie_id").scalar()
    is_best = col("movie_id").eqNullSafe(best_movie_id).alias("is_best")
    return attach_titles(stats, movies).select(
        "movie_id", "title", *stats.columns[1:], is_best
    )


def enriched_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Enrich each valid rating with its month, title, genres, gender and age band."""
    clean_movies = movies.withColumn(
        "genres", transform("genres", lambda tag: trimmed(or_empty(tag)))
    )
    segmented = attach_audience(filter_valid_ratings(ratings), users)
    enriched = attach_titles(segmented, clean_movies, "genres", skewed=True)
    return enriched.select(
        "user_id",
        "movie_id",
        "rating",
        utc_month("rated_at").alias("month_start"),
        "title",
        coalesce("genres", empty_string_array()).alias("genres"),
        "gender",
        "age_band",
    )


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Compute each movie's sample standard deviation and exact, non-interpolated quartiles.

    Both are derived from a histogram of the movie's distinct rating values, so no single task
    has to hold all of a movie's ratings.
    """
    histogram = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id", "rating")
        .agg(count("*").alias("n"))
    )
    cumulative = running_total(histogram, ["movie_id"], "rating", "n", "at_or_below")
    rating = col("rating")
    n = col("n")
    n_ratings = col("n_ratings")
    totals = cumulative.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"), (F.sum(n * rating) / F.sum(n)).alias("mean")
    )
    variance = try_divide(F.sum(n * (rating - col("mean")) ** 2), n_ratings - 1)
    quartiles = [
        F.min(when(4 * col("at_or_below") >= quartile * n_ratings, rating)).alias(name)
        for quartile, name in enumerate(
            ("rating_q1", "rating_median", "rating_q3"), start=1
        )
    ]
    by_movie = skew_safe_join(cumulative, totals, "movie_id").groupBy(
        "movie_id", "n_ratings"
    )
    return by_movie.agg(sqrt(variance).alias("rating_stddev"), *quartiles)


def _nullify_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows without a movie id and set non-finite ratings to null.

    A null rating keeps the movie in the output without affecting its aggregates.
    """
    return ratings.filter(col("movie_id").isNotNull()).withColumn(
        "rating", finite_or_null("rating")
    )


def _means_by_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    segment: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    segmented = attach_audience(_nullify_invalid_ratings(ratings), users, segment)
    means = segment_means(segmented, ["movie_id"], segment, aliases)
    return attach_titles(means, movies).select("movie_id", "title", *aliases.values())
