"""Rankings of the top-rated movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starsift.operators.aggregates import mean_and_count, rating_totals
from starsift.operators.joins import (
    attach_audience,
    attach_titles,
    explode_distinct_genres,
)
from starsift.operators.ordering import number_rows
from starsift.operators.ranking import (
    MIN_RATINGS,
    TOP_K,
    filter_eligible,
    top_k_per_group,
)
from starsift.operators.rows import filter_valid_ratings
from starsift.storage.scratch import checkpoint


def top_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_K, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the top ``k`` movies per genre among those with at least ``min_count`` ratings."""
    stats = filter_eligible(
        mean_and_count(filter_valid_ratings(ratings), ["movie_id"]), min_count
    )
    return _rank_top_movies(
        explode_distinct_genres(stats, movies), ["genre"], movies, k
    )


def top_movies_by_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``k`` movies per gender and age band, using only that segment's ratings."""
    segment_cols = ["gender", "age_band"]
    stats = mean_and_count(
        attach_audience(filter_valid_ratings(ratings), users),
        [*segment_cols, "movie_id"],
    )
    return _rank_top_movies(filter_eligible(stats, min_count), segment_cols, movies, k)


def weighted_movie_ranking(
    ratings: DataFrame, movies: DataFrame, prior_weight: float = 5
) -> DataFrame:
    """Rank all rated movies by Bayesian average, so a few high ratings can't inflate a score.

    ``score`` is the movie's mean after adding ``prior_weight`` pseudo-ratings at the global mean.
    """
    totals = checkpoint(rating_totals(filter_valid_ratings(ratings), ["movie_id"]))
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    score = (col("rating_sum") + prior_weight * global_mean) / (
        col("n_ratings") + prior_weight
    )
    scored = attach_titles(totals, movies).select(
        "movie_id", "title", "n_ratings", score.alias("score")
    )
    return number_rows(scored, [desc("score"), "movie_id"], "place")


def _rank_top_movies(
    stats: DataFrame, keys: list[str], movies: DataFrame, k: int
) -> DataFrame:
    top_k = attach_titles(
        top_k_per_group(stats, keys, "avg_rating", "movie_id", k), movies
    )
    return top_k.select(*keys, "place", "movie_id", "title", "avg_rating", "n_ratings")
