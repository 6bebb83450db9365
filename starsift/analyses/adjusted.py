"""Mean movie ratings adjusted for user bias and reputation. Scans the ratings several times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from starsift.graph.links import RatingGraph
from starsift.graph.solver import TOLERANCE, solve
from starsift.operators.aggregates import mean_and_count
from starsift.operators.rows import filter_ratings_with_user
from starsift.storage.scratch import checkpoint

BIAS_REG_PARAM = 5.0


def debiased_movie_ratings(
    ratings: DataFrame, reg_param: float = BIAS_REG_PARAM
) -> DataFrame:
    """Return each movie's unweighted mean and its predicted rating from a user with no bias."""
    global_mean, biases = fit_movie_biases(ratings, reg_param)
    adjusted = biases.select(
        "movie_id", (global_mean + col("offset")).alias("adjusted_rating")
    )
    return _unweighted_movie_means(ratings).join(adjusted, "movie_id")


def fit_movie_biases(
    ratings: DataFrame, reg_param: float = BIAS_REG_PARAM, tolerance: float = TOLERANCE
) -> tuple[float, DataFrame]:
    """Fit the baseline model ``rating = global mean + user bias + movie bias``.

    Returns the global mean and the movie biases as ``movie_id, offset``. Minimizes the squared
    error with L2 regularization of strength ``reg_param`` on the biases. A user's optimal bias is
    determined by the biases of the movies they rated, so user biases are eliminated by substitution
    and only the movie equations are solved.
    """
    with _build_rating_graph(ratings) as graph:
        global_mean = graph.rows.agg(avg("rating")).first()[0] or 0.0
        residual = col("rating") - global_mean

        def attach_user_biases(edges: DataFrame) -> DataFrame:
            user_bias = (F.sum("value") / (count("*") + reg_param)).alias("value")
            return graph.from_users(graph.by_user(edges).agg(user_bias))

        def propagate_via_users(biases: DataFrame) -> DataFrame:
            return attach_user_biases(graph.from_movies(biases)).select(
                "movie_id", "value"
            )

        by_movie = attach_user_biases(graph.rows.withColumn("value", residual)).groupBy(
            "movie_id"
        )
        linear_system = by_movie.agg(
            (count("*") + reg_param).alias("diagonal"),
            F.sum(residual - col("value")).alias("target"),
        )
        biases = solve(
            linear_system, "movie_id", propagate_via_users, tolerance, scale=1
        )
    return global_mean, biases.withColumnRenamed("solution", "offset")


def reputation_weighted_ratings(
    ratings: DataFrame, num_iterations: int = 10, smoothing: float = 0.5
) -> DataFrame:
    """Compute mean movie ratings, downweighting users who deviate from the consensus.

    Scores start at the unweighted means. Each iteration weights a user by
    ``1 / (smoothing + MSE)``, where MSE is their mean squared error against the current scores,
    and then recomputes the scores.
    """
    residual = col("rating") - col("trusted_rating")
    weight = (1 / (smoothing + avg(residual * residual))).alias("weight")
    score = (F.sum(col("weight") * col("rating")) / F.sum("weight")).alias(
        "trusted_rating"
    )

    unweighted_means = checkpoint(_unweighted_movie_means(ratings))
    scores = unweighted_means.select(
        "movie_id", col("avg_rating").alias("trusted_rating")
    )
    with _build_rating_graph(ratings) as graph:
        for _ in range(num_iterations):
            weights = graph.by_user(graph.from_movies(scores)).agg(weight)
            scores = checkpoint(
                graph.from_users(weights).groupBy("movie_id").agg(score)
            )
    return unweighted_means.join(scores, "movie_id")


def _build_rating_graph(ratings: DataFrame) -> RatingGraph:
    return RatingGraph(
        filter_ratings_with_user(ratings).select("user_id", "movie_id", "rating")
    )


def _unweighted_movie_means(ratings: DataFrame) -> DataFrame:
    means = mean_and_count(filter_ratings_with_user(ratings), ["movie_id"])
    return means.select("movie_id", "n_ratings", "avg_rating")
