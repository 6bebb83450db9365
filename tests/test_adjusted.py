"""Tests for adjusted mean movie ratings against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.analyses.adjusted import debiased_movie_ratings
from starsift.graph import links, solver
from starsift.plans import ratings as plans
from tests.brute_force import ReferenceTables
from tests.support import assert_rows_equal, get_broadcast_plans, create_df, rows


def load_indexed_ratings(data_dir):
    ratings = ReferenceTables(data_dir).ratings
    movie_ids, movie_idx = np.unique(
        [row.movie_id for row in ratings], return_inverse=True
    )
    _, user_idx = np.unique([row.user_id for row in ratings], return_inverse=True)
    return movie_ids, movie_idx, user_idx, np.array([row.rating for row in ratings])


def zip_with_raw_means(movie_ids, movie_idx, ratings, adjusted_means):
    counts = np.bincount(movie_idx)
    columns = (
        movie_ids,
        counts,
        np.bincount(movie_idx, ratings) / counts,
        adjusted_means,
    )
    return zip(*[column.tolist() for column in columns])


def test_debiased_ratings_match_regularized_least_squares(spark, data_dir):
    movie_ids, movie_idx, user_idx, ratings = load_indexed_ratings(data_dir)
    centered = ratings - ratings.mean()
    user_biases = np.zeros(user_idx.max() + 1)
    for _ in range(1000):
        movie_biases = np.bincount(movie_idx, centered - user_biases[user_idx]) / (
            np.bincount(movie_idx) + 5
        )
        user_biases = np.bincount(user_idx, centered - movie_biases[movie_idx]) / (
            np.bincount(user_idx) + 5
        )
    expected = zip_with_raw_means(
        movie_ids, movie_idx, ratings, ratings.mean() + movie_biases
    )
    assert_rows_equal(plans.debiased_movie_ratings(spark, data_dir), expected)


def test_debiasing_leaves_constant_ratings_unchanged(spark):
    ratings_df = create_df(
        spark, "ratings", [("a", "1", 3.0), ("a", "2", 3.0), ("b", "2", 3.0)]
    )
    assert_rows_equal(
        debiased_movie_ratings(ratings_df), [("1", 1, 3.0, 3.0), ("2", 2, 3.0, 3.0)]
    )


def test_reputation_weighted_ratings_match_reference_after_ten_iterations(
    spark, data_dir
):
    movie_ids, movie_idx, user_idx, ratings = load_indexed_ratings(data_dir)
    scores = np.bincount(movie_idx, ratings) / np.bincount(movie_idx)
    for _ in range(10):
        weights = 1 / (
            0.5
            + np.bincount(user_idx, (ratings - scores[movie_idx]) ** 2)
            / np.bincount(user_idx)
        )
        scores = np.bincount(movie_idx, weights[user_idx] * ratings) / np.bincount(
            movie_idx, weights[user_idx]
        )
    expected = zip_with_raw_means(movie_ids, movie_idx, ratings, scores)
    assert_rows_equal(plans.reputation_weighted_ratings(spark, data_dir), expected)


@pytest.mark.parametrize(
    "plan", [plans.debiased_movie_ratings, plans.reputation_weighted_ratings]
)
def test_means_are_unchanged_when_movies_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch, plan
):
    expected = rows(plan(spark, odd_dir))
    monkeypatch.setattr(links, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(plan(spark, odd_dir), expected)


def test_solver_iterations_do_not_broadcast_movies_or_shuffle_by_user(
    spark, monkeypatch
):
    broadcasts = []
    physical_plans = []
    original_checkpoint = solver.checkpoint

    def spy_checkpoint(state_df):
        broadcasts.extend(get_broadcast_plans(state_df))
        physical_plans.append(state_df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(state_df)

    monkeypatch.setattr(solver, "checkpoint", spy_checkpoint)
    id_col = col("id").cast("string")
    ratings_df = spark.range(30_000).select(id_col, id_col, 2.0 + 2 * (col("id") % 2))
    means_df = debiased_movie_ratings(ratings_df.toDF("user_id", "movie_id", "rating"))
    assert physical_plans and not broadcasts
    assert not any("hashpartitioning(user_id" in plan for plan in physical_plans)
    signs = [(str(movie), movie % 2 * 2 - 1) for movie in range(30_000)]
    assert_rows_equal(
        means_df, [(movie, 1, 3.0 + sign, 3 + sign / 7) for movie, sign in signs]
    )
