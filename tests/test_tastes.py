"""Tests that taste profiles are aggregated in partitions of bounded size."""

import re

from starsift.models.tastes import build_taste_profiles
from starsift.operators import partitioning
from tests.support import get_executed_plan, create_df


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 5)
    n_users = spark.sparkContext.defaultParallelism + 9
    movies_df = create_df(
        spark, "movies", [(n, str(n), None, ["a", "bc"[n % 2]]) for n in range(5)]
    )
    ratings = [
        (str(user), str(movie), 3.0) for user in range(n_users) for movie in range(5)
    ]
    profiles_df = build_taste_profiles(create_df(spark, "ratings", ratings), movies_df)
    assert re.search(
        rf"hashpartitioning\(user_id.*, {n_users}\)", get_executed_plan(profiles_df)
    )
    genre_shares = [row.profile.toArray().tolist() for row in profiles_df.collect()]
    assert genre_shares == [[0.5, 0.3, 0.2]] * n_users
