"""Tests for movie, rater and keyword affinity against brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from starsift.analyses import lookalikes
from starsift.analyses.affinity import frequent_movie_sets, movie_audience_groups
from starsift.analyses.lookalikes import lookalike_raters
from starsift.plans import affinity, vocabulary
from tests.brute_force import (
    ReferenceTables,
    group_by_key,
    stationary_distribution,
    trim,
)
from tests.support import assert_rows_equal, create_df, record_calls, rows


def test_audience_groups_match_connected_components(spark, data_dir):
    audiences = group_by_key(
        (row.movie_id, row.user_id) for row in ReferenceTables(data_dir).ratings
    )
    components = {movie: {movie} for movie in audiences}
    for (a, users_a), (b, users_b) in combinations(audiences.items(), 2):
        n_shared = len(users_a & users_b)
        if n_shared >= 5 and 10 * n_shared >= len(users_a) + len(users_b) - n_shared:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (movie, min(component), len(component))
        for movie, component in components.items()
    ]
    assert_rows_equal(affinity.movie_audience_groups(spark, data_dir), expected)


def test_audience_jaccard_threshold_is_inclusive(spark):
    audiences = {
        "a": range(5),
        "b": range(50),
        "c": range(100, 105),
        "d": range(100, 151),
    }
    ratings = [
        (str(user), movie, 3.0) for movie, users in audiences.items() for user in users
    ]
    groups_df = movie_audience_groups(create_df(spark, "ratings", ratings))
    assert rows(groups_df) == [
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 1),
        ("d", "d", 1),
    ]


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    fans = group_by_key(
        (row.movie_id, row.user_id) for row in ReferenceTables(data_dir).likes
    )
    n_users = len(set().union(*fans.values()))

    def mine_itemsets(prefix, candidates):
        frequent = [
            (m, users)
            for m, users in candidates
            if len(users) >= max(10, n_users / 2000)
        ]
        for index, (movie, users) in enumerate(frequent):
            if prefix:
                yield [*prefix, movie], len(prefix) + 1, len(users), len(
                    users
                ) / n_users
            extensions = [
                (other, users & other_users)
                for other, other_users in frequent[index + 1 :]
            ]
            yield from mine_itemsets([*prefix, movie], extensions)

    assert_rows_equal(
        affinity.frequent_movie_sets(spark, data_dir),
        mine_itemsets([], sorted(fans.items())),
    )


def test_frequent_itemsets_require_min_support(spark):
    fans = {"a": range(100), "b": range(7), "c": range(7, 13)}
    ratings = [
        (str(user), movie, 4.0) for movie, users in fans.items() for user in users
    ]
    itemsets_df = frequent_movie_sets(
        create_df(spark, "ratings", ratings), min_fans=2, min_share=0.07
    )
    assert rows(itemsets_df) == [(["a", "b"], 2, 7, 0.07)]


def test_movie_scores_match_stationary_distribution(spark, data_dir):
    likes = ReferenceTables(data_dir).likes
    fans = group_by_key((row.movie_id, row.user_id) for row in likes)
    index = {movie: i for i, movie in enumerate(fans)}
    weights = np.zeros((len(fans), len(fans)))
    for liked_movies in map(
        list, group_by_key((row.user_id, index[row.movie_id]) for row in likes).values()
    ):
        weights[np.ix_(liked_movies, liked_movies)] += 1 / len(liked_movies)
    scores = stationary_distribution(weights / weights.sum(axis=1, keepdims=True))
    expected = zip(fans, map(len, fans.values()), scores.tolist())
    assert_rows_equal(
        affinity.movie_walk_rank(spark, data_dir), expected, tolerance=1e-8
    )


def test_keyword_scores_match_stationary_distribution(spark, data_dir):
    tables = ReferenceTables(data_dir)
    edges = (
        (trim(row.category), pair)
        for row in tables.reviews
        for pair in pairwise(tables.words(row.comment_text))
        if trim(row.category) and pair[0] != pair[1]
    )
    expected = []
    for category, pair_counts in group_by_key(edges, Counter).items():
        index = {word: i for i, word in enumerate(set().union(*pair_counts))}
        weights = np.zeros((len(index), len(index)))
        for (first, second), n in pair_counts.items():
            weights[index[first], index[second]] = n
        weights += weights.T
        scores = stationary_distribution(weights / weights.sum(axis=1, keepdims=True))
        degrees = np.count_nonzero(weights, axis=1)
        expected += [
            (category, *row) for row in zip(index, degrees.tolist(), scores.tolist())
        ]
    assert_rows_equal(
        vocabulary.category_keyword_rank(spark, data_dir), expected, tolerance=1e-8
    )


def test_lookalikes_have_no_false_positives_and_high_recall(spark, data_dir):
    movies_by_user = group_by_key(
        (row.user_id, row.movie_id) for row in ReferenceTables(data_dir).ratings
    )
    active_users = sorted(
        (user, movies) for user, movies in movies_by_user.items() if len(movies) >= 10
    )
    true_pairs = {
        (a, b, n_shared, n_shared / len(movies_a | movies_b))
        for (a, movies_a), (b, movies_b) in combinations(active_users, 2)
        if 3 * (n_shared := len(movies_a & movies_b)) >= len(movies_a) + len(movies_b)
    }
    actual_pairs = rows(affinity.approx_lookalike_raters(spark, data_dir))
    false_negatives = true_pairs - set(actual_pairs)
    assert true_pairs and len(actual_pairs) == len(true_pairs) - len(false_negatives)
    assert len(false_negatives) <= max(2, len(true_pairs) / 10)
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_users_with_identical_movie_sets_pair_with_each_other_and_similar_users(spark):
    movies_by_user = {
        "a": range(10),
        "b": range(10),
        "": range(10),
        "d": range(12),
        "short": range(9),
    }
    ratings = [
        (user, str(movie), 1.0)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    identical_pairs = [(*pair, 10, 1.0) for pair in combinations(["", "a", "b"], 2)]
    similar_pairs = [(user, "d", 10, 10 / 12) for user in ("", "a", "b")]
    assert_rows_equal(
        lookalike_raters(create_df(spark, "ratings", ratings * 2)),
        identical_pairs + similar_pairs,
    )


def test_splitting_oversized_buckets_preserves_lookalikes(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lookalikes, "MAX_CROWD", 10**9)
    expected = rows(affinity.approx_lookalike_raters(spark, data_dir))
    monkeypatch.setattr(lookalikes, "MAX_CROWD", 1)
    assert rows(affinity.approx_lookalike_raters(spark, data_dir)) == expected


def test_users_sharing_only_popular_movies_yield_few_candidate_pairs(
    spark, monkeypatch
):
    movies_by_user = {
        user: [*"abcdef", *(f"{user}-{n}" for n in range(4))] for user in range(2000)
    }
    ratings = [
        (str(user), movie, 3.0)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    candidate_counts = []
    original_co_occurrences = lookalikes.co_occurrences

    def spy_co_occurrences(*args):
        pairs_df = original_co_occurrences(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(lookalikes, "co_occurrences", spy_co_occurrences)
    assert lookalike_raters(create_df(spark, "ratings", ratings)).isEmpty()
    assert sum(candidate_counts) < 0.02 * math.comb(2000, 2)


def test_singleton_buckets_are_not_materialized_and_large_sets_match_small_sets(
    spark, monkeypatch
):
    movies_by_user = {
        f"{user:03}": range(10 * user, 10 * user + 10) for user in range(100)
    }
    movies_by_user["long"] = range(12)
    ratings = [
        (user, str(movie), 3.0)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    monkeypatch.setattr(lookalikes, "_RUN_LENGTH", 10)
    materialize_calls = record_calls(monkeypatch, lookalikes, "materialize")
    assert_rows_equal(
        lookalike_raters(create_df(spark, "ratings", ratings)),
        [("000", "long", 10, 10 / 12)],
    )
    assert max(df.count() for (df,) in materialize_calls) <= len(ratings)
