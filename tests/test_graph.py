"""Tests for the graph primitives on skewed, large and otherwise difficult inputs."""

import random
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, when

from starsift.analyses.affinity import movie_audience_groups, similar_movies
from starsift.graph import components, overlap, prefixes
from starsift.graph.components import connected_components
from starsift.graph.links import Links, RatingGraph
from starsift.graph.solver import solve
from starsift.operators.pairs import pairs_within_reach
from tests.brute_force import group_by_key
from tests.support import (
    assert_rows_equal,
    get_broadcast_plans,
    get_executed_plan,
    create_df,
    record_calls,
    rows,
)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(120), 120)
    star = [(999, leaf) for leaf in range(200, 260)]
    edges = create_df(
        spark, "a int, b int", [*pairwise(chain), *star, *star[:3], (500, 500)]
    )
    expected = [(node, 0) for node in range(1, 120)]
    expected += [(node, 200) for node in (*range(201, 260), 999)]
    assert_rows_equal(connected_components(edges, "a", "b"), expected)


def test_connected_components_avoids_broadcast_on_large_graph(spark, monkeypatch):
    chains = (
        spark.range(60_000).filter("id % 3 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    materialize_calls = record_calls(monkeypatch, components, "materialize")
    expected = [(node, node - node % 3) for node in range(60_000) if node % 3]
    assert_rows_equal(connected_components(chains, "a", "b"), expected)
    assert len(materialize_calls) > 1
    assert not any(
        "Broadcast" in get_executed_plan(edges) for (edges,) in materialize_calls
    )


def test_hub_node_is_split_across_partitions_and_joins_all_edges(spark, monkeypatch):
    monkeypatch.setattr("starsift.graph.links.LINKS_PER_TASK", 1000)
    source = when(col("id") < 6000, 0).otherwise(col("id"))
    edges = spark.range(8000).select(source.alias("source"), col("id").alias("target"))
    nodes = edges.select("source").distinct().withColumn("value", col("source") + 1)
    with Links(edges, "source") as partitioned:
        hub_edges = partitioned.rows.withColumn("task", spark_partition_id()).filter(
            "source = 0"
        )
        assert hub_edges.select("task").distinct().count() > 1
        assert rows(partitioned.follow(nodes)) == rows(edges.join(nodes, "source"))


def test_partitioned_edges_are_recomputed_after_cache_is_cleared(spark):
    edges = spark.range(3000).select(greatest("id", lit(2000)).alias("source"), "id")
    nodes = edges.select("source").distinct()
    with Links(edges, "source") as partitioned:
        spark.catalog.clearCache()
        assert rows(partitioned.follow(nodes)) == rows(edges)


@pytest.mark.parametrize("n_hub_links", [0, 40_000])
def test_large_movie_table_is_joined_to_users_without_broadcast(spark, n_hub_links):
    id_col = col("id")
    user = (
        when(id_col < n_hub_links, 0)
        .otherwise(id_col % 7001)
        .cast("string")
        .alias("user_id")
    )
    edges = spark.range(60_000).select(
        user, (id_col % 30_000).cast("string").alias("movie_id")
    )
    movies = (
        spark.range(30_000)
        .select(id_col.cast("string"), id_col)
        .toDF("movie_id", "value")
    )
    total = F.sum("value").alias("value")
    expected = edges.join(
        edges.join(movies, "movie_id").groupBy("user_id").agg(total), "user_id"
    )
    with RatingGraph(edges) as graph:
        result = graph.from_users(graph.by_user(graph.from_movies(movies)).agg(total))
        assert not any("value" in plan for plan in get_broadcast_plans(result))
        assert rows(result.select(*expected.columns)) == rows(expected)


def build_small_linear_system(spark):
    matrix = np.array([[0.0, 1, 2], [1, 0, 0.5], [2, 0.5, 0]])
    diagonal = [4.0, 3.0, 5.0]
    target = [1.0, -2.0, 0.0]
    cells = [(i, j, matrix[i, j]) for i in range(3) for j in range(3)]
    entries = create_df(spark, "node int, other int, weight double", cells)

    def apply_coupling(values):
        product = (col("weight") * col("value")).alias("value")
        return entries.join(values, "node").select(col("other").alias("node"), product)

    equations = zip(range(3), diagonal, target)
    system = create_df(spark, "node int, diagonal double, target double", equations)
    return system, apply_coupling, np.linalg.solve(np.diag(diagonal) - matrix, target)


def test_solver_matches_dense_solution(spark):
    system, apply_coupling, expected = build_small_linear_system(spark)
    assert_rows_equal(
        solve(system, "node", apply_coupling), enumerate(expected.tolist())
    )


def test_solver_raises_when_not_converged(spark):
    system, apply_coupling, _ = build_small_linear_system(spark)
    with pytest.raises(ArithmeticError):
        solve(system, "node", apply_coupling, max_steps=1)


@pytest.mark.parametrize("min_shared", [1, 5])
def test_audience_overlaps_are_exact_with_heavy_and_light_users(spark, min_shared):
    rng = random.Random(2)
    sizes = [60] * 3 + [25] * 8 + [4] * 120
    histories = [rng.sample(range(60), size) for size in sizes]
    interactions = [
        (f"u{user}", f"m{movie}")
        for user, movies in enumerate(histories)
        for movie in movies
    ]
    audiences = group_by_key((movie, user) for user, movie in interactions)
    expected = {
        frozenset((a, b)): shared
        for a, b in combinations(audiences, 2)
        if (shared := len(audiences[a] & audiences[b])) >= min_shared
    }
    df = create_df(spark, "user_id string, movie_id string", interactions)
    actual = rows(overlap.compute_audience_overlaps(df, min_shared).drop("similarity"))
    assert len(actual) == len(expected)
    assert {frozenset((a, b)): shared for a, b, _, _, shared in actual} == expected
    assert all(
        (n_a, n_b) == (len(audiences[a]), len(audiences[b]))
        for a, b, n_a, n_b, _ in actual
    )


@pytest.fixture
def generated(monkeypatch):
    """Record the number of candidate pairs produced by each pair generation step."""
    counts = []

    def record_pair_count(generate_pairs, *args):
        pairs = generate_pairs(*args)
        counts.append(pairs.count())
        return pairs

    steps = (
        (overlap, "co_occurrences"),
        (overlap, "_meetings"),
        (prefixes, "pairs_within_reach"),
    )
    for module, name in steps:
        monkeypatch.setattr(
            module, name, partial(record_pair_count, getattr(module, name))
        )
    return counts


def test_user_who_rates_every_movie_is_excluded_from_pair_generation(spark, generated):
    interactions = [("bot", str(movie)) for movie in range(1000)]
    interactions += [
        (f"{movie // 2}-{n}", str(movie)) for movie in range(1000) for n in range(4)
    ]
    pairs = overlap.compute_audience_overlaps(
        create_df(spark, "user_id string, movie_id string", interactions), 5
    )
    assert rows(pairs.groupBy("n_shared").count()) == [(5, 500)]
    # The other 2,000 users generate one pair each; the bot alone would generate 499,500.
    assert len(generated) == 1 and generated[0] <= 2000


def test_ten_heavy_users_give_exact_results_with_few_candidate_pairs(spark, generated):
    rng = np.random.default_rng(0)
    rated = np.zeros((5000, 1510), np.float32)
    rated[:, :10] = rng.random((5000, 10)) < 0.9
    rated[rng.integers(0, 5000, 6000), np.arange(10, 1510).repeat(4)] = 1
    ratings = create_df(
        spark, "ratings", [(f"u{u}", f"{m:04}", 3.0) for m, u in np.argwhere(rated)]
    )
    shared = (rated @ rated.T).astype(int)
    sizes = rated.sum(axis=1, dtype=int)
    np.fill_diagonal(shared, 0)
    similarity = np.where(shared >= 5, shared / (sizes[:, None] + sizes - shared), 0)

    nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (f"{a:04}", rank, f"{b:04}", int(shared[a, b]), float(similarity[a, b]))
        for a, neighbours in enumerate(nearest)
        for rank, b in enumerate(neighbours, start=1)
        if similarity[a, b]
    ]
    assert_rows_equal(similar_movies(ratings), expected)
    # Generating all pairs for the ten heavy users would produce 20,000 pairs per movie.
    assert sum(generated) < 30 * 5000

    labels, (src, dst) = np.arange(5000), np.nonzero(similarity >= 0.8)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    groups = movie_audience_groups(ratings, min_similarity=0.8).drop("group_size")
    assert rows(groups) == [
        (f"{movie:04}", f"{group:04}") for movie, group in enumerate(labels)
    ]
    assert sum(generated) < 2 * 30 * 5000


@pytest.mark.parametrize("n_movies", [1000, 4000])
def test_audience_grouping_scales_linearly_with_forty_heavy_users(
    spark, generated, n_movies
):
    rated = np.random.default_rng(0).random((n_movies, 40)) < 0.5
    # The first movie has too few raters to form an edge; the second has just enough.
    rated[:3] = False
    rated[0, :4] = rated[1, :5] = rated[2, :20] = True
    ratings = create_df(
        spark, "ratings", [(f"u{u}", f"{m:04}", 3.0) for m, u in np.argwhere(rated)]
    )
    groups = movie_audience_groups(ratings).select("group_id", "group_size").distinct()
    assert rows(groups) == [("0000", 1), ("0001", n_movies - 1)]
    assert sum(generated) < 3 * n_movies


@pytest.mark.parametrize(("n_large", "n_pairing_steps"), [(4, 1), (5, 2)])
def test_bitmask_pairing_runs_only_with_enough_heavy_users(
    spark, generated, n_large, n_pairing_steps
):
    rng = random.Random(3)
    histories = [rng.sample(range(60), size) for size in [55] * n_large + [4] * 150]
    ratings = [
        (f"u{user}", f"{m:02}", 3.0)
        for user, movies in enumerate(histories)
        for m in movies
    ]
    audiences = group_by_key((movie, user) for user, movie, _ in ratings)
    expected = []
    for movie, users in audiences.items():
        neighbours = sorted(
            (-shared / len(users | other_users), other, shared)
            for other, other_users in audiences.items()
            if other != movie and (shared := len(users & other_users)) >= 5
        )
        for rank, (neg_similarity, other, shared) in enumerate(neighbours[:5], start=1):
            expected.append((movie, rank, other, shared, -neg_similarity))
    assert_rows_equal(similar_movies(create_df(spark, "ratings", ratings)), expected)
    assert expected and len(generated) == n_pairing_steps


@pytest.mark.parametrize("tile_size", [4, 256])
def test_size_bounded_pairs_returns_exactly_the_pairs_within_bound(spark, tile_size):
    rng = random.Random(4)
    groups = [group for group, size in enumerate([1, 2, 7, 8, 70]) for _ in range(size)]
    items = [
        (group, (rng.randrange(20), n, rng.randrange(25)))
        for n, group in enumerate(groups)
    ]
    df = create_df(
        spark, "shelf int, item struct<size: int, code: int, reach: int>", items
    )
    expected = [
        (group, first[1], second[1])
        for (group, first), (other_group, second) in combinations(sorted(items), 2)
        if group == other_group and second[0] <= first[2]
    ]
    pairs = pairs_within_reach(df, ["shelf"], "item", tile_size)
    assert_rows_equal(
        pairs.select("shelf", "first.code", col("second.code").alias("other")), expected
    )


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"),
    [(5, 0.1), (1, 0.25), (2, 1 / 3), (4, 0.0), (3, 1.0)],
)
def test_prefix_filtering_matches_brute_force_edges(
    spark, monkeypatch, min_shared, min_similarity
):
    rng = np.random.default_rng(5)
    rated = rng.random((120, 400)) < np.outer(
        rng.random(120) ** 2, rng.random(400) ** 3
    )
    rated[:, :2] = rng.random((120, 2)) < 0.7
    rated[1] = rated[0]
    masked_users = [f"u{user}" for user in range(min_shared - 1)]
    monkeypatch.setattr(overlap, "_users_to_mask", lambda *_: masked_users)
    interactions = [(f"u{user}", f"{movie:03}") for movie, user in np.argwhere(rated)]
    audiences = group_by_key((movie, user) for user, movie in interactions)
    expected = [
        (a, b)
        for a, b in combinations(sorted(audiences), 2)
        if (shared := len(audiences[a] & audiences[b])) >= min_shared
        and shared / len(audiences[a] | audiences[b]) >= min_similarity
    ]
    df = create_df(spark, "user_id string, movie_id string", interactions)
    edges = overlap.build_similarity_edges(df, min_shared, min_similarity)
    endpoint_cols = "movie_id", "other_movie_id"
    assert expected
    assert_rows_equal(
        edges.select(least(*endpoint_cols), greatest(*endpoint_cols)), expected
    )


def test_heavy_users_beyond_bitmask_capacity_generate_no_pairs(spark, generated):
    # 100 heavy users rate 40 movies each. Those movies form disjoint pairs that share four more users.
    interactions = [(f"account{movie // 40}", f"{movie:04}") for movie in range(4000)]
    interactions += [
        (f"{movie // 2}-{n}", f"{movie:04}") for movie in range(4000) for n in range(4)
    ]
    edges = overlap.build_similarity_edges(
        create_df(spark, "user_id string, movie_id string", interactions), 5, 0.1
    )
    endpoint_cols = "movie_id", "other_movie_id"
    expected = [(f"{movie:04}", f"{movie + 1:04}") for movie in range(0, 4000, 2)]
    assert_rows_equal(
        edges.select(least(*endpoint_cols), greatest(*endpoint_cols)), expected
    )
    # The other users generate one pair each; the heavy users would add 78,000.
    assert generated == [8000]
