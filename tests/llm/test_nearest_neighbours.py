"""Test graph-based maximum inner product search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, size

from starsift.llm import queries
from starsift.llm.nearest_neighbours import build_index, search_index
from starsift.llm.neighbour_graph import beam_search, build_graph, robust_prune
from tests.llm.support import read_stored_rows
from tests.support import assert_rows_equal, create_df, rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors, query_ids, k):
    """Assert that the reported ranks and scores are correct, then return recall@k."""
    result_rows = sorted(rows(result))
    assert [row[:2] for row in result_rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    hits = 0
    for offset, query_id in zip(range(0, len(result_rows), k), query_ids):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        _, _, ids, actual_scores = zip(*result_rows[offset : offset + k])
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(result_rows)


def test_sample_recall(spark, sample_dir):
    vectors = np.array(
        [
            v
            for _, v in sorted(
                read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    result = queries.nearest_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_across_shards_and_blocks_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::12] = vectors[1] + rng.normal(0, 1e-3, (500, 32))
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, shard_bytes=2000 * 4 * (32 + 24), degree=24)
    assert rows(index.agg(F.sum(size("vec_ids")), count_distinct("shard"))) == [
        (6000, 3)
    ]
    result = search_index(index, df.filter("vec_id % 25 = 0"), block_size=100)
    assert compute_recall(result, vectors, range(0, 6000, 25), 20) >= 0.95


def test_relaxed_pruning_keeps_an_edge_that_strict_pruning_drops():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [1, 2]], np.float32)

    def select_neighbours(alpha):
        return set(
            robust_prune(points, np.array([0]), np.array([[4, 3, 2, 1]]), 4, alpha)[0]
        )

    assert select_neighbours(1) == {1, 3} and select_neighbours(1.2) == {1, 3, 4}


def test_all_nodes_are_reachable_in_low_degree_graph():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 8)).repeat(10, axis=0) + rng.normal(0, 0.01, (600, 8))
    graph = build_graph(points, degree=3, beam=8, alpha=1.2)
    assert graph.edges.shape == (600, 3)
    assert sorted(beam_search(graph, points, points[:1], 600).nodes[0]) == list(
        range(600)
    )


def test_fraction_of_vectors_scored_decreases_with_graph_size():
    points = np.random.default_rng(2).normal(size=(12_000, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    scored_fractions = []
    for subset in points[:3000], points:
        result = beam_search(
            build_graph(subset, degree=24, beam=32, alpha=1.2), subset, subset[:200], 40
        )
        exact_neighbours = np.argsort(-subset[:200] @ subset.T, axis=1)[:, :20]
        assert (
            np.mean([np.isin(*pair) for pair in zip(exact_neighbours, result.nodes)])
            >= 0.95
        )
        scored_fractions.append(result.n_scored / 200 / len(subset))
    assert scored_fractions[1] < min(0.1, scored_fractions[0] / 2.5)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    records = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [-9.0, 0.0]),
    ]
    records += [
        (-4, [-1e30, 0.0]),
        (5, [1e-30, 0.0]),
        (6, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_df(spark, SCHEMA, [*records, *enumerate(invalid_vectors, 10)])
    df = df.withColumns(dict.fromkeys(("dims", "shard", "score", "vector"), lit("x")))
    result = search_index(build_index(df), df.filter("vec_id = 0 or vec_id > 5"))
    assert_rows_equal(
        result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 1e-30), (0, 4, -4, -1e30)]
    )


def test_empty_table(spark):
    df = create_df(spark, SCHEMA, [])
    assert search_index(build_index(df), df).isEmpty()
