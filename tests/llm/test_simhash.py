"""Test SimHash fingerprints and near-duplicate grouping against brute force."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starsift.llm import hamming_search, queries
from starsift.llm.hamming_search import (
    allocate_thresholds,
    fit_partitions,
    find_spanning_edges,
    unpack,
)
from starsift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starsift.storage.scratch import materialize
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import (
    assert_rows_equal,
    get_broadcast_plans,
    get_executed_plan,
    create_df,
    rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def group_near_duplicates(values, max_distance):
    pairs = product(set(values), repeat=2)
    return connected_components(
        values,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_groups(records):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    groups = group_near_duplicates([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_sample_groups(spark, sample_dir):
    expected = expected_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected_hex)


def test_edge_case_rows(spark):
    records = [
        *make_edge_case_documents(),
        (8, "ÀB c"),
        (9, "àb C"),
        (10, "Àb\nC"),
        (None, "no id at all"),
    ]
    actual = rows(near_duplicate_groups(create_documents_df(spark, records)))
    unsigned = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(expected_groups(records), key=repr)


@pytest.mark.parametrize("distance, n_partitions", [(4, None), (4, 5), (4, 2), (3, 2)])
def test_spanning_edges_preserve_connectivity_of_chains_and_dense_clusters(
    spark, monkeypatch, distance, n_partitions
):
    monkeypatch.setattr(hamming_search, "_TILE", 64)
    rng, values = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5]))
            )
            values.add(value - 2**63)
    values |= {rng.getrandbits(13) << 20 for _ in range(700)}
    df = create_df(spark, "fingerprint long", [(value,) for value in values])
    edges = rows(find_spanning_edges(df, distance, n_partitions))
    assert connected_components(values, edges) == group_near_duplicates(
        values, distance
    )
    assert len(edges) < 10 * len(values)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    costs -= costs[:, :1]
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for column, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            c: costs[range(3), np.add(c, 1), column].sum() for c in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_partitions_group_correlated_bits_and_estimates_reflect_skew(spark):
    rng = random.Random(2)
    correlated_bits = [3, 17, 30, 44, 61]
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(2000)]
    _, partitions = fit_partitions(create_df(spark, "fingerprint long", zip(values)), 4)
    assert sorted(np.concatenate([p.positions for p in partitions])) == list(range(64))
    assert any(
        set(correlated_bits) <= set(partition.positions) for partition in partitions
    )

    dense_cluster = [values[0] ^ flip_mask for flip_mask in range(1, 500)]
    _, partitions = fit_partitions(
        create_df(spark, "fingerprint long", zip(values + dense_cluster)), 4
    )
    clustered_estimate, isolated_estimate = sum(
        p.share_within(unpack(np.array(values[:2])))[0] for p in partitions
    )
    assert clustered_estimate > 100 * isolated_estimate


def test_keeps_exactly_one_complete_row_per_group(spark):
    text = generate_text(2000, "original")
    records = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    records += [(None, "nameless"), (None, "NAMELESS"), (4, "same id, other text")]
    docs = create_documents_df(spark, records)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = {(doc_id, text and text.lower()) for doc_id, text, *_ in rows(deduped_df)}
    assert actual == {
        (4, text),
        (7, None),
        (None, "nameless"),
        (4, "same id, other text"),
    }
    assert deduped_df.count() == 4


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_probes_use_sort_merge_join_even_for_small_table(spark):
    values = [(value,) for value in (0, 15, -1)]
    edges_df = find_spanning_edges(
        materialize(create_df(spark, "fingerprint long", values)), 4
    )
    assert all(
        "Aggregate" in plan
        for plan in get_broadcast_plans(edges_df)
        if "MapInArrow" in plan
    )
    assert "SortMergeJoin" in get_executed_plan(edges_df)
    assert set(rows(edges_df)) == {(15, 0)}


def test_assigns_groups_without_broadcast(spark):
    text = generate_text(2000, "original")
    records = [(4, text), (9, text + " more"), (2, text), (7, None), (None, "nameless")]
    groups_df = near_duplicate_groups(create_documents_df(spark, records))
    assert "Broadcast" not in get_executed_plan(groups_df)
    expected = [(2, 2), (4, 2), (9, 2), (7, 7), (None, None)]
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)
