"""Hamming search on 64-bit fingerprints by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign them thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within ``distance`` then differ by no more than the
threshold in some partition. Any such allocation finds every matching pair, so each fingerprint uses
the one with the fewest estimated candidates and skips partitions where it has many collisions.
Grouping correlated bits together confines this skew to a few partitions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    exists,
    pmod,
    xxhash64,
)

from starsift.llm.tasks import map_batches
from starsift.operators.joins import skew_safe_join

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_HISTOGRAM_BITS = 11
_TILE = 512
_PROBES_AT_ONCE = 1 << 18
_LINKS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with distance distributions for each short section of the group.

    ``profiles[section][d, value]`` is the fraction of all fingerprints at Hamming distance ``d``
    from ``value`` in that section.
    """

    positions: np.ndarray
    profiles: list[np.ndarray]

    def share_within(self, bits: np.ndarray) -> np.ndarray:
        """Estimate selectivity by ``[threshold, fingerprint]``, assuming independent sections."""
        pmf = np.zeros((len(self.profiles[0]), len(bits)))
        pmf[0] = 1
        for section, profile in zip(
            _split_into_sections(self.positions), self.profiles
        ):
            section_pmf = profile[:, project_bits(bits, section)]
            pmf = np.array(
                [(pmf[: d + 1] * section_pmf[d::-1]).sum(0) for d in range(len(pmf))]
            )
        return pmf.cumsum(axis=0)


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return ``one, other`` edges that span the connected components of the near-duplicate graph.

    Two fingerprints are adjacent in that graph if they differ by at most ``distance`` bits.
    ``fingerprints`` must be materialised and have distinct ``fingerprint`` values. Each task
    reduces its verified edges to a spanning forest, so a large cluster of near-duplicates is never
    written out pairwise. ``n_partitions`` affects only performance.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    count, partitions = fit_partitions(fingerprints, distance, n_partitions)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from _generate_probes(
                batch["fingerprint"].to_numpy(), partitions, count, distance
            )

    def is_match(candidate: Column) -> Column:
        query = col("fingerprint")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= distance
        )

    probes = map_batches(fingerprints, emit_probes, "bucket long, fingerprint long")
    # Force a sort-merge join: Spark assumes one probe per fingerprint instead of dozens and
    # would broadcast them all.
    tiles = _tiles(fingerprints, partitions).hint("merge")
    verified = (
        skew_safe_join(probes, tiles, "bucket", "inner")
        .filter(exists("members", is_match))
        .select("fingerprint", F.filter("members", is_match).alias("linked"))
    )
    return map_batches(verified, _build_spanning_forests, "one long, other long")


def fit_partitions(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> tuple[int, list[BitPartition]]:
    """Return the fingerprint count and bit partitions fitted to the full dataset's statistics."""

    def compute_gram_matrix(bits: np.ndarray) -> np.ndarray:
        padded = np.column_stack([bits, np.ones(len(bits))])
        return (padded.T @ padded).ravel()

    moments = _sum_count_vectors(
        fingerprints, compute_gram_matrix, (BITS + 1) ** 2
    ).reshape(BITS + 1, BITS + 1)
    count = int(moments[-1, -1])
    groups = group_correlated_bits(
        moments, n_partitions or _default_partition_count(count, distance)
    )
    sections = [section for group in groups for section in _split_into_sections(group)]
    n_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(project_bits(bits, s), minlength=n_bins) for s in sections]
        )

    histograms = _sum_count_vectors(
        fingerprints, compute_histograms, n_bins * len(sections)
    ).reshape(-1, n_bins)
    profiles = (_distance_profile(row / max(count, 1), distance) for row in histograms)
    return count, [
        BitPartition(group, [next(profiles) for _ in _split_into_sections(group)])
        for group in groups
    ]


def group_correlated_bits(moments: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Split bit positions into evenly sized groups by greedily adding the most correlated bit.

    ``moments`` is the Gram matrix of the bits, with a constant 1 appended as the last bit.
    """
    if not 2 <= n_partitions <= BITS:
        raise ValueError(f"n_partitions must be from 2 to {BITS}")
    means = moments / max(moments[-1, -1], 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_corr, 0)

    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds with full recall, indexed by ``[partition, fingerprint]``.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance.
    Dynamic programming allocates a budget of ``distance + 1`` units, of which each threshold uses
    ``threshold + 1``.
    """
    _, n_levels, count = costs.shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_cost[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(count, n_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def unpack(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit integers into a ``[value, position]`` matrix, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack the bits at ``positions`` of each row into an integer."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _default_partition_count(count: int, distance: int) -> int:
    """Target thresholds near 1, using one partition fewer if the mean bucket size exceeds 256."""
    default = max(2, distance // 2 + 1)
    return max(2, default - 1) if count >> (BITS // default) > 256 else default


def _split_into_sections(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, math.ceil(len(positions) / _HISTOGRAM_BITS))


def _distance_profile(frequencies: np.ndarray, distance: int) -> np.ndarray:
    profile = np.zeros((distance + 1, len(frequencies)))
    profile[0] = frequencies
    for bit in range(_HISTOGRAM_BITS):
        profile[1:] += profile[:-1, np.arange(len(frequencies)) ^ (1 << bit)]
    return profile


def _sum_count_vectors(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``statistic``, a count vector of length ``size``, over all fingerprints."""

    def compute_partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += statistic(unpack(batch["fingerprint"].to_numpy())).astype(np.int64)
        yield [np.flatnonzero(total), total[total != 0]]

    totals = (
        map_batches(fingerprints, compute_partial_sum, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    indices, counts = totals.toArrow().columns
    return np.bincount(indices.to_numpy(), counts.to_numpy(), minlength=size)


def _generate_probes(
    values: np.ndarray, partitions: list[BitPartition], count: int, distance: int
) -> Iterator[list]:
    """Yield a probe for every bucket within each fingerprint's allocated thresholds."""
    bits = unpack(values)
    costs = np.zeros((len(partitions), distance + 2, len(values)))
    for cost, partition in zip(costs, partitions):
        n_probes = np.cumsum(
            [math.comb(len(partition.positions), d) for d in range(distance + 1)]
        )
        cost[1:] = _PROBE_COST * n_probes[:, None] + count * partition.share_within(
            bits
        )

    for partition_id, thresholds in enumerate(allocate_thresholds(costs)):
        positions = partitions[partition_id].positions
        buckets = project_bits(bits, positions) | (partition_id << 32)
        bit_masks = [1 << bit for bit in range(len(positions))]
        for radius in range(thresholds.max(initial=-1) + 1):
            flip_masks = np.array(
                [sum(masks) for masks in combinations(bit_masks, radius)], np.int64
            )
            active_rows = np.flatnonzero(thresholds >= radius)
            for rows in np.array_split(
                active_rows, 1 + len(active_rows) * len(flip_masks) // _PROBES_AT_ONCE
            ):
                yield [
                    (buckets[rows, None] ^ flip_masks).ravel(),
                    np.repeat(values[rows], len(flip_masks)),
                ]


def _tiles(fingerprints: DataFrame, partitions: list[BitPartition]) -> DataFrame:
    """Build the ``bucket, members`` inverted index, salting skewed buckets across multiple rows."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            bits = unpack(batch["fingerprint"].to_numpy())
            for partition_id, partition in enumerate(partitions):
                yield [
                    project_bits(bits, partition.positions) | (partition_id << 32),
                    batch["fingerprint"],
                ]

    entries = map_batches(fingerprints, assign_buckets, "bucket long, member long")
    skewed_buckets = entries.groupBy("bucket").count().filter(col("count") > _TILE)
    salt = pmod(xxhash64("member"), ceil(col("count") / _TILE)).alias("tile")
    grouped = skew_safe_join(entries, skewed_buckets, "bucket").groupBy("bucket", salt)
    return grouped.agg(collect_list("member").alias("members")).drop("tile")


def _build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    forest = np.empty((2, 0), np.int64)
    chunk_size = _LINKS_AT_ONCE // _TILE
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            sources, neighbours = batch[offset : offset + chunk_size].columns
            edges = (
                np.repeat(sources.to_numpy(), neighbours.value_lengths()),
                neighbours.flatten().to_numpy(),
            )
            forest = _to_star_edges(np.hstack([forest, edges]))
            if forest.shape[1] > _LINKS_AT_ONCE // 16:
                yield forest
                forest = forest[:, :0]
    yield forest


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]
