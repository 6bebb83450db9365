"""Bloom filter search for candidate matches of known, variable-length token windows in a text.

The filter stores every prefix of every window. From each start token, the search extends the prefix
until the filter rejects it, which usually takes only a few tokens. At a token that could be a name,
the search branches to try both the literal token and the name placeholder.
"""

from collections.abc import Collection, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from starsift.llm.templates import NAME, NAME_LIKE

# The top bits of a hash select a 64-bit block; the bits at these shifts select three bits in it.
_MAX_CELL_BITS = 22
_HASH_SHIFTS = (24, 30, 36)
_END_MARKER = np.uint64(0x9E3779B97F4A7C15)

# Number of hashes the largest filter (32 MB) holds before its false positive rate reaches 1 in 30.
FILTER_CAPACITY = 8 << _MAX_CELL_BITS


def prefix_hashes(windows: np.ndarray, seed: int) -> np.ndarray:
    """Return ``[window, n]`` prefix hashes, with the full-window hash in the last column."""
    terminated = np.pad(windows, ((0, 0), (0, 1)), constant_values=_END_MARKER)
    return np.cumsum(
        terminated * _random_multipliers(terminated.shape[1], seed), axis=1
    )


def build_filter(hashes: DataFrame, n_hashes: int) -> np.ndarray:
    """Build Bloom filter blocks from the ``hash`` column, sized for about ``n_hashes`` rows."""
    index_bits = min(max(n_hashes.bit_length() - 1, 8), _MAX_CELL_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _HASH_SHIFTS
    )
    by_block = hashes.groupBy(shiftrightunsigned("hash", 64 - index_bits))
    indices, masks = by_block.agg(bit_or(expr(mask_sql))).toArrow().columns
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[indices.to_numpy()] = masks.to_numpy()
    return bloom_filter.view(np.uint64)


def iter_candidate_windows(
    keys: np.ndarray,
    seed: int,
    bloom_filter: np.ndarray,
    widths: Collection[int],
    has_names: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``width, starts, hashes`` for the windows of ``keys`` that pass the Bloom filter.

    Some candidates may extend past the end of ``keys``.
    """
    multipliers = _random_multipliers(max(widths, default=0) + 1, seed)
    name_terms = multipliers * np.uint64(NAME)
    end_terms = multipliers * _END_MARKER
    starts = np.arange(len(keys))
    hashes = np.zeros(len(keys), np.uint64)
    for pos in range(len(multipliers) - 1):
        if not len(starts):
            return
        tokens = keys.take(starts + pos, mode="clip")
        branches = np.flatnonzero(tokens >= NAME_LIKE) if has_names else starts[:0]
        starts = np.append(starts, starts[branches])
        hashes = np.append(
            hashes + tokens * multipliers[pos], hashes[branches] + name_terms[pos]
        )
        hits = _probe_filter(hashes, bloom_filter)
        starts, hashes = starts[hits], hashes[hits]
        if pos + 1 in widths:
            full_hashes = hashes + end_terms[pos + 1]
            hits = _probe_filter(full_hashes, bloom_filter)
            yield pos + 1, starts[hits], full_hashes[hits]


def _random_multipliers(count: int, seed: int) -> np.ndarray:
    """Return a random odd hash multiplier for each window position."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)


def _probe_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    first_shift, *other_shifts = _HASH_SHIFTS
    blocks = bloom_filter[
        (hashes >> 65 - len(bloom_filter).bit_length()).view(np.int64)
    ]
    candidates = np.flatnonzero(blocks >> (hashes >> first_shift & 63) & 1 == 1)
    blocks, hashes = blocks[candidates], hashes[candidates]
    second_probe, third_probe = (
        blocks >> (hashes >> shift & 63) for shift in other_shifts
    )
    return candidates[second_probe & third_probe & 1 == 1]
