"""Byte-level prediction by partial matching (Cleary and Witten, 1984), with static counts.

A *gram* is a byte n-gram packed into one integer behind a leading sentinel 1 bit. Its context is
``gram >> 8``, and the empty context is 1.
"""

import numpy as np

from starsift.llm.words import enumerate_groups

MAX_ORDER = 6


def extract_max_order_grams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return one gram per byte, with up to ``order`` bytes of context from the same text."""
    grams = np.full(len(data), 1, np.int64)
    for lag in range(order, -1, -1):
        grams <<= 8
        grams[lag:] |= data[: max(len(data) - lag, 0)]
    text_idx, position = enumerate_groups(np.minimum(np.diff(offsets), order))
    grams[offsets[text_idx] + position] = truncate_grams(
        grams[offsets[text_idx] + position], position
    )
    return grams


def truncate_grams(grams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    """Truncate each gram's context to its last ``order`` bytes."""
    sentinel = 1 << 8 * (order + 1)
    return grams & (sentinel - 1) | sentinel


def get_context_order(grams: np.ndarray) -> np.ndarray:
    """Return the number of bytes in each gram's context."""
    return np.searchsorted(1 << 8 * np.arange(2, MAX_ORDER + 2), grams, "right")


class ContextTree:
    """PPM model for one language, with escape method C and full exclusion.

    A context observed ``n`` times with ``d`` distinct next bytes assigns probability
    ``c / (n + d)`` to a byte seen ``c`` times, and escapes to the next shorter context with
    probability ``d / (n + d)``. After an escape, the excluded bytes no longer count towards ``n``.
    Any byte that follows a context also follows its suffixes, so this correction is a constant
    factor and is folded into the escape cost.
    """

    # Upper bound: one gram and one context, each with its code length.
    BYTES_PER_GRAM = 32

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` must be distinct and include every lower-order suffix of each gram."""
        sort_idx = np.argsort(grams)
        self._grams = grams[sort_idx]
        counts = counts[sort_idx]
        self._contexts, context_starts, context_idx, n_distinct = np.unique(
            self._grams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_distinct
        probs = counts / totals[context_idx]
        self._gram_bits = -np.log2(probs)

        orders = get_context_order(self._grams)
        suffix_idx = np.searchsorted(
            self._grams, truncate_grams(self._grams, np.maximum(orders - 1, 0))
        )
        excluded_mass = np.add.reduceat(
            np.where(orders > 0, probs[suffix_idx], 1 / 256), context_starts
        )
        self._escape_bits = -np.log2(
            n_distinct / totals / np.maximum(1 - excluded_mass, 1e-300)
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the ideal code length, in bits, of the last byte of each gram."""
        bits = np.zeros(len(grams))
        orders = get_context_order(grams)
        pending = np.arange(len(grams))
        while len(pending):
            current_grams = truncate_grams(grams[pending], orders[pending])
            idx, gram_found = _search_sorted(self._grams, current_grams)
            bits[pending[gram_found]] += self._gram_bits[idx[gram_found]]
            pending = pending[~gram_found]
            contexts = current_grams[~gram_found] >> 8
            idx, context_found = _search_sorted(self._contexts, contexts)
            bits[pending[context_found]] += self._escape_bits[idx[context_found]]
            orders[pending] -= 1
            pending = pending[orders[pending] >= 0]
        return bits + 8 * (orders < 0)


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == keys
