"""Exact maximum inner product search for a block of users and a page of movies, within one task.

The page is partitioned into k-d tree leaves of movies with similar factors. A leaf's minimum and
maximum factor values give an upper bound on its scores. Each user scans the leaves in descending
order of that bound and stops at the first leaf that cannot improve their top k.
"""

from typing import NamedTuple

import numpy as np

_LEAF = 16
_HEAD = 512


class TopKResult(NamedTuple):
    """Results indexed by ``[user, rank]``, best first. Unfilled slots have a score of ``-inf``."""

    movies: np.ndarray
    scores: np.ndarray
    n_scored: int


def find_top_k_movies(
    user_factors: np.ndarray, item_factors: np.ndarray, is_rated: np.ndarray, k: int
) -> TopKResult:
    """Return each user's top ``k`` unrated rows of ``item_factors``. Earlier rows win ties.

    A page starts with its most popular movies, so these are searched first. The full page is
    searched only for users whose k-th score is below the upper bound for the remaining movies.
    """
    top_k = _top_k_by_leaves(user_factors, item_factors[:_HEAD], is_rated[:, :_HEAD], k)
    if len(item_factors) <= _HEAD:
        return top_k
    factor_pairs = zip(user_factors.T, item_factors[_HEAD:].T)
    upper_bounds = sum(np.maximum(u * v.min(), u * v.max()) for u, v in factor_pairs)
    unresolved = np.flatnonzero(
        (upper_bounds[:, None] > top_k.scores[:, -1:]).any(axis=1)
    )
    if not len(unresolved):
        return top_k
    full_top_k = _top_k_by_leaves(
        user_factors[unresolved], item_factors, is_rated[unresolved], k
    )
    top_k.movies[unresolved], top_k.scores[unresolved] = (
        full_top_k.movies,
        full_top_k.scores,
    )
    return top_k._replace(n_scored=top_k.n_scored + full_top_k.n_scored)


def _top_k_by_leaves(
    user_factors: np.ndarray, item_factors: np.ndarray, is_rated: np.ndarray, k: int
) -> TopKResult:
    leaves = _leaves(item_factors, np.abs(user_factors).mean(axis=0))
    leaf_factors = item_factors[leaves].transpose(2, 0, 1).copy()
    # Sum bounds and scores in the same order so the bounds hold despite floating-point rounding.
    upper_bounds = sum(
        np.maximum(np.outer(u, v.min(axis=1)), np.outer(u, v.max(axis=1)))
        for u, v in zip(user_factors.T, leaf_factors)
    )
    leaf_order = np.argsort(-upper_bounds, axis=1)
    movies = np.full((len(user_factors), k), -1)
    scores = np.full((len(user_factors), k), -np.inf)
    users = np.arange(len(user_factors))
    n_visited = 0
    n_scored = 0
    while len(users):
        leaf_ids = leaf_order[users, n_visited : n_visited + 2 + n_visited // 2]
        items = leaves[leaf_ids].reshape(len(users), -1)
        factor_pairs = zip(user_factors[users].T, leaf_factors)
        item_scores = sum(
            u[:, None] * v[leaf_ids].reshape(items.shape) for u, v in factor_pairs
        )
        item_scores[(items < 0) | is_rated[users[:, None], items]] = -np.inf
        n_visited = n_visited + leaf_ids.shape[1]
        n_scored = n_scored + items.size

        items, item_scores = np.hstack([movies[users], items]), np.hstack(
            [scores[users], item_scores]
        )
        top_indices = (
            np.arange(len(users))[:, None],
            np.lexsort([items, -item_scores])[:, :k],
        )
        movies[users], scores[users] = items[top_indices], item_scores[top_indices]
        next_bounds = upper_bounds[
            users[:, None], leaf_order[users, n_visited : n_visited + 1]
        ]
        users = users[(next_bounds >= scores[users, -1:]).any(axis=1)]
    return TopKResult(movies, scores, n_scored)


def _leaves(item_factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Partition the rows into k-d tree leaves and return their indices as ``[leaf, position]``.

    Each split uses the factor with the largest weighted range, which affects scores the most. The
    partially filled leaf is padded with -1.
    """
    leaves, stack = [], [np.arange(len(item_factors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= _LEAF:
            leaves.append(np.pad(rows, (0, _LEAF - len(rows)), constant_values=-1))
        else:
            split_dim = (np.ptp(item_factors[rows], axis=0) * weights).argmax()
            mid = max(len(rows) // _LEAF // 2, 1) * _LEAF
            stack += np.split(
                rows[np.argsort(item_factors[rows, split_dim], kind="stable")], [mid]
            )
    return np.array(leaves)
