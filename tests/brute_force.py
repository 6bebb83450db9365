"""Warehouse tables as plain Python objects, for brute-force reference implementations in tests."""

import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from starsift.functions.text import VIETNAMESE_ALPHABET

CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def trim(text: str | None) -> str:
    return re.sub(r"\A[\x00- ]+|[\x00- ]+\Z", "", text or "")


def tokens(text: str | None) -> list[str]:
    return "".join(
        c for c in (text or "").lower() if c in VIETNAMESE_ALPHABET + " \t\n\v\f\r"
    ).split()


def group_by_key(pairs, agg_fn=set) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: agg_fn(values) for key, values in groups.items()}


def stationary_distribution(
    transitions: np.ndarray, damping: float = 0.85
) -> np.ndarray:
    """Solve for the PageRank vector of ``transitions`` with uniform teleportation."""
    n = len(transitions)
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )


class ReferenceTables:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def read(self, table_name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    def latest(self, table_name: str, key_col: str, value_col: str) -> dict:
        sorted_rows = map(
            vars, sorted(self.read(table_name), key=lambda row: row.row_no)
        )
        return {
            row[key_col]: row[value_col]
            for row in sorted_rows
            if row[value_col] is not None
        }

    def words(self, text: str | None) -> list[str]:
        return [token for token in tokens(text) if token not in self.stopwords]

    @cached_property
    def ratings(self) -> list[SimpleNamespace]:
        non_null_rows = (
            r
            for r in self.read("ratings")
            if None not in (r.user_id, r.movie_id, r.rating)
        )
        return [row for row in non_null_rows if math.isfinite(row.rating)]

    @cached_property
    def likes(self) -> list[SimpleNamespace]:
        return [row for row in self.ratings if row.rating >= 4]

    @cached_property
    def reviews(self) -> list[SimpleNamespace]:
        return sorted(self.read("reviews"), key=lambda row: row.row_no)

    @cached_property
    def stopwords(self) -> set[str]:
        return {trim(row.word).lower() for row in self.read("stopwords")}

    @cached_property
    def genres(self) -> dict[str, set[str]]:
        genres_by_movie = self.latest("movies", "movie_id", "genres")
        return defaultdict(
            set,
            {
                movie_id: set(map(trim, tags)) - {""}
                for movie_id, tags in genres_by_movie.items()
            },
        )
