"""Inverted index from token windows to equivalence classes of benchmark items.

Items with identical text form a class, as do items with the same template and the same pattern of
repeated slot values. Documents are matched to classes, and a membership table maps classes to
items. A window shared by many different items, such as an instruction, is stored once, under a
class of all the items that contain it. This bounds the join fan-out of each document window, no
matter how similar the items are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starsift.llm.tasks import (
    map_batches,
    iter_slices,
    store_step,
    split_text_batches,
    to_valid_utf8,
)
from starsift.llm.templates import NAME, Canonicaliser, TokenizedBatch
from starsift.llm.window_filter import prefix_hashes
from starsift.llm.words import sizes_to_offsets, enumerate_groups, to_list_array
from starsift.operators.joins import skew_safe_join

# Match modes (the ``way`` column): compare token values, or templates under either tokenization.
VERBATIM, BY_WORD, BY_RUN = range(3)

_FORMS_SCHEMA = (
    "item_id long, text_class long, family long, way int, form long, keys array<long>, "
    "kinds array<int>, firsts array<int>"
)
_WINDOWS_SCHEMA = (
    "window long, way int, form long, item_start int, is_whole boolean, slots array<int>, "
    "prefixes array<long>"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Token overlap thresholds for flagging contamination.

    A match of ``window`` tokens counts, as does a full match of a shorter item. An item under
    ``short_item`` tokens must appear verbatim as a standalone sentence or line. Text that occurs
    more than ``max_holders`` times across different items is treated as boilerplate: it only counts
    as part of a full item match, or as a passage of ``shared_passage`` tokens.
    """

    window: int = 10
    short_item: int = 6
    max_holders: int = 8
    shared_passage: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.short_item <= self.window:
            raise ValueError("short_item must be from 1 to window")


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized index tables. A *form* is an item's token sequence under one match mode.

    ``windows`` maps a window hash to its positions in forms, ``classes`` maps a form to the classes
    that have it, and ``members`` maps a ``class_id`` to every ``item_id`` in that class.
    """

    rules: ContaminationRules
    windows: DataFrame
    classes: DataFrame
    members: DataFrame


def index_benchmark(
    benchmark: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> BenchmarkIndex:
    """Build an index from ``item_id, text`` rows, skipping null or blank texts.

    Duplicate rows count as one item. An ID may be null or shared by different texts.
    """
    forms = store_step(_build_forms(benchmark, rules))
    windows = store_step(
        _build_windows(forms.select("way", "form", "keys").distinct(), rules.window)
    )
    frequent_windows = store_step(_find_frequent_windows(windows, rules.max_holders))

    is_distinctive = col("is_whole") | isnull("passage")
    is_representative = (col("way") == VERBATIM) & (
        col("first") == struct("form", "item_start")
    )
    indexed_windows = (
        skew_safe_join(windows, frequent_windows, "window")
        .filter(is_distinctive | is_representative)
        .withColumn("form", when(is_distinctive, col("form")).otherwise(col("passage")))
        .select("window", "form", "item_start", "slots", "prefixes")
    )
    passages = frequent_windows.groupBy("passage").agg(F.min("window").alias("window"))
    passage_forms = skew_safe_join(
        windows.filter(col("way") == VERBATIM), passages, "window", "inner"
    )
    members = store_step(
        _build_class_members(forms, passage_forms.select("form", "passage").distinct())
    )
    classes = _build_classes(
        members, skew_safe_join(windows, frequent_windows, "window", "left_semi")
    )
    class_items = members.select("class_id", "item_id").distinct()
    return BenchmarkIndex(
        rules, store_step(indexed_windows), store_step(classes), class_items
    )


def collect_distinct_elements(array_col: Column) -> Column:
    """Aggregate an array column into a single array of its distinct elements."""
    return array_distinct(flatten(collect_set(array_col)))


def iter_match_modes(
    tokenizations: tuple[TokenizedBatch, TokenizedBatch],
) -> Iterator[tuple[int, TokenizedBatch, np.ndarray]]:
    """Yield each match mode with its tokenized batch and the token keys to compare."""
    by_word, by_run = tokenizations
    for mode, tokenized in (VERBATIM, by_word), (BY_WORD, by_word), (BY_RUN, by_run):
        yield mode, tokenized, tokenized.tokens[
            "value" if mode == VERBATIM else "template"
        ].copy()


def _build_forms(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return each item's verbatim form and its eligible template forms.

    A template is eligible if it has at least ``short_item`` tokens and mixes slots with literals.
    """

    def extract_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
        canonicaliser = Canonicaliser()
        for batch in split_text_batches(batches):
            tokenizations = canonicaliser.readings(batch["text"])
            items = zip(
                *(
                    np.split(tokens, offsets[1:-1])
                    for tokens, offsets, _ in tokenizations
                )
            )
            rows = [
                (item_id, *form)
                for item_id, item in zip(batch["item_id"].to_pylist(), items)
                for form in _iter_item_forms(*item, rules.short_item)
            ]
            if rows:
                yield zip(*rows)

    texts = benchmark.select(col("item_id").cast("long"), to_valid_utf8().alias("text"))
    return map_batches(texts, extract_forms, _FORMS_SCHEMA)


def _iter_item_forms(
    by_word: np.ndarray, by_run: np.ndarray, min_tokens: int
) -> Iterator[tuple]:
    templates = [
        (tokens["template"], *_extract_slots(tokens)) for tokens in (by_word, by_run)
    ]
    family = _hash_arrays(-1, *templates[0], *templates[1])
    values = by_word["value"]
    class_ids = _hash_arrays(family, values), family
    if len(values):
        yield *class_ids, VERBATIM, _hash_arrays(VERBATIM, values), values.astype(
            np.int64
        ), [], []
    for mode, (keys, slot_types, first_indices) in zip((BY_WORD, BY_RUN), templates):
        if len(keys) >= min_tokens and 0 < np.count_nonzero(slot_types) < len(keys):
            yield *class_ids, mode, _hash_arrays(mode, keys), keys.astype(
                np.int64
            ), slot_types, first_indices


def _extract_slots(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's slot type (0 for literals) and the first index with the same value."""
    slot_types = np.where(tokens["template"] <= NAME, tokens["template"], 0)
    _, first_indices, inverse = np.unique(
        tokens["value"], return_index=True, return_inverse=True
    )
    return slot_types.astype(np.int32), first_indices[inverse].astype(np.int32)


def _hash_arrays(seed: int, *arrays: np.ndarray) -> int:
    return (
        xxh3_64_intdigest(b"".join(array.tobytes() for array in arrays), seed % 2**64)
        >> 1
    )


def _build_windows(forms: DataFrame, window_size: int) -> DataFrame:
    """Hash each full form, and each of its windows in which at most half the tokens are slots."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["keys"], 1 << 17)
        ):
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            sizes = batch["keys"].value_lengths().to_numpy()
            modes = batch["way"].to_numpy()
            offsets = sizes_to_offsets(sizes)
            for mode, width, row_idx, starts in _iter_window_positions(
                sizes, modes, window_size
            ):
                windows = keys[(offsets[row_idx] + starts)[:, None] + np.arange(width)]
                is_slot = (windows <= NAME) & (mode != VERBATIM)
                is_whole = sizes[row_idx] == width
                keep_mask = is_whole | (2 * is_slot.sum(axis=1) <= width)
                prefixes = prefix_hashes(windows[keep_mask], mode).view(np.int64)
                is_slot = is_slot[keep_mask]
                yield [
                    prefixes[:, -1],
                    modes[row_idx[keep_mask]],
                    batch["form"].take(row_idx[keep_mask]),
                    starts[keep_mask],
                    is_whole[keep_mask],
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(is_slot.sum(axis=1)), is_slot.nonzero()[1]
                    ),
                    to_list_array(prefixes),
                ]

    return map_batches(forms, hash_windows, _WINDOWS_SCHEMA)


def _iter_window_positions(
    sizes: np.ndarray, modes: np.ndarray, window_size: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``mode, width, row_idx, starts`` for longer forms' windows, then for full forms."""
    for mode in np.unique(modes).tolist():
        exceeds_window = (modes == mode) & (sizes > window_size)
        yield mode, window_size, *enumerate_groups(
            np.where(exceeds_window, sizes - window_size + 1, 0)
        )
        for size in np.unique(sizes[modes == mode]).tolist():
            yield mode, size, *enumerate_groups(
                ((modes == mode) & (sizes == size)).astype(int)
            )


def _find_frequent_windows(windows: DataFrame, max_occurrences: int) -> DataFrame:
    """Return the windows that occur more than ``max_occurrences`` times.

    ``first`` is the window's first occurrence, and ``passage`` hashes all the forms containing it.
    """
    return (
        windows.groupBy("window")
        .agg(
            count("*").alias("n_holders"),
            F.min(struct("is_whole", "form", "item_start"))
            .dropFields("is_whole")
            .alias("first"),
            xxhash64(F.sum(col("form").cast("decimal(28, 0)"))).alias("passage"),
        )
        .filter(col("n_holders") > max_occurrences)
    )


def _build_class_members(forms: DataFrame, passage_forms: DataFrame) -> DataFrame:
    """A row for each item, class and form. The class of a shared passage has no ``family``."""
    class_id = when(col("way") == VERBATIM, col("text_class")).otherwise(col("family"))
    direct_members = forms.withColumns(
        {"size": F.size("keys"), "class_id": class_id}
    ).drop("keys")
    passage_cols = {
        "class_id": col("passage"),
        "form": col("passage"),
        "family": lit(None),
    }
    passage_members = (
        direct_members.join(passage_forms, "form")
        .withColumns(passage_cols)
        .drop("passage")
    )
    return direct_members.unionByName(passage_members).dropDuplicates(
        ["form", "class_id", "text_class", "item_id"]
    )


def _build_classes(members: DataFrame, frequent_windows: DataFrame) -> DataFrame:
    """Return one row per class and form, with the boilerplate token positions in ``shared``."""
    classes = members.groupBy(
        "form", "class_id", "family", "way", "kinds", "firsts"
    ).agg(
        F.min("size").alias("size"),
        F.min("item_id").alias("first_item"),
        count("*").alias("n_items"),
    )
    positions = sequence("item_start", col("item_start") + F.size("prefixes") - 2)
    shared_positions = frequent_windows.groupBy("form").agg(
        collect_distinct_elements(positions).alias("shared")
    )
    return skew_safe_join(classes, shared_positions, "form").withColumn(
        "shared", coalesce("shared", F.array())
    )
