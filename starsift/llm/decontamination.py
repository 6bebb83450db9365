"""Finding benchmark questions in a corpus, even with other numbers, names and units filled in.

Both sides are reduced to templates and cut into windows of tokens, which are joined on their hash.
Windows that continue each other form an alignment of a document with a class of items. It is a leak
if it is long enough and its slots are filled consistently: one value of the item always becomes one
value in the document, and different names stay different. A window with the item's very values
needs no such check. Templates are compared both word by word and with names and numbers of several
words as one slot, and being consistent in either way is enough.

A name slot also takes a word in lower case. That is weaker evidence, so the word doesn't count
towards the length, unless the whole item stands there as sentences of its own.

Only windows that pass a broadcast filter of at most 32 MB reach the join. A benchmark too large for
one filter is searched for in several passes over the corpus.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.benchmark_index import (
    VERBATIM,
    BenchmarkIndex,
    ContaminationRules,
    index_benchmark,
    collect_distinct_elements,
    iter_match_modes,
)
from starsift.llm.identity import (
    DOC_KEY_COLUMNS,
    join_document_results,
    document_key,
    temp_column_name,
)
from starsift.llm.tasks import (
    SLICE_SIZE,
    map_batches,
    store_step,
    split_text_batches,
    to_valid_utf8,
)
from starsift.llm.templates import NAME, Canonicaliser, TokenizedBatch
from starsift.llm.window_filter import (
    FILTER_CAPACITY,
    build_filter,
    iter_candidate_windows,
)
from starsift.llm.words import to_list_array
from starsift.operators.joins import skew_safe_join

_DOC_WINDOWS = (
    "doc_order long, doc_hash long, window long, start int, width int, opens boolean, "
    "closes boolean, doc_values array<long>, is_word array<boolean>"
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the following match details to every row of ``docs``.

    - ``verbatim``: whether the document contains an exact benchmark passage.
    - ``coverage``: the largest fraction of any item's tokens found in the document.
    - ``n_items``: the number of matched items.
    - ``item_ids``: the smallest ID in each matched class. ``find_leaked_items`` lists all IDs.
    - ``n_sharing``: the number of items sharing its most widely shared leaked passage, if any.

    Existing columns with these names are overwritten, and duplicate rows get the same result. Null
    and empty texts are never flagged, an empty benchmark flags nothing, and empty input gives empty
    output. A task needs about 30 bytes of memory per byte of its longest text.
    """
    result_col = temp_column_name()
    defaults = {
        "verbatim": lit(False),
        "coverage": lit(0.0),
        "n_items": lit(0),
        "item_ids": array(),
        "n_sharing": lit(0),
    }
    details = {
        name: coalesce(col(result_col)[name], value) for name, value in defaults.items()
    }
    leaks = store_step(
        _aggregate_per_document(find_leaks(docs, index_benchmark(benchmark, rules)))
    )
    flagged = join_document_results(docs, leaks, result_col).withColumn(
        "contaminated", isnotnull(result_col)
    )
    return flagged.withColumns(details).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the schema unchanged."""
    leaks = find_leaks(docs, index_benchmark(benchmark, rules))
    contaminated_keys = store_step(leaks.groupBy(*DOC_KEY_COLUMNS).count())
    return join_document_results(
        docs, contaminated_keys, temp_column_name(), "left_anti"
    )


def find_leaked_items(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``doc_id, item_id, verbatim, coverage`` for each document and each item it contains.

    This expands the classes from ``find_leaks`` into their members, so the row count can reach the
    number of contaminated documents times the number of items.
    """
    leaks = find_leaks(docs, index).select(
        *DOC_KEY_COLUMNS, "class_id", "verbatim", "coverage"
    )
    leaks_with_ids = leaks.join(
        docs.select(*document_key(), "doc_id").distinct(), list(DOC_KEY_COLUMNS)
    )
    return (
        leaks_with_ids.join(index.members, "class_id")
        .groupBy("doc_id", "item_id")
        .agg(bool_or("verbatim").alias("verbatim"), F.max("coverage").alias("coverage"))
    )


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return a materialised DataFrame with a row per document key and leaked ``class_id``.

    Each row has the class's ``n_items``, ``first_item`` and ``family`` (the class of its items'
    template), and the match's ``verbatim`` and ``coverage``.
    """

    def to_substitution(binding: Column) -> Column:
        kind, item_value = (get(name, binding["place"]) for name in ("kinds", "firsts"))
        return struct(
            kind.alias("kind"), item_value.alias("old"), binding["new"].alias("new")
        )

    verbatim = (col("way") == VERBATIM).alias("verbatim")
    return store_step(
        skew_safe_join(
            _compute_alignments(join_matching_windows(docs, index)),
            index.classes,
            "form",
            "inner",
        )
        .filter(_is_long_enough(index.rules))
        .filter(
            _is_consistent_slot_mapping(
                array_distinct(transform("fillings", to_substitution))
            )
        )
        .groupBy(
            *DOC_KEY_COLUMNS, "class_id", "n_items", "first_item", "family", verbatim
        )
        .agg(F.max(least(F.size("covered") / col("size"), lit(1.0))).alias("coverage"))
    )


def join_matching_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join document windows to benchmark windows on the window hash."""
    n_hashes, widths = index.windows.agg(
        coalesce(F.sum(F.size("prefixes")), lit(0)), collect_set(F.size("prefixes") - 1)
    ).first()
    n_passes = max(math.ceil(n_hashes / FILTER_CAPACITY), 1)

    def run_pass(pass_index: int) -> DataFrame:
        benchmark_windows = index.windows.filter(
            pmod(xxhash64("window"), lit(n_passes)) == pass_index
        )
        hashes = benchmark_windows.select(explode("prefixes").alias("hash"))
        bloom_filter = build_filter(hashes, n_hashes // n_passes)
        candidates = _build_doc_windows(
            docs, bloom_filter, set(widths), index.rules.short_item
        )
        matches = skew_safe_join(
            candidates, benchmark_windows.drop("prefixes"), "window", "inner"
        )
        return matches if n_passes == 1 else store_step(matches)

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _compute_alignments(matches: DataFrame) -> DataFrame:
    """Collect covered token positions and slot bindings per document, form and offset."""

    def to_binding(slot: Column) -> Column:
        doc_value = get("doc_values", slot)
        is_word = get("is_word", slot)
        position = col("item_start") + slot
        return struct(
            position.alias("place"), doc_value.alias("new"), is_word.alias("is_word")
        )

    end = col("item_start") + col("width")
    offset = (col("start") - col("item_start")).alias("offset")
    return matches.groupBy(*DOC_KEY_COLUMNS, "form", offset).agg(
        collect_distinct_elements(sequence("item_start", end - 1)).alias("covered"),
        collect_distinct_elements(transform("slots", to_binding)).alias("fillings"),
        min_by("opens", "item_start").alias("opens"),
        max_by("closes", end).alias("closes"),
    )


def _is_long_enough(rules: ContaminationRules) -> Column:
    """Check for enough item-specific tokens, a whole-item match, or a long shared passage."""

    def min_match_length(n_tokens: Column) -> Column:
        return least(greatest(n_tokens, lit(rules.short_item)), lit(rules.window))

    weak_positions = F.filter("fillings", lambda binding: binding["is_word"])["place"]
    strong_positions = array_except("covered", weak_positions)
    size = col("size")
    has_enough_unshared = F.size(
        array_except(strong_positions, "shared")
    ) >= min_match_length(size - F.size("shared"))
    is_strong_match = (F.size(strong_positions) >= min_match_length(size)) | (
        col("opens") & col("closes")
    )
    is_item_match = has_enough_unshared | (
        (F.size("covered") == size) & is_strong_match
    )
    return when(isnull("family"), F.size("covered") >= rules.shared_passage).otherwise(
        is_item_match
    )


def _is_consistent_slot_mapping(substitutions: Column) -> Column:
    """Check that distinct ``kind, old, new`` triples form a function that is injective on names."""
    new_names = F.filter(
        substitutions, lambda substitution: substitution["kind"] == NAME
    )["new"]
    return _all_distinct(substitutions["old"]) & _all_distinct(new_names)


def _all_distinct(values: Column) -> Column:
    return F.size(array_distinct(values)) == F.size(values)


def _aggregate_per_document(leaks: DataFrame) -> DataFrame:
    # A template class includes its verbatim classes, so avoid double-counting their items.
    n_template_items = F.max(when(~col("verbatim"), col("n_items")))
    match_aggs = bool_or("verbatim").alias("verbatim"), F.max("coverage").alias(
        "coverage"
    )
    families = leaks.groupBy(*DOC_KEY_COLUMNS, "family").agg(
        *match_aggs,
        coalesce(n_template_items, F.sum("n_items")).alias("n_items"),
        F.max("n_items").alias("largest"),
        collect_set("first_item").alias("item_ids"),
    )
    is_item_match = isnotnull("family")
    item_ids = flatten(collect_list(when(is_item_match, col("item_ids"))))
    return families.groupBy(*DOC_KEY_COLUMNS).agg(
        *match_aggs,
        F.sum(when(is_item_match, col("n_items"))).alias("n_items"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
        F.max(when(~is_item_match, col("largest"))).alias("n_sharing"),
    )


def _build_doc_windows(
    docs: DataFrame, bloom_filter: np.ndarray, widths: set[int], short: int
) -> DataFrame:
    """Return the document windows, hashed by value and by template, that pass the Bloom filter."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Canonicaliser(), bloom_filter)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        canonicaliser, bloom = broadcast_state.value
        for batch in split_text_batches(batches):
            for mode, tokenized, keys in iter_match_modes(
                canonicaliser.readings(batch["text"])
            ):
                for candidates in iter_candidate_windows(
                    keys, mode, bloom, widths, mode != VERBATIM
                ):
                    yield from _iter_window_rows(
                        batch, tokenized, mode, short, *candidates
                    )

    return map_batches(
        docs.select(*document_key(), to_valid_utf8().alias("text")),
        extract_windows,
        _DOC_WINDOWS,
    )


def _iter_window_rows(
    batch: pa.RecordBatch,
    tokenized: TokenizedBatch,
    mode: int,
    short: int,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> Iterator[list]:
    """Yield rows for windows within one document, skipping short ones not aligned to sentences."""
    tokens, doc_offsets, is_boundary = tokenized
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    starts_sentence = is_boundary[starts]
    ends_sentence = is_boundary.take(starts + width, mode="clip")
    valid = np.flatnonzero(
        (starts + width <= doc_offsets[doc_indices + 1])
        & (starts_sentence & ends_sentence | (width >= short))
    )
    chunk_size = max(SLICE_SIZE // width, 1)
    for chunk in (
        valid[offset : offset + chunk_size]
        for offset in range(0, len(valid), chunk_size)
    ):
        window_tokens = tokens[
            starts[chunk, None] + np.arange(0 if mode == VERBATIM else width)
        ]
        yield [
            *(batch[name].take(doc_indices[chunk]) for name in DOC_KEY_COLUMNS),
            hashes[chunk].view(np.int64),
            starts[chunk] - doc_offsets[doc_indices[chunk]],
            np.full(len(chunk), width),
            starts_sentence[chunk],
            ends_sentence[chunk],
            to_list_array(window_tokens["value"].astype(np.int64)),
            to_list_array(window_tokens["template"] > NAME),
        ]
