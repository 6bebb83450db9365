"""Exact substring deduplication: remove long word spans that occurred earlier in the corpus.

The corpus is matched against itself. A suffix automaton is built for each reference shard,
documents are streamed through it to compute matching statistics, and maximal matches that reach a
minimum length are removed.

Streaming every document through every shard would be quadratic, so shards are assigned by content.
A window's *anchor* is its minimizer, the smallest hash of its word n-grams, so equal windows share
an anchor. Each anchor is assigned to the shard of one of its occurrences, chosen so that the
anchors of a duplicated passage agree. A *fragment* is a run of windows routed to the same shard:

1. Windows whose anchor occurs only once cannot match and are filtered out.
2. The shards of the most frequent anchors are broadcast, up to a fixed total size. Boilerplate and
   heavily duplicated text are matched against them map-side.
3. The remaining fragments are shuffled to their shard, whose automaton is built in that task.
4. A skewed anchor is salted across about sqrt(count) shards. Windows left unmatched in those shards
   go through a second pass, partitioned by their full text.

Hashes are only used for routing. Matching compares the words themselves, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    floor,
    get,
    inline,
    lit,
    log2,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from starsift.functions.columns import with_pushdown_barrier
from starsift.llm.identity import (
    DOC_KEY_COLUMNS,
    join_document_results,
    document_key,
    temp_column_name,
)
from starsift.llm.suffix_automaton import SuffixAutomaton, maximal_spans
from starsift.llm.tasks import (
    map_batches,
    map_rows,
    store_step,
    split_text_batches,
    to_valid_utf8,
)
from starsift.llm.words import (
    sizes_to_offsets,
    to_byte_strings,
    enumerate_groups,
    window_hashes,
)
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import repartition_by_keys

_RUN_WINDOWS = 128
_PLACE_WORDS = 512
_SHARD_BYTES = 1 << 15
_BROADCAST_RUN_BYTES = 512

_ANCHOR_SCHEMA = (
    "doc_order long, doc_hash long, anchor long, start int, end int, occurrences int"
)
_FRAGMENT_SCHEMA = "shard long, doc_order long, doc_hash long, start int, end int, text binary, divided boolean"


class _Fragment(NamedTuple):
    """Words ``start`` to ``end`` of a document. A null ``text`` marks a confirmed duplicate."""

    shard: int
    doc_order: int
    doc_hash: int
    start: int
    end: int
    text: bytes | None = None
    divided: bool = False

    @property
    def position(self) -> int:
        return (self.doc_order << 96) + (self.doc_hash << 32) + self.start

    def repeat(self, start: int, end: int) -> "_Fragment":
        return self._part(self.doc_hash, start, end, None)

    def rest(self, words: list[bytes], start: int, end: int) -> "_Fragment":
        return self._part(self.shard, start, end, b" ".join(words[start:end]))

    def window(self, words: list[bytes], start: int, width: int) -> "_Fragment":
        text = b" ".join(words[start : start + width])
        return self._part(xxh3_64_intdigest(text) >> 1, start, start + width, text)

    def _part(
        self, shard: int, start: int, end: int, text: bytes | None
    ) -> "_Fragment":
        offset = self.start
        return _Fragment(
            shard, self.doc_order, self.doc_hash, offset + start, offset + end, text
        )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, out: str = "removed", **tuning_options: int
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs earlier.

    An earlier occurrence starts in an input document with a smaller ``doc_id``, or at a smaller
    offset in the same document. Words are delimited by ASCII whitespace. Each word is removed with
    its trailing whitespace, and the rest of the text is unchanged.

    All rows and other columns are preserved. The struct column ``out`` is added or replaced, with
    ``n_words`` and the removed ``spans`` (0-based word offsets, end exclusive). Null, empty and
    short texts are unchanged. Rows with the same id and text count as one document and get the same
    result; null ids sort last, and other ties are broken by a hash. ``tuning_options`` are passed
    to ``find_repeated_spans``. Empty input gives empty output. A task loads each text in full,
    using a few dozen times its size in memory.
    """
    result_col = temp_column_name()
    words_col = temp_column_name()
    spans = col(result_col)["spans"]
    words_with_whitespace = regexp_extract_all("text", lit(r"\s*\S+\s*"), 0)
    span_lengths = transform(spans, lambda span: span["end"] - span["start"])
    removed = struct(
        coalesce(aggregate(span_lengths, lit(0), lambda acc, x: acc + x), lit(0)).alias(
            "n_words"
        ),
        coalesce(spans, array()).alias("spans"),
    )
    return (
        join_document_results(
            docs, find_repeated_spans(docs, min_words, **tuning_options), result_col
        )
        .withColumn(
            words_col,
            with_pushdown_barrier(when(spans.isNotNull(), words_with_whitespace)),
        )
        .withColumns(
            {
                "text": coalesce(_text_outside_spans(spans, col(words_col)), "text"),
                out: removed,
            }
        )
        .drop(result_col, words_col)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_anchors: int = 4096,
    crowd: int = 256,
) -> DataFrame:
    """Return the key and sorted, disjoint ``spans`` of each document that repeats earlier text.

    ``broadcast_anchors`` and ``crowd`` only affect performance. At most 512 bytes of text are
    broadcast for each of the ``broadcast_anchors`` most frequent anchors. Anchors that occur more
    than ``crowd`` times are treated as skewed and salted.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(*document_key(), to_valid_utf8().cast("binary").alias("text"))
    anchors = store_step(
        map_batches(texts, partial(_iter_anchor_runs, min_words), _ANCHOR_SCHEMA)
    )
    block_id = shiftright("doc_hash", 1) + floor(col("start") / _PLACE_WORDS)
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("count"), xxhash64(F.min(block_id)).alias("shard")
    )
    repeated_anchors = store_step(anchor_counts.filter("count > 1"))

    automata = _broadcast_shards(texts, anchors, repeated_anchors, broadcast_anchors)
    approx_sqrt = F.pow(lit(2), F.round(log2("count") / 2)).cast("long")
    n_salts = when(col("count") > crowd, approx_sqrt).otherwise(1)
    runs = store_step(
        _collect_runs_per_document(
            skew_safe_join(anchors, repeated_anchors, "anchor", "inner"), n_salts
        )
    )
    match_and_route = partial(_match_and_route_documents, automata, min_words)
    fragments = map_rows(
        skew_safe_join(texts, runs, DOC_KEY_COLUMNS, "inner"),
        match_and_route,
        _FRAGMENT_SCHEMA,
    )
    first_pass = store_step(_match_in_shards(fragments, min_words))
    second_pass = _match_in_shards(first_pass.filter("text is not null"), min_words)
    return store_step(
        _merge_spans(first_pass.filter("text is null").unionByName(second_pass))
    )


def _iter_anchor_runs(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield runs of windows that share an anchor. ``occurrences`` is 2 if it recurs in the run."""
    ngram_size = max(1, width * 2 // 5)
    ngrams_per_window = width - ngram_size + 1
    for batch in split_text_batches(batches):
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in to_byte_strings(batch["text"])
        ]
        word_counts = np.fromiter(map(len, word_hashes), np.int64)
        doc_index, start = enumerate_groups(np.maximum(word_counts - width + 1, 0))
        if not len(doc_index):
            continue
        windows = sliding_window_view(
            window_hashes(np.concatenate(word_hashes), ngram_size), ngrams_per_window
        )
        offset = sizes_to_offsets(word_counts)[doc_index] + start
        anchor = reduce(np.minimum, windows.T)[offset]

        run_starts = np.flatnonzero((start == 0) | (anchor != np.roll(anchor, 1)))
        _, index_in_run = enumerate_groups(np.diff(run_starts, append=len(anchor)))
        first = np.flatnonzero(index_in_run % _RUN_WINDOWS == 0)
        last = np.append(first[1:], len(anchor)) - 1
        first_anchor_pos, last_anchor_pos = (
            offset[idx] + windows[offset[idx]].argmin(axis=1) for idx in (first, last)
        )
        yield [
            *(batch[name].take(doc_index[first]) for name in DOC_KEY_COLUMNS),
            anchor[first].view(np.int64),
            start[first],
            start[last] + width,
            1 + (first_anchor_pos != last_anchor_pos),
        ]


def _collect_runs_per_document(runs: DataFrame, n_salts: Column) -> DataFrame:
    """Collect each document's sorted runs into a flat array of ``start, end, shard, n_salts``."""
    sorted_runs = sort_array(collect_set(array("start", "end", "shard", n_salts)))
    return runs.groupBy(*DOC_KEY_COLUMNS).agg(flatten(sorted_runs).alias("runs"))


def _broadcast_shards(
    texts: DataFrame, anchors: DataFrame, repeated_anchors: DataFrame, limit: int
) -> Broadcast:
    """Broadcast automata, keyed by shard, for the first runs of the top ``limit`` anchors by count."""

    def extract_fragments(rows: Iterable[tuple]) -> Iterator[_Fragment]:
        for *key, text, runs in rows:
            words = text.split()
            for start, end, shard, _ in runs.reshape(-1, 4).tolist():
                if len(passage := b" ".join(words[start:end])) <= _BROADCAST_RUN_BYTES:
                    yield _Fragment(shard, *key, start, end, passage)

    top_anchors = repeated_anchors.orderBy(desc("count"), "anchor").limit(limit)
    first_runs = (
        anchors.join(broadcast(top_anchors), "anchor")
        .groupBy("anchor")
        .agg(F.min(struct(*DOC_KEY_COLUMNS, "start", "end", "shard")).alias("first"))
    )
    runs = _collect_runs_per_document(first_runs.select("first.*"), lit(1))
    reference = map_rows(
        texts.join(broadcast(runs), list(DOC_KEY_COLUMNS)),
        extract_fragments,
        _FRAGMENT_SCHEMA,
    ).distinct()
    shards = _iter_reference_shards(sorted(map(tuple, reference.collect())))
    automata = {
        fragment.shard: automaton
        for automaton, fragments in shards
        for fragment in fragments
    }
    return texts.sparkSession.sparkContext.broadcast(automata)


def _match_and_route_documents(
    automata: Broadcast, width: int, rows: Iterable[tuple]
) -> Iterator[_Fragment]:
    """Match documents against the broadcast shards, and route unmatched spans to their shards."""
    for *key, text, runs in rows:
        doc_words = text.split()
        for run_start, run_end, shard, n_salts in _joined(runs.reshape(-1, 4), width):
            fragment = _Fragment(shard, *key, run_start, run_end)
            words = doc_words[run_start:run_end]
            spans = [(False, 0, len(words))]
            if automaton := automata.value.get(shard):
                spans = maximal_spans(
                    automaton.matching_statistics(words, fragment.position), width
                )
            salt = (fragment.doc_hash + run_start // _PLACE_WORDS) % n_salts
            for matched, start, end in spans:
                if matched:
                    yield fragment.repeat(start, end)
                else:
                    unmatched = fragment.rest(words, start, end)
                    yield unmatched._replace(shard=shard ^ salt, divided=n_salts > 1)


def _joined(runs: np.ndarray, width: int) -> list[list[int]]:
    """Merge adjacent runs that are routed to the same shard."""
    is_adjacent = runs[1:, 0] == runs[:-1, 1] - width + 1
    breaks = ~(is_adjacent & (runs[1:, 2:] == runs[:-1, 2:]).all(axis=1))
    merged = runs[np.append(True, breaks)]
    merged[:, 1] = runs[np.append(breaks, True), 1]
    return merged.tolist()


def _match_in_shards(fragments: DataFrame, width: int) -> DataFrame:
    """Return the fragments' repeated spans, plus the unmatched windows of salted fragments."""

    def match_partition(rows: Iterable[tuple]) -> Iterator[_Fragment]:
        for automaton, shard_fragments in _iter_reference_shards(rows):
            for fragment in shard_fragments:
                if fragment.text is None:
                    yield fragment
                    continue
                words = fragment.text.split()
                match_lengths = automaton.matching_statistics(words, fragment.position)
                for matched, start, end in maximal_spans(match_lengths, width):
                    if matched:
                        yield fragment.repeat(start, end)
                    elif fragment.divided:
                        window_starts = range(start, end - width + 1)
                        yield from (
                            fragment.window(words, offset, width)
                            for offset in window_starts
                        )

    sharded = repartition_by_keys(fragments, "shard").sortWithinPartitions("shard")
    return map_rows(sharded, match_partition, _FRAGMENT_SCHEMA)


def _iter_reference_shards(
    rows: Iterable[tuple],
) -> Iterator[tuple[SuffixAutomaton, list[_Fragment]]]:
    """Pack fragments, sorted by ``shard``, into automata of about ``_SHARD_BYTES`` of text."""
    fragments, n_bytes = [], 0
    for _, group in groupby(map(_Fragment._make, rows), attrgetter("shard")):
        for fragment in dict.fromkeys(group):
            fragments.append(fragment)
            n_bytes += len(fragment.text or b" ")
        if n_bytes >= _SHARD_BYTES:
            yield _build_automaton(fragments), fragments
            fragments, n_bytes = [], 0
    yield _build_automaton(fragments), fragments


def _build_automaton(fragments: list[_Fragment]) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    for fragment in sorted(fragments, key=attrgetter(*DOC_KEY_COLUMNS, "start")):
        words = (fragment.text or b"").split()
        if not automaton.contains(words):
            automaton.add(words, fragment.position)
    return automaton


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the
    previous end.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    merged_spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    sorted_bounds = struct(
        sort_array("spans.start").alias("starts"), sort_array("spans.end").alias("ends")
    )
    return (
        spans.groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select(*DOC_KEY_COLUMNS, inline(array(sorted_bounds)))
        .select(*DOC_KEY_COLUMNS, merged_spans.alias("spans"))
    )


def _text_outside_spans(spans: Column, words: Column) -> Column:
    """Concatenate the words that are not covered by any span."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(words))
    kept_slices = zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return array_join(flatten(kept_slices), "")
