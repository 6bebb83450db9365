"""Align a corpus's tokens across two tokenizers, to transfer labels or embeddings between them.

An id pair's count is the number of documents in which tokens with those ids overlap. Most links
are exact matches (``twins``): ids with identical bytes. A lookup array maps each A id to its exact
match, so each task counts those links in a single vocabulary-sized vector. Only the remaining
links, from irregular groups, are shuffled as pairs, after map-side aggregation.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from starsift.llm.identity import temp_column_name
from starsift.llm.tasks import (
    make_batch_udf,
    map_batches,
    iter_slices,
    store_step,
    to_valid_utf8,
)
from starsift.llm.token_pairs import Links, TokenizerPair
from starsift.operators.joins import skew_safe_join
from starsift.session import distribute_package

_ID_COLUMNS = ("a_ids", "b_ids")
_SCORE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Two integers are packed into one key as ``high * _PAIR_KEY_BASE + low``.
_PAIR_KEY_BASE = 1 << 32
_BATCH_BYTES = 1 << 19
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of linked id pairs.

    ``twins`` holds the exact matches, indexed by A id. ``others`` holds the irregular pairs.
    """

    tokenizers: TokenizerPair
    twins: np.ndarray
    others: DataFrame

    def table(self) -> DataFrame:
        """Return ``a_id, b_id, n_docs`` for every id pair linked in at least one document."""
        a_ids = np.flatnonzero(self.twins)
        rows = pa.table(
            [a_ids, self.tokenizers.twins[a_ids], self.twins[a_ids]],
            self.others.columns,
        )
        return self.others.union(self.others.sparkSession.createDataFrame(rows))

    def highest(self) -> np.ndarray:
        """Return the maximum pair count for each A id."""
        max_counts_df = self.others.groupBy("a_id").max("n_docs")
        return np.maximum(self.twins, _to_dense_vector(max_counts_df, len(self.twins)))


def encode_with_both_tokenizers(
    docs: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Add or replace ``a_ids`` and ``b_ids``: both encodings of ``text`` with a leading space.

    The ids are packed as binary; use ``format_token_groups`` to render them. Special tokens are
    treated as plain text. The ids are empty if the text is null or empty, or if either encoding
    does not round-trip, as with B for U+2581. All rows and other columns are preserved. A task
    needs about 30 bytes of memory per byte of its longest text. Materialize the result if it will
    be read more than once.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return_type = "a_ids binary, b_ids binary"
    ids_col = temp_column_name()
    encode_udf = make_batch_udf(
        lambda texts: tokenizers_bc.value.encode(texts), return_type, _BATCH_BYTES
    )
    encoded_df = docs.withColumn(ids_col, encode_udf(to_valid_utf8()))
    return encoded_df.withColumns(
        {name: col(ids_col)[name] for name in _ID_COLUMNS}
    ).drop(ids_col)


def apply_link_kernel(
    tokenizers: TokenizerPair,
    kernel: Callable[[TokenizerPair, Links], pa.Array],
    return_type: str,
) -> Column:
    """Return a column that applies ``kernel`` to batches of links from ``a_ids`` and ``b_ids``."""
    spark = SparkSession.active()
    distribute_package(spark)
    tokenizers_bc = spark.sparkContext.broadcast(tokenizers)

    def apply(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        pair = tokenizers_bc.value
        return pa.concat_arrays(
            [kernel(pair, links) for links in _iter_links(pair, a_ids, b_ids)]
        )

    return arrow_udf(apply, return_type)(*_ID_COLUMNS)


def format_token_groups(tokenizers: TokenizerPair) -> Column:
    """Format each ``encode_with_both_tokenizers`` row's alignment as ``a1,a2|b1;a3|b2,b3``.

    Rows without tokens produce an empty string.
    """
    return apply_link_kernel(
        tokenizers,
        lambda pair, links: pair.spell_groups(links).cast(pa.string()),
        "string",
    )


def count_links(encoded_df: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count the ``encode_with_both_tokenizers`` rows that link each id pair, duplicates included."""
    tokenizers_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizers)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pair = tokenizers_bc.value
        return _count_partition_links(
            pair,
            (links for batch in batches for links in _iter_links(pair, *batch.columns)),
        )

    schema = "twins array<long>, pair long, n long"
    partials_df = store_step(
        map_batches(encoded_df.select(*_ID_COLUMNS), count_partition, schema)
    )
    exact_df = partials_df.select(posexplode("twins").alias("a_id", "n")).filter(
        "n > 0"
    )
    totals_df = (
        partials_df.filter("pair is not null")
        .groupBy("pair")
        .agg(F.sum("n").alias("n_docs"))
    )
    irregular_df = totals_df.selectExpr(
        f"pair div {_PAIR_KEY_BASE} AS a_id",
        f"pair % {_PAIR_KEY_BASE} AS b_id",
        "n_docs",
    )
    exact_counts = _to_dense_vector(
        exact_df.groupBy("a_id").sum("n"), len(tokenizers.twins)
    )
    return LinkCounts(tokenizers, exact_counts, store_step(irregular_df))


def score_links(
    encoded_df: DataFrame, counts: LinkCounts, max_broadcast: int = 1 << 21
) -> DataFrame:
    """Replace the ids from ``encode_with_both_tokenizers`` with alignment frequency metrics.

    The metrics are the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``count_sum``
    (the sum of the links' pair counts) and ``n_best`` (the number of links with the maximum count
    for their A id, including ties). Pairs missing from ``counts`` contribute to neither of the last
    two. Rows without tokens get zeros, existing columns with these names are replaced, and empty
    input produces empty output.

    Counts are broadcast for at most ``max_broadcast`` of the most frequent irregular pairs. The
    remaining pairs are looked up with a join, which they are too rare to skew.
    """
    frequent_pairs, has_rare_pairs = _collect_frequent_pairs(
        counts.others, max_broadcast
    )
    sc = encoded_df.sparkSession.sparkContext
    counts_bc = sc.broadcast((counts.twins, counts.highest(), *frequent_pairs))

    def score_batch(pair: TokenizerPair, links: Links) -> pa.Array:
        return _score_known_links(pair, links, *counts_bc.value)

    fields = [f"{name} long" for name in _SCORE_COLUMNS]
    return_type = ", ".join([*fields, "rare array<struct<pair: long, highest: long>>"])
    scores_col = temp_column_name()
    scored_df = encoded_df.withColumn(
        scores_col, apply_link_kernel(counts.tokenizers, score_batch, return_type)
    )
    scored_df = scored_df.drop(*_ID_COLUMNS)
    if has_rare_pairs:
        scored_df = _add_rare_link_scores(scored_df, scores_col, counts.others)
    return scored_df.withColumns(
        {name: col(scores_col)[name] for name in _SCORE_COLUMNS}
    ).drop(scores_col)


def _iter_links(
    tokenizers: TokenizerPair, a_ids: pa.Array, b_ids: pa.Array
) -> Iterator[Links]:
    for row_slice in iter_slices(a_ids, _BATCH_BYTES // 2):
        yield tokenizers.links(a_ids[row_slice], b_ids[row_slice])


def _pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) * _PAIR_KEY_BASE + low


def _pair_key_column() -> Column:
    return (col("a_id") * _PAIR_KEY_BASE + col("b_id")).alias("pair")


def _to_dense_vector(df: DataFrame, n_ids: int) -> np.ndarray:
    ids, values = df.toArrow().columns
    vector = np.zeros(n_ids, np.int64)
    vector[ids.to_numpy()] = values.to_numpy()
    return vector


def _document_frequencies(
    codes: np.ndarray, doc_indices: np.ndarray, n_codes: int
) -> np.ndarray:
    """Return the number of distinct documents that contain each code."""
    keys = np.sort(_pack_pair_keys(doc_indices, codes))
    return np.bincount(
        keys[np.diff(keys, prepend=-1) > 0] & (_PAIR_KEY_BASE - 1), minlength=n_codes
    )


def _count_partition_links(
    tokenizers: TokenizerPair, link_batches: Iterable[Links]
) -> Iterator[list]:
    """Yield a partition's ``pair, n`` rows for irregular links, then its ``twins`` count vector."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("pair", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def flush_counts(partial_counts: list[pa.Table]) -> Iterator[list]:
        for batch in (
            merge_counts(partial_counts).to_batches() if partial_counts else ()
        ):
            yield [
                pa.nulls(len(batch), pa.list_(pa.int64())),
                batch["pair"],
                batch["n"],
            ]

    exact_counts = np.zeros(len(tokenizers.twins), np.int64)
    buffer = []
    for links in link_batches:
        doc_indices = links.texts()
        is_exact = tokenizers.twins[links.a] == links.b
        exact_counts += _document_frequencies(
            links.a[is_exact], doc_indices[is_exact], len(exact_counts)
        )
        pairs = pa.array(
            _pack_pair_keys(links.a, links.b)[~is_exact]
        ).dictionary_encode()
        n_docs = _document_frequencies(
            pairs.indices.to_numpy(), doc_indices[~is_exact], len(pairs.dictionary)
        )
        buffer.append(pa.table({"pair": pairs.dictionary, "n": n_docs}))
        if sum(map(len, buffer)) > _PAIR_BATCH_SIZE:
            yield from flush_counts(buffer)
            buffer = []
    yield from flush_counts(buffer)
    yield [[exact_counts], [None], [None]]


def _collect_frequent_pairs(
    irregular_df: DataFrame, limit: int
) -> tuple[list[np.ndarray], bool]:
    """Return up to ``limit`` of the most frequent pairs with counts, and whether any were omitted.

    Pairs are selected in whole buckets by the bit length of their counts, and sorted by key. The
    first entry is a sentinel with key -1 and count 0.
    """
    bucket = length(F.bin("n_docs"))
    bucket_sizes = dict(irregular_df.groupBy(bucket).count().collect())
    buckets_desc = sorted(bucket_sizes, reverse=True)
    within_limit = np.cumsum([bucket_sizes[bits] for bits in buckets_desc]) <= limit
    frequent_df = irregular_df.filter(
        bucket.isin(buckets_desc[: within_limit.sum()])
    ).select(_pair_key_column(), "n_docs")
    pairs, counts = frequent_df.toArrow().sort_by("pair").columns
    return [
        np.append(-1, pairs.to_numpy()),
        np.append(0, counts.to_numpy()),
    ], not within_limit.all()


def _score_known_links(
    tokenizers: TokenizerPair,
    links: Links,
    exact_counts: np.ndarray,
    max_counts: np.ndarray,
    known_pairs: np.ndarray,
    known_counts: np.ndarray,
) -> pa.Array:
    """Score each text from the broadcast counts, listing links with unknown counts in ``rare``."""
    irregular = np.flatnonzero(tokenizers.twins[links.a] != links.b)
    pairs = _pack_pair_keys(links.a, links.b)
    encoded_pairs = pa.array(pairs[irregular]).dictionary_encode()
    lookup_keys = encoded_pairs.dictionary.to_numpy()
    positions = np.searchsorted(known_pairs, lookup_keys, "right") - 1
    counts = exact_counts[links.a]
    best_counts = max_counts[links.a]
    lookup_counts = np.where(
        known_pairs[positions] == lookup_keys, known_counts[positions], 0
    )
    counts[irregular] = lookup_counts[encoded_pairs.indices.to_numpy()]

    unknown = irregular[counts[irregular] == 0]
    rare_links = pa.StructArray.from_arrays(
        [pairs[unknown], best_counts[unknown]], ["pair", "highest"]
    )
    fields = {
        "n_a": links.totals(links.new_a),
        "n_b": links.totals(links.new_b),
        "n_groups": links.totals(links.new_a & links.new_b),
        "n_links": np.diff(links.bounds),
        "n_best": links.totals((counts == best_counts) & (counts > 0)),
        "count_sum": links.totals(counts),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(unknown, links.bounds), rare_links
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _add_rare_link_scores(
    scored_df: DataFrame, scores_col: str, irregular_df: DataFrame
) -> DataFrame:
    """Join the ``rare`` links to their counts and add the results to the ``scores_col`` struct."""
    row_id_col = temp_column_name()
    rare_scores_col = temp_column_name()
    indexed_df = store_step(
        scored_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    rare_df = indexed_df.select(row_id_col, inline(col(scores_col)["rare"]))
    rare_counts_df = skew_safe_join(
        rare_df, irregular_df.select(_pair_key_column(), "n_docs"), "pair", "inner"
    )
    n_best = count_if(col("n_docs") == col("highest")).alias("n_best")
    rare_scores = struct(n_best, F.sum("n_docs").alias("count_sum")).alias(
        rare_scores_col
    )
    scores = col(scores_col)
    for name in "n_best", "count_sum":
        scores = scores.withField(
            name, scores[name] + coalesce(col(rare_scores_col)[name], lit(0))
        )
    joined_df = indexed_df.join(
        rare_counts_df.groupBy(row_id_col).agg(rare_scores), row_id_col, "left"
    )
    return joined_df.withColumn(scores_col, scores).drop(row_id_col, rare_scores_col)
