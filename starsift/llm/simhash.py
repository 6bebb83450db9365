"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from starsift.functions.columns import ColumnOrName
from starsift.graph.components import connected_components
from starsift.llm.hamming_search import BITS, find_spanning_edges, unpack
from starsift.llm.identity import (
    DOC_KEY_COLUMNS,
    join_document_results,
    document_key,
    temp_column_name,
)
from starsift.llm.tasks import make_batch_udf, store_step, to_valid_utf8
from starsift.llm.words import to_byte_strings
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import repartition_by_keys

_SEED = 42
_SHINGLES_AT_ONCE = (1 << 16) - 1


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's fingerprint: the bits set in over half of its word shingles' XXH64 hashes.

    Only A-Z are lowercased. Every occurrence of a shingle counts, a text shorter than
    ``shingle_words`` is a single shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return make_batch_udf(partial(_compute_fingerprints, shingle_words), "long")(
        to_valid_utf8(text)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are connected when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Null and
    blank texts are treated like any other, and duplicate rows are preserved. Sharing an id does not
    connect documents, and a component with only null ids has a null ``component_id``. Other columns
    are ignored, and empty input gives empty output. A task needs about 10 bytes of memory per byte
    of its longest text.
    """
    fingerprints, representatives = _compute_duplicate_groups(
        docs, shingle_words, max_distance
    )
    component_id = col("leader.doc_id").alias("component_id")
    return skew_safe_join(fingerprints, representatives, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash. Only
    rows with a duplicate id and text are sorted for tie-breaking. Empty input gives empty output.
    """
    fingerprints, representatives = _compute_duplicate_groups(
        docs, shingle_words, max_distance
    )
    keys_to_keep = representatives.filter("fingerprint = leader.fingerprint").select(
        "leader.*"
    )
    keys_to_keep = keys_to_keep.select(*DOC_KEY_COLUMNS, lit(True).alias("leads"))
    key_counts = (
        fingerprints.groupBy(*DOC_KEY_COLUMNS)
        .count()
        .join(keys_to_keep, list(DOC_KEY_COLUMNS), "left")
    )
    duplicate_keys = store_step(key_counts.filter("leads is null or count > 1"))
    *key_cols, temp_col = (temp_column_name() for _ in range(len(DOC_KEY_COLUMNS) + 1))
    unique_docs = join_document_results(docs, duplicate_keys, temp_col, "left_anti")
    if (tied_keys := duplicate_keys.filter("leads")).isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, tied_keys, temp_col, "left_semi")
        .withColumn(temp_col, xxhash64(struct("*").cast("string")))
        .withColumns(dict(zip(key_cols, document_key())))
        .withColumn(
            temp_col, row_number().over(Window.partitionBy(*key_cols).orderBy(temp_col))
        )
        .filter(col(temp_col) == 1)
        .drop(*key_cols, temp_col)
    )


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's representative row.

    The representative is the first row of the fingerprint's group. The root and representative
    tables grow with the corpus and take several times their estimated size when broadcast, so they
    are hinted to use sort-merge joins, both here and wherever the second result is joined.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store_step(docs.select(*document_key(), "doc_id", fingerprint))
    first_rows = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("*")).alias("leader")
    )
    distinct_fingerprints = store_step(
        repartition_by_keys(first_rows, xxhash64("fingerprint"))
    )

    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance), "one", "other"
    )
    roots = roots.withColumnRenamed("node", "fingerprint").hint("merge")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    first_per_root = (
        with_roots.groupBy("root").agg(F.min("leader").alias("leader")).hint("merge")
    )
    representatives = skew_safe_join(
        with_roots.drop("leader"), first_per_root, "root", "inner"
    ).drop("root")
    return fingerprints, representatives.hint("merge")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(to_byte_strings(texts)):
        words = text.lower().split()
        shifted = [
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
            bit_counts += unpack(chunk).sum(axis=0, dtype=np.uint16)
            n_shingles += len(chunk)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
