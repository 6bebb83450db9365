"""Document keys and join helpers that handle null or duplicate document ids."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from starsift.operators.joins import skew_safe_join

DOC_KEY_COLUMNS = ("doc_order", "doc_hash")

_MAX_LONG = (1 << 63) - 1
_BROADCAST_THRESHOLD_BYTES = 32 << 20


def document_key() -> list[Column]:
    """Return non-null expressions for ``DOC_KEY_COLUMNS`` that sort by ``doc_id``, nulls last.

    Rows with the same id and text share a key. Rows with the same id but different text are
    distinct documents, ordered by hash.
    """
    doc_id = col("doc_id").cast("long")
    key_exprs = coalesce(doc_id, lit(_MAX_LONG)), xxhash64(
        doc_id, col("text").cast("string")
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, DOC_KEY_COLUMNS)]


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``results``, packing the non-key result columns into struct ``output_col``.

    ``results`` should be materialized and unique on ``DOC_KEY_COLUMNS``. It is broadcast if its
    JSON-encoded size is at most 32 MB, so document text is shuffled only above that threshold.
    """
    (n_bytes,) = results.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    join_keys = [temp_column_name() for _ in DOC_KEY_COLUMNS]
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key())))
    result_struct = struct(
        *[name for name in results.columns if name not in DOC_KEY_COLUMNS]
    )
    lookup_df = results.select(*DOC_KEY_COLUMNS, result_struct).toDF(
        *join_keys, output_col
    )
    lookup_df = (
        broadcast(lookup_df)
        if (n_bytes or 0) <= _BROADCAST_THRESHOLD_BYTES
        else lookup_df
    )
    return skew_safe_join(keyed_docs, lookup_df, join_keys, how).drop(*join_keys)
