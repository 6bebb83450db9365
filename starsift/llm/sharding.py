"""Write a corpus as size-balanced shards that cluster documents with similar metadata.

The shards are the leaves of a k-d tree built from a narrow projection of the metadata. Texts are
shuffled once, directly into their output files, and no Python runs on the executors.

The output directory contains ``documents/shard=N`` and ``files``, a manifest of each file's row
and byte counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from starsift.functions.columns import ColumnOrName
from starsift.llm.identity import temp_column_name
from starsift.llm.kd_tree import KdTree, build_tree
from starsift.operators.partitioning import get_shuffle_partitions
from starsift.storage.folders import Folder

_ID_BYTES = 8


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (zero if null) plus its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnOrName],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> KdTree:
    """Build a k-d tree that partitions ``docs`` by ``dimensions`` into shards of ``target_bytes``.

    Pass ``n_shards`` to fix the shard count instead. Rows with equal text and dimensions form a
    group, which is split only if it contains a median and is larger than both the largest document
    and 2% of a shard. The error in shard size is roughly bounded by the larger of those two.

    Nulls sort first in each dimension. Rows with equal id, text and dimensions are
    indistinguishable and stay together. Otherwise a shard is empty only if there are too few rows.
    """
    group_key = xxhash64("text")
    member_key = xxhash64("doc_id")
    return build_tree(
        docs, dimensions, document_size(), group_key, member_key, target_bytes, n_shards
    )


def write_shards(docs: DataFrame, tree: KdTree, path: str) -> None:
    """Write every row of ``docs`` to its shard, ordered within the shard by a hash of ``doc_id``.

    The output directory must not exist and is published atomically. Null, empty and very long
    texts and duplicate rows are written unchanged, as are all other columns except any named
    ``shard`` or ``slot``. Each shard is split evenly across tasks. Empty input gives one file with
    no rows.
    """
    spark = docs.sparkSession
    routed = tree.route(docs, "shard").drop("slot")
    n_buckets = math.ceil(get_shuffle_partitions(spark) / tree.n_leaves)
    id_hash = xxhash64("doc_id")
    bucket = shiftright((shiftright(id_hash, 32) + (1 << 31)) * n_buckets, 32)
    partition_id = (col("shard") * n_buckets + bucket).cast("int")
    partitioned = routed.repartitionById(tree.n_leaves * n_buckets, partition_id)
    ordered = partitioned.sortWithinPartitions("shard", id_hash, xxhash64("text"))
    with Folder(spark, path).publishing() as staging_dir:
        if docs.isEmpty():
            routed.drop("shard").write.parquet(f"{staging_dir}/documents/shard=0")
        else:
            ordered.write.parquet(f"{staging_dir}/documents", partitionBy="shard")
        _build_manifest(spark.read.parquet(f"{staging_dir}/documents")).write.parquet(
            f"{staging_dir}/files"
        )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents with their ``shard`` and ``slot``, a contiguous 0-based index per shard.

    Filters on ``shard`` use partition pruning. The manifest is broadcast, since it has at most one
    row per shard and per write task regardless of corpus size.
    """
    docs = spark.read.parquet(f"{path}/documents")
    file_col = temp_column_name()
    first_slot_col = temp_column_name()
    metadata = docs.metadataColumn("_metadata")
    indexed = docs.withColumns(
        {"slot": metadata["row_index"], file_col: metadata["file_name"]}
    )
    manifest = spark.read.parquet(f"{path}/files").select("shard", "file", "first_slot")
    return (
        indexed.join(
            broadcast(manifest.toDF("shard", file_col, first_slot_col)),
            ["shard", file_col],
        )
        .withColumn("slot", col("slot") + col(first_slot_col))
        .drop(file_col, first_slot_col)
    )


def _build_manifest(docs: DataFrame) -> DataFrame:
    file_name = docs.metadataColumn("_metadata")["file_name"].alias("file")
    file_stats = (
        docs.select("shard", file_name, document_size().alias("size"))
        .groupBy("shard", "file")
        .agg(count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
    )
    write_order = Window.partitionBy("shard").orderBy(length("file"), "file")
    return file_stats.withColumn(
        "first_slot", F.sum("n_rows").over(write_order) - col("n_rows")
    )
