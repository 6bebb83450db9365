"""Approximate maximum inner product search over a sharded index, with one graph per shard.

Vectors are hash-partitioned into shards by id and value, which also spreads out duplicate vectors
with different ids. A search scores about the same number of vectors regardless of graph size, so
shards are as large as the memory budget allows. The index is a regular table with one row per node,
and can be persisted and reused. Every query block is run against every shard, and the top results
from each shard are merged.

Graphs are built on the inverted vectors ``x / |x|**2`` (Zhou et al., 2019). Their Euclidean
neighbours provide the edges that inner product search needs, regardless of the vectors' norms.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from starsift.llm.neighbour_graph import NeighbourGraph, beam_search, build_graph
from starsift.llm.tasks import store_step
from starsift.llm.words import sizes_to_offsets, enumerate_groups, to_list_array
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import get_shuffle_partitions
from starsift.session import distribute_package

DEGREE, BUILD_BEAM, SEARCH_BEAM = 64, 64, 256

_QUERY_BATCH_SIZE = 128

_INDEX_SCHEMA = (
    "dims int, shard int, node int, vec_ids array<long>, vector {}, edges array<int>, "
    "is_entry boolean"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors_df: DataFrame,
    shard_bytes: int = 100 << 20,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
    alpha: float = 1.2,
) -> DataFrame:
    """Index all valid ``vec_id, embedding`` rows and return the materialized index.

    Each shard holds up to about ``shard_bytes``, at four bytes per component and per edge, and its
    task needs about four times that much memory. Increase the search beam width if you raise it.

    Rows are skipped if the id is null, or if the vector is null, zero or contains null or
    non-finite values. Identical vectors in a shard share a node, and duplicate rows are dropped.
    Vectors with different dimensions are indexed separately. Other columns are ignored, and empty
    input produces an empty index.
    """
    distribute_package(vectors_df.sparkSession)
    valid_df = _filter_valid_vectors(vectors_df)
    n_shards = count("*") * (col("dims") + degree) * 4 / shard_bytes
    sharded_df = skew_safe_join(
        valid_df,
        _partition_counts_by_dims(valid_df, n_shards, "n_shards"),
        "dims",
        "inner",
    ).select("dims", _hash_partition_id("n_shards").alias("shard"), "vec_id", "vector")

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, degree, beam, alpha)

    by_shard = _dealt(sharded_df.distinct(), col("shard"), "dims", "shard")
    return store_step(
        by_shard.applyInArrow(
            build_shard, _INDEX_SCHEMA.format(dict(valid_df.dtypes)["vector"])
        )
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    beam: int = SEARCH_BEAM,
    block_size: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` matches found for each query as ``query_id, rank, vec_id, score``.

    ``queries_df`` has the same columns and validity rules as the input to ``build_index``. A query
    never matches its own id or a vector with different dimensions. Scores are exact inner products
    in double precision, and ties are broken by the smaller id. An id with several vectors is ranked
    by its highest score. Blocks hold up to about ``block_size`` queries, or fewer if cores would
    otherwise be idle.
    """
    distribute_package(index_df.sparkSession)
    valid_df = _filter_valid_vectors(queries_df).distinct()
    shard_counts_df = index_df.groupBy("dims").agg(
        (F.max("shard") + 1).alias("n_shards")
    )
    counts_df = shard_counts_df.join(valid_df.groupBy("dims").count(), "dims")
    n_cores = index_df.sparkSession.sparkContext.defaultParallelism
    min_blocks = least(n_cores / col("n_shards"), col("count") / _QUERY_BATCH_SIZE)
    n_blocks = ceil(greatest(col("count") / block_size, min_blocks)).cast("int")
    grid_df = store_step(
        counts_df.select("dims", "n_shards", n_blocks.alias("n_blocks"))
    )
    replicated_queries_df = skew_safe_join(valid_df, grid_df, "dims", "inner").select(
        "*",
        _explode_partition_ids("n_shards", "shard"),
        _hash_partition_id("n_blocks").alias("block"),
    )
    replicated_index_df = skew_safe_join(index_df, grid_df, "dims", "inner").select(
        "*", _explode_partition_ids("n_blocks", "block")
    )
    group_id = col("shard").cast("long") * col("n_blocks") + col("block")
    grouping_args = group_id, "dims", "shard", "block"

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        search_batch = partial(_IndexShard(shard).find, k=k, beam=max(beam, 2 * k))
        return pa.concat_tables(map(search_batch, block.to_batches(_QUERY_BATCH_SIZE)))

    candidates_df = (
        _dealt(replicated_index_df, *grouping_args)
        .cogroup(_dealt(replicated_queries_df, *grouping_args))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    is_valid = isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return vectors_df.filter(is_valid).select(
        size(vector).alias("dims"), col("vec_id").cast("long"), vector.alias("vector")
    )


def _dealt(df: DataFrame, group_id: Column, *keys: str) -> GroupedData:
    """Group by ``keys``, partitioning round-robin by ``group_id`` to avoid hash collision skew."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(group_id + col("dims"), lit(n_partitions)).cast("int")
    assigned_df = df.withColumn("task", partition_id).drop("n_shards", "n_blocks")
    return assigned_df.repartitionById(n_partitions, "task").groupBy("task", *keys)


def _partition_counts_by_dims(
    df: DataFrame, count_expr: Column, output_col: str
) -> DataFrame:
    return df.groupBy("dims").agg(ceil(count_expr).cast("int").alias(output_col))


def _hash_partition_id(count_col: str) -> Column:
    return pmod(F.hash("vec_id", "vector"), col(count_col))


def _explode_partition_ids(count_col: str, output_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1)).alias(output_col)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaled so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _build_shard_index(
    shard: pa.Table, degree: int, beam: int, alpha: float
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    vectors, inverse, counts = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    inverted = _scale_to_float32(vectors)
    inverted /= np.maximum((inverted * inverted).sum(axis=1, keepdims=True), 1e-24)
    graph = build_graph(inverted, degree, beam, alpha)
    nodes = np.arange(len(vectors), dtype=np.int32)
    columns = {
        "dims": shard["dims"][: len(nodes)],
        "shard": shard["shard"][: len(nodes)],
        "node": nodes,
        "vec_ids": pa.ListArray.from_arrays(
            sizes_to_offsets(counts), ids[np.lexsort([ids, inverse.ravel()])]
        ),
        "vector": to_list_array(vectors),
        "edges": to_list_array(graph.edges),
        "is_entry": np.isin(nodes, graph.entries),
    }
    return pa.table(columns)


class _IndexShard:
    """One index shard, loaded into NumPy arrays for searching."""

    def __init__(self, shard: pa.Table):
        order = np.argsort(shard["node"].to_numpy())
        self._vectors = _to_matrix(shard["vector"])[order]
        self._points = _scale_to_float32(self._vectors)
        entries = np.sort(shard["node"].filter(shard["is_entry"]).to_numpy())
        self._graph = NeighbourGraph(_to_matrix(shard["edges"])[order], entries)
        ids_by_node = shard["vec_ids"].take(order).combine_chunks()
        self._ids = ids_by_node.flatten().to_numpy()
        self._bounds = sizes_to_offsets(ids_by_node.value_lengths())

    def find(self, queries: pa.RecordBatch, k: int, beam: int) -> pa.Table:
        """Return each query's top ``k`` ids among the nodes in its final beam."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"]).astype(float)
        candidates = beam_search(
            self._graph, self._points, _scale_to_float32(query_vectors, axis=1), beam
        ).nodes
        top_k = [
            self._best(*query, k) for query in zip(query_ids, query_vectors, candidates)
        ]
        ids, scores = zip(*top_k)
        result_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_SEARCH_RESULT_SCHEMA,
        )

    def _best(
        self, query_id: int, query: np.ndarray, nodes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = nodes[nodes >= 0]
        starts = self._bounds[nodes]
        # A node's ids are sorted and share a score, so only the first k can rank. Read one extra
        # in case the query's own id is among them.
        node_idx, offset = enumerate_groups(
            np.minimum(self._bounds[nodes + 1] - starts, k + 1)
        )
        ids = self._ids[starts[node_idx] + offset]
        scores = (self._vectors[nodes] * query).sum(1)[node_idx]
        order = np.lexsort([ids, -scores])
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        order = order[ids[order] != query_id][:k]
        return ids[order], scores[order]
