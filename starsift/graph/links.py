"""Edge tables that are partitioned and cached once for iterative graph algorithms."""

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starsift.storage.scratch import checkpoint, materialize

LINKS_PER_TASK = 4_000_000
# Keep broadcasts small: they go through the driver on every iteration.
MAX_BROADCAST_BYTES = 1 << 20

# Size of a broadcast row with one numeric value, excluding its id.
_ROW_BYTES = 48


class Links:
    """Edges partitioned by ``source_col`` and cached, so an iteration shuffles only node values.

    A hub (a source with more edges than the average partition) is salted across partitions, and
    its value is replicated for each salt. ``edges`` should be materialized, because Spark rereads
    it when an executor loses cached partitions. Use as a context manager to unpersist the cache
    on exit.
    """

    def __init__(self, edges: DataFrame, source_col: str):
        n_edges = edges.count()
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        self._source = source_col
        self._tasks = max(parallelism, math.ceil(n_edges / LINKS_PER_TASK))
        edges_per_task = max(1, math.ceil(n_edges / self._tasks))
        salt_counts = edges.groupBy(source_col).agg(
            ceil(count("*") / edges_per_task).alias("_slices")
        )
        hubs = checkpoint(salt_counts.filter(col("_slices") > 1))
        # Safe to broadcast: each hub exceeds edges_per_task, so there are fewer hubs than tasks.
        self._hubs = None if hubs.isEmpty() else broadcast(hubs)
        self._place = [source_col] if self._hubs is None else [source_col, "_slice"]
        if self._hubs is not None:
            # Hash the partition id too, so heavily duplicated rows don't all get the same salt.
            salt = pmod(xxhash64(*edges.columns, spark_partition_id()), "_slices")
            edges = self._with_slices(edges).withColumn("_slice", salt).drop("_slices")
        self.rows = self._dealt(edges)

    def __enter__(self) -> "Links":
        # Spark relies on a cached table's partitioning only once the cache is materialized.
        self.rows.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each edge to its source node's row in ``nodes``."""
        partitioned_nodes = self._dealt(self._for_each_slice(nodes)).hint(
            "shuffle_hash"
        )
        return self.rows.join(partitioned_nodes, self._place).drop("_slice")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, *self._place)

    def _for_each_slice(self, nodes: DataFrame) -> DataFrame:
        if self._hubs is None:
            return nodes
        salts = explode(sequence(lit(0), col("_slices") - 1))
        return self._with_slices(nodes).withColumn("_slice", salts).drop("_slices")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, self._source, "left").fillna(1, ["_slices"])


class _EdgeBlocks(Links):
    """Edges with their partition id in ``_block``, so other rows can be routed to them."""

    def by_source(self, df: DataFrame) -> GroupedData:
        """Group edge rows by source, without a shuffle unless a hub spans partitions."""
        return df.groupBy(self._source, *(["_block"] if self._hubs is None else []))

    def follow(self, nodes: DataFrame) -> DataFrame:
        partitioned_nodes = (
            nodes
            if "_block" in nodes.columns
            else self._dealt(self._for_each_slice(nodes))
        )
        return self._joined(partitioned_nodes, *self._place).drop("_slice")

    def meet(self, routed_df: DataFrame, key: str) -> DataFrame:
        """Join the edges to ``routed_df`` on ``key`` and ``_block``."""
        return self._joined(routed_df.repartitionById(self._tasks, "_block"), key)

    def _dealt(self, df: DataFrame) -> DataFrame:
        partition_id = pmod(F.hash(*self._place), lit(self._tasks))
        return df.withColumn("_block", partition_id).repartitionById(
            self._tasks, "_block"
        )

    def _joined(self, partitioned_df: DataFrame, *keys: str) -> DataFrame:
        return self.rows.join(partitioned_df.hint("shuffle_hash"), [*keys, "_block"])


class RatingGraph:
    """Bipartite graph of ``user_id`` and ``movie_id``, for message passing in both directions.

    Edges are partitioned by user, and each user's edges are aggregated within their partition. A
    movie's value is shuffled once to each partition that has an edge to it (Gonzalez et al.,
    2014). Movie values are broadcast instead only if they fit in ``MAX_BROADCAST_BYTES``.
    """

    def __init__(self, edges: DataFrame):
        movies = edges.select("movie_id").distinct()
        n_bytes = (
            movies.agg(F.sum(octet_length("movie_id") + _ROW_BYTES)).first()[0] or 0
        )
        self._is_small = n_bytes <= MAX_BROADCAST_BYTES
        self._blocks = _EdgeBlocks(edges, "user_id")
        self.rows = self._blocks.rows

    def __enter__(self) -> "RatingGraph":
        with ExitStack() as stack:
            stack.enter_context(self._blocks)
            if not self._is_small:
                routing_table = self.rows.groupBy("movie_id").agg(
                    collect_set("_block").alias("_route")
                )
                self._routes = stack.enter_context(
                    Links(materialize(routing_table), "movie_id")
                )
            self._caches = stack.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._caches.close()

    def from_movies(self, movies: DataFrame) -> DataFrame:
        """Join each edge to its movie's value. ``movies`` has one row per movie in the graph."""
        if self._is_small:
            return self.rows.join(broadcast(movies), "movie_id")
        routed_movies = self._routes.follow(movies).withColumn(
            "_block", explode("_route")
        )
        return self._blocks.meet(routed_movies.drop("_route"), "movie_id")

    def by_user(self, edges: DataFrame) -> GroupedData:
        """Group ``rows`` or a ``from_movies`` result by user, to build ``from_users`` input."""
        return self._blocks.by_source(edges)

    def from_users(self, users: DataFrame) -> DataFrame:
        """Join each edge to its user's row in ``users``."""
        return self._blocks.follow(users)
