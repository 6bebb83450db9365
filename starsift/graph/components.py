"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from starsift.operators.joins import skew_safe_join
from starsift.storage.scratch import materialize

# Spark estimates edge tables by compressed size, but a broadcast takes about 100 bytes per node.
_BROADCAST_LINKS = 1 << 15


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for each non-root node; ``root`` is its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never add
    edges, and collapse even a long chain in a logarithmic number of iterations. Broadcast joins
    are allowed only when the edge count shows that the graph is small.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    links = materialize(edges.select(*endpoints).filter(col("node") != col("root")))
    while not _is_star_forest(links):
        can_broadcast = links.count() <= _BROADCAST_LINKS
        for step in (_large_star, _small_star):
            links = step(links if can_broadcast else links.hint("merge"))
        links = materialize(links.distinct())
    return links


def _join_min_neighbours(links: DataFrame, of: str) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return skew_safe_join(links, min_neighbours.withColumnRenamed("node", of), of)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    new_root = coalesce("smallest", "root").alias("root")
    return _join_min_neighbours(links, of="root").select("node", new_root)


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = _join_min_neighbours(links, of="node")
    return joined.select(node.alias("node"), col("smallest").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = links.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    has_extra_edges = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.agg(has_extra_edges.alias("unsettled")).filter("unsettled").isEmpty()
    )
