"""Keyword ranking with TextRank on the word co-occurrence graph (Mihalcea and Tarau, 2004)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from starsift.graph.links import Links
from starsift.graph.solver import solve
from starsift.operators.aggregates import sum_by
from starsift.operators.joins import skew_safe_join
from starsift.operators.pairs import both_ways
from starsift.operators.rows import drop_blank
from starsift.operators.text import with_clean_words, word_pair_counts
from starsift.storage.scratch import materialize


def category_keyword_rank(
    reviews: DataFrame, stopwords: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the TextRank score of each word in each category's co-occurrence graph.

    With probability ``damping`` the random walk moves to a neighbouring word, weighted by
    co-occurrence count; otherwise it teleports to any word in the category's graph.

    Dividing the scores by each word's weighted degree (``strength``) makes the linear system
    symmetric. It is solved for all categories at once, and expressing it over two steps of the walk
    halves the number of solver iterations.
    """
    vertices, edges = _build_word_graph(
        with_clean_words(drop_blank(reviews, ["category"]), stopwords)
    )
    value = col("value")
    strength = col("strength")
    reset_prob = 1 - damping

    def propagate(out_edges: DataFrame, normalized_rank: Column) -> DataFrame:
        contribution = (damping * col("n") * normalized_rank).alias("value")
        return out_edges.select(col("neighbour").alias("node"), contribution)

    with Links(edges, "node") as graph:

        def propagate_two_hops(normalized_ranks: DataFrame) -> DataFrame:
            first_hop = sum_by(
                propagate(graph.follow(normalized_ranks), value), ["node"]
            )
            return propagate(graph.follow(first_hop), value / strength)

        reset_contributions = vertices.join(
            sum_by(propagate(graph.rows, reset_prob / strength), ["node"]), "node"
        )
        linear_system = reset_contributions.withColumns(
            {"diagonal": strength, "target": reset_prob + value}
        )
        solution = vertices.join(
            solve(linear_system, "node", propagate_two_hops), "node"
        )

    vertex_counts = vertices.groupBy("category").agg(count("*").alias("n_words"))
    score = (col("solution") * strength / col("n_words")).alias("score")
    return skew_safe_join(solution, vertex_counts, "category").select(
        "category", "word", "n_neighbours", score
    )


def _build_word_graph(cleaned_reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build each category's co-occurrence graph as vertices with IDs and edges in both directions.

    An edge's weight ``n`` is the co-occurrence count of its two words, and a vertex's ``strength``
    is the sum of its edge weights. Words with no edges are omitted.
    """
    pair_cols = ("first_word", "second_word")
    vertex_keys = ["category", "word"]
    pairs = word_pair_counts(cleaned_reviews, ["category"]).filter(
        col(pair_cols[0]) != col(pair_cols[1])
    )
    directed_pairs = both_ways(pairs, word=pair_cols, other=pair_cols[::-1]).drop(
        *pair_cols
    )
    edges = materialize(sum_by(directed_pairs, [*vertex_keys, "other"]))
    vertices = materialize(
        edges.groupBy(*vertex_keys)
        .agg(count("*").alias("n_neighbours"), F.sum("n").alias("strength"))
        .withColumn("node", monotonically_increasing_id())
    )
    dst_vertices = vertices.select(*vertex_keys, "node").toDF(
        "category", "other", "neighbour"
    )
    indexed_edges = skew_safe_join(
        skew_safe_join(edges, vertices, vertex_keys),
        dst_vertices,
        ["category", "other"],
    )
    return vertices, materialize(
        indexed_edges.select("node", "neighbour", "n", "strength")
    )
