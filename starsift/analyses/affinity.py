"""Movie similarity, clustering, frequent itemsets and centrality based on shared users."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from starsift.graph.components import connected_components
from starsift.graph.links import RatingGraph
from starsift.graph.overlap import (
    MIN_SHARED,
    build_similarity_edges,
    top_k_audience_overlaps,
    symmetrize_pairs,
    compute_audience_overlaps,
    build_user_movies,
)
from starsift.graph.solver import solve
from starsift.operators.joins import skew_safe_join
from starsift.operators.ranking import TOP_K
from starsift.operators.rows import filter_liked_ratings, union_inputs
from starsift.storage.scratch import checkpoint, materialize


def similar_movies(
    ratings: DataFrame, k: int = TOP_K, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return the top ``k`` similar movies per movie, requiring ``min_shared`` users in common.

    ``similarity`` is the Jaccard index: users who rated both divided by users who rated either.
    """
    top_k = top_k_audience_overlaps(build_user_movies(ratings), min_shared, k)
    return top_k.select("movie_id", "place", "other_movie_id", "n_shared", "similarity")


def movie_audience_groups(
    ratings: DataFrame, min_shared: int = MIN_SHARED, min_similarity: float = 0.1
) -> DataFrame:
    """Group movies into connected components by audience overlap, keyed by smallest movie ID."""
    user_movies = build_user_movies(ratings)
    edges = build_similarity_edges(user_movies, min_shared, min_similarity)
    roots = connected_components(edges, "movie_id", "other_movie_id").toDF(
        "movie_id", "group_id"
    )
    sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    with_roots = (
        user_movies.select("movie_id").distinct().join(roots, "movie_id", "left")
    )
    movie_groups = with_roots.withColumn("group_id", coalesce("group_id", "movie_id"))
    return skew_safe_join(movie_groups, sizes, "group_id").fillna(1, ["group_size"])


def frequent_movie_sets(
    ratings: DataFrame, min_fans: int = 10, min_share: float = 0.0005
) -> DataFrame:
    """Mine frequent itemsets of two or more liked movies.

    An itemset must be liked by at least ``min_fans`` users and by at least ``min_share`` of the
    users who like any movie.

    Itemsets are extended one movie at a time from their least frequent item, as in Eclat (Zaki,
    2000), and only along frequent pairs. A user who likes every movie therefore adds one row per
    candidate itemset, and a user's likes never have to be collected in one place.
    """
    likes = build_user_movies(filter_liked_ratings(ratings))
    n_users = likes.select("user_id").distinct().count()
    min_support = max(min_fans, math.ceil(n_users * Fraction(str(min_share))))
    is_rarer_first = struct("n_own", "movie_id") < struct("n_other", "other_movie_id")
    frequent_pairs = materialize(
        symmetrize_pairs(compute_audience_overlaps(likes, min_support))
        .filter(is_rarer_first)
        .select("movie_id", col("other_movie_id").alias("next"), "n_shared")
    )
    members = array("movie_id", "next").alias("members")
    levels = [frequent_pairs.select(members, col("n_shared").alias("n_fans"))]
    user_itemsets = _extend_itemsets(
        likes.withColumn("members", array("movie_id")), frequent_pairs, likes
    )
    while not levels[-1].isEmpty():
        user_itemsets = materialize(
            _extend_itemsets(user_itemsets, frequent_pairs, likes)
        )
        support_counts = user_itemsets.groupBy("members").agg(
            count("*").alias("n_fans")
        )
        levels.append(checkpoint(support_counts.filter(col("n_fans") >= min_support)))
        user_itemsets = skew_safe_join(
            user_itemsets, levels[-1], "members", "left_semi"
        )
    return union_inputs(*levels).select(
        sort_array("members").alias("movie_ids"),
        size("members").alias("set_size"),
        "n_fans",
        try_divide("n_fans", lit(n_users)).alias("fan_share"),
    )


def movie_walk_rank(ratings: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each liked movie on the bipartite user-movie graph.

    With probability ``damping`` the random walk moves to a user who likes the current movie and
    then to a movie that user likes; otherwise it teleports to any liked movie. Dividing the scores
    by each movie's degree (``n_fans``) makes the linear system symmetric.
    """
    likes = build_user_movies(filter_liked_ratings(ratings))
    degrees = checkpoint(likes.groupBy("movie_id").agg(count("*").alias("n_fans")))
    with RatingGraph(likes) as graph:

        def propagate(normalized_ranks: DataFrame) -> DataFrame:
            contribution = (damping * avg("value")).alias("value")
            user_contributions = graph.by_user(graph.from_movies(normalized_ranks)).agg(
                contribution
            )
            return graph.from_users(user_contributions).select("movie_id", "value")

        linear_system = degrees.withColumns(
            {"diagonal": col("n_fans"), "target": lit(1 - damping)}
        )
        normalized_ranks = solve(linear_system, "movie_id", propagate)
    score = col("solution") * col("n_fans") / degrees.agg(count("*")).scalar()
    return degrees.join(normalized_ranks, "movie_id").select(
        "movie_id", "n_fans", score.alias("score")
    )


def _extend_itemsets(
    user_itemsets: DataFrame, frequent_pairs: DataFrame, likes: DataFrame
) -> DataFrame:
    """Extend each user's itemsets by one liked movie. ``movie_id`` is an itemset's last item."""
    candidates = skew_safe_join(
        user_itemsets, frequent_pairs, "movie_id", "inner"
    ).select(
        "user_id",
        col("next").alias("movie_id"),
        array_append("members", col("next")).alias("members"),
    )
    return skew_safe_join(candidates, likes, ["user_id", "movie_id"], "left_semi")
