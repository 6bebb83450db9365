"""Set similarity join on movie audiences, using prefix filtering to prune candidate pairs.

A similarity threshold and two audience sizes determine the overlap that two movies require. Each
audience is ordered from its least to its most active user, and a suffix of half that overlap is
dropped. Qualifying pairs still share the other half within the remaining prefixes (prefix
filtering with a count; Wang et al., 2012). The most active users sort last in every audience, so
they are pruned most often. The few undecided candidates are verified against full audiences.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    shiftright,
    struct,
)

from starsift.operators.joins import skew_safe_join
from starsift.operators.pairs import pairs_within_reach
from starsift.storage.scratch import materialize


def similar_pairs(
    audiences: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return ``code_a, code_b, similarity`` for pairs meeting both thresholds, smaller movie first.

    ``audiences`` has one row per movie and light ``user_id``, with the movie's ``code``, total
    ``audience`` size and heavy-user ``mask``. A pair may be omitted only if it qualifies through
    heavy users alone. Counting stops once a pair is known to qualify, so the returned similarity
    is a lower bound.
    """
    # Filter with a slightly lower threshold so that rounding errors can't drop a borderline pair.
    relaxed_threshold = max(min_similarity * (1 - 1e-9), 1e-18)
    overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    size_sum = col("n_a") + col("n_b")
    required_overlap = greatest(lit(min_shared), ceil(overlap_ratio * size_sum))
    suffix_length = shiftright(required_overlap, 1)
    n_shared = col("n_light") + col("n_heavy")
    similarity = (n_shared / (size_sum - n_shared)).alias("similarity")
    is_match = (n_shared >= min_shared) & (similarity >= min_similarity)

    ranked_users = _order_users_by_activity(audiences)
    max_required = 2 * col("remaining") - 1
    size = col("audience")
    max_other_size = (
        least(max_required / overlap_ratio - size, size / relaxed_threshold) + 0.5
    ).alias("reach")
    movie = struct(
        size.alias("size"), "code", max_other_size, "mask", "remaining"
    ).alias("movie")
    prefixes = ranked_users.filter(
        (max_required >= min_shared) & (max_required >= relaxed_threshold * size)
    )
    candidates = materialize(
        pairs_within_reach(prefixes.select("user_id", movie), ["user_id"], "movie")
        .withColumns({"code_a": col("first.code"), "n_a": col("first.size")})
        .withColumns({"code_b": col("second.code"), "n_b": col("second.size")})
        .filter(least("first.remaining", "second.remaining") > suffix_length)
        .withColumn(
            "n_heavy", bit_count(col("first.mask").bitwiseAND(col("second.mask")))
        )
        .groupBy("code_a", "code_b", "n_a", "n_b", "n_heavy")
        .agg(count("*").alias("n_light"))
        .filter(col("n_light") + greatest("n_heavy", suffix_length) >= required_overlap)
    )
    verified = _count_shared_light_users(
        candidates.filter(~is_match).drop("n_light"), ranked_users
    )
    return (
        candidates.unionByName(verified)
        .filter(is_match)
        .select("code_a", "code_b", similarity)
    )


def _order_users_by_activity(audiences: DataFrame) -> DataFrame:
    """Keep the rows of users with more than one movie, and add a ``remaining`` count to each.

    ``remaining`` counts the movie's users who rated at least as many movies, including heavy
    users. It comes from a cumulative histogram, which avoids sorting a popular movie's audience.
    """
    movie_counts = (
        audiences.groupBy("user_id").agg(count("*").alias("shelf")).filter("shelf > 1")
    )
    with_activity = skew_safe_join(audiences, movie_counts, "user_id", "inner")
    activity_window = Window.partitionBy("code").orderBy(desc("shelf"))
    histogram = with_activity.groupBy("code", "shelf").count()
    cumulative = histogram.select(
        "code", "shelf", F.sum("count").over(activity_window).alias("tail")
    )
    remaining = (col("tail") + bit_count("mask")).alias("remaining")
    ranked = skew_safe_join(with_activity, cumulative, ["code", "shelf"], "inner")
    return materialize(ranked.select("user_id", "code", "mask", "audience", remaining))


def _count_shared_light_users(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    """Add each pair's exact ``n_light`` by looking up the smaller movie's users in the larger."""
    users = audiences.select("user_id", "code")
    probe_rows = skew_safe_join(
        users.toDF("user_id", "code_a"), pairs, "code_a", "inner"
    )
    shared = skew_safe_join(
        probe_rows, users.toDF("user_id", "code_b"), ["user_id", "code_b"], "left_semi"
    )
    return shared.groupBy(*pairs.columns).agg(count("*").alias("n_light"))
