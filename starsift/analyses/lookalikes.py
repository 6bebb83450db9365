"""Detect accounts that rated nearly the same movies, a sign of rating manipulation.

A user's movie set is the set of movies they have rated. The ``shelf`` column identifies a distinct
movie set.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starsift.graph.overlap import build_user_movies
from starsift.operators.joins import skew_safe_join
from starsift.operators.ordering import running_total
from starsift.operators.pairs import co_occurrences
from starsift.operators.partitioning import repartition_by_keys, estimate_num_tasks
from starsift.operators.rows import union_inputs
from starsift.storage.scratch import materialize

MAX_CROWD = 64

_RUN_LENGTH = 10_000
# The most bands a single aggregation can compute without exceeding codegen limits.
_BANDS_PER_BATCH = 8


def lookalike_raters(
    ratings: DataFrame,
    min_similarity: float = 0.5,
    min_movies: int = 10,
    recall: float = 0.99,
    band_size: int = 4,
) -> DataFrame:
    """Find user pairs whose movie sets have a Jaccard similarity of at least ``min_similarity``.

    Identical sets are deduplicated before the search, so exact duplicates are always found and
    don't add to its cost. MinHash LSH (Broder, 1997) then generates candidate pairs, which are
    verified exactly. A pair at the threshold is found with probability ``recall``, and a more
    similar pair almost certainly. A larger ``band_size`` yields fewer false positives among the
    candidates but requires more hashes.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("min_similarity and recall must lie strictly between 0 and 1")
    user_movies = build_user_movies(ratings)
    users = _group_identical_users(user_movies, min_movies)
    canonical_users = users.filter(col("user_id") == col("shelf"))
    set_items = _cluster_by_movie_set(
        skew_safe_join(user_movies, canonical_users, "user_id", "inner").drop("user_id")
    )

    n_bands = math.log(1 - recall) / math.log(1 - min_similarity**band_size)
    buckets = _split_skewed_buckets(
        _find_lsh_collisions(set_items, n_bands, band_size), set_items, min_similarity
    )
    candidates = _generate_candidate_pairs(buckets, min_similarity)
    matches = _count_shared_movies(candidates, set_items).filter(
        col("similarity") >= min_similarity
    )

    set_users = users.select("shelf", "user_id")
    similar_pairs = skew_safe_join(
        matches, set_users.toDF("smaller", "first"), "smaller", "inner"
    )
    similar_pairs = skew_safe_join(
        similar_pairs, set_users.toDF("larger", "second"), "larger", "inner"
    )
    identical_pairs = co_occurrences(users, ["shelf", "size"], "user_id").withColumns(
        {"n_shared": col("size"), "similarity": lit(1.0)}
    )
    output_cols = [
        least("first", "second").alias("user_a"),
        greatest("first", "second").alias("user_b"),
        "n_shared",
        "similarity",
    ]
    return similar_pairs.select(*output_cols).unionByName(
        identical_pairs.select(*output_cols)
    )


def _group_identical_users(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Return the set ``size`` and set ID (``shelf``) of each user with at least ``min_movies``.

    The set ID is the smallest user ID among users with an identical movie set.
    """
    fingerprint = [bit_xor(xxhash64("movie_id", lit(seed))) for seed in range(2)]
    users = (
        user_movies.groupBy("user_id")
        .agg(count("*").alias("size"), array(*fingerprint).alias("fingerprint"))
        .filter(col("size") >= min_movies)
    )
    set_ids = users.groupBy("size", "fingerprint").agg(F.min("user_id").alias("shelf"))
    return materialize(
        skew_safe_join(users, set_ids, ["size", "fingerprint"]).drop("fingerprint")
    )


def _cluster_by_movie_set(set_items: DataFrame) -> DataFrame:
    """Co-locate each set's movies in bounded chunks so that its hashes can be combined map-side."""
    salt = pmod(xxhash64("movie_id"), ceil(col("size") / _RUN_LENGTH))
    return materialize(
        repartition_by_keys(set_items, "shelf", salt).sortWithinPartitions("shelf")
    )


def _find_lsh_collisions(
    set_items: DataFrame, n_bands: float, band_size: int
) -> DataFrame:
    """Return ``bucket, shelf, size`` for LSH buckets in which two or more sets match on a band.

    ``crowd`` is the number of sets in the bucket and ``smallest`` is their minimum size.

    A small set has far more hashes than movies, so its movies are sent to a single partition that
    computes its buckets. Most buckets are singletons, which are shuffled once and never persisted.
    """
    is_small = col("size") <= _RUN_LENGTH
    num_partitions = estimate_num_tasks(set_items.sparkSession, set_items.count())
    small_sets = set_items.filter(is_small).withColumn(
        "task", pmod(F.hash("shelf"), lit(num_partitions))
    )
    small_set_buckets = _compute_lsh_buckets(
        small_sets.repartitionById(num_partitions, "task"),
        ["task", "shelf"],
        n_bands,
        band_size,
    )
    # Only the first set per bucket and task has to be checked for collisions with other tasks.
    # The rest get separate window keys, so that no single task receives an entire hot bucket.
    task_window = Window.partitionBy("bucket", "task").orderBy("shelf")
    with_neighbours = small_set_buckets.select(
        "bucket",
        "shelf",
        lag("shelf").over(task_window).alias("previous"),
        lead("shelf").over(task_window).alias("next"),
    )
    large_set_buckets = _compute_lsh_buckets(
        set_items.filter(~is_small), ["shelf"], n_bands, band_size
    )
    collisions = materialize(
        with_neighbours.unionByName(large_set_buckets, allowMissingColumns=True)
        .withColumn("n_met", count("*").over(Window.partitionBy("bucket", "previous")))
        .filter((col("n_met") > 1) | coalesce("previous", "next").isNotNull())
        .select("bucket", "shelf")
    )
    buckets = skew_safe_join(
        collisions, set_items.select("shelf", "size").distinct(), "shelf"
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("size").alias("smallest")
    )
    return materialize(skew_safe_join(buckets, bucket_stats, "bucket"))


def _compute_lsh_buckets(
    set_items: DataFrame, keys: list[str], n_bands: float, band_size: int
) -> DataFrame:
    """Compute one LSH ``bucket`` per band for each movie set, identified by ``keys``."""
    batches = sequence(lit(1), lit(math.ceil(n_bands / _BANDS_PER_BATCH)))
    band_hashes = [
        xxhash64(
            *[
                F.min(xxhash64("hash", lit(seed)))
                for seed in range(start, start + band_size)
            ]
        )
        for start in range(0, _BANDS_PER_BATCH * band_size, band_size)
    ]
    return (
        set_items.withColumn("batch", explode(batches))
        .withColumn("hash", xxhash64("movie_id", "batch"))
        .groupBy(*keys, "batch")
        .agg(array(*band_hashes).alias("buckets"))
        .select(explode("buckets").alias("bucket"), *keys)
    )


def _split_skewed_buckets(
    buckets: DataFrame, set_items: DataFrame, min_similarity: float
) -> DataFrame:
    """Split oversized buckets caused by very popular movies, without losing any similar pairs.

    Uses prefix filtering (Xiao et al., 2008): similar sets still collide in the sub-bucket of the
    rarest movie they share. With movies ordered from rarest to most common, a set is not indexed
    under a movie once too few remain to reach ``min_similarity``. Buckets of true near-duplicates
    are left unsplit, since splitting them would only generate more comparisons.
    """
    is_skewed = col("crowd") > MAX_CROWD
    skewed_buckets = buckets.filter(is_skewed)
    if skewed_buckets.isEmpty():
        return buckets
    max_overlap = col("size") - col("rank") + 1
    max_similarity = max_overlap / (
        col("size") + greatest("smallest", max_overlap) - max_overlap
    )
    ranked_items = skew_safe_join(
        _rank_movies_by_rarity(set_items, skewed_buckets),
        skewed_buckets.drop("size"),
        "shelf",
        "inner",
    )
    prefix_items = materialize(ranked_items.filter(max_similarity >= min_similarity))
    unsplittable = (
        prefix_items.groupBy("bucket", "crowd", "movie_id")
        .agg(((count("*") / col("crowd")) ** 2).alias("work"))
        .groupBy("bucket")
        .agg(F.sum("work").alias("work"))
        .filter(col("work") >= 1)
    )
    sub_buckets = skew_safe_join(prefix_items, unsplittable, "bucket", "left_anti")
    sub_buckets = sub_buckets.withColumn(
        "bucket", xxhash64("bucket", "movie_id")
    ).select(*buckets.columns)
    unsplit_buckets = skew_safe_join(
        skewed_buckets, unsplittable, "bucket", "left_semi"
    )
    return materialize(
        union_inputs(buckets.filter(~is_skewed), unsplit_buckets, sub_buckets)
    )


def _rank_movies_by_rarity(set_items: DataFrame, target_sets: DataFrame) -> DataFrame:
    """Return the movies in ``target_sets`` with their ``rank`` within each set, rarest first."""
    movie_frequencies = set_items.groupBy("movie_id").agg(
        struct(count("*"), "movie_id").alias("order")
    )
    target_items = skew_safe_join(
        set_items, target_sets.select("shelf").distinct(), "shelf", "left_semi"
    )
    with_frequency = skew_safe_join(
        target_items, movie_frequencies, "movie_id"
    ).withColumn("one", lit(1))
    return running_total(with_frequency, ["shelf"], "order", "one", "rank").drop(
        "order", "one"
    )


def _generate_candidate_pairs(buckets: DataFrame, min_similarity: float) -> DataFrame:
    """Return distinct pairs of sets that share a bucket and whose size ratio allows a match."""
    members = buckets.withColumn("member", struct("size", "shelf"))
    smaller = least("first", "second")
    larger = greatest("first", "second")
    return (
        co_occurrences(members, ["bucket"], "member")
        .filter(smaller["size"] / larger["size"] >= min_similarity)
        .select(
            smaller["shelf"].alias("smaller"),
            larger["shelf"].alias("larger"),
            (smaller["size"] + larger["size"]).alias("sizes"),
        )
        .distinct()
    )


def _count_shared_movies(candidates: DataFrame, set_items: DataFrame) -> DataFrame:
    """Compute exact overlap and Jaccard similarity by probing the larger set with the smaller."""
    set_movies = set_items.select("shelf", "movie_id")
    probes = skew_safe_join(
        candidates, set_movies.toDF("smaller", "movie_id"), "smaller", "inner"
    )
    shared_movies = skew_safe_join(
        probes,
        set_movies.toDF("larger", "movie_id"),
        ["larger", "movie_id"],
        "left_semi",
    )
    n_shared = count("*")
    return shared_movies.groupBy("smaller", "larger", "sizes").agg(
        n_shared.alias("n_shared"),
        (n_shared / (col("sizes") - n_shared)).alias("similarity"),
    )
