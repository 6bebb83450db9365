"""Exact audience overlap counts for movie pairs.

A movie's audience is the set of users who rated it. Generating all pairs of a user's movies is
quadratic in their number, which is prohibitive for an account that rates everything. The most
active (heavy) users are therefore encoded as a bitmask per movie, and their contribution to each
count comes from intersecting two masks. Pairs for the other (light) users are generated in tiles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from starsift.graph.components import connected_components
from starsift.graph.prefixes import similar_pairs
from starsift.operators.joins import skew_safe_join
from starsift.operators.pairs import TILE_SIZE, both_ways, co_occurrences
from starsift.operators.partitioning import repartition_by_keys
from starsift.operators.ranking import top_k_per_group
from starsift.operators.rows import filter_ratings_with_user, union_inputs
from starsift.storage.scratch import materialize

# Minimum number of shared users for an overlap to be meaningful.
MIN_SHARED = 5

# The heaviest users are tracked as the bits of one signed 64-bit mask per movie.
_MASK_BITS = 63


def build_user_movies(ratings: DataFrame) -> DataFrame:
    """Materialize the distinct ``user_id, movie_id`` pairs in ``ratings``."""
    return materialize(
        filter_ratings_with_user(ratings).select("user_id", "movie_id").distinct()
    )


def compute_audience_overlaps(user_movies: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per unordered movie pair with at least ``min_shared`` users in common.

    ``user_movies`` is a materialized table of distinct ``user_id, movie_id`` rows. The result has
    ``movie_a, movie_b``, their audience sizes ``n_a, n_b``, ``n_shared``, and the Jaccard
    ``similarity`` of the two audiences.

    Each movie's ``min_shared - 1`` heaviest users are excluded from pair generation, since any
    qualifying pair still co-occurs for a lighter user (prefix filtering; Chaudhuri et al., 2006).
    """
    index = _AudienceIndex(
        user_movies, min_shared, list(_find_heavy_users(user_movies))
    )
    return index.pairs(n_set_aside=min_shared - 1)


def top_k_audience_overlaps(
    user_movies: DataFrame, min_shared: int, k: int
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by similarity, without enumerating all pairs.

    Neighbours are as defined by ``compute_audience_overlaps``, but no pairs are generated for
    heavy users. When movies share only heavy users, a smaller audience means a higher similarity,
    so for a given mask overlap only the few smallest movies can reach the top ``k``.
    """
    index = _AudienceIndex(
        user_movies, min_shared, _users_to_mask(user_movies, min_shared)
    )
    pair_keys = ["movie_id", "other_movie_id"]
    neighbours = symmetrize_pairs(index.pairs()).select(
        *pair_keys, "n_shared", "similarity"
    )
    if index.masks_can_link:
        heavy_neighbours = index.smallest_partners(index.mask_pairs(), k)
        # A pair sharing both heavy and light users appears twice; the higher count is the total.
        candidates = union_inputs(neighbours, heavy_neighbours).groupBy(*pair_keys)
        neighbours = candidates.agg(
            *[F.max(name).alias(name) for name in ("n_shared", "similarity")]
        )
    return top_k_per_group(neighbours, ["movie_id"], "similarity", "other_movie_id", k)


def build_similarity_edges(
    user_movies: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Build a sparse edge set with the same connected components as the full similarity graph.

    The full graph is ``compute_audience_overlaps`` filtered to ``min_similarity``. Pairs are
    generated only for light users, within prefixes sized by that threshold. If heavy users alone
    connect two movies, they also connect each of them to its smallest-audience neighbour, and the
    smallest-audience movies of the two masks to each other.

    Heavy users tend to merge nearly all their movies into one core component, which edges to a few
    hubs are enough to find. Masks whose movies are all in that core add no connectivity, so they
    aren't paired with each other.
    """
    index = _AudienceIndex(
        user_movies, min_shared, _users_to_mask(user_movies, min_shared)
    )
    edge_dfs = [index.light_links(min_similarity)]
    if index.masks_can_link:
        hub_edges, non_core_movies = index.core(min_similarity)
        mask_pairs = materialize(index.mask_pairs(non_core_movies))
        representatives = index.smallest_movies(1)
        mask_edges = skew_safe_join(
            mask_pairs, representatives.toDF("mask", "movie_id", "n_own"), "mask"
        )
        mask_edges = skew_safe_join(mask_edges, representatives, "other_mask")
        edge_dfs += [
            hub_edges,
            index.smallest_partners(mask_pairs, 1),
            mask_edges.withColumn(
                "similarity", _jaccard_similarity("n_own", "n_other")
            ),
        ]
    projected_dfs = [
        df.select("movie_id", "other_movie_id", "similarity") for df in edge_dfs
    ]
    return union_inputs(*projected_dfs).filter(col("similarity") >= min_similarity)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``movie_id, other_movie_id`` and ``n_own, n_other``."""
    return both_ways(
        pairs,
        movie_id=("movie_a", "movie_b"),
        other_movie_id=("movie_b", "movie_a"),
        n_own=("n_a", "n_b"),
        n_other=("n_b", "n_a"),
    ).drop("movie_a", "movie_b", "n_a", "n_b")


class _AudienceIndex:
    """The ``audience`` size and heavy-user ``mask`` of movies with ``min_shared`` or more users."""

    def __init__(self, user_movies: DataFrame, min_shared: int, heavy_users: list[str]):
        self.min_shared = min_shared
        self.masks_can_link = len(heavy_users) >= min_shared
        self.shelves = user_movies.withColumn("bit", _heavy_user_bit(heavy_users))
        self.movies = materialize(
            self.shelves.groupBy("movie_id")
            .agg(count("*").alias("audience"), bit_or("bit").alias("mask"))
            .filter(col("audience") >= min_shared)
            .withColumn("code", monotonically_increasing_id())
        )
        self.heavily_rated = self.movies.filter(bit_count("mask") >= min_shared)

    def pairs(self, n_set_aside: int = _MASK_BITS) -> DataFrame:
        """Return pairs that co-occur after skipping up to ``n_set_aside`` heavy users per movie."""
        is_light = col("bit") == 0
        n_heavier = bit_count(col("mask").bitwiseAND(col("bit") - 1))
        prefixes = (
            skew_safe_join(self.shelves, self.movies, "movie_id", "inner")
            .filter(is_light | (n_heavier >= n_set_aside))
            .withColumns(
                {"is_light": is_light, "movie": struct("code", "mask", "audience")}
            )
        )
        n_heavy = _count_common_bits("first.mask", "second.mask")
        pairs = (
            co_occurrences(prefixes, ["user_id", "is_light"], "movie")
            .groupBy(
                least("first.code", "second.code").alias("code_a"),
                greatest("first.code", "second.code").alias("code_b"),
            )
            .agg((count_if("is_light") + F.max(n_heavy)).alias("n_shared"))
            .filter(col("n_shared") >= self.min_shared)
        )
        movie_lookup = self.movies.select("code", "movie_id", "audience")
        for side in "ab":
            col_names = f"code_{side}", f"movie_{side}", f"n_{side}"
            pairs = skew_safe_join(pairs, movie_lookup.toDF(*col_names), col_names[0])
        similarity = _jaccard_similarity("n_a", "n_b").alias("similarity")
        return pairs.select("movie_a", "movie_b", "n_a", "n_b", "n_shared", similarity)

    def light_links(self, min_similarity: float) -> DataFrame:
        """Return ``movie_id, other_movie_id, similarity``, covering all edges needing a light user."""
        light_rows = skew_safe_join(
            self.shelves.filter(col("bit") == 0), self.movies, "movie_id", "inner"
        )
        edges = similar_pairs(light_rows, self.min_shared, min_similarity)
        for code_col, id_col in ("code_a", "movie_id"), ("code_b", "other_movie_id"):
            edges = skew_safe_join(
                edges,
                self.movies.select("code", "movie_id").toDF(code_col, id_col),
                code_col,
            )
        return edges

    def core(self, min_similarity: float) -> tuple[DataFrame, DataFrame]:
        """Return heavy-user edges to hubs, and the eligible movies outside the largest component.

        A heavy user's hub is their movie with the highest fraction of heavy users in its audience.
        """
        heavy_fraction = bit_count("mask") / col("audience")
        eligible = self.heavily_rated.filter(heavy_fraction >= min_similarity)
        movie_bits = eligible.withColumn(
            "bit", explode(sequence(lit(0), lit(_MASK_BITS - 1)))
        )
        movie_bits = movie_bits.filter(getbit("mask", "bit") == 1)
        hub_score = struct(heavy_fraction, "audience")
        hubs = top_k_per_group(
            movie_bits, ["bit"], hub_score, "movie_id", 1
        ).selectExpr(
            "bit",
            "movie_id AS other_movie_id",
            "mask AS other_mask",
            "audience AS n_other",
        )
        hub_edges = materialize(
            movie_bits.join(broadcast(hubs), "bit")
            .withColumn("n_shared", _count_common_bits("mask", "other_mask"))
            .withColumn("similarity", _jaccard_similarity("audience", "n_other"))
            .filter(
                (col("n_shared") >= self.min_shared)
                & (col("similarity") >= min_similarity)
            )
            .select("movie_id", "other_movie_id", "similarity")
            .distinct()
        )
        components = connected_components(hub_edges, "movie_id", "other_movie_id")
        largest = (
            components.groupBy("root").count().orderBy(desc("count"), "root").take(1)
        )
        members = components.filter(col("root").isin([root for root, _ in largest]))
        core_movies = members.select(
            explode(array("node", "root")).alias("movie_id")
        ).distinct()
        return hub_edges, eligible.join(core_movies, "movie_id", "left_anti")

    def mask_pairs(self, movies: DataFrame | None = None) -> DataFrame:
        """Return symmetric ``mask, other_mask, n_shared`` pairs sharing ``min_shared`` or more bits.

        If ``movies`` is given, at least one mask in each pair belongs to one of those movies.
        """
        all_masks = self.heavily_rated.select("mask").distinct()
        selected_masks = (
            all_masks if movies is None else movies.select("mask").distinct()
        )
        masks = materialize(selected_masks.withColumn("kind", lit("masks")))
        candidates = co_occurrences(masks, ["kind"], "mask").drop("kind")
        if movies is not None:
            candidates = candidates.union(
                _meetings(masks, all_masks.join(masks, "mask", "left_anti"))
            )
        overlapping = candidates.filter(
            _count_common_bits("first", "second") >= self.min_shared
        )
        symmetric = both_ways(
            overlapping, mask=("first", "second"), other_mask=("second", "first")
        )
        pairs = symmetric.select("mask", "other_mask").union(
            masks.select("mask", "mask")
        )
        return pairs.withColumn(
            "n_shared", _count_common_bits("mask", "other_mask").cast("bigint")
        )

    def smallest_movies(self, limit: int) -> DataFrame:
        """Return each mask's smallest-audience movies as ``other_mask, other_movie_id, n_other``."""
        smallest = top_k_per_group(
            self.heavily_rated, ["mask"], -col("audience"), "movie_id", limit
        )
        return smallest.select("mask", "movie_id", "audience").toDF(
            "other_mask", "other_movie_id", "n_other"
        )

    def smallest_partners(self, mask_pairs: DataFrame, k: int) -> DataFrame:
        """Return ``k`` or more smallest-audience neighbours per movie and shared heavy-user count."""
        candidates = skew_safe_join(
            mask_pairs, self.smallest_movies(k + 1), "other_mask"
        )
        group_keys = ["mask", "n_shared"]
        top_candidates = top_k_per_group(
            candidates, group_keys, -col("n_other"), "other_movie_id", k + 1
        )
        similarity = _jaccard_similarity("audience", "n_other").alias("similarity")
        return (
            skew_safe_join(self.heavily_rated, top_candidates, "mask", "inner")
            .filter(col("movie_id") != col("other_movie_id"))
            .select("movie_id", "other_movie_id", "n_shared", similarity)
        )


def _meetings(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Cross join two sets of masks into ``first, second``, splitting the small side into tiles."""
    n_tiles = max(math.ceil(small_df.count() / TILE_SIZE), 1)
    tile = pmod(F.hash("mask"), lit(n_tiles)).alias("tile")
    tiles = small_df.groupBy(tile).agg(collect_list("mask").alias("masks"))
    replicated = large_df.withColumn(
        "tile", explode(sequence(lit(0), lit(n_tiles - 1)))
    )
    joined = skew_safe_join(
        repartition_by_keys(replicated, "mask", "tile"), tiles, "tile", "inner"
    )
    return joined.select(explode("masks").alias("first"), col("mask").alias("second"))


def _count_common_bits(mask: str, other: str) -> Column:
    return bit_count(col(mask).bitwiseAND(col(other)))


def _jaccard_similarity(n_own: str, n_other: str) -> Column:
    return col("n_shared") / (col(n_own) + col(n_other) - col("n_shared"))


def _find_heavy_users(user_movies: DataFrame) -> dict[str, int]:
    """Map the ``_MASK_BITS`` most active users to their movie counts, in descending order."""
    ranked_users = (
        user_movies.groupBy("user_id").count().orderBy(desc("count"), "user_id")
    )
    return dict(map(tuple, ranked_users.take(_MASK_BITS)))


def _users_to_mask(user_movies: DataFrame, min_shared: int) -> list[str]:
    """Select the users to treat as heavy, most active first. This affects only performance.

    Fewer than ``min_shared`` users can't connect movies on their own, which avoids pairing masks.
    More are selected only if another user would generate more pairs than the table has rows.
    """
    movie_counts = _find_heavy_users(user_movies)
    users = list(movie_counts)
    n_default = max(min_shared - 1, 0)
    n_rows = user_movies.count()
    is_skewed = any(
        math.comb(movie_counts[user], 2) > n_rows for user in users[n_default:]
    )
    return users if is_skewed else users[:n_default]


def _heavy_user_bit(heavy_users: list[str]) -> Column:
    """Return the mask bit for ``user_id``: the lowest for the heaviest user, 0 for light users."""
    if not heavy_users:
        return lit(0).cast("bigint")
    bit_by_user = map_from_arrays(
        lit(heavy_users), lit([1 << rank for rank in range(len(heavy_users))])
    )
    user_id = col("user_id")
    return (
        when(user_id.isin(heavy_users), bit_by_user[user_id])
        .otherwise(0)
        .cast("bigint")
    )
