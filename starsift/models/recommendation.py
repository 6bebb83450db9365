"""Movie recommendations from implicit-feedback matrix factorization (ALS)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from starsift.graph.overlap import build_user_movies
from starsift.models.factor_search import find_top_k_movies
from starsift.operators.joins import skew_safe_join
from starsift.operators.ordering import number_rows
from starsift.operators.partitioning import repartition_by_keys
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.rows import union_inputs
from starsift.session import distribute_package
from starsift.storage.scratch import materialize

# Score each user block one movie page at a time, so row size is bounded for any history or table.
_PAGE = 8192
_BLOCK = 2048


def recommend_movies(
    ratings: DataFrame,
    k: int = TOP_K,
    min_movies: int = 5,
    n_factors: int = 8,
    factor_weight: float = 0.3,
    reg_param: float = 0.2,
) -> DataFrame:
    """Rank the top ``k`` unrated movies for each user with at least ``min_movies`` rated movies.

    Ratings are treated as implicit feedback (Hu et al., 2008) and factorized into ``n_factors``
    non-negative latent factors. A movie's score is the fraction of all users who rated it, plus
    ``factor_weight`` times the inner product of the movie and user factors. The result is the exact
    top ``k`` over all movies, with ties broken by popularity and then by lowest id. A user gets
    fewer than ``k`` recommendations only when fewer than ``k`` unrated movies remain.

    The most popular pages of movies give each user an initial top ``k``. Later pages are searched
    only if their upper bound could improve on it. Within a page, movies with similar factors share
    their own bound, which prunes most of them even when all are equally popular.
    """
    user_movies = build_user_movies(ratings)
    users = number_rows(user_movies.groupBy("user_id").count(), ["user_id"], "user")
    popularity = user_movies.groupBy("movie_id").agg(
        (count("*") / users.count()).alias("popularity")
    )
    ranked_movies = number_rows(popularity, [desc("popularity"), "movie_id"], "item")
    rated = skew_safe_join(
        skew_safe_join(user_movies, users, "user_id"), ranked_movies, "movie_id"
    )
    rated = materialize(rated.select("user", "item", "count"))
    if rated.isEmpty():
        return user_movies.select("user_id", lit(1).alias("place"), "movie_id")

    als = ALS(
        rank=n_factors,
        maxIter=8,
        regParam=reg_param,
        implicitPrefs=True,
        nonnegative=True,
        seed=0,
    ).setNumBlocks(ratings.sparkSession.sparkContext.defaultParallelism)
    model = als.fit(rated.withColumn("rating", lit(1.0)))

    # Model popularity as an extra factor with the same weight for every user.
    weighted_factors = transform("features", lambda x: x.cast("double") * factor_weight)
    is_active = col("count") >= min_movies
    # For a user with n rated movies, the n + k most popular include at least k unrated ones.
    last_page = _page_id(col("count") + k)
    active_users = users.filter(is_active)
    user_factors = materialize(
        active_users.join(model.userFactors.toDF("user", "features"), "user").select(
            "user",
            "user_id",
            array_prepend(weighted_factors, 1.0).alias("likings"),
            last_page.alias("last_page"),
        )
    )
    item_vector = array_prepend(
        col("features").cast("array<double>"), col("popularity")
    )
    movies = materialize(
        ranked_movies.join(model.itemFactors.toDF("item", "features"), "item").select(
            _page_id(col("item")).alias("page"), "item", item_vector.alias("appeals")
        )
    )

    top_pages = user_factors.withColumn("page", explode(sequence(lit(0), "last_page")))
    seen = rated.filter(is_active)
    in_top_pages = _page_id(col("item")) <= last_page
    scored = materialize(
        _top_k_per_page(top_pages, movies, seen.filter(in_top_pages), k)
    )
    candidate_pages = materialize(
        _find_candidate_pages(user_factors, scored, movies, k)
    )
    if not candidate_pages.isEmpty():
        user_pages = candidate_pages.select(
            "user", "likings", explode("pages").alias("page")
        )
        scored = union_inputs(
            scored, _top_k_per_page(user_pages, movies, seen.filter(~in_top_pages), k)
        )
    top_k = top_k_per_group(scored, ["user"], "score", "item", k)
    recommendations = skew_safe_join(
        top_k.join(user_factors, "user"), ranked_movies, "item", "inner"
    )
    return recommendations.select("user_id", "place", "movie_id")


def _page_id(item: Column) -> Column:
    return floor((item - 1) / _PAGE)


def _find_candidate_pages(
    user_factors: DataFrame, initial_scores: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return, per user, the ranges of remaining ``pages`` that could beat their ``k``-th score.

    Pages are grouped into tiers that double in size, so there are a few dozen tiers at most. A
    tier's factor ranges give an upper bound on its scores. The bound must be strictly higher,
    because ties go to the earlier page.
    """
    tier = (length(F.bin(col("page") + 1)) - 1).alias("tier")
    factors = movies.select(
        tier, "page", posexplode("appeals").alias("taste", "appeal")
    )
    tier_stats = factors.groupBy("tier", "taste").agg(
        F.min("appeal").alias("low"),
        F.max("appeal").alias("high"),
        F.min("page").alias("start"),
        F.max("page").alias("end"),
    )
    ranges = sort_array(collect_list(struct("taste", "low", "high")))
    tiers = tier_stats.groupBy("start", "end").agg(ranges.alias("ranges"))

    ranked = top_k_per_group(initial_scores, ["user"], "score", "item", k)
    kth_scores = ranked.filter(col("place") == k).select("user", "score")
    terms = zip_with(
        "likings", "ranges", lambda x, r: greatest(x * r["low"], x * r["high"])
    )
    upper_bound = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    is_candidate = (col("end") > col("last_page")) & (upper_bound > col("score"))
    candidates = user_factors.join(kth_scores, "user").join(
        broadcast(tiers), is_candidate
    )
    pages = sequence(greatest("start", col("last_page") + 1), "end")
    return candidates.select("user", "likings", pages.alias("pages"))


def _top_k_per_page(
    user_pages: DataFrame, movies: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Return ``user, item, score`` for the top ``k`` unrated movies of each user-page pair."""
    distribute_package(user_pages.sparkSession)
    by_page = rated.groupBy("user", _page_id(col("item")).alias("page"))
    seen_items = by_page.agg(collect_list("item").alias("seen"))
    user_pages = user_pages.join(seen_items, ["user", "page"], "left")
    user_struct = struct(col("user").cast("long").alias("user"), "likings", "seen")
    blocks = user_pages.groupBy("page", floor(col("user") / _BLOCK).alias("block")).agg(
        collect_list(user_struct).alias("visitors")
    )
    movie_struct = struct(col("item").cast("long").alias("item"), "appeals")
    pages = movies.groupBy("page").agg(
        sort_array(collect_list(movie_struct)).alias("movies")
    )
    tiles = repartition_by_keys(
        skew_safe_join(blocks, pages, "page", "inner"), xxhash64("page", "block")
    )
    schema = "user long, item long, score double"
    return tiles.select("visitors", "movies").mapInArrow(
        lambda batches: _search_tiles(batches, k), schema
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for user_block, page in (tile for batch in batches for tile in zip(*batch.columns)):
        users, user_factors, seen = user_block.values.flatten()
        items, item_factors = page.values.flatten()
        user_indices = np.arange(len(users)).repeat(
            seen.value_lengths().fill_null(0).to_numpy()
        )
        is_rated = np.zeros((len(users), len(items)), bool)
        is_rated[
            user_indices, items.to_numpy().searchsorted(seen.flatten().to_numpy())
        ] = True
        top_k = find_top_k_movies(
            _to_matrix(user_factors), _to_matrix(item_factors), is_rated, k
        )
        row, rank = np.nonzero(top_k.scores > -np.inf)
        columns = [
            users.take(row),
            items.take(top_k.movies[row, rank]),
            top_k.scores[row, rank],
        ]
        yield pa.record_batch(columns, ["user", "item", "score"])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
