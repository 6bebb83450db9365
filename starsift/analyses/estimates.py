"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    count,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from starsift.functions.dates import utc_month
from starsift.operators.joins import attach_audience, explode_distinct_genres
from starsift.operators.pairs import co_occurrences
from starsift.operators.rows import (
    filter_ratings_with_user,
    drop_blank,
    filter_liked_ratings,
)
from starsift.operators.text import explode_clean_words
from starsift.storage.scratch import checkpoint

# Sketches with 2 ** 14 entries estimate distinct counts with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
ALL_TIME = "all"


def monthly_genre_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and a HyperLogLog sketch of ``raters`` per genre and UTC month."""
    dated_ratings = filter_ratings_with_user(ratings).filter(
        F.col("rated_at").isNotNull()
    )
    events = dated_ratings.select(
        "movie_id",
        utc_month("rated_at").alias("month_start"),
        _hash_non_null("user_id").alias("rater"),
    )
    rater_sketch = hll_sketch_agg("rater", HLL_LG_CONFIG_K).alias("raters")
    by_genre_month = explode_distinct_genres(events, movies).groupBy(
        "genre", "month_start"
    )
    return by_genre_month.agg(count("*").alias("n_ratings"), rater_sketch)


def genre_audience(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre, for each month and for all time (``all``).

    Takes the output of ``monthly_genre_audiences``. Multiple sketches for the same month, such as
    one per ingested batch, are merged.
    """
    periods = array(date_format("month_start", "yyyy-MM"), lit(ALL_TIME))
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("genre", "period_name")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
        )
    )


def audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate, for each genre pair, how many users like a movie in either genre and in both.

    Compares one theta sketch per genre, which avoids generating genre pairs for each user.
    """
    likes = filter_liked_ratings(ratings).select(
        "movie_id", _hash_non_null("user_id").alias("fan")
    )
    sketches = checkpoint(
        explode_distinct_genres(likes, movies)
        .groupBy("genre", _salt_key())
        .agg(theta_sketch_agg("fan", HLL_LG_CONFIG_K).alias("fans"))
        .groupBy("genre")
        .agg(theta_union_agg("fans", HLL_LG_CONFIG_K).alias("fans"))
        .select(lit("genres").alias("kind"), struct("genre", "fans").alias("audience"))
    )
    union_size = theta_sketch_estimate(
        theta_union("first.fans", "second.fans", HLL_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("first.fans", "second.fans")
    )
    return co_occurrences(sketches, ["kind"], "audience", tile_size=16).select(
        least("first.genre", "second.genre").alias("genre_a"),
        greatest("first.genre", "second.genre").alias("genre_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def rater_quantiles(
    ratings: DataFrame, users: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 of per-user mean ratings for each gender and age band."""
    user_means = (
        filter_ratings_with_user(ratings)
        .groupBy("user_id")
        .agg(avg("rating").alias("mean"))
    )
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "mean", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        attach_audience(user_means, users)
        .groupBy("gender", "age_band")
        .agg(
            count("*").alias("n_users"),
            *[
                quantiles[index].alias(f"mean_p{p}")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def dominant_words(
    reviews: DataFrame, stopwords: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: all words above ``min_share`` of occurrences and none below half of it.

    The frequent-items sketch tracks ``20 / min_share`` words regardless of vocabulary size. Its
    error is less than ``0.25 * min_share`` of the total, so a ``0.75 * min_share`` threshold is safe.
    """
    max_items_tracked = lit(int(20 / min_share))
    k = lit(int(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "word", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_words = call_function("approx_top_k_estimate", "sketch", k)
    candidates = (
        explode_clean_words(reviews, [], stopwords)
        .groupBy(_salt_key())
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("corpus"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(top_words).alias("word", "approx_n"), "n_total")
    )
    return candidates.filter(F.col("approx_n") > 0.75 * min_share * F.col("n_total"))


def vocabulary_sizes(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return exact row and word counts and approximate distinct words and reviews per category."""
    labelled = drop_blank(reviews, ["category"])
    review_stats = labelled.groupBy("category").agg(
        count("*").alias("n_rows"),
        _approx_distinct_count("review_id").alias("approx_reviews"),
    )
    word_stats = (
        explode_clean_words(labelled, ["category"], stopwords)
        .groupBy("category")
        .agg(
            count("*").alias("n_words"),
            _approx_distinct_count("word").alias("approx_distinct_words"),
        )
    )
    stats = review_stats.join(word_stats, "category", "left").fillna(0)
    return stats.select(
        "category", "n_rows", "n_words", "approx_distinct_words", "approx_reviews"
    )


def _salt_key() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges every task's sketches."""
    return (spark_partition_id() % 256).alias("lane")


def _hash_non_null(col: str) -> Column:
    # Hash first because sketches ignore empty strings, which are valid IDs here.
    return when(F.col(col).isNotNull(), xxhash64(col))


def _approx_distinct_count(col: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(_hash_non_null(col), HLL_LG_CONFIG_K))
