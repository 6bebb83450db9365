"""Rating and word trends over time. Days and months are based on event time in UTC.

All windows run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lit,
    months_between,
    unix_date,
    year,
)

from starsift.analyses.ratings import explode_genres
from starsift.functions.dates import utc_date, utc_month
from starsift.functions.numbers import lift
from starsift.operators.aggregates import (
    pooled_rating_columns,
    rating_totals,
    sum_by,
    with_avg_rating,
)
from starsift.operators.joins import skew_safe_join
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.rows import filter_ratings_with_user, filter_valid_ratings
from starsift.operators.text import clean_word_counts
from starsift.storage.scratch import checkpoint


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's monthly, trailing three-month and cumulative mean rating."""
    month = utc_month("rated_at").alias("month_start")
    totals = explode_genres(
        rating_totals(_valid_dated_ratings(ratings), ["movie_id", month]), movies
    )
    monthly = with_avg_rating(sum_by(totals.drop("movie_id"), ["genre", "month_start"]))
    month_index = 12 * year("month_start") + F.month("month_start")
    window = Window.partitionBy("genre").orderBy(month_index)
    return monthly.select(
        "genre",
        "month_start",
        "n_ratings",
        "avg_rating",
        _mean_over_window(window.rangeBetween(-2, 0)).alias("avg_3_months"),
        _mean_over_window(window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "avg_to_date"
        ),
    )


def rater_cohorts(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention and mean rating for user cohorts defined by first rating month."""
    dated = _valid_dated_ratings(filter_ratings_with_user(ratings))
    monthly = rating_totals(dated, ["user_id", utc_month("rated_at").alias("month")])
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = monthly.withColumn("cohort_month", first_month).groupBy(
        "cohort_month", months_since
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return cohorts.agg(count("*").alias("n_active"), *pooled_rating_columns()).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (col("n_active") / cohort_size).alias("retention"),
        "n_ratings",
        "avg_rating",
    )


def rating_bursts(
    ratings: DataFrame, lookback_days: int = 28, factor: int = 5, min_count: int = 10
) -> DataFrame:
    """Find the days on which a movie's rating count exceeds ``factor`` times its baseline.

    A day needs at least ``min_count`` ratings to qualify. The baseline is the mean daily count
    over the preceding ``lookback_days``, including days without ratings.
    """
    daily = rating_totals(
        _valid_dated_ratings(ratings),
        ["movie_id", utc_date("rated_at").alias("rated_on")],
    )
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("rated_on"))
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    with_baseline = with_avg_rating(daily).select(
        "movie_id",
        "rated_on",
        "n_ratings",
        "avg_rating",
        coalesce(F.sum("n_ratings").over(lookback_window), lit(0)).alias("n_before"),
        _mean_over_window(lookback_window).alias("avg_before"),
    )
    n_ratings = col("n_ratings")
    exceeds_threshold = lookback_days * n_ratings > factor * col("n_before")
    return with_baseline.filter((n_ratings >= min_count) & exceeds_threshold)


def monthly_rising_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = TOP_K, min_count: int = 5
) -> DataFrame:
    """Return each month's top ``k`` words by month-over-month growth in relative frequency.

    The previous month's count uses add-one smoothing, so that a new word has a finite ``growth``.
    """
    dated = reviews.filter(col("posted_at").isNotNull())
    with_month = dated.withColumn("month_start", utc_month("posted_at"))
    counts = checkpoint(clean_word_counts(with_month, ["month_start"], stopwords))
    next_month = add_months("month_start", 1).alias("month_start")
    lagged_counts = counts.select(next_month, "word", col("n").alias("n_before"))
    combined = counts.unionByName(lagged_counts, allowMissingColumns=True).fillna(0)
    monthly_totals = (
        combined.groupBy("month_start")
        .agg(F.sum("n").alias("volume"), F.sum("n_before").alias("volume_before"))
        .filter(col("volume_before") > 0)
    )
    candidates = sum_by(combined, ["month_start", "word"]).filter(
        col("n") >= max(min_count, 1)
    )
    smoothed_before = col("n_before") + 1
    top_words = top_k_per_group(
        candidates, ["month_start"], col("n") / smoothed_before, "word", k
    )
    growth = lift("n", "volume_before", smoothed_before, "volume").alias("growth")
    return skew_safe_join(top_words, monthly_totals, "month_start", "inner").select(
        "month_start", "place", "word", "n", "n_before", growth
    )


def _valid_dated_ratings(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(ratings).filter(col("rated_at").isNotNull())


def _mean_over_window(window: WindowSpec) -> Column:
    return F.sum("rating_sum").over(window) / F.sum("n_ratings").over(window)
