"""Review sentiment analyses based on the aspect, category and sentiment labels, not the text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    row_number,
    struct,
    try_divide,
    when,
)

from starsift.functions.dates import utc_date
from starsift.functions.numbers import lift
from starsift.functions.strings import trim_and_lower, or_empty, trimmed
from starsift.operators.aggregates import segment_counts
from starsift.operators.joins import skew_safe_join
from starsift.operators.pairs import co_occurrences
from starsift.operators.ranking import top_aspect_agg
from starsift.operators.rows import POLARITIES, drop_blank, filter_polar_reviews
from starsift.storage.scratch import materialize


def aspect_category_sentiment(reviews: DataFrame) -> DataFrame:
    """Count rows by sentiment and distinct reviews over a cube of aspect and category.

    Subtotal rows have an empty string in the rolled-up columns.
    """
    dimensions = ["aspect", "category"]
    labelled = drop_blank(reviews, dimensions).withColumns(
        {p: _has_sentiment(p) for p in POLARITIES}
    )
    n_positive = count_if("positive")
    n_negative = count_if("negative")
    cube = labelled.cube(*dimensions).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        (F.count("*") - n_positive - n_negative).alias("n_other"),
        count_distinct("review_id").alias("n_reviews"),
        try_divide(n_positive, n_positive + n_negative).alias("positive_share"),
    )
    return cube.fillna("", dimensions)


def hotel_aspect_leaders(reviews: DataFrame) -> DataFrame:
    """Return each hotel's top aspect by positive row count and by negative row count."""
    polar_reviews = filter_polar_reviews(
        reviews.filter(col("hotel_id").isNotNull()), "aspect"
    )
    counts = segment_counts(
        polar_reviews, ["hotel_id", "aspect"], "sentiment", POLARITIES
    )
    top_positive = top_aspect_agg("n_positive")
    top_negative = top_aspect_agg("n_negative")
    return counts.groupBy("hotel_id").agg(
        top_positive["aspect"].alias("praised_aspect"),
        top_positive["n"].alias("n_praised"),
        top_negative["aspect"].alias("criticised_aspect"),
        top_negative["n"].alias("n_criticised"),
    )


def hotel_turning_points(reviews: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find the strongest change point, as a UTC date, in each hotel's share of negative rows.

    A candidate date splits the hotel's positive and negative rows into those before it and those
    on or after it, and needs at least ``min_rows`` on each side. ``strength`` is the reduction in
    squared error from fitting two shares instead of one. Splits within a relative tolerance of
    1e-9 of the maximum are tied, and the earliest is returned. Rows are pre-aggregated by day, so
    each window partition has at most one row per date, even for the most reviewed hotel.
    """
    dated = filter_polar_reviews(reviews).withColumn("turned_on", utc_date("posted_at"))
    keys = ["hotel_id", "turned_on"]
    daily = segment_counts(dated.dropna(subset=keys), keys, "sentiment", POLARITIES)
    hotel_window = Window.partitionBy("hotel_id")

    def sum_before_and_after(count: Column) -> tuple[Column, Column]:
        before = F.sum(count).over(hotel_window.orderBy("turned_on")) - count
        return before, F.sum(count).over(hotel_window) - before

    sizes = sum_before_and_after(col("n_positive") + col("n_negative"))
    shares = map(try_divide, sum_before_and_after(col("n_negative")), sizes)
    column_names = "n_before", "n_after", "share_before", "share_after"
    n_before, n_after, share_before, share_after = map(col, column_names)
    strength = (
        (share_before - share_after) ** 2 * n_before * n_after / (n_before + n_after)
    )
    return (
        daily.select(*keys, *sizes, *shares)
        .toDF(*keys, *column_names)
        .filter(least(n_before, n_after) >= min_rows)
        .withColumn("strength", strength)
        .withColumn("highest", F.max("strength").over(hotel_window))
        .filter(col("strength") >= col("highest") * (1 - 1e-9))
        .withColumn("place", row_number().over(hotel_window.orderBy("turned_on")))
        .filter("place = 1")
        .drop("highest", "place")
    )


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Classify each review's overall sentiment from its distinct (aspect, category) pairs.

    ``n_conflicts`` counts the pairs that are labelled both positive and negative.
    """
    topic_columns = [
        trimmed(or_empty(name)).alias(name) for name in ("aspect", "category")
    ]
    topic_sentiments = (
        reviews.filter(col("review_id").isNotNull())
        .groupBy("review_id", *topic_columns)
        .agg(
            F.count("*").alias("n_rows"),
            *[bool_or(_has_sentiment(p)).alias(p) for p in POLARITIES],
        )
    )
    has_positive = bool_or("positive")
    has_negative = bool_or("negative")
    overall_sentiment = (
        when(has_positive & has_negative, "mixed")
        .when(has_positive, "positive")
        .when(has_negative, "negative")
        .otherwise("none")
    )
    return topic_sentiments.groupBy("review_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count_if("positive").alias("n_praised"),
        count_if("negative").alias("n_criticised"),
        count_if(col("positive") & col("negative")).alias("n_conflicts"),
        overall_sentiment.alias("verdict"),
    )


def aspect_co_mentions(reviews: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each pair of aspects within reviews.

    ``n_both_negative`` counts the reviews in which both aspects have a negative label.
    """
    mentions = materialize(
        drop_blank(reviews.filter(col("review_id").isNotNull()), ["aspect"])
        .groupBy("review_id", "aspect")
        .agg(bool_or(_has_sentiment("negative")).alias("negative"))
    )
    opinions = mentions.withColumn("opinion", struct("aspect", "negative"))
    pairs = (
        co_occurrences(opinions, ["review_id"], "opinion")
        .groupBy(
            least("first.aspect", "second.aspect").alias("aspect_a"),
            greatest("first.aspect", "second.aspect").alias("aspect_b"),
        )
        .agg(
            F.count("*").alias("n_reviews"),
            count_if(col("first.negative") & col("second.negative")).alias(
                "n_both_negative"
            ),
        )
    )
    aspect_counts = mentions.groupBy("aspect").count()
    for side in "ab":
        pairs = skew_safe_join(
            pairs, aspect_counts.toDF(f"aspect_{side}", f"n_{side}"), f"aspect_{side}"
        )
    n_total = mentions.agg(count_distinct("review_id")).scalar()
    return pairs.withColumn("lift", lift("n_reviews", n_total, "n_a", "n_b")).drop(
        "n_a", "n_b"
    )


def _has_sentiment(sentiment: str) -> Column:
    return trim_and_lower("sentiment").eqNullSafe(sentiment)
