"""Point-in-time movie and user features for each rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from starsift.functions.dates import utc_date
from starsift.operators.aggregates import rating_totals
from starsift.operators.joins import skew_safe_join
from starsift.operators.rows import filter_ratings_with_user


def point_in_time_ratings(ratings: DataFrame) -> DataFrame:
    """Join each timestamped rating to the point-in-time count and mean of its movie and user.

    A rating's effective date is the later of its event date and its delivery date. Each row's
    features use only ratings effective before its own UTC date, so future and late-arriving data
    never change them. Ratings with the same user, movie and timestamp are averaged into one row.
    """
    dated_ratings = filter_ratings_with_user(ratings).withColumn(
        "day", utc_date("rated_at")
    )
    by_event = dated_ratings.filter(isnotnull("day")).groupBy(
        "user_id", "movie_id", "rated_at", "day"
    )
    features = by_event.agg(avg("rating").alias("own_rating"))
    for entity in "movie", "user":
        features = skew_safe_join(
            features,
            _prior_day_running_stats(dated_ratings, entity),
            [f"{entity}_id", "day"],
            "inner",
        )
    return features.drop("day")


def _prior_day_running_stats(ratings: DataFrame, entity: str) -> DataFrame:
    """Compute a movie's or user's running count and mean before each event or effective date.

    Ratings are pre-aggregated by day, so even a hot key has at most one row per day in the window.
    """
    effective_event = struct(greatest("day", "delivered_on").alias("day"), "rating")
    lookup_event = struct("day", lit(None).cast("double").alias("rating"))
    events = ratings.select(
        f"{entity}_id", inline(array(effective_event, lookup_event))
    )
    daily_totals = rating_totals(
        events.filter(isnotnull("day")), [f"{entity}_id", "day"]
    )
    entity_window = Window.partitionBy(f"{entity}_id").orderBy("day")
    prior_days_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    count, total = (
        F.sum(name).over(prior_days_window) for name in ("n_ratings", "rating_sum")
    )
    mean = try_divide(total, count)
    feature_cols = coalesce(count, lit(0)).alias(f"{entity}_n"), mean.alias(
        f"{entity}_avg"
    )
    return daily_totals.select(f"{entity}_id", "day", *feature_cols)
