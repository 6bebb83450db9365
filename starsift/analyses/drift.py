"""Data drift detection: compare a new batch with history to catch scale or label set changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, try_divide, when

from starsift.functions.strings import or_empty, trimmed
from starsift.operators.joins import skew_safe_join
from starsift.operators.rows import union_inputs
from starsift.storage.scratch import materialize

HALF_STAR_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]

_DATASET_LABELS = ("stored", "delivered")
_JOIN_KEYS = ["field_name", "field_value"]


def field_counts(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return value counts as ``field_name, field_value, n`` for the rating and three label columns.

    Ratings outside the half-star scale are counted as ``other``. Labels are trimmed and sentiments
    are lowercased after aggregation, so a value may appear in more than one row.
    """
    stars = when(col("rating").isin(HALF_STAR_RATINGS), col("rating")).alias("stars")
    rating_label = coalesce(col("stars").cast("string"), lit("other"))
    rating_counts = (
        ratings.groupBy(stars).count().select(lit("rating"), rating_label, "count")
    )
    labels = reviews.unpivot([], ["category", "aspect", "sentiment"], *_JOIN_KEYS)
    value = trimmed(or_empty("field_value"))
    normalized = when(col("field_name") == "sentiment", lower(value)).otherwise(value)
    label_counts = (
        labels.groupBy(*_JOIN_KEYS).count().select("field_name", normalized, "count")
    )
    return rating_counts.union(label_counts).toDF(*_JOIN_KEYS, "n")


def drift(stored_counts: DataFrame, delivered_counts: DataFrame) -> DataFrame:
    """Compare two ``field_counts`` results, returning each value's count and share in both.

    ``field_distance`` is the field's total variation distance: 0 for identical distributions and 1
    for disjoint ones. If a dataset has no records for a field, its shares and the distance are null.
    """
    combined = union_inputs(
        *[
            df.withColumn("side", lit(side))
            for side, df in zip(_DATASET_LABELS, (stored_counts, delivered_counts))
        ]
    )
    count_exprs = [
        F.sum(when(col("side") == s, col("n")).otherwise(0)).alias(f"n_{s}")
        for s in _DATASET_LABELS
    ]
    counts = materialize(combined.groupBy(*_JOIN_KEYS).agg(*count_exprs))
    totals = counts.groupBy("field_name").agg(
        *[F.sum(f"n_{side}").alias(side) for side in _DATASET_LABELS]
    )
    share_exprs = [
        try_divide(f"n_{side}", side).alias(f"{side}_share") for side in _DATASET_LABELS
    ]
    shares = skew_safe_join(counts, totals, "field_name").select(
        *counts.columns, *share_exprs
    )
    distance = F.sum(F.abs(col("stored_share") - col("delivered_share"))) / 2
    distances = shares.groupBy("field_name").agg(distance.alias("field_distance"))
    return skew_safe_join(shares, distances, "field_name")
