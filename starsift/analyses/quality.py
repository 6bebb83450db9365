"""Data quality checks for input that the analyses silently drop, overwrite or fail to match."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    rtrim,
    size,
    struct,
    when,
)

from starsift.functions.numbers import to_number
from starsift.functions.strings import trim_and_lower, or_empty, trimmed
from starsift.operators.aggregates import sum_by
from starsift.operators.joins import skew_safe_join
from starsift.operators.rows import POLARITIES, union_inputs
from starsift.sources.records import (
    FIELD_SEPARATOR,
    REVIEW_FIELDS,
    REVIEW_SEPARATOR,
    field,
    format_review_line,
    split_lines,
)

INPUT_NAMES = ("rating_lines", "movie_lines", "user_lines", "review_lines")
MALFORMED_STATUSES = ("blank", "short", "bad_number")
_UNIQUE_ID_INPUTS = ("movie_lines", "user_lines")


def profile_lines(inputs: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Validate and aggregate raw lines in a single pass to build the profile used by audits.

    ``inputs`` maps any of ``INPUT_NAMES`` to DataFrames with ``line_no, line`` and the columns
    ``by``. A line's ``verdict`` is the first matching status of ``blank``, ``short``,
    ``bad_number``, ``blank_label``, ``other_sentiment`` and ``ok``. The first three mark malformed
    lines, which each keep their own row with the raw ``line``. Other lines are aggregated into a
    count ``n`` and their maximum ``line_no``.
    """
    validated = union_inputs(
        *[_validate_lines(name, lines, by) for name, lines in inputs.items()]
    )
    malformed = when(
        col("verdict").isin(*MALFORMED_STATUSES), struct("line_no", "line")
    )
    grouped = validated.groupBy(
        "input_name", *by, "verdict", "record_id", malformed.alias("broken")
    )
    profile = grouped.agg(count("*").alias("n"), F.max("line_no").alias("line_no"))
    return profile.withColumn("line", col("broken.line")).drop("broken")


def count_lines_by_status(profile: DataFrame) -> DataFrame:
    """Count lines per input and validation status.

    When valid lines share a movie or user id, all but the last count as ``superseded``.
    """
    keys = ["input_name", "verdict", "record_id"]
    totals = sum_by(profile.select(*keys, "n"), keys)
    n_superseded = when(col("record_id").isNotNull(), col("n") - 1).otherwise(0)
    by_status = create_map(
        "verdict", col("n") - n_superseded, lit("superseded"), n_superseded
    )
    counts = totals.select("input_name", explode(by_status).alias("verdict", "n_lines"))
    return sum_by(counts.filter(col("n_lines") > 0), ["input_name", "verdict"])


def get_malformed_lines(profile: DataFrame) -> DataFrame:
    """Return the raw lines that are blank, have too few fields or contain an invalid number."""
    return profile.filter(col("line").isNotNull()).drop("record_id", "n")


def rating_lookup_misses(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Find the movie and user ids referenced by ratings but missing from the lookup tables.

    Each id is returned with its rating count and earliest delivery date.
    """

    def find_missing_ids(entity: str, lookup: DataFrame) -> DataFrame:
        id_column = col(f"{entity}_id").alias("missing_id")
        referenced = (
            ratings.filter(col(f"{entity}_id").isNotNull())
            .groupBy(lit(entity).alias("kind"), id_column)
            .agg(
                count("*").alias("n_ratings"),
                F.min("delivered_on").alias("first_delivered"),
            )
        )
        return skew_safe_join(
            referenced, lookup.select(id_column).distinct(), "missing_id", "left_anti"
        )

    return union_inputs(
        find_missing_ids("movie", movies), find_missing_ids("user", users)
    )


def export_lines(reviews: DataFrame) -> DataFrame:
    """Serialize each review to a ``line``, or set ``reject_reason`` if it would not round-trip.

    The hotel id is written as a sixth field. The reason is ``line_break`` or ``delimiter`` when a
    field contains one, or ``short`` when readers would drop the line due to trailing empty fields.
    """
    content = concat_ws("", *REVIEW_FIELDS, "hotel_id")
    reject_reason = (
        when(content.contains("\n") | content.contains("\r"), "line_break")
        .when(content.contains(REVIEW_SEPARATOR), "delimiter")
        .when((or_empty("sentiment") == "") & (or_empty("hotel_id") == ""), "short")
    )
    line = rtrim(format_review_line(array("hotel_id")), lit(REVIEW_SEPARATOR))
    validated = reviews.withColumn("reject_reason", reject_reason)
    return validated.withColumn("line", when(col("reject_reason").isNull(), line))


def _check_numeric_field(dtype: str) -> Column:
    return when(to_number(field(2), dtype).isNull(), "bad_number")


def _check_labels() -> Column:
    has_blank_label = (trimmed(field(2)) == "") | (trimmed(field(3)) == "")
    has_other_sentiment = ~trim_and_lower(field(4)).isin(*POLARITIES)
    return when(has_blank_label, "blank_label").when(
        has_other_sentiment, "other_sentiment"
    )


# Input name -> (separator, required field count, value check for lines with enough fields).
_VALIDATION_RULES: dict[str, tuple[str, int, Callable[[], Column]]] = {
    "rating_lines": (FIELD_SEPARATOR, 3, lambda: _check_numeric_field("double")),
    "movie_lines": (FIELD_SEPARATOR, 3, lambda: lit(None)),
    "user_lines": (FIELD_SEPARATOR, 3, lambda: _check_numeric_field("int")),
    "review_lines": (REVIEW_SEPARATOR, len(REVIEW_FIELDS), _check_labels),
}


def _validate_lines(input_name: str, lines: DataFrame, by: Sequence[str]) -> DataFrame:
    sep, n_fields, check_values = _VALIDATION_RULES[input_name]
    status = (
        when(trimmed("line") == "", "blank")
        .when(size("fields") < n_fields, "short")
        .otherwise(coalesce(check_values(), lit("ok")))
    )
    has_id = (col("verdict") == "ok") & lit(input_name in _UNIQUE_ID_INPUTS)
    return (
        split_lines(lines, sep, 0)
        .withColumn("verdict", status)
        .withColumn("record_id", when(has_id, trimmed(field(0))))
        .select(
            lit(input_name).alias("input_name"),
            *by,
            "line_no",
            "line",
            "verdict",
            "record_id",
        )
    )
