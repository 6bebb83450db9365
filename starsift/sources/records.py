"""Parsers for the raw text formats, applicable to any DataFrame with a ``line`` column.

Lines are split at every separator, with no special handling of quotes or headers. Lines with too
few fields are skipped. The same functions work on files, tables of raw lines and streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    element_at,
    get,
    size,
    transform,
    when,
)

from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.numbers import to_number
from starsift.functions.strings import (
    empty_string_array,
    or_empty,
    split_fields,
    trimmed,
)
from starsift.operators.aggregates import last_per_key

FIELD_SEPARATOR = ","
GENRE_SEPARATOR = "|"
REVIEW_SEPARATOR = ";"
REVIEW_FIELDS = ("review_id", "comment_text", "category", "aspect", "sentiment")


def split_lines(lines: DataFrame, sep: str, min_fields: int) -> DataFrame:
    """Add an untrimmed ``fields`` array and keep the lines with at least ``min_fields``."""
    records = lines.withColumn(
        "fields", with_pushdown_barrier(split_fields("line", sep))
    )
    return records.filter(size("fields") >= min_fields)


def field(index: int) -> Column:
    """Return the ``split_lines`` field at zero-based ``index``, or null if out of bounds."""
    return get("fields", index)


def parse_ratings(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """``user,movie,rating[,...]`` lines as ``user_id, movie_id, rating``, after ``carried``.

    A rating that is no finite number becomes null. Its row stays, since it still names a movie.
    """
    records = split_lines(lines, FIELD_SEPARATOR, 3)
    return records.withColumn(
        "rating", with_pushdown_barrier(to_number(field(2)))
    ).select(
        *passthrough_cols,
        trimmed(field(0)).alias("user_id"),
        trimmed(field(1)).alias("movie_id"),
        "rating",
    )


def parse_movies(
    lines: DataFrame, order_col: str = "line_no", title_mode: str = "full"
) -> DataFrame:
    """Parse ``movie,title,genres`` lines into the latest ``movie_id, title, genres`` per ID.

    With ``title_mode="full"``, a line needs at least three fields and the title is everything
    between the first and last, including commas. With ``"first_field"``, a line needs at least
    two fields and the title ends at its first comma.
    """
    n_fields = size("fields")
    if title_mode == "full":
        min_fields = 3
        title = array_join(F.slice("fields", 2, n_fields - 2), FIELD_SEPARATOR)
    elif title_mode == "first_field":
        min_fields, title = 2, field(1)
    else:
        raise ValueError(
            f"title_mode must be 'full' or 'first_field', not {title_mode!r}"
        )
    genres = split_fields(trimmed(element_at("fields", -1)), GENRE_SEPARATOR)
    parsed_df = split_lines(lines, FIELD_SEPARATOR, min_fields).select(
        order_col,
        trimmed(field(0)).alias("movie_id"),
        trimmed(title).alias("title"),
        when(n_fields >= 3, transform(genres, trimmed))
        .otherwise(empty_string_array())
        .alias("genres"),
    )
    return last_per_key(parsed_df, "movie_id", order_col, ["title", "genres"])


def parse_users(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Parse ``user,gender[,age,...]`` lines into one ``user_id, gender, age`` row per user.

    Each column takes its latest non-null value, so an invalid age never overwrites a valid one.
    """
    parsed_df = split_lines(lines, FIELD_SEPARATOR, 2).select(
        order_col,
        trimmed(field(0)).alias("user_id"),
        trimmed(field(1)).alias("gender"),
        to_number(field(2), "int").alias("age"),
    )
    return last_per_key(parsed_df, "user_id", order_col, ["gender", "age"])


def parse_reviews(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``id;comment;category;aspect;sentiment[;...]`` lines without normalizing the values.

    ``passthrough_cols`` come first in the output. Additional fields go into the ``extra`` array.
    A semicolon inside a comment shifts the subsequent fields.
    """
    n_named_fields = len(REVIEW_FIELDS)
    return split_lines(lines, REVIEW_SEPARATOR, n_named_fields).select(
        *passthrough_cols,
        *[field(index).alias(name) for index, name in enumerate(REVIEW_FIELDS)],
        F.slice("fields", n_named_fields + 1, size("fields")).alias("extra"),
    )


def format_review_line(extra_fields: Column) -> Column:
    """Serialize a review row in the format ``parse_reviews`` expects. Nulls become empty fields."""
    named_fields = [or_empty(name) for name in REVIEW_FIELDS]
    return concat_ws(REVIEW_SEPARATOR, *named_fields, transform(extra_fields, or_empty))
