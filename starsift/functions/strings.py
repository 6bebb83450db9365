"""String trimming and splitting that follow the parsing rules of the input text files."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract,
    rtrim,
    split,
    transform,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column

# Matches from the first to the last character with a code point above U+0020 (space).
_TRIMMED_TEXT_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def or_empty(text: ColumnOrName) -> Column:
    """Return ``text``, or an empty string if it is null."""
    return coalesce(text, lit(""))


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim and lowercase ``text``, the normalization used to compare sentiments and stop words."""
    return lower(trimmed(text))


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return array().cast("array<string>")


def split_fields(text: ColumnOrName, sep: str) -> Column:
    """Split ``text`` on ``sep`` and drop trailing empty fields. Quoting is not supported.

    ``1,2,,`` has two fields, an empty string has one, and a string of only separators has none.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be a single character, not {sep!r}")
    text = as_column(text)
    stripped = rtrim(text, lit(sep))
    return when((stripped == "") & (text != ""), empty_string_array()).otherwise(
        split(stripped, re.escape(sep))
    )


def distinct_tags(tags: ColumnOrName) -> Column:
    """Return the distinct, trimmed, non-blank elements of an array such as a movie's genres."""
    return array_distinct(F.filter(transform(tags, trimmed), lambda tag: tag != ""))
