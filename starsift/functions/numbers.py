"""Lenient number parsing and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

from starsift.functions.columns import ColumnOrName, as_column
from starsift.functions.strings import trimmed

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_TYPES = ("float", "double")


def is_finite(number: ColumnOrName) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    number = as_column(number)
    # Spark orders NaN above infinity.
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values in ``number`` with null."""
    return when(is_finite(number), as_column(number))


def to_number(text: ColumnOrName, dtype: str = "double") -> Column:
    """Parse ``text`` as a finite number of type ``dtype``, or return null if it is invalid.

    Surrounding whitespace is ignored. An integer must be an optional sign followed by ASCII
    digits, within the type's range: ``+30`` and ``030`` are valid, but ``25.0`` is not.
    """
    if dtype in _FLOATING_TYPES:
        return finite_or_null(as_column(text).try_cast(dtype))
    if dtype in _INTEGER_TYPES:
        digits = trimmed(text)
        return when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast(dtype))
    raise ValueError(
        f"dtype must be one of {_INTEGER_TYPES + _FLOATING_TYPES}, not {dtype!r}"
    )


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals, for comparisons that would overflow a 64-bit integer."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )


def lift(
    n_joint: ColumnOrName,
    n_total: ColumnOrName,
    n_left: ColumnOrName,
    n_right: ColumnOrName,
) -> Column:
    """Compute the ratio of observed co-occurrences to those expected under independence."""
    observed = as_column(n_joint).cast("double") * as_column(n_total)
    return observed / (as_column(n_left).cast("double") * as_column(n_right))
