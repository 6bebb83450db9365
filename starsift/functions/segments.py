"""User segmentation by gender and age."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from starsift.functions.columns import ColumnOrName, as_column
from starsift.functions.strings import trimmed

UNKNOWN = "Unknown"

# The age bands and their inclusive upper bounds: 18, 35 and 50 belong to the lower band.
AGE_BOUNDS = (18, 35, 50)
AGE_BANDS = ("0-18", "18-35", "35-50", "50+")


def band(value: ColumnOrName, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bucket ``value`` by inclusive upper ``bounds`` and return its label, preserving nulls.

    The last label is for values above every bound.
    """
    if (
        not bounds
        or len(labels) != len(bounds) + 1
        or list(bounds) != sorted(set(bounds))
    ):
        raise ValueError("bands need increasing bounds and one more label than bounds")
    value = as_column(value)
    case_expr = when(value > bounds[-1], labels[-1])
    for bound, label in zip(bounds, labels):
        case_expr = case_expr.when(value <= bound, label)
    return case_expr


def age_band(age: ColumnOrName) -> Column:
    """Map an age in years to its band, or ``Unknown`` if null. Negatives map to the first band."""
    return coalesce(band(age, AGE_BOUNDS, AGE_BANDS), lit(UNKNOWN))


def gender_group(gender: ColumnOrName) -> Column:
    """Normalize a gender code to ``M``, ``F`` or ``Unknown``, ignoring case and padding."""
    code = trimmed(gender)
    return (
        when(code.isin("M", "m"), "M").when(code.isin("F", "f"), "F").otherwise(UNKNOWN)
    )
