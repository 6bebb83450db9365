"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters on it are not pushed down.

    Spark pushes a filter below a projection by inlining the projected expression into every
    predicate, which repeats expensive parsing. It does not do this for a generator's output, and
    exploding a one-element array preserves every row. Use the result as a top-level expression in
    ``select`` or ``withColumn``.
    """
    return explode(array(value))
