"""Association measures computed from co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.numbers import exact_product, lift
from starsift.operators.joins import skew_safe_join


def with_lift(
    counts: DataFrame, row_key: str, column_key: str, min_count: int = 1
) -> DataFrame:
    """Add ``observed``, ``expected`` and ``lift`` to a contingency table with cell counts ``n``.

    ``lift`` is ``observed / expected``. Both terms are integers, so threshold comparisons on them
    are exact. Cells below ``min_count`` are dropped but still count towards the marginal totals.
    ``counts`` is scanned several times and should be materialized.
    """
    cells = counts.filter(col("n") >= min_count)
    for key, marginal_col in ((row_key, "n_row"), (column_key, "n_column")):
        cells = skew_safe_join(
            cells, counts.groupBy(key).agg(F.sum("n").alias(marginal_col)), key
        )
    total = counts.agg(F.sum("n")).scalar()
    return cells.withColumns(
        {
            "observed": exact_product("n", total),
            "expected": exact_product("n_row", "n_column"),
            "lift": lift("n", total, "n_row", "n_column"),
        }
    )
