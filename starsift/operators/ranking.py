"""Top-1 and top-k rankings. Ties are always broken by name in ascending UTF-8 byte order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column
from starsift.operators.rows import POLARITIES

# Default length of ranked lists, and the minimum number of ratings for a movie to be ranked.
TOP_K = 5
MIN_RATINGS = 5


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    measure: ColumnOrName,
    tiebreaker: ColumnOrName,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, with a 1-based rank in ``place``.

    Each task keeps only its top ``k`` rows per group before the shuffle, so groups of any size
    are safe.
    """
    window = Window.partitionBy(*keys).orderBy(as_column(measure).desc(), tiebreaker)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= k)


def ranked_list(
    df: DataFrame, keys: Sequence[str], output_col: str = "top_words"
) -> DataFrame:
    """Format top-k ``place, word, n`` rows as one ``word(n), word(n)`` string per group."""
    entry = struct("place", format_string("%s(%d)", "word", "n").alias("text"))
    entries = sort_array(collect_list(entry))
    return df.groupBy(*keys).agg(array_join(entries["text"], ", ").alias(output_col))


def filter_eligible(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Keep rows with at least ``min_count`` ratings and a mean above 0."""
    mean = col("avg_rating")
    return stats.filter((col("n_ratings") >= min_count) & (mean > 0) & ~isnan(mean))


def best_rated(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Return the eligible movie with the highest unrounded mean rating (at most one row)."""
    return (
        filter_eligible(stats, min_count)
        .orderBy(desc("avg_rating"), "movie_id")
        .limit(1)
    )


def top_aspect_agg(count_col: str) -> Column:
    """Aggregate to the ``(aspect, n)`` with the highest positive ``count_col``, or ``("", 0)``."""
    sort_key = struct((-col(count_col)).alias("deficit"), "aspect")
    best = F.min(when(col(count_col) > 0, sort_key))
    return struct(
        coalesce(best["aspect"], lit("")).alias("aspect"),
        coalesce(-best["deficit"], lit(0)).alias("n"),
    )


def top_aspects(counts: DataFrame) -> DataFrame:
    """Return the most frequent positive and negative aspect as two ``sentiment, aspect, n`` rows."""
    top_by_polarity = counts.agg(
        *[top_aspect_agg(f"n_{polarity}").alias(polarity) for polarity in POLARITIES]
    )
    unpivoted = top_by_polarity.unpivot([], list(POLARITIES), "sentiment", "leader")
    return unpivoted.select("sentiment", "leader.*")
