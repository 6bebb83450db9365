"""Text reports: ``key<TAB>value`` lines in a fixed order, with an optional footer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    substr,
    substring_index,
    upper,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column
from starsift.operators.ordering import number_rows, order_by_key
from starsift.operators.ranking import (
    MIN_RATINGS,
    TOP_K,
    best_rated,
    ranked_list,
    top_aspects,
)
from starsift.operators.rows import union_inputs
from starsift.operators.text import FREQUENT_WORD_THRESHOLD
from starsift.sources.files import read_lines, write_lines
from starsift.storage.scratch import checkpoint

# Downstream consumers depend on these exact strings. Averages are rounded half up.
MEAN_AND_COUNT_FORMAT = "AverageRating: %.2f (TotalRatings: %d)"
BEST_MOVIE_KEY = "--- KẾT QUẢ ĐẶC BIỆT ---"
BEST_MOVIE_TEMPLATE = (
    "%s is the highest rated movie with an average rating of %.2f"
    " among movies with at least %d ratings."
)
GENDER_AVG_TEMPLATE = "Male_Avg: %.2f, Female_Avg: %.2f"
AGE_AVG_TEMPLATE = "[0-18: %.2f, 18-35: %.2f, 35-50: %.2f, 50+: %.2f]"
ASPECT_KEY = "[Khía cạnh] %s"
CATEGORY_KEY = "[Phân loại] %s"
FREQUENT_WORD_KEY = "[Từ khóa > %d lần] %s"
POLARITY_COUNTS_TEMPLATE = "-> Positive: %d, Negative: %d"
SEPARATOR_LINE = "-" * 41
MOST_POSITIVE_KEY = "[KẾT QUẢ] Khía cạnh TÍCH CỰC nhất:"
MOST_NEGATIVE_KEY = "[KẾT QUẢ] Khía cạnh TIÊU CỰC nhất:"
TOP_ASPECT_TEMPLATE = "%s (%d lượt)"
SENTIMENT_WORDS_KEY = "[Phân loại: %s] - Cảm xúc %s"
SENTIMENT_WORDS_TEMPLATE = "-> Top %d từ: %s"
CATEGORY_WORDS_KEY = "[Phân loại: %s]"
CATEGORY_WORDS_TEMPLATE = "-> %d từ liên quan nhất: %s"


def format_report(df: DataFrame, layout: str, **options: int) -> DataFrame:
    """Render the result of an analysis as ``section, sort_key, report_key, report_value`` rows.

    ``layout`` is a key of ``LAYOUTS``. ``options`` override the default ``min_count``,
    ``threshold`` or ``k`` shown in the report text.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {sorted(LAYOUTS)}, not {layout!r}")
    return LAYOUTS[layout](df, **options)


def write_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write formatted rows to a new directory whose part files, in name order, form the report.

    ``single_file`` coalesces the output to one partition, so use it only for small reports.
    """
    sorted_df = order_by_key(report, ["section", "sort_key"])
    lines = sorted_df.select(concat_ws("\t", "report_key", "report_value"))
    write_lines(lines.coalesce(1) if single_file else lines, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``line_no, report_key, report_value``, with lines numbered from 1.

    Titles and labels may contain tabs. They appear in the value of a footer and in the key of any
    other line, so footers are split at the first tab and other lines at the last.
    """
    lines = number_rows(read_lines(spark, path), ["position"], "line_no")
    first_field = substring_index("line", "\t", 1)
    last_field = substring_index("line", "\t", -1)
    is_footer = first_field.isin(BEST_MOVIE_KEY, MOST_POSITIVE_KEY, MOST_NEGATIVE_KEY)
    key_length = when(is_footer, length(first_field)).otherwise(
        length("line") - length(last_field) - 1
    )
    return lines.select(
        "line_no",
        left("line", key_length).alias("report_key"),
        substr("line", key_length + 2).alias("report_value"),
    )


def _build_section(
    df: DataFrame,
    section_no: int | Column,
    sort_key: ColumnOrName,
    key: ColumnOrName,
    value: Column,
) -> DataFrame:
    return df.select(
        lit(section_no).alias("section"),
        as_column(sort_key).alias("sort_key"),
        as_column(key).alias("report_key"),
        value.alias("report_value"),
    )


def _format_movie_report(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    stats = checkpoint(stats)
    value = format_string(MEAN_AND_COUNT_FORMAT, "avg_rating", "n_ratings")
    top_movie = best_rated(stats, min_count).filter(col("title") != "")
    footer_value = format_string(
        BEST_MOVIE_TEMPLATE, "title", "avg_rating", lit(min_count)
    )
    return union_inputs(
        _build_section(stats, 0, "movie_id", "title", value),
        _build_section(top_movie, 1, "movie_id", lit(BEST_MOVIE_KEY), footer_value),
    )


def _format_genre_report(stats: DataFrame) -> DataFrame:
    value = format_string(MEAN_AND_COUNT_FORMAT, "avg_rating", "n_ratings")
    return _build_section(stats, 0, "genre", "genre", value)


def _format_gender_report(stats: DataFrame) -> DataFrame:
    value = format_string(GENDER_AVG_TEMPLATE, "male_avg", "female_avg")
    return _build_section(stats, 0, "movie_id", "title", value)


def _format_age_report(stats: DataFrame) -> DataFrame:
    value = format_string(
        AGE_AVG_TEMPLATE, "avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"
    )
    return _build_section(stats, 0, "movie_id", "title", value)


def _format_stats_report(
    counts: DataFrame, threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    is_aspect = col("kind") == "aspect"
    is_category = col("kind") == "category"
    section_no = when(is_aspect, 0).when(is_category, 1).otherwise(2)
    key = (
        when(is_aspect, format_string(ASPECT_KEY, "value"))
        .when(is_category, format_string(CATEGORY_KEY, "value"))
        .otherwise(format_string(FREQUENT_WORD_KEY, lit(threshold), "value"))
    )
    return _build_section(counts, section_no, "value", key, col("n").cast("string"))


def _format_aspects_report(counts: DataFrame) -> DataFrame:
    counts = checkpoint(counts)
    value = format_string(POLARITY_COUNTS_TEMPLATE, "n_positive", "n_negative")
    is_positive = col("sentiment") == "positive"
    footer_key = when(is_positive, MOST_POSITIVE_KEY).otherwise(MOST_NEGATIVE_KEY)
    footer_value = format_string(TOP_ASPECT_TEMPLATE, "aspect", "n")
    return union_inputs(
        _build_section(counts, 0, "aspect", "aspect", value),
        _build_section(
            counts.sparkSession.range(0, 1, 1, 1),
            1,
            lit(""),
            lit(SEPARATOR_LINE),
            lit(""),
        ),
        _build_section(
            top_aspects(counts),
            when(is_positive, 2).otherwise(3),
            "aspect",
            footer_key,
            footer_value,
        ),
    )


def _format_sentiment_words_report(top_words: DataFrame, k: int = TOP_K) -> DataFrame:
    word_lists = ranked_list(top_words, ["category", "sentiment"])
    key = format_string(SENTIMENT_WORDS_KEY, "category", upper("sentiment"))
    return _build_section(
        word_lists,
        0,
        key,
        key,
        format_string(SENTIMENT_WORDS_TEMPLATE, lit(k), "top_words"),
    )


def _format_category_words_report(top_words: DataFrame, k: int = TOP_K) -> DataFrame:
    word_lists = ranked_list(top_words, ["category"])
    key = format_string(CATEGORY_WORDS_KEY, "category")
    return _build_section(
        word_lists,
        0,
        key,
        key,
        format_string(CATEGORY_WORDS_TEMPLATE, lit(k), "top_words"),
    )


LAYOUTS: dict[str, Callable[..., DataFrame]] = {
    "movie": _format_movie_report,
    "genre": _format_genre_report,
    "gender": _format_gender_report,
    "age": _format_age_report,
    "stats": _format_stats_report,
    "aspects": _format_aspects_report,
    "sentiment_words": _format_sentiment_words_report,
    "category_words": _format_category_words_report,
}
