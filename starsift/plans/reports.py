"""Plans that build reports and text exports from the raw input lines in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.analyses import ratings, reviews
from starsift.analyses.cleaning import clean_reviews
from starsift.operators.partitioning import ensure_parallelism
from starsift.operators.rows import union_inputs
from starsift.plans import sql
from starsift.plans.building_blocks import LEADING_ASPECTS
from starsift.plans.reviews import (
    CATEGORY_LEADERS,
    LABEL_AND_WORD_COUNTS,
    POLARITY_COUNTS,
    SENTIMENT_LEADERS,
)
from starsift.sources import files, records, reports
from starsift.sources.warehouse import Warehouse
from starsift.storage.scratch import materialize, new_scratch_path


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all eight reports from the raw input and union their lines, tagged by ``layout``."""
    tables = Warehouse(spark, data_dir)
    ratings_df = materialize(records.parse_ratings(tables.table("rating_lines")))
    users_df = records.parse_users(tables.table("user_lines"))
    movies_df = records.parse_movies(tables.table("movie_lines"))
    raw_reviews_df = records.parse_reviews(
        ensure_parallelism(tables.table("review_lines"))
    )
    cleaned_reviews_df = materialize(clean_reviews(raw_reviews_df, tables.stopwords))
    results = {
        "movie": ratings.movie_ratings(ratings_df, _parse_short_title_movies(tables)),
        "genre": ratings.genre_ratings(ratings_df, movies_df),
        "gender": ratings.ratings_by_gender(ratings_df, users_df, movies_df),
        "age": ratings.ratings_by_age(ratings_df, users_df, movies_df),
        "stats": reviews.review_stats(cleaned_reviews_df),
        "aspects": reviews.aspect_sentiment(cleaned_reviews_df),
        "sentiment_words": reviews.top_words_by_sentiment(cleaned_reviews_df),
        "category_words": reviews.top_words_by_category(cleaned_reviews_df),
    }
    return union_inputs(
        *[
            reports.format_report(result_df, layout).select(
                lit(layout).alias("layout"), "*"
            )
            for layout, result_df in results.items()
        ]
    )


def _mean_sql(condition: str = "true") -> str:
    """Return a SQL expression for the mean rating as a string, rounded half up to two decimals."""
    mean_expr = f"coalesce(avg(rating) FILTER ({condition}), 0)"
    return f"CAST(round(CAST({mean_expr} AS DECIMAL(38, 12)), 2) AS VARCHAR)"


_MEAN_AND_COUNT = (
    f"'AverageRating: ' || {_mean_sql()} || ' (TotalRatings: ' || count(*) || ')'"
)
_RATING_REPORT_INPUTS = f"""
{sql.DELIVERED_RATINGS_CTE}, {sql.DELIVERED_MOVIES_CTE}, {sql.DELIVERED_USERS_CTE}, described AS (
    SELECT * REPLACE ({sql.DISPLAY_TITLE_EXPR} AS title) FROM delivered_ratings
    LEFT JOIN delivered_movies USING (movie_id) LEFT JOIN delivered_users USING (user_id)
)"""
_REVIEW_REPORT_INPUTS = (
    f"{sql.DELIVERED_REVIEWS_CTE}, {sql.build_opinions_cte('delivered_reviews')}"
)

# One query per layout, each selecting the section, sort key, report key and report value.
LAYOUT_SQL = {
    "movie": f"""WITH {_RATING_REPORT_INPUTS}, short_titles AS (
        SELECT {sql.trim_sql("f[1]")} AS movie_id, arg_max({sql.trim_sql("f[2]")}, line_no) AS title
        FROM movie_fields WHERE len(f) >= 2 GROUP BY 1
    ), stats AS (
        SELECT movie_id, {sql.DISPLAY_TITLE_EXPR} AS shown, avg(rating) AS mean, count(*) AS n,
               {_mean_sql()} AS printed, {_MEAN_AND_COUNT} AS summary
        FROM delivered_ratings LEFT JOIN short_titles USING (movie_id)
        WHERE rating IS NOT NULL GROUP BY 1, 2
    )
    SELECT 0, movie_id, shown, summary FROM stats
    UNION ALL SELECT 1, movie_id, '{reports.BEST_MOVIE_KEY}',
        printf('{reports.BEST_MOVIE_TEMPLATE}', shown, CAST(printed AS DOUBLE), 5)
    FROM (SELECT * FROM stats WHERE n >= 5 AND mean > 0 ORDER BY mean DESC, movie_id LIMIT 1)
    WHERE shown <> ''""",
    "genre": f"""WITH {_RATING_REPORT_INPUTS}
    SELECT 0, genre, genre, {_MEAN_AND_COUNT}
    FROM (SELECT unnest(genres) AS genre, rating FROM described)
    WHERE rating IS NOT NULL GROUP BY genre""",
    "gender": f"""WITH {_RATING_REPORT_INPUTS}
    SELECT 0, movie_id, title, 'Male_Avg: ' || {_mean_sql("upper(gender) = 'M'")}
        || ', Female_Avg: ' || {_mean_sql("upper(gender) = 'F'")}
    FROM described GROUP BY movie_id, title""",
    "age": f"""WITH {_RATING_REPORT_INPUTS}
    SELECT 0, movie_id, title, '[0-18: ' || {_mean_sql("age <= 18")}
        || ', 18-35: ' || {_mean_sql("age BETWEEN 19 AND 35")}
        || ', 35-50: ' || {_mean_sql("age BETWEEN 36 AND 50")}
        || ', 50+: ' || {_mean_sql("age > 50")} || ']'
    FROM described GROUP BY movie_id, title""",
    "stats": f"""WITH {_REVIEW_REPORT_INPUTS}
    SELECT CASE kind WHEN 'aspect' THEN 0 WHEN 'category' THEN 1 ELSE 2 END, value,
           CASE kind WHEN 'aspect' THEN printf('{reports.ASPECT_KEY}', value)
                     WHEN 'category' THEN printf('{reports.CATEGORY_KEY}', value)
                     ELSE printf('{reports.FREQUENT_WORD_KEY}', 500, value) END,
           CAST(n AS VARCHAR)
    FROM ({LABEL_AND_WORD_COUNTS})""",
    "aspects": f"""WITH {_REVIEW_REPORT_INPUTS}
    SELECT 0, aspect, aspect, printf('{reports.POLARITY_COUNTS_TEMPLATE}', n_positive, n_negative)
    FROM ({POLARITY_COUNTS})
    UNION ALL SELECT 1, '', '{reports.SEPARATOR_LINE}', ''
    UNION ALL SELECT if(sentiment = 'positive', 2, 3), aspect,
        if(sentiment = 'positive', '{reports.MOST_POSITIVE_KEY}', '{reports.MOST_NEGATIVE_KEY}'),
        printf('{reports.TOP_ASPECT_TEMPLATE}', aspect, n)
    FROM ({LEADING_ASPECTS})""",
    "sentiment_words": f"""WITH {_REVIEW_REPORT_INPUTS}
    SELECT 0, printf('{reports.SENTIMENT_WORDS_KEY}', category, upper(sentiment)) AS heading,
           heading, printf('{reports.SENTIMENT_WORDS_TEMPLATE}', 5, {sql.WORD_LIST_EXPR})
    FROM ({SENTIMENT_LEADERS}) GROUP BY category, sentiment""",
    "category_words": f"""WITH {_REVIEW_REPORT_INPUTS}
    SELECT 0, printf('{reports.CATEGORY_WORDS_KEY}', category) AS heading,
           heading, printf('{reports.CATEGORY_WORDS_TEMPLATE}', 5, {sql.WORD_LIST_EXPR})
    FROM ({CATEGORY_LEADERS}) GROUP BY category""",
}

FORMAT_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{layout}' AS layout, * FROM ({query}) {sql.REPORT_COLUMNS}"
    for layout, query in LAYOUT_SQL.items()
)


def write_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the movie report from the raw input, write it as text and read its lines back."""
    folder = folder or new_scratch_path(spark, "movie_report")
    tables = Warehouse(spark, data_dir)
    ratings_df = records.parse_ratings(tables.table("rating_lines"))
    stats_df = ratings.movie_ratings(ratings_df, _parse_short_title_movies(tables))
    reports.write_report(reports.format_report(stats_df, "movie"), folder)
    return reports.read_report(spark, folder)


WRITE_REPORT_SQL = sql.numbered_report_sql(LAYOUT_SQL["movie"])


def write_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the complete review records from the raw input as text and read them back."""
    folder = folder or new_scratch_path(spark, "review_files")
    reviews_df = records.parse_reviews(Warehouse(spark, data_dir).table("review_lines"))
    files.write_reviews(reviews_df, folder)
    return files.read_reviews(spark, folder)


WRITE_REVIEWS_SQL = (
    f"WITH {sql.DELIVERED_REVIEWS_CTE} SELECT * EXCLUDE (row_no) FROM delivered_reviews"
)


def _parse_short_title_movies(tables: Warehouse) -> DataFrame:
    return records.parse_movies(tables.table("movie_lines"), title_mode="first_field")
