"""Data quality checks, upserts and exports for the warehouse and its latest delivery."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import quality
from starsift.jobs.audits import audit_lines
from starsift.jobs.exports import write_review_export
from starsift.jobs.merges import merge_into
from starsift.plans import sql
from starsift.sources.records import parse_movies, parse_users
from starsift.sources.warehouse import Warehouse
from starsift.storage.scratch import new_scratch_path


def input_line_audit(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count the raw input lines by validation result and quarantine the malformed ones."""
    warehouse = Warehouse(spark, data_dir)
    inputs = {name: warehouse.table(name) for name in quality.INPUT_NAMES}
    return audit_lines(inputs, quarantine or new_scratch_path(spark, "quarantine"))


INPUT_LINE_AUDIT_SQL = f"""WITH lines AS (
    SELECT 'rating_lines' AS input_name, line_no, line, {sql.split_fields_sql("line", ",")} AS f
    FROM rating_lines
    UNION ALL SELECT 'movie_lines', line_no, line, {sql.split_fields_sql("line", ",")} FROM movie_lines
    UNION ALL SELECT 'user_lines', line_no, line, {sql.split_fields_sql("line", ",")} FROM user_lines
    UNION ALL SELECT 'review_lines', line_no, line, {sql.split_fields_sql("line", ";")} FROM review_lines
), checked AS (
    SELECT *, input_name = 'review_lines' AS is_review, CASE
        WHEN {sql.trim_sql("line")} = '' THEN 'blank'
        WHEN len(f) < if(is_review, 5, 3) THEN 'short'
        WHEN input_name = 'rating_lines' AND {sql.parse_decimal_sql("f[3]")} IS NULL THEN 'bad_number'
        WHEN input_name = 'user_lines' AND {sql.parse_integer_sql("f[3]")} IS NULL THEN 'bad_number'
    END AS flaw
    FROM lines
), judged AS (
    SELECT input_name, coalesce(flaw, CASE
        WHEN input_name IN ('movie_lines', 'user_lines')
            AND line_no < max(line_no) OVER (PARTITION BY input_name, flaw, {sql.trim_sql("f[1]")})
            THEN 'superseded'
        WHEN is_review AND '' IN ({sql.trim_sql("f[3]")}, {sql.trim_sql("f[4]")}) THEN 'blank_label'
        WHEN is_review AND lower({sql.trim_sql("f[5]")}) NOT IN ('positive', 'negative')
            THEN 'other_sentiment'
    END, 'ok') AS verdict
    FROM checked
)
SELECT *, count(*) AS n_lines FROM judged GROUP BY ALL
"""


def rating_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movie and user IDs referenced by ratings but missing from the lookup tables."""
    warehouse = Warehouse(spark, data_dir)
    users = warehouse.table("raters")
    movies = warehouse.table("movies")
    return quality.rating_lookup_misses(warehouse.ratings, users, movies)


RATING_LOOKUP_MISSES_SQL = """
SELECT kind, missing_id, count(*) AS n_ratings, min(delivered_on) AS first_delivered
FROM (
    SELECT 'movie' AS kind, movie_id AS missing_id, delivered_on
    FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'user', user_id, delivered_on FROM ratings ANTI JOIN raters USING (user_id)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def merge_movie_catalog(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Upsert the delivered movies into a stored movie table."""
    warehouse = Warehouse(spark, data_dir)
    updates = parse_movies(warehouse.table("movie_lines"))
    return merge_into(
        table or new_scratch_path(spark, "movies"),
        warehouse.movies,
        updates,
        "movie_id",
    )


MERGE_MOVIE_CATALOG_SQL = f"""WITH {sql.STORED_RATINGS_CTE}, {sql.DELIVERED_MOVIES_CTE}
SELECT movie_id, coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted' WHEN d.movie_id IS NULL THEN 'kept'
            WHEN d.title = s.title AND d.genres IS NOT DISTINCT FROM s.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM current_movies s FULL JOIN delivered_movies d USING (movie_id)
"""


def merge_user_profiles(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Upsert the delivered users into a stored user table, merging each column independently."""
    warehouse = Warehouse(spark, data_dir)
    updates = parse_users(warehouse.table("user_lines"))
    return merge_into(
        table or new_scratch_path(spark, "users"), warehouse.users, updates, "user_id"
    )


MERGE_USER_PROFILES_SQL = f"""WITH {sql.STORED_RATINGS_CTE}, {sql.DELIVERED_USERS_CTE}
SELECT user_id, coalesce(d.gender, s.gender) AS gender, coalesce(d.age, s.age) AS age,
       CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN d.user_id IS NULL THEN 'kept'
            WHEN d.gender = s.gender AND (d.age IS NULL OR d.age = s.age) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM current_users s FULL JOIN delivered_users d USING (user_id)
"""


def export_review_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the stored reviews as delimited files, rejecting rows that would not round-trip."""
    reviews = Warehouse(spark, data_dir).reviews
    validated_df = write_review_export(
        reviews, folder or new_scratch_path(spark, "export")
    )
    return validated_df.select("row_no", "line", "reject_reason")


EXPORT_REVIEW_FILES_SQL = r"""WITH joined AS (
    SELECT row_no, concat(review_id, ';', comment_text, ';', category, ';', aspect, ';',
                          sentiment, ';', hotel_id) AS text
    FROM reviews
), checked AS (
    SELECT *, CASE WHEN regexp_matches(text, '[\r\n]') THEN 'line_break'
                   WHEN len(string_split(text, ';')) > 6 THEN 'delimiter'
                   WHEN ends_with(text, ';;') THEN 'short' END AS reject_reason
    FROM joined
)
SELECT row_no, if(reject_reason IS NULL, rtrim(text, ';'), NULL) AS line, reject_reason FROM checked
"""
