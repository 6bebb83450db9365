"""SQL expressions and common table expressions (CTEs) shared by the plans' queries."""

from starsift.functions.text import VIETNAMESE_ALPHABET

REPORT_COLUMNS = "lines (section, sort_key, report_key, report_value)"


def trim_sql(text: str) -> str:
    """Return SQL that trims spaces and control characters (U+0000 to U+0020) from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split_fields_sql(text: str, sep: str) -> str:
    """Return SQL that splits ``text`` on ``sep`` and drops trailing empty fields."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[{sep}]+') THEN []"
        f" ELSE string_split(rtrim({text}, '{sep}'), '{sep}') END"
    )


def parse_decimal_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a double, or null if it is not a decimal number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"TRY_CAST(regexp_extract({trim_sql(text)}, '^{pattern}$') AS DOUBLE)"


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a 32-bit integer, or null if it is invalid."""
    return f"TRY_CAST(regexp_extract({trim_sql(text)}, '^[+-]?[0-9]+$') AS INTEGER)"


def normalize_text_sql(text: str, alphabet: str = VIETNAMESE_ALPHABET) -> str:
    """Return SQL that lowercases ``text`` and keeps only ``alphabet`` characters and whitespace."""
    return rf"regexp_replace(lower(coalesce({text}, '')), '[^{alphabet}\s\v]', '', 'g')"


def tokens(text: str) -> str:
    """Return SQL that tokenizes ``text`` on whitespace."""
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\s\v]+')"


def age_band(age: str) -> str:
    """Return SQL that buckets ``age`` into an age band."""
    return (
        f"CASE WHEN {age} <= 18 THEN '0-18' WHEN {age} <= 35 THEN '18-35'"
        f" WHEN {age} <= 50 THEN '35-50' WHEN {age} > 50 THEN '50+' ELSE 'Unknown' END"
    )


def place(partition_by: str, order_by: str) -> str:
    """Return SQL for the 1-based row number within a window partition, aliased as ``place``."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS place"


def numbered_report_sql(layout_query: str) -> str:
    """Return a query that numbers the rows of ``layout_query`` in report order."""
    return f"""
    SELECT row_number() OVER (ORDER BY section, sort_key) AS line_no, report_key, report_value
    FROM ({layout_query}) {REPORT_COLUMNS}"""


DISPLAY_TITLE_EXPR = "coalesce(title, 'Unknown Movie (' || movie_id || ')')"
WORD_LIST_EXPR = "string_agg(word || '(' || n || ')', ', ' ORDER BY place)"

STORED_RATINGS_CTE = f"""
current_movies AS (
    SELECT movie_id,
           last(title ORDER BY row_no) FILTER (title IS NOT NULL) AS title,
           last(genres ORDER BY row_no) FILTER (genres IS NOT NULL) AS genres
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
), current_users AS (
    SELECT user_id,
           last(gender ORDER BY row_no) FILTER (gender IS NOT NULL) AS gender,
           last(age ORDER BY row_no) FILTER (age IS NOT NULL) AS age
    FROM raters WHERE user_id IS NOT NULL GROUP BY user_id
), listed_genres AS (
    SELECT movie_id, {trim_sql("coalesce(tag, '')")} AS genre
    FROM (SELECT movie_id, unnest(genres) AS tag FROM current_movies)
), distinct_genres AS (
    SELECT DISTINCT * FROM listed_genres WHERE genre <> ''
), mentions AS (
    SELECT user_id, movie_id, CASE WHEN isfinite(rating) THEN rating END AS rating,
           rated_at, CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_on, delivered_on,
           {DISPLAY_TITLE_EXPR} AS title, {age_band("age")} AS age_band,
           CASE upper({trim_sql("gender")}) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'Unknown'
           END AS gender
    FROM ratings LEFT JOIN current_users USING (user_id) LEFT JOIN current_movies USING (movie_id)
    WHERE movie_id IS NOT NULL
), valid AS (
    SELECT * FROM mentions WHERE rating IS NOT NULL
), attributed AS (
    SELECT * FROM valid WHERE user_id IS NOT NULL
)"""

STOP_LIST_CTE = f"""
stop_list AS (
    SELECT DISTINCT lower({trim_sql("word")}) AS word FROM stopwords
)"""


def build_opinions_cte(source_table: str) -> str:
    """Build the CTEs that clean and tokenize the reviews in ``source_table``.

    ``opinions`` has normalized labels, ``all_tokens`` has one row per token, ``words`` excludes
    stopwords, and ``cleaned_comments`` joins the remaining words back into text.
    """
    return f"""{STOP_LIST_CTE}, opinions AS (
    SELECT * REPLACE ({trim_sql("category")} AS category, {trim_sql("aspect")} AS aspect,
                      lower({trim_sql("sentiment")}) AS sentiment),
           {tokens(normalize_text_sql("comment_text"))} AS tokens
    FROM {source_table}
), all_tokens AS (
    SELECT * EXCLUDE (comment_text, tokens),
           unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos
    FROM opinions
), words AS (
    SELECT * FROM all_tokens ANTI JOIN stop_list USING (word)
), cleaned_comments AS (
    SELECT row_no, coalesce(string_agg(word, ' ' ORDER BY pos), '') AS cleaned
    FROM opinions LEFT JOIN words USING (row_no) GROUP BY row_no
)"""


STORED_REVIEWS_CTE = build_opinions_cte("reviews")
IS_POLAR_EXPR = "sentiment IN ('positive', 'negative')"

DELIVERED_RATINGS_CTE = f"""
delivered_ratings AS (
    SELECT shard, {trim_sql("f[1]")} AS user_id, {trim_sql("f[2]")} AS movie_id,
           {parse_decimal_sql("f[3]")} AS rating
    FROM (SELECT shard, {split_fields_sql("line", ",")} AS f FROM rating_lines) WHERE len(f) >= 3
)"""

DELIVERED_MOVIES_CTE = f"""
movie_fields AS (
    SELECT line_no, {split_fields_sql("line", ",")} AS f FROM movie_lines
), delivered_movies AS (
    SELECT {trim_sql("f[1]")} AS movie_id, {trim_sql("array_to_string(f[2:-2], ',')")} AS title,
           list_transform({split_fields_sql(trim_sql("f[-1]"), "|")}, lambda g: {trim_sql("g")}) AS genres
    FROM movie_fields WHERE len(f) >= 3
    QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
)"""

DELIVERED_USERS_CTE = f"""
delivered_users AS (
    SELECT {trim_sql("f[1]")} AS user_id, last({trim_sql("f[2]")} ORDER BY line_no) AS gender,
           last({parse_integer_sql("f[3]")} ORDER BY line_no) FILTER ({parse_integer_sql("f[3]")} IS NOT NULL) AS age
    FROM (SELECT line_no, {split_fields_sql("line", ",")} AS f FROM user_lines) WHERE len(f) >= 2 GROUP BY 1
)"""

DELIVERED_REVIEWS_CTE = f"""
delivered_reviews AS (
    SELECT line_no AS row_no, f[1] AS review_id, f[2] AS comment_text, f[3] AS category,
           f[4] AS aspect, f[5] AS sentiment, f[6:] AS extra
    FROM (SELECT line_no, {split_fields_sql("line", ";")} AS f FROM review_lines) WHERE len(f) >= 5
)"""
