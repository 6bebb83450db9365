"""Plans that apply the individual operators behind the analyses to full tables.

Inspecting an operator's output on real data is the quickest way to debug an unexpected result.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.segments import AGE_BANDS, AGE_BOUNDS
from starsift.operators import (
    aggregates,
    joins,
    ordering,
    ranking,
    rows,
    stopwords,
    text,
)
from starsift.plans import ratings, reviews, sql
from starsift.plans.sql import STORED_RATINGS_CTE, STORED_REVIEWS_CTE
from starsift.sources import records
from starsift.sources.warehouse import Warehouse


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored ratings with those parsed from the raw input lines."""
    tables = Warehouse(spark, data_dir)
    parsed_df = records.parse_ratings(tables.table("rating_lines"))
    return rows.union_inputs(tables.ratings.select(*parsed_df.columns), parsed_df)


UNION_INPUTS_SQL = f"""WITH {sql.DELIVERED_RATINGS_CTE}
SELECT user_id, movie_id, rating FROM ratings
UNION ALL SELECT user_id, movie_id, rating FROM delivered_ratings
"""


def drop_unparsable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating from each raw rating line, dropping lines where it is not numeric."""
    lines_df = Warehouse(spark, data_dir).table("rating_lines")
    df = records.split_lines(lines_df, records.FIELD_SEPARATOR, 3)
    return rows.drop_unparsable(
        df.select("line_no", records.field(2).alias("rating")), "rating"
    )


DROP_UNPARSABLE_SQL = f"""
SELECT line_no, {sql.parse_decimal_sql("split_part(line, ',', 3)")} AS rating
FROM rating_lines WHERE rating IS NOT NULL
"""


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim category and aspect, dropping review rows where either is blank."""
    labels_df = Warehouse(spark, data_dir).reviews.select(
        "row_no", "category", "aspect"
    )
    return rows.drop_blank(labels_df, ["category", "aspect"])


DROP_BLANK_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT row_no, category, aspect FROM opinions WHERE category <> '' AND aspect <> ''
"""


def keep_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the sentiment label and keep only positive and negative review rows."""
    labels_df = Warehouse(spark, data_dir).reviews.select("row_no", "sentiment")
    return rows.keep_labels(labels_df, "sentiment")


KEEP_LABELS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT row_no, sentiment FROM opinions WHERE {sql.IS_POLAR_EXPR}
"""


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each user's age into an age band."""
    ages_df = Warehouse(spark, data_dir).users.select("user_id", "age")
    return rows.bucketize(ages_df, "age", AGE_BOUNDS, AGE_BANDS, "age_band")


BUCKETIZE_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT user_id, age, nullif({sql.age_band("age")}, 'Unknown') AS age_band FROM current_users
"""


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genres into one row per listed genre."""
    return rows.explode_tags(
        Warehouse(spark, data_dir).movies.drop("title"), "genres", "genre"
    )


EXPLODE_TAGS_SQL = f"WITH {STORED_RATINGS_CTE} SELECT * FROM listed_genres"


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last known gender and age across all versions of their record."""
    user_versions_df = Warehouse(spark, data_dir).table("raters")
    return aggregates.last_per_key(
        user_versions_df, "user_id", "row_no", ["gender", "age"]
    )


LAST_PER_KEY_SQL = f"WITH {STORED_RATINGS_CTE} SELECT * FROM current_users"


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rated movie ID to its display title."""
    tables = Warehouse(spark, data_dir)
    movie_ids_df = (
        rows.filter_valid_ratings(tables.ratings).select("movie_id").distinct()
    )
    return joins.attach_titles(movie_ids_df, tables.movies)


ATTACH_TITLES_SQL = (
    f"WITH {STORED_RATINGS_CTE} SELECT DISTINCT movie_id, title FROM valid"
)


def attach_user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid rating to the user's gender as recorded."""
    tables = Warehouse(spark, data_dir)
    valid_df = rows.filter_valid_ratings(tables.ratings).select(
        "user_id", "movie_id", "rating"
    )
    return joins.attach_user_segment(valid_df, tables.users, "gender")


ATTACH_USER_SEGMENT_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT user_id, movie_id, rating, coalesce(current_users.gender, 'Unknown') AS gender
FROM valid LEFT JOIN current_users USING (user_id)
"""


def attach_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-movie rating totals to their genres, dropping movies not in the catalog."""
    tables = Warehouse(spark, data_dir)
    totals_df = aggregates.rating_totals(
        rows.filter_valid_ratings(tables.ratings), ["movie_id"]
    )
    return joins.attach_genres(totals_df, tables.movies)


ATTACH_GENRES_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum, genres
FROM valid JOIN current_movies USING (movie_id) GROUP BY ALL
"""


def mean_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating and rating count."""
    user_ratings_df = rows.filter_ratings_with_user(Warehouse(spark, data_dir).ratings)
    return aggregates.mean_and_count(user_ratings_df, ["user_id"])


MEAN_AND_COUNT_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT user_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM attributed GROUP BY user_id
"""


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the male and female mean rating for each age band."""
    tables = Warehouse(spark, data_dir)
    segmented_df = joins.attach_audience(
        rows.filter_valid_ratings(tables.ratings), tables.users
    )
    output_cols = {"M": "male_avg", "F": "female_avg"}
    return aggregates.segment_means(segmented_df, ["age_band"], "gender", output_cols)


SEGMENT_MEANS_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT age_band, coalesce(avg(rating) FILTER (gender = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (gender = 'F'), 0) AS female_avg
FROM valid GROUP BY age_band
"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative review rows per category."""
    polar_df = rows.filter_polar_reviews(Warehouse(spark, data_dir).reviews, "category")
    return aggregates.segment_counts(
        polar_df, ["category"], "sentiment", rows.POLARITIES
    )


SEGMENT_COUNTS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT category, count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative
FROM opinions WHERE category <> '' AND {sql.IS_POLAR_EXPR} GROUP BY category
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows per category and per aspect."""
    return aggregates.value_counts(
        Warehouse(spark, data_dir).reviews, ["category", "aspect"]
    )


VALUE_COUNTS_SQL = f"SELECT * FROM ({reviews.REVIEW_STATS_SQL}) WHERE kind <> 'word'"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment and keep only Vietnamese letters and whitespace."""
    comments_df = Warehouse(spark, data_dir).corpus.select("row_no", "comment_text")
    return text.normalize_text(comments_df, "comment_text")


NORMALIZE_TEXT_SQL = f"""
SELECT row_no, {sql.normalize_text_sql("comment_text")} AS comment_text FROM reviews
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment without normalizing it."""
    tokenized_df = text.tokenize(Warehouse(spark, data_dir).corpus, "comment_text")
    return tokenized_df.select("row_no", "words")


TOKENIZE_SQL = f"""SELECT row_no, {sql.tokens("comment_text")} AS words FROM reviews"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stopwords from each comment's normalized tokens, preserving token order."""
    tokens_df = text.tokenize(normalize_text(spark, data_dir), "comment_text").drop(
        "comment_text"
    )
    return stopwords.remove_stopwords(
        tokens_df, "words", Warehouse(spark, data_dir).stopwords
    )


REMOVE_STOPWORDS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT row_no, {sql.tokens("cleaned")} AS words FROM cleaned_comments
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each cleaned word per aspect."""
    tables = Warehouse(spark, data_dir)
    cleaned_df = text.with_clean_words(
        rows.drop_blank(tables.corpus, ["aspect"]), tables.stopwords
    )
    return text.word_counts(cleaned_df, ["aspect"])


WORD_COUNTS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT aspect, word, count(*) AS n FROM words WHERE aspect <> '' GROUP BY ALL
"""


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned words that occur more than 500 times."""
    tables = Warehouse(spark, data_dir)
    return text.frequent_words(text.with_clean_words(tables.corpus, tables.stopwords))


FREQUENT_WORDS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT word, count(*) AS n FROM words GROUP BY word HAVING n > 500
"""


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per aspect."""
    return ranking.top_k_per_group(
        word_counts(spark, data_dir), ["aspect"], "n", "word"
    )


TOP_K_PER_GROUP_SQL = f"""
SELECT *, {sql.place("aspect", "n DESC, word")} FROM ({WORD_COUNTS_SQL}) QUALIFY place <= 5
"""


def ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the five most frequent words per aspect as a single string."""
    return ranking.ranked_list(top_k_per_group(spark, data_dir), ["aspect"])


RANKED_LIST_SQL = f"""
SELECT aspect, {sql.WORD_LIST_EXPR} AS top_words FROM ({TOP_K_PER_GROUP_SQL}) GROUP BY aspect
"""


def best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the highest mean rating among those with at least five ratings."""
    return ranking.best_rated(ratings.movie_ratings(spark, data_dir))


BEST_RATED_SQL = f"""
SELECT * FROM ({ratings.MOVIE_RATINGS_SQL}) WHERE n_ratings >= 5 AND avg_rating > 0
ORDER BY avg_rating DESC, movie_id LIMIT 1
"""


def top_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspects with the most positive and the most negative review rows."""
    return ranking.top_aspects(reviews.aspect_sentiment(spark, data_dir))


LEADING_ASPECTS = """
SELECT sentiment, coalesce(aspect, '') AS aspect, coalesce(n, 0) AS n
FROM (VALUES ('positive'), ('negative')) sides (sentiment) LEFT JOIN (
    SELECT sentiment, aspect, count(*) AS n FROM opinions WHERE aspect <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, aspect) = 1
) USING (sentiment)
"""
TOP_ASPECTS_SQL = f"WITH {STORED_REVIEWS_CTE} {LEADING_ASPECTS}"


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``position`` row number to rated movies in report order (lexicographic by ID)."""
    return ordering.number_rows(
        ratings.movie_ratings(spark, data_dir), ["movie_id"], "position"
    )


ORDER_BY_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY movie_id) AS position FROM ({ratings.MOVIE_RATINGS_SQL})
"""
