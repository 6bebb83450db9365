"""Plans that count labels and words in the stored reviews, cleaning the text at query time."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import reviews
from starsift.plans import cleaning
from starsift.plans.sql import IS_POLAR_EXPR, STORED_REVIEWS_CTE, place
from starsift.sources.warehouse import Warehouse


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per aspect and per category, and words occurring more than 500 times."""
    return reviews.review_stats(cleaning.clean_reviews(spark, data_dir))


LABEL_AND_WORD_COUNTS = """
SELECT 'aspect' AS kind, aspect AS value, count(*) AS n FROM opinions WHERE aspect <> '' GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM opinions WHERE category <> '' GROUP BY 2
UNION ALL SELECT 'word', word, count(*) FROM words GROUP BY 2 HAVING count(*) > 500
"""
REVIEW_STATS_SQL = f"WITH {STORED_REVIEWS_CTE} {LABEL_AND_WORD_COUNTS}"


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative review rows per aspect."""
    return reviews.aspect_sentiment(Warehouse(spark, data_dir).reviews)


POLARITY_COUNTS = f"""
SELECT aspect, count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative
FROM opinions WHERE aspect <> '' AND {IS_POLAR_EXPR} GROUP BY aspect
"""
ASPECT_SENTIMENT_SQL = f"WITH {STORED_REVIEWS_CTE} {POLARITY_COUNTS}"


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category and sentiment polarity."""
    tables = Warehouse(spark, data_dir)
    return reviews.top_words_by_sentiment(tables.corpus, stopwords=tables.stopwords)


SENTIMENT_LEADERS = f"""
SELECT category, sentiment, {place("category, sentiment", "count(*) DESC, word")}, word,
       count(*) AS n
FROM words WHERE category <> '' AND {IS_POLAR_EXPR} GROUP BY category, sentiment, word QUALIFY place <= 5
"""
TOP_WORDS_BY_SENTIMENT_SQL = f"WITH {STORED_REVIEWS_CTE} {SENTIMENT_LEADERS}"


def top_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category."""
    tables = Warehouse(spark, data_dir)
    return reviews.top_words_by_category(tables.corpus, stopwords=tables.stopwords)


CATEGORY_LEADERS = f"""
SELECT category, {place("category", "count(*) DESC, word")}, word, count(*) AS n
FROM words WHERE category <> '' GROUP BY category, word QUALIFY place <= 5
"""
TOP_WORDS_BY_CATEGORY_SQL = f"WITH {STORED_REVIEWS_CTE} {CATEGORY_LEADERS}"
