"""Plans that clean the text of the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import cleaning
from starsift.functions.text import ANY_LETTER
from starsift.plans.sql import (
    STOP_LIST_CTE,
    STORED_REVIEWS_CTE,
    normalize_text_sql,
    tokens,
)
from starsift.sources.records import REVIEW_FIELDS
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import write_table
from starsift.storage.scratch import new_scratch_path


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review comment to its Vietnamese words and remove stopwords."""
    tables = Warehouse(spark, data_dir)
    return cleaning.clean_reviews(tables.corpus, tables.stopwords)


CLEAN_REVIEWS_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT reviews.* REPLACE (cleaned AS comment_text) FROM reviews JOIN cleaned_comments USING (row_no)
"""


def clean_multilingual_reviews(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Clean the reviews, preserving non-Vietnamese words, and write the result as a table."""
    tables = Warehouse(spark, data_dir)
    reviews_df = tables.corpus.select("row_no", *REVIEW_FIELDS)
    cleaned_df = cleaning.clean_multilingual_reviews(reviews_df, tables.stopwords)
    return write_table(cleaned_df, table or new_scratch_path(spark, "cleaned_reviews"))


CLEAN_MULTILINGUAL_REVIEWS_SQL = f"""WITH {STOP_LIST_CTE}, kept AS (
    SELECT * FROM (
        SELECT row_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos
        FROM (SELECT *, {tokens(normalize_text_sql("comment_text", ANY_LETTER))} AS tokens FROM reviews)
    ) ANTI JOIN stop_list USING (word)
)
SELECT row_no, review_id, coalesce(string_agg(word, ' ' ORDER BY pos), '') AS comment_text,
       category, aspect, sentiment, CAST(count(word) AS INTEGER) AS n_words
FROM reviews LEFT JOIN kept USING (row_no) GROUP BY ALL
"""


def clean_stop_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the comments, removing multi-token stop phrases as well as single stopwords."""
    tables = Warehouse(spark, data_dir)
    comments_df = tables.corpus.select("row_no", "comment_text")
    return cleaning.clean_stop_phrases(comments_df, tables.stopwords)


CLEAN_STOP_PHRASES_SQL = f"""WITH {STORED_REVIEWS_CTE}, covered AS (
    SELECT row_no, unnest(range(pos, pos + len(phrase))) AS pos
    FROM all_tokens
    JOIN (SELECT {tokens("word")} AS phrase FROM stop_list) ON phrase[1] = word
    JOIN opinions USING (row_no)
    WHERE tokens[pos:pos + len(phrase) - 1] = phrase
), kept AS (
    SELECT row_no, word, pos FROM all_tokens ANTI JOIN covered USING (row_no, pos)
)
SELECT row_no, coalesce(string_agg(word, ' ' ORDER BY pos), '') AS comment_text,
       CAST(any_value(len(tokens)) - count(word) AS INTEGER) AS n_removed
FROM opinions LEFT JOIN kept USING (row_no) GROUP BY row_no
"""


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and rows each stopword matches, including stopwords with no matches."""
    tables = Warehouse(spark, data_dir)
    return cleaning.stopword_impact(tables.corpus, tables.stopwords)


STOPWORD_IMPACT_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT word, count(row_no) AS n_removed, count(DISTINCT row_no) AS n_rows
FROM stop_list LEFT JOIN all_tokens USING (word) GROUP BY word
"""
