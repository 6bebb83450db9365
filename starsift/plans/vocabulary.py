"""Word and phrase analyses of the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import keywords, vocabulary
from starsift.analyses.reviews import top_words_by_sentiment
from starsift.analyses.search import ReviewIndex
from starsift.plans.sql import IS_POLAR_EXPR, STORED_REVIEWS_CTE, WORD_LIST_EXPR, place
from starsift.sources.warehouse import Warehouse
from starsift.storage.scratch import new_scratch_path

_WORD_PAIRS = """word_pairs AS (
    SELECT a.aspect, a.sentiment, a.word AS first_word, b.word AS second_word
    FROM words a JOIN words b ON a.row_no = b.row_no AND a.pos + 1 = b.pos
)"""


def distinctive_category_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive words for each category."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.distinctive_category_words(warehouse.corpus, warehouse.stopwords)


DISTINCTIVE_CATEGORY_WORDS_SQL = f"""WITH {STORED_REVIEWS_CTE}, cells AS (
    SELECT *, n * sum(n) OVER () AS observed,
           sum(n) OVER (PARTITION BY category) * sum(n) OVER (PARTITION BY word) AS expected
    FROM (SELECT category, word, count(*) AS n FROM words WHERE category <> '' GROUP BY ALL)
)
SELECT category, {place("category", "score DESC, word")}, word, n, score
FROM (SELECT *, n * ln(observed / expected) AS score FROM cells)
WHERE n >= 5 AND observed > expected QUALIFY place <= 5
"""


def syllable_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syllable bigrams with high lift, which are likely to be compound words."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.syllable_collocations(warehouse.corpus, warehouse.stopwords)


SYLLABLE_COLLOCATIONS_SQL = f"""WITH {STORED_REVIEWS_CTE}, {_WORD_PAIRS}
SELECT *, n * sum(n) OVER ()
    / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS n FROM word_pairs GROUP BY ALL)
QUALIFY n >= 5 AND lift >= 2
"""


def polarity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's smoothed likelihood ratio of positive to negative sentiment."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.polarity_lexicon(warehouse.corpus, warehouse.stopwords)


POLARITY_LEXICON_SQL = f"""WITH {STORED_REVIEWS_CTE}, counts AS (
    SELECT word, count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative
    FROM words WHERE {IS_POLAR_EXPR} GROUP BY word
)
SELECT *, ((n_positive + 1) / (sum(n_positive) OVER () + count(*) OVER ()))
        / ((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ())) AS positive_ratio
FROM counts QUALIFY n_positive + n_negative >= 5
"""


def top_phrases_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams per aspect and sentiment (positive or negative)."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.top_phrases_by_aspect(warehouse.corpus, warehouse.stopwords)


TOP_PHRASES_BY_ASPECT_SQL = f"""WITH {STORED_REVIEWS_CTE}, {_WORD_PAIRS}
SELECT aspect, sentiment, {place("aspect, sentiment", "count(*) DESC, phrase")}, phrase,
       count(*) AS n
FROM (SELECT *, first_word || ' ' || second_word AS phrase FROM word_pairs)
WHERE aspect <> '' AND {IS_POLAR_EXPR} GROUP BY aspect, sentiment, phrase QUALIFY place <= 5
"""


def hotel_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's five most frequent words in rows with negative sentiment."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.hotel_complaint_words(warehouse.corpus, warehouse.stopwords)


HOTEL_COMPLAINT_WORDS_SQL = f"""WITH {STORED_REVIEWS_CTE}, leaders AS (
    SELECT hotel_id, {place("hotel_id", "count(*) DESC, word")}, word, count(*) AS n
    FROM words WHERE sentiment = 'negative' GROUP BY hotel_id, word QUALIFY place <= 5
)
SELECT hotel_id, count(*) AS n_negative, coalesce(any_value(list), '') AS top_words
FROM opinions
LEFT JOIN (SELECT hotel_id, {WORD_LIST_EXPR} AS list FROM leaders GROUP BY hotel_id) USING (hotel_id)
WHERE sentiment = 'negative' AND hotel_id IS NOT NULL GROUP BY hotel_id
"""


def accent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accent-insensitive counts for words with multiple spellings."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.accent_variants(warehouse.corpus, warehouse.stopwords)


ACCENT_VARIANTS_SQL = f"""WITH {STORED_REVIEWS_CTE}, spellings AS (
    SELECT replace(strip_accents(word), 'đ', 'd') AS plain_form, word, count(*) AS uses
    FROM words GROUP BY ALL
)
SELECT plain_form, count(*) AS n_spellings, CAST(sum(uses) AS BIGINT) AS n,
       coalesce(max(uses) FILTER (word = plain_form), 0) AS n_plain,
       first(word ORDER BY uses DESC, word) AS top_spelling
FROM spellings GROUP BY plain_form HAVING n_spellings >= 2
"""


def category_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word by its centrality in the category's word co-occurrence graph."""
    warehouse = Warehouse(spark, data_dir)
    return keywords.category_keyword_rank(warehouse.corpus, warehouse.stopwords)


def search_reviews(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the five best BM25 matches for each category's top positive and top negative words.

    Publishes a search index of all comments at ``table``, then queries it.
    """
    warehouse = Warehouse(spark, data_dir)
    index = ReviewIndex(spark, table or new_scratch_path(spark, "review_index"))
    index.build(warehouse.reviews, warehouse.stopwords)
    top_words = top_words_by_sentiment(warehouse.corpus, stopwords=warehouse.stopwords)
    return index.search(top_words.select("category", "sentiment", "word"))


SEARCH_REVIEWS_SQL = f"""WITH {STORED_REVIEWS_CTE}, searches AS (
    SELECT category, sentiment, word, count(*) AS n FROM words WHERE category <> '' AND {IS_POLAR_EXPR}
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY category, sentiment ORDER BY n DESC, word) <= 5
), held AS (
    SELECT review_id, word, count(*) AS f, sum(f) OVER (PARTITION BY review_id) AS n_words,
           count(*) OVER (PARTITION BY word) AS d
    FROM words WHERE review_id IS NOT NULL
        AND row_no IN (SELECT min(row_no) FROM reviews GROUP BY review_id)
    GROUP BY 1, 2
), weights AS (
    SELECT review_id, word, count(DISTINCT review_id) OVER () AS n_reviews,
           ln(1 + (n_reviews - d + 0.5) / (d + 0.5)) * 2.2 * f
               / (f + 0.3 + 0.9 * n_words * n_reviews / sum(f) OVER ()) AS weight
    FROM held
), scores AS (
    SELECT category, sentiment, review_id, sum(weight) AS score
    FROM searches JOIN weights USING (word)
    SEMI JOIN opinions USING (review_id, category, sentiment) GROUP BY ALL
)
SELECT category, sentiment, {place("category, sentiment", "round(score, 6) DESC, review_id")},
       review_id, score
FROM scores QUALIFY place <= 5
"""
