"""Plans for aspect-based sentiment analysis of the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import opinions
from starsift.plans.sql import IS_POLAR_EXPR, STORED_REVIEWS_CTE
from starsift.sources.warehouse import Warehouse


def aspect_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by sentiment and distinct reviews per aspect and category, with subtotals."""
    return opinions.aspect_category_sentiment(Warehouse(spark, data_dir).reviews)


ASPECT_CATEGORY_SENTIMENT_SQL = f"""WITH {STORED_REVIEWS_CTE}
SELECT coalesce(o.aspect, '') AS aspect, coalesce(o.category, '') AS category,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) - n_positive - n_negative AS n_other, count(DISTINCT review_id) AS n_reviews,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM opinions o WHERE o.aspect <> '' AND o.category <> ''
GROUP BY CUBE (o.aspect, o.category) HAVING count(*) > 0
"""


def hotel_aspect_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's aspects with the most positive and the most negative review rows."""
    return opinions.hotel_aspect_leaders(Warehouse(spark, data_dir).reviews)


HOTEL_ASPECT_LEADERS_SQL = f"""WITH {STORED_REVIEWS_CTE}, leaders AS (
    SELECT hotel_id, sentiment = 'positive' AS praise, aspect, count(*) AS n
    FROM opinions WHERE hotel_id IS NOT NULL AND aspect <> '' AND {IS_POLAR_EXPR} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY hotel_id, praise ORDER BY n DESC, aspect) = 1
)
SELECT hotel_id,
       coalesce(max(aspect) FILTER (praise), '') AS praised_aspect,
       coalesce(max(n) FILTER (praise), 0) AS n_praised,
       coalesce(max(aspect) FILTER (NOT praise), '') AS criticised_aspect,
       coalesce(max(n) FILTER (NOT praise), 0) AS n_criticised
FROM leaders GROUP BY hotel_id
"""


def hotel_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the strongest change point in each hotel's share of negative rows."""
    return opinions.hotel_turning_points(Warehouse(spark, data_dir).reviews)


HOTEL_TURNING_POINTS_SQL = f"""WITH {STORED_REVIEWS_CTE}, dated AS (
    SELECT hotel_id, CAST(make_timestamp(epoch_us(posted_at)) AS DATE) AS posted_on,
           CAST(sentiment = 'negative' AS INTEGER) AS complaint
    FROM opinions WHERE hotel_id IS NOT NULL AND posted_at IS NOT NULL AND {IS_POLAR_EXPR}
), cuts AS (
    SELECT hotel_id, turned_on, count(*) FILTER (posted_on < turned_on) AS n_before,
           count(*) - n_before AS n_after,
           avg(complaint) FILTER (posted_on < turned_on) AS share_before,
           avg(complaint) FILTER (posted_on >= turned_on) AS share_after,
           (share_before - share_after) ** 2 * n_before * n_after / count(*) AS strength
    FROM dated JOIN (SELECT DISTINCT hotel_id, posted_on AS turned_on FROM dated) USING (hotel_id)
    GROUP BY 1, 2 HAVING least(n_before, n_after) >= 5
), strongest AS (
    SELECT * FROM cuts QUALIFY strength >= max(strength) OVER (PARTITION BY hotel_id) * (1 - 1e-9)
)
SELECT * FROM strongest QUALIFY turned_on = min(turned_on) OVER (PARTITION BY hotel_id)
"""


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each review's overall sentiment and count its conflicting labels."""
    return opinions.review_verdicts(Warehouse(spark, data_dir).reviews)


REVIEW_VERDICTS_SQL = f"""WITH {STORED_REVIEWS_CTE}, topics AS (
    SELECT review_id, sentiment, [coalesce(aspect, ''), coalesce(category, '')] AS topic
    FROM opinions WHERE review_id IS NOT NULL
)
SELECT review_id, count(*) AS n_rows,
       count(DISTINCT topic) FILTER (sentiment = 'positive') AS n_praised,
       count(DISTINCT topic) FILTER (sentiment = 'negative') AS n_criticised,
       n_praised + n_criticised - count(DISTINCT topic) FILTER ({IS_POLAR_EXPR}) AS n_conflicts,
       CASE WHEN n_praised > 0 AND n_criticised > 0 THEN 'mixed' WHEN n_praised > 0 THEN 'positive'
            WHEN n_criticised > 0 THEN 'negative' ELSE 'none' END AS verdict
FROM topics GROUP BY review_id
"""


def aspect_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aspect pairs that co-occur in a review, with lift and how often both are negative."""
    return opinions.aspect_co_mentions(Warehouse(spark, data_dir).reviews)


ASPECT_CO_MENTIONS_SQL = f"""WITH {STORED_REVIEWS_CTE}, judged AS (
    SELECT review_id, aspect, bool_or(sentiment = 'negative') AS negative,
           count(*) OVER (PARTITION BY aspect) AS n
    FROM opinions WHERE review_id IS NOT NULL AND aspect <> '' GROUP BY review_id, aspect
)
SELECT a.aspect AS aspect_a, b.aspect AS aspect_b, count(*) AS n_reviews,
       count(*) FILTER (a.negative AND b.negative) AS n_both_negative,
       count(*) * (SELECT count(DISTINCT review_id) FROM judged) / (a.n * b.n) AS lift
FROM judged a JOIN judged b USING (review_id) WHERE a.aspect < b.aspect
GROUP BY a.aspect, b.aspect, a.n, b.n
"""
