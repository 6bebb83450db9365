"""Time-series analyses of the stored ratings and reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import hindsight, trends
from starsift.plans.sql import STORED_RATINGS_CTE, STORED_REVIEWS_CTE, place
from starsift.sources.warehouse import Warehouse
from starsift.storage.scratch import new_scratch_path
from starsift.storage.tables import SnapshotTable


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's monthly, three-month rolling and cumulative average ratings."""
    warehouse = Warehouse(spark, data_dir)
    return trends.genre_monthly_trend(warehouse.ratings, warehouse.movies)


GENRE_MONTHLY_TREND_SQL = f"""WITH {STORED_RATINGS_CTE}, monthly AS (
    SELECT genre, CAST(date_trunc('month', rated_on) AS DATE) AS month_start,
           count(*) AS n, sum(rating) AS total
    FROM valid JOIN listed_genres USING (movie_id) WHERE rated_on IS NOT NULL GROUP BY ALL
)
SELECT genre, month_start, n AS n_ratings, total / n AS avg_rating,
       sum(total) OVER recent / sum(n) OVER recent AS avg_3_months,
       sum(total) OVER so_far / sum(n) OVER so_far AS avg_to_date
FROM monthly
WINDOW so_far AS (PARTITION BY genre ORDER BY month_start),
       recent AS (PARTITION BY genre ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
"""


def rater_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and average rating for user cohorts, by month of first rating."""
    return trends.rater_cohorts(Warehouse(spark, data_dir).ratings)


RATER_COHORTS_SQL = f"""WITH {STORED_RATINGS_CTE}, members AS (
    SELECT user_id, CAST(date_trunc('month', min(rated_on)) AS DATE) AS cohort_month
    FROM attributed WHERE rated_on IS NOT NULL GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, rated_on) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM attributed JOIN members USING (user_id) JOIN sizes USING (cohort_month)
WHERE rated_on IS NOT NULL GROUP BY 1, 2, 3
"""


def point_in_time_ratings(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Enrich each rating with the point-in-time rating count and average of its movie and user.

    Each run publishes a new version of the ``SnapshotTable`` at ``table``, replacing the rows.
    """
    snapshot_table = SnapshotTable(
        spark, table or new_scratch_path(spark, "point_in_time_ratings")
    )
    return snapshot_table.publish(
        hindsight.point_in_time_ratings(Warehouse(spark, data_dir).ratings)
    )


POINT_IN_TIME_RATINGS_SQL = f"""WITH {STORED_RATINGS_CTE}, booked AS (
    SELECT user_id, movie_id, rating, greatest(rated_on, delivered_on) AS booked_on FROM attributed
), of_movies AS (
    SELECT DISTINCT movie_id, booked_on, count(*) OVER so_far AS n, avg(rating) OVER so_far AS mean
    FROM booked WINDOW so_far AS (PARTITION BY movie_id ORDER BY booked_on)
), of_users AS (
    SELECT DISTINCT user_id, booked_on, count(*) OVER so_far AS n, avg(rating) OVER so_far AS mean
    FROM booked WINDOW so_far AS (PARTITION BY user_id ORDER BY booked_on)
), own AS (
    SELECT user_id, movie_id, rated_at, rated_on, avg(rating) AS own_rating
    FROM attributed WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT own.user_id, own.movie_id, rated_at, own_rating, coalesce(m.n, 0) AS movie_n,
       m.mean AS movie_avg, coalesce(u.n, 0) AS user_n, u.mean AS user_avg
FROM own ASOF LEFT JOIN of_movies m ON own.movie_id = m.movie_id AND rated_on > m.booked_on
ASOF LEFT JOIN of_users u ON own.user_id = u.user_id AND rated_on > u.booked_on
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a movie's rating count spiked above its trailing daily average."""
    return trends.rating_bursts(Warehouse(spark, data_dir).ratings)


RATING_BURSTS_SQL = f"""WITH {STORED_RATINGS_CTE}, busy AS (
    SELECT movie_id, rated_on, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM valid WHERE rated_on IS NOT NULL GROUP BY ALL HAVING n_ratings >= 10
)
SELECT busy.*, count(rating) AS n_before, avg(rating) AS avg_before
FROM busy LEFT JOIN valid
    ON valid.movie_id = busy.movie_id AND busy.rated_on - valid.rated_on BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4 HAVING 28 * n_ratings > 5 * n_before
"""


def monthly_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five words by month-over-month growth in relative frequency."""
    warehouse = Warehouse(spark, data_dir)
    return trends.monthly_rising_words(warehouse.corpus, warehouse.stopwords)


MONTHLY_RISING_WORDS_SQL = f"""WITH {STORED_REVIEWS_CTE}, counts AS (
    SELECT CAST(date_trunc('month', make_timestamp(epoch_us(posted_at))) AS DATE) AS month_start,
           word, count(*) AS n
    FROM words WHERE posted_at IS NOT NULL GROUP BY ALL
), volumes AS (
    SELECT month_start, sum(n) AS total FROM counts GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(past.n, 0) AS n_before, volumes.total, earlier.total AS total_before
    FROM counts this JOIN volumes USING (month_start)
    JOIN volumes earlier ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
    LEFT JOIN counts past ON past.month_start = earlier.month_start AND past.word = this.word
)
SELECT month_start, {place("month_start", "n / (n_before + 1) DESC, word")}, word, n, n_before,
       (n * total_before) / ((n_before + 1) * total) AS growth
FROM compared WHERE n >= 5 QUALIFY place <= 5
"""
