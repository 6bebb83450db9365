"""Plans that compute rating statistics from the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import adjusted, ratings
from starsift.plans.sql import STORED_RATINGS_CTE, trim_sql
from starsift.sources.warehouse import Warehouse
from starsift.storage.scratch import new_scratch_path
from starsift.storage.tables import SnapshotTable


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's title, mean rating and rating count."""
    tables = Warehouse(spark, data_dir)
    return ratings.movie_ratings(tables.ratings, tables.movies)


MOVIE_RATINGS_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY ALL
"""


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating and rating count."""
    tables = Warehouse(spark, data_dir)
    return ratings.genre_ratings(tables.ratings, tables.movies)


GENRE_RATINGS_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN listed_genres USING (movie_id) GROUP BY genre
"""


def ratings_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating for male and for female users."""
    tables = Warehouse(spark, data_dir)
    return ratings.ratings_by_gender(tables.ratings, tables.users, tables.movies)


_GENDER_MEANS = """
       coalesce(avg(rating) FILTER (gender = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (gender = 'F'), 0) AS female_avg"""
RATINGS_BY_GENDER_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT movie_id, title, {_GENDER_MEANS} FROM mentions GROUP BY movie_id, title
"""


def ratings_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating in each of the four age bands."""
    tables = Warehouse(spark, data_dir)
    return ratings.ratings_by_age(tables.ratings, tables.users, tables.movies)


_AGE_MEANS = """
       coalesce(avg(rating) FILTER (age_band = '0-18'), 0) AS avg_0_18,
       coalesce(avg(rating) FILTER (age_band = '18-35'), 0) AS avg_18_35,
       coalesce(avg(rating) FILTER (age_band = '35-50'), 0) AS avg_35_50,
       coalesce(avg(rating) FILTER (age_band = '50+'), 0) AS avg_50_plus"""
RATINGS_BY_AGE_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT movie_id, title, {_AGE_MEANS} FROM mentions GROUP BY movie_id, title
"""


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's overall, gender and age band means, flagging the top-rated movie."""
    tables = Warehouse(spark, data_dir)
    return ratings.movie_scorecard(tables.ratings, tables.users, tables.movies)


MOVIE_SCORECARD_SQL = f"""WITH {STORED_RATINGS_CTE}, stats AS (
    SELECT movie_id, title, count(rating) AS n_ratings, avg(rating) AS avg_rating,
           {_GENDER_MEANS}, {_AGE_MEANS}
    FROM mentions GROUP BY movie_id, title
)
SELECT *, movie_id IN (
    SELECT movie_id FROM stats WHERE n_ratings >= 5 AND avg_rating > 0
    ORDER BY avg_rating DESC, movie_id LIMIT 1
) AS is_best
FROM stats
"""


def enriched_ratings(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Join valid ratings to movie and user attributes and publish them partitioned by month.

    Each run publishes a new version of the ``SnapshotTable`` at ``table``, overwriting all rows.
    """
    tables = Warehouse(spark, data_dir)
    wide_df = ratings.enriched_ratings(tables.ratings, tables.users, tables.movies)
    target = SnapshotTable(spark, table or new_scratch_path(spark, "enriched_ratings"))
    # Rebalance to avoid small files in each partition and to split skewed months across tasks.
    return target.publish(
        wide_df.hint("rebalance", "month_start"), partition_by=["month_start"]
    )


ENRICHED_RATINGS_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT user_id, movie_id, rating, CAST(date_trunc('month', rated_on) AS DATE) AS month_start,
       valid.title,
       list_transform(coalesce(genres, []), lambda g: {trim_sql("coalesce(g, '')")}) AS genres,
       gender, age_band
FROM valid LEFT JOIN current_movies USING (movie_id)
"""


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating quartiles and standard deviation to identify divisive movies."""
    return ratings.movie_rating_spread(Warehouse(spark, data_dir).ratings)


MOVIE_RATING_SPREAD_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, stddev_samp(rating) AS rating_stddev,
       min(rating) FILTER (share >= 0.25) AS rating_q1,
       min(rating) FILTER (share >= 0.5) AS rating_median,
       min(rating) FILTER (share >= 0.75) AS rating_q3
FROM (SELECT *, cume_dist() OVER (PARTITION BY movie_id ORDER BY rating) AS share FROM valid)
GROUP BY movie_id
"""


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating, adjusted for per-user rating bias."""
    return adjusted.debiased_movie_ratings(Warehouse(spark, data_dir).ratings)


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating, down-weighting noisy and adversarial raters."""
    return adjusted.reputation_weighted_ratings(Warehouse(spark, data_dir).ratings)
