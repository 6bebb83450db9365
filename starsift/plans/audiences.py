"""Plans that break down the stored ratings by user and demographic segment."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import audiences
from starsift.plans.sql import STORED_RATINGS_CTE
from starsift.sources.warehouse import Warehouse


def genre_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating by gender and age band, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return audiences.genre_audience_cube(tables.ratings, tables.users, tables.movies)


GENRE_AUDIENCE_CUBE_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT genre, coalesce(valid.gender, 'All') AS gender, coalesce(valid.age_band, 'All') AS age_band,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN listed_genres USING (movie_id) GROUP BY genre, CUBE (valid.gender, valid.age_band)
"""


def gender_gap_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's female minus male mean rating, with its standard error."""
    tables = Warehouse(spark, data_dir)
    return audiences.gender_gap_movies(tables.ratings, tables.users)


GENDER_GAP_MOVIES_SQL = f"""WITH {STORED_RATINGS_CTE}, sides AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance
    FROM valid GROUP BY ALL HAVING n >= 5
)
SELECT movie_id, m.n AS n_male, f.n AS n_female, m.mean AS male_avg, f.mean AS female_avg,
       f.mean - m.mean AS gap, sqrt(m.variance / m.n + f.variance / f.n) AS std_error
FROM sides m JOIN sides f USING (movie_id) WHERE m.gender = 'M' AND f.gender = 'F'
"""


def release_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by release decade and age band."""
    tables = Warehouse(spark, data_dir)
    return audiences.release_decade_ratings(tables.ratings, tables.users, tables.movies)


RELEASE_DECADE_RATINGS_SQL = rf"""WITH {STORED_RATINGS_CTE}, years AS (
    SELECT movie_id, regexp_extract(title, '(?s).*\((\d\d\d\d)\)', 1) AS year FROM current_movies
)
SELECT CAST(year AS INTEGER) // 10 * 10 AS release_decade, age_band, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM valid JOIN years USING (movie_id) WHERE year <> '' GROUP BY ALL
"""


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's counts, mean rating, all-user mean on the same movies and top genre."""
    tables = Warehouse(spark, data_dir)
    return audiences.rater_profiles(tables.ratings, tables.movies)


RATER_PROFILES_SQL = f"""WITH {STORED_RATINGS_CTE}, favourites AS (
    SELECT user_id, genre AS top_genre FROM valid JOIN distinct_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, avg(crowd) AS crowd_avg, top_genre
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS crowd FROM valid)
LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""
