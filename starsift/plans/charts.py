"""Plans that rank movies using the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import charts
from starsift.plans.sql import STORED_RATINGS_CTE, place
from starsift.sources.warehouse import Warehouse


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated movies per genre."""
    tables = Warehouse(spark, data_dir)
    return charts.top_movies_by_genre(tables.ratings, tables.movies)


TOP_MOVIES_BY_GENRE_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT genre, {place("genre", "avg(rating) DESC, movie_id")}, movie_id, title,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN distinct_genres USING (movie_id)
GROUP BY genre, movie_id, title HAVING n_ratings >= 5 AND avg_rating > 0 QUALIFY place <= 5
"""


def top_movies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated movies per gender and age band."""
    tables = Warehouse(spark, data_dir)
    return charts.top_movies_by_segment(tables.ratings, tables.users, tables.movies)


TOP_MOVIES_BY_SEGMENT_SQL = f"""WITH {STORED_RATINGS_CTE}
SELECT gender, age_band, {place("gender, age_band", "avg(rating) DESC, movie_id")}, movie_id, title,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid GROUP BY gender, age_band, movie_id, title
HAVING n_ratings >= 5 AND avg_rating > 0 QUALIFY place <= 5
"""


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by Bayesian average, shrinking each mean towards the global mean."""
    tables = Warehouse(spark, data_dir)
    return charts.weighted_movie_ranking(tables.ratings, tables.movies)


WEIGHTED_MOVIE_RANKING_SQL = f"""WITH {STORED_RATINGS_CTE}, scored AS (
    SELECT movie_id, title, count(*) AS n_ratings,
           (sum(rating) + 5 * (SELECT avg(rating) FROM valid)) / (count(*) + 5) AS score
    FROM valid GROUP BY movie_id, title
)
SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS place FROM scored
"""
