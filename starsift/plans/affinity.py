"""Plans for movie and user similarity, computed from the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analyses import affinity, lookalikes
from starsift.plans.sql import STORED_RATINGS_CTE, place
from starsift.sources.warehouse import Warehouse


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five most similar movies by Jaccard similarity of their raters."""
    return affinity.similar_movies(Warehouse(spark, data_dir).ratings)


SIMILAR_MOVIES_SQL = f"""WITH {STORED_RATINGS_CTE}, shelves AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM attributed GROUP BY user_id, movie_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_shared,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM shelves a JOIN shelves b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
)
SELECT movie_id, {place("movie_id", "similarity DESC, other_movie_id")}, other_movie_id, n_shared,
       similarity
FROM pairs WHERE n_shared >= 5 QUALIFY place <= 5
"""


def movie_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies with high audience overlap, e.g. series and niches."""
    return affinity.movie_audience_groups(Warehouse(spark, data_dir).ratings)


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets of liked movies, for use in bundles and collections."""
    return affinity.frequent_movie_sets(Warehouse(spark, data_dir).ratings)


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's random-walk centrality in the graph of users and liked movies."""
    return affinity.movie_walk_rank(Warehouse(spark, data_dir).ratings)


def approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose sets of rated movies are near-duplicates."""
    return lookalikes.lookalike_raters(Warehouse(spark, data_dir).ratings)
