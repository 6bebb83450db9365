"""User segmentation by the genres of rated movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from starsift.functions.strings import distinct_tags
from starsift.graph.overlap import build_user_movies
from starsift.operators.joins import skew_safe_join
from starsift.operators.ordering import number_rows
from starsift.operators.partitioning import estimate_num_tasks
from starsift.storage.scratch import materialize


def build_taste_profiles(
    ratings: DataFrame, movies: DataFrame, min_movies: int = 5
) -> DataFrame:
    """Return ``n_movies`` and a genre ``profile`` for each user with at least ``min_movies``.

    The profile is a sparse vector with one dimension per genre, holding that genre's share of the
    genre tags on the user's rated movies. Users with no genre tags are excluded.
    """
    tags = movies.select("movie_id", explode(distinct_tags("genres")).alias("genre"))
    genres = number_rows(tags.select("genre").distinct(), ["genre"], "number")
    indexed_tags = skew_safe_join(tags, genres, "genre")
    genre_indices = indexed_tags.groupBy("movie_id").agg(
        collect_list(col("number") - 1).alias("axes")
    )

    user_movies = build_user_movies(ratings)
    movie_counts = user_movies.groupBy("user_id").agg(count("*").alias("n_movies"))
    # A shuffle hash join avoids sorting user_movies. Repartition before exploding to balance tasks.
    genre_counts = (
        skew_safe_join(
            user_movies, genre_indices.hint("shuffle_hash"), "movie_id", "inner"
        )
        .repartition(
            estimate_num_tasks(user_movies.sparkSession, user_movies.count()),
            "user_id",
            "movie_id",
        )
        .withColumn("axis", explode("axes"))
        .groupBy("user_id", "axis")
        .count()
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("axis", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    shares = transform("counts", lambda entry: entry["count"] / col("total"))
    profile = _sparse_vector(genres.count(), col("counts.axis"), shares)
    active_users = movie_counts.filter(col("n_movies") >= min_movies).join(
        genre_counts, "user_id"
    )
    return active_users.select("user_id", "n_movies", profile.alias("profile"))


def rater_taste_clusters(
    ratings: DataFrame,
    movies: DataFrame,
    n_clusters: int = 8,
    min_movies: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the users from ``build_taste_profiles`` with k-means and assign ``cluster_no``."""
    profiles = materialize(build_taste_profiles(ratings, movies, min_movies))
    if profiles.isEmpty():
        return profiles.select("user_id", "n_movies", lit(0).alias("cluster_no"))
    features = profiles.withColumnRenamed("profile", "features")
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    return (
        kmeans.fit(features)
        .transform(features)
        .select("user_id", "n_movies", "cluster_no")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark SQL has no function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    json_col = to_json(
        array(struct(*[value.alias(name) for name, value in fields.items()]))
    )
    return from_json(json_col, ArrayType(VectorUDT()))[0]
