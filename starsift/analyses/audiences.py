"""Rating statistics by user and demographic segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sqrt,
    struct,
    try_element_at,
    var_samp,
    when,
)

from starsift.analyses.ratings import explode_genres
from starsift.functions.strings import distinct_tags, empty_string_array
from starsift.operators.aggregates import pooled_rating_columns, rating_totals, sum_by
from starsift.operators.joins import attach_audience, skew_safe_join
from starsift.operators.partitioning import estimate_num_tasks
from starsift.operators.ranking import MIN_RATINGS
from starsift.operators.rows import filter_ratings_with_user, filter_valid_ratings

SUBTOTAL_LABEL = "All"


def genre_audience_cube(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return rating count and mean by genre, gender and age band, with ``All`` for subtotals."""
    segment_cols = ["gender", "age_band"]
    totals = rating_totals(
        attach_audience(filter_valid_ratings(ratings), users),
        ["movie_id", *segment_cols],
    )
    grouping_sets = [
        ["genre", *cols] for cols in (segment_cols, ["gender"], ["age_band"], [])
    ]
    cube = (
        explode_genres(totals, movies)
        .groupingSets(grouping_sets, "genre", *segment_cols)
        .agg(*pooled_rating_columns())
    )
    return cube.fillna(SUBTOTAL_LABEL, segment_cols)


def gender_gap_movies(
    ratings: DataFrame, users: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the female mean rating minus the male mean rating for each movie.

    Only movies with at least ``min_count`` ratings from each gender are included. ``std_error`` is
    the standard error of the gap; a gap within about two standard errors may be noise.
    """
    male_rating, female_rating = (
        when(col("gender") == code, col("rating")) for code in "MF"
    )
    gaps = (
        attach_audience(filter_valid_ratings(ratings), users, "gender")
        .groupBy("movie_id")
        .agg(
            count(male_rating).alias("n_male"),
            count(female_rating).alias("n_female"),
            avg(male_rating).alias("male_avg"),
            avg(female_rating).alias("female_avg"),
            (avg(female_rating) - avg(male_rating)).alias("gap"),
            sqrt(
                _variance_of_mean(male_rating) + _variance_of_mean(female_rating)
            ).alias("std_error"),
        )
    )
    return gaps.filter(least("n_male", "n_female") >= min_count)


def release_decade_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate ratings by age band and release decade, parsed from the title's last ``(YYYY)``."""
    years = regexp_extract_all("title", lit(r"\(([0-9]{4})\)"), 1)
    decade = (floor(try_element_at(years, lit(-1)).cast("int") / 10) * 10).cast("int")
    decades = movies.select("movie_id", decade.alias("release_decade")).dropna()
    with_age_band = attach_audience(filter_valid_ratings(ratings), users, "age_band")
    totals = skew_safe_join(
        rating_totals(with_age_band, ["movie_id", "age_band"]),
        decades,
        "movie_id",
        "inner",
    )
    n_ratings, avg_rating = pooled_rating_columns()
    return totals.groupBy("release_decade", "age_band").agg(
        n_ratings, count("*").alias("n_movies"), avg_rating
    )


def rater_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's counts, mean rating, all-user mean for the same movies, and top genre.

    The partition count scales with the number of ratings. Each partition pre-aggregates an even
    share of them, regardless of user or movie skew, so only partial aggregates are shuffled by user.
    """
    movie_means = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(avg("rating").alias("crowd"))
    )
    genres = movies.select("movie_id", distinct_tags("genres").alias("genres"))
    # A shuffle hash join streams the ratings side without sorting it.
    movie_lookup = movie_means.join(genres, "movie_id", "left").hint("shuffle_hash")
    user_ratings = filter_ratings_with_user(ratings).select(
        "user_id", "movie_id", "rating"
    )
    num_partitions = estimate_num_tasks(ratings.sparkSession, ratings.count())
    user_movie_totals = (
        skew_safe_join(user_ratings, movie_lookup, "movie_id")
        .withColumn("task", pmod(F.hash("user_id", "movie_id"), lit(num_partitions)))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "user_id", "movie_id", "genres")
        .agg(
            count("*").alias("n_ratings"),
            lit(1).alias("n_movies"),
            F.sum("rating").alias("rating_sum"),
            F.sum("crowd").alias("crowd_sum"),
        )
    )
    # Append a null genre to every movie so that the null group holds the user's overall totals.
    genre_keys = array_append(
        coalesce("genres", empty_string_array()), lit(None).cast("string")
    )
    exploded = user_movie_totals.withColumn("genre", explode(genre_keys)).drop(
        "movie_id", "genres"
    )
    by_genre = (
        sum_by(exploded, ["task", "user_id", "genre"])
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "genre")
        .agg(
            *pooled_rating_columns(),
            F.sum("n_movies").alias("n_movies"),
            (F.sum("crowd_sum") / F.sum("n_ratings")).alias("crowd_avg"),
        )
    )
    is_total = col("genre").isNull()
    metric_cols = ("n_ratings", "n_movies", "avg_rating", "crowd_avg")
    top_genre = F.min(when(~is_total, struct(-col("n_ratings"), "genre")))["genre"]
    return by_genre.groupBy("user_id").agg(
        *[F.max(when(is_total, col(name))).alias(name) for name in metric_cols],
        top_genre.alias("top_genre"),
    )


def _variance_of_mean(value: Column) -> Column:
    # Merging partial variances can leave floating-point error even when all values are equal.
    has_variance = F.min(value) < F.max(value)
    return when(has_variance, var_samp(value) / count(value)).otherwise(0.0)
