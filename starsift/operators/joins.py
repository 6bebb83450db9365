"""Lookup joins for movie and user attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, format_string

from starsift.functions.segments import UNKNOWN, age_band, gender_group
from starsift.functions.strings import distinct_tags

# Placeholder title for a movie id that is missing from the catalogue.
UNKNOWN_TITLE = "Unknown Movie (%s)"


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, with ``lookup``, whose keys are not.

    No broadcast hint is used: Spark broadcasts ``lookup`` only if it is small enough, and
    otherwise shuffles both sides and splits the skewed partitions of ``facts`` across tasks.
    It can only split them when both shuffles are exclusive to the join. A plain equi-join doesn't
    guarantee that: it could reuse the shuffle that deduplicated ``lookup``, or a downstream
    aggregation could reuse the join's. Adding the key's hash to the join condition prevents both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions.append(F.hash(*keys) == F.hash(*lookup_keys))
    renamed = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return facts.join(renamed, conditions, how).drop(*lookup_keys)


def attach_titles(
    df: DataFrame, movies: DataFrame, *extra_cols: str, skewed: bool = False
) -> DataFrame:
    """Add the movie's ``title`` and ``extra_cols``. Missing titles get a placeholder with the id.

    ``df`` is usually aggregated per movie, so a plain join reuses the existing partitioning of both
    sides. Set ``skewed`` if it contains individual ratings.
    """
    joined = _join_movies(
        df, movies.select("movie_id", "title", *extra_cols), "left", skewed
    )
    placeholder = format_string(UNKNOWN_TITLE, "movie_id")
    return joined.withColumn("title", coalesce("title", placeholder))


def attach_genres(df: DataFrame, movies: DataFrame, skewed: bool = False) -> DataFrame:
    """Add the ``genres`` array, dropping unknown movies. See ``attach_titles`` for ``skewed``."""
    return _join_movies(df, movies.select("movie_id", "genres"), "inner", skewed)


def explode_distinct_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct, non-blank ``genre`` of its movie."""
    cleaned_movies = movies.withColumn("genres", distinct_tags("genres"))
    with_genres = attach_genres(df, cleaned_movies, skewed=True)
    return with_genres.withColumn("genre", explode("genres")).drop("genres")


def attach_user_segment(
    ratings: DataFrame,
    users: DataFrame,
    col: str | Sequence[str],
    default: str = UNKNOWN,
) -> DataFrame:
    """Add one or more string columns from ``users``, using ``default`` for unknown users."""
    cols = [col] if isinstance(col, str) else list(col)
    return skew_safe_join(ratings, users.select("user_id", *cols), "user_id").fillna(
        default, cols
    )


def attach_audience(ratings: DataFrame, users: DataFrame, *segments: str) -> DataFrame:
    """Add the user's ``gender``, ``age_band`` or both (the default), computed once per user."""
    segment_exprs = {"gender": gender_group("gender"), "age_band": age_band("age")}
    segment_cols = segments or tuple(segment_exprs)
    user_segments = users.select(
        "user_id", *[segment_exprs[name].alias(name) for name in segment_cols]
    )
    return attach_user_segment(ratings, user_segments, segment_cols)


def _join_movies(df: DataFrame, movies: DataFrame, how: str, skewed: bool) -> DataFrame:
    joined = (
        skew_safe_join(df, movies, "movie_id", how)
        if skewed
        else df.join(movies, "movie_id", how)
    )
    return joined.select(*df.columns, *movies.drop("movie_id").columns)
