"""Resumable pipelines that generate a full set of reports.

Each step writes ``<output_root>/<step>`` atomically. On restart, a pipeline skips the steps whose
output is already complete and runs the rest.
"""

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.analyses.ratings import movie_statistics, aggregate_genre_totals
from starsift.jobs import reports
from starsift.operators.joins import attach_titles
from starsift.sources import files
from starsift.sources.reports import format_report, write_report
from starsift.storage.folders import Folder, Paths, validate_paths
from starsift.storage.scratch import checkpoint

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]


def run_rating_reports(
    spark: SparkSession,
    movies: str,
    users: str,
    ratings: Paths,
    output_root: str,
    *,
    after_step: StepListener | None = None,
) -> None:
    """Generate the movie, genre, gender and age reports in a single pass over the ratings.

    ``after_step`` is called with the name of each report as soon as it is complete.
    """
    validate_paths(spark, movies, users, ratings)
    movies_df = files.read_movies(spark, movies)
    short_titles_df = files.read_movies(spark, movies, "first_field")

    @cache
    def get_movie_stats() -> DataFrame:
        stats = movie_statistics(
            files.read_ratings(spark, ratings), files.read_users(spark, users)
        )
        return checkpoint(stats)

    def get_rated_movie_stats() -> DataFrame:
        return get_movie_stats().filter(col("n_ratings") > 0)

    builders = {
        "movie": lambda: attach_titles(get_rated_movie_stats(), short_titles_df),
        "genre": lambda: aggregate_genre_totals(get_rated_movie_stats(), movies_df),
        "gender": lambda: attach_titles(get_movie_stats(), movies_df),
        "age": lambda: attach_titles(get_movie_stats(), movies_df),
    }

    def write(name: str, output: str) -> None:
        write_report(format_report(builders[name](), name), output)

    _run_steps(
        spark,
        {name: partial(write, name) for name in builders},
        output_root,
        after_step,
    )


def run_review_reports(
    spark: SparkSession,
    stopwords: str,
    reviews: Paths,
    output_root: str,
    *,
    after_step: StepListener | None = None,
) -> None:
    """Clean the review files once and generate the four review reports from the result.

    ``after_step`` is called with the name of each step as soon as it is complete.
    """
    validate_paths(spark, stopwords, reviews)
    cleaned_path = f"{output_root}/cleaned"
    steps = {
        "cleaned": partial(reports.clean_review_files, spark, stopwords, reviews),
        "stats": partial(reports.review_stats_report, spark, cleaned_path),
        "aspects": partial(reports.aspect_report, spark, cleaned_path),
        "sentiment_words": partial(reports.sentiment_words_report, spark, cleaned_path),
        "category_words": partial(reports.category_words_report, spark, cleaned_path),
    }
    _run_steps(spark, steps, output_root, after_step)


def _run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[str], None]],
    output_root: str,
    after_step: StepListener | None,
) -> None:
    for name, run_step in steps.items():
        folder = Folder(spark, output_root) / name
        if folder.is_complete():
            log.info("%s is already complete", folder.path)
            continue
        if folder.exists():
            raise FileExistsError(
                f"{folder.path} is incomplete and not from a run; move it away"
            )
        run_step(folder.path)
        log.info("wrote %s", folder.path)
        if after_step is not None:
            after_step(name)
