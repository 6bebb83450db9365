"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from starsift.jobs import (
    audits,
    exports,
    loads,
    merges,
    refreshes,
    reports,
    retention,
    runs,
    scoring,
    searches,
    streams,
)
from starsift.plans.catalog import PLANS
from starsift.session import build_session
from starsift.storage.folders import Paths, validate_paths, write_table

JOBS = (
    reports.movie_report,
    reports.genre_report,
    reports.gender_report,
    reports.age_report,
    reports.clean_review_files,
    reports.review_stats_report,
    reports.aspect_report,
    reports.sentiment_words_report,
    reports.category_words_report,
    runs.run_rating_reports,
    runs.run_review_reports,
    loads.load_ratings,
    loads.load_movies,
    loads.load_users,
    loads.load_reviews,
    audits.audit_delivery,
    audits.measure_drift,
    merges.merge_movies,
    merges.merge_users,
    refreshes.refresh_ratings,
    refreshes.refresh_words,
    exports.export_reviews,
    retention.list_current,
    retention.list_superseded,
    scoring.score_ratings,
    scoring.score_sentiment,
    scoring.score_aspects,
    scoring.score_accents,
    searches.find_reviews,
    streams.stream_movie_ratings,
    streams.stream_genre_daily_ratings,
    streams.stream_segment_ratings,
    streams.stream_latest_ratings,
    streams.stream_rating_sittings,
    streams.stream_clean_reviews,
    streams.stream_aspect_sentiment,
    streams.stream_top_words,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 on failure and 2 for bad arguments."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **arguments)
    except (OSError, ValueError, ArithmeticError, PySparkException, Py4JError) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per job and one per plan under ``query``."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Rating and review analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job).set_defaults(
            command=job
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a warehouse folder."
    )
    plan_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, plan in PLANS.items():
        plan_parser = _add_command(plan_subparsers, name, plan)
        plan_parser.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
        plan_parser.set_defaults(command=_run_plan, plan=plan)
    return parser


def _run_plan(
    spark: SparkSession,
    plan: Callable,
    data_dir: str,
    output: str | None,
    **options: object,
) -> None:
    validate_paths(spark, data_dir, output=output)
    result = plan(spark, data_dir, **options)
    if output is None:
        result.show(truncate=60)
    else:
        write_table(result, output)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "'")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            _add_argument(parser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    nargs = "+" if parameter.annotation == Paths else None
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, nargs=nargs)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        converter = {int: int, datetime: _instant}.get(parameter.annotation, str)
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(
            option,
            nargs=nargs,
            type=converter,
            default=parameter.default,
            help=help_text,
        )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
