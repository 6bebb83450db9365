"""Tests for CLI exit codes and running query plans by name."""

import subprocess
import sys
from pathlib import Path

import pytest

import starsift
from starsift.cli import JOBS, build_parser, main
from tests.support import rows, read_output_lines, parse_utc, write_text

pytestmark = pytest.mark.usefixtures("spark")


def test_exits_nonzero_when_output_exists(delivery, tmp_path):
    write_text(tmp_path / "part-00000", "earlier\n")
    command = [
        sys.executable,
        "-m",
        "starsift",
        "aspect-report",
        delivery.reviews,
        str(tmp_path),
    ]
    root = Path(starsift.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1 and "already exists" in result.stderr
    assert read_output_lines(tmp_path) == ["earlier"]


def test_spark_failure_is_reported(tmp_path, capsys):
    # Intentionally invalid gzip data, so the read fails.
    corrupt_path = write_text(tmp_path / "reviews.gz", "broken")
    assert main(["load-reviews", corrupt_path, str(tmp_path / "out")]) == 1
    assert "starsift: " in capsys.readouterr().err and not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments", [[], ["movie-report", "only-one"], ["query", "nothing", "x"]]
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_every_command_prints_help(capsys):
    for name in ["query", *(job.__name__.replace("_", "-") for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert name in capsys.readouterr().out


def test_query_writes_parquet_or_prints_preview(spark, odd_dir, tmp_path, capsys):
    assert (
        main(["query", "top_aspects", odd_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert len(rows(spark.read.parquet(str(tmp_path / "out")))) == 2
    assert main(["query", "top_aspects", odd_dir]) == 0
    assert "positive" in capsys.readouterr().out


def test_cutoff_is_parsed_as_utc():
    command = ["query", "predict_ratings", "warehouse", "--cutoff", "2024-03-01"]
    args = build_parser().parse_args(command)
    assert args.cutoff == parse_utc("2024-03-01")
