"""Tests for the load, audit, merge, refresh and export jobs."""

import gzip

import pytest
from pyspark.sql.functions import substring_index

from starsift.cli import main
from starsift.jobs import audits, exports, loads, merges, refreshes
from starsift.plans import ratings, upkeep
from starsift.sources.files import read_reviews
from starsift.sources.warehouse import Warehouse
from starsift.storage.folders import Folder
from starsift.storage.tables import SnapshotTable
from tests.brute_force import ReferenceTables
from tests.support import (
    assert_rows_equal,
    rows,
    parse_utc,
    write_text,
    write_warehouse,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return write_warehouse(
        tmp_path / "warehouse",
        ratings=[("1", "10", 1.0, None, parse_utc("2024-01-01").date())] * 3,
        movies=[
            (1, "1", "Harbor Lights (2001)", ["Drama", "Romance"]),
            (2, "2", "Long Road, The (1999)", ["Action", "Drama"]),
            (3, "5", None, None),
        ],
        raters=[(1, "1", "M", 18), (2, "2", "F", 19), (3, "50", None, 30)],
        reviews=[(1, "r", "Giá giá!", " PRICES")],
        stopwords=[("Rất",), ("và",)],
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a runner that interrupts a job after its output is staged but before it is published."""

    def interrupt(*_):
        raise InterruptedError

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_to", interrupt)
            job(*args)

    return run


def test_load_jobs_produce_expected_tables(spark, delivery, tmp_path):
    rating_rows = rows(
        loads.load_ratings(spark, delivery.ratings, tmp_path / "ratings")
    )
    assert len(rating_rows) == 18 and ("ratings_2.txt", "3", "88", None) in rating_rows
    assert rows(loads.load_movies(spark, delivery.movies, tmp_path / "movies")) == [
        ("1", "Harbor Lights (2001)", ["Drama", "Romance"]),
        ("10", "Paper Kites (2010)", ["Comedy", "Comedy"]),
        ("2", "Long Road, The (1999)", ["Drama", "Action"]),
    ]
    user_rows = rows(loads.load_users(spark, delivery.users, tmp_path / "users"))
    assert user_rows[-2:] == [("7", "X", -1, "0-18"), ("8", "F", 40, "35-50")]
    review_rows = rows(
        loads.load_reviews(spark, delivery.reviews, tmp_path / "reviews")
    )
    assert review_rows[2] == (
        "2",
        "Khách sạn cũ,ồn 2/10",
        "OVERALL",
        "HOTEL",
        "NEGATIVE",
        ["extra"],
    )


def test_audit_reports_file_and_line_number_of_malformed_lines(
    spark, delivery, tmp_path
):
    input_args = ["--ratings", *delivery.ratings, "--movies", delivery.movies]
    assert main(["audit-delivery", str(tmp_path / "audit"), *input_args]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "audit/verdicts"))) == [
        ("movie_lines", "ok", 3),
        ("movie_lines", "short", 2),
        ("movie_lines", "superseded", 1),
        ("rating_lines", "bad_number", 2),
        ("rating_lines", "ok", 16),
        ("rating_lines", "short", 1),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "audit/quarantine"))
    assert rows(
        quarantine_df.select(substring_index("file", "/", -1), "line_no", "line")
    ) == [
        ("movies.txt", 5, "3,Untagged (2005),"),
        ("movies.txt", 6, "4"),
        ("ratings_1.txt", 1, "UserID,MovieID,Rating"),
        ("ratings_1.txt", 13, "1,55,"),
        ("ratings_2.txt", 6, "3,88,bad"),
    ]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("a", "b"):
        lines = [f"{name}{n}" if n % 7 == 0 else "u,m,4" for n in range(1, 1201)]
        write_text(tmp_path / "in" / name, "\n".join(lines))
    audits.audit_delivery(spark, tmp_path / "audit", ratings=tmp_path / "in")
    quarantined_rows = spark.read.parquet(str(tmp_path / "audit/quarantine")).collect()
    assert len(quarantined_rows) == 2 * (1200 // 7)
    assert all(row.line == f"{row.file[-1]}{row.line_no}" for row in quarantined_rows)


def test_quarantine_counts_match_malformed_line_counts(spark, odd_dir, tmp_path):
    path = str(tmp_path / "quarantine")
    counts_df = upkeep.input_line_audit(spark, odd_dir, path)
    malformed_df = counts_df.filter("verdict IN ('blank', 'short', 'bad_number')")
    assert rows(
        spark.read.parquet(path).groupBy("input_name", "verdict").count()
    ) == rows(malformed_df)


def test_drift_compares_value_distributions_per_field(spark, warehouse, tmp_path):
    rating_file = write_text(
        tmp_path / "ratings", "u,m,1\nu,m,1e0\nu,m,10\nu,m,bad\nshort\n"
    )
    review_file = write_text(
        tmp_path / "reviews", "1;text;PRICES ; ;Positive\n2;short\n"
    )
    assert_rows_equal(
        audits.measure_drift(
            spark, warehouse, rating_file, review_file, tmp_path / "drift"
        ),
        [
            ("rating", "1.0", 3, 2, 1.0, 0.5, 0.5),
            ("rating", "other", 0, 2, 0.0, 0.5, 0.5),
            ("category", "PRICES", 1, 1, 1.0, 1.0, 0.0),
            ("aspect", "", 1, 1, 1.0, 1.0, 0.0),
            ("sentiment", "", 1, 0, 1.0, 0.0, 1.0),
            ("sentiment", "positive", 0, 1, 0.0, 1.0, 1.0),
        ],
    )


def test_merge_is_idempotent(spark, warehouse, delivery, tmp_path):
    table = SnapshotTable(spark, tmp_path / "movies")
    first_merge_df = merges.merge_movies(
        spark, warehouse, delivery.movies, table.folder.path
    )
    expected_outcomes = {
        "1": "unchanged",
        "2": "updated",
        "5": "kept",
        "10": "inserted",
    }
    assert dict(rows(first_merge_df.select("movie_id", "outcome"))) == expected_outcomes
    stored_rows = rows(table.read())
    second_merge_df = merges.merge_movies(
        spark, warehouse, delivery.movies, table.folder.path
    )
    assert {row[-1] for row in rows(second_merge_df)} == {"unchanged", "kept"}
    assert rows(table.read()) == stored_rows == rows(first_merge_df.drop("outcome"))


def test_interrupted_merge_leaves_table_unchanged(
    spark, warehouse, delivery, tmp_path, stop_before_publishing
):
    table = SnapshotTable(spark, tmp_path / "users")
    merges.merge_users(spark, warehouse, delivery.users, table.folder.path)
    rows_before = rows(table.read())
    update_file = tmp_path / "update.txt"
    update_file.write_text("50,F,unknown\n")
    stop_before_publishing(
        merges.merge_users, spark, warehouse, update_file, table.folder.path
    )
    assert rows(table.read()) == rows_before
    merges.merge_users(spark, warehouse, update_file, table.folder.path)
    assert set(rows(table.read())) - set(rows_before) == {("50", "F", 30)}


def test_refresh_applies_each_shard_exactly_once(
    spark, warehouse, delivery, tmp_path, stop_before_publishing
):
    single_run_rows = rows(
        refreshes.refresh_ratings(spark, warehouse, delivery.ratings, tmp_path / "a")
    )
    assert ("10", 3, 1.0, 8, 23 / 8) in single_run_rows and (
        "77",
        0,
        None,
        1,
        2.0,
    ) in single_run_rows

    table_path = tmp_path / "b"
    refreshes.refresh_ratings(spark, warehouse, [delivery.ratings_2] * 2, table_path)
    # Deliberately invalid Parquet data, so rereading the rating history fails.
    (tmp_path / "warehouse/ratings.parquet").write_text("broken")
    stop_before_publishing(
        refreshes.refresh_ratings, spark, warehouse, delivery.ratings, table_path
    )
    for _ in range(2):
        assert_rows_equal(
            refreshes.refresh_ratings(spark, warehouse, delivery.ratings, table_path),
            single_run_rows,
        )
    assert SnapshotTable(spark, table_path).version() == 2


def test_distinct_shards_with_same_file_name_are_each_applied_once(
    spark, warehouse, tmp_path
):
    write_text(tmp_path / "in/eu/part-r-00000", "a,1,1\n")
    write_text(tmp_path / "in/us [1] 100%/part-r-00000", "b,1,2\nc,1,3\n")
    for subdir in ("first", "resent"):
        write_text(tmp_path / f"in/{subdir}/shard=7/part-r-00000", "d,1,4\n")
    totals = refreshes.MovieTotals(spark, tmp_path / "totals")
    totals.start(Warehouse(spark, warehouse).ratings)
    for _ in range(2):
        totals.fold(tmp_path / "in", shards_per_step=2)
        assert ("1", 0, None, 4, 2.5) in rows(
            totals.current()
        ) and totals.table.version() == 2


def test_applied_shard_is_not_reread_and_size_change_is_rejected(
    spark, warehouse, tmp_path
):
    shard_path = tmp_path / "ratings.gz"
    table_path = tmp_path / "totals"
    n_bytes = shard_path.write_bytes(gzip.compress(b"a,1,1\n"))
    rows_before = rows(
        refreshes.refresh_ratings(spark, warehouse, shard_path, table_path)
    )
    # Deliberately invalid gzip data, so any attempt to read it fails.
    shard_path.write_text("x" * n_bytes)
    assert (
        rows(refreshes.refresh_ratings(spark, warehouse, shard_path, table_path))
        == rows_before
    )
    shard_path.write_text("x" * (n_bytes + 1))
    with pytest.raises(ValueError, match="different data"):
        refreshes.refresh_ratings(spark, warehouse, shard_path, table_path)


def test_refresh_words_is_idempotent(spark, warehouse, delivery, tmp_path):
    for _ in range(2):
        counts_df = refreshes.refresh_words(
            spark, warehouse, delivery.reviews, tmp_path / "words"
        )
        price_rows = rows(counts_df.filter("category = 'PRICES'"))
        assert price_rows == [("PRICES", "cao", 0, 1), ("PRICES", "giá", 2, 3)]


def test_enriched_ratings_rerun_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = rows(ratings.enriched_ratings(spark, odd_dir, str(tmp_path)))
    assert_rows_equal(
        ratings.enriched_ratings(spark, odd_dir, str(tmp_path)), first_run_rows
    )
    assert SnapshotTable(spark, tmp_path).read().count() == len(first_run_rows)


def test_enriched_ratings_are_partitioned_by_month(spark, odd_dir, tmp_path):
    enriched_df = ratings.enriched_ratings(spark, odd_dir, str(tmp_path))
    months_df = enriched_df.select("month_start").distinct()
    assert (None,) in rows(months_df)
    assert len(list(tmp_path.glob("version=0/rows/month_start=*"))) == months_df.count()


def test_interrupted_export_can_be_retried_and_round_trips(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    output_path = f"{tmp_path}/export/reviews"
    quarantine_path = f"{tmp_path}/export/quarantine"
    command = ["export-reviews", f"{odd_dir}/reviews.parquet", f"{tmp_path}/export"]
    stop_before_publishing(exports.export_reviews, spark, *command[1:])
    assert not list(tmp_path.iterdir())
    assert main(command) == 0
    reject_reasons = dict(
        rows(spark.read.parquet(quarantine_path).select("row_no", "reject_reason"))
    )
    assert set(reject_reasons.values()) == {"line_break", "delimiter", "short"}
    expected = [
        (
            *[
                v or ""
                for v in (
                    r.review_id,
                    r.comment_text,
                    r.category,
                    r.aspect,
                    r.sentiment,
                )
            ],
            [r.hotel_id] if r.hotel_id else [],
        )
        for r in ReferenceTables(odd_dir).reviews
        if r.row_no not in reject_reasons
    ]
    assert_rows_equal(read_reviews(spark, output_path), expected)
    assert main(command) == 1
