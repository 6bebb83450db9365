"""Tests that streaming jobs match brute-force results regardless of batching and restarts."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.analyses.cleaning import clean_reviews
from starsift.analyses.ratings import movie_ratings
from starsift.jobs import streams
from starsift.plans.reviews import TOP_WORDS_BY_SENTIMENT_SQL
from starsift.plans.sql import STORED_RATINGS_CTE
from starsift.sources import files
from starsift.sources.warehouse import SCHEMAS
from starsift.storage.folders import Folder
from starsift.streaming.base import read_text_stream
from starsift.streaming.ratings import MovieRatingStream
from starsift.streaming.sittings import SessionizationStream
from tests.brute_force import ReferenceTables, group_by_key, trim
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    rows,
    parse_utc,
    write_text,
    write_warehouse,
)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table to a job in three files, failing during the second.

    The failure is injected right after that run's first publish, so the batch is replayed on restart.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_move_to = Folder.move_to

    def publish_then_fail(staging_dir, target):
        original_move_to(staging_dir, target)
        raise InterruptedError

    def run(job, table_name, *lookups):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        chunk_size = math.ceil(len(table) / 3)
        args = spark, *lookups, input_dir, tmp_path / "root"
        for index in range(3):
            chunk = table.slice(index * chunk_size, chunk_size)
            if "line" in table.column_names:
                write_text(
                    input_dir / f"{index}.txt", "\n".join(chunk["line"].to_pylist())
                )
            else:
                pq.write_table(chunk, input_dir / f"{index}.parquet")
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Folder, "move_to", publish_then_fail)
                    job(*args)
            else:
                completed_job = job(*args)
        return completed_job

    return run


def assert_stored_rows_equal(job, expected):
    """Assert that both the job's result and its stored files match the expected rows.

    The latest files of each partition are read directly with PyArrow, bypassing Spark.
    """
    partition_dirs = Path(job.root, "table").glob("batch=*/*=*")
    latest_dirs = {
        d.name: d
        for d in sorted(partition_dirs, key=lambda d: int(d.parent.name.split("=")[1]))
    }
    part_files = [
        file for folder in latest_dirs.values() for file in folder.glob("*.parquet")
    ]
    result_df = job.current()
    tables = [
        pq.ParquetFile(file, coerce_int96_timestamp_unit="us").read()
        for file in part_files
    ]
    schema = result_df.limit(0).toArrow().schema
    arrow_table = pa.concat_tables(
        table.select(result_df.columns).cast(schema) for table in tables
    )
    assert_rows_equal(arrow_table, expected)
    assert_rows_equal(result_df, expected)


def test_movie_averages(spark, replay, delivery, tmp_path):
    job = replay(streams.stream_movie_ratings, "rating_lines", delivery.movies)
    ratings_df = files.read_ratings(spark, tmp_path / "inbox")
    expected_df = movie_ratings(ratings_df, files.read_movies(spark, delivery.movies))
    assert_stored_rows_equal(
        job, rows(expected_df.select("movie_id", "title", "n_ratings", "avg_rating"))
    )


def test_daily_genre_averages_and_quarantined_ratings(replay, odd_dir):
    job = replay(streams.stream_genre_daily_ratings, "ratings", odd_dir)
    tables = ReferenceTables(odd_dir)
    genres = tables.latest("movies", "movie_id", "genres")
    non_null = [r for r in tables.read("ratings") if None not in (r.movie_id, r.rating)]
    valid = [row for row in non_null if math.isfinite(row.rating)]
    timestamped = [row for row in valid if row.rated_at]
    on_time = [
        row
        for row in timestamped
        if 0 <= (row.delivered_on - row.rated_at.date()).days <= 7
    ]
    keyed_ratings = (
        ((trim(genre), row.rated_at.date()), row.rating)
        for row in on_time
        for genre in genres.get(row.movie_id, [])
    )
    assert_stored_rows_equal(
        job,
        [(*k, len(v), fmean(v)) for k, v in group_by_key(keyed_ratings, list).items()],
    )
    quarantined = [vars(row).values() for row in valid if row not in on_time]
    assert_rows_equal(job.set_aside.read().select(*vars(valid[0])), quarantined)


def test_segment_averages(replay, odd_dir):
    job = replay(streams.stream_segment_ratings, "ratings", odd_dir)
    expected_sql = f"""WITH {STORED_RATINGS_CTE}
    SELECT movie_id, gender, age_band, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM valid GROUP BY ALL"""
    assert_matches_sql(job.current(), odd_dir, expected_sql)
    assert_stored_rows_equal(job, rows(job.current()))


def test_keeps_latest_rating_per_user_and_movie(replay, odd_dir):
    job = replay(streams.stream_latest_ratings, "ratings")
    min_timestamp = parse_utc("1900-01-01")
    sorted_ratings = sorted(
        ReferenceTables(odd_dir).ratings,
        key=lambda r: (r.rated_at or min_timestamp, r.rating),
    )
    latest_ratings = {(row.user_id, row.movie_id): row.rating for row in sorted_ratings}
    ratings_by_movie = group_by_key(
        ((movie, rating) for (_, movie), rating in latest_ratings.items()), list
    )
    assert_stored_rows_equal(
        job, [(movie, len(v), fmean(v)) for movie, v in ratings_by_movie.items()]
    )
    stored_df = job.standing().select("user_id", "movie_id", "rating")
    assert_rows_equal(
        stored_df, [(*key, rating) for key, rating in latest_ratings.items()]
    )


def test_superseded_outlier_does_not_affect_average(spark, tmp_path):
    batches = [
        [("a", "1", 1e300), ("b", "1", 0.1)],
        [("a", "1", 5.0, parse_utc("2024-01-01"))],
        [("a", "1", 0.2, parse_utc("2024-02-01")), ("b", "1", 0.1)],
        [],
    ]
    (tmp_path / "inbox").mkdir()
    for index, batch in enumerate(batches):
        pq.write_table(
            create_arrow_table(SCHEMAS["ratings"], batch),
            tmp_path / f"inbox/{index}.parquet",
        )
    job = streams.stream_latest_ratings(
        spark, tmp_path / "inbox", tmp_path / "root", None, 1
    )
    assert job.table.last_batch() == 3
    assert_rows_equal(job.current(), [("1", 2, 0.15)])


def test_latest_ratings_use_rocksdb_state_store(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    ratings = create_arrow_table(SCHEMAS["ratings"], [("a", "1", 2.0), ("b", "1", 4.0)])
    pq.write_table(ratings, tmp_path / "inbox/0.parquet")
    job = streams.stream_latest_ratings(spark, tmp_path / "inbox", tmp_path / "root")
    assert_rows_equal(job.current(), [("1", 2, 3.0)])
    assert list((tmp_path / "root/checkpoint/state").rglob("*.sst"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_sessionization(replay, odd_dir):
    job = replay(streams.stream_rating_sittings, "ratings")
    user_events = (
        (r.user_id, (r.rated_at, r.rating))
        for r in ReferenceTables(odd_dir).ratings
        if r.rated_at
    )
    expected = []
    for user, ratings in group_by_key(user_events, sorted).items():
        sessions = []
        for rated_at, rating in ratings:
            if not sessions or rated_at - sessions[-1][-1][0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((rated_at, rating))
        expected += [
            (user, s[0][0], s[-1][0], len(s), fmean(r for _, r in s)) for s in sessions
        ]
    assert_stored_rows_equal(job, expected)


def get_sessions_after_batches(job, *batches):
    for timestamps in batches:
        batch_df = create_df(
            job.spark, "ratings", [("a", "1", 4.0, ts) for ts in timestamps]
        )
        job.apply(job.prepare(batch_df), job.table.last_batch() + 1)
    return [
        (f"{row[1]:%d %H:%M}", f"{row[2]:%d %H:%M}", row[3])
        for row in rows(job.current())
    ]


def test_late_rating_merges_sessions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    job = SessionizationStream(spark, tmp_path, period_days=1)
    batches = ["02 00:00", "02 01:00", "03 15:00"], ["02 00:30", "01 23:45"]
    sessions = get_sessions_after_batches(
        job, *([parse_utc(f"2024-01-{time}") for time in batch] for batch in batches)
    )
    assert sessions == [("01 23:45", "02 01:00", 4), ("03 15:00", "03 15:00", 1)]
    assert job.table.written_by(1) == {"2024-01-01_0", "2024-01-02_0"}


def test_multi_day_session_remains_a_single_row(spark, tmp_path):
    job = SessionizationStream(spark, tmp_path, period_days=1, n_buckets=3)
    timestamps = [
        parse_utc("2024-01-01 23:45") + timedelta(minutes=30 * n) for n in range(241)
    ]
    sessions = get_sessions_after_batches(
        job, timestamps[:49], timestamps[49:240], timestamps[240:]
    )
    assert sessions == [("01 23:45", "06 23:45", 241)]


def test_reviews_are_cleaned_exactly_once(spark, replay, delivery, tmp_path):
    job = replay(streams.stream_clean_reviews, "review_lines", delivery.stopwords)
    reviews_df = files.read_reviews(spark, tmp_path / "inbox")
    expected_df = clean_reviews(
        reviews_df, files.read_stopwords(spark, delivery.stopwords)
    )
    assert rows(job.current()) == rows(expected_df)


def test_aspect_sentiment_over_seven_day_sliding_windows(replay, odd_dir):
    job = replay(streams.stream_aspect_sentiment, "reviews")
    keyed_sentiments = (
        ((trim(row.aspect), row.posted_at.date() - timedelta(offset_days)), sentiment)
        for row in ReferenceTables(odd_dir).reviews
        if (sentiment := trim(row.sentiment).lower()) in ("positive", "negative")
        if row.posted_at and trim(row.aspect)
        for offset_days in range(7)
    )
    expected = [
        (
            *key,
            counts["positive"],
            counts["negative"],
            counts["negative"] / counts.total(),
        )
        for key, counts in group_by_key(keyed_sentiments, Counter).items()
    ]
    assert_stored_rows_equal(job, expected)


def test_top_words(replay, odd_dir):
    job = replay(streams.stream_top_words, "reviews", odd_dir)
    assert_matches_sql(job.current(), odd_dir, TOP_WORDS_BY_SENTIMENT_SQL)
    assert job.table.version() == 2


def get_io_record_counts(spark):
    """Return the input and output record counts of all stages so far, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
    java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {
        stage.stageId(): (stage.inputRecords(), stage.outputRecords())
        for stage in java_stages
    }


@pytest.mark.parametrize(
    "name", ["movie_ratings", "segment_ratings", "latest_ratings", "rating_sittings"]
)
def test_single_row_batch_rewrites_only_its_partition(spark, delivery, tmp_path, name):
    history = [
        (f"u{n}", f"m{n}", 3.0, parse_utc("2024-01-01") + timedelta(n % 90))
        for n in range(100_000)
    ]
    initial_row, late_row = (
        ("u0", "m0", rating, parse_utc("2024-01-01 00:10")) for rating in (1.0, 5.0)
    )
    lookups = {
        "movie_ratings": [delivery.movies],
        "segment_ratings": [write_warehouse(tmp_path / "warehouse")],
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, batch in enumerate([[*history, initial_row], [late_row]]):
        if name == "movie_ratings":
            write_text(
                input_dir / f"{index}",
                "".join(f"{u},{m},{r}\n" for u, m, r, _ in batch),
            )
        else:
            pq.write_table(
                create_arrow_table(SCHEMAS["ratings"], batch), input_dir / f"{index}"
            )
        prev_stage_id = max(get_io_record_counts(spark), default=-1)
        job = getattr(streams, f"stream_{name}")(
            spark, *lookups.get(name, []), input_dir, tmp_path / "root"
        )
    io_counts = [
        counts
        for stage_id, counts in get_io_record_counts(spark).items()
        if stage_id > prev_stage_id
    ]
    n_read, n_written = map(sum, zip(*io_counts))
    (partition,) = job.table.written_by(1)
    n_rows = spark.read.parquet(job.table.current()[partition]).count()
    assert (
        n_rows < 10_000
        and 1 <= n_read < 2 * n_rows + 100
        and n_rows <= n_written < 2 * n_rows + 20
    )
    assert job.current().count() == 100_000


def test_running_query_processes_new_files(spark, delivery, tmp_path):
    input_dir = tmp_path / "inbox"
    write_text(input_dir / "first.txt", "a,1,4.0\n")
    job = MovieRatingStream(
        spark, tmp_path / "root", files.read_movies(spark, delivery.movies)
    )
    query = job.start(
        read_text_stream(spark, input_dir, files_per_batch=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(job.current()) == [("1", "Harbor Lights (2001)", 1, 4.0)]
        write_text(tmp_path / "second.txt", "b,1,5.0\nshort\n")
        (tmp_path / "second.txt").rename(input_dir / "second.txt")
        query.processAllAvailable()
        assert rows(job.current()) == [("1", "Harbor Lights (2001)", 2, 4.5)]
    finally:
        query.stop()


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path):
    job = SessionizationStream(spark, tmp_path / "root")
    job.apply(job.prepare(create_df(spark, "ratings", [])), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_rating_sittings(spark, tmp_path, job.root)
