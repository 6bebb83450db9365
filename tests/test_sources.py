"""Tests for reading and writing text files."""

import gzip

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as example_settings

from starsift.analyses.cleaning import clean_reviews
from starsift.sources import files, records
from starsift.sources.reports import format_report, read_report, write_report
from tests.brute_force import tokens
from tests.support import create_df, rows, read_output_lines, write_text

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


def test_reads_mixed_line_endings_and_compressed_files(spark, tmp_path):
    write_text(tmp_path / "in/a.txt", "1,2,3\r\n4,5\n\n6,7,8,,\r9,,x")
    write_text(tmp_path / "in/_notes", "not,a,record")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b'"a,b",c\n'))
    actual_df = files.read_delimited(
        spark, [tmp_path / "in", tmp_path / "*.gz"], ",", 3
    )
    expected = [['"a', 'b"', "c"], ["1", "2", "3"], ["6", "7", "8"], ["9", "", "x"]]
    assert sorted(row[0] for row in rows(actual_df)) == expected


def test_shard_name_comes_from_file_name_or_partition_directory(spark, tmp_path):
    shard_names = ["07", "a b+c%41=/", "đợt 1", ""]
    lines_df = create_df(
        spark, "shard string, line string", [(name, "u,m,4") for name in shard_names]
    )
    lines_df.write.partitionBy("shard").text(str(tmp_path / "parts"))
    single_file = write_text(tmp_path / "ratings 1+%.txt", " u , m ,bad\n")
    actual = rows(files.read_ratings(spark, [tmp_path / "parts", single_file]))
    expected = [(name, "u", "m", 4.0) for name in shard_names] + [
        ("ratings 1+%.txt", "u", "m", None)
    ]
    assert sorted(actual) == sorted(expected)


def test_deduplication_keeps_last_line_across_splits_and_files(
    spark, tmp_path, settings
):
    settings(SMALL_SPLITS_CONF)
    for name, indices in (("part-0", range(1500)), ("part-1", range(1500, 2000))):
        write_text(tmp_path / name, "".join(f"{n % 7},T{n},G\n" for n in indices))
    expected = {str(n % 7): f"T{n}" for n in range(2000)}
    assert dict(rows(files.read_movies(spark, tmp_path).drop("genres"))) == expected


def test_file_is_read_once_per_matching_input_path(spark, tmp_path):
    first_path = write_text(tmp_path / "in/r1", "1,a\n")
    second_path = write_text(tmp_path / "in/r10", "10,a\n")
    paths = [first_path, second_path, first_path, tmp_path / "in", tmp_path / "i*/r?"]
    actual = rows(files.read_delimited(spark, paths, ",", 2))
    assert sorted(fields[0] for (fields,) in actual) == ["1"] * 4 + ["10"] * 2


@pytest.mark.parametrize("name", ["_movies.txt", ".movies", "movies._COPYING_"])
def test_rejects_explicit_file_path_that_spark_would_skip(spark, tmp_path, name):
    paths = [write_text(tmp_path / file, "1,Title,Drama\n") for file in ("plain", name)]
    with pytest.raises(ValueError, match="rename"):
        files.read_movies(spark, paths)


def test_accepts_directory_with_underscore_prefix(spark, tmp_path):
    write_text(tmp_path / "_in/movies", "1,Title,Drama\n")
    assert files.read_movies(spark, tmp_path / "_in").count() == 1


def test_lists_shards_by_path_or_partition_directory_without_reading_files(
    spark, tmp_path
):
    # Deliberately invalid gzip data, so any attempt to read it fails.
    for name in ("eu/part.gz", "us/part.gz", "us/shard=7/a.gz", "us/shard=7/b.gz"):
        write_text(tmp_path / name, "broken")
    root = f"file:{tmp_path}"
    assert rows(files.list_shards(spark, [tmp_path, tmp_path / "eu"])) == [
        (f"{root}/eu/part.gz", [f"{root}/eu/part.gz"], 6),
        (f"{root}/us/part.gz", [f"{root}/us/part.gz"], 6),
        ("shard=7", [f"{root}/us/shard=7/a.gz", f"{root}/us/shard=7/b.gz"], 12),
    ]


def test_parse_movies_title_modes(spark):
    lines_df = create_df(
        spark, "movie_lines", [(1, "1, Road, The ,A| B||"), (2, "2,Untagged,")]
    )
    assert rows(records.parse_movies(lines_df)) == [("1", "Road, The", ["A", "B"])]
    first_field_df = records.parse_movies(lines_df, title_mode="first_field")
    assert rows(first_field_df) == [("1", "Road", ["A", "B"]), ("2", "Untagged", [])]
    with pytest.raises(ValueError):
        records.parse_movies(lines_df, title_mode="guess")


def test_write_reviews_writes_nulls_as_empty_fields(spark, tmp_path):
    reviews_df = create_df(
        spark, "reviews", [(1, None, ' "tốt" ', None, "STAFF", "positive")]
    )
    files.write_reviews(reviews_df, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ['; "tốt" ;;STAFF;positive']


@example_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.text(";;;  ,\t\x0bàÀvđñ1\xa0", max_size=30), min_size=60
    )
)
def test_parsing_and_cleaning_match_reference_for_arbitrary_lines(spark, lines):
    split_lines = [line.rstrip(";").split(";") for line in lines]
    expected = [
        (
            fields[0],
            " ".join(word for word in tokens(fields[1]) if word != "và"),
            *fields[2:5],
            fields[5:],
        )
        for fields in split_lines
        if len(fields) >= 5
    ]
    stopwords_df = create_df(spark, "stopwords", [("và",)])
    parsed_df = records.parse_reviews(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    cleaned_df = clean_reviews(parsed_df, stopwords_df)
    assert sorted(rows(cleaned_df)) == sorted(expected)
    assert rows(clean_reviews(cleaned_df, stopwords_df)) == rows(cleaned_df)


@pytest.mark.parametrize("single_file", [False, True])
def test_report_preserves_order_across_part_files(
    spark, tmp_path, settings, single_file
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stats = [(str(n), f'"T\t{n}"', 3.125, 5) for n in range(300)]
    schema = "movie_id string, title string, avg_rating double, n_ratings bigint"
    stats_df = create_df(spark, schema, stats)
    write_report(format_report(stats_df, "movie"), tmp_path / "out", single_file)

    assert (len(list((tmp_path / "out").glob("part-*"))) == 1) == single_file
    *body, footer = sorted(rows(read_report(spark, tmp_path / "out")))
    expected_value = "AverageRating: 3.13 (TotalRatings: 5)"
    assert body == [
        (n, row[1], expected_value) for n, row in enumerate(sorted(stats), start=1)
    ]
    assert footer[2].startswith('"T\t0" is the highest rated')
    assert read_output_lines(tmp_path / "out") == [
        "\t".join(line[1:]) for line in [*body, footer]
    ]
