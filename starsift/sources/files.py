"""Readers and writers for the raw text files.

Every ``paths`` argument accepts one or more files, directories or glob patterns. Files are UTF-8
and may be compressed. A file is read once for every path that matches it. Within a directory,
names that start with ``_`` or ``.`` are treated as metadata and skipped; Spark can't read such
files, so passing one explicitly is an error. A shard is either a single file or a ``shard=NAME``
partition directory of part files.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from starsift.functions.columns import ColumnOrName
from starsift.functions.strings import empty_string_array
from starsift.operators.rows import union_inputs
from starsift.operators.stopwords import normalize_stopwords
from starsift.sources import records
from starsift.storage.folders import Folder, Paths, to_path_list

# Placeholder that Spark uses in the directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IGNORED_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_")
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each ``line`` with a ``position`` struct that sorts by file, then by line order."""
    position = struct("file", "copy", "block", "serial")
    return _scan_files(spark, paths).select(position.alias("position"), "line")


def list_shards(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the non-empty shards as ``shard, files, n_bytes`` without opening any file.

    A ``shard=NAME`` directory is identified by that name regardless of its location, and a
    standalone file by its full path.
    """
    listings = [
        spark.read.load(group, "binaryFile", recursiveFileLookup=True).select(
            "path", "length"
        )
        for group in _group_disjoint_paths(spark, paths)
    ]
    shard_dir = nullif(regexp_extract("path", "^(.*/shard=[^/]*)/[^/]*$", 1), lit(""))
    shard = coalesce(substring_index(shard_dir, "/", -1), "path").alias("shard")
    grouped = (
        union_inputs(*listings).distinct().groupBy(shard, shard_dir.alias("folder"))
    )
    file_paths = sort_array(collect_list("path")).alias("files")
    return grouped.agg(file_paths, F.sum("length").alias("n_bytes")).drop("folder")


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that each path is matched literally."""
    return [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths]


def read_delimited(
    spark: SparkSession, paths: Paths, sep: str, min_fields: int
) -> DataFrame:
    """Read each line as a ``fields`` array, skipping lines with fewer than ``min_fields``."""
    return records.split_lines(read_lines(spark, paths), sep, min_fields).select(
        "fields"
    )


def read_ratings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read rating shards as ``shard, user_id, movie_id, rating``."""
    lines = _scan_files(spark, paths).select(_shard_name("file").alias("shard"), "line")
    return records.parse_ratings(lines, "shard")


def read_movies(
    spark: SparkSession, paths: Paths, title_mode: str = "full"
) -> DataFrame:
    """Read movie files as ``movie_id, title, genres``, deduplicated by ID."""
    return records.parse_movies(read_lines(spark, paths), "position", title_mode)


def read_users(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read user files as ``user_id, gender, age``, deduplicated by ID."""
    return records.parse_users(read_lines(spark, paths), "position")


def read_reviews(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw or cleaned review files, skipping lines with fewer than five fields."""
    return records.parse_reviews(read_lines(spark, paths))


def read_stopwords(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read and normalize stopwords from files with one entry per line."""
    return normalize_stopwords(read_lines(spark, paths), "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame to a new directory as unquoted UTF-8 text."""
    with Folder(lines.sparkSession, path).publishing() as staging_path:
        lines.write.text(staging_path)


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Write review rows, including any ``extra`` fields, in the format ``read_reviews`` expects.

    The format has no escaping. For rows from other sources, which may contain semicolons or line
    breaks, use ``jobs.exports.write_review_export``.
    """
    extra_fields = col("extra") if "extra" in reviews.columns else empty_string_array()
    write_lines(reviews.select(records.format_review_line(extra_fields)), path)


def _scan_files(spark: SparkSession, paths: Paths) -> DataFrame:
    scans = [
        spark.read.text(group, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            lit(group_index).alias("copy"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
        for group_index, group in enumerate(_group_disjoint_paths(spark, paths))
    ]
    return union_inputs(*scans)


def _group_disjoint_paths(spark: SparkSession, paths: Paths) -> list[list[str]]:
    """Split paths into groups with no internal overlap, since a scan skips duplicate files."""
    prefix_path_pairs = []
    for path in to_path_list(paths):
        location = Folder(spark, path)
        if (
            _IGNORED_FILE_PATTERN.fullmatch(location.path.rpartition("/")[2])
            and location.matches_a_file()
        ):
            raise ValueError(
                f"Spark can't read a file with a name like {path}; rename it"
            )
        prefix_path_pairs.append(
            (_GLOB_METACHAR_PATTERN.split(f"{location.path}/")[0], path)
        )
    groups = defaultdict(list)
    overlapping_prefixes = []
    for prefix, path in sorted(prefix_path_pairs):
        overlapping_prefixes = [
            *filter(prefix.startswith, overlapping_prefixes),
            prefix,
        ]
        groups[len(overlapping_prefixes)].append(path)
    return list(groups.values())


def _shard_name(file_uri: ColumnOrName) -> Column:
    parent_dir = substring_index(substring_index(file_uri, "/", -2), "/", 1)
    # Partition values are percent-encoded twice: in the directory name, then again in the URI.
    partition_value = _percent_decode(
        replace(substr(parent_dir, lit(7)), lit("%25"), lit("%"))
    )
    return (
        when(parent_dir == f"shard={_HIVE_DEFAULT_PARTITION}", "")
        .when(parent_dir.startswith("shard="), partition_value)
        .otherwise(_percent_decode(substring_index(file_uri, "/", -1)))
    )


def _percent_decode(text: Column) -> Column:
    # Escape "+" first: form decoding turns it into a space, but it is literal in paths.
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
