"""Test k-d tree sharding against a recursive sort-based reference and with write/read round trips."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, count_distinct, get, lit, pmod, xxhash64

from starsift.llm import queries
from starsift.llm.sharding import plan_shards, read_shards, write_shards
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows


def estimate_row_size(text):
    return len((text or "").encode()) + 8


def compute_shard_sizes(sharded_df):
    shard_sizes = Counter()
    for shard, text in rows(sharded_df.select("shard", "text")):
        shard_sizes[shard] += estimate_row_size(text)
    return shard_sizes


def assert_contiguous_slots(sharded_df):
    entries_by_shard = defaultdict(list)
    for shard, *entry in rows(sharded_df.select("shard", "slot", xxhash64("doc_id"))):
        entries_by_shard[shard].append(entry)
    for slots, hashes in (
        zip(*sorted(entries)) for entries in entries_by_shard.values()
    ):
        assert list(slots) == list(range(len(slots))) and list(hashes) == sorted(hashes)


def assign_shards_by_sorting(records, first_shard, n_shards, scales):
    """Return ``(doc_id, shard)`` for each ``(doc_id, text, x, y)``, assuming no tied coordinates."""
    if n_shards == 1:
        return [(record[0], first_shard) for record in records]
    spans = [max(values) - min(values) for values in list(zip(*records))[2:]]
    widths = [span / scale for span, scale in zip(spans, scales or spans)]
    records = sorted(records, key=lambda record: record[2 + widths.index(max(widths))])
    prefix_sums = list(
        accumulate((estimate_row_size(record[1]) for record in records), initial=0)
    )
    n_left = n_shards // 2
    target_size = prefix_sums[-1] / n_shards * n_left
    split_index = min(
        range(len(prefix_sums)), key=lambda n: (abs(prefix_sums[n] - target_size), -n)
    )
    return [
        *assign_shards_by_sorting(
            records[:split_index], first_shard, n_left, scales or spans
        ),
        *assign_shards_by_sorting(
            records[split_index:],
            first_shard + n_left,
            n_shards - n_left,
            scales or spans,
        ),
    ]


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(0)
    days = [date(2000, 1, 1) + timedelta(n) for n in rng.sample(range(9000), 3000)]
    scores = [n / 8 for n in rng.sample(range(100_000), 3000)]
    records = [
        (n, "x" * rng.randrange(500), *point)
        for n, point in enumerate(zip(days, scores))
    ]
    docs = create_df(spark, "doc_id long, text string, day date, score double", records)
    total_bytes = sum(estimate_row_size(record[1]) for record in records)
    tree = plan_shards(docs, ["day", "score"], target_bytes=total_bytes // 11 + 1)
    sharded_df = tree.route(docs, "shard").select("doc_id", "shard")
    assert tree.n_leaves == 11
    assert_rows_equal(sharded_df, assign_shards_by_sorting(records, 0, 11, None))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", get_executed_plan(sharded_df)
    )


def test_sample_corpus_round_trips_in_balanced_shards(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.document_shards(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    expected = [
        (i, estimate_row_size(text), zlib.crc32(text.encode()), "bytes", None)
        for i, text in docs
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)
    assert_contiguous_slots(result)
    row_sizes = [row[1] for row in expected]
    shard_sizes = dict(rows(result.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - sum(row_sizes) / 24) <= max(row_sizes) / 2
        for size in shard_sizes.values()
    )


def test_splits_large_duplicate_group_and_colocates_small_groups(spark):
    texts = [generate_text(20, "crowd")] * 3000 + [
        generate_text(20, n // 3) for n in range(6000)
    ]
    docs = create_documents_df(spark, list(enumerate(texts))).withColumn(
        "source", lit("one for all")
    )
    sharded_df = plan_shards(docs, ["source"], n_shards=8).route(docs, "shard")
    shard_sizes = compute_shard_sizes(sharded_df).values()
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert rows(split_groups_df.select("text")) == [(texts[0],)]


def test_edge_case_rows_round_trip_with_no_empty_shards(spark, tmp_path):
    edge_values = array(*map(lit, [None, math.nan, math.inf, -1.7e308, 1.7e308]))
    conflicting_cols = dict.fromkeys(
        "shard slot node weight point file _metadata".split(), lit("mine")
    )
    docs = create_documents_df(spark, make_edge_case_documents()).withColumns(
        conflicting_cols
    )
    dimensions = [
        get(edge_values, pmod("doc_id", lit(5)).cast("int")),
        lit(None),
        "node",
    ]
    write_shards(docs, plan_shards(docs, dimensions, n_shards=4), f"{tmp_path}/out")
    sharded_df = read_shards(spark, f"{tmp_path}/out")
    expected_df = docs.drop("shard", "slot")
    assert rows(sharded_df.select(*expected_df.columns)) == rows(expected_df)
    assert sorted(compute_shard_sizes(sharded_df)) == [0, 1, 2, 3]
    assert_contiguous_slots(sharded_df)
    manifest = (
        spark.read.parquet(f"{tmp_path}/out/files").groupBy("shard").sum("n_bytes")
    )
    assert dict(rows(manifest)) == compute_shard_sizes(sharded_df)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    docs = create_documents_df(spark, [(n, generate_text(5, n)) for n in range(n_rows)])
    write_shards(docs, plan_shards(docs, ["doc_id"], n_shards=4), f"{tmp_path}/out")
    sharded_df = read_shards(spark, f"{tmp_path}/out").where("shard between 0 and 3")
    assert rows(sharded_df.select("doc_id", "slot")) == [(n, 0) for n in range(n_rows)]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="leaves"):
        plan_shards(create_documents_df(spark, [(1, "a")]), ["doc_id"], n_shards=0)
