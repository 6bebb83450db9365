"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.importance import HashedNgramFeatures, resample, score_importance
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
    edge_case_texts,
)
from tests.support import assert_rows_equal, create_df, rows

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, max_words=2, n_buckets=10_000):
    words = split_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + ngram_size])) % n_buckets
        for start in range(len(words))
        for ngram_size in range(1, min(max_words, len(words) - start) + 1)
    ]


def brute_force_importance(docs, target):
    corpus_counts, target_counts = (
        Counter(bucket for text in texts for bucket in hash_ngrams(text))
        for texts in ([text for _, text in docs], target)
    )
    corpus_total, target_total = (
        sum(counts.values()) + 10_000 for counts in (corpus_counts, target_counts)
    )
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]
    results, eligible = [], []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        hash_key = f"7:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 4294967296))
        )
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += results[-1:] if len(split_words(text)) >= 20 else []
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return results


@settings(deadline=None)
@given(
    st.lists(edge_case_texts, max_size=5),
    st.integers(1, 3),
    st.sampled_from([7, 10_000, 99_999]),
)
def test_buckets_match_reference_ngram_hashes(texts, max_words, n_buckets):
    featurizer = HashedNgramFeatures(max_words, n_buckets)
    features = featurizer.extract(pa.array(texts, pa.string()))
    buckets, offsets = featurizer.unpack(features.field("buckets"))
    assert features.field("n_words").to_pylist() == [
        len(split_words(text)) for text in texts
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert buckets[start:end].tolist() == hash_ngrams(text, max_words, n_buckets)


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    target = [text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")]
    result_df = queries.importance_sample(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert_rows_equal(result_df, brute_force_importance(docs, target))


@pytest.mark.parametrize(
    "target", [[generate_text(60, "one"), None, ""], []], ids=["target", "no target"]
)
def test_edge_case_rows_match_reference(spark, target):
    records = [*make_edge_case_documents(), (8, "É" * 20_000), (9, "A_b-C " * 7)]
    docs_df = create_documents_df(spark, records).withColumns(
        dict.fromkeys(RESULT_COLUMNS[1:], lit("untouched"))
    )
    scores_df = score_importance(docs_df, create_df(spark, "text string", zip(target)))
    assert_rows_equal(
        scores_df.select(*RESULT_COLUMNS), brute_force_importance(records, target)
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    records = [(doc_id, generate_text(20, "copy")) for doc_id in range(1000)]
    expected = brute_force_importance(records, [])
    sampled_scores = [score for *_, score, rank in expected if rank]
    assert len(set(sampled_scores)) < len(sampled_scores) == 250
    scores_df = score_importance(
        create_documents_df(spark, records), create_df(spark, "text string", [])
    )
    assert_rows_equal(scores_df.select(*RESULT_COLUMNS), expected)


def test_resample_favours_documents_similar_to_target(spark):
    records = [
        (n, generate_text(40, n) if n % 2 else "sun moon stars " * 10)
        for n in range(200)
    ]
    docs_df = create_documents_df(spark, records)
    sampled_df = resample(
        docs_df, create_df(spark, "text string", [("Sun, moon, stars. " * 9000,)])
    )
    assert sampled_df.columns == docs_df.columns
    group_counts = Counter(
        doc_id % 2 for (doc_id,) in rows(sampled_df.select("doc_id"))
    )
    assert (
        group_counts[0] + group_counts[1] == 50
        and group_counts[0] > 4 * group_counts[1]
    )


def test_handles_empty_corpus_and_rejects_invalid_parameters(spark):
    empty_df = create_documents_df(spark, [])
    assert score_importance(empty_df, empty_df).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        score_importance(empty_df, empty_df, percent=101)
    with pytest.raises(ValueError, match="n_buckets"):
        HashedNgramFeatures(n_buckets=0)
