"""Test word-level substring deduplication against brute-force and SQL references."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.suffix_automaton import SuffixAutomaton, maximal_spans
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal, rows, run_sql


def brute_force_dedup(records, width):
    """Remove previously seen word windows and return ``(doc_id, deduped_text, n_removed)`` per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = b" ".join(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, text] = doc_id, deduped_text, len(removed_positions)
    return sorted((results[row] for row in records), key=repr)


def assert_matches_brute_force(spark, records, width, **tuning):
    result = remove_repeated_spans(create_documents_df(spark, records), width, **tuning)
    actual = rows(result.select("doc_id", "text", "removed.n_words"))
    normalized = [
        (doc_id, b" ".join((text or "").encode().split()), n)
        for doc_id, text, n in actual
    ]
    assert sorted(normalized, key=repr) == brute_force_dedup(records, width)


@given(st.lists(st.text("abc", max_size=25), max_size=4))
def test_matching_statistics_return_longest_earlier_matches(passages):
    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        automaton.add(passage, 100 * i)
    for i, passage in enumerate(passages):
        expected = []
        for end in range(1, len(passage) + 1):
            preceding_text = "|".join([*passages[:i], passage[: end - 1]])
            expected.append(
                max(
                    n
                    for n in range(end + 1)
                    if passage[end - n : end] in preceding_text
                )
            )
        assert automaton.matching_statistics(passage, 100 * i) == expected


def test_spans_are_maximal():
    spans = maximal_spans([1, 2, 3, 4, 3, 0, 1, 2, 3], 3)
    assert list(spans) == [(True, 0, 5), (False, 3, 8), (True, 6, 9)]


def test_digests_match_reference_sql(spark, sample_dir):
    create_view_sql = f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet';"
    expected = run_sql(sample_dir, create_view_sql + queries.SUBSTRING_DEDUP_SQL)
    result = queries.substring_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert result.columns == expected.column_names
    assert_rows_equal(result, rows(expected))


@pytest.mark.parametrize(
    "width, tuning",
    [
        (1, {}),
        (6, {"crowd": 3, "broadcast_anchors": 0}),
        (20, {"crowd": 24, "broadcast_anchors": 50}),
    ],
)
def test_skewed_and_periodic_text_matches_brute_force_on_all_code_paths(
    spark, width, tuning
):
    rng = random.Random(0)
    common_words = generate_words(45, "common")
    records = [
        (900, "la " * 700),
        (901, "x y z " * 200),
        (902, "la " * 20),
        (903, "la " * 19),
    ]
    for doc_id in rng.sample(range(-200, 200), 150):
        passage = common_words[rng.randrange(20) : rng.randrange(25, 46)]
        noise = generate_words(rng.randrange(60), doc_id, vocabulary=2)
        records.append((doc_id, " ".join([*noise[:30], *passage, *noise[30:]])))
    original = generate_words(1500, "original")
    for doc_id in range(1000, 1030):
        edited = [word if rng.random() < 0.99 else "edit" for word in original]
        records.append((doc_id, " ".join(edited[rng.randrange(600) :])))
    assert_matches_brute_force(spark, records, width, **tuning)


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_documents(), 20)


def test_preserves_whitespace_and_other_columns(spark):
    twenty_words = generate_text(20, "a")
    nineteen_words = generate_text(19, "b")
    first_text = f" {twenty_words}\n\n{nineteen_words} "
    records = [
        (1, first_text),
        (2, f"\tHead\n{twenty_words}  mid\t{nineteen_words}\n"),
        (3, None),
    ]
    result = remove_repeated_spans(create_documents_df(spark, records))
    assert rows(result.select("doc_id", "text", "removed.spans")) == [
        (1, first_text, []),
        (2, f"\tHead\nmid\t{nineteen_words}\n", [{"start": 1, "end": 21}]),
        (3, None, []),
    ]
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name != "removed"]
    assert set(result.select(*passthrough_cols).first()) == {"untouched"}


def test_keeps_shared_passage_once_across_texts_with_same_id(spark):
    shared_passage = generate_text(25, "shared")
    result = remove_repeated_spans(
        create_documents_df(
            spark, [(1, f"a {shared_passage}"), (1, f"b {shared_passage}")]
        )
    )
    assert rows(result.select("removed.n_words")) == [(0,), (25,)]


def test_empty_table(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
