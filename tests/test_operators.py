"""Tests for DataFrame operators on ties, nulls and input sizes the sample data may not cover."""

import math
import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

from starsift.operators import (
    aggregates,
    joins,
    ordering,
    pairs,
    ranking,
    stopwords,
    text,
)
from starsift.operators import rows as row_operators
from tests.support import create_df, rows

STATS_SCHEMA = "movie_id string, avg_rating double, n_ratings bigint"
COUNTS_SCHEMA = "aspect string, n_positive bigint, n_negative bigint"


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = create_df(spark, "a int, b int", [(1, 2)])
    right_df = create_df(spark, "b int, a int", [(2, 1)])
    assert rows(row_operators.union_inputs(left_df, right_df, left_df)) == [(1, 2)] * 3


def test_explode_tags_keeps_duplicate_and_empty_tags(spark):
    movies = create_df(
        spark, "id int, tags array<string>", [(1, ["a", " a", None]), (2, []), (3,)]
    )
    for output_col in ("tag", "tags"):
        exploded = row_operators.explode_tags(movies, "tags", output_col)
        assert rows(exploded) == [(1, ""), (1, "a"), (1, "a")]


def test_last_per_key_keeps_latest_non_null_values(spark):
    versions = [
        (10, "u", "F", None),
        (9, "u", "M", 40),
        (3, "u", "X", 20),
        (11, None, "M", 1),
    ]
    df = create_df(spark, "raters", versions)
    latest = aggregates.last_per_key(df, "user_id", "row_no", ["gender", "age"])
    assert rows(latest) == [("u", "F", 40)]


def test_segment_means_keeps_keys_but_ignores_values_of_unmapped_labels(spark):
    df = create_df(
        spark, "id int, gender string, rating double", [(1, "M", 3.0), (2, "X", 5.0)]
    )
    means = aggregates.segment_means(
        df, ["id"], "gender", {"M": "m", "F": "f"}, fill=-1.0
    )
    assert rows(means) == [(1, 3.0, -1.0), (2, -1.0, -1.0)]


def test_skew_safe_join_matches_only_exact_non_null_keys(spark):
    facts_df = create_df(spark, "id string", [("7",), ("07",), ("",), (None,)])
    lookup_df = create_df(
        spark, "id string, name string", [("7", "seven"), ("", "empty"), (None, "null")]
    )
    expected = {"7": "seven", "07": None, "": "empty", None: None}
    assert dict(rows(joins.skew_safe_join(facts_df, lookup_df, "id"))) == expected


def test_best_rated_breaks_ties_by_lexicographic_id(spark):
    stats = [
        ("2", 4.0, 5),
        ("10", 4.0, 5),
        ("1", 5.0, 4),
        ("0", math.nan, 9),
        ("00", 3.999, 9),
    ]
    assert rows(ranking.best_rated(create_df(spark, STATS_SCHEMA, stats))) == [
        ("10", 4.0, 5)
    ]


def test_best_rated_is_empty_without_a_positive_mean(spark):
    assert (
        rows(
            ranking.best_rated(
                create_df(spark, STATS_SCHEMA, [("1", 0.0, 9), ("2", None, 9)])
            )
        )
        == []
    )


def test_top_aspect_is_empty_for_sentiment_with_no_rows(spark):
    counts = create_df(spark, COUNTS_SCHEMA, [("b", 2, 0), ("B", 2, 0), ("A", 1, 0)])
    assert rows(ranking.top_aspects(counts)) == [
        ("negative", "", 0),
        ("positive", "B", 2),
    ]


def test_top_k_per_group_returns_at_most_k_rows_on_ties(spark):
    counts = [(1, word, 2) for word in "ăzba"] + [(1, "top", 10), (2, "only", 1)]
    df = create_df(spark, "g int, word string, n bigint", counts)
    top_k = ranking.top_k_per_group(df, ["g"], "n", "word", 3)
    assert rows(ranking.ranked_list(top_k, ["g"])) == [
        (1, "top(10), a(2), b(2)"),
        (2, "only(1)"),
    ]


def test_strings_sort_in_utf8_byte_order(spark):
    keys = ["2", "10", "", "Z", "a", "đ", "ｚ", "\N{GRINNING FACE}"]
    ordered = ordering.order_by_key(
        create_df(spark, "key string", [(key,) for key in keys]), ["key"]
    )
    assert [row.key for row in ordered.collect()] == sorted(keys, key=str.encode)


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordering.number_rows(
        spark.range(5000).repartition(5), [desc("id")], "place"
    )
    assert numbered.rdd.getNumPartitions() > 1
    assert dict(rows(numbered)) == {value: 5000 - value for value in range(5000)}


def test_running_total_handles_group_spanning_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {"a": 3, "hot": 900, "z": 40}
    df = create_df(
        spark, "g string, x int", [(g, x) for g, n in sizes.items() for x in range(n)]
    )
    expected = {
        (g, *step) for g, n in sizes.items() for step in enumerate(accumulate(range(n)))
    }
    assert set(rows(ordering.running_total(df, ["g"], "x", "x", "total"))) == expected


def test_co_occurrences_emits_each_pair_once_with_bounded_block_size(spark):
    sizes = {"single": 1, "small": 4, "large": 150}
    df = create_df(
        spark, "g string, x int", [(g, x) for g, n in sizes.items() for x in range(n)]
    )
    actual = [
        (g, *sorted(pair))
        for g, *pair in rows(pairs.co_occurrences(df, ["g"], "x", 10))
    ]
    expected = [
        (g, *pair) for g, n in sizes.items() for pair in combinations(range(n), 2)
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        pairs.tile_blocks(df, ["g"], "x", 10).agg(F.max(size("left"))).first()[0] < 25
    )


def test_frequent_words_threshold_is_exclusive(spark):
    corpus = create_df(
        spark, "words array<string>", [(["a"] * 500 + ["b"] * 500,), (["b"],), (None,)]
    )
    assert rows(text.frequent_words(corpus)) == [("b", 501)]


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline", "joined"])
class TestStopLists:
    ENTRIES = ["a", " E\t", "b c", "C  d", "d d d", "", "x"]

    @pytest.fixture
    def comments(self):
        rng = random.Random(6)
        return [rng.choices("abcde", k=rng.randrange(9)) for _ in range(150)]

    def removed(self, spark, remove_fn, comments, max_inline):
        df = create_df(
            spark, "id int, words array<string>", [*enumerate(comments), (-1, None)]
        )
        stopwords_df = stopwords.normalize_stopwords(
            create_df(spark, "stopwords", [(e,) for e in self.ENTRIES])
        )
        result = rows(remove_fn(df, "words", stopwords_df, max_inline))
        assert len(result) == len(comments) + 1 and dict(result)[-1] is None
        return [dict(result)[comment_id] for comment_id in range(len(comments))]

    def test_remove_stopwords_preserves_order_and_duplicates(
        self, spark, comments, max_inline
    ):
        expected = [[word for word in words if word not in "ae"] for words in comments]
        assert (
            self.removed(spark, stopwords.remove_stopwords, comments, max_inline)
            == expected
        )

    def test_remove_stop_phrases_removes_overlapping_matches(
        self, spark, comments, max_inline
    ):
        def remove_phrases(words):
            matched_positions = {
                position
                for phrase in (entry.lower().split() for entry in self.ENTRIES)
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
                for position in range(start, start + len(phrase))
            }
            return [
                word
                for position, word in enumerate(words)
                if position not in matched_positions
            ]

        result = self.removed(
            spark, stopwords.remove_stop_phrases, comments, max_inline
        )
        assert result == list(map(remove_phrases, comments))
