"""Tests for change points, point-in-time features and review search, using hand-computed cases."""

import math
from datetime import date

from starsift.analyses.hindsight import point_in_time_ratings
from starsift.analyses.opinions import hotel_turning_points
from starsift.analyses.search import ReviewIndex
from starsift.cli import main
from tests.support import assert_rows_equal, create_df, parse_utc


def test_hotel_turning_point_is_earliest_highest_scoring_split(spark):
    daily_sentiments = {
        "declined": ["+++++", "+++++", "----+"],
        "dipped": ["+++++", "-----", "+++++"],
        "steady": ["+++++", "+", "+++++"],
        "too few": ["+++++", "----"],
    }
    reviews = [
        {
            "hotel_id": hotel,
            "sentiment": {"+": "positive", "-": " Negative"}[sign],
            "posted_at": parse_utc(f"2024-01-0{day} 01:00"),
        }
        for hotel, history in daily_sentiments.items()
        for day, signs in enumerate(history, 1)
        for sign in signs
    ]
    reviews += [{"hotel_id": "too few", "sentiment": "negative"}]
    assert_rows_equal(
        hotel_turning_points(create_df(spark, "reviews", reviews)),
        [
            ("declined", date(2024, 1, 3), 10, 5, 0.0, 0.8, 0.64 * 50 / 15),
            ("dipped", date(2024, 1, 2), 5, 10, 0.0, 0.5, 0.25 * 50 / 15),
            ("steady", date(2024, 1, 2), 5, 6, 0.0, 0.0, 0.0),
        ],
    )


def test_point_in_time_features_use_only_rows_delivered_before_rating_date(spark):
    jan_1, jan_2, jan_9 = (parse_utc(f"2024-01-0{day} 01:00") for day in (1, 2, 9))
    ratings = [
        ("a", "1", 4.0, jan_1, date(2024, 1, 1)),
        ("a", "1", 2.0, jan_1, date(2024, 1, 2)),
        ("b", "1", 5.0, jan_2, date(2024, 1, 1)),
        ("b", "2", 1.0, None, date(2024, 1, 1)),
        ("a", "2", 3.0, jan_9, date(2024, 1, 9)),
        (None, "1", 5.0, jan_1, date(2024, 1, 1)),
        ("b", "1", math.nan, jan_1, date(2024, 1, 1)),
    ]
    assert_rows_equal(
        point_in_time_ratings(create_df(spark, "ratings", ratings)),
        [
            ("a", "1", jan_1, 3.0, 0, None, 0, None),
            ("b", "1", jan_2, 5.0, 1, 4.0, 1, 1.0),
            ("a", "2", jan_9, 3.0, 1, 1.0, 2, 3.0),
        ],
    )


def test_persisted_index_returns_bm25_scores_for_arbitrary_queries(
    spark, tmp_path, capsys
):
    reviews = [
        (2, "r1", "ignored words", "B", None, "positive"),
        (1, "r1", "Pool, pool and bar!", " A", None, "Positive"),
        (3, "r2", "bar", "A", None, "negative"),
        (4, "r3", "bed bed", "A", None, "positive"),
        (5, "r4", None, "A", None, "positive"),
        (6, None, "pool", "A", None, "positive"),
    ]
    stopwords = create_df(spark, "stopwords", [("and",)])
    ReviewIndex(spark, tmp_path).build(create_df(spark, "reviews", reviews), stopwords)
    pool_idf = math.log(1 + 2.5 / 1.5)
    bar_idf = math.log(1 + 1.5 / 2.5)
    r1_score = pool_idf * 4.4 / 3.65 + bar_idf * 2.2 / 2.65
    r2_score = bar_idf * 2.2 / 1.75

    query_terms = [
        ("A", "positive", word) for word in ("pool", "bar", "bar", "unknown")
    ]
    queries = create_df(
        spark, "category string, sentiment string, word string", query_terms
    )
    assert_rows_equal(
        ReviewIndex(spark, tmp_path).search(queries),
        [("A", "positive", 1, "r1", r1_score)],
    )
    assert main(["find-reviews", str(tmp_path), "Bar and pool?"]) == 0
    assert capsys.readouterr().out == f"r1\t{r1_score:.6f}\nr2\t{r2_score:.6f}\n"
