"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, rand, translate, when

from starsift.analyses.estimates import (
    dominant_words,
    genre_audience,
    monthly_genre_audiences,
)
from starsift.plans import estimates
from tests.brute_force import ReferenceTables, group_by_key, trim
from tests.support import create_df, rows, parse_utc


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_genre_audiences(spark, data_dir):
    tables = ReferenceTables(data_dir)
    keyed_user_ids = (
        ((genre, period), row.user_id)
        for row in tables.ratings
        if row.rated_at
        for genre in tables.genres[row.movie_id]
        for period in ("all", f"{row.rated_at:%Y-%m}")
    )
    raters = group_by_key(keyed_user_ids, list)
    result = rows(estimates.approx_genre_audience(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(raters)
    for genre, period, n_ratings, estimate in result:
        assert n_ratings == len(raters[genre, period])
        assert close(estimate, len(set(raters[genre, period])))


def test_large_audience_sketches_are_compact_and_mergeable(spark):
    movies_df = create_df(
        spark, "movie_id string, genres array<string>", [("1", ["Drama"])]
    )

    def build_sketches(start_id, end_id, day):
        ratings_df = spark.range(start_id, end_id).select(
            col("id").cast("string").alias("user_id")
        )
        constants = {
            "movie_id": lit("1"),
            "rating": lit(3.0),
            "rated_at": lit(parse_utc(day)),
        }
        return monthly_genre_audiences(ratings_df.withColumns(constants), movies_df)

    january_df = build_sketches(0, 200_000, "2024-01-01").union(
        build_sketches(100_000, 300_000, "2024-01-31")
    )
    sketches_df = january_df.union(build_sketches(250_000, 400_000, "2024-02-01"))
    assert sketches_df.agg(F.max(length("raters"))).first()[0] < 20_000
    approx_counts = {
        period: estimate for _, period, _, estimate in rows(genre_audience(sketches_df))
    }
    exact_counts = {"2024-01": 300_000, "2024-02": 150_000, "all": 400_000}
    assert all(
        close(approx_counts[period], exact) for period, exact in exact_counts.items()
    )


def test_audience_overlap(spark, data_dir):
    tables = ReferenceTables(data_dir)
    fans = group_by_key(
        (g, row.user_id) for row in tables.likes for g in tables.genres[row.movie_id]
    )
    result = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == list(combinations(sorted(fans), 2))
    for a, b, union_size, intersection_size in result:
        assert (
            close(union_size, len(fans[a] | fans[b]))
            and 0 <= intersection_size <= union_size
        )
        assert close(
            intersection_size, len(fans[a] & fans[b]), scale=len(fans[a] | fans[b])
        )


def test_rater_quantiles(spark, data_dir):
    tables = ReferenceTables(data_dir)
    genders, ages = (
        tables.latest("raters", "user_id", name) for name in ("gender", "age")
    )

    def get_segment(user):
        gender = trim(genders.get(user)).upper()
        age = ages.get(user)
        bands = ["0-18", "18-35", "35-50", "50+"]
        band = "Unknown" if age is None else bands[(age > 18) + (age > 35) + (age > 50)]
        return gender if gender in ("M", "F") else "Unknown", band

    ratings_by_user = group_by_key(
        ((row.user_id, row.rating) for row in tables.ratings), list
    )
    means = group_by_key(
        ((get_segment(user), sum(r) / len(r)) for user, r in ratings_by_user.items()),
        list,
    )
    result = rows(estimates.approx_rater_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(means)
    for gender, band, n_users, *quantiles in result:
        values = means[gender, band]
        assert n_users == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (q + 0.01) * n_users + 1
            assert (
                sum(value <= estimate for value in values) >= (q - 0.01) * n_users - 1
            )


def assert_heavy_hitters(result, counts):
    total = counts.total()
    approx_counts = {word: estimate for word, estimate, _ in result}
    assert {row[2] for row in result} == {total} and len(approx_counts) == len(result)
    assert all(word in approx_counts for word, n in counts.items() if n > 0.002 * total)
    for word, estimate in approx_counts.items():
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= max(1, 0.0005 * total)


def test_frequent_words(spark, data_dir):
    tables = ReferenceTables(data_dir)
    counts = Counter(
        word for row in tables.reviews for word in tables.words(row.comment_text)
    )
    assert_heavy_hitters(rows(estimates.approx_frequent_words(spark, data_dir)), counts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id = when(rand(1) < 0.5, floor(1 / rand(2))).otherwise(col("id"))
    word = translate(word_id.cast("string"), "0123456789", "abcdefghij")
    reviews_df = spark.range(0, 400_000, 1, 4).select(word.alias("comment_text"))
    counts = Counter(reviews_df.toArrow().column(0).to_pylist())
    assert_heavy_hitters(
        rows(dominant_words(reviews_df, create_df(spark, "stopwords", []))), counts
    )


def test_vocabulary_sizes(spark, data_dir):
    tables = ReferenceTables(data_dir)
    reviews_by_category = group_by_key(
        ((trim(row.category), row) for row in tables.reviews), list
    )
    result = rows(estimates.approx_vocabulary(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(set(reviews_by_category) - {""})
    for category, n_rows, n_words, distinct_words, distinct_reviews in result:
        words = [
            word
            for row in reviews_by_category[category]
            for word in tables.words(row.comment_text)
        ]
        assert (n_rows, n_words) == (len(reviews_by_category[category]), len(words))
        assert close(distinct_words, len(set(words)))
        review_ids = {row.review_id for row in reviews_by_category[category]} - {None}
        assert close(distinct_reviews, len(review_ids))
