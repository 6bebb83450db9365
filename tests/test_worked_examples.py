"""Check each query's schema and full output against hand-computed results for edge cases.

All ratings and comments here are synthetic test data.
"""

import math
from datetime import date

import pytest
from pyspark.sql.types import StructType

from starsift.plans.catalog import PLANS
from tests.support import assert_rows_equal, parse_utc, write_warehouse

RATERS = [(1, "m", "F", 18), (2, "m", " m", None), (3, "f", "f", 19), (4, "x", "X", 51)]
STOPWORDS = [(" VÀ ",), ("và",), ("rất là",), ("",)]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its schema and rows."""

    def assert_query_result(query_name, schema, expected, **tables):
        warehouse_dir = write_warehouse(
            tmp_path, **{"raters": RATERS, "stopwords": STOPWORDS, **tables}
        )
        result_df = PLANS[query_name](spark, warehouse_dir)
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        assert_rows_equal(result_df, expected)

    return assert_query_result


def make_ratings(user_id, movie_id, *ratings, at=None):
    return [(user_id, movie_id, rating, at and parse_utc(at)) for rating in ratings]


def make_review_rows(*rows):
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows)]


def make_comment(text, **fields):
    return {"comment_text": text, **fields}


def make_labelled_reviews(column_names, *rows):
    return make_review_rows(*[dict(zip(column_names.split(), row)) for row in rows])


def test_movie_scorecard(check):
    check(
        "movie_scorecard",
        "movie_id string, title string, n_ratings bigint, avg_rating double, male_avg double, "
        "female_avg double, avg_0_18 double, avg_18_35 double, avg_35_50 double, "
        "avg_50_plus double, is_best boolean",
        [
            ("10", "Ten", 5, 4.0, 4.5, 3.0, 4.5, 3.0, 0.0, 4.0, True),
            ("2", "Unknown Movie (2)", 5, 4.0, 0.0, 4.0, 0.0, 4.0, 0.0, 0.0, False),
            ("3", "Unknown Movie (3)", 4, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False),
            ("4", "Unknown Movie (4)", 0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False),
        ],
        ratings=[
            *make_ratings("m", "10", 5, 4),
            *make_ratings("f", "10", 3),
            *make_ratings("x", "10", 4),
            *make_ratings(None, "10", 4),
            *make_ratings("f", "2", 4, 4, 4, 4, 4),
            *make_ratings("stranger", "3", 5, 5, 5, 5),
            *make_ratings("m", "4", math.nan, None),
            *make_ratings("m", None, 1),
        ],
        movies=[(1, "10", "Old"), (2, "10", "Ten"), (3, "10", None)],
    )


def test_movie_rating_spread(check):
    check(
        "movie_rating_spread",
        "movie_id string, n_ratings bigint, rating_stddev double, rating_q1 double, "
        "rating_median double, rating_q3 double",
        [
            ("a", 4, math.sqrt(5 / 3), 1, 2, 3),
            ("b", 1, None, 7.25, 7.25, 7.25),
            ("c", 5, 2.0, 1, 3, 5),
        ],
        ratings=[
            *make_ratings("m", "a", 4, 3, 2, 1),
            *make_ratings("m", "b", 7.25),
            *make_ratings("m", "c", 1, 1, 3, 5, 5),
        ],
    )


def test_top_movies_by_genre_breaks_ties_by_lexicographic_movie_id(check):
    tied_ids = ["10", "2", "3", "4", "5", "6"]
    check(
        "top_movies_by_genre",
        "genre string, place int, movie_id string, title string, avg_rating double, "
        "n_ratings bigint",
        [
            ("G", rank, movie_id, "T", 3.0, 5)
            for rank, movie_id in enumerate(tied_ids[:5], start=1)
        ],
        ratings=[
            *(
                row
                for movie_id in tied_ids
                for row in make_ratings("m", movie_id, 1, 2, 3, 4, 5)
            ),
            *make_ratings("m", "few", 5, 5, 5, 5),
            *make_ratings("m", "zero", 0, 0, 0, 1, -1),
        ],
        movies=[
            *(
                (i, movie_id, "T", [" G", "G", "", None])
                for i, movie_id in enumerate([*tied_ids, "few"])
            ),
            (9, "zero", "T", ["Other"]),
        ],
    )


def test_top_movies_by_segment(check):
    check(
        "top_movies_by_segment",
        "gender string, age_band string, place int, movie_id string, title string, "
        "avg_rating double, n_ratings bigint",
        [
            ("M", "0-18", 1, "b", "Unknown Movie (b)", 3.0, 5),
            ("M", "0-18", 2, "a", "A", 2.0, 5),
            ("Unknown", "Unknown", 1, "a", "A", 4.4, 5),
        ],
        ratings=[
            *make_ratings("m", "a", 2, 2, 2, 2, 2),
            *make_ratings("m", "b", 3, 3, 3, 3, 3),
            *make_ratings("f", "a", 5, 5, 5, 5),
            *make_ratings(None, "a", 5, 5),
            *make_ratings("stranger", "a", 4, 4, 4),
        ],
        movies=[(1, "a", "A")],
    )


def test_weighted_movie_ranking(check):
    # The global mean is 3, so each movie's prior is 5 ratings that sum to 15.
    check(
        "weighted_movie_ranking",
        "movie_id string, title string, n_ratings bigint, score double, place bigint",
        [
            ("10", "T", 1, 20 / 6, 1),
            ("2", "T", 1, 20 / 6, 2),
            ("3", "Unknown Movie (3)", 2, 17 / 7, 3),
        ],
        ratings=make_ratings("m", "2", 5)
        + make_ratings("m", "10", 5)
        + make_ratings(None, "3", 1, 1, math.inf),
        movies=[(1, "2", "T"), (2, "10", "T")],
    )


def test_genre_audience_cube(check):
    check(
        "genre_audience_cube",
        "genre string, gender string, age_band string, n_ratings bigint, avg_rating double",
        [
            *(
                ("G", *segment, 2, 5.0)
                for segment in [("M", "0-18"), ("M", "All"), ("All", "0-18")]
            ),
            *(("G", "Unknown", age, 1, 2.0) for age in ("50+", "All")),
            ("G", "All", "50+", 1, 2.0),
            ("G", "All", "All", 3, 4.0),
            *(
                ("", gender, age, 1, 2.0)
                for gender in ("Unknown", "All")
                for age in ("50+", "All")
            ),
        ],
        ratings=make_ratings("m", "a", 5)
        + make_ratings("x", "b", 2)
        + make_ratings("f", "c", 1),
        movies=[
            (1, "a", None, ["G", " G"]),
            (2, "b", None, ["G", None]),
            (3, "c", None, []),
        ],
    )


def test_gender_gap_movies(check):
    check(
        "gender_gap_movies",
        "movie_id string, n_male bigint, n_female bigint, male_avg double, female_avg double, "
        "gap double, std_error double",
        [
            ("a", 5, 5, 3.0, 4.0, 1.0, math.sqrt(2.5 / 5)),
            ("b", 5, 6, 0.1, 0.1, 0.0, 0.0),
        ],
        ratings=[
            *make_ratings("m", "a", 1, 2, 3, 4, 5),
            *make_ratings("f", "a", *[4] * 5),
            *make_ratings("x", "a", 1),
            *make_ratings("m", "b", *[0.1] * 5),
            *make_ratings("f", "b", *[0.1] * 6),
            *make_ratings("m", "c", *[1] * 4),
            *make_ratings("f", "c", *[1] * 9),
        ],
    )


def test_release_decade_ratings(check):
    titles = {
        "a": "(2001) Remake (1999)",
        "b": "B (1990) (12345)",
        "c": "C 1995",
        "d": None,
    }
    check(
        "release_decade_ratings",
        "release_decade int, age_band string, n_ratings bigint, n_movies bigint, avg_rating double",
        [(1990, "0-18", 3, 2, 2.0), (1990, "Unknown", 1, 1, 5.0)],
        ratings=[
            *(("m", movie_id, 1.0) for movie_id in titles),
            *make_ratings("m", "a", 4),
            *make_ratings(None, "b", 5),
        ],
        movies=[(i, *movie) for i, movie in enumerate(titles.items())],
    )


def test_rater_profiles(check):
    # Across all raters, the average rating is 3 for movie a, 1 for b and 2 for c.
    check(
        "rater_profiles",
        "user_id string, n_ratings bigint, n_movies bigint, avg_rating double, crowd_avg double, "
        "top_genre string",
        [("m", 3, 2, 3.0, 7 / 3, "Z"), ("f", 1, 1, 2.0, 2.0, None)],
        ratings=[
            *make_ratings("m", "a", 4, 4),
            (None, "a", 1),
            ("m", "b", 1),
            ("f", "c", 2),
        ],
        movies=[
            (1, "a", None, ["a", "Z"]),
            (2, "b", None, ["B", "B ", " B"]),
            (3, "c", None, [" "]),
        ],
    )


def test_genre_monthly_trend_counts_empty_months_in_rolling_window(check):
    check(
        "genre_monthly_trend",
        "genre string, month_start date, n_ratings bigint, avg_rating double, avg_3_months double, "
        "avg_to_date double",
        [
            ("G", date(2023, 12, 1), 3, 1.0, 1.0, 1.0),
            ("G", date(2024, 2, 1), 1, 5.0, 2.0, 2.0),
            ("G", date(2024, 3, 1), 1, 2.0, 3.5, 2.0),
        ],
        ratings=[
            *make_ratings("m", "a", 1, 1, 1, at="2023-12-31 23:59"),
            *make_ratings("m", "a", 5, at="2024-02-01"),
            *make_ratings("m", "a", 2, at="2024-03-01"),
            *make_ratings("m", "a", 4),
        ],
        movies=[(1, "a", None, ["G"])],
    )


def test_rating_bursts_excludes_exactly_five_times_baseline_rate(check):
    # Movie a is exactly at the threshold: 28 * 10 == 5 * 56. January 1 is 28 days before the 29th.
    def make_rating_history(movie_id, n_before, day):
        baseline_ratings = make_ratings("m", movie_id, *[2] * n_before, at="2024-01-01")
        return baseline_ratings + make_ratings(
            "m", movie_id, *[5] * 10, at=f"2024-01-{day}"
        )

    check(
        "rating_bursts",
        "movie_id string, rated_on date, n_ratings bigint, avg_rating double, n_before bigint, "
        "avg_before double",
        [
            *(
                (movie_id, date(2024, 1, 1), n, 2.0, 0, None)
                for movie_id, n in zip("abc", (56, 55, 56))
            ),
            ("b", date(2024, 1, 29), 10, 5.0, 55, 2.0),
            ("c", date(2024, 1, 30), 10, 5.0, 0, None),
        ],
        ratings=[
            *make_rating_history("a", 56, 29),
            *make_rating_history("b", 55, 29),
            *make_rating_history("c", 56, 30),
            *make_ratings("m", "d", *[5] * 9, at="2024-01-01"),
        ],
    )


def test_rater_cohorts_counts_users_returning_after_inactive_month(check):
    check(
        "rater_cohorts",
        "cohort_month date, months_since int, cohort_size bigint, n_active bigint, "
        "retention double, n_ratings bigint, avg_rating double",
        [
            (date(2023, 12, 1), 0, 2, 2, 1.0, 3, 2.0),
            (date(2023, 12, 1), 2, 2, 1, 0.5, 1, 5.0),
        ],
        ratings=[
            *make_ratings("", "a", 1, 1, at="2023-12-31 23:59"),
            *make_ratings("", "b", 5, at="2024-02-01"),
            *make_ratings("m", "a", 4, at="2023-12-01"),
            *make_ratings("m", "a", math.nan, at="2023-01-01"),
            *make_ratings("f", "a", 3),
        ],
    )


def test_similar_movies(check):
    # Movies 1 to 7 share five users. Movie 7 also has a sixth, and movie 8 has only four.
    users_by_movie = {**dict.fromkeys("123456", "abcde"), "7": "abcdeff", "8": "abcd"}
    check(
        "similar_movies",
        "movie_id string, place int, other_movie_id string, n_shared bigint, similarity double",
        [
            (movie_id, rank, other_movie_id, 5, 5 / 6 if movie_id == "7" else 1.0)
            for movie_id in "1234567"
            for rank, other_movie_id in enumerate(
                "123456".replace(movie_id, "")[:5], start=1
            )
        ],
        ratings=[
            (user_id, movie_id, 1.0)
            for movie_id, user_ids in users_by_movie.items()
            for user_id in user_ids
        ],
    )


def test_rating_lookup_misses(check):
    earlier_date = date(2024, 1, 1)
    later_date = date(2024, 1, 2)
    check(
        "rating_lookup_misses",
        "kind string, missing_id string, n_ratings bigint, first_delivered date",
        [("movie", "07", 2, earlier_date), ("user", "", 1, later_date)],
        ratings=[
            ("", "07", None, None, later_date),
            ("m", "07", 1, None, earlier_date),
            (None, "7", 1, None, later_date),
        ],
        movies=[(1, "7")],
    )


def test_monthly_rising_words(check):
    # Excluding stopwords, January has 4 tokens and February has 15. April follows an empty month.
    check(
        "monthly_rising_words",
        "month_start date, place int, word string, n bigint, n_before bigint, growth double",
        [
            (date(2024, 2, 1), 1, "c", 5, 0, 20 / 15),
            (date(2024, 2, 1), 2, "a", 6, 1, 24 / 30),
        ],
        reviews=make_review_rows(
            make_comment("a b b b và", posted_at=parse_utc("2024-01-31 23:59")),
            make_comment(
                "a " * 6 + "b " * 4 + "c " * 5, posted_at=parse_utc("2024-02-01")
            ),
            make_comment("d " * 9, posted_at=parse_utc("2024-04-01")),
            make_comment("c " * 9),
        ),
    )


def test_aspect_category_sentiment(check):
    check(
        "aspect_category_sentiment",
        "aspect string, category string, n_positive bigint, n_negative bigint, n_other bigint, "
        "n_reviews bigint, positive_share double",
        [
            *((aspect, "C", 1, 1, 0, 1, 0.5) for aspect in ("A", "")),
            *((aspect, "c", 0, 0, 1, 1, None) for aspect in ("A", "")),
            *((aspect, "", 1, 1, 1, 1, 0.5) for aspect in ("A", "")),
        ],
        reviews=make_labelled_reviews(
            "review_id aspect category sentiment",
            ("1", " A", "C", "Positive "),
            (None, "A", "C ", "negative"),
            ("1", "A", "c", None),
            ("2", "A", " ", "positive"),
        ),
    )


def test_hotel_aspect_leaders(check):
    check(
        "hotel_aspect_leaders",
        "hotel_id string, praised_aspect string, n_praised bigint, criticised_aspect string, "
        "n_criticised bigint",
        [("H", "Z", 1, "a", 2), ("H ", "", 0, "Z", 1)],
        reviews=make_labelled_reviews(
            "hotel_id aspect sentiment",
            ("H", "a", "positive"),
            ("H", "Z ", "POSITIVE"),
            *[("H", "a", "negative")] * 2,
            ("H ", "Z", "negative"),
            ("quiet", "Z", "neutral"),
            (None, "Z", "positive"),
        ),
    )


def test_review_verdicts(check):
    check(
        "review_verdicts",
        "review_id string, n_rows bigint, n_praised bigint, n_criticised bigint, "
        "n_conflicts bigint, verdict string",
        [
            ("1", 3, 2, 1, 1, "mixed"),
            ("2", 2, 0, 1, 0, "negative"),
            ("3", 1, 0, 0, 0, "none"),
            ("4", 1, 1, 0, 0, "positive"),
        ],
        reviews=make_labelled_reviews(
            "review_id aspect category sentiment",
            ("1", None, "C", "positive"),
            ("1", " ", "C ", "Negative"),
            ("1", "A", "C", "positive"),
            *[("2", "A", "C", "negative")] * 2,
            ("3", "A", "C", "neutral"),
            ("4", None, None, "positive"),
            (None, "A", "C", "positive"),
        ),
    )


def test_aspect_co_mentions(check):
    # Of the four reviews with a non-blank aspect, three mention A and two mention B.
    check(
        "aspect_co_mentions",
        "aspect_a string, aspect_b string, n_reviews bigint, n_both_negative bigint, lift double",
        [("A", "B", 2, 1, 2 * 4 / (3 * 2))],
        reviews=make_labelled_reviews(
            "review_id aspect sentiment",
            ("1", "B", "negative"),
            ("1", "A", "NEGATIVE"),
            ("1", "A ", "positive"),
            ("2", "A", "negative"),
            ("2", "B", None),
            ("3", "A", None),
            ("4", "C", None),
            ("5", " ", None),
        ),
    )


def test_distinctive_category_words(check):
    # Each category has 14 tokens. "a" is equally frequent in both; "c" is below the min count of 5.
    check(
        "distinctive_category_words",
        "category string, place int, word string, n bigint, score double",
        [("X", 1, "b", 5, 5 * math.log(2)), ("x", 1, "d", 9, 9 * math.log(2))],
        reviews=make_review_rows(
            make_comment("a b " * 5 + "c " * 4, category="X "),
            make_comment("a và " * 5 + "d " * 9, category="x"),
            make_comment("b " * 20, category=" "),
        ),
    )


@pytest.mark.parametrize("n_others, expected", [(5, [("a", "b", 5, 2.0)]), (4, [])])
def test_syllable_collocations_includes_lift_of_exactly_two(check, n_others, expected):
    check(
        "syllable_collocations",
        "first_word string, second_word string, n bigint, lift double",
        expected,
        reviews=make_review_rows(
            *[make_comment("A, b và a")] * 5,
            *[make_comment(f"{word} {word}") for word in "cdefg"[:n_others]],
        ),
    )


def test_polarity_lexicon(check):
    # There are 5 positive and 4 negative tokens, and the vocabulary size is 2.
    check(
        "polarity_lexicon",
        "word string, n_positive bigint, n_negative bigint, positive_ratio double",
        [("a", 4, 1, (5 / 7) / (2 / 6))],
        reviews=make_review_rows(
            make_comment("a a a a b và", sentiment=" Positive"),
            make_comment("a b b b", sentiment="negative"),
            make_comment("b c", sentiment="neutral"),
        ),
    )


def test_top_phrases_by_aspect_limits_to_five_despite_ties(check):
    check(
        "top_phrases_by_aspect",
        "aspect string, sentiment string, place int, phrase string, n bigint",
        [
            ("A", "positive", rank, phrase, 2 if rank == 1 else 1)
            for rank, phrase in enumerate(["z z", "a b", "b c", "c d", "d e"], start=1)
        ],
        reviews=make_review_rows(
            make_comment("z z z và a b c d e f", aspect="A ", sentiment="POSITIVE"),
            make_comment("e f e f", aspect="A", sentiment="neutral"),
        ),
    )


def test_hotel_complaint_words(check):
    check(
        "hotel_complaint_words",
        "hotel_id string, n_negative bigint, top_words string",
        [("H", 2, "ồn(2), a(1), b(1), c(1), z(1)"), ("mute", 1, "")],
        reviews=make_labelled_reviews(
            "hotel_id sentiment comment_text",
            ("H", "negative", "Ồn, ồn à z c b a"),
            ("H", "Negative", None),
            ("mute", "negative", "và 123"),
            ("happy", "positive", "a"),
        ),
    )


def test_accent_variants(check):
    check(
        "accent_variants",
        "plain_form string, n_spellings bigint, n bigint, n_plain bigint, top_spelling string",
        [("dep", 2, 3, 1, "đẹp"), ("ban", 2, 2, 0, "bàn")],
        reviews=make_review_rows(make_comment("Đẹp đẹp dep bẩn bàn và va sạch sạch")),
    )


def test_stopword_impact(check):
    check(
        "stopword_impact",
        "word string, n_removed bigint, n_rows bigint",
        [("và", 3, 2), ("rất là", 0, 0), ("", 0, 0)],
        reviews=make_review_rows(
            make_comment("Và, và rất là"),
            make_comment("và"),
            make_comment("và,và"),
            make_comment(None),
        ),
    )


def test_clean_stop_phrases(check):
    check(
        "clean_stop_phrases",
        "row_no bigint, comment_text string, n_removed int",
        [(0, "rất tốt", 2), (1, "rất là", 1), (2, "", 0), (3, "", 3)],
        reviews=make_review_rows(
            make_comment("Rất rất, là tốt"),
            make_comment("rất và là"),
            make_comment(None),
            make_comment("rất là vậy"),
        ),
        stopwords=[*STOPWORDS, ("là  vậy",)],
    )


def test_clean_multilingual_reviews(check):
    check(
        "clean_multilingual_reviews",
        "row_no bigint, review_id string, comment_text string, category string, aspect string, "
        "sentiment string, n_words int",
        [
            (0, "r", "niño 漢字 ab e", " C", None, None, 4),
            (1, None, "", None, None, None, 0),
        ],
        reviews=make_review_rows(
            make_comment(
                "Niño! và 漢字\ta\xa0b 12 e\u0301", review_id="r", category=" C"
            ),
            make_comment(None),
        ),
    )
