"""Small warehouse tables with edge cases: nulls, duplicates, ties, whitespace padding and malformed lines.

All data is synthetic, and the malformed text is intentional.
"""

import math
import random
import unicodedata
from datetime import timedelta

from tests.support import parse_utc

MOVIE_IDS = [
    "7",
    "07",
    "",
    "10",
    "2",
    "x1",
    "é",
    "\N{GRINNING FACE}",
    "ｚ",
    "1999",
    *"89",
    "11",
    "12",
]
USER_IDS = ["", "01", " 1", "4294967296", *map(str, range(1, 37))]
RATINGS = [0.5, 1.0, 2.5, 3.0, 3.25, *[4.0, 4.5, 5.0] * 4, -1.0, 0.0, 10.0]
INVALID_RATINGS = [None, math.nan, math.inf, -math.inf]
TITLES = [
    "Kites (2010)",
    "Road, The (1999) (2004)",
    "",
    "Tab\there (12345)",
    "(0007)",
    None,
]
GENRES = [
    ["Drama", "Noir"],
    ["Drama", " Drama", "", None],
    [],
    ["drama", "Noir\t", "War"],
    None,
]
GENDERS = ["M", "F", "M", "F", "m", " f\t", "", "X", None]
AGES = [-1, 0, 18, 19, 35, 36, 50, 51, 999, None]
CATEGORIES = [
    "COST",
    "COST",
    " COST",
    "COST&FEES",
    "OVERALL",
    "OVERALL",
    "cost",
    "",
    "\t",
    None,
]
ASPECTS = ["STAFF", "STAFF ", "BEDROOMS", "BEDROOMS", "A\tB", "staff", "", " ", None]
SENTIMENTS = [
    "positive",
    "\tPositive ",
    "negative",
    "NEGATIVE",
    "mixed",
    "positive\xa0",
    "",
    None,
]
COMMENT_FRAGMENTS = [
    *[
        "Phòng",
        "phòng",
        "phong",
        "SẠCH",
        "sạch,đẹp",
        "dep",
        "đẹp",
        "khách sạn",
        "giá cao",
        "wifi",
    ],
    *[
        "rất",
        "và",
        "nói chung là",
        "nói chung",
        "là vậy",
        "2/10",
        "Niño!",
        "тихий",
        "房间",
        "!!!",
    ],
    *[
        "a\xa0b",
        "x\x0by",
        "\N{THUMBS UP SIGN}",
        "\N{MATHEMATICAL BOLD SMALL A}",
        "ồn\tào",
    ],
    unicodedata.normalize("NFD", "tuyệt"),
]
STOPWORDS = [
    "và",
    " RẤT",
    "rất\t",
    "nói chung",
    "Chung  Là",
    "nói chung là vậy",
    "",
    " ",
    "v.v.",
]
DECIMAL_STRINGS = [
    "4",
    "+3.5",
    ".5",
    "4.",
    "4.0e0",
    " 5.0\x1a",
    "-1",
    "3..5",
    "bad",
    "",
    " ",
    "4,5",
    '"4"',
]
INTEGER_STRINGS = [
    "18",
    "19",
    "+35",
    "036",
    " 50 ",
    "51",
    "-1",
    "25.0",
    "",
    "n/a",
    "2147483648",
    "30\x7f",
]
TIMESTAMPS = [
    "2024-06-30 23:30",
    "2024-07-28 23:59:59.999999",
    "2024-09-30 23:00",
    "2024-10-01 00:00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        offset = timedelta(
            minutes=choice([0, 0, 29, 30, 60, 90]), microseconds=choice([0, 0, 1])
        )
        return choice([parse_utc(choice(TIMESTAMPS)) + offset] * 19 + [None])

    def make_rating():
        rated_at = make_timestamp()
        delivery_date = (rated_at or parse_utc(TIMESTAMPS[0])).date() + timedelta(
            choice([-1, 0, 0, 3, 7, 8, 90])
        )
        rating = choice(RATINGS if rng.random() < 0.95 else INVALID_RATINGS)
        user_id = choice([*USER_IDS, "", "", None])
        movie_id = choice([*MOVIE_IDS, "7", "7", None])
        return user_id, movie_id, rating, rated_at, delivery_date

    def make_comment(extra_fragments=()):
        return " ".join(
            rng.choices(
                [*COMMENT_FRAGMENTS, *extra_fragments], k=choice([0, 1, 2, 6, 12])
            )
        )

    def make_review():
        text = choice([make_comment(["a;b", "c\nd", "e\rf"])] * 9 + [None])
        labels = choice(CATEGORIES), choice(ASPECTS), choice(SENTIMENTS)
        review_id = choice(["", None, *map(str, range(90))])
        return (
            review_id,
            text,
            *labels,
            choice(["H1", "H2", "H2 ", "", None]),
            make_timestamp(),
        )

    def make_line(sep, *values):
        fields = values[: choice([len(values)] * 6 + [0, 1, 2, len(values) - 1])]
        return sep.join(value or "" for value in fields) + choice(
            ["", "", "", sep, sep * 2, f"{sep} "]
        )

    def make_padded_id(ids):
        return choice(["", "", " "]) + choice(ids) + choice(["", "", "\t"])

    def make_rating_line():
        shard = choice(["first", "second one", "07", "a+b%41=/", ""])
        return shard, make_line(
            ",",
            make_padded_id(USER_IDS),
            make_padded_id(MOVIE_IDS),
            choice(DECIMAL_STRINGS),
            "1735691747",
        )

    def make_movie_line():
        genres = choice(["Drama|Noir", "|Drama|| Drama |", "||", " ", "War| |"])
        return (
            make_line(
                ",", make_padded_id([*MOVIE_IDS[:9], "new"]), choice(TITLES), genres
            ),
        )

    def make_user_line():
        return (
            make_line(
                ",",
                make_padded_id([*USER_IDS[:30], "new"]),
                choice(GENDERS),
                choice(INTEGER_STRINGS),
                "cook",
            ),
        )

    def make_review_line():
        labels = choice(CATEGORIES), choice(ASPECTS), choice(SENTIMENTS)
        return (
            make_line(
                ";",
                choice("123"),
                make_comment(["a;b"]),
                *labels,
                choice(["", "H1"]),
                "2025-01-01",
            ),
        )

    def make_numbered_rows(make_row, n, *extra_rows):
        ordered_rows = [*(make_row() for _ in range(n)), *extra_rows]
        records = [(3 * i, *row) for i, row in enumerate(ordered_rows)]
        return rng.sample(records, len(records))

    ratings = [make_rating() for _ in range(1100)]
    spam = "ồn " * 501 + "cũ " * 500
    return {
        "ratings": [
            *ratings,
            *ratings[:60],
            ("1", "unscored", math.nan, None, ratings[0][4]),
        ],
        "movies": make_numbered_rows(
            lambda: (choice([*MOVIE_IDS[:12], None]), choice(TITLES), choice(GENRES)),
            30,
        ),
        "raters": make_numbered_rows(
            lambda: (choice([*USER_IDS[:36], None]), choice(GENDERS), choice(AGES)), 90
        ),
        "reviews": make_numbered_rows(
            make_review, 500, ("spam", spam, "COST", "STAFF", "negative", "H9", None)
        ),
        "stopwords": [(word,) for word in STOPWORDS],
        "rating_lines": make_numbered_rows(
            make_rating_line, 600, ("first", "user,movie,rating")
        ),
        "movie_lines": make_numbered_rows(make_movie_line, 40),
        "user_lines": make_numbered_rows(make_user_line, 110),
        "review_lines": make_numbered_rows(
            make_review_line, 400, (f"9;{spam};COST;STAFF;negative",)
        ),
    }
