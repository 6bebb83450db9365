"""Edge-case tests for column expressions."""

import string
import unicodedata
from datetime import date

import pytest

from starsift.functions import dates, numbers, segments, strings, text
from tests.support import create_df, parse_utc


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, dtype="string"):
        input_df = create_df(spark, f"value {dtype}", [(value,) for value in cases])
        results = [row[0] for row in input_df.select(expression("value")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_trim_removes_control_characters_but_not_unicode_spaces(check):
    cases = {
        " a b\t": "a b",
        "\x00\x1a4\n": "4",
        "\xa0a\x7f": "\xa0a\x7f",
        "é ": "é",
        " \t": "",
    }
    check(strings.trimmed, {**cases, " 𠀀\n𠀀 ": "𠀀\n𠀀", "": "", None: None})


def test_split_drops_only_trailing_empty_fields(check):
    cases = {
        "1,2,,": ["1", "2"],
        "1,2, ": ["1", "2", " "],
        ",,a": ["", "", "a"],
        '"a,b"': ['"a', 'b"'],
        "": [""],
        ",,": [],
        None: None,
    }
    check(lambda value: strings.split_fields(value, ","), cases)
    check(lambda value: strings.split_fields(value, "|"), {"a||b|": ["a", "", "b"]})


def test_parses_decimal_numbers(check):
    valid_cases = {
        "4": 4.0,
        "+3.5": 3.5,
        ".5": 0.5,
        "4.": 4.0,
        "4.0e0": 4.0,
        "\t-1 \x1a": -1.0,
    }
    invalid_inputs = [
        "",
        "3..5",
        "4/5",
        "4_",
        '"4"',
        "NaN",
        "Infinity",
        "1e999",
        "٤",
        None,
    ]
    check(numbers.to_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parses_integers(check):
    valid_cases = {"+30": 30, "030": 30, " -1\t": -1, "2147483647": 2147483647}
    invalid_inputs = ["25.0", "2147483648", "", "3 0", "30\x7f", None]
    check(
        lambda value: numbers.to_number(value, "int"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_products_of_large_counts_are_exact(check):
    check(
        lambda n: numbers.exact_product(n, n), {10**15 + 1: (10**15 + 1) ** 2}, "bigint"
    )


def test_age_band_upper_bounds_are_inclusive(check):
    bands = {
        -1: "0-18",
        18: "0-18",
        19: "18-35",
        35: "18-35",
        36: "35-50",
        50: "35-50",
        51: "50+",
    }
    check(segments.age_band, {**bands, None: "Unknown"}, "int")


def test_normalizes_gender(check):
    check(
        segments.gender_group,
        {"M": "M", " f\t": "F", "Male": "Unknown", None: "Unknown"},
    )


def test_dates_use_utc_regardless_of_session_time_zone(check):
    cases = {
        parse_utc("2024-02-29 23:59:59.999999"): date(2024, 2, 29),
        parse_utc("2024-03-01 00:00"): date(2024, 3, 1),
        parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(dates.utc_date, cases, "timestamp")
    check(
        dates.utc_month,
        {ts: day.replace(day=1) for ts, day in cases.items()},
        "timestamp",
    )


def test_vietnamese_alphabet_has_67_non_ascii_letters():
    non_ascii = set(text.VIETNAMESE_ALPHABET) - set(string.ascii_lowercase)
    assert len(non_ascii) == 67 and len(text.VIETNAMESE_ALPHABET) == 26 + 67
    assert set("đăâêôơưặỹự") <= non_ascii and not set("ñüç") & non_ascii


def test_normalization_keeps_only_alphabet_and_whitespace(check):
    all_chars = "".join(
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    )
    expected = "".join(
        c for c in all_chars.lower() if c in text.VIETNAMESE_ALPHABET + " \t\n\v\f\r"
    )
    check(text.normalized, {all_chars: expected, None: ""})


def test_removed_characters_do_not_split_words(check):
    cases = {
        "Khách sạn cũ,ồn 2/10": ["khách", "sạn", "cũồn"],
        "a\xa0b\x0bc\r\nd": ["ab", "c", "d"],
        unicodedata.normalize("NFD", "tuyệt"): ["tuyet"],
        "Niño!": ["nio"],
        " 123 ": [],
    }
    check(text.words, cases)


def test_any_letter_keeps_non_vietnamese_words(check):
    cases = {"Niño! ТИХИЙ 房间2 𠀀": ["niño", "тихий", "房间", "𠀀"]}
    check(lambda value: text.words(value, text.ANY_LETTER), cases)


def test_builds_bigrams(check):
    cases = {"a b b": [("a", "b"), ("b", "b")], "a": [], "": []}
    check(lambda value: text.to_bigrams(text.tokens(value)), cases)


def test_strips_accents(check):
    check(
        text.without_accents, {"đẹp": "dep", "được": "duoc", "mỹ": "my", "wifi": "wifi"}
    )


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: strings.split_fields("line", "::"),
        lambda: numbers.to_number("age", "date"),
        lambda: segments.band("age", [35, 18], ["a", "b", "c"]),
        lambda: segments.band("age", [18], ["a"]),
    ],
)
def test_invalid_arguments_raise_value_error(spark, mistake):
    with pytest.raises(ValueError):
        mistake()
