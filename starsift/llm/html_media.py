"""Evaluate CSS media queries for a desktop screen using three-valued logic (None is unknown)."""

import operator
import re
from collections.abc import Iterable

_VIEWPORT_SIZES = {
    "width": 1280,
    "height": 800,
    "device-width": 1280,
    "device-height": 800,
}
_MEDIA_FEATURES = dict(
    orientation="landscape", hover="hover", pointer="fine", scripting="enabled"
)
_PIXELS_PER_UNIT = {"": 1, "px": 1, "em": 16, "rem": 16}
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
_LENGTH_PATTERN = re.compile(r"(\d+(?:\.\d+)?)(px|em|rem|)", re.ASCII)


def media_applies(queries: str) -> bool | None:
    """Check whether any query in a list such as ``print, screen and (min-width: 40em)`` matches."""
    normalised = " ".join(queries.lower().split()) or "all"
    return _ternary_not(
        ternary_all(
            _ternary_not(_evaluate_query(query.strip()))
            for query in normalised.split(",")
        )
    )


def ternary_all(values: Iterable[bool | None]) -> bool | None:
    """Return False if any value is False, otherwise None if any is None, otherwise True."""
    distinct = set(values)
    return False if False in distinct else None if None in distinct else True


def _ternary_not(value: bool | None) -> bool | None:
    return None if value is None else not value


def _evaluate_query(query: str) -> bool | None:
    matches = ternary_all(
        map(
            _evaluate_media_feature,
            query.removeprefix("not ").removeprefix("only ").split(" and "),
        )
    )
    return _ternary_not(matches) if query.startswith("not ") else matches


def _evaluate_media_feature(test: str) -> bool | None:
    if test.isalpha():
        return test in ("all", "screen")
    name, colon, value = (part.strip() for part in test[1:-1].partition(":"))
    if colon and name in _MEDIA_FEATURES and value.isalpha():
        return value == _MEDIA_FEATURES[name]
    if colon:
        comparison = {"min-": ">=", "max-": "<="}.get(name[:4])
        name = f"{name[4:]}{comparison}{value}" if comparison else f"{name}={value}"
    terms = re.split("([<>]=?|=)", name)
    sizes = [_to_pixels(term.strip()) for term in terms[::2]]
    if None in sizes or len(sizes) < 2:
        return None
    return all(
        _COMPARISON_OPERATORS[op](a, b)
        for a, op, b in zip(sizes, terms[1::2], sizes[1:])
    )


def _to_pixels(term: str) -> float | None:
    length = _LENGTH_PATTERN.fullmatch(term)
    return (
        float(length[1]) * _PIXELS_PER_UNIT[length[2]]
        if length
        else _VIEWPORT_SIZES.get(term)
    )
