"""Canonicalise text into templates, replacing numbers, names and units with typed placeholders."""

import struct
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from starsift.llm.words import IS_SPACE, WordCache, flatten_bytes

NUMBER, UNIT, NAME = 1, 2, 3

# Delimiter kinds, which a name or number never spans: a sign that may be arithmetic or markup,
# any other punctuation, a sentence boundary and a line boundary.
_SIGN, _PAUSE, _STOP, _LINE = 4, 5, 6, 7

# Flags in the top bits of a literal token's template. NAME_LIKE marks a possible personal name.
_FIXED, NAME_LIKE = 1 << 62, 1 << 63

# ``template`` is a placeholder kind or a literal word's hash; ``value`` is the token value's hash.
TOKEN_DTYPE = np.dtype([("template", "<u8"), ("value", "<u8")])

# Maps English number words to digit strings.
_NUMBER_WORDS = dict(
    zip(
        """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion""".split(),
        map(str, [*range(20), *range(20, 101, 10), 10**3, 10**6, 10**9]),
        strict=True,
    )
)

# Units of length, mass, volume, time, currency, etc. Plurals in -s map to the singular.
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    acre hectare milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre
    cup pint quart gallon second sec minute min hour hr day week month year cent dollar euro rupee
    yen percent degree celsius fahrenheit kelvin watt volt joule calorie byte""".split()
_UNITS = {
    **{
        unit: unit
        for unit in "mm cm m km ft mg g kg oz ml l ms h mph kph usd eur gbp".split()
    },
    **{unit + suffix: unit for unit in _UNIT_NAMES for suffix in ("", "s")},
    "inches": "inch",
    "feet": "foot",
}

# Pronouns change when a name is substituted, so they are all normalised to the same token.
_PRONOUNS = frozenset(
    "he she they him her them his hers their theirs himself herself".split()
)

# Words that are capitalised because they start a sentence or question, and are not names.
_SENTENCE_STARTERS = frozenset(
    """after all also an and answer are as assume at because before both but by calculate can choose
    compute consider could determine did do does during each every explain find finally first for
    from given had has have how if in is it its last later let many most my next no not now of on or
    our out please prove question should show since so solve some suppose that the then there these
    this those to today was we were what when where which while who whose why will with would write
    yes yesterday you your""".split()
)

# Capture groups: number, unit symbol, word (or one character of a script without spaces), operator
# and punctuation. A hyphen or apostrophe inside a word is skipped.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
_TOKEN_PATTERN = regex.compile(
    r"(\d+(?:[.,/:]\d+)*)|([\p{Sc}%°])"
    rf"|([{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+)(?:[-'’](?=\p{{L}}))?"
    r"|([[\p{Sm}^]--[<>|~]])|([^\s\p{C}])",
    regex.VERSION1,
)
_PUNCTUATION_KINDS = {
    **dict.fromkeys("-*/<>", _SIGN),
    **dict.fromkeys('.:!?"“”«»¡¿。', _STOP),
}
_pack_token = struct.Struct("<QQ").pack


class TokenizedBatch(NamedTuple):
    """The concatenated ``tokens`` of a batch of texts, with per-text offsets in ``bounds``.

    ``borders[n]`` is true if a sentence, line or text ends immediately before token ``n``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    borders: np.ndarray


class Canonicaliser:
    """Converts texts to ``TOKEN_DTYPE`` arrays. Case, punctuation and spacing only delimit slots.

    Operators are literal tokens, but those that also serve as markup are kept only between two
    numbers. On a line with only punctuation or symbols, each of them is a token.
    """

    def __init__(self) -> None:
        self._memo = WordCache(_canonicalise_words, TOKEN_DTYPE)

    def readings(self, texts: pa.Array) -> tuple[TokenizedBatch, TokenizedBatch]:
        """Tokenize by word, and with runs like ``Mary Ann`` or ``forty-two`` merged to one slot."""
        data, offsets = flatten_bytes(texts)
        is_start = IS_SPACE.take(data)
        # Split off trailing full stops and commas to reduce the number of distinct words.
        is_start[:-1] |= is_start[1:] & (
            (data[:-1] == ord(".")) | (data[:-1] == ord(","))
        )
        raw_tokens, offsets = self._memo.expand(data, offsets, is_start)
        kinds = np.minimum(raw_tokens["template"], _LINE + 1).astype(np.int8)
        word_positions = _token_positions(kinds, offsets)
        boundaries = np.append(
            offsets, np.flatnonzero((kinds == _STOP) | (kinds == _LINE))
        )

        def build_batch(positions: np.ndarray) -> TokenizedBatch:
            tokens = raw_tokens.take(positions)
            is_boundary = np.zeros(len(positions) + 1, bool)
            punct_positions = np.flatnonzero(_is_punctuation(kinds[positions]))
            tokens["template"][punct_positions] = (
                tokens["value"][punct_positions] >> 2 | _FIXED
            )
            is_boundary[np.searchsorted(positions, boundaries)] = True
            return TokenizedBatch(
                tokens, np.searchsorted(positions, offsets), is_boundary
            )

        continues_run = np.append((kinds <= NAME) & (kinds == np.roll(kinds, 1)), False)
        continues_run[offsets] = False
        run_starts = np.flatnonzero(~continues_run[word_positions])
        by_word = build_batch(word_positions)
        by_run = build_batch(word_positions[run_starts])
        by_run.tokens["value"] = np.add.reduceat(by_word.tokens["value"], run_starts)
        return by_word, by_run


def _is_punctuation(kinds: np.ndarray) -> np.ndarray:
    return (kinds > NAME) & (kinds <= _LINE)


def _token_positions(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the token positions, including punctuation that counts as a token in its context."""
    is_token = ~_is_punctuation(kinds)
    punct_positions = np.flatnonzero(~is_token)
    token_positions = np.concatenate([[-1], np.flatnonzero(is_token), [len(kinds)]])
    gap_indices = punct_positions - np.arange(len(punct_positions))
    prev_pos = token_positions[gap_indices]
    next_pos = token_positions[gap_indices + 1]

    line_starts = np.union1d(offsets, np.flatnonzero(kinds == _LINE))
    line = np.searchsorted(line_starts, punct_positions, "right")
    has_prev = prev_pos >= line_starts[line - 1]
    has_next = next_pos < line_starts[line]
    is_number = np.append(kinds == NUMBER, False)
    between_numbers = has_prev & has_next & is_number[prev_pos] & is_number[next_pos]
    is_standalone = ~has_prev & ~has_next & (kinds[punct_positions] != _LINE)
    is_token[punct_positions] = is_standalone | (
        between_numbers & (kinds[punct_positions] == _SIGN)
    )
    return np.flatnonzero(is_token)


def _canonicalise_words(words: list[bytes]) -> list[bytes]:
    newline = _pack_token(_LINE, 0)
    return [
        newline * (word[0] in b"\n\r") + _canonicalise_word(word.lstrip())
        for word in words
    ]


def _canonicalise_word(word: bytes) -> bytes:
    if word.isalpha():
        return _encode_word_token(word.decode())
    tokens = []
    matches = _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word.decode()))
    for number, unit, letters, operator, punctuation in matches:
        if letters:
            tokens.append(_encode_word_token(letters))
        elif number:
            tokens.append(_encode_token(number.replace(",", ""), NUMBER))
        elif punctuation:
            tokens.append(
                _encode_token(punctuation, _PUNCTUATION_KINDS.get(punctuation, _PAUSE))
            )
        else:
            tokens.append(
                _encode_token(unit, UNIT) if unit else _encode_token(operator, _FIXED)
            )
    return b"".join(tokens)


def _encode_word_token(word: str) -> bytes:
    folded = word.casefold()
    if folded in _NUMBER_WORDS:
        return _encode_token(_NUMBER_WORDS[folded], NUMBER)
    if folded in _UNITS:
        return _encode_token(_UNITS[folded], UNIT)
    if folded in _PRONOUNS:
        return _encode_token("they", _FIXED)
    is_capitalised = word[0].isupper() and not word.isupper()
    if folded in _SENTENCE_STARTERS:
        return _pack_token(_STOP, 0) * is_capitalised + _encode_token(folded, _FIXED)
    return _encode_token(
        folded, NAME if is_capitalised else NAME_LIKE if len(word) > 1 else _FIXED
    )


def _encode_token(value: str, kind: int) -> bytes:
    value_hash = xxh3_64_intdigest(value.encode())
    return _pack_token(kind if kind <= _LINE else kind | value_hash >> 2, value_hash)
