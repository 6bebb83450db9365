"""Text normalization and tokenization for review comments."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    translate,
)

from starsift.functions.columns import ColumnOrName
from starsift.functions.strings import or_empty

# The Vietnamese vowels and the marks of their six tones.
_VOWELS = "aăâeêioôơuưy"
_TONE_MARKS = (
    "",
    "\N{COMBINING GRAVE ACCENT}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING TILDE}",
    "\N{COMBINING HOOK ABOVE}",
    "\N{COMBINING DOT BELOW}",
)
_TONED_VOWELS = [
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in _VOWELS
    for tone in _TONE_MARKS
]
_ACCENTED_VOWELS = "".join(vowel for vowel in _TONED_VOWELS if not vowel.isascii())
_UNACCENTED_VOWELS = "".join(
    unicodedata.normalize("NFD", vowel)[0] for vowel in _ACCENTED_VOWELS
)

# An alphabet is either a string of lowercase letters or the body of a regex character class.
VIETNAMESE_ALPHABET = string.ascii_lowercase + _ACCENTED_VOWELS + "đ"
ANY_LETTER = r"\p{L}"

# ASCII whitespace other than the space character.
_CONTROL_WHITESPACE = r"\t\n\x0B\f\r"


def normalized(text: ColumnOrName, alphabet: str = VIETNAMESE_ALPHABET) -> Column:
    """Lowercase ``text`` and keep only ``alphabet`` and whitespace. Null becomes an empty string.

    Removed characters are not replaced with a space, so ``cũ,ồn`` becomes one word. No Unicode
    normalization is applied, so combining accents are removed too.
    """
    return regexp_replace(lower(or_empty(text)), _non_alphabet_pattern(alphabet), "")


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` on ASCII whitespace and drop empty tokens. Null becomes an empty array."""
    space_delimited = regexp_replace(or_empty(text), f"[{_CONTROL_WHITESPACE}]", " ")
    return array_remove(split(space_delimited, " "), "")


def words(text: ColumnOrName, alphabet: str = VIETNAMESE_ALPHABET) -> Column:
    """Normalize and tokenize raw text, keeping stop words."""
    return tokens(normalized(text, alphabet))


def to_bigrams(token_array: ColumnOrName) -> Column:
    """Return adjacent token pairs as structs of ``first_word`` and ``second_word``."""
    n_bigrams = greatest(size(token_array) - 1, lit(0))
    return arrays_zip(
        F.slice(token_array, 1, n_bigrams).alias("first_word"),
        F.slice(token_array, 2, n_bigrams).alias("second_word"),
    )


def without_accents(word: ColumnOrName) -> Column:
    """Strip diacritics from a lowercase Vietnamese word: ``đẹp`` becomes ``dep``."""
    return translate(word, _ACCENTED_VOWELS + "đ", _UNACCENTED_VOWELS + "d")


def _non_alphabet_pattern(alphabet: str) -> str:
    """Build a regex matching one non-alphabet, non-whitespace character in lowercased text.

    The JVM uses a lookup table for Latin-1 members of a character class but tests all others
    sequentially, which makes a plain ``[^<letters>]`` about 20x slower. This pattern checks the
    Latin-1 class first and tests only its matches against a few code point ranges.
    """
    if not alphabet.isalpha():
        return rf"[^{alphabet}\s]"
    latin_1 = "".join(letter for letter in alphabet if ord(letter) < 256)
    ranges = _letter_ranges(
        sorted(ord(letter) for letter in set(alphabet) - set(latin_1))
    )
    ranges.sort(key=lambda span: span[0] - span[1])
    lookbehinds = "".join(f"(?<![{chr(first)}-{chr(last)}])" for first, last in ranges)
    return f"[^{latin_1} {_CONTROL_WHITESPACE}]{lookbehinds}"


def _letter_ranges(code_points: list[int]) -> list[list[int]]:
    """Merge sorted code points into ranges, which may span capitals as the text is lowercased."""
    ranges: list[list[int]] = []
    for code_point in code_points:
        if ranges and all(
            chr(gap).lower() != chr(gap) for gap in range(ranges[-1][1] + 1, code_point)
        ):
            ranges[-1][1] = code_point
        else:
            ranges.append([code_point, code_point])
    return ranges
