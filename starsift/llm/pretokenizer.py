r"""Vectorized pre-tokenization for byte-level BPE tokenizers.

The standard pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a pre-token starts at a character depends only on a few neighbouring characters. The
pattern can therefore be evaluated as a stateless filter over all characters at once.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.words import decode_code_points

_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Tokenizer files map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits unmodified text using only the standard pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
            for token in config["added_tokens"]
        )
    )


class Pretokenizer:
    """Splits text on the given special tokens, then by the standard pattern between them."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = b"|".join(
            re.escape(token.encode()) for token in longest_first
        )
        self._specials = re.compile(special_pattern or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the bytes that start a pre-token and of those inside special tokens."""
        is_special = np.zeros(len(data), bool)
        boundaries = offsets.tolist()
        for start, end in pairwise(offsets.tolist()):
            for match in self._specials.finditer(data, start, end):
                is_special[match.start() : match.end()] = True
                boundaries += match.span()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        return (
            np.where(
                is_special, is_boundary[:-1], self._piece_starts(data, is_boundary[:-1])
            ),
            is_special,
        )

    def _piece_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, never matching across ``boundaries``."""
        code_points, is_lead = decode_code_points(data)
        is_boundary = np.append(boundaries[is_lead], [True] * 3)
        classes = self._classify(code_points)
        is_whitespace = classes == _WHITE
        class_changes = classes[1:] != classes[:-1]

        starts = is_boundary.copy()
        n_chars = len(code_points)
        starts[1:n_chars] |= class_changes & (code_points[:-1] != ord(" "))
        starts[:n_chars][:-1] |= (
            class_changes & is_whitespace[:-1] & ~is_boundary[1:n_chars]
        )
        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:n_chars])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        byte_starts = np.zeros(len(data), bool)
        byte_starts[is_lead] = starts[:n_chars]
        return byte_starts

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(code_points)
        if (unseen := code_points[classes == _UNSEEN]).size:
            for code_point in np.unique(unseen).tolist():
                self._kinds[code_point] = _classify_char(chr(code_point))
            classes = self._kinds.take(code_points)
        return classes


def _classify_char(character: str) -> int:
    """Classify a character with the tokenizers library, whose Unicode version isn't Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _CHAR_CLASS_EXAMPLES.items()
        if len(split(example + character)) == 1
    )
    return next(matches, _WHITE)
