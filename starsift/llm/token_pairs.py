"""Vectorized alignment of two tokenizers' encodings of the same bytes.

A is a byte-level tokenizer and B is a SentencePiece model. A *link* is an A token and a B token
whose byte ranges overlap. A *group* of tokens ends wherever both encodings share a token boundary.
"""

import json
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starsift.llm.piece_encoding import PieceCodec
from starsift.llm.pretokenizer import BYTE_LEVEL_ALPHABET
from starsift.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER, read_tokenizer
from starsift.llm.token_files import TokenEncoder
from starsift.llm.words import sizes_to_offsets, to_binary_array, flatten_bytes

_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_LEVEL_ALPHABET)}

# The separator before an id in formatted groups: at the start of a text, within one side, between
# a group's A and B sides, and between groups.
_ALIGNMENT_SEPARATORS = ("", ",", "|", ";")


class Links(NamedTuple):
    """The concatenated links of a batch of texts, with per-text offsets in ``bounds``.

    ``new_a`` and ``new_b`` mark the first link of each A token and each B token, respectively.
    """

    a: np.ndarray
    b: np.ndarray
    new_a: np.ndarray
    new_b: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each link belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-link ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


class TokenizerPair:
    """Encodes and aligns batches of texts. Each worker initialises the encoders lazily.

    A text's ids are packed into a binary value as an ``id_type`` array, because list columns of
    this size would use several times as much memory in Spark.
    """

    def __init__(self, a_file: str | None = None, b_file: str | None = None):
        config = json.loads(read_tokenizer(a_file, BYTE_TOKENIZER))
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("the first tokenizer must be a byte-level one")
        model = read_tokenizer(b_file, PIECE_TOKENIZER)
        # Clear added_tokens so that special tokens are encoded as plain text.
        self._a = TokenEncoder(json.dumps(config | {"added_tokens": []}).encode())
        self._b = PieceCodec(model)
        token_lists = _byte_level_tokens(config["model"]["vocab"]), _piece_tokens(model)
        self._vocabularies = [
            pa.array(tokens, pa.large_binary()) for tokens in token_lists
        ]
        self.id_type = np.min_scalar_type(max(map(len, token_lists)) - 1).newbyteorder(
            "<"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode space-prefixed texts as ``a_ids`` and ``b_ids``; empty unless both round-trip."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
        pieces = self._b.encode(texts, add_ends=False)
        encodings = self._a.encode(prefixed), (
            pieces.values.to_numpy(),
            pieces.offsets.to_numpy(),
        )
        is_lossless, packed = np.ones(len(texts), bool), []
        for (ids, offsets), vocabulary in zip(encodings, self._vocabularies):
            decoded = _joined(vocabulary.take(ids), offsets)
            is_lossless &= np.asarray(pc.equal(decoded, prefixed.cast(decoded.type)))
            packed.append(
                to_binary_array(
                    ids.astype(self.id_type), offsets * self.id_type.itemsize
                )
            )
        valid_ids = [
            pc.if_else(is_lossless, column.cast(pa.binary()), b"") for column in packed
        ]
        return pa.StructArray.from_arrays(valid_ids, ["a_ids", "b_ids"])

    def links(self, a_packed: pa.Array, b_packed: pa.Array) -> Links:
        """Return the links between two encodings. A link starts wherever an A or B token starts."""
        (a_ids, a_offsets), (b_ids, _) = self._unpack(a_packed), self._unpack(b_packed)
        a_starts = sizes_to_offsets(self._sizes[0][a_ids])
        b_starts = sizes_to_offsets(self._sizes[1][b_ids])
        is_token_start = np.zeros((2, a_starts[-1]), bool)
        is_token_start[0][a_starts[:-1]] = is_token_start[1][b_starts[:-1]] = True
        link_starts = np.flatnonzero(is_token_start[0] | is_token_start[1])
        new_a = is_token_start[0][link_starts]
        new_b = is_token_start[1][link_starts]
        a = a_ids[np.cumsum(new_a) - 1]
        b = b_ids[np.cumsum(new_b) - 1]
        return Links(
            a, b, new_a, new_b, np.searchsorted(link_starts, a_starts[a_offsets])
        )

    def spell_groups(self, links: Links) -> pa.Array:
        """Format each text's groups as ASCII bytes of the form ``a1,a2|b1;a3|b2,b3``."""
        is_group_start = links.new_a & links.new_b
        a_is_first = is_group_start[links.new_a]
        b_is_first = is_group_start[links.new_b]
        a_group_starts = np.flatnonzero(a_is_first)
        b_group_starts = np.flatnonzero(b_is_first)
        a_group_ends = np.append(a_group_starts[1:], len(a_is_first))
        a_positions = (
            np.arange(len(a_is_first)) + b_group_starts[np.cumsum(a_is_first) - 1]
        )
        b_positions = (
            np.arange(len(b_is_first)) + a_group_ends[np.cumsum(b_is_first) - 1]
        )

        indices = np.empty(len(a_positions) + len(b_positions), np.int32)
        indices[a_positions] = links.a[links.new_a] * len(
            _ALIGNMENT_SEPARATORS
        ) + np.where(a_is_first, 3, 1)
        indices[b_positions] = links.b[links.new_b] * len(
            _ALIGNMENT_SEPARATORS
        ) + np.where(b_is_first, 2, 1)
        offsets = links.bounds + sizes_to_offsets(links.totals(is_group_start))
        indices[offsets[:-1][np.diff(offsets) > 0]] -= 3
        return _joined(self._numerals.take(indices), offsets)

    @cached_property
    def twins(self) -> np.ndarray:
        """Map each A id to the B id with identical bytes, or -1. Prefers pieces to byte tokens."""
        a_tokens, b_tokens = (
            vocabulary.to_pylist() for vocabulary in self._vocabularies
        )
        b_ids = {token: token_id for token_id, token in enumerate(b_tokens) if token}
        return np.array([b_ids.get(token, -1) for token in a_tokens], np.int32)

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(packed)
        return data.view(self.id_type).astype(np.intp), offsets // self.id_type.itemsize

    @cached_property
    def _sizes(self) -> list[np.ndarray]:
        return [
            pc.binary_length(vocabulary).to_numpy() for vocabulary in self._vocabularies
        ]

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(map(len, self._vocabularies)))
        return pa.array(
            [f"{sep}{token_id}" for token_id in ids for sep in _ALIGNMENT_SEPARATORS],
            pa.large_string(),
        )


def _byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    id_to_token = {token_id: token for token, token_id in vocabulary.items()}
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1))
    return [
        token.translate(_CHAR_TO_BYTE).encode("latin-1", "ignore") for token in tokens
    ]


def _piece_tokens(model: bytes) -> list[bytes]:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = enumerate(map(processor.id_to_piece, range(processor.vocab_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]


def _joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive ``offsets``."""
    data, byte_offsets = flatten_bytes(parts)
    return to_binary_array(data, byte_offsets[offsets])
