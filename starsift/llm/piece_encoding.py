"""SentencePiece BPE encoding that uses backtracking instead of applying merges.

An Aho-Corasick automaton finds the longest piece at every position. The encoder accepts it if it
is compatible with the previous piece, and otherwise tries its next shorter prefix. When no piece
fits, the position is marked as failed and the previous piece is shortened. The pieces up to a
position are always that prefix's own encoding, so no position is retried and the time is linear.

Texts are first split at boundaries that no merge can cross, and each distinct segment is encoded
once. The sentencepiece library is only used to load the model, normalize and decode.
"""

from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from starsift.llm.merges import TokenCompatibilityCache
from starsift.llm.tables import PIECE_TOKENIZER, read_tokenizer
from starsift.llm.tasks import make_batch_udf, python_values, to_valid_utf8
from starsift.llm.words import WordCache, decode_code_points, flatten_bytes

_PAIR_TABLE_SIZE = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    add_ends: bool = True,
    out: str = "ids",
) -> DataFrame:
    """Add or replace column ``out`` with the SentencePiece token ids of the full ``text``.

    With ``add_ends``, the ids are wrapped in the model's BOS and EOS ids, and a null or empty text
    gets only those. All rows and other columns are preserved. The model must be a BPE model with
    byte fallback and no user-defined symbols. Empty input gives empty output. A task needs about
    20 bytes of memory per byte of its longest text.
    """
    codec = broadcast_codec(docs.sparkSession, model_file)
    encode_udf = make_batch_udf(
        lambda texts: codec.value.encode(texts, add_ends), "array<int>"
    )
    return docs.withColumn(out, encode_udf(to_valid_utf8()))


def decode_pieces(
    encoded: DataFrame,
    model_file: str | None = None,
    ids: str = "ids",
    out: str = "text",
) -> DataFrame:
    """Add or replace column ``out`` with the text decoded from ``ids``.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    codec = broadcast_codec(encoded.sparkSession, model_file)
    decode_udf = make_batch_udf(lambda id_lists: codec.value.decode(id_lists), "string")
    return encoded.withColumn(out, decode_udf(ids))


def broadcast_codec(spark: SparkSession, model_file: str | None = None) -> Broadcast:
    """Broadcast a model's ``PieceCodec`` for use on the executors."""
    return spark.sparkContext.broadcast(
        PieceCodec(read_tokenizer(model_file, PIECE_TOKENIZER))
    )


class PieceCodec:
    """Batch encoder and decoder. Only the model bytes are serialized; workers build the rest."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        scores = [
            processor.get_score(token)
            for token, text in enumerate(_get_mergeable_pieces(processor))
            if text
        ]
        has_ranks = all(score.is_integer() for score in scores) and scores.count(0) <= 1
        if not has_ranks or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                "expected a merge-type model with byte fallback and no own symbols"
            )

    def encode(self, texts: pa.Array, add_ends: bool = True) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalized = pa.array(
            map(self._library.normalize, python_values(texts)), pa.large_string()
        )
        data, offsets = flatten_bytes(normalized)
        ids, offsets = self._memo.expand(
            data, offsets, self._encoder.sure_boundaries(data)
        )
        bos_id = self._library.bos_id()
        eos_id = self._library.eos_id()
        for side, token in (slice(-1), bos_id), (slice(1, None), eos_id):
            if add_ends and token >= 0:
                ids = np.insert(ids, offsets[side], token)
                offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        rows = np.split(
            ids, np.cumsum(pc.list_value_length(id_lists).fill_null(0))[:-1]
        )
        vocab_size = self._library.vocab_size()
        decode = self._library.decode
        texts = [
            (
                decode(row)
                if is_valid and ((0 <= row) & (row < vocab_size)).all()
                else None
            )
            for row, is_valid in zip(rows, id_lists.is_valid().to_pylist())
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _encoder(self) -> "BacktrackingEncoder":
        return BacktrackingEncoder(self._library)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, np.int32)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encode = self._encoder.encode
        return [array("i", encode(word.decode())).tobytes() for word in words]


class BacktrackingEncoder:
    """Backtracking BPE encoder for normalized text."""

    def __init__(self, processor: SentencePieceProcessor):
        pieces = _get_mergeable_pieces(processor)
        vocab = {text: token for token, text in enumerate(pieces) if text}
        merge_ranks = {
            (text[:split], text[split:]): -processor.get_score(token)
            for text, token in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        boundary_pairs = np.array(
            [(ord(left[-1]), ord(right[0])) for left, right in merge_ranks], np.uint32
        )
        self._never_joined = np.ones(_PAIR_TABLE_SIZE, bool)
        self._never_joined[_hash_pairs(*boundary_pairs.reshape(-1, 2).T)] = False
        self._compatible = TokenCompatibilityCache(pieces, merge_ranks)
        self._sizes = [len(text) or 1 for text in pieces]
        self._shorter = [_longest_prefix_id(text, vocab) for text in pieces]
        self._unknown = processor.unk_id()
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a character no merge can join to the previous one."""
        code_points, is_lead = decode_code_points(data)
        boundaries = np.zeros(len(data), bool)
        boundaries[is_lead] = self._never_joined.take(
            _hash_pairs(np.roll(code_points, 1), code_points)
        )
        return boundaries

    def encode(self, text: str) -> list[int]:
        """Return the same ids as standard BPE, with byte fallback for unknown characters."""
        sizes = self._sizes
        prefix_ids = self._shorter
        compatible = self._compatible
        vocab_size, length = len(sizes), len(text)
        longest_match = [self._unknown] * (length + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - sizes[token]] = token

        failed = bytearray(length // 8 + 1)
        tokens = [self._unknown]
        position = 0
        token = longest_match[0]
        while position < length:
            end = position + sizes[token]
            if (
                not failed[end >> 3] >> (end & 7) & 1
                and compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif prefix_ids[token] is not None:
                token = prefix_ids[token]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= sizes[token]
        del tokens[0]
        return self._spell_out(text, tokens) if self._unknown in tokens else tokens

    def _spell_out(self, text: str, tokens: list[int]) -> list[int]:
        ids, position = [], 0
        for token in tokens:
            if token == self._unknown:
                ids += (self._byte_ids[byte] for byte in text[position].encode())
            else:
                ids.append(token)
            position += self._sizes[token]
        return ids


def _get_mergeable_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Return the piece for each id, or an empty string for ids that BPE merges never produce."""
    predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return [
        (
            ""
            if any(predicate(token) for predicate in predicates)
            else processor.id_to_piece(token)
        )
        for token in range(processor.vocab_size())
    ]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(1021) + right) % np.uint32(_PAIR_TABLE_SIZE)


def _longest_prefix_id(text: str, vocab: dict[str, int]) -> int | None:
    prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
    return next((vocab[prefix] for prefix in prefixes if prefix in vocab), None)
