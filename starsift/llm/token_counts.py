"""Compute exact token counts with a finite-state transducer, without materializing the tokens."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.chunk_scan import scan_chunks
from starsift.llm.count_transducer import START, CountTransducer
from starsift.llm.pretokenizer import (
    BYTE_LEVEL_ALPHABET,
    Pretokenizer,
    is_plain_byte_level,
)
from starsift.llm.tables import BYTE_TOKENIZER, read_tokenizer
from starsift.llm.tasks import make_batch_udf, to_valid_utf8
from starsift.llm.words import flatten_bytes

_CHUNKS_AT_ONCE = 8192
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, out: str = "n_tokens"
) -> DataFrame:
    """Add or replace the column ``out`` with the token count of each untruncated ``text``.

    ``tokenizer_file`` is a byte-level BPE file for the ``tokenizers`` library. Counts match that
    library's with ``add_special_tokens=False``. A special token inside a text counts as one token,
    and null or empty text counts as zero. All rows and other columns are preserved, and empty input
    produces empty output. A task needs about 15 bytes of memory per byte of its longest text.
    """
    tokenizer_json = read_tokenizer(tokenizer_file, BYTE_TOKENIZER)
    counter_bc = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_json))
    count_udf = make_batch_udf(
        lambda texts: pa.array(counter_bc.value.count(texts)), "long"
    )
    return docs.withColumn(out, count_udf(to_valid_utf8()))


class TokenCounter:
    """Counts tokens in batches. Only the tokenizer file is broadcast; each worker compiles it."""

    def __init__(self, tokenizer_json: bytes, chunk_bytes: int = 120):
        config = json.loads(tokenizer_json)
        model = config["model"]
        is_plain_model = model["type"] == "BPE" and not any(
            map(model.get, _UNSUPPORTED)
        )
        if not is_plain_model or not is_plain_byte_level(config):
            raise ValueError("expected a plain byte-level BPE tokenizer")
        if not all(char in model["vocab"] for char in BYTE_LEVEL_ALPHABET):
            raise ValueError("expected a token for every byte")
        self._definition = tokenizer_json
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._chunk_bytes = chunk_bytes

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = flatten_bytes(texts)
        piece_starts, is_special = self._pretokenizer.split(data, offsets)
        # Keep only the first byte of each special token, so that it counts as exactly one token.
        if (skipped := np.flatnonzero(is_special & ~piece_starts)).size:
            data = np.delete(data, skipped)
            piece_starts = np.delete(piece_starts, skipped)
            offsets = offsets - np.searchsorted(skipped, offsets)
        chunk_offsets = np.union1d(offsets, np.arange(0, len(data), self._chunk_bytes))
        running_totals = np.zeros(len(chunk_offsets), np.int64)
        state = START
        for start in range(0, len(chunk_offsets) - 1, _CHUNKS_AT_ONCE):
            batch_offsets = chunk_offsets[start : start + _CHUNKS_AT_ONCE + 1]
            state = self._machine.make_room(state)
            counts, state = scan_chunks(
                self._machine, data, piece_starts, batch_offsets, state
            )
            running_totals[start + 1 : start + len(batch_offsets)] = (
                running_totals[start] + counts
            )
        return np.diff(running_totals[np.searchsorted(chunk_offsets, offsets)])

    @cached_property
    def _pretokenizer(self) -> Pretokenizer:
        return Pretokenizer(self._specials)

    @cached_property
    def _machine(self) -> CountTransducer:
        model = json.loads(self._definition)["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(BYTE_LEVEL_ALPHABET)
        }
        tokens = {
            token: token.translate(char_to_byte)
            for token in (*BYTE_LEVEL_ALPHABET, *map("".join, merges))
        }
        ranks = {
            (tokens[left], tokens[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        return CountTransducer(list(tokens.values()), ranks)
