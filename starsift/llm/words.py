"""Array utilities for batches of text: byte buffers, words and sliding-window hashes."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from starsift.llm.tasks import python_values

# Lookup table by byte value for space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``texts`` as one flat array, along with the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and a mask of the bytes that start a code point."""
    return (
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"),
        data & 0xC0 != 0x80,
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8, so ``bytes.split`` splits on exactly the ``IS_SPACE`` bytes."""
    return python_values(texts.cast(pa.large_binary()))


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in it, for contiguous groups of ``sizes``."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
    return combined ^ (combined >> np.uint64(32))


class WordCache:
    """Encodes texts as arrays word by word, caching the result for each distinct word.

    ``encode_words`` takes a list of words and returns the raw bytes of each word's array. When the
    cache exceeds ``capacity`` words, the newer half is evicted. Frequent words tend to appear
    early, so they stay cached.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        dtype: np.dtype | type,
        capacity: int = 1 << 19,
    ):
        self._translate = encode_words
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def expand(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded values of all texts as one flat array, with the offsets of each text.

        ``data`` and ``offsets`` come from ``flatten_bytes``. A word begins at every byte flagged in
        ``is_word_start`` and at the start of every text.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = to_binary_array(data, splits).dictionary_encode()
        lookup_table = pa.array(
            self._look_up(python_values(words.dictionary)), pa.large_binary()
        )
        values, ends = flatten_bytes(lookup_table.take(words.indices))
        return (
            values.view(self._dtype),
            ends[np.searchsorted(splits, offsets)] // self._dtype.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity // 2):
                cache.popitem()
        results = list(map(cache.get, words))
        misses = [i for i, values in enumerate(results) if values is None]
        encoded = self._translate([words[i] for i in misses]) if misses else []
        for i, values in zip(misses, encoded, strict=True):
            results[i] = cache[words[i]] = values
        return results
