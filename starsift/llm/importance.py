"""Sample documents similar to a target corpus using importance resampling (Xie et al., 2023).

Word offsets come from the tokenizers library's ``Split`` pre-tokenizer, which needs no training.
Features are word n-grams, hashed into buckets with CRC-32. Each bucket gets the log ratio of its
smoothed frequencies in the target and in the corpus, and a document's weight is the mean log ratio
of its features. Adding Gumbel noise and taking the top scores (the Gumbel top-k trick) then samples
without replacement, with probability proportional to the exponential of the weight.

Each text is tokenized once. Its bucket ids are materialized as packed binary and reused for both
the histogram and the weights, so only fixed-size histograms and one score per document are shuffled.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    substring,
    when,
)
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from starsift.llm.identity import (
    DOC_KEY_COLUMNS,
    join_document_results,
    document_key,
    temp_column_name,
)
from starsift.llm.tasks import (
    make_batch_udf,
    map_batches,
    iter_slices,
    store_step,
    to_valid_utf8,
)
from starsift.llm.words import (
    sizes_to_offsets,
    to_byte_strings,
    to_binary_array,
    flatten_bytes,
)
from starsift.operators.ordering import number_rows

# Log ratios, weights and scores are natural logarithms stored as integers scaled by this factor.
_FIXED_POINT_SCALE = 1000

# Word separators in lowercased text: every ASCII character except a-z and 0-9.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NEXT_SEPARATOR_PATTERN = re.compile(rf"{_SEPARATORS}|\Z".encode())

# The splitter uses dozens of bytes of memory per input byte, so text is processed in chunks.
_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to ``max_words`` words, ASCII-lowercased and hashed into ``n_buckets``."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 1 << 22:
            raise ValueError(
                "max_words must be at least 1, and n_buckets from 1 to 2**22"
            )

    def extract(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_words`` and ``buckets`` (packed n-gram bucket ids) per text."""
        normalized, word_starts, text_offsets = _normalize_separators(
            to_byte_strings(texts)
        )
        n_words = np.diff(text_offsets)
        words_remaining = np.repeat(text_offsets[1:], n_words) - np.arange(
            text_offsets[-1]
        )
        feature_offsets = sizes_to_offsets(np.minimum(words_remaining, self.max_words))
        buckets = np.empty(feature_offsets[-1], self._dtype)
        for n in range(1, self.max_words + 1):
            first_words = np.flatnonzero(words_remaining >= n)
            ngram_slices = map(
                slice,
                word_starts[first_words].tolist(),
                (word_starts[first_words + n] - 1).tolist(),
            )
            hashes = np.fromiter(
                map(zlib.crc32, map(normalized.__getitem__, ngram_slices)), np.uint32
            )
            buckets[feature_offsets[first_words] + n - 1] = hashes % self.n_buckets
        packed = to_binary_array(
            buckets, feature_offsets[text_offsets] * buckets.itemsize
        ).cast(pa.binary())
        return pa.StructArray.from_arrays([n_words, packed], ["n_words", "buckets"])

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the bucket ids of all texts, and each text's offsets into it."""
        data, byte_offsets = flatten_bytes(packed)
        return data.view(self._dtype), byte_offsets // self._dtype.itemsize

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")


def score_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` and the document key per row of ``docs``.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words.
    ``rank`` orders the sampled rows by descending score, then ascending id, and is null otherwise.

    Null or empty text has no features and a weight of 0. Duplicate rows are counted and ranked
    separately. A null id is treated as an empty string when generating noise and sorts last in
    ties. An empty ``target`` gives a uniform bucket distribution, an empty ``docs`` returns no rows,
    and other columns are ignored. Each task needs about 30 bytes of memory per byte of its longest
    text.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    features_col = make_batch_udf(features.extract, "n_words long, buckets binary")(
        to_valid_utf8()
    )
    keyed_df = docs.select(
        *document_key(), col("doc_id").cast("long"), features_col.alias("found")
    )
    corpus_df = store_step(keyed_df.select(*DOC_KEY_COLUMNS, "doc_id", "found.*"))
    target_df = target.select(features_col["buckets"].alias("buckets"))
    log_ratios = compute_bucket_log_ratios(
        _build_feature_histogram(target_df, features),
        _build_feature_histogram(corpus_df, features),
    )

    is_eligible = col("n_words") >= min_words
    sample_size = corpus_df.filter(is_eligible).count() * percent // 100
    scored_df = _compute_importance_weights(corpus_df, log_ratios, features).withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    sort_keys = [~is_eligible, desc("score"), *DOC_KEY_COLUMNS]
    ranked_df = number_rows(store_step(scored_df), sort_keys, "rank")
    rank = when(col("rank") <= sample_size, col("rank")).alias("rank")
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", rank, *DOC_KEY_COLUMNS
    )


def resample(docs: DataFrame, target: DataFrame, **options: object) -> DataFrame:
    """Filter ``docs`` to the rows sampled by ``score_importance``, including their duplicates."""
    sampled_df = score_importance(docs, target, **options).filter(isnotnull("rank"))
    sampled_keys_df = store_step(
        sampled_df.groupBy(*DOC_KEY_COLUMNS).agg(F.min("rank").alias("rank"))
    )
    return join_document_results(docs, sampled_keys_df, temp_column_name(), "left_semi")


def compute_bucket_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to corpus frequency for each histogram bucket.

    Applies add-one smoothing and rounds the results down to fixed-point integers.
    """
    target, corpus = target + 1, corpus + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def _word_offsets(text: bytes) -> np.ndarray:
    """Return an ``(n_words, 2)`` array of each word's start and exclusive end byte offsets."""
    splitter = Split(Regex(_SEPARATORS), behavior="removed")
    chunk_offsets, start = [np.empty(0, np.int64)], 0
    while start < len(text):
        end = _NEXT_SEPARATOR_PATTERN.search(text, start + _CHUNK_BYTES).end()
        chunk = PreTokenizedString(text[start:end].decode())
        splitter.pre_tokenize(chunk)
        offsets = map(itemgetter(1), chunk.get_splits("original", "byte"))
        chunk_offsets.append(
            start + np.fromiter(chain.from_iterable(offsets), np.int64)
        )
        start = end
    return np.concatenate(chunk_offsets).reshape(-1, 2)


def _normalize_separators(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Concatenate the lowercased words of all texts, with a single space after each word.

    Returns the buffer, the byte offsets of the words in it, and the word offsets of the texts.
    """
    joined = b" ".join([*texts, b""]).lower()
    starts, ends = _word_offsets(joined).T
    data = np.frombuffer(joined, np.uint8).copy()
    data[ends] = ord(" ")
    mask_deltas = np.zeros(len(data) + 1, np.int8)
    mask_deltas[starts] += 1
    mask_deltas[ends + 1] -= 1
    normalized = data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)].tobytes()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return (
        normalized,
        sizes_to_offsets(ends - starts + 1),
        np.searchsorted(starts, text_starts),
    )


def _build_feature_histogram(
    df: DataFrame, features: HashedNgramFeatures
) -> np.ndarray:
    """Count features per bucket across all rows, pre-aggregating within each partition."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(features.n_buckets, np.int64)
        for (packed,) in (batch.columns for batch in batches):
            for row_slice in iter_slices(packed):
                counts += np.bincount(
                    features.unpack(packed[row_slice])[0], minlength=len(counts)
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        df.select("buckets"), count_buckets, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    histogram = np.zeros(features.n_buckets, np.int64)
    histogram[buckets.to_numpy()] = totals.to_numpy()
    return histogram


def _compute_importance_weights(
    corpus_df: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    """Replace ``buckets`` with ``n_features`` (feature count) and ``weight`` (mean log ratio)."""
    broadcast_ratios = corpus_df.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(packed: pa.Array) -> pa.Array:
        buckets, offsets = features.unpack(packed)
        totals = np.diff(sizes_to_offsets(broadcast_ratios.value[buckets])[offsets])
        counts = np.diff(offsets)
        weights = totals // np.maximum(counts, 1)
        return pa.StructArray.from_arrays([counts, weights], ["n_features", "weight"])

    weights_col = make_batch_udf(compute_weights, "n_features long, weight long")(
        "buckets"
    )
    return (
        corpus_df.withColumn("buckets", weights_col)
        .select("*", "buckets.*")
        .drop("buckets")
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived from the seed and ``doc_id``, so task retries are deterministic."""
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    hash_value = conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return floor(-_FIXED_POINT_SCALE * log(-log((hash_value + 0.5) / 2.0**32)))
