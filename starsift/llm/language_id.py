"""Language identification that assigns each text the language whose model compresses it best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    log2,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starsift.functions.columns import ColumnOrName
from starsift.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    extract_max_order_grams,
    get_context_order,
    truncate_grams,
)
from starsift.llm.tasks import make_batch_udf, iter_slices, store_step, to_valid_utf8
from starsift.llm.words import flatten_bytes
from starsift.operators.partitioning import repartition_by_keys
from starsift.session import distribute_package

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, accepted boolean"
)
_TREES_SCHEMA = "lang string, limit double, grams array<long>, counts array<long>"

# At this many bits per byte, a text is not compressed at all.
_UNCOMPRESSED_BITS_PER_BYTE = 8
# Short texts can compress poorly by chance, so any text may exceed its limit by this many total bits.
_SLACK_BITS = 256
# One in N texts is held out to estimate a language's typical code length, if that yields at least N.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree and a maximum accepted bits-per-byte rate for each language."""

    order: int
    trees: dict[str, ContextTree]
    limits: dict[str, float]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits under each model, indexed ``[language, text]``."""
        data, offsets = flatten_bytes(texts)
        grams = pa.array(
            extract_max_order_grams(data, offsets, self.order)
        ).dictionary_encode()
        unique_grams, inverse = np.unique(
            grams.dictionary.to_numpy(), return_inverse=True
        )
        gram_indices = grams.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        total_bits = np.zeros((len(self.trees), len(texts)))
        for language_bits, tree in zip(total_bits, self.trees.values()):
            gram_bits = tree.code_lengths(unique_grams)[inverse]
            language_bits[non_empty] = np.add.reduceat(
                gram_bits[gram_indices], offsets[non_empty]
            )
        return total_bits


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_texts: int = 1000,
    sample_bytes: int = 2 << 20,
    tolerance: float = 2.5,
    max_languages: int = 512,
    max_model_bytes: int = 512 << 20,
) -> LanguageModel:
    """Fit a model per ``lang`` by counting byte contexts of up to ``order`` bytes in ``text``.

    Each language is trained on distinct, untruncated texts, sampled in hash order until the sample
    approaches ``sample_texts`` or ``sample_bytes``. Texts larger than an eighth of ``sample_bytes``
    are sampled last, and a language with only such texts uses at least its shortest. Each tree
    keeps all counts from its sample and is independent of other languages. Rows without a label or
    text are ignored, and empty input produces a model with no languages.

    A language's limit is ``tolerance`` times the median bits per byte of a held-out fifth of its
    sample, encoded using counts from the rest. With fewer than five held-out texts, the limit is 8.

    The model is broadcast, so exceeding ``max_model_bytes`` or ``max_languages`` raises an error.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    size = octet_length("text").cast("long")
    text_hash = xxhash64("text")
    oversized_key = (1 << 62) + shiftleft(size, 30) + shiftrightunsigned(text_hash, 34)
    sample_key = when(8 * size > sample_bytes, oversized_key).otherwise(
        shiftrightunsigned(text_hash, 3)
    )
    examples_df = (
        labelled_df.select(col("lang").cast("string"), to_valid_utf8().alias("text"))
        .filter("lang is not null and text != ''")
        .withColumns({"size": size, "draw": sample_key})
    )
    cutoffs = (
        _compute_sample_cutoffs(examples_df, sample_texts, sample_bytes)
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(cutoffs) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not len(cutoffs):
        return LanguageModel(order, {}, {})

    def fit_group(texts: pa.Table) -> pa.Table:
        return _fit_language(texts, order, tolerance)

    distribute_package(labelled_df.sparkSession)
    cutoffs_df = broadcast(labelled_df.sparkSession.createDataFrame(cutoffs))
    sample_df = (
        examples_df.join(cutoffs_df, "lang")
        .filter("draw <= cutoff")
        .select("lang", "draw", "text")
    )
    by_language = repartition_by_keys(sample_df.distinct(), "lang").groupBy("lang")
    trees_df = store_step(by_language.applyInArrow(fit_group, _TREES_SCHEMA))
    (n_grams,) = trees_df.agg(F.sum(F.size("grams"))).first()
    if n_grams * ContextTree.BYTES_PER_GRAM > max_model_bytes:
        raise ValueError(
            "the model exceeds max_model_bytes: raise it, or lower sample_bytes"
        )
    languages, limits, grams, counts = trees_df.toArrow().sort_by("lang").columns
    trees = (
        ContextTree(*(field.values.to_numpy() for field in row))
        for row in zip(grams, counts)
    )
    languages = languages.to_pylist()
    return LanguageModel(
        order, dict(zip(languages, trees)), dict(zip(languages, limits.to_pylist()))
    )


def predict_language(
    text: ColumnOrName, model: LanguageModel, min_score: float = 0.5
) -> Column:
    """Return a struct of ``lang_pred``, posterior ``score``, ``bits_per_byte`` and ``accepted``.

    A text is accepted if its score is at least ``min_score`` and it compresses to within the
    predicted language's limit. Ties are broken by language name. Null texts and texts without
    letters are labelled ``und`` with score 0 and rejected. A model with no languages labels every
    text ``und`` and accepts those with letters, since it has no evidence to reject them. A task
    needs about twenty bytes of memory per byte of its longest text.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = np.array([*broadcast_model.value.trees, UNDETERMINED], object)
        accepted = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if broadcast_model.value.trees:
            with_letters = np.flatnonzero(accepted)
            bits = broadcast_model.value.code_lengths(texts)[:, with_letters]
            best_idx[with_letters] = bits.argmin(axis=0)
            score[with_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            sizes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
            bits_per_byte[with_letters] = bits.min(axis=0) / sizes[with_letters]
            limits = (
                np.array(list(broadcast_model.value.limits.values()))[best_idx]
                + _SLACK_BITS / sizes
            )
            accepted = (
                accepted
                & (score >= min_score)
                & (bits_per_byte <= np.minimum(limits, _UNCOMPRESSED_BITS_PER_BYTE))
            )
        fields = {
            "lang_pred": pa.array(languages[best_idx], pa.string()),
            "score": score,
            "bits_per_byte": pa.array(bits_per_byte, mask=best_idx < 0),
            "accepted": accepted,
        }
        return pa.record_batch(fields).to_struct_array()

    return make_batch_udf(predict_batch, _PREDICTION_SCHEMA)(to_valid_utf8(text))


def filter_identified_docs(
    docs_df: DataFrame, model: LanguageModel, **thresholds: float
) -> DataFrame:
    """Return rows whose ``text`` passes ``predict_language``, unchanged and not deduplicated."""
    return docs_df.filter(predict_language("text", model, **thresholds)["accepted"])


def _compute_sample_cutoffs(
    examples_df: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Compute a sampling key ``cutoff`` per language that nearly fills the sample budget.

    Uses a log-scale histogram of the distinct keys, with 16 bins per power of two, to avoid
    shuffling all of a language's keys to one task.
    """
    log_bin = floor(16 * log2(col("draw") + 1.0)).alias("band")
    sample_keys_df = examples_df.select("lang", "draw", "size").distinct()
    histogram_df = sample_keys_df.groupBy("lang", log_bin).agg(
        count("*").alias("n"),
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_window = Window.partitionBy("lang").orderBy("band")
    within_budget = (F.sum("n").over(running_window) <= max_texts) & (
        F.sum("size").over(running_window) <= max_bytes
    )
    cutoff = coalesce(F.max(when(col("fits"), col("highest"))), F.min("lowest"))
    return (
        histogram_df.withColumn("fits", within_budget)
        .groupBy("lang")
        .agg(cutoff.alias("cutoff"))
    )


def _fit_language(sample: pa.Table, order: int, tolerance: float) -> pa.Table:
    """Return one row with the n-gram counts and bits-per-byte limit for a language's sample."""
    texts = sample.sort_by("draw")["text"].combine_chunks()
    is_held_out = np.arange(1, len(texts) + 1) % _NUM_FOLDS == 0
    held_out = texts.filter(is_held_out)
    limit = _UNCOMPRESSED_BITS_PER_BYTE
    train_gram_counts = _add_gram_counts(
        texts.filter(~is_held_out), order, *np.zeros((2, 0), np.int64)
    )
    if len(held_out) >= _NUM_FOLDS:
        (bits,) = LanguageModel(
            order, {"": ContextTree(*train_gram_counts)}, {}
        ).code_lengths(held_out)
        limit = tolerance * np.median(bits / pc.binary_length(held_out).to_numpy())
    grams, counts = _add_gram_counts(held_out, order, *train_gram_counts)
    columns = {"limit": [float(limit)], "grams": [grams], "counts": [counts]}
    return pa.table({"lang": sample["lang"][:1], **columns})


def _add_gram_counts(
    texts: pa.Array, order: int, grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts after merging in those from ``texts``."""
    partial_counts = [(grams, counts)]
    for batch_slice in iter_slices(texts, 1 << 19):
        max_order_grams = extract_max_order_grams(
            *flatten_bytes(texts[batch_slice]), order
        )
        max_order_grams, batch_counts = np.unique(max_order_grams, return_counts=True)
        for length in range(order + 1):
            has_context = get_context_order(max_order_grams) >= length
            partial_counts.append(
                (
                    truncate_grams(max_order_grams[has_context], length),
                    batch_counts[has_context],
                )
            )
    grams, counts = map(np.concatenate, zip(*partial_counts))
    grams, inverse = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse, counts).astype(np.int64)
