"""Topic modeling of review comments, to find topics beyond the predefined categories."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starsift.models.features import deduplicate_reviews
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import ensure_parallelism
from starsift.operators.ranking import top_k_per_group
from starsift.operators.text import with_clean_words, word_counts
from starsift.session import distribute_package
from starsift.storage.folders import Folder
from starsift.storage.scratch import materialize, new_scratch_path

_INFERENCE_STEPS = 40


@dataclass(frozen=True)
class TopicModel:
    """Latent Dirichlet allocation (LDA) over documents with a ``words`` array column.

    Words are hashed into buckets, so the size of ``weights[bucket, topic]`` is independent of the
    vocabulary size. The ``vocabulary`` table maps each ``word`` to its ``bucket`` and to ``part``,
    the word's fraction of all occurrences in that bucket.
    """

    weights: np.ndarray
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_topics: int = 10,
        n_buckets: int = 1 << 17,
        n_batches: int = 8,
        passes: int = 2,
        seed: int = 0,
    ) -> "TopicModel":
        """Fit online LDA (Hoffman et al., 2010). Each pass uses every row in exactly one batch."""
        spark = documents.sparkSession
        path = new_scratch_path(spark, "batches")
        batch_id = pmod(xxhash64("words", lit(seed)), lit(n_batches)).alias("batch")
        hashed = documents.select(_word_buckets(n_buckets).alias("buckets"), batch_id)
        hashed.write.parquet(path, partitionBy="batch")
        batches = spark.read.schema(hashed.schema).parquet(path)

        weights = np.random.default_rng(seed).gamma(100, 0.01, (n_buckets, n_topics))
        for step in range(passes * n_batches):
            counts = _expected_counts(
                batches.filter(col("batch") == step % n_batches), weights
            )
            if counts.any():
                weights += (step + 3) ** -0.51 * (
                    1 / n_topics + n_batches * counts - weights
                )

        word_freqs = word_counts(documents, []).withColumn(
            "bucket", _hash_bucket(col("word"), n_buckets)
        )
        bucket_totals = word_freqs.groupBy("bucket").agg(F.sum("n").alias("total"))
        fraction = (col("n") / col("total")).alias("part")
        vocabulary = skew_safe_join(word_freqs, bucket_totals, "bucket").select(
            "word", "bucket", fraction
        )
        return cls(weights, materialize(vocabulary))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a saved model from ``path``."""
        topics = spark.read.parquet(f"{path}/topics").toArrow().sort_by("topic_no")
        weights = np.column_stack(topics["weights"].to_numpy())
        return cls(weights, spark.read.parquet(f"{path}/vocabulary"))

    def save(self, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        spark = self.vocabulary.sparkSession
        topics = {
            "topic_no": range(self.weights.shape[1]),
            "weights": _to_list_array(self.weights.T),
        }
        with Folder(spark, path).publishing() as staging_dir:
            spark.createDataFrame(pa.table(topics)).write.parquet(
                f"{staging_dir}/topics"
            )
            self.vocabulary.write.parquet(f"{staging_dir}/vocabulary")

    def leading_words(self, k: int = 8) -> DataFrame:
        """Return the ``k`` most probable words of each ``topic_no`` as ``top_words``."""
        weights_bc = _broadcast_matrix(self.vocabulary, self.weights)

        @arrow_udf("array<double>")
        def lookup_weights(buckets: pa.Array) -> pa.Array:
            return _to_list_array(weights_bc.value[buckets.to_numpy()])

        topic_weights = posexplode(lookup_weights("bucket")).alias("topic_no", "weight")
        weighted = self.vocabulary.select("word", "part", topic_weights)
        top_k = top_k_per_group(
            weighted, ["topic_no"], col("weight") * col("part"), "word", k
        )
        ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
        return top_k.groupBy("topic_no").agg(ranked_words.alias("top_words"))

    def mixes(self, documents: DataFrame) -> DataFrame:
        """Return a row per document and ``topic_no``. A document's ``share`` values sum to 1."""
        exp_elog_beta = _broadcast_matrix(
            documents, _exp_dirichlet_expectation(self.weights, axis=0)
        )

        @arrow_udf("array<double>")
        def infer_shares(buckets: pa.Array) -> pa.Array:
            doc_topics, _ = _infer_topics(buckets, exp_elog_beta.value)
            return _to_list_array(doc_topics / doc_topics.sum(axis=1, keepdims=True))

        shares = posexplode(infer_shares(_word_buckets(len(self.weights)))).alias(
            "topic_no", "share"
        )
        return documents.select(*documents.columns, shares)


def review_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_topics: int = 10,
    save_to: str | None = None,
) -> DataFrame:
    """Fit a topic model and return each review's ``share`` of every topic, with its top words.

    A review's shares sum to 1. Reviews with no words left after cleaning are excluded. If
    ``save_to`` is given, the fitted ``TopicModel`` is saved to that path.
    """
    cleaned = with_clean_words(deduplicate_reviews(reviews), stopwords).select(
        "review_id", "words"
    )
    documents = ensure_parallelism(materialize(cleaned)).filter(size("words") > 0)
    model = TopicModel.fit(documents, n_topics)
    if save_to is not None:
        model.save(save_to)
    return skew_safe_join(
        model.mixes(documents).drop("words"), model.leading_words(), "topic_no"
    )


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return pmod(F.hash(word), lit(n_buckets))


def _word_buckets(n_buckets: int) -> Column:
    return coalesce(
        transform("words", lambda word: _hash_bucket(word, n_buckets)), array()
    )


def _broadcast_matrix(df: DataFrame, matrix: np.ndarray) -> Broadcast:
    distribute_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(matrix.astype(np.float32))


def _expected_counts(batch: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the batch's expected word counts as a ``[bucket, topic]`` matrix (the E-step)."""
    exp_elog_beta = _broadcast_matrix(
        batch, _exp_dirichlet_expectation(weights, axis=0)
    )

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(exp_elog_beta.value.shape)
        for record_batch in record_batches:
            _, assignments = _infer_topics(record_batch["buckets"], exp_elog_beta.value)
            np.add.at(totals, record_batch["buckets"].flatten().to_numpy(), assignments)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "n": totals[totals != 0]}
        )

    partial_counts = batch.select("buckets").mapInArrow(
        count_partition, "cell long, n double"
    )
    indices, counts = partial_counts.groupBy("cell").sum("n").toArrow().columns
    exp_elog_beta.destroy()
    return np.bincount(indices.to_numpy(), counts.to_numpy(), weights.size).reshape(
        weights.shape
    )


def _infer_topics(
    documents: pa.Array, exp_elog_beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer per-document topic weights and per-token topic probabilities."""
    lengths = documents.value_lengths().to_numpy()
    n_topics = exp_elog_beta.shape[1]
    offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
    token_weights = (
        exp_elog_beta[documents.flatten().to_numpy()].astype(np.float64) + 1e-100
    )
    doc_topics = np.ones((len(lengths), n_topics))
    for _ in range(_INFERENCE_STEPS):
        assignments = token_weights * np.repeat(
            _exp_dirichlet_expectation(doc_topics, axis=1), lengths, axis=0
        )
        assignments /= assignments.sum(axis=1, keepdims=True)
        doc_topics[lengths > 0] = 1 / n_topics + np.add.reduceat(assignments, offsets)
    return doc_topics, assignments


def _exp_dirichlet_expectation(weights: np.ndarray, axis: int) -> np.ndarray:
    """Compute ``exp(E[log X])`` for Dirichlet distributions with parameters along ``axis``."""
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis, keepdims=True)))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to four decimals with two recurrence steps and an asymptotic series."""
    return np.log(x + 1.5 + 1 / (24 * (x + 1.5) + 3 / (x + 1.5))) - 1 / x - 1 / (x + 1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())
