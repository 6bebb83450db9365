"""Word vectors and nearest-neighbour search for synonyms, abbreviations and misspellings."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    log,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from starsift.operators.association import with_lift
from starsift.operators.joins import skew_safe_join
from starsift.operators.ordering import number_rows
from starsift.operators.pairs import both_ways, tile_blocks
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.text import with_clean_words, word_pair_counts
from starsift.storage.scratch import materialize

_TILE_SIZE = 1024


def train_word_vectors(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_dimensions: int = 32,
    passes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Train a unit-length ``vector`` for each ``word`` that occurs in at least one bigram.

    Words with similar left and right contexts get similar vectors. The word-context matrix of
    positive pointwise mutual information (PPMI; Levy and Goldberg, 2014) is factorized with ALS,
    so neither the vocabulary nor the model has to fit on one machine. The final step solves for
    each word from its context factors, so even words that occur only once get a vector.
    """
    spark = reviews.sparkSession
    word_ids, ppmi = _mutual_information(with_clean_words(reviews, stopwords))
    if ppmi.isEmpty():
        return spark.createDataFrame([], "word string, vector array<double>")
    als = ALS(
        userCol="id",
        itemCol="context",
        ratingCol="information",
        rank=n_dimensions,
        maxIter=passes,
        implicitPrefs=True,
        alpha=4.0,
        seed=seed,
    )
    n_blocks = spark.sparkContext.defaultParallelism
    factors = als.setNumBlocks(n_blocks).fit(ppmi).userFactors
    features = col("features").cast("array<double>")
    with_norm = factors.withColumn(
        "norm", sqrt(_array_sum(transform(features, lambda x: x * x)))
    )
    # A word with only uninformative contexts keeps the zero vector, so its similarities are all 0.
    unit_vector = transform(
        features, lambda x: zeroifnull(try_divide(x, "norm"))
    ).alias("vector")
    return materialize(with_norm.join(word_ids, "id").select("word", unit_vector))


def find_nearest_words(
    vectors: DataFrame,
    k: int = TOP_K,
    bucket_size: int = 256,
    recall: float = 0.95,
    similarity_threshold: float = 0.7,
) -> DataFrame:
    """Find each word's ``k`` approximate nearest neighbours by cosine similarity.

    ``vectors`` is the materialized output of ``train_word_vectors``. Random-hyperplane
    locality-sensitive hashing (Charikar, 2002) splits the vocabulary into buckets of about
    ``bucket_size`` words, and only words in the same bucket are compared. Enough hash tables are
    used that, for any vocabulary size, two words with similarity ``similarity_threshold`` collide
    with probability at least ``recall``. More similar words are more likely to collide.
    """
    n_planes = (vectors.count() // bucket_size).bit_length()
    collision_prob = (1 - math.acos(similarity_threshold) / math.pi) ** n_planes
    table_ids = sequence(lit(1), lit(math.ceil(-math.log(1 - recall) / collision_prob)))

    def hash_bit(plane: int) -> Column:
        products = transform(
            "vector", lambda x, dim: x * F.hash("table", lit(plane), dim)
        )
        return _array_sum(products) > 0

    buckets = materialize(
        vectors.withColumn("table", explode(table_ids)).select(
            xxhash64("table", *[hash_bit(plane) for plane in range(n_planes)]).alias(
                "bucket"
            ),
            struct("word", "vector").alias("point"),
        )
    )
    candidates = _nearest_in_blocks(
        tile_blocks(buckets, ["bucket"], "point", _TILE_SIZE), k
    )
    deduplicated = candidates.groupBy("word", "related_word").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = top_k_per_group(deduplicated, ["word"], "similarity", "related_word", k)
    return top_k.select("word", "place", "related_word", "similarity")


def _mutual_information(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return word ids and the PPMI of each word and ``context`` (a neighbour and its side)."""
    word_cols = ("first_word", "second_word")
    pairs = word_pair_counts(cleaned, []).withColumns(
        {"after": lit(0), "before": lit(1)}
    )
    symmetric = both_ways(
        pairs, word=word_cols, neighbour=word_cols[::-1], side=("after", "before")
    )
    counts = materialize(symmetric.select("word", "neighbour", "side", "n"))
    word_ids = number_rows(counts.select("word").distinct(), ["word"], "id")

    indexed = skew_safe_join(counts, word_ids, "word", "inner")
    indexed = skew_safe_join(
        indexed, word_ids.toDF("neighbour", "neighbour_id"), "neighbour", "inner"
    )
    context = (2 * col("neighbour_id") + col("side")).alias("context")
    cells = with_lift(materialize(indexed.select("id", context, "n")), "id", "context")
    # Every word has at least one context with observed >= expected, so this filter drops no word.
    is_positive = col("observed") >= col("expected")
    ppmi = cells.where(is_positive).withColumn("information", log(col("lift") + 1e-6))
    return word_ids, materialize(ppmi.select("id", "context", "information"))


def _nearest_in_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Find each word's top ``k`` matches within a block, using one matrix product per block."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def unpack_points(points):
            words = np.array([point["word"] for point in points], dtype=object)
            return words, np.stack([point["vector"] for point in points])

        def select_top_matches(words, other_words, similarities):
            top_indices = np.argpartition(
                -similarities, min(k, len(other_words) - 1), axis=1
            )[:, : k + 1]
            return pd.DataFrame(
                {
                    "word": words.repeat(top_indices.shape[1]),
                    "related_word": other_words[top_indices].ravel(),
                    "similarity": np.take_along_axis(
                        similarities, top_indices, axis=1
                    ).ravel(),
                }
            )

        for batch in batches:
            for left, right, is_diagonal in batch.itertuples(index=False):
                (words, vectors), (other_words, other_vectors) = unpack_points(
                    left
                ), unpack_points(right)
                similarities = vectors @ other_vectors.T
                yield select_top_matches(words, other_words, similarities)
                if not is_diagonal:
                    yield select_top_matches(other_words, words, similarities.T)

    non_empty = blocks.where((size("left") > 0) & (size("right") > 0))
    matches = non_empty.select("left", "right", "diagonal").mapInPandas(
        search_blocks, "word string, related_word string, similarity double"
    )
    return matches.where(col("word") != col("related_word"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
