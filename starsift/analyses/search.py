"""A persisted inverted index of reviews with BM25 ranking (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    log,
    min_by,
    size,
    xxhash64,
)

from starsift.functions.strings import trim_and_lower, trimmed
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import repartition_by_keys
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.text import with_clean_words, word_counts
from starsift.storage.scratch import materialize
from starsift.storage.tables import SnapshotTable

_LABEL_COLUMNS = ("category", "sentiment")

# Maximum number of query words to push down as a scan filter. Above this, only the join filters.
_MAX_PUSHDOWN_WORDS = 1000


class ReviewIndex:
    """An inverted index stored as a ``SnapshotTable`` of ``word, review_id, weight`` postings.

    Review labels are stored alongside the postings. Files are range-partitioned and sorted by
    word, so a search reads only the files containing its words. The postings of a common word are
    spread over several files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def build(
        self,
        reviews: DataFrame,
        stopwords: DataFrame,
        saturation: float = 1.2,
        length_penalty: float = 0.75,
    ) -> None:
        """Build and publish an index of all cleaned words, using each review's first-row comment.

        ``saturation`` and ``length_penalty`` are the BM25 parameters k1 and b.
        """
        valid_reviews = reviews.filter(isnotnull("review_id"))
        first_comment = min_by("comment_text", "row_no").alias("comment_text")
        comments = repartition_by_keys(
            valid_reviews.groupBy("review_id").agg(first_comment), xxhash64("review_id")
        )
        cleaned = materialize(
            with_clean_words(comments, stopwords).select("review_id", "words")
        )
        documents = cleaned.withColumn("length", size("words")).filter("length > 0")
        n_reviews, mean_length = documents.agg(count("*"), avg("length")).first()

        term_freqs = materialize(word_counts(documents, ["review_id", "length"]))
        doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("n_holders"))
        idf = log(1 + (n_reviews - col("n_holders") + 0.5) / (col("n_holders") + 0.5))
        length_norm = (
            1 - length_penalty + length_penalty * col("length") / (mean_length or 1)
        )
        weight = (
            idf * (1 + saturation) * col("n") / (col("n") + saturation * length_norm)
        )
        postings = skew_safe_join(term_freqs, doc_freqs, "word").withColumn(
            "weight", weight
        )
        labels = valid_reviews.select(
            "review_id", trimmed("category"), trim_and_lower("sentiment")
        )
        self.table.publish(
            postings.select("word", "review_id", "weight").orderBy("word", "review_id"),
            labels=labels.toDF("review_id", *_LABEL_COLUMNS).distinct(),
        )

    def search(self, queries: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return ``place, review_id, score`` for the top ``k`` reviews of each query.

        ``queries`` has one row per cleaned ``word``, and its other columns identify the query.
        Columns named ``category`` or ``sentiment`` also restrict a query to reviews with a
        matching row. Scores are rounded to six decimals for ranking, and ties are broken by
        ascending review id.
        """
        keys = queries.drop("word").columns
        queries = materialize(queries.filter(isnotnull("word")).distinct())
        postings = self.table.read()
        words = queries.select("word").distinct().take(_MAX_PUSHDOWN_WORDS + 1)
        if len(words) <= _MAX_PUSHDOWN_WORDS:
            postings = postings.filter(col("word").isin([word for (word,) in words]))
        # Join labels first to limit fan-out: a review has few, but a word may be in every query.
        if filter_columns := [name for name in _LABEL_COLUMNS if name in keys]:
            labels = (
                self.table.read("labels")
                .select("review_id", *filter_columns)
                .distinct()
            )
            postings = skew_safe_join(labels, postings, "review_id", "inner")
        scores = (
            skew_safe_join(postings, queries, [*filter_columns, "word"], "inner")
            .groupBy(*keys, "review_id")
            .agg(F.sum("weight").alias("score"))
        )
        top_reviews = top_k_per_group(scores, keys, F.round("score", 6), "review_id", k)
        return top_reviews.select(*keys, "place", "review_id", "score")
