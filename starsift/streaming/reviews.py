"""Streaming jobs that clean and aggregate reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.analyses.cleaning import clean_reviews
from starsift.functions.dates import utc_date
from starsift.functions.text import words
from starsift.operators.aggregates import replace_rows, segment_counts
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.rows import POLARITIES, filter_polar_reviews
from starsift.operators.stopwords import without_stopwords
from starsift.operators.text import word_counts
from starsift.sources.records import parse_reviews
from starsift.storage.scratch import checkpoint
from starsift.storage.tables import AppendTable, SnapshotTable
from starsift.streaming.base import RunningAggregateJob, StreamJob, consume_batch


class CleanReviewStream(StreamJob):
    """Parses and cleans raw review lines, and appends each record to a table exactly once."""

    def __init__(self, spark: SparkSession, root: str, stopwords: DataFrame):
        super().__init__(spark, root)
        self.stopwords = checkpoint(stopwords)
        self.table = AppendTable(spark, f"{root}/table")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_reviews(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(clean_reviews(batch_df, self.stopwords), batch_id)

    def current(self) -> DataFrame:
        return self.table.read().drop("batch")


class AspectSentimentStream(RunningAggregateJob):
    """Counts positive and negative rows per aspect over sliding windows of ``window_days``.

    A window starts at every UTC midnight. There is no watermark, so late data is always counted.
    The state and the table hold one row per aspect and day, and each batch rewrites the full table.
    """

    keys = ["aspect", "window_start"]

    def __init__(self, spark: SparkSession, root: str, window_days: int = 7):
        super().__init__(spark, root, n_buckets=1)
        self.days = window_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window = F.window("posted_at", f"{self.days} days", "1 day")
        windowed_df = filter_polar_reviews(stream_df, "aspect").select(
            "aspect", "sentiment", window
        )
        keyed_df = windowed_df.withColumn("window_start", utc_date("window.start"))
        counts_df = segment_counts(keyed_df, self.keys, "sentiment", POLARITIES)
        n_rows = col("n_positive") + col("n_negative")
        return counts_df.withColumn("negative_share", col("n_negative") / n_rows)


class TopWordStream(StreamJob):
    """Maintains the ``k`` most frequent words per category and polarity, with exact counts.

    All counts stay in Spark's state store. Counts only increase, so the new top k must come from
    the previous top k or the words updated by the batch. The full vocabulary is never rewritten.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, stopwords: DataFrame, k: int = TOP_K
    ):
        super().__init__(spark, root)
        self.stopwords = checkpoint(stopwords)
        self.k = k
        self.table = SnapshotTable(spark, f"{root}/table")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tokenized_df = filter_polar_reviews(stream_df, "category").withColumn(
            "words", words("comment_text")
        )
        return word_counts(tokenized_df, ["category", "sentiment"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version() >= batch_id:
            consume_batch(batch_df)
            return
        group_cols = ["category", "sentiment"]
        if self.table.exists():
            batch_df = replace_rows(self.table.read(), batch_df, [*group_cols, "word"])
        candidates_df = without_stopwords(batch_df, self.stopwords, "word")
        top_words_df = top_k_per_group(candidates_df, group_cols, "n", "word", self.k)
        self.table.publish(
            top_words_df.select(*group_cols, "place", "word", "n"), batch_id
        )

    def current(self) -> DataFrame:
        return self.table.read()
