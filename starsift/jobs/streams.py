"""Entry points for the streaming jobs that monitor an input directory.

Each job processes new files in ``inbox`` and stores its checkpoint and tables under ``root``. It
then stops, unless ``every`` sets a trigger interval such as ``"1 minute"``. Each micro-batch reads
at most ``files_per_batch`` files. Files must be moved into the inbox atomically. Tables that grow
with the data are split into ``n_buckets`` buckets. That number is fixed on the first run, so choose
it to keep each bucket under roughly 1 GB.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files
from starsift.sources.warehouse import SCHEMAS, Warehouse
from starsift.storage.folders import validate_paths
from starsift.storage.partitions import N_BUCKETS
from starsift.streaming.base import StreamJob, read_text_stream, read_parquet_stream
from starsift.streaming.ratings import (
    GenreDailyStream,
    MovieRatingStream,
    SegmentRatingStream,
)
from starsift.streaming.reviews import (
    AspectSentimentStream,
    CleanReviewStream,
    TopWordStream,
)
from starsift.streaming.sittings import SessionizationStream
from starsift.streaming.votes import LatestRatingStream

FILES_PER_BATCH = 1000


def stream_movie_ratings(
    spark: SparkSession,
    movies: str,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Update each movie's mean rating from a stream of rating text files."""
    validate_paths(spark, movies, inbox)
    job = MovieRatingStream(spark, root, files.read_movies(spark, movies), n_buckets)
    return _run_stream_job(job, read_text_stream(spark, inbox, files_per_batch), every)


def stream_genre_daily_ratings(
    spark: SparkSession,
    warehouse: str,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Update daily mean ratings per genre from a Parquet stream, quarantining late records."""
    validate_paths(spark, warehouse, inbox)
    job = GenreDailyStream(spark, root, Warehouse(spark, warehouse).movies)
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["ratings"], files_per_batch),
        every,
    )


def stream_segment_ratings(
    spark: SparkSession,
    warehouse: str,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Update mean movie ratings per gender and age band from a Parquet stream."""
    validate_paths(spark, warehouse, inbox)
    job = SegmentRatingStream(spark, root, Warehouse(spark, warehouse).users, n_buckets)
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["ratings"], files_per_batch),
        every,
    )


def stream_latest_ratings(
    spark: SparkSession,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Update mean movie ratings from a Parquet stream, using each user's latest rating only."""
    validate_paths(spark, inbox)
    job = LatestRatingStream(spark, root, n_buckets)
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["ratings"], files_per_batch),
        every,
    )


def stream_rating_sittings(
    spark: SparkSession,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_buckets: int = 1,
    period_days: int = 7,
) -> StreamJob:
    """Sessionize a Parquet stream of ratings by user."""
    validate_paths(spark, inbox)
    job = SessionizationStream(
        spark, root, period_days=period_days, n_buckets=n_buckets
    )
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["ratings"], files_per_batch),
        every,
    )


def stream_clean_reviews(
    spark: SparkSession,
    stopwords: str,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Clean a stream of review text files and write the result to a table."""
    validate_paths(spark, stopwords, inbox)
    job = CleanReviewStream(spark, root, files.read_stopwords(spark, stopwords))
    return _run_stream_job(job, read_text_stream(spark, inbox, files_per_batch), every)


def stream_aspect_sentiment(
    spark: SparkSession,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Count positive and negative Parquet reviews per aspect over a one-week sliding window."""
    validate_paths(spark, inbox)
    job = AspectSentimentStream(spark, root)
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["reviews"], files_per_batch),
        every,
    )


def stream_top_words(
    spark: SparkSession,
    warehouse: str,
    inbox: str,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Update the top words per category and polarity from a Parquet stream of reviews."""
    validate_paths(spark, warehouse, inbox)
    job = TopWordStream(spark, root, Warehouse(spark, warehouse).stopwords)
    return _run_stream_job(
        job,
        read_parquet_stream(spark, inbox, SCHEMAS["reviews"], files_per_batch),
        every,
    )


def _run_stream_job(
    job: StreamJob, stream_df: DataFrame, every: str | None
) -> StreamJob:
    job.start(stream_df, every).awaitTermination()
    return job
