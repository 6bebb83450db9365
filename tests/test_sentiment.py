"""Tests that sentiment model training uses partitions of bounded size."""

import numpy as np

from starsift.models import sentiment
from starsift.models.sentiment import SentimentModel
from tests.support import create_df, record_calls


def test_partition_count_scales_with_text_size_without_changing_model(
    spark, monkeypatch
):
    n_rows = spark.sparkContext.defaultParallelism + 9
    # Synthetic reviews.
    labeled_comments = [("clean", "positive"), ("dirty", "negative")]
    records = [
        dict(zip(("comment_text", "sentiment"), labeled_comments[n % 2]))
        for n in range(n_rows)
    ]
    reviews_df = create_df(spark, "reviews", records)
    expected = SentimentModel.fit(reviews_df, n_features=64).regression.coefficients

    monkeypatch.setattr(sentiment, "CHARS_PER_TASK", 5)
    calls = record_calls(monkeypatch, sentiment.LogisticRegression, "fit")
    actual = SentimentModel.fit(reviews_df, n_features=64).regression.coefficients
    ((_, training_df),) = calls
    # The two training examples with no tokens occupy one extra partition.
    assert training_df.rdd.getNumPartitions() == n_rows + 1
    assert np.allclose(actual.toArray(), expected.toArray(), atol=1e-6)
