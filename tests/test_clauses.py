"""Tests that opinion clause selection does not broadcast the tokenized comments."""

from starsift.plans import learning
from tests.support import assert_rows_equal, get_broadcast_plans, write_warehouse


def test_comment_tokens_are_not_broadcast(spark, tmp_path):
    # Synthetic reviews.
    opinions = [
        ("well. soft bed", "COMFORT", "ROOM"),
        ("well. hot soup", "TASTE", "MEAL"),
    ]
    reviews = [(n, str(n), *opinions[n % 2]) for n in range(40)]
    reviews += [
        (40, "40", "well. well", "TASTE", "MEAL"),
        (41, "41", "well", "COMFORT", "ROOM"),
    ]
    clauses_df = learning.opinion_clauses(
        spark, write_warehouse(tmp_path, reviews=reviews)
    )
    assert all(
        "max_by" in plan
        for plan in get_broadcast_plans(clauses_df)
        if "comment_text" in plan
    )
    expected = [(n, 2, "hot soup" if n % 2 else "soft bed") for n in range(40)]
    assert_rows_equal(clauses_df, [*expected, (40, 1, "well"), (41, 1, "well")])
