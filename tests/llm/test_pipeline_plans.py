"""Check the corpus pipeline's query plans for unwanted broadcasts."""

import corpus_pipeline
from starsift.llm import simhash
from tests.support import (
    get_broadcast_plans,
    get_executed_plan,
    create_df,
    record_calls,
    rows,
)


def test_near_dedup_does_not_broadcast_probes(spark, monkeypatch, empty_dir):
    texts = [(doc_id, f"text number {doc_id % 20}") for doc_id in range(40)]
    docs = create_df(spark, "doc_id long, text string", texts)
    calls = record_calls(monkeypatch, simhash, "connected_components")
    deduped_df = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, empty_dir)
    assert sorted(rows(deduped_df)) == texts[:20]
    ((edges_df, *_),) = calls
    assert all(
        "Aggregate" in plan
        for plan in get_broadcast_plans(edges_df)
        if "MapInArrow" in plan
    )


def test_selects_first_row_per_group_without_broadcast(spark, monkeypatch, empty_dir):
    texts = [(doc_id, f"text number {doc_id % 20}") for doc_id in range(40)]
    docs = create_df(spark, "doc_id long, text string", texts)
    calls = record_calls(monkeypatch, simhash, "store_step")
    deduped_df = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, empty_dir)
    assert sorted(rows(deduped_df)) == texts[:20]
    assert calls and not any(
        "Broadcast" in get_executed_plan(step_df) for (step_df,) in calls
    )
