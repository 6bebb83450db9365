"""Test the pipeline from raw documents to tokens on a synthetic corpus that exercises each stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starsift.llm.tables import PIECE_TOKENIZER, SCHEMAS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import create_arrow_table, assert_rows_equal, rows

CORPUS_SCHEMA = (
    SCHEMAS["documents"] + ", removed string, doc_hash string, fingerprint string"
)
ITEM = generate_text(15, "item")
PASSAGE = generate_text(60, "passage")
ORIGINAL = generate_text(3000, "original")
TEXTS = [
    (0, ORIGINAL),
    (0, ORIGINAL),
    (1, None),
    (2, "12 34"),
    (3, f"{ORIGINAL} again"),
    (4, f"{generate_text(80, 4)}\n{PASSAGE}"),
    (5, f"{generate_text(80, 5)}\n{PASSAGE}\n{generate_text(9, 55)}"),
    (6, PASSAGE),
    (7, f"{generate_text(80, 7)} {ITEM}"),
    (8, ""),
    (9, generate_text(100_000, "long")),
    (None, generate_text(50, "nameless")),
]


def write_corpus(directory, texts):
    records = [
        (i, t, None if i == 4 else "ww", None, len(t or ""), "a", "b", "c")
        for i, t in texts
    ]
    pq.write_table(
        create_arrow_table(CORPUS_SCHEMA, records), directory / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(SCHEMAS["benchmark"], [(1, ITEM)]),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    input_dir = write_corpus(tmp_path, TEXTS)
    output_dir = f"{tmp_path}/out"
    result = corpus_pipeline.run(spark, input_dir, output_dir)

    remaining_ids = [0, 0, 3, 4, 5, 6, 7, 9, None]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, [[], [0, 3], [6], [7]]):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        docs = spark.read.parquet(f"{output_dir}/{name}")
        assert (
            docs.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        assert_rows_equal(
            docs.select("doc_id", *docs.columns[-3:]),
            [(i, *"abc") for i in remaining_ids],
        )

    texts = {doc_id: text for doc_id, text in TEXTS if doc_id in remaining_ids}
    texts[5] = f"{generate_text(80, 5)}\n{generate_text(9, 55)}"
    reference_tokenizer = SentencePieceProcessor(
        get_tokenizer_path(PIECE_TOKENIZER), add_bos=True, add_eos=True
    )
    expected = [
        (doc_id, text, len(text), reference_tokenizer.encode(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_chars", "ids"), expected)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert rows(corpus_pipeline.run(spark, input_dir, output_dir)) == rows(result)


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", [3, 3, 4, None]),
        ("near_dedup", [1, 3, 4, None]),
        ("substring_dedup", [1, 2, 3, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("piece_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, survivors
):
    texts = {
        1: None,
        2: "",
        3: PASSAGE,
        4: generate_text(50_000, "long"),
        None: generate_text(50, "nameless"),
    }
    metadata_cols = {
        "lang": when(col("doc_id") > 1, "ww"),
        "n_chars": lit(None).cast("long"),
    }
    docs = create_documents_df(spark, [*texts.items(), (3, PASSAGE)]).withColumns(
        metadata_cols
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, []))
    assert result.columns == docs.columns
    passthrough_cols = sorted(set(CONFLICTING_COLUMNS) - {"ids", "n_tokens"})
    expected = [
        (doc_id, texts[doc_id], *["untouched"] * len(passthrough_cols))
        for doc_id in survivors
    ]
    assert_rows_equal(result.select("doc_id", "text", *passthrough_cols), expected)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
