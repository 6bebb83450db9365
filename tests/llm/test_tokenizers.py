"""Tests for token files, token counts and SentencePiece ids against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm import count_transducer, queries, token_counts
from starsift.llm.chunk_scan import compose_prefixes
from starsift.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from starsift.llm.pretokenizer import Pretokenizer
from starsift.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER, read_tokenizer
from starsift.llm.token_counts import TokenCounter, count_tokens
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.words import IS_SPACE, WordCache, flatten_bytes
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
    get_tokenizer_path,
    edge_case_texts,
)
from tests.support import assert_rows_equal, create_df, rows

REFERENCE_BYTE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
REFERENCE_PIECE_TOKENIZER = SentencePieceProcessor(
    model_file=get_tokenizer_path(PIECE_TOKENIZER)
)
TOKEN_COUNTER = TokenCounter(read_tokenizer(None, BYTE_TOKENIZER), chunk_bytes=7)
CODEC = PieceCodec(read_tokenizer(None, PIECE_TOKENIZER))

PERIODIC_TEXTS = [
    unit * count
    for unit in ("a", "-", " ", "ab", "=\n", "0", "é")
    for count in (63, 1001)
]
text_batches = st.lists(edge_case_texts, min_size=1, max_size=8)


def encode_byte_level(text):
    return REFERENCE_BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def piece_ids(text):
    return REFERENCE_PIECE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(text_batches)
def test_pretokenizer_offsets_match_reference(texts):
    sizes = [
        len(piece)
        for text in texts
        for piece, _ in REFERENCE_BYTE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    starts, _ = Pretokenizer([]).split(*flatten_bytes(pa.array(texts)))
    assert np.flatnonzero(starts).tolist() == list(accumulate(sizes, initial=0))[:-1]


@settings(deadline=None, max_examples=300)
@given(text_batches)
@example(PERIODIC_TEXTS)
@example(["<|endof", "text|>", "<|endoftext|><|endoftext|>'s  <|endoftext|> "])
def test_transducer_counts_match_reference(texts):
    assert TOKEN_COUNTER.count(pa.array(texts)).tolist() == [
        len(encode_byte_level(text)) for text in texts
    ]


def test_counts_are_correct_when_transducer_recompiles_mid_word(monkeypatch):
    monkeypatch.setattr(count_transducer, "_MAX_STATES", 500)
    monkeypatch.setattr(count_transducer, "_TABLE_BITS", 9)
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 50)
    word = "".join(random.Random(0).choices("etaoinshré", k=20_000))
    counter = TokenCounter(read_tokenizer(None, BYTE_TOKENIZER), chunk_bytes=7)
    assert counter.count(pa.array([word])).tolist() == [len(encode_byte_level(word))]


def test_prefix_scan_matches_sequential_composition():
    exit_states, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    prefix_exit_states, prefix_counts = compose_prefixes(exit_states, counts)
    states, totals = np.arange(4), 0
    for chunk in range(37):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert (prefix_exit_states[chunk] == states).all() and (
            prefix_counts[chunk] == totals
        ).all()


def test_token_counts_on_sample_data(spark, sample_dir):
    sizes = [
        (doc_id, len(text.encode()), len(encode_byte_level(text)))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 1024) for row in sizes],
    )


@pytest.mark.parametrize(
    "records", [make_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_token_counts_on_edge_cases(spark, records):
    counts_df = count_tokens(create_documents_df(spark, records)).select(
        "doc_id", "n_tokens", "ids"
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(encode_byte_level(text)), "untouched")
            for doc_id, text in records
        ],
    )


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


@settings(deadline=None, max_examples=300)
@given(text_batches)
@example(PERIODIC_TEXTS)
@example([" " * count + "a" for count in range(70)])
def test_backtracking_encoder_matches_reference(texts):
    assert CODEC.encode(pa.array(texts)).to_pylist() == list(map(piece_ids, texts))


def test_shuffled_vocabulary_encoding_matches_reference():
    pieces = [
        REFERENCE_PIECE_TOKENIZER.id_to_piece(token)
        for token in range(REFERENCE_PIECE_TOKENIZER.vocab_size())
    ]
    random.Random(0).shuffle(pieces)
    texts = ["".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)]
    assert CODEC.encode(
        pa.array(texts), add_ends=False
    ).to_pylist() == REFERENCE_PIECE_TOKENIZER.encode(texts)


def test_piece_round_trip_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = piece_ids(text)
        payloads = pack_token_ids(ids), REFERENCE_PIECE_TOKENIZER.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.piece_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "records", [make_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_piece_round_trip_on_edge_cases(spark, records):
    decoded_df = decode_pieces(encode_pieces(create_documents_df(spark, records)))
    expected = [
        (doc_id, text or "", piece_ids(text), "untouched") for doc_id, text in records
    ]
    assert_rows_equal(decoded_df.select("doc_id", "text", "ids", "n_tokens"), expected)


def test_invalid_token_ids_decode_to_null(spark):
    records = [
        (1, None),
        (2, [5, None]),
        (3, [32_000]),
        (4, [-1]),
        (5, []),
        (6, [1, 264, 2]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, "n int, ids array<int>", records).coalesce(1)
    )
    assert [text for _, _, text in rows(decoded_df)] == [
        None,
        None,
        None,
        None,
        "",
        "a",
    ]


def test_token_files_on_sample_data(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*encode_byte_level(text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows_equal(queries.token_files(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "records", [make_edge_case_documents(), []], ids=["awkward", "empty"]
)
def test_token_files_on_edge_cases(spark, tmp_path, records):
    write_token_files(
        create_documents_df(spark, records), tmp_path / "out", end_id=50256
    )
    table = read_token_files(spark, tmp_path / "out").toArrow().sort_by("start")
    assert_rows_equal(
        table.select(["doc_id", "ids"]),
        [(i, [*encode_byte_level(t), 50256]) for i, t in records],
    )
    doc_ids, starts, sizes = (
        table[name].to_pylist() for name in ("doc_id", "start", "n_tokens")
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert starts == list(accumulate(sizes, initial=0))[:-1]
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, records), tmp_path / "out")


def test_token_files_support_custom_tokenizer(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    records = [(1, "Two  Words"), (2, "")]
    write_token_files(create_documents_df(spark, records), tmp_path / "out", path)
    encode = Tokenizer.from_file(path).encode
    expected = [
        (i, [*encode(text, add_special_tokens=False).ids, 0]) for i, text in records
    ]
    assert_rows_equal(
        read_token_files(spark, tmp_path / "out").select("doc_id", "ids"), expected
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, request
):
    records = [(2 * i, generate_text(12, i)) for i in range(40_000)]
    docs_df = create_df(spark, "doc_id long, text string", records)
    write_token_files(docs_df, tmp_path / "out", stripe_bytes=1 << 16)
    files = [
        orc.ORCFile(path) for path in Path(tmp_path, "out", "tokens").glob("*.orc")
    ]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }

    set_conf = request.getfixturevalue("settings")
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    tokens_df = read_token_files(spark, tmp_path / "out")
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(files)

    def count_scanned_rows(doc_id):
        filtered_df = tokens_df.filter(tokens_df.doc_id == doc_id)
        assert len(filtered_df.collect()) == 1 - doc_id % 2
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(30_000) <= 1000
    # Odd ids are absent but fall within a row group's min/max range, so only a Bloom filter can skip the group.
    assert (
        sum(
            count_scanned_rows(doc_id) == 0 for doc_id in (1001, 30_001, 50_001, 70_001)
        )
        >= 3
    )


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: [word.upper() for word in words], np.uint8, capacity=10
    )
    for seed in range(5):
        data, offsets = flatten_bytes(
            pa.array(["", generate_text(30, seed), "", generate_text(30, 0)])
        )
        values, value_offsets = cache.expand(data, offsets, IS_SPACE[data])
        assert (
            values.tobytes() == data.tobytes().upper()
            and (value_offsets == offsets).all()
        )
