"""Test token alignment against a byte-by-byte comparison of the reference tokenizers' output."""

import hashlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.pretokenizer import BYTE_LEVEL_ALPHABET
from starsift.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER
from starsift.llm.tasks import store_step
from starsift.llm.token_alignment import (
    count_links,
    encode_with_both_tokenizers,
    score_links,
    format_token_groups,
)
from starsift.llm.token_pairs import TokenizerPair
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    read_stored_rows,
    get_tokenizer_path,
    edge_case_texts,
)
from tests.support import assert_rows_equal, rows

SCORE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
EDGE_CASE_DOCUMENTS = [
    *make_edge_case_documents(),
    (8, "a▁b"),
    (9, "=" * 77 + " ....... aaaaaaa"),
    (10, "= a ."),
]


@cache
def libraries():
    a = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(get_tokenizer_path(PIECE_TOKENIZER))
    a_bytes = {
        i: bytes(map(BYTE_LEVEL_ALPHABET.index, token))
        for token, i in a.get_vocab().items()
    }
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(map(b.id_to_piece, range(b.vocab_size())))
    ]
    return a, b, a_bytes, b_bytes


@cache
def align(text):
    """Return the aligned token groups and the links (overlapping token pairs) for ``text``."""
    a, b, *vocabularies = libraries()
    encodings = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    decoded = {b"".join(v[i] for i in ids) for ids, v in zip(encodings, vocabularies)}
    if decoded != {f" {text}".encode()}:
        return [], []
    byte_to_token = [
        [n for n, i in enumerate(ids) for _ in v[i]]
        for ids, v in zip(encodings, vocabularies)
    ]
    groups, links, previous = [], [], (-1, -1)
    for current in dict.fromkeys(zip(*byte_to_token)):
        if current[0] != previous[0] and current[1] != previous[1]:
            groups.append(([], []))
        for side in 0, 1:
            if current[side] != previous[side]:
                groups[-1][side].append(encodings[side][current[side]])
        links.append((encodings[0][current[0]], encodings[1][current[1]]))
        previous = current
    return groups, links


def format_alignment(text):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in align(text)[0]
    )


def count_token_pairs(docs):
    return Counter(pair for _, text in docs for pair in set(align(text or "")[1]))


def brute_force_scores(docs):
    counts = count_token_pairs(docs)
    max_counts = defaultdict(int)
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for doc_id, text in docs:
        groups, links = align(text or "")
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        )


@pytest.fixture(scope="module")
def local_pair():
    return TokenizerPair()


@pytest.fixture(scope="module")
def encoded(spark):
    conflicting_cols = dict.fromkeys(
        ["a_ids", "n_best", "pair", "rare", "highest"], lit("untouched")
    )
    return store_step(
        encode_with_both_tokenizers(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
                conflicting_cols
            ),
            TokenizerPair(),
        )
    )


@pytest.fixture(scope="module")
def counts(encoded):
    return count_links(encoded, TokenizerPair())


@settings(deadline=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_links_and_groups_match_reference(local_pair, texts):
    links = local_pair.links(*local_pair.encode(pa.array(texts, pa.string())).flatten())
    assert list(zip(links.a, links.b)) == [
        link for text in texts for link in align(text)[1]
    ]
    assert local_pair.spell_groups(links).to_pylist() == [
        format_alignment(t).encode() for t in texts
    ]


def test_maps_token_ids_with_identical_bytes(local_pair):
    _, b, a_bytes, b_bytes = libraries()
    b_vocab = set(b_bytes)
    for a_id, b_id in enumerate(local_pair.twins.tolist()):
        assert (
            a_bytes[a_id] == b_bytes[b_id]
            if b_id >= 0
            else a_bytes[a_id] not in b_vocab
        )
    assert b.piece_to_id("!") in local_pair.twins


def test_sample_corpus(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    alignments = (format_alignment(text or "") for _, text in docs)
    digests = [
        text and hashlib.sha256(text.encode()).hexdigest() for text in alignments
    ]
    result = queries.token_alignment(spark, sample_dir)
    bigint_dtypes = [(name, "bigint") for name in ("doc_id", *SCORE_COLUMNS)]
    assert result.dtypes == [*bigint_dtypes, ("groups_sha256", "string")]
    assert_rows_equal(
        result,
        [(*row, digest) for row, digest in zip(brute_force_scores(docs), digests)],
    )


def test_only_links_between_non_identical_tokens_are_counted_as_pairs(counts):
    assert_rows_equal(
        counts.table(),
        [(*pair, n) for pair, n in count_token_pairs(EDGE_CASE_DOCUMENTS).items()],
    )
    assert all(
        counts.tokenizers.twins[a_id] != b_id for a_id, b_id, _ in rows(counts.others)
    )


@pytest.mark.parametrize("max_broadcast", [0, 100, 1 << 20])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    encoded, counts, max_broadcast
):
    scored_df = score_links(encoded, counts, max_broadcast)
    expected = [
        (*row, *["untouched"] * 3) for row in brute_force_scores(EDGE_CASE_DOCUMENTS)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", *SCORE_COLUMNS, "pair", "rare", "highest"), expected
    )
    assert set(scored_df.columns) == {*encoded.columns, *SCORE_COLUMNS} - {
        "a_ids",
        "b_ids",
    }


def test_formats_token_groups(encoded):
    expected = [
        (doc_id, format_alignment(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert {(2, ""), (3, ""), (8, "")} <= set(expected)
    assert_rows_equal(
        encoded.select("doc_id", format_token_groups(TokenizerPair())), expected
    )


def test_empty_corpus(spark):
    empty_df = encode_with_both_tokenizers(
        create_documents_df(spark, []), TokenizerPair()
    )
    counts = count_links(empty_df, TokenizerPair())
    assert counts.table().isEmpty() and score_links(empty_df, counts).isEmpty()
