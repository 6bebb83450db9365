"""Test language identification against a reference PPM implementation and held-out labels."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from starsift.llm import queries
from starsift.llm.context_tree import get_context_order
from starsift.llm.language_id import (
    fit_language_model,
    filter_identified_docs,
    predict_language,
)
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal, create_df, rows

LABELLED_SCHEMA = "lang string, text string"
# Training data for two synthetic languages.
TRAINING_TEXTS = {
    "aa": ["abracadabra", "ab", "cadabra é abra"],
    "ww": [generate_text(300, "training")],
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    invalid_examples = [(None, "no label"), ("xx", None), ("yy", "")]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, examples * 2 + invalid_examples
    ).withColumn("draw", lit(0))
    return fit_language_model(labelled_df, order=3)


def reference_ppm_bits(training_texts, text, order):
    """Return the code length of ``text`` in bits, using byte-level PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for start in range(max(pos - order, 0), pos + 1):
                context_counts[data[start:pos]][byte] += 1
    bits, data = 0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for start in range(max(pos - order, 0), pos + 1):
            if counts := context_counts.get(data[start:pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if counts[byte]:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        "",
        "a",
        "abracadabra",
        "",
        "rabarbara é ñ",
        generate_text(20, "new"),
        "\x00\x00\x00\x00a",
        "",
    ]
    expected = [
        [reference_ppm_bits(TRAINING_TEXTS[lang], text, 3) for text in texts]
        for lang in ("aa", "ww")
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"", b"a", b"abr", b"zra", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256) + (int.from_bytes(b"\x01" + context, "big") << 8)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_preserves_all_counts_with_100_languages(spark):
    texts = {
        f"l{n:02}": [generate_text(60, (n, text)) for text in range(6)]
        for n in range(100)
    }
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [(lang, text) for lang in texts for text in texts[lang]]
    )
    query_text = generate_text(30, "probe")
    expected = [
        reference_ppm_bits(training_texts, query_text, 4)
        for training_texts in texts.values()
    ]
    actual = fit_language_model(labelled_df).code_lengths(pa.array([query_text]))
    assert actual[:, 0] == pytest.approx(expected)


def test_byte_budget_samples_whole_texts(spark):
    # Each text repeats a unique character, so the longest n-grams identify the sampled texts.
    texts = [("zh", chr(0x4E00 + i) * 10) for i in range(600)]
    large_texts = [("zh", "x" * 2900), ("big", "y" * 5000), ("big", "z" * 4000)]
    model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, texts + large_texts),
        order=2,
        sample_bytes=3000,
    )
    ngrams = set(model.trees["zh"]._grams.tolist())
    prefixes = {
        text: int.from_bytes(b"\x01" + text.encode()[:3], "big") for _, text in texts
    }
    sampled_texts = [text for text, prefix in prefixes.items() if prefix in ngrams]
    assert 2600 <= len("".join(sampled_texts).encode()) <= 3000
    expected = [
        reference_ppm_bits(training_texts, "一yz", 2)
        for training_texts in (["z" * 4000], sampled_texts)
    ]
    assert model.code_lengths(pa.array(["一yz"]))[:, 0] == pytest.approx(expected)


def test_held_out_code_length_threshold_rejects_gibberish(spark, sample_dir):
    model = fit_language_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    (_, clean_text), *_ = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    docs = create_documents_df(
        spark,
        [(1, clean_text), (2, "asdf " * 200), (3, f"{clean_text[:40]} 10.0.77.21")],
    )
    assert all(limit < 7 for limit in model.limits.values())
    assert rows(filter_identified_docs(docs, model).select("doc_id")) == [(1,), (3,)]


def test_query_predictions_match_reference(spark, tmp_path):
    records = [(n, generate_text(4, n)[n % 2 :], "ab"[n % 2]) for n in range(40)]
    create_df(spark, "doc_id long, text string, lang string", records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    training_rows = [
        row for row in records if zlib.crc32(str(row[0]).encode()) % 3 != 1
    ]
    expected = []
    for doc_id, text, _ in records:
        samples = (
            [example for _, example, label in training_rows if label == lang]
            for lang in "ab"
        )
        likelihoods = [2 ** -reference_ppm_bits(sample, text, 4) for sample in samples]
        expected.append(
            (
                doc_id,
                "ab"[likelihoods[1] > likelihoods[0]],
                max(likelihoods) / sum(likelihoods),
            )
        )
    result = queries.document_languages(spark, tmp_path)
    assert_rows_equal(result.select("doc_id", "lang_pred", "score"), expected)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, tmp_path).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.accepted for row in predictions]) > 0.99


def test_edge_case_rows(spark, model):
    docs = create_documents_df(
        spark,
        [*make_edge_case_documents(), (8, "12 + 3 ²"), (9, "abra"), (10, "漢字漢字")],
    )
    predicted_df = docs.select("doc_id", predict_language("text", model).alias("best"))
    predictions = set(
        rows(predicted_df.select("doc_id", "best.lang_pred", "best.accepted"))
    )
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        2,
        3,
        4,
        8,
        None,
    }
    assert {(7, "ww", True), (9, "aa", True), (None, "ww", True)} <= predictions
    filtered_df = filter_identified_docs(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.filter("doc_id between 1 and 10").select("doc_id")) == list(
        zip([1, 1, 6, 6, 7, 9])
    )
    assert filter_identified_docs(docs.limit(0), model).isEmpty()


def test_breaks_ties_alphabetically(spark):
    tied_df = create_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    prediction = tied_df.select(
        predict_language("text", fit_language_model(tied_df))
    ).first()[0]
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    filtered_df = filter_identified_docs(
        create_documents_df(spark, [(1, "word"), (2, "123")]), empty_model
    )
    assert rows(
        filtered_df.select("doc_id", predict_language("text", empty_model)["lang_pred"])
    ) == [(1, "und")]


@pytest.mark.parametrize("bound, least", [(1, 1), (100, 90), (1000, 600)])
def test_sample_size_respects_limit(spark, bound, least):
    # Each text is a unique three-byte sequence, so counting the longest n-grams gives the sample size.
    texts = [chr(0x4E00 + i) for i in range(600)]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [("zh", text) for text in texts * 2]
    )
    tree = fit_language_model(labelled_df, order=2, sample_texts=bound).trees["zh"]
    assert least <= np.count_nonzero(get_context_order(tree._grams) == 2) <= bound


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_language_model(
            create_df(spark, LABELLED_SCHEMA, zip("abc", "xyz")), max_model_bytes=64
        )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_df(spark, LABELLED_SCHEMA, zip("abc", "xyz")), max_languages=2
        )
