"""Queries that run each operator on its full input table, reducing large outputs to digests."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
)

from starsift.functions.columns import with_pushdown_barrier
from starsift.llm.chat_layouts import explode_turns, convert_records
from starsift.llm.chat_template import format_turns, parse_segments, turn_order
from starsift.llm.decontamination import flag_contaminated
from starsift.llm.html_text import extract_text
from starsift.llm.importance import score_importance
from starsift.llm.language_id import fit_language_model, predict_language
from starsift.llm.nearest_neighbours import build_index, search_index
from starsift.llm.piece_encoding import encode_pieces, broadcast_codec
from starsift.llm.sharding import document_size, plan_shards, read_shards, write_shards
from starsift.llm.simhash import near_duplicate_groups
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.tables import read_table
from starsift.llm.tasks import (
    make_batch_udf,
    map_rows,
    python_values,
    store_step,
    to_valid_utf8,
)
from starsift.llm.token_alignment import (
    count_links,
    encode_with_both_tokenizers,
    apply_link_kernel,
    score_links,
)
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.token_pairs import Links, TokenizerPair
from starsift.llm.words import to_byte_strings
from starsift.operators.partitioning import repartition_by_keys, ensure_parallelism
from starsift.storage.scratch import new_scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words; return each document's word counts and text digest."""
    single_spaced = trim(regexp_replace(to_valid_utf8(), r"\s(?:\s+|(?<! ))", " "))
    kept_text = col("kept")
    n_spaces = octet_length(kept_text) - octet_length(replace(kept_text, lit(" ")))
    n_kept_words = n_spaces + (kept_text != "").cast("long")
    return (
        remove_repeated_spans(_read_documents(spark, data_dir), min_words=20)
        .withColumn("kept", with_pushdown_barrier(single_spaced))
        .select(
            "doc_id",
            (n_kept_words + col("removed.n_words")).alias("n_words"),
            col("removed.n_words").cast("long").alias("n_removed"),
            sha2(kept_text, 256).alias("kept_sha256"),
        )
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, then read back each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output, end_id=0)
    checksum = make_batch_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(_read_documents(spark, data_dir), benchmark)
    return flagged.select(
        "doc_id", "contaminated", "verbatim", "coverage", "n_items", "n_sharing"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page, preserving its layout."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    return extract_text(pages).select("page_id", "url", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(fold != 1)
    )
    predicted = _read_documents(spark, data_dir).withColumn(
        "best", predict_language("text", model)
    )
    return predicted.select("doc_id", fold.eqNullSafe(1).alias("held_out"), "best.*")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse them back, and hash each conversation's turns and loss text.

    Digests are updated incrementally in turn order, so each conversation needs constant memory.
    """

    def hash_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, role, text, loss_text, segment_chars in turns:
                turns_hash.update(f"{role}\n{text}\n".encode())
                loss_hash.update(loss_text.encode())
                n_turns += 1
                loss_chars += len(loss_text)
                formatted_chars += segment_chars
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    segments = format_turns(explode_turns(convert_records(records)))
    ordered = repartition_by_keys(segments, "conv_id").sortWithinPartitions(
        "conv_id", *turn_order()
    )
    return map_rows(
        parse_segments(ordered).select(
            "conv_id", "role", "text", "loss_text", length("segment")
        ),
        hash_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    codec = broadcast_codec(spark)

    # Use a single UDF over the ids so that Spark runs it in the same worker as the encoding UDF.
    def summarize(lists: pa.Array) -> pa.Array:
        payloads = map(_pack_ids, python_values(lists)), to_byte_strings(
            codec.value.decode(lists)
        )
        digests = [
            [hashlib.sha256(data).hexdigest() for data in rows] for rows in payloads
        ]
        n_tokens = lists.value_lengths().cast(pa.int64())
        field_names = "n_tokens", "ids_sha256", "decoded_sha256"
        return pa.StructArray.from_arrays([n_tokens, *digests], field_names)

    summary_udf = make_batch_udf(
        summarize, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded = encode_pieces(_read_documents(spark, data_dir))
    return encoded.select("doc_id", summary_udf("ids").alias("summary")).select(
        "doc_id", "summary.*"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(to_valid_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank those in the 25% sample."""
    target = read_table(spark, data_dir, "benchmark")
    scores = score_importance(
        _read_documents(spark, data_dir), target, percent=25, min_words=20, seed=7
    )
    return scores.select("doc_id", "n_features", "weight", "score", "rank")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""

    def hash_groups(pair: TokenizerPair, links: Links) -> pa.Array:
        serialized = to_byte_strings(pair.spell_groups(links))
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in serialized]
        )

    tokenizers = TokenizerPair()
    encoded = encode_with_both_tokenizers(_read_documents(spark, data_dir), tokenizers)
    encoded = store_step(encoded.select("doc_id", "a_ids", "b_ids"))
    with_digests = encoded.withColumn(
        "groups_sha256", apply_link_kernel(tokenizers, hash_groups, "string")
    )
    return score_links(with_digests, count_links(encoded, tokenizers)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as 24 size-balanced shards, then read back each one's shard and slot.

    Shards are partitioned by language and length. Both are properties of the text itself, so
    duplicates are co-located regardless of their source.
    """
    output = output or new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    write_shards(
        docs, plan_shards(docs, ["lang", log1p("n_chars")], n_shards=24), output
    )
    return read_shards(spark, output).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _compute_checksums(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(_pack_ids(ids)) for ids in python_values(lists)], pa.int64()
    )


def _pack_ids(ids: np.ndarray) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()
