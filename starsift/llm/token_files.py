"""Read and write token ids as ORC files, sorted and indexed by document id.

ORC stores a stripe's ids in one run-length encoded integer stream. Stripes are read independently,
so a file can be split across many tasks. Each stripe has a row index with the ``doc_id`` range and
a Bloom filter for every 1,000 documents, so a lookup decodes only the matching row groups.

The output directory contains ``tokens``, with one file per shard, and ``shards``, which records
each shard's start offset in the global token stream.
"""

import json
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer

from starsift.llm.pretokenizer import (
    BYTE_LEVEL_ALPHABET,
    Pretokenizer,
    is_plain_byte_level,
)
from starsift.llm.tables import BYTE_TOKENIZER, read_tokenizer
from starsift.llm.tasks import (
    map_batches,
    python_values,
    split_text_batches,
    to_valid_utf8,
)
from starsift.llm.words import WordCache, sizes_to_offsets, flatten_bytes
from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import get_shuffle_partitions
from starsift.storage.folders import Folder

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Encode each untruncated ``text``, append ``end_id`` and write the ids sorted by ``doc_id``.

    ``tokenizer_file`` is a file for the ``tokenizers`` library. The output directory must not exist
    and is published atomically. Null or empty text is encoded as just ``end_id``. All rows are
    written, including duplicates; null ids sort last, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces files with no rows. A task needs about 15
    bytes of memory per byte of its longest text.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file, BYTE_TOKENIZER)
    encoder_bc = spark.sparkContext.broadcast(TokenEncoder(tokenizer_json))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in split_text_batches(batches):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            doc_starts = tokens_written + offsets[:-1]
            yield [
                batch["doc_id"],
                np.full(len(batch), shard),
                doc_starts,
                np.diff(offsets),
                id_lists,
            ]
            tokens_written += len(ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": "true",
        "orc.row.index.stride": 1000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with Folder(spark, path).publishing() as staging_dir:
        map_batches(sorted_df, encode_shard, _TOKEN_SCHEMA).write.options(
            **orc_options
        ).orc(f"{staging_dir}/tokens")
        tokens_df = spark.read.schema(_TOKEN_SCHEMA).orc(f"{staging_dir}/tokens")
        _compute_shard_offsets(tokens_df).write.orc(f"{staging_dir}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset.

    Filters on ``doc_id`` are pushed down to the files, where indexes skip stripes and row groups.
    """
    tokens_df = spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    shards_df = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    start = (col("shard_start") + col("offset")).alias("start")
    return skew_safe_join(tokens_df, broadcast(shards_df), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _compute_shard_offsets(tokens_df: DataFrame) -> DataFrame:
    """Return each shard's start offset: one row per shuffle partition, for any corpus size."""
    sizes = (
        tokens_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    starts = {
        "shard": sizes["shard"],
        "shard_start": sizes_to_offsets(sizes["size"].to_numpy())[:-1],
    }
    return tokens_df.sparkSession.createDataFrame(
        pa.table(starts), _SHARD_SCHEMA
    ).coalesce(1)


class TokenEncoder:
    """Wraps the ``tokenizers`` library, caching ids per piece when that gives identical output."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_piece = is_plain_byte_level(config) and not config["model"].get(
            "dropout"
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if self._by_piece:
            data, offsets = flatten_bytes(texts)
            return self._memo.expand(
                data, offsets, self._pretokenizer.split(data, offsets)[0]
            )
        encodings = self._tokenizer.encode_batch(
            python_values(texts), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _pretokenizer(self) -> Pretokenizer:
        return Pretokenizer(self._specials)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_pieces, np.int32)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        special_ids = {
            text.encode(): [token_id] for text, token_id in self._specials.items()
        }
        for piece in pieces:
            chars = piece.decode("latin-1").translate(BYTE_LEVEL_ALPHABET)
            ids = special_ids.get(piece) or [token.id for token in tokenize(chars)]
            yield array("i", ids).tobytes()
