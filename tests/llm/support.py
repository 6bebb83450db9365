"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """anchor bucket count doc_hash doc_order draw end fingerprint ids leader n_tokens offset
    removed runs score shard spans start window words""".split()

# Text fragments that tokenizers treat specially.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x0b\x1c\x85\xa0\u2003\u3000\u2581\ufffd'’.,!=-<>|09²aeéßñstdm漢😀🫠\u0301",
    *"'s 't 're 've 'm 'll 'd 'S the ing tion <|endoftext|> <s> </s> <unk> <0x41>".split(),
    "  ",
    " " * 17,
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_words(n_words: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "bdfgkaeiou")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed))


def make_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, extreme IDs and a long text."""
    return [
        (1, generate_text(60, "one")),
        (1, generate_text(60, "one")),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b\x0c\r"),
        (5, "Ünï çödé\xa0😀 <|endoftext|> \x00 it's"),
        (6, generate_text(40, "six")),
        (6, generate_text(40, "other six")),
        (None, generate_text(60, "one")),
        (None, None),
        (-(1 << 63), generate_text(30, "lowest")),
        ((1 << 63) - 2, generate_text(30, "lowest")),
        (7, generate_text(400_000, "long")),
    ]


def create_documents_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    docs_df = create_df(spark, "doc_id long, text string", records).repartition(3)
    return docs_df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
