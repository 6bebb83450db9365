"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus tables. All but the last stage preserve the schema
of ``docs``. Every stage returns empty output for empty input and passes extra columns through,
regardless of their names. Texts are never chunked, so a task needs a few dozen times the size of a
text in memory.

    spark-submit --py-files starsift.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.identity import temp_column_name
from starsift.llm.language_id import fit_language_model, filter_identified_docs
from starsift.llm.piece_encoding import encode_pieces
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.tables import read_table
from starsift.llm.tasks import store_step
from starsift.operators.partitioning import ensure_parallelism
from starsift.session import build_session
from starsift.storage.folders import Folder, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop documents that match no known language.

    Drops texts that are null, empty or have no letters, and texts that compress far worse under
    their most likely language than that language's own texts do. Documents are not penalized for a
    missing label, and if there are no labels at all, every text containing a letter is kept. IDs
    are ignored, and duplicate rows are kept or dropped together.
    """
    return filter_identified_docs(ensure_parallelism(docs), fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all null, empty and blank texts. Null IDs sort last,
    and ties between equal IDs are broken by a hash.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every span of 20 or more words that occurred earlier, and update ``n_chars``.

    A document is dropped only if the removal leaves it with no words, so null and empty texts are
    kept. Duplicate rows are treated as one document and get the same edits. Null IDs sort last,
    and ties between equal IDs are broken by a hash.
    """
    removed_col = temp_column_name()
    is_unchanged = col(removed_col)["n_words"] == 0
    return (
        remove_repeated_spans(ensure_parallelism(docs), min_words=20, out=removed_col)
        .filter(is_unchanged | (col("text") != ""))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .drop(removed_col)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, even with its values changed.

    Null and empty texts are kept. IDs are ignored, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the SentencePiece token ``ids`` and the token count ``n_tokens``.

    A null or empty text encodes to just the BOS and EOS tokens. Duplicate rows and rows with a
    null document ID are kept.
    """
    return encode_pieces(ensure_parallelism(docs)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's result as Parquet.

    If ``output`` is set, results are written to its subdirectories, and an interrupted run resumes
    from the first incomplete stage. Otherwise they are written to the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output is None:
            docs = store_step(stage(spark, docs, sf_dir))
        elif (stage_dir := Folder(spark, output) / name).is_complete():
            docs = spark.read.parquet(stage_dir.path)
        else:
            docs = write_table(stage(spark, docs, sf_dir), stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
