"""Matching of labelled opinions to the comment clauses they refer to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    max_by,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from starsift.functions.strings import trim_and_lower, or_empty, trimmed
from starsift.functions.text import words
from starsift.operators.joins import skew_safe_join
from starsift.operators.rows import drop_blank
from starsift.operators.stopwords import without_stopwords
from starsift.storage.scratch import materialize


def opinion_clauses(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``row_no, clause_no, clause_text`` for every row with an aspect and a category.

    Comments are split on line feeds and ``.,;!?``, and clauses are numbered from 1. Clauses are
    ranked first by whether they contain a strong cue for the row's aspect or category, then by
    total cue weight for the row's labels. Ties go to the earliest clause. A comment without clauses
    yields nulls.
    """
    labelled = drop_blank(reviews, ["aspect", "category"]).withColumn(
        "labels", _label_pairs()
    )
    segments = transform(split("comment_text", r"[\n.,;!?]"), trimmed)
    segmented = labelled.withColumn("clauses", array_remove(segments, ""))
    clause_words = (
        segmented.select(
            "row_no", "labels", posexplode_outer("clauses").alias("place", "clause")
        )
        .withColumn("word", explode(array_distinct(words("clause"))))
        .transform(without_stopwords, stopwords, "word")
    )
    mentions = clause_words.select("row_no", "place", "word", inline("labels"))
    # Spark estimates the mentions to be as small as the reviews, so an inner join could broadcast
    # them. A left join can only broadcast the cues, which are materialized for accurate size stats.
    cues = materialize(_learn_label_cues(labelled, stopwords))
    best_clauses = (
        skew_safe_join(mentions, cues, ["kind", "label", "word"])
        .groupBy("row_no", "place")
        .agg(bool_or("marks").alias("marks"), F.sum("weight").alias("weight"))
        .filter(col("weight").isNotNull())
        .groupBy("row_no")
        .agg(max_by("place", struct("marks", "weight", -col("place"))).alias("place"))
    )
    index = when(size("clauses") > 0, coalesce("place", lit(0)))
    return segmented.join(best_clauses, "row_no", "left").select(
        "row_no",
        (index + 1).alias("clause_no"),
        get("clauses", index).alias("clause_text"),
    )


def _learn_label_cues(
    labelled: DataFrame,
    stopwords: DataFrame,
    min_rows: int = 20,
    min_share: float = 0.02,
    min_lift: float = 3,
) -> DataFrame:
    """Return ``kind, label, word, weight, marks`` for words with a lift above 1 under a label.

    ``weight`` is the log lift scaled by 1000 and shrunk toward zero when support is low. ``marks``
    flags strong cues: words that meet all three thresholds for an aspect or category.
    """
    # Append a null word to every row to get the per-label totals.
    tokens = array_append(
        array_distinct(words("comment_text")), lit(None).cast("string")
    )
    occurrences = labelled.withColumn("word", explode(tokens)).select(
        "word", inline("labels")
    )
    counts = materialize(
        occurrences.groupBy("kind", "label", "word").agg(count("*").alias("n"))
    )
    by_label = counts.filter("word is null").select(
        "kind", "label", col("n").alias("n_label")
    )
    by_word = (
        counts.filter("kind = 'aspect'").groupBy("word").agg(F.sum("n").alias("n_word"))
    )
    n_rows = by_word.filter("word is null").select("n_word").scalar()

    stats = skew_safe_join(
        skew_safe_join(counts, by_word, "word", "inner"), by_label, ["kind", "label"]
    )
    n = col("n")
    share = col("n") / col("n_label")
    cues = stats.withColumn("lift", share * n_rows / col("n_word")).filter(
        col("lift") > 1
    )
    weight = (
        F.round(1000 * log("lift") * n / (n + min_rows)).cast("long").alias("weight")
    )
    meets_thresholds = (
        (n >= min_rows) & (share >= min_share) & (col("lift") >= min_lift)
    )
    is_strong = (meets_thresholds & (col("kind") != "sentiment")).alias("marks")
    return without_stopwords(
        cues.select("kind", "label", "word", weight, is_strong), stopwords, "word"
    )


def _label_pairs() -> Column:
    labels = {name: col(name) for name in ("aspect", "category")}
    labels["sentiment"] = trim_and_lower(or_empty("sentiment"))
    pairs = [
        struct(lit(kind).alias("kind"), label.alias("label"))
        for kind, label in labels.items()
    ]
    return array(*pairs)
