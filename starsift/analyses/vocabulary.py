"""Word and phrase analyses of review text. All functions take raw reviews and clean them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, log, struct, when

from starsift.functions.text import without_accents
from starsift.operators.association import with_lift
from starsift.operators.ranking import TOP_K, ranked_list, top_k_per_group
from starsift.operators.rows import (
    POLARITIES,
    drop_blank,
    keep_labels,
    filter_polar_reviews,
)
from starsift.operators.text import clean_word_counts, phrase_counts
from starsift.storage.scratch import checkpoint

MIN_OCCURRENCES = 5


def distinctive_category_words(
    reviews: DataFrame,
    stopwords: DataFrame,
    k: int = TOP_K,
    min_count: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return the ``k`` most distinctive words of each category, relative to the whole corpus.

    A word's score is its count in the category times the log of its lift in that category.
    """
    labelled = drop_blank(reviews, ["category"])
    counts = checkpoint(clean_word_counts(labelled, ["category"], stopwords))
    associations = with_lift(counts, "category", "word", min_count)
    scored = associations.filter(col("observed") > col("expected")).select(
        "category", "word", "n", (col("n") * log("lift")).alias("score")
    )
    top_words = top_k_per_group(scored, ["category"], "score", "word", k)
    return top_words.select("category", "place", "word", "n", "score")


def syllable_collocations(
    reviews: DataFrame,
    stopwords: DataFrame,
    min_count: int = MIN_OCCURRENCES,
    min_lift: int = 2,
) -> DataFrame:
    """Find likely compound words: syllable bigrams with a lift of at least ``min_lift``."""
    counts = checkpoint(phrase_counts(reviews, [], stopwords))
    associations = with_lift(counts, "first_word", "second_word", min_count)
    collocations = associations.filter(col("observed") >= min_lift * col("expected"))
    return collocations.select("first_word", "second_word", "n", "lift")


def polarity_lexicon(
    reviews: DataFrame, stopwords: DataFrame, min_count: int = MIN_OCCURRENCES
) -> DataFrame:
    """Compute each word's positive-to-negative likelihood ratio, with add-one smoothing."""
    polarity_sums = [
        F.sum(when(col("sentiment") == polarity, col("n")).otherwise(0)).alias(
            f"n_{polarity}"
        )
        for polarity in POLARITIES
    ]
    counts = clean_word_counts(filter_polar_reviews(reviews), ["sentiment"], stopwords)
    lexicon = checkpoint(counts.groupBy("word").agg(*polarity_sums))
    smoothed_counts = [col(f"n_{polarity}") + 1 for polarity in POLARITIES]
    p_positive, p_negative = (
        n / lexicon.agg(F.sum(n)).scalar() for n in smoothed_counts
    )
    frequent_words = lexicon.filter(col("n_positive") + col("n_negative") >= min_count)
    return frequent_words.withColumn("positive_ratio", p_positive / p_negative)


def top_phrases_by_aspect(
    reviews: DataFrame, stopwords: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent syllable bigrams per aspect and sentiment polarity."""
    keys = ["aspect", "sentiment"]
    counts = phrase_counts(filter_polar_reviews(reviews, "aspect"), keys, stopwords)
    phrases = counts.withColumn("phrase", concat_ws(" ", "first_word", "second_word"))
    return top_k_per_group(phrases, keys, "n", "phrase", k).select(
        *keys, "place", "phrase", "n"
    )


def hotel_complaint_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Count each hotel's negative rows and list their ``k`` most frequent words in one column."""
    hotel_reviews = reviews.filter(col("hotel_id").isNotNull())
    complaints = keep_labels(hotel_reviews, "sentiment", ["negative"])
    counts = clean_word_counts(complaints, ["hotel_id"], stopwords)
    top_words = ranked_list(
        top_k_per_group(counts, ["hotel_id"], "n", "word", k), ["hotel_id"]
    )
    complaint_counts = complaints.groupBy("hotel_id").agg(
        count("*").alias("n_negative")
    )
    return complaint_counts.join(top_words, "hotel_id", "left").fillna(
        "", ["top_words"]
    )


def accent_variants(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Aggregate words that differ only in their accents under their unaccented ``plain_form``."""
    counts = clean_word_counts(reviews, [], stopwords)
    is_unaccented = col("word") == col("plain_form")
    variant_stats = (
        counts.withColumn("plain_form", without_accents("word"))
        .groupBy("plain_form")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n"),
            F.sum(when(is_unaccented, col("n")).otherwise(0)).alias("n_plain"),
            F.min(struct(-col("n"), "word"))["word"].alias("top_spelling"),
        )
    )
    return variant_stats.filter(col("n_spellings") >= 2)
