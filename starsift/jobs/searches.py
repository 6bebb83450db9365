"""Query the review index written by the ``search_reviews`` plan."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from starsift.analyses.search import ReviewIndex
from starsift.functions.text import words
from starsift.operators.ranking import TOP_K
from starsift.storage.folders import validate_paths


def find_reviews(
    spark: SparkSession, table: str, text: str, count: int = TOP_K
) -> None:
    """Print the IDs and scores of the indexed reviews that best match the query text."""
    validate_paths(spark, table)
    terms_df = spark.range(1).select(explode(words(lit(text))).alias("word"))
    for _, review_id, score in sorted(
        ReviewIndex(spark, table).search(terms_df, count).collect()
    ):
        print(f"{review_id}\t{score:.6f}")
