"""Movie rating prediction from user and movie biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from starsift.analyses.adjusted import fit_movie_biases
from starsift.operators.joins import skew_safe_join
from starsift.operators.rows import filter_ratings_with_user, union_inputs
from starsift.storage.folders import write_table

MIN_RATING = 0.5
MAX_RATING = 5.0


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: global mean plus user bias plus movie bias.

    ``terms`` has the columns ``kind, id, offset``, where ``kind`` is ``overall``, ``user`` or
    ``movie``. Users and movies unseen in training have zero bias, so every pair gets a prediction.
    """

    terms: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, reg_param: float = 2, tolerance: float = 0.01
    ) -> "RatingModel":
        """Fit biases by least squares; ``reg_param`` shrinks those with few ratings toward 0."""
        global_mean, movie_biases = fit_movie_biases(ratings, reg_param, tolerance)
        residual = col("rating") - global_mean - col("offset")
        by_user = skew_safe_join(
            filter_ratings_with_user(ratings), movie_biases, "movie_id"
        ).groupBy("user_id")
        user_biases = by_user.agg(F.sum(residual) / (count("*") + reg_param))
        intercept = ratings.sparkSession.range(0, 1, 1, 1).select(
            lit(""), lit(global_mean)
        )
        terms_by_kind = {
            "overall": intercept,
            "user": user_biases,
            "movie": movie_biases,
        }
        terms = [df.select(lit(kind), "*") for kind, df in terms_by_kind.items()]
        return cls(union_inputs(*[df.toDF("kind", "id", "offset") for df in terms]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a saved model."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        write_table(self.terms, path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clipped to the rating scale, to ``user_id, movie_id`` rows."""
        scored = pairs
        prediction = self._offsets("overall").agg(F.max("offset")).scalar()
        for kind in ("user", "movie"):
            biases = self._offsets(kind).toDF(f"{kind}_id", f"_{kind}_offset")
            scored = skew_safe_join(scored, biases, f"{kind}_id")
            prediction += coalesce(f"_{kind}_offset", lit(0.0))
        clipped = greatest(lit(MIN_RATING), least(prediction, lit(MAX_RATING)))
        return scored.select(*pairs.columns, clipped.alias("predicted_rating"))

    def _offsets(self, kind: str) -> DataFrame:
        return self.terms.filter(col("kind") == kind).select("id", "offset")
