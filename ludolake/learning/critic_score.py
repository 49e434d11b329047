"""Predict the Metacritic score, which is missing for most games."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.games import has_critic_score, id_set, is_rated
from ludolake.learning.holdout import EvaluationResult, filter_subset, assign_subset
from ludolake.storage.scratch import materialize

_MIDPOINT_SCORE = 50.0

# Spark's maximum vector size. The default vocabulary size would drop the rarest genres.
_ALL_GENRES_ID = 2**31 - 1

# Divided by the training set size to get the ridge penalty, which shrinks as the catalog grows.
_PRIOR_WEIGHT = 50


def predict_metacritic(catalog: DataFrame) -> EvaluationResult:
    """Fit a ridge regression on rating, engagement and genres, and compare it to a mean baseline.

    The model is solved using the normal equations, which takes one pass over the training set.
    """
    numeric_features = _numeric_features()
    games = catalog.select(
        F.col("id").alias("game_id"),
        assign_subset(has_critic_score()),
        F.col("metacritic").cast("double").alias("label"),
        F.array_append(id_set("genres.id").cast("array<string>"), "any").alias("tags"),
        *(feature.alias(name) for name, feature in numeric_features.items()),
    )
    train_df = filter_subset(games, "train")
    mean, train_count = train_df.agg(F.avg("label"), F.count("*")).first()
    if mean is None:
        mean = _MIDPOINT_SCORE
        scored_df = games.withColumn("prediction", F.lit(mean))
    else:
        stages = [
            CountVectorizer(
                inputCol="tags", outputCol="genres", vocabSize=_ALL_GENRES_ID
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "genres"], outputCol="features"
            ),
            LinearRegression(
                regParam=_PRIOR_WEIGHT / train_count, standardization=False
            ),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(games)

    clipped = F.greatest(F.least("prediction", F.lit(100.0)), F.lit(0.0))
    result = materialize(
        scored_df.select("game_id", "subset", clipped.alias("predicted"), "label")
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col("label") - pred) ** 2))
        for pred in (F.col("predicted"), F.lit(mean))
    )
    return EvaluationResult(
        result.drop("label"),
        "RMSE",
        *filter_subset(result, "test").agg(*rmse_exprs).first(),
    )


def _numeric_features() -> dict[str, Column]:
    """Build numeric features, imputing 0 for missing or invalid values so every game is scored."""
    counts = {
        name: F.greatest(name, F.lit(0))
        for name in ("ratings_count", "added", "playtime")
    }
    rating = F.when(is_rated(), F.col("rating") - 3).otherwise(0.0)
    # Down-weight ratings with few votes because they are less reliable.
    confidence = counts["ratings_count"] / (counts["ratings_count"] + 10.0)
    return {
        "rated": F.when(is_rated(), 1.0).otherwise(0.0),
        "rating": rating,
        "confident_rating": rating * confidence,
        **{f"log_{name}": F.log1p(count) for name, count in counts.items()},
    }
