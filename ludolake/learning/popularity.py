"""Predict game popularity from release features and estimate per-genre effects."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df
from ludolake.functions.arrays import coalesce_to_empty
from ludolake.functions.games import id_set
from ludolake.learning.conjugate_gradients import solve
from ludolake.learning.holdout import EvaluationResult, filter_subset, assign_subset
from ludolake.operators.label_sets import sum_by_label_pair
from ludolake.schemas import DOUBLE, LONG, struct_of
from ludolake.storage.scratch import Scratch, materialize

# Divided by the training row count to get the L2 penalty, which weakens as the catalog grows.
_PRIOR_WEIGHT = 2


def predict_popular(catalog: DataFrame, min_added: int = 100) -> EvaluationResult:
    """Predict the probability that at least ``min_added`` users add a game, using release data."""
    is_popular = F.col("added") >= min_added
    games_df = catalog.select(
        F.col("id").alias("game_id"),
        assign_subset(is_popular.isNotNull()),
        is_popular.alias("popular"),
        is_popular.cast("double").alias("label"),
        _release_features().alias("facts"),
    )
    train_df = filter_subset(games_df, "train")
    base_rate, num_train = train_df.agg(F.avg("label"), F.count("*")).first()
    if base_rate in (None, 0, 1):
        pred_df = games_df.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        stages = [
            HashingTF(
                inputCol="facts", outputCol="features", numFeatures=2**13, binary=True
            ),
            LogisticRegression(
                regParam=_PRIOR_WEIGHT / num_train, standardization=False, tol=1e-4
            ),
        ]
        pred_df = Pipeline(stages=stages).fit(train_df).transform(games_df)
        pred_df = pred_df.withColumn("probability", vector_to_array("probability")[1])
    result_df = materialize(
        pred_df.select("game_id", "subset", "popular", "probability", "label")
    )

    test_df = filter_subset(result_df, "test")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    scores = (None, None) if test_df.isEmpty() else (evaluator.evaluate(test_df), 0.5)
    return EvaluationResult(
        result_df.drop("label"), "area under the ROC curve", *scores
    )


def _release_features() -> Column:
    """Return hashed features for a game's genres, platforms, stores and release year."""

    def hash_ids(field: str) -> Column:
        return F.transform(
            coalesce_to_empty(field), lambda label: F.xxhash64(F.lit(field), label)
        )

    label_hashes = map(
        hash_ids, ("genres.id", "platforms.platform.id", "stores.store.id")
    )
    return F.concat(*label_hashes, F.array(F.xxhash64(F.year("released"))))


def fit_genre_effects(catalog: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each genre's effect on ``ln(1 + added)``. The null-id row holds the intercept.

    Fits an exact ridge regression on unscaled genre indicators with an unpenalized intercept. The
    normal equations are aggregated in Spark, one row per pair of co-occurring genres, and stay
    distributed.
    """
    spark = catalog.sparkSession
    games_df = catalog.filter(F.col("added") >= 0).select(
        id_set("genres.id").alias("ids"), "added"
    )
    totals_df = sum_by_label_pair(
        games_df, "ids", games=F.lit(1), engagement=F.log1p("added")
    )
    with Scratch(spark) as scratch:
        pairs_df = scratch.keep(totals_df)
        terms = sorted(
            pairs_df.filter(F.isnull("label_a")).collect(), key=lambda term: -term.games
        )
        label_indices = [(term.label_b, index) for index, term in enumerate(terms)]
        index_df = create_literal_df(
            spark, label_indices, struct_of(label=LONG, place=LONG)
        )
        ridge = F.when(F.col("label_a") == F.col("label_b"), penalty).otherwise(0.0)
        matrix_df = (
            pairs_df.join(index_df.toDF("a", "row"), F.expr("a <=> label_a"))
            .join(index_df.toDF("b", "column"), F.expr("b <=> label_b"))
            .select("row", "column", (F.col("games") + ridge).alias("value"))
        )
        effects = solve(
            matrix_df, np.array([term.engagement for term in terms]), scratch
        )

    rows = [(term.label_b, term.games, effect) for term, effect in zip(terms, effects)]
    return create_literal_df(
        spark, rows, struct_of(genre_id=LONG, games_count=LONG, effect=DOUBLE)
    )
