"""Train/test splitting and model evaluation results."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_TEST_ID_MODULUS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for every game, with test scores for the model and a naive baseline.

    The scores are None if the test set is empty.
    """

    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None

    def report(self) -> DataFrame:
        """Log the scores and return the predictions."""
        log.info("Test %s: %s (baseline: %s)", self.metric, self.score, self.baseline)
        return self.predictions


def assign_subset(is_labeled: Column) -> Column:
    """Assign each row to the ``train``, ``test`` or ``unlabeled`` subset.

    Labeled rows whose id is divisible by 5 go to ``test``. The split depends only on the id, so it
    is deterministic across runs.
    """
    split = F.when(F.col("id") % _TEST_ID_MODULUS == 0, "test").otherwise("train")
    return F.when(is_labeled, split).otherwise("unlabeled").alias("subset")


def filter_subset(df: DataFrame, subset: str) -> DataFrame:
    return df.filter(F.col("subset") == subset)
