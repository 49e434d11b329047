import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.llm.training import sample_by_hash, train_and_average
from tests.builders import as_multiset


def test_stratified_sample_fills_quotas_and_keeps_all_rows_of_small_strata(spark):
    df = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id < 30, 'rare', 'hot') AS kind"
    )
    sample = sample_by_hash(df, 2000, F.col("kind"))
    assert as_multiset(sample, "kind") == {("rare",): 30, ("hot",): 2000}
    assert as_multiset(
        sample_by_hash(df.repartition(3), 2000, F.col("kind"))
    ) == as_multiset(sample)


def test_model_averaging_weights_partitions_by_example_count(spark):
    def fit_mean(weights, batches):
        values = np.concatenate([batch["id"] for batch in batches])
        weights[0] = values.mean()
        return len(values)

    df = spark.range(0, 100, numPartitions=4).filter("id < 30")
    averaged = train_and_average(df, np.array([5.0, 7.0]), fit_mean)
    assert averaged == pytest.approx([14.5, 7])
