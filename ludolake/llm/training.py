"""Data-parallel training of small models. Only weights and aggregates leave the executors."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.ranking import top_n_per_group

Batches = Iterator[pa.RecordBatch]
Example = TypeVar("Example")

_MINIBATCH_ROWS = 64
_TIERS_PER_HALVING = 16


def sum_vectors(
    df: DataFrame, size: int, compute_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Apply ``compute_fn`` to each partition and sum the resulting vectors of length ``size``."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            vector = compute_fn(chain([first_batch], batches))
            slots = np.flatnonzero(vector).astype(np.int32)
            yield pa.record_batch(
                {"slot": slots, "value": vector[slots].astype(np.float64)}
            )

    by_slot = df.mapInArrow(emit_nonzero_entries, "slot int, value double").groupBy(
        "slot"
    )
    sums = by_slot.agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total


def train_and_average(
    df: DataFrame, weights: np.ndarray, train_fn: Callable[[np.ndarray, Batches], int]
) -> np.ndarray:
    """Train a copy of the weights on each partition and return the weighted average of the copies.

    ``train_fn`` updates its copy in place and returns its example count, which weights the average.
    """

    def compute_weighted_delta(batches: Batches) -> np.ndarray:
        local_weights = weights.copy()
        n_examples = train_fn(local_weights, batches)
        return np.append((local_weights - weights) * float(n_examples), n_examples)

    total = sum_vectors(df, weights.size + 1, compute_weighted_delta)
    mean_delta = total[:-1].reshape(weights.shape) / max(total[-1], 1)
    return (weights + mean_delta).astype(weights.dtype)


def sample_by_hash(df: DataFrame, size: int, stratum: Column) -> DataFrame:
    """Return the ``size`` rows with the lowest ``doc_id`` hash in each stratum.

    Assumes unique ``doc_id`` values and few strata. A histogram of the hashes sets a cutoff per
    stratum, so few rows beyond the sample itself need sorting.
    """
    id_hash = F.xxhash64("doc_id")
    bucket = F.floor(_TIERS_PER_HALVING * F.log2(id_hash + 2.0**63 + 1))
    bucketed = df.withColumns({"stratum": stratum, "tier": bucket})
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("tier")
    ) - F.col("count")
    histogram = (
        bucketed.groupBy("stratum", "tier").count().withColumn("below", preceding_count)
    )
    cutoffs = (
        histogram.filter(F.col("below") < size).groupBy("stratum").max("tier").collect()
    )
    if not cutoffs:
        return df
    max_bucket = F.create_map(*(F.lit(value) for row in cutoffs for value in row))[
        F.col("stratum")
    ]
    candidates = bucketed.filter(F.col("tier") <= max_bucket)
    return top_n_per_group(candidates, ["stratum"], [id_hash], size).select(*df.columns)


def repartition_for_training(
    sample: DataFrame, n_rows: int, rows_per_task: int
) -> DataFrame:
    """Split a sample of about ``n_rows`` rows into even partitions, each in pseudorandom order."""
    n_partitions = max(math.ceil(n_rows / rows_per_task), 1)
    return sample.repartition(n_partitions).sortWithinPartitions(
        F.hash("doc_id"), "doc_id"
    )


def iter_minibatches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _MINIBATCH_ROWS):
            yield batch.slice(start, _MINIBATCH_ROWS)


def iter_epochs(examples: Sequence[Example], min_steps: int) -> Iterator[Example]:
    """Yield ``examples`` in full, reshuffled epochs until at least ``min_steps`` are yielded."""
    rng = np.random.default_rng(0)
    for _ in range(math.ceil(min_steps / max(len(examples), 1))):
        yield from (examples[index] for index in rng.permutation(len(examples)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights, self._rate = weights, rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
