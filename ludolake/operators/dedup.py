"""Deduplicate rows by key using an explicit ordering.

``dropDuplicates`` keeps an arbitrary row, and window ranking shuffles every row of a key to one
task. These functions aggregate instead, so each map task emits at most one candidate per key. Null
keys are grouped together. List the most selective key column first, so that Spark sorts faster.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    values: Sequence[str],
    **aggs: Column
) -> DataFrame:
    """Return ``values`` from each key's first row by ``order``, even if null, plus any ``aggs``."""
    return _select_per_key(F.min_by, rows, key, order, values, aggs)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    values: Sequence[str],
    **aggs: Column
) -> DataFrame:
    """Return ``values`` from each key's last row by ``order``, even if null, plus any ``aggs``."""
    return _select_per_key(F.max_by, rows, key, order, values, aggs)


def deduplicate_within_batches(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch, treating rows that share a key as identical.

    Streaming ``dropDuplicates`` has no map-side combine. This provides one, so that millions of
    duplicates of a row are not all shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {"_row": np.arange(len(batch)), **{name: batch[name] for name in key}}
            )
            first_rows = keys.group_by(list(key), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return rows.mapInArrow(deduplicate, rows.schema)


def _select_per_key(
    selector: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    values: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    selected = selector(F.struct(*values), F.struct(*order)).alias("_winner")
    grouped = rows.groupBy(*key).agg(
        selected, *(expr.alias(name) for name, expr in aggs.items())
    )
    return grouped.select(*key, "_winner.*", *aggs)
