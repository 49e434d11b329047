"""Compare a DataFrame with a reference result from DuckDB SQL or a brute-force computation."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludolake.sources.snapshot import SCHEMAS


def run_sql(statement: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(snapshot_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, snapshot_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(statement, snapshot_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_near_best_peers(result_df: DataFrame, sets: dict[int, set]) -> None:
    """Assert that peers are ranked by exact Jaccard similarity and are close to optimal.

    For at least 99% of ids, total peer similarity must reach 90% of the exact top-five total.
    """
    row_by_id = {key: row for row, key in enumerate(sets)}
    labels = set().union(*sets.values())
    membership = np.array(
        [[label in items for label in labels] for items in sets.values()], float
    )
    sizes = membership.sum(axis=1)
    peers = defaultdict(list)
    n_near_optimal = 0
    for key, rank, peer, similarity in sorted(result_df.collect()):
        peers[key].append((-similarity, peer))
        assert rank == len(peers[key]) <= 5 and peer != key
    for key, row in row_by_id.items():
        intersection_sizes = membership @ membership[row]
        jaccard = intersection_sizes / (sizes + sizes[row] - intersection_sizes)
        jaccard[row] = 0
        assert peers[key] == sorted(
            {(-jaccard[row_by_id[peer]], peer) for _, peer in peers[key]}
        )
        n_near_optimal += (
            -sum(neg_sim for neg_sim, _ in peers[key])
            >= 0.9 * np.sort(jaccard)[-5:].sum()
        )
    assert n_near_optimal >= 0.99 * len(sets)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_values_first
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
