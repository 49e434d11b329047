"""Solve a sparse symmetric positive definite system with the matrix distributed in Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import floor_div
from ludolake.storage.scratch import Scratch

_BLOCK_SIZE = 128
_TOLERANCE = 1e-12


def solve(triangle: DataFrame, rhs: np.ndarray, scratch: Scratch) -> np.ndarray:
    """Solve ``matrix @ x == rhs`` for ``x`` using preconditioned conjugate gradients.

    ``triangle`` holds the matrix as ``row``, ``column`` and ``value``, with one entry per symmetric
    pair. Each iteration runs one Spark job. The block Jacobi preconditioner inverts the diagonal
    blocks directly, so give the most strongly coupled unknowns adjacent indices.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    if not residual.any():
        return solution
    transposed = triangle.filter("row != column").select("column", "row", "value")
    matrix = scratch.keep(triangle.union(transposed))
    block_inverses = np.linalg.inv(_extract_diagonal_blocks(matrix, len(rhs)))

    direction, rho_prev = 0.0, 1.0
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        padded = np.pad(residual, (0, -len(residual) % _BLOCK_SIZE)).reshape(
            -1, _BLOCK_SIZE, 1
        )
        preconditioned = (block_inverses @ padded).ravel()[: len(residual)]
        rho = residual @ preconditioned
        direction = preconditioned + rho / rho_prev * direction
        matvec = _multiply(matrix, direction)
        alpha, rho_prev = rho / (direction @ matvec), rho
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
    return solution


def _extract_diagonal_blocks(matrix: DataFrame, size: int) -> np.ndarray:
    block_row, block_col = (
        floor_div(F.col(name), _BLOCK_SIZE) for name in ("row", "column")
    )
    rows, cols, values = (
        arr.to_numpy() for arr in matrix.filter(block_row == block_col).toArrow()
    )
    blocks = np.tile(np.eye(_BLOCK_SIZE), (-(-size // _BLOCK_SIZE), 1, 1))
    blocks[rows // _BLOCK_SIZE, rows % _BLOCK_SIZE, cols % _BLOCK_SIZE] = values
    return blocks


def _multiply(matrix: DataFrame, vector: np.ndarray) -> np.ndarray:
    vector_table = pa.table({"column": np.arange(len(vector)), "factor": vector})
    joined_df = matrix.join(matrix.sparkSession.createDataFrame(vector_table), "column")
    row_sums = (
        joined_df.groupBy("row").agg(F.sum(F.col("value") * F.col("factor"))).toArrow()
    )
    return row_sums.sort_by("row")[1].to_numpy()
