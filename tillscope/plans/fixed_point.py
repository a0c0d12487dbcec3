"""Fixed-point solver for ``value = step(value)``, with one value per row and ``step`` a linear Spark query.

Plain fixed-point iteration can take a hundred or more iterations when convergence is slow. Instead, each estimate
is the weighted combination of recent results that minimizes the residual (Walker and Ni, "Anderson Acceleration for
Fixed-Point Iterations", 2011). Only the dot products of the residuals are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, lit

from tillscope.functions.columns import null_to_zero
from tillscope.sources.scratch import IterationCheckpointer

_HISTORY_SIZE = 10


def solve_fixed_point(
    initial_state: DataFrame,
    key: str,
    inflow: Callable[[DataFrame], DataFrame],
    is_settled: Callable[[Column, Column], Column],
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve ``value = base + inflow`` for every row.

    ``initial_state`` has one row per ``key``, with its ``base`` and an initial ``value``. ``inflow`` takes such rows
    and returns ``key`` and ``inflow``, linear in the values; missing keys default to 0. The solver converges when
    ``is_settled(value, residual)`` holds for every row. Other columns of ``initial_state`` are preserved throughout.
    """
    static_cols = [name for name in initial_state.columns if name != "value"]
    # Each row stores the results and residuals of recent iterations as arrays, newest first.
    results = col("_results")
    residuals = col("_residuals")
    result = col("base") + null_to_zero("inflow")
    history = [
        _prepend_to_history(result, "_results"),
        _prepend_to_history(result - col("value"), "_residuals"),
    ]
    metric_exprs = {
        "unsettled": count_if(~is_settled(results[0], residuals[0])),
        "products": array(
            *(F.sum(residuals[0] * residuals[lag]) for lag in range(_HISTORY_SIZE))
        ),
    }
    weighted_sum = sum(
        col("_weights")[lag] * results[lag] for lag in range(_HISTORY_SIZE)
    )

    state = initial_state.withColumns(
        dict.fromkeys(["_results", "_residuals"], lit(np.zeros(_HISTORY_SIZE)))
    )
    gram_matrix = np.zeros((0, 0))
    checkpointer = IterationCheckpointer("values")
    for _ in range(max_iterations):
        next_state, metrics = checkpointer.store(
            state.join(inflow(state), key, "left").select(*static_cols, *history),
            **metric_exprs,
        )
        if not metrics["unsettled"]:
            return next_state.select(*static_cols, results[0].alias("value"))
        gram_matrix = np.pad(gram_matrix, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
        gram_matrix[0, :] = gram_matrix[:, 0] = metrics["products"][: len(gram_matrix)]
        weights = np.pad(
            _solve_mixing_weights(gram_matrix), (0, _HISTORY_SIZE - len(gram_matrix))
        )
        state = next_state.withColumn("_weights", lit(weights)).withColumn(
            "value", weighted_sum
        )
    raise RuntimeError(f"The values did not settle within {max_iterations} steps.")


def _prepend_to_history(value: Column, history_col: str) -> Column:
    return concat(array(value), F.slice(history_col, 1, _HISTORY_SIZE - 1)).alias(
        history_col
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    scale = 1 / np.sqrt(np.maximum(np.diag(gram_matrix), np.finfo(float).tiny))
    cosines = gram_matrix * scale[:, None] * scale[None, :] + 1e-10 * np.eye(
        len(gram_matrix)
    )
    scale /= scale.max()
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()
