"""Conjugate gradient solver for large symmetric linear systems with one row per node."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit

from starsift.storage.scratch import checkpoint

TOLERANCE = 1e-9
_STATE = ("diagonal", "solution", "residual", "direction")


def solve(
    system: DataFrame,
    key: str,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float = TOLERANCE,
    scale: float = 0,
    max_steps: int = 2000,
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = target`` and return ``key, solution``.

    ``system`` has ``key, diagonal, target``. ``coupling`` maps ``key, value`` rows to contributions
    with the same schema, which are summed per key here. The system must be symmetric and positive
    definite. It has converged when ``|residual / diagonal| <= tolerance * (|x| + scale)`` for
    every node. Set ``scale`` if solutions can be close to 0.

    Uses conjugate gradient with diagonal preconditioning, which needs far fewer iterations than
    fixed-point iteration. The next residual norm is predicted from the current inner products
    (Chen and Carson, 2020), so each iteration is one pass over the edges and one global reduction.
    """
    diagonal = col("diagonal")
    residual = col("residual")
    direction = col("direction")
    matvec = diagonal * direction - coalesce("value", lit(0.0))
    state = checkpoint(
        system.select(
            key,
            diagonal.cast("double"),
            lit(0.0).alias("solution"),
            col("target").cast("double").alias("residual"),
            (col("target") / diagonal).alias("direction"),
        )
    )
    node_aggs = [F.sum(name).alias(name) for name in (*_STATE, "value")]
    global_aggs = [
        bool_and(F.abs(residual / diagonal) <= tolerance * (F.abs("solution") + scale)),
        F.sum(residual * residual / diagonal),
        F.sum(direction * matvec),
        F.sum(residual * matvec / diagonal),
        F.sum(matvec * matvec / diagonal),
    ]
    for _ in range(max_steps):
        contributions = coupling(state.select(key, direction.alias("value")))
        combined = state.unionByName(contributions, allowMissingColumns=True)
        state = checkpoint(combined.groupBy(key).agg(*node_aggs))
        has_converged, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.agg(*global_aggs).first()
        )
        if not residual_norm_sq:
            return state.select(key, "solution")
        if not math.isfinite(residual_norm_sq):
            raise OverflowError("the values are too large to solve for")
        alpha = residual_norm_sq / curvature
        beta = max(
            0.0,
            1 - alpha * (2 * cross_term - alpha * matvec_norm_sq) / residual_norm_sq,
        )
        next_residual = residual - alpha * matvec
        state = state.select(
            key,
            diagonal,
            (col("solution") + alpha * direction).alias("solution"),
            next_residual.alias("residual"),
            (next_residual / diagonal + beta * direction).alias("direction"),
        )
        if has_converged:
            return state.select(key, "solution")
    raise ArithmeticError(f"no solution within {max_steps} steps")
