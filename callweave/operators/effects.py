"""Decompose ratings into a global mean, row effects and column effects.

The effects minimise the squared error plus an L2 penalty weighted by ``shrinkage``. The fit needs
only the count and total of each cell. The normal equations are solved by the conjugate gradient
method with a Jacobi (diagonal) preconditioner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from callweave.operators.skew import HotKeys
from callweave.workspace import written

_TOLERANCE = 1e-22
_MAX_STEPS = 10_000


def fit_row_effects(cells: DataFrame, shrinkage: float) -> DataFrame:
    """Return ``count``, ``total`` and ``adjusted_mean`` (global mean plus row effect) per ``row``.

    ``cells`` has one ``count`` and ``total`` per ``row`` and ``column`` and is scanned repeatedly.
    """
    global_mean = lit(cells.selectExpr("sum(total) / sum(count)").first()[0]).cast(
        "double"
    )
    # Prefix the row and column keys so that they can share a single vector of unknowns.
    centred_cells = cells.select(
        concat(lit("r"), col("row").cast("string")).alias("row"),
        concat(lit("c"), col("column").cast("string")).alias("column"),
        col("count").cast("double"),
        (col("total") - col("count") * global_mean).alias("excess"),
    )
    totals = cells.groupBy("row").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")
    )
    join_condition = col("unknown") == concat(lit("r"), col("row").cast("string"))
    return totals.join(
        _solve_conjugate_gradient(centred_cells, shrinkage), join_condition
    ).select(*totals.columns, (global_mean + col("effect")).alias("adjusted_mean"))


def _solve_conjugate_gradient(cells: DataFrame, shrinkage: float) -> DataFrame:
    """Solve the normal equations with the preconditioned conjugate gradient method.

    Both inner products are computed together (Chronopoulos and Gear, 1989), so each iteration
    runs as a single job.
    """
    off_diagonal = cells.selectExpr(
        "stack(2, row, column, column, row) AS (unknown, other)", "count", "excess"
    )
    hot_keys = HotKeys(off_diagonal, ["other"])
    off_diagonal = written(hot_keys.slice(off_diagonal).drop("hot_rows"))
    state = written(
        off_diagonal.groupBy("unknown")
        .agg(
            (F.sum("count") + shrinkage).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS image")
    )
    residual = col("residual")
    matvec = col("pull")
    precond_residual = residual / col("diagonal")
    initial_error = prev_error = prev_alpha = None
    for _ in range(_MAX_STEPS):
        vector = hot_keys.replicate(
            state.select(col("unknown").alias("other"), precond_residual.alias("guess"))
        )
        joined_df = off_diagonal.join(vector, ["other", "slice_no"])
        matvec_terms = state.withColumn("pull", residual).unionByName(
            joined_df.selectExpr("unknown", "count * guess AS pull"),
            allowMissingColumns=True,
        )
        sum_exprs = [F.sum(name).alias(name) for name in matvec_terms.columns[1:]]
        observation = Observation()
        metrics = F.sum(precond_residual * residual).alias("error"), F.sum(
            precond_residual * matvec
        ).alias("curvature")
        state = written(
            matvec_terms.groupBy("unknown")
            .agg(*sum_exprs)
            .observe(observation, *metrics)
        )
        error = observation.get["error"] or 0.0
        curvature = observation.get["curvature"]
        initial_error = initial_error or error
        if error <= _TOLERANCE * initial_error:
            return state.select("unknown", "effect")
        beta = error / prev_error if prev_error else 0.0
        alpha = error / (curvature - (beta * error / prev_alpha if prev_alpha else 0.0))
        direction = precond_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": direction_matvec,
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
        prev_error, prev_alpha = error, alpha
    raise ArithmeticError("The effects did not converge.")
