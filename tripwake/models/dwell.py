"""Linear regression of stop dwell time on boardings, alightings and lift uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tripwake.operators.visits import MAX_COUNT, visits

MAX_DWELL_SECONDS = 300

# A term that is collinear with earlier terms within this relative tolerance gets coefficient 0.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> DataFrame:
    """Fit ordinary least squares and return the `coefficient` of each `term`, with `n` and `rmse`.

    One aggregation builds the normal equations as a single row, and Gauss-Jordan elimination runs
    as a series of projections. The target's diagonal entry ends up as the residual sum of squares.
    """
    columns = [*terms, target]
    indices, n_terms = range(len(columns)), len(terms)
    moments = df.agg(
        count("*").alias("n"),
        *(
            expr(f"sum(double({columns[i]}) * {columns[j]}) AS m{i}_{j}")
            for i in indices
            for j in indices
        ),
    ).where("n > 0")
    equations = moments.selectExpr(
        "*", f"array({', '.join(f'm{k}_{k}' for k in indices)}) AS scale"
    )
    for k in range(n_terms):

        def build_elimination_expr(i: int, j: int, k: int = k) -> str:
            pivot_row = f"if(m{k}_{k} > {_COLLINEARITY_TOLERANCE} * scale[{k}], m{k}_{j} / m{k}_{k}, 0)"
            return pivot_row if i == k else f"m{i}_{j} - m{i}_{k} * {pivot_row}"

        equations = equations.selectExpr(
            "n",
            "scale",
            *(
                f"{build_elimination_expr(i, j)} AS m{i}_{j}"
                for i in indices
                for j in indices
            ),
        )
    solution = ", ".join(f"'{term}', m{i}_{n_terms}" for i, term in enumerate(terms))
    return equations.selectExpr(
        f"stack({n_terms}, {solution}) AS (term, coefficient)",
        "n",
        f"sqrt(greatest(m{n_terms}_{n_terms}, 0) / n) AS rmse",
    )


def fit_dwell_model(stop_visits: DataFrame) -> DataFrame:
    """Estimate dwell seconds per stop and per rider or lift use, from visits with valid counts."""
    count_columns = ("ons", "offs", "lift")
    range_checks = [f"{name} BETWEEN 0 AND {MAX_COUNT}" for name in count_columns]
    valid_visits = (
        visits(stop_visits, "dwell", *count_columns)
        .where(
            " AND ".join([f"dwell BETWEEN 1 AND {MAX_DWELL_SECONDS}", *range_checks])
        )
        .withColumn("intercept", lit(1))
    )
    return fit_least_squares(
        valid_visits, ["intercept", *count_columns], "dwell"
    ).withColumnRenamed("n", "n_visits")
