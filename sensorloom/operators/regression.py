"""Per-series linear regression implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    isnotnull,
    lit,
    try_divide,
    var_pop,
    when,
)


def with_linear_fit(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
    *,
    trains: Column | None = None,
    shrinkage: float = 0.0,
) -> DataFrame:
    """Fit each series by least squares; add ``intercept``, ``<feature>_weight`` and ``fitted``.

    Training rows are those that have a non-null target and satisfy ``trains``. Features must not
    be null. ``shrinkage`` is a ridge penalty on standardised features. Constant features get zero
    weight. Each series is a single window partition, so the input should have one row per period.
    """
    series_window = Window.partitionBy(*keys)
    is_training_row = (
        isnotnull(target_col) if trains is None else isnotnull(target_col) & trains
    )
    terms = [when(is_training_row, col(name)) for name in (*feature_cols, target_col)]
    num_features = len(feature_cols)

    moments = {
        f"_mean_{row}": avg(term).over(series_window) for row, term in enumerate(terms)
    }
    for row in range(num_features):
        moments[_matrix_column_name(row, row)] = var_pop(terms[row]).over(
            series_window
        ) * (1 + shrinkage)
        for column in range(row + 1, num_features + 1):
            moments[_matrix_column_name(row, column)] = covar_pop(
                terms[row], terms[column]
            ).over(series_window)
    lower_triangle = {
        _matrix_column_name(j, i): col(_matrix_column_name(i, j))
        for i, j in combinations(range(num_features), 2)
    }
    solved_df = _solve_normal_equations(
        df.withColumns(moments).withColumns(lower_triangle), num_features
    )

    weights = [
        col(_matrix_column_name(row, num_features)) for row in range(num_features)
    ]
    mean_contribution = sum(
        weight * col(f"_mean_{row}") for row, weight in enumerate(weights)
    )
    intercept = col(f"_mean_{num_features}") - mean_contribution
    fitted = intercept + sum(
        weight * col(name) for weight, name in zip(weights, feature_cols)
    )
    return solved_df.select(
        *df.columns,
        intercept.alias("intercept"),
        *(
            weight.alias(f"{name}_weight")
            for weight, name in zip(weights, feature_cols)
        ),
        fitted.alias("fitted"),
    )


def _matrix_column_name(row: int, column: int) -> str:
    return f"_entry_{row}_{column}"


def _solve_normal_equations(matrix_df: DataFrame, num_features: int) -> DataFrame:
    """Solve the normal equations by Gauss-Jordan elimination, leaving weights in the last column."""
    for pivot in range(num_features):
        updates = {}
        for column in range(pivot + 1, num_features + 1):
            ratio = try_divide(
                _matrix_column_name(pivot, column), _matrix_column_name(pivot, pivot)
            )
            scaled = coalesce(ratio, lit(0.0))
            for row in range(num_features):
                reduced = (
                    col(_matrix_column_name(row, column))
                    - col(_matrix_column_name(row, pivot)) * scaled
                )
                updates[_matrix_column_name(row, column)] = (
                    scaled if row == pivot else reduced
                )
        matrix_df = matrix_df.withColumns(updates)
    return matrix_df
