"""Least squares with two sets of levels, from totals that Spark adds up per combination of levels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def solve(cells: pd.DataFrame) -> tuple[float | None, float | None]:
    """Effect and standard error from the totals of each cell: n, d (flagged rows), y, dy and yy.

    The larger set of levels (``inner``) is taken out by subtracting each level's means; what is left are a few
    equations for the other set and the effect. Nones where the rows don't determine the effect.
    """
    outer = pd.get_dummies(cells["outer"]).to_numpy(float)
    inner = cells["inner"].astype("category").cat.codes.to_numpy()
    n, d, y = (cells[c].to_numpy(float) for c in ("n", "d", "y"))
    # Totals of each variable (levels, flag, value) by inner level, and of their products over all rows.
    by_cell = np.column_stack([outer * n[:, None], d, y])
    sums = np.zeros((inner.max() + 1, by_cell.shape[1]))
    np.add.at(sums, inner, by_cell)
    size = np.bincount(inner, weights=n)
    k = outer.shape[1]
    products = np.zeros((k + 2, k + 2))
    products[:k, :k] = np.diag(outer.T @ n)
    products[:k, k] = products[k, :k] = outer.T @ d
    products[:k, k + 1] = products[k + 1, :k] = outer.T @ y
    products[k, k], products[k, k + 1], products[k + 1, k + 1] = d.sum(), cells["dy"].sum(), cells["yy"].sum()
    products[k + 1, k] = products[k, k + 1]
    within = products - sums.T @ (sums / size[:, None])
    levels = np.linalg.pinv(within[:k, :k], rcond=TOLERANCE, hermitian=True)
    left = within[k:, k:] - within[k:, :k] @ levels @ within[:k, k:]
    if left[0, 0] <= TOLERANCE * max(1.0, d.sum()):
        return None, None
    effect = left[0, 1] / left[0, 0]
    free = n.sum() - len(size) - np.linalg.matrix_rank(within[:k, :k], tol=TOLERANCE * n.sum(), hermitian=True) - 1
    error = max(left[1, 1] - effect * left[0, 1], 0.0)
    return float(effect), float(np.sqrt(error / free / left[0, 0])) if free > 0 else None


def adjusted_effect(rows: DataFrame) -> DataFrame:
    """For each ``measure``: days, flagged days, and what ``flag`` adds to ``value`` beside levels ``outer`` and ``inner``."""
    flag, value = F.col("flag").cast("double"), F.col("value").cast("double")
    cells = rows.groupBy("measure", "outer", "inner").agg(
        F.count("*").alias("n"), F.sum(flag).alias("d"), F.sum(value).alias("y"), F.sum(flag * value).alias("dy"), F.var_pop(value).alias("spread")
    )

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        # Values are taken from their mean, which changes no effect and keeps the sums of squares exact.
        n, y = cells["n"], cells["y"]
        mean = y.sum() / n.sum()
        centred = cells.assign(y=y - mean * n, dy=cells["dy"] - mean * cells["d"], yy=n * cells["spread"] + n * (y / n - mean) ** 2)
        effect, error = solve(centred)
        found = [(cells["measure"][0], int(cells["n"].sum()), int(cells["d"].sum()), effect, error)]
        return pd.DataFrame(found, columns=["measure", "days", "flagged_days", "effect", "std_error"])

    return cells.groupBy("measure").applyInPandas(run, "measure string, days long, flagged_days long, effect double, std_error double")
