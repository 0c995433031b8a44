"""Ordinary least squares with standard errors, for many targets at once.

The first pass finds means and ranges, the second sums the products of centred columns: each task
reduces its rows to one small matrix, and these are added up on executors. What reaches the driver
depends on the number of columns alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns count as dependent if their correlation matrix has an eigenvalue below this.
DEPENDENT = 1e-10


def _products(rows: DataFrame, columns: Sequence[str], means: np.ndarray) -> np.ndarray:
    """Sums of the products of every two centred columns."""
    width = len(columns)

    def reduce(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for part in parts:
            centred = part.to_numpy(dtype=np.float64) - means
            total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = rows.select(*columns).mapInPandas(reduce, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy().reshape(width, width)


def fit_least_squares(rows: DataFrame, explaining: Sequence[str], targets: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray] | tuple[int, None, None]:
    """``(n, coefficients, standard_errors)``, both [explaining, target], of fits with an intercept.

    Both are None if there are no more rows than coefficients or the explaining columns and the intercept
    are linearly dependent. The residual variance is taken over ``n`` less the number of coefficients.
    Cells must not be null. ``rows`` is read twice.
    """
    columns, k = [*explaining, *targets], len(explaining)
    aggregates = [f(F.col(c).cast("double")).alias(f"{f.__name__}_{i}") for f in (F.avg, F.min, F.max) for i, c in enumerate(columns)]
    n, *stats = rows.agg(F.count("*"), *aggregates).first()
    if n <= k + 1:
        return n, None, None
    means, least, greatest = np.array(stats, dtype=float).reshape(3, -1)
    if (least == greatest)[:k].any():
        return n, None, None
    products = _products(rows, columns, means)
    # Columns of very different size are brought to one scale first.
    scale = np.sqrt(np.diag(products)[:k])
    correlation = products[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < DEPENDENT:
        return n, None, None
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    coefficients = inverse @ products[:k, k:]
    residual = np.diag(products)[k:] - np.sum(coefficients * products[:k, k:], axis=0)
    variance = np.maximum(residual, 0.0) / (n - k - 1)
    return n, coefficients, np.sqrt(np.outer(np.diag(inverse), variance))
