"""Estimate each area's price sensitivity to production with an outlier-robust regression.

The fit minimizes the Huber loss, which is quadratic for small residuals and linear for large ones,
using iteratively reweighted least squares (IRLS). The loss is convex and decreases with each
iteration, so the fit converges to its minimum.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spotwatt.functions.columns import all_not_null

# A fit has converged when an iteration reduces the loss by no more than this fraction.
CONVERGENCE_TOLERANCE = 1e-10

FIT_SCHEMA = "area string, n_hours bigint, intercept double, slope double, loss double"


def price_sensitivity(
    hourly: DataFrame, threshold: float = 10.0, min_hours: int = 10
) -> DataFrame:
    """Regress price on production for each area in the output of ``aggregate_by_area_hour``.

    Areas with constant production or fewer than ``min_hours`` observations are skipped. Residuals
    beyond ``threshold`` EUR are penalized linearly. An area has one observation per hour regardless
    of its record count (140 kB a year), so it can be fitted within a single task.
    """

    def fit_area(series: pa.Table) -> pa.Table:
        x = series["production"].to_numpy()
        y = series["price"].to_numpy()
        if len(series) < min_hours or x.min() == x.max():
            return pa.table({})
        fit = fit_huber_line(x, y, threshold)
        return pa.Table.from_pylist(
            [{"area": series["area"][0], "n_hours": len(series), **fit}]
        )

    valid = hourly.where(all_not_null("price", "production")).select(
        "area", "production", "price"
    )
    return valid.groupBy("area").applyInArrow(fit_area, FIT_SCHEMA)


def fit_huber_line(x: np.ndarray, y: np.ndarray, threshold: float) -> dict[str, float]:
    """Fit a Huber regression to a series; return its ``intercept``, ``slope`` and mean ``loss``."""
    weights, previous_loss = np.ones(len(x)), np.inf
    while True:
        x_mean = weights @ x / weights.sum()
        y_mean = weights @ y / weights.sum()
        weighted_dx = weights * (x - x_mean)
        slope = weighted_dx @ (y - y_mean) / (weighted_dx @ (x - x_mean))
        abs_residuals = np.abs(y - y_mean - slope * (x - x_mean))
        clipped = np.minimum(abs_residuals, threshold)
        loss = np.mean(clipped * (abs_residuals - clipped / 2))
        if not loss < previous_loss * (1 - CONVERGENCE_TOLERANCE):
            return {"intercept": y_mean - slope * x_mean, "slope": slope, "loss": loss}
        weights = threshold / np.maximum(abs_residuals, threshold)
        previous_loss = loss
