"""Separate area price levels from day effects so that areas can be compared fairly.

The two-way fixed effects model ``price = area level + day effect`` is fitted by least squares.
Given the day effects, each level is a simple mean, so the levels can be eliminated from the normal
equations. The reduced system has one unknown per calendar day regardless of the number of areas,
and is solved by preconditioned conjugate gradients. Prices are grouped by area once; each iteration
then reads only the distinct sets of days that areas cover, and shuffles one value per day and task.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.scaling.components import find_connected_components
from spotwatt.sources.scratch import materialize

# Convergence tolerance for the residual norm, relative to the largest daily sum of absolute prices.
TOLERANCE = 1e-13


def adjusted_prices(daily: DataFrame) -> DataFrame:
    """Return each area's mean of ``daily_prices``, both raw and adjusted for day effects.

    Day effects have zero mean within each connected component of days linked by shared areas.
    """
    cells = F.sort_array(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "avg_price"))
    )
    areas = daily.groupBy("area").agg(
        cells.alias("cells"), F.avg("avg_price").alias("raw_price")
    )
    areas = materialize(areas)
    coverage = materialize(areas.groupBy(F.col("cells.day").alias("days")).count())
    edges = coverage.select(
        F.explode("days").alias("day"), F.array_min("days").alias("first")
    )
    price = F.col("avg_price")
    by_day = (
        areas.select("raw_price", F.inline("cells"))
        .groupBy("day")
        .agg(F.count("*"), F.sum(price - F.col("raw_price")), F.sum(F.abs(price)))
        .join(find_connected_components(edges).toDF("day", "root"), "day", "left")
        .withColumn("root", F.coalesce("root", "day"))
    )
    days, n_areas, rhs, abs_sums, roots = map(
        np.asarray, by_day.toArrow().sort_by("day").columns
    )
    component = np.unique(roots, return_inverse=True)[1]

    def center(values: np.ndarray) -> np.ndarray:
        return (
            values
            - (np.bincount(component, values) / np.bincount(component))[component]
        )

    def mean_over_days(area_days: Column, values: np.ndarray) -> Column:
        first_day = int(days[0]) if len(days) else 0
        values_json = json.dumps(np.bincount(days - first_day, values).tolist())
        lookup = F.from_json(F.lit(values_json), "array<double>")
        total = F.aggregate(
            area_days, F.lit(0.0), lambda acc, day: acc + lookup[day - first_day]
        )
        return total / F.size(area_days)

    def matvec(x: np.ndarray) -> np.ndarray:
        shares = coverage.withColumn(
            "share", F.col("count") * mean_over_days(F.col("days"), x)
        )
        day_totals = (
            shares.withColumn("day", F.explode("days")).groupBy("day").sum("share")
        )
        return n_areas * x - day_totals.toArrow().sort_by("day")[1].to_numpy()

    scale = abs_sums.max(initial=0) or 1.0
    effects = scale * _conjugate_gradients(matvec, rhs / scale, n_areas, center)
    return areas.select(
        "area",
        F.size("cells").cast("bigint").alias("n_days"),
        "raw_price",
        (F.col("raw_price") - mean_over_days(F.col("cells.day"), effects)).alias(
            "adjusted_price"
        ),
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    center: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a centered ``x``, using ``diagonal`` as the preconditioner."""
    solution, direction = np.zeros((2, len(rhs)))
    residual, previous_rho = center(rhs), 1.0
    while np.linalg.norm(residual) > TOLERANCE:
        preconditioned = center(residual / diagonal)
        rho = residual @ preconditioned
        direction = preconditioned + rho / previous_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual = center(residual - step_size * product)
        previous_rho = rho
    return solution
