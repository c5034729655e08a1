"""Cluster days into market conditions with k-means instead of fixed rules.

Price spikes make k-means sensitive to initialisation: a centroid placed on a single outlier day is
wasted. Many initialisations therefore run in parallel, and each pass over the data updates all runs.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.columns import all_not_null
from spotwatt.functions.numbers import stable_mean
from spotwatt.functions.times import utc_date
from spotwatt.sources.scratch import materialize

FEATURES = ("avg_price", "price_range", "avg_production")

N_INIT = 24
# Lloyd's algorithm stops when no run reduces its cost by more than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


def cluster_market_days(
    hourly: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the area-days of ``aggregate_by_area_hour`` by price, price range and production.

    Only hours with both measures are used. The three features are standardised so that none
    dominates because of its unit. Clusters are numbered by ascending average price.
    """
    daily = materialize(
        hourly.where(all_not_null("price", "production"))
        .groupBy("area", utc_date("hour_utc").alias("date"))
        .agg(
            stable_mean("price").alias("avg_price"),
            (F.max("price") - F.min("price")).alias("price_range"),
            stable_mean("production").alias("avg_production"),
        )
    )
    # Skip mean-centring: it does not affect distances, and an extreme mean would lose precision.
    stddevs = zip(FEATURES, daily.agg(*map(F.stddev_pop, FEATURES)).first())
    features = [
        F.col(name) / std for name, std in stddevs if std and math.isfinite(std)
    ]
    if not features:
        return daily.withColumn("cluster", F.lit(0))

    centroids = _init_centroids(daily, features, n_clusters, seed)
    costs = np.full(N_INIT, np.inf)
    active = np.arange(N_INIT)
    while len(active):
        previous_costs = costs[active]
        centroids[active], costs[active] = _lloyd_step(
            daily, features, centroids[active]
        )
        active = active[costs[active] < previous_costs * (1 - CONVERGENCE_TOLERANCE)]
    best_centroids = np.unique(centroids[costs.argmin()], axis=0)
    return _assign_clusters(daily, features, best_centroids[None]).select(
        *daily.columns, "cluster"
    )


def _assign_clusters(
    daily: DataFrame, features: list[Column], centroids: np.ndarray
) -> DataFrame:
    """Return each day's nearest ``cluster`` and squared ``distance``, once per run (``start``)."""
    runs = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    deltas_by_cluster = (
        [value - F.col("centres")[cluster][axis] for axis, value in enumerate(features)]
        for cluster in range(centroids.shape[1])
    )
    distances = F.array(
        *(sum(delta * delta for delta in deltas) for deltas in deltas_by_cluster)
    )
    return (
        daily.select("*", F.posexplode(runs).alias("start", "centres"))
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "cluster",
            (F.array_position("distances", F.col("distance")) - 1).cast("int"),
        )
    )


def _init_centroids(
    daily: DataFrame, features: list[Column], n_clusters: int, seed: int
) -> np.ndarray:
    """Initialise with k-means++: each pass samples a day per run, weighted by squared distance."""
    centroids = np.zeros((N_INIT, n_clusters, len(features)))
    for n_chosen in range(n_clusters):
        row_hash = F.xxhash64("area", "date", "start", F.lit(n_chosen), F.lit(seed))
        exp_variate = -F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52)
        weight = F.col("distance") if n_chosen else F.lit(1.0)
        by_run = _assign_clusters(
            daily, features, centroids[:, : max(n_chosen, 1)]
        ).groupBy("start")
        for run, sample in by_run.agg(
            F.max_by(F.array(*features), weight / exp_variate)
        ).collect():
            centroids[run, n_chosen] = sample
    return centroids


def _lloyd_step(
    daily: DataFrame, features: list[Column], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids updated to their cluster means, and each run's pre-update cost."""
    new_centroids = centroids.copy()
    costs = np.zeros(len(centroids))
    clusters = _assign_clusters(daily, features, centroids).groupBy("start", "cluster")
    summaries = clusters.agg(
        F.array(*map(F.avg, features)), F.sum("distance")
    ).collect()
    for run, cluster, mean, cost in sorted(summaries):
        new_centroids[run, cluster] = mean
        costs[run] += cost
    return new_centroids, costs
