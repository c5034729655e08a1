"""Weighted least squares for a few features, using sufficient statistics from one aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.scaling.joins import Lookup
from spotwatt.sources.scratch import materialize

# Ridge penalty: shrinks shared coefficients towards zero, and per-kind ones towards the shared set.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a lookup table of coefficients for each ``kind`` seen in training.

    Unseen kinds fall back to the ``shared`` coefficients, which are fitted on all rows.
    """

    features: Sequence[str]
    shared: np.ndarray
    by_kind: Lookup | None = None

    @classmethod
    def untrained(cls, features: Sequence[str]) -> LinearModel:
        """Return a model that always predicts zero."""
        return cls(features, np.zeros(len(features)))

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> LinearModel:
        """Regress ``label`` on ``features``. Rows also need a ``weight`` and non-null ``kind``."""
        terms = [*features, "label"]
        pairs = zip(*np.triu_indices(len(terms)))
        sums = {
            f"s_{i}_{j}": f"sum(weight * {terms[i]} * {terms[j]})" for i, j in pairs
        }
        by_kind = materialize(
            df.groupBy("kind").agg(*(F.expr(f"{sums[s]} {s}") for s in sums))
        )
        totals = by_kind.groupBy().sum(*sums).first()
        if totals[0] is None:
            return cls.untrained(features)
        [shared] = _solve_coefficients(np.array([totals]), np.zeros(len(features)))

        def solve_per_kind(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coefs = _solve_coefficients(np.column_stack(batch.columns[1:]), shared)
                yield pa.record_batch(
                    {"kind": batch["kind"], "coefficients": coefs.tolist()}
                )

        kind_coefs = by_kind.mapInArrow(
            solve_per_kind, "kind string, coefficients array<double>"
        )
        return cls(features, shared, Lookup(kind_coefs, ["kind"]))

    def add_estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column with the predicted label."""
        coefficients = F.lit(self.shared)
        if self.by_kind is not None:
            df = self.by_kind.attach_to(df, "left")
            coefficients = F.coalesce("coefficients", coefficients)
        products = (
            f"coefficients[{i}] * {name}" for i, name in enumerate(self.features)
        )
        with_coefs = df.withColumn("coefficients", coefficients)
        return with_coefs.withColumn("estimate", F.expr(" + ".join(products))).drop(
            "coefficients"
        )


def _solve_coefficients(sums: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Solve a ridge regression for each row of ``sums``, the upper triangle of a moment matrix."""
    n_features = len(prior)
    row, column = np.triu_indices(n_features + 1)
    moments = np.zeros((len(sums), n_features + 1, n_features + 1))
    moments[:, row, column] = moments[:, column, row] = sums
    gram = moments[:, :-1, :-1] + SHRINKAGE * np.eye(n_features)
    return np.linalg.solve(gram, moments[:, :-1, -1:] + SHRINKAGE * prior[:, None])[
        ..., 0
    ]
