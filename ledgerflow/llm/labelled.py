"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import dimension

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRAINS = 1_000_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    id_column: str = "doc_id", text_column: str = "text"
                    ) -> tuple[list[str], np.ndarray]:
    """About ``per_class`` whole texts of each class with their labels, chosen by the id's hash.

    Null labels don't count and null texts are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(
        id_column, F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0)
    for value, count in sizes.items():
        share = F.when(F.col("label") == value,
                       int(_GRAINS * min(1.0, per_class / count)) + 1).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(_GRAINS)) < share)
    rows = (documents.select(id_column, F.col(text_column).alias("text"))
            .where(F.col("text").isNotNull()).join(dimension(chosen), id_column)
            .orderBy(id_column).select("text", "label").toArrow())
    return rows.column("text").to_pylist(), rows.column("label").to_numpy().astype(np.int64)


def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's smoothed targets)."""
    positive, negative = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights - np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])
