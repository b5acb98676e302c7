"""Sums over feature vectors that merge in any order, and models that need nothing else.

One pass adds up counts, features and products of features per group; each task
sends one row per group.  Principal components and linear classifiers follow
from these sums, so neither grows with the number of vectors after that pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variances below this count as none.
NO_VARIANCE = 1e-9


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def vector_centre(vectors: DataFrame, size: int) -> np.ndarray:
    """Mean of each feature over all vectors; sums are taken around it to keep their digits."""
    row = vectors.agg(*(F.avg(F.col("features")[i]) for i in range(size))).first()
    return np.array([x or 0.0 for x in row], np.float64)


def moment_sums(vectors: DataFrame, by: Sequence[str], centre: np.ndarray) -> DataFrame:
    """Per group of long keys one array: the count, the sums of all features and those of all their products."""
    by = list(by)
    keys = [T.StructField(c, T.LongType()) for c in by]
    width = 1 + len(centre) + len(centre) ** 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("features")) - centre
            groups, of = np.unique(np.stack([batch.column(c).to_numpy() for c in by], axis=1), axis=0, return_inverse=True)
            for i, group in enumerate(map(tuple, groups.tolist())):
                own = x[of.ravel() == i]
                sums.setdefault(group, np.zeros(width))
                sums[group] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        if sums:
            yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.int64()) for k in zip(*sums)),
                                              pa.array([s.tolist() for s in sums.values()])], [*by, "sums"])

    parts = vectors.select(*by, "features").mapInArrow(add_up, T.StructType([*keys, T.StructField(
        "sums", T.ArrayType(T.DoubleType()))]))
    return parts.select(*by, F.posexplode("sums").alias("at", "value")).groupBy(*by, "at").agg(F.sum("value").alias("value")) \
        .groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("sums"))


def _split(sums: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    return sums[0], sums[1:size + 1], sums[size + 1:].reshape(size, size)


def principal_components(vectors: DataFrame, size: int, by: str = "device_id") -> DataFrame:
    """Principal components of the standardised features of each group, greatest variance first.

    A feature that is constant within a group is 0 there and adds no variance.
    One row per group and component: n, variance, share and cumulative_share
    of all variance (null if there is none), and loadings of unit length.
    """
    centre = vector_centre(vectors, size)
    constant = vectors.groupBy(by).agg(F.array(*(F.min(F.col("features")[i]) == F.max(F.col("features")[i])
                                                 for i in range(size))).alias("constant"))
    schema = f"{by} long, component int, n long, variance double, share double, cumulative_share double, " \
             "loadings array<double>"

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, sums, still in zip(frame[by], frame["sums"], frame["constant"]):
                n, total, products = _split(np.asarray(sums), size)
                mean, moves = total / n, ~np.asarray(still, bool)
                covariance = products / n - np.outer(mean, mean)
                scale = np.where(moves, np.sqrt(np.maximum(np.diag(covariance), 0)), 0)
                scale = np.divide(1, scale, out=np.zeros(size), where=scale > 0)
                standard = covariance * np.outer(scale, scale)
                np.fill_diagonal(standard, scale > 0)
                variance, loadings = np.linalg.eigh(standard)
                variance = np.where(variance[::-1] < NO_VARIANCE, 0, variance[::-1])
                share = variance / variance.sum() if variance.any() else np.full(size, None)
                yield pd.DataFrame({by: group, "component": np.arange(1, size + 1), "n": int(n), "variance": variance,
                                    "share": share, "cumulative_share": np.cumsum(share) if variance.any() else share,
                                    "loadings": loadings.T[::-1].tolist()})

    return moment_sums(vectors, [by], centre).join(constant, by).mapInPandas(solve, schema)


def _linear_model(n: np.ndarray, total: np.ndarray, products: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets per class of linear discriminants with one covariance for all classes."""
    mean = total / n[:, None]
    within = (products.sum(axis=0) - (mean.T * n) @ mean) / n.sum()
    scale = np.sqrt(np.maximum(np.diag(within), 0))
    scale = np.divide(1, scale, out=np.zeros(len(scale)), where=scale > 0)
    standard = within * np.outer(scale, scale) + ridge * np.eye(len(scale))
    weights = np.linalg.solve(standard, (mean * scale).T) * scale[:, None]
    return weights, np.log(n / n.sum()) - (mean.T * weights).sum(axis=0) / 2


def classify_held_out(vectors: DataFrame, size: int, label: str = "activity", fold: str = "fold",
                      ridge: float = 0.01) -> DataFrame:
    """``vectors`` with the class that a model of all other folds gives each, and those folds' most frequent class.

    The models are linear discriminants.  The sums of all folds but one are
    those of all vectors less its own, so every model comes from one pass.
    ``predicted`` and ``baseline`` are null where no other fold has vectors.
    """
    centre = vector_centre(vectors, size)
    rows = moment_sums(vectors.withColumn("_fold", F.col(fold).cast("long")), ["_fold", label], centre).collect()
    folds, classes = (sorted({r[c] for r in rows}) for c in ("_fold", label))
    sums = np.zeros((len(folds), len(classes), 1 + size + size * size))
    for r in rows:
        sums[folds.index(r["_fold"]), classes.index(r[label])] = r["sums"]
    models = {}
    for i, held in enumerate(folds):
        other = np.delete(sums, i, axis=0).sum(axis=0)
        seen = other[:, 0] > 0
        if seen.any():
            known, n = np.array(classes)[seen], other[seen, 0]
            model = _linear_model(n, other[seen, 1:size + 1], other[seen, size + 1:].reshape(-1, size, size), ridge)
            models[held] = known, int(known[n.argmax()]), *model
    schema = T.StructType([*vectors.schema, T.StructField("predicted", T.LongType()), T.StructField("baseline", T.LongType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(fold).to_numpy()
            predicted, baseline = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            x = _matrix(batch.column("features")) - centre if len(batch) else None
            for held, (known, most, weights, offset) in models.items():
                own = of == held
                if own.any():
                    predicted[own] = known[(x[own] @ weights + offset).argmax(axis=1)]
                    baseline[own] = most
            none = ~np.isin(of, list(models))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(predicted, mask=none), pa.array(baseline, mask=none)],
                                             schema.names)

    return vectors.mapInArrow(predict, schema)
