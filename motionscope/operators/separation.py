"""How well features separate classes: Fisher scores and ReliefF weights.

ReliefF looks at the nearest vectors of every class around each vector.  These
are found without comparing all pairs: the vectors of a large class are cut
into leaves by a tree of near-median splits, and a vector is compared with one
leaf of each class.  Leaves overlap, so that neighbours just across a split are
met too.  Classes that fit into one leaf are compared whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionscope.operators.joins import join_small
from motionscope.operators.materialize import checkpoint_small
from motionscope.operators.moments import _matrix

NEIGHBOURS = 10
LEAF_VECTORS = 2000
# A tree is fitted to about this many vectors of a class; all vectors are then dealt to its leaves.
TREE_SAMPLE = 50_000
# Share of a node's vectors around the median that go to both sides.
OVERLAP = 0.3
# Vectors compared with a leaf in one task, and those compared at once.
BLOCK_VECTORS = 20_000
STEP_VECTORS = 500


def _grow(x: np.ndarray, most: float, least: int) -> list | None:
    """Nested splits [axis, low, at, high, left, right] of ``x``; None is a leaf.

    Nodes of up to ``most`` vectors stay whole, as do those that no split
    parts into two sides of at least ``least`` vectors and a quarter of all.
    """
    if len(x) <= most:
        return None
    low, at, high = np.quantile(x, [0.5 - OVERLAP / 2, 0.5, 0.5 + OVERLAP / 2], axis=0)
    below = (x < at).sum(axis=0)
    fair = np.minimum(below, len(x) - below) >= max(least, len(x) / 4)
    if not fair.any():
        return None
    axis = int(np.where(fair, x.std(axis=0), -1).argmax())
    sides = x[x[:, axis] < high[axis]], x[x[:, axis] >= low[axis]]
    if max(map(len, sides)) == len(x):
        return None
    return [axis, low[axis], at[axis], high[axis], *(_grow(side, most, least) for side in sides)]


def _leaves(tree: list | None, x: np.ndarray, rows: np.ndarray, overlap: bool, leaf: str = "") -> Iterator[tuple[str, np.ndarray]]:
    """The rows of ``x`` in each leaf, named by its path; with ``overlap`` a row may lie in several."""
    if tree is None:
        yield leaf, rows
        return
    axis, low, at, high, left, right = tree
    value = x[rows, axis]
    yield from _leaves(left, x, rows[value < (high if overlap else at)], overlap, leaf + "0")
    yield from _leaves(right, x, rows[value >= (low if overlap else at)], overlap, leaf + "1")


def _distance_sums(x: np.ndarray, weight: np.ndarray, others: np.ndarray, neighbours: int, same: bool) -> np.ndarray:
    """Weighted sum over ``x`` of the mean distance per feature to the nearest of ``others``.

    With ``same`` the others hold a copy of each vector, which isn't its own neighbour.
    """
    total, take = np.zeros(x.shape[1]), min(neighbours + same, len(others))
    if take <= same:
        return total
    for start in range(0, len(x), STEP_VECTORS):
        part = x[start:start + STEP_VECTORS]
        far = np.zeros((len(part), len(others)))
        for axis in range(x.shape[1]):
            far += np.abs(part[:, axis, None] - others[None, :, axis])
        near = np.argpartition(far, take - 1, axis=1)[:, :take]
        # The vector's own copy has no distance, so it adds nothing to the sum.
        apart = np.abs(part[:, None, :] - others[near]).sum(axis=1) / (take - same)
        total += weight[start:start + STEP_VECTORS] @ apart
    return total


def _trees(distinct: DataFrame, sizes: dict, by: str, label: str, leaf: int, neighbours: int) -> dict:
    """Splits of each class with more than ``leaf`` vectors, fitted to a sample of bounded size."""
    large = [(group, own, held, min(1.0, TREE_SAMPLE / held)) for (group, own), (_, held) in sizes.items() if held > leaf]
    if not large:
        return {}
    shares = distinct.sparkSession.createDataFrame(large, f"{by} long, {label} long, held long, share double")
    chosen = F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = join_small(distinct, shares, [by, label]).where(chosen)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        most = leaf * len(frame) / frame["held"].iloc[0]
        tree = _grow(np.stack(frame["features"]), most, neighbours + 1)
        return pd.DataFrame({by: frame[by].iloc[:1], label: frame[label].iloc[:1], "tree": [json.dumps(tree)]})

    fitted = sample.groupBy(by, label).applyInPandas(fit, f"{by} long, {label} long, tree string")
    return {(r[by], r[label]): json.loads(r["tree"]) for r in fitted.collect()}


def relief_weights(scaled: DataFrame, size: int, by: str, label: str, neighbours: int = NEIGHBOURS,
                   leaf: int = LEAF_VECTORS) -> DataFrame:
    """ReliefF weight of each of ``size`` features per group: by, at (the feature's position), relieff_weight.

    ``scaled`` holds ``features`` from 0 to 1.  Equal vectors of a class are
    counted and compared once; of their copies only as many are kept as can be
    neighbours.  In classes of more than ``leaf`` different vectors a few
    neighbours may be missed for slightly farther ones.
    """
    distinct = checkpoint_small(scaled.groupBy(by, label, "features").agg(F.count(F.lit(1)).alias("m")), "distinct-vectors")
    # One row per group and class, as small as the result.
    sizes = {(r[by], r[label]): (r["n"], r["held"]) for r in
             distinct.groupBy(by, label).agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("held")).collect()}
    trees = _trees(distinct, sizes, by, label, leaf, neighbours)
    classes: dict[int, list[int]] = {}
    for group, own in sizes:
        classes.setdefault(group, []).append(own)
    totals = {group: sum(sizes[group, c][0] for c in held) for group, held in classes.items()}
    schema = f"{by} long, near long, leaf string, {label} long, m long, features array<double>"
    names = [by, "near", "leaf", label, "m", "features"]

    def deal(members: bool):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x, groups, labels = _matrix(batch.column("features")), *(batch.column(c).to_numpy() for c in (by, label))
                for group in np.unique(groups).tolist():
                    for near in classes[group]:
                        rows = np.flatnonzero((groups == group) & (labels == near) if members else groups == group)
                        for name, own in _leaves(trees.get((group, near)), x, rows, members):
                            if len(own):
                                held = batch.take(pa.array(own))
                                fixed = [pa.array([v] * len(own), t) for v, t in
                                         ((group, pa.int64()), (near, pa.int64()), (name, pa.string()))]
                                yield pa.RecordBatch.from_arrays(
                                    [*fixed, *(held.column(c) for c in (label, "m", "features"))], names)
        return distinct.select(by, label, "m", "features").mapInArrow(route, schema)

    place = [by, "near", "leaf"]
    asking = deal(False)
    blocks = checkpoint_small(asking.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks")), "leaf-blocks")
    asking = join_small(asking, blocks, place).select(*names, F.pmod(F.xxhash64("features"), "blocks").alias("block"))
    # Each block of a leaf's askers meets all of its vectors.
    copies = blocks.select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    held = join_small(deal(True), copies, place).select(*names, "block")

    def compare(key: tuple, asked: pa.Table, members: pa.Table) -> pa.Table:
        group, near = key[0].as_py(), key[1].as_py()
        total = np.zeros(size)
        if len(asked) and len(members):
            copies = np.minimum(members["m"].to_numpy(), neighbours + 1)
            others = np.repeat(_matrix(members["features"].combine_chunks()), copies, axis=0)
            x, m, labels = _matrix(asked["features"].combine_chunks()), asked["m"].to_numpy(), asked[label].to_numpy()
            for own in np.unique(labels).tolist():
                rows = labels == own
                part = _distance_sums(x[rows], m[rows], others, neighbours, own == near)
                rest = totals[group] - sizes[group, own][0]
                total += -part if own == near else part * sizes[group, near][0] / rest
        return pa.table({by: pa.array([group] * size, pa.int64()), "at": pa.array(range(size), pa.int32()),
                         "part": total / totals[group]})

    keys = [*place, "block"]
    parts = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, f"{by} long, at int, part double")
    return parts.groupBy(by, "at").agg(F.sum("part").alias("relieff_weight"))


def feature_scores(vectors: DataFrame, names: Sequence[str], by: str = "device_id", label: str = "activity",
                   neighbours: int = NEIGHBOURS, leaf: int = LEAF_VECTORS) -> DataFrame:
    """Fisher score and ReliefF weight of every feature within each group: by, feature, n_windows and both scores.

    ``vectors`` holds ``features`` in the order of ``names``; group and label
    are long, and vectors without either are left out.  Features are scaled
    to 0-1 by their extremes within the group, constant ones to 0.  The Fisher
    score is null where no class varies.
    """
    size = len(names)
    known = vectors.where(F.col(by).isNotNull() & F.col(label).isNotNull()).select(by, label, "features")
    ends = known.groupBy(by).agg(*(F.array(*(end(F.col("features")[i]) for i in range(size))).alias(name)
                                   for end, name in ((F.min, "low"), (F.max, "high"))))
    scale = F.expr("transform(features, (x, i) -> if(high[i] > low[i], (x - low[i]) / (high[i] - low[i]), 0D))")
    scaled = checkpoint_small(join_small(known, ends, by).select(by, label, scale.alias("features")), "scaled-vectors")
    entries = [F.struct(F.lit(i).alias("at"), F.avg(F.col("features")[i]).alias("mean"),
                        F.var_pop(F.col("features")[i]).alias("variance")) for i in range(size)]
    spread = scaled.groupBy(by, label).agg(F.count(F.lit(1)).alias("n"), F.array(*entries).alias("of")) \
        .select(by, "n", F.inline("of"))
    centre = spread.groupBy(by, "at").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    inside = F.sum(F.col("n") * F.col("variance"))
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2))
    fisher = spread.join(centre, [by, "at"]).groupBy(by, "at").agg(
        F.sum("n").alias("n_windows"), F.when(inside > 0, between / inside).alias("fisher_score"))
    feature = F.array(*map(F.lit, names))[F.col("at")].alias("feature")
    return fisher.join(relief_weights(scaled, size, by, label, neighbours, leaf), [by, "at"]) \
        .select(by, feature, "n_windows", "fisher_score", "relieff_weight")
