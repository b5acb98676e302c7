"""Fisher scores and ReliefF weights against a plain computation over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from motionscope.operators import separation

NAMES = ["a", "b", "c", "d"]


def _plain(x, label, k=10):
    """Scores by definition: every vector compared with every other."""
    low, high = x.min(axis=0), x.max(axis=0)
    x = np.where(high > low, (x - low) / np.where(high > low, high - low, 1), 0)
    classes, n = np.unique(label), len(x)
    own = [x[label == c] for c in classes]
    inside = sum(len(o) * o.var(axis=0) for o in own)
    between = sum(len(o) * (o.mean(axis=0) - x.mean(axis=0)) ** 2 for o in own)
    weight = np.zeros(x.shape[1])
    for i in range(n):
        for c in classes:
            others = np.flatnonzero((label == c) & (np.arange(n) != i))
            if len(others):
                near = others[np.argsort(np.abs(x[others] - x[i]).sum(axis=1), kind="stable")[:k]]
                mean = np.abs(x[near] - x[i]).mean(axis=0)
                weight += -mean if c == label[i] else mean * (label == c).sum() / (n - (label == label[i]).sum())
    return inside, between, weight / n


def _scores(spark, x, label, **options):
    rows = [(1, int(c), [float(v) for v in row]) for row, c in zip(x, label)]
    found = separation.feature_scores(spark.createDataFrame(rows, "device_id long, activity long, features array<double>"),
                                      NAMES, **options).collect()
    return {r["feature"]: r for r in found}


def _vectors(n, seed=5):
    rng = np.random.default_rng(seed)
    label = rng.choice([1, 2, 3], n, p=[0.7, 0.25, 0.05])
    x = rng.normal(size=(n, 4)) + np.outer(label, [2.0, 0.5, 0, 0])
    x[:, 3] = 7.0
    return x, label


@pytest.mark.parametrize("n, leaf, within", [(250, 2000, 1e-9), (2500, 150, 0.01)])
def test_scores_equal_those_over_all_pairs(spark, n, leaf, within):
    x, label = _vectors(n)
    inside, between, weight = _plain(x, label)
    found = _scores(spark, x, label, leaf=leaf)
    for i, name in enumerate(NAMES):
        assert found[name]["n_windows"] == n
        assert found[name]["relieff_weight"] == pytest.approx(weight[i], abs=within)
        if name != "d":
            assert found[name]["fisher_score"] == pytest.approx(between[i] / inside[i], rel=1e-9)
    assert found["d"]["fisher_score"] is None and found["d"]["relieff_weight"] == 0
    assert found["a"]["relieff_weight"] > found["c"]["relieff_weight"]


def test_copies_of_a_vector_are_each_others_neighbours(spark):
    x, label = _vectors(60)
    x[:30], label[:30] = x[0], 1
    x[30:34], label[30:34] = x[30], 2
    found = _scores(spark, x, label)
    for name, weight in zip(NAMES, _plain(x, label)[2]):
        assert found[name]["relieff_weight"] == pytest.approx(weight, abs=1e-9)


def test_one_class_and_one_vector_have_scores(spark):
    x, _ = _vectors(12)
    alone = _scores(spark, x, np.ones(12))
    assert alone["a"]["fisher_score"] == 0 and alone["a"]["relieff_weight"] < 0
    single = _scores(spark, x[:1], np.ones(1))
    assert single["a"]["fisher_score"] is None and single["a"]["relieff_weight"] == 0


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "device_id long, activity long, features array<double>")
    assert separation.feature_scores(empty, NAMES).collect() == []


def test_every_leaf_keeps_enough_neighbours():
    x = np.random.default_rng(3).normal(size=(5000, 4))
    x[:3000, 0] = 0.0
    tree = separation._grow(x, 100, 11)
    every = np.arange(len(x))
    own = dict(separation._leaves(tree, x, every, False))
    held = dict(separation._leaves(tree, x, every, True))
    assert sorted(np.concatenate(list(own.values()))) == list(every)
    assert all(set(own[leaf]) <= set(held[leaf]) and len(held[leaf]) >= 11 for leaf in held)
