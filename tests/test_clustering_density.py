"""k-means invariants, the reproducible Lloyd mode, small-cluster flags and grid DBSCAN against brute force."""

from __future__ import annotations

import numpy as np
import pytest


def _points(spark, xyz, groups=None):
    if groups is None:
        rows = [(i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(xyz)]
        return spark.createDataFrame(rows, "sample_id long, x double, y double, z double")
    rows = [(i, int(g), float(x), float(y), float(z)) for i, (g, (x, y, z)) in enumerate(zip(groups, xyz))]
    return spark.createDataFrame(rows, "sample_id long, g long, x double, y double, z double")


def _check_labelling(xyz, labels, centres, k):
    """Every label in 0..k-1, every point at a nearest centre, every centre its members' mean."""
    xyz = np.asarray(xyz, dtype=float)
    c = np.array([centres[i] for i in sorted(centres)])
    assert set(labels) <= set(range(k))
    d2 = ((xyz[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(xyz)), [sorted(centres).index(lab) for lab in labels]]
    assert np.all(own <= d2.min(axis=1) * (1 + 1e-9) + 1e-12)
    for lab in set(labels):
        members = xyz[np.array(labels) == lab]
        assert np.allclose(members.mean(axis=0), centres[lab], rtol=1e-6, atol=1e-9)


def _blobs(seed=5, n=60, centres=((0, 0, 0), (10, 0, 0), (0, 10, 0), (0, 0, 10))):
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(c, 0.3, size=(n, 3)) for c in centres])


def _lloyd_first(xyz, k, rounds=300):
    """The reproducible rule, spelled out with NumPy on the driver for a tiny test set."""
    c = np.array(xyz[:k], dtype=float)
    labels = None
    for _ in range(rounds):
        d2 = ((xyz[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        labels = d2.argmin(axis=1)
        new = c.copy()
        for i in range(k):
            if np.any(labels == i):
                new[i] = np.round(xyz[labels == i].mean(axis=0), 9)
        if np.array_equal(new, c):
            break
        c = new
    d2 = ((xyz[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d2.argmin(axis=1)


def _brute_dbscan(xyz, eps, min_samples, groups=None):
    xyz = np.asarray(xyz, dtype=float)
    groups = np.zeros(len(xyz)) if groups is None else np.asarray(groups)
    d2 = ((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(axis=2)
    near = (d2 <= eps * eps) & (groups[:, None] == groups[None, :])
    counts = near.sum(axis=1)
    core = counts >= min_samples
    noise = ~core & ~(near & core[None, :]).any(axis=1)
    return counts, core, noise


def _subset_axes(root):
    import pandas as pd
    df = pd.read_parquet(f"{root}/motion_samples.parquet",
                         columns=["sample_id", "device_id", "activity", "acc_x", "acc_y", "acc_z"])
    df = df[(df.device_id == 2) & (df.activity == 4)].dropna(subset=["acc_x", "acc_y", "acc_z"])
    return df.sort_values("sample_id")


def test_lowest_id_job_follows_its_rule_on_real_samples(spark):
    from motionscope.plans import cluster_jobs
    from tests.compare import data_root
    subset = _subset_axes(data_root("sf0.001"))
    expected = _lloyd_first(subset[["acc_x", "acc_y", "acc_z"]].to_numpy(), 8)
    got = {r["sample_id"]: r["cluster"] for r in cluster_jobs.kmeans_lloyd_first_points(spark, data_root("sf0.001")).collect()}
    assert [got[i] for i in subset["sample_id"]] == list(expected)
    flags = cluster_jobs.small_cluster_flags_from_labels(spark, data_root("sf0.001")).collect()
    n = len(flags)
    sizes = {}
    for r in flags:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in flags)
    assert all(r["is_outlier"] == (sizes[r["cluster"]] < n * (1.0 / 100.0)) for r in flags)


def test_label_jobs_give_converged_labellings_on_real_samples(spark):
    from motionscope.plans import cluster_jobs
    from tests.compare import data_root
    root = data_root("sf0.001")
    subset = _subset_axes(root)
    xyz = subset[["acc_x", "acc_y", "acc_z"]].to_numpy()
    rows = {r["sample_id"]: r for r in cluster_jobs.kmeans_labels(spark, root).collect()}
    centres = {r["cluster"]: (r["cx"], r["cy"], r["cz"]) for r in rows.values()}
    labels = [rows[i]["cluster"] for i in subset["sample_id"]]
    _check_labelling(xyz[[lab in centres for lab in labels]], labels, centres, 8)
    per_group = cluster_jobs.kmeans_per_group(spark, root).collect()
    assert len({r["sample_id"] for r in per_group}) == len(per_group)
    assert all(0 <= r["cluster"] < 8 for r in per_group)
