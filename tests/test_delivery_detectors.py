"""Checks of deliveries and the joint flags of all detectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from motionscope.plans import cluster_jobs, outlier_jobs
from tests.compare import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_detectors_flag_every_sample_within_its_group(spark, folder):
    root = data_root(folder)
    found = cluster_jobs.outlier_flags_all_detectors(spark, root).toPandas()
    rows = spark.read.parquet(f"{root}/motion_samples.parquet").toPandas()
    assert sorted(found["sample_id"]) == sorted(rows["sample_id"])
    both = rows.merge(found[["sample_id", "cluster", "kmeans_out", "dbscan_out"]], on="sample_id")
    axes = both[["acc_x", "acc_y", "acc_z"]].to_numpy(float)
    points = np.isfinite(axes).all(axis=1)
    assert (both["dbscan_out"].notna() == points).all()
    for _, part in both[points].groupby(["device_id", "activity"]):
        if len(part) < 8:
            assert part["cluster"].isna().all() and part["kmeans_out"].isna().all()
            continue
        x, label = part[["acc_x", "acc_y", "acc_z"]].to_numpy(float), part["cluster"].to_numpy(int)
        held = np.unique(label)
        centres = np.array([x[label == c].mean(axis=0) for c in held])
        far = ((x[:, None] - centres) ** 2).sum(axis=2)
        assert (far[np.arange(len(x)), np.searchsorted(held, label)] <= far.min(axis=1) * (1 + 1e-6) + 1e-9).all()
        sizes = np.bincount(label, minlength=8)
        assert (part["kmeans_out"].astype(bool) == (sizes[label] < len(part) * (1.0 / 100.0))).all()


def test_joint_flags_agree_with_those_of_single_detectors(spark):
    root = data_root("sf0.001")
    joint = cluster_jobs.outlier_flags_all_detectors(spark, root).select("sample_id", "iqr_out", "zscore_out")
    single = outlier_jobs.outlier_flags_per_sample(spark, root).select("sample_id", "iqr_outlier", "zscore_outlier")
    assert sorted(joint.collect()) == sorted(single.collect())
