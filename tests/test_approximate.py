"""Approximate quartiles and distinct-reading estimates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from motionscope.plans import outlier_jobs, profile_jobs, reading_jobs
from tests.compare import data_root

AXES = {"acc": ("acc_x", "acc_y", "acc_z"), "gyro": ("gyro_x", "gyro_y", "gyro_z"), "mag": ("mag_x", "mag_y", "mag_z")}


def _long_values(root):
    df = pd.read_parquet(f"{root}/motion_samples.parquet")
    out = []
    for sensor, (x, y, z) in AXES.items():
        v = np.sqrt(df[x] ** 2 + df[y] ** 2 + df[z] ** 2)
        out.append(pd.DataFrame({"device_id": df.device_id, "activity": df.activity, "sensor": sensor, "value": v}))
    long = pd.concat(out)
    return long[long.value.notna()]


def _rank_ok(values: np.ndarray, q: float, level: float) -> bool:
    """q is a value of the group whose 1-based rank lies within max(1, 0.01 n) of 1 + level (n - 1).

    In groups under 100 values no member need lie within 0.01 n of the
    interpolated position, so one rank is the least distance always reachable.
    """
    ordered = np.sort(values)
    n = len(ordered)
    lo = np.searchsorted(ordered, q, side="left") + 1
    hi = np.searchsorted(ordered, q, side="right")
    if hi < lo:
        return False
    target = 1 + level * (n - 1)
    return min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= max(1.0, 0.01 * n)


def test_approximate_fences_are_ranks_within_one_percent(spark):
    root = data_root("sf0.01")
    long = _long_values(root)
    groups = {k: g.value.to_numpy() for k, g in long.groupby(["device_id", "activity", "sensor"])}
    rows = profile_jobs.approx_iqr_fences(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["device_id"], r["activity"], r["sensor"])]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["q1"], 0.25) and _rank_ok(values, r["q3"], 0.75)
        assert r["q1"] <= r["q3"]
        assert np.isclose(r["lower"], r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_approximate_box_stats_hold_their_own_fences_exactly(spark):
    root = data_root("sf0.01")
    long = _long_values(root)
    groups = {k: g.value.to_numpy() for k, g in long.groupby(["activity", "sensor"])}
    for r in profile_jobs.approx_box_stats_by_activity(spark, root).collect():
        values = groups[(r["activity"], r["sensor"])]
        assert r["q1"] <= r["median"] <= r["q3"]
        assert _rank_ok(values, r["median"], 0.5)
        lower, upper = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["n_fliers"] == int(((values < lower) | (values > upper)).sum())
        assert r["whisker_lo"] == min(r["q1"], values[values >= lower].min())


def test_approximate_density_has_one_row_per_activity(spark):
    root = data_root("sf0.01")
    rows = outlier_jobs.approx_iqr_outlier_density(spark, root).collect()
    exact = {r["activity"]: r["n_total"] for r in outlier_jobs.iqr_outlier_density(spark, root).collect()}
    assert {r["activity"]: r["n_total"] for r in rows} == exact
    assert all(0 <= r["outlier_pct"] <= 100 for r in rows)


def test_distinct_reading_estimate_within_five_percent(spark):
    root = data_root("sf0.01")
    df = pd.read_parquet(f"{root}/motion_samples.parquet", columns=["participant_id", "device_id", "ts_raw"])
    exact = df.drop_duplicates().groupby("device_id").size().to_dict()
    rows = df.groupby("device_id").size().to_dict()
    for r in reading_jobs.approx_distinct_readings(spark, root).collect():
        assert r["n_rows"] == rows[r["device_id"]]
        assert r["approx_readings"] <= r["n_rows"]
        assert abs(r["approx_readings"] - exact[r["device_id"]]) <= 0.05 * exact[r["device_id"]]
