"""Bouts, events, repairs and alignment: against reference SQL, and on small recordings made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionscope.operators import timeline
from motionscope.plans import timeline_jobs as jobs
from motionscope.schema import AXES, SENSORS
from tests.compare import assert_same, data_root, duckdb_result, spark_result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.activity_bouts, jobs.ACTIVITY_BOUTS_SQL), (jobs.outlier_events, jobs.OUTLIER_EVENTS_SQL),
                                      (jobs.align_devices, jobs.ALIGN_DEVICES_SQL)], ids=["bouts", "events", "aligned"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    root = data_root(folder)
    assert_same(spark_result(job(spark, root)), duckdb_result(root, sql))


def _rows(spark, rows, columns):
    return spark.createDataFrame(rows, columns).withColumn("stretch", timeline.stretch())


def test_runs_cross_the_edges_of_stretches(spark):
    times = [59_960.0, 59_980.0, 60_000.0, 60_020.0, 60_100.0, 180_000.0]
    rows = _rows(spark, [(1, t, 1) for t in times], "p long, ts_raw double, n long")
    found = timeline.runs(rows, ["p"], {"n": F.sum("n")}).orderBy("start_ts").collect()
    assert [(r["start_ts"], r["end_ts"], r["n"]) for r in found] == [
        (59_960.0, 60_020.0, 4), (60_100.0, 60_100.0, 1), (180_000.0, 180_000.0, 1)]


def test_interpolation_reaches_over_stretches_without_known_values(spark):
    times = np.arange(0, 400_000, 10_000.0)
    known = np.isin(times, [50_000, 60_000, 310_000])
    rows = _rows(spark, [(1, float(t), 2 * float(t) if k else -1.0, bool(k)) for t, k in zip(times, known)]
                 + [(2, 5.0, -1.0, False)], "p long, ts_raw double, v double, ok boolean")
    found = {(r["p"], r["ts_raw"]): r["v"] for r in timeline.interpolate(rows, ["p"], {"ok": ["v"]}).collect()}
    for t in times:
        assert found[1, t] == pytest.approx(np.interp(t, times[known], 2 * times[known]))
    assert found[2, 5.0] is None


def test_interpolation_moves_each_value_once(spark):
    rows = _rows(spark, [(1, 5.0, 1.0, True), (1, 6.0, 1.0, False)], "p long, ts_raw double, v double, ok boolean")
    plan = timeline.interpolate(rows, ["p"], {"ok": ["v"]})._jdf.queryExecution().optimizedPlan().toString()
    # Windows sort what stands between them and the shuffle: values as structs, made after it.
    between, _, shuffled = plan.partition("InMemoryRelation")[0].partition("RepartitionByExpression")
    assert "struct(ts_raw" in between and shuffled and "struct(ts_raw" not in shuffled


def test_interpolation_of_odd_rows(spark):
    rows = [(1, 10.0, None, 1.0, True), (1, 20.0, 5.0, 2.0, False), (1, 30.0, 3.0, float("nan"), True), (1, 40.0, 9.0, 9.0, None),
            (1, 70_000.0, 7.0, 7.0, False), (2, 10.0, 4.0, -0.0, True), (None, 10.0, 1.0, 1.0, True)]
    found = timeline.interpolate(_rows(spark, rows, "p long, ts_raw double, v double, w double, ok boolean"), ["p"], {"ok": ["v", "w"]})
    # Known values stay as they are, null or not; rows of no recording are left out.
    assert sorted((r["p"], r["ts_raw"], str(r["v"]), str(r["w"]), r["ok"]) for r in found.collect()) == [
        (1, 10.0, "None", "1.0", True), (1, 20.0, "None", "nan", False), (1, 30.0, "3.0", "nan", True), (1, 40.0, "3.0", "nan", None),
        (1, 70_000.0, "3.0", "nan", False), (2, 10.0, "4.0", "-0.0", True)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_table_equals_interpolation_of_whole_recordings(spark, scratch_dir, folder):
    root = data_root(folder)
    found = jobs.repair_outliers(spark, root, f"{scratch_dir}/repaired").toPandas()
    given = timeline.latest_readings(spark.read.parquet(f"{root}/motion_samples.parquet")).toPandas()
    key = ["participant_id", "device_id", "ts_raw"]
    both = given.merge(found, on=key, suffixes=("", "_new")).sort_values(key)
    assert len(both) == len(given) == len(found)
    for s in SENSORS:
        axes = both[list(AXES[s])].to_numpy(float)
        norm = np.where(np.isfinite(axes).all(axis=1), np.sqrt((axes ** 2).sum(axis=1)), np.nan)
        group = both.assign(norm=norm).groupby(["device_id", "activity"])["norm"]
        low, high = group.transform(lambda v: v.quantile(0.25)), group.transform(lambda v: v.quantile(0.75))
        out = (norm < low - 1.5 * (high - low)) | (norm > high + 1.5 * (high - low))
        state = np.where(np.isnan(norm), "missing", np.where(out, "outlier", "kept"))
        assert (both[f"{s}_state"] == state).all()
        for _, part in both.groupby(key[:2]):
            kept = part[f"{s}_state"] == "kept"
            for axis in AXES[s]:
                expected = np.interp(part["ts_raw"], part["ts_raw"][kept], part[axis][kept]) if kept.any() else np.full(len(part), np.nan)
                np.testing.assert_allclose(part[f"{axis}_new"].to_numpy(float), expected, rtol=1e-9, atol=1e-9)
