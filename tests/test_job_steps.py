"""Jobs that write tables do the steps they promise: partitioned outputs, quarantine, early stop."""

from __future__ import annotations

import os

from motionscope.plans import profile_jobs, report_jobs
from motionscope.schema import SAMPLE_SCHEMA
from tests.compare import data_root


def _partition_folders(path, column):
    return sorted(d for d in os.listdir(path) if d.startswith(f"{column}="))


def test_enriched_table_is_partitioned_by_device(spark, scratch_dir):
    out = os.path.join(scratch_dir, "enriched")
    df = profile_jobs.enrich_samples(spark, data_root("sf0.001"), output=out)
    devices = sorted(r["device_id"] for r in df.select("device_id").distinct().collect())
    assert _partition_folders(out, "device_id") == [f"device_id={d}" for d in devices]


def test_report_stops_with_no_rows_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SAMPLE_SCHEMA)
    report = report_jobs.outlier_report_frame(empty)
    assert report.count() == 0
    assert report.columns == ["method", "param", "activity", "n_total", "n_outliers", "outlier_pct"]


def test_report_is_written_and_holds_every_method(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    report = report_jobs.outlier_report(spark, data_root("sf0.001"), output=out)
    assert os.path.isdir(out)
    methods = {}
    for r in report.collect():
        methods.setdefault(r["method"], []).append(r)
    assert set(methods) == {"iqr", "zscore", "kmeans", "dbscan"}
    assert sorted(r["param"] for r in methods["zscore"]) == [3.0, 3.5, 4.0]
    assert all(r["activity"] is None for r in methods["zscore"])
    assert [(r["param"], r["activity"]) for r in methods["kmeans"]] == [(1.0, 4)]
    assert [(r["param"], r["activity"]) for r in methods["dbscan"]] == [(0.5, 4)]
    assert all(r["param"] is None for r in methods["iqr"])
