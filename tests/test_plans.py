"""Plan shape: filters and columns reach the Parquet scan, no Python UDF, no cartesian product."""

from __future__ import annotations

import pytest

from motionscope.plans import cluster_jobs, outlier_jobs, profile_jobs, reading_jobs
from tests.compare import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    profile_jobs.add_magnitudes, profile_jobs.box_stats_by_activity, outlier_jobs.iqr_outlier_density,
    outlier_jobs.zscore_sweep, outlier_jobs.detector_agreement, reading_jobs.repeated_readings,
    reading_jobs.sampling_gaps, cluster_jobs.dbscan_outliers,
])
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_device_filter_reaches_the_scan(spark):
    plan = _plan(outlier_jobs.zscore_outliers(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,2)]" in plan


def test_magnitudes_read_only_their_columns(spark):
    plan = _plan(profile_jobs.add_magnitudes(spark, data_root("sf0.001")))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "source_file" not in schema and "received_at" not in schema and "acc_x" in schema


def test_statistics_join_the_rows_by_broadcast(spark):
    plan = _plan(outlier_jobs.zscore_outliers_by_device_activity(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
