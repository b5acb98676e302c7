"""Delivery audits, the sample store and streaming jobs that survive restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from motionscope.operators import features, readings
from motionscope.plans import store as store_module
from motionscope.plans.store import read_store, upsert_readings
from motionscope.schema import SAMPLE_SCHEMA
from motionscope.session import checkpoint_root

NAN = float("nan")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _sample(sid, ts, acc_x=1.0, received=T0, participant=1, device=2, activity=4, mag_x=0.0):
    return (sid, participant, device, acc_x, 0.0, 0.0, 0.0, 0.0, 0.0, mag_x, 0.0, 0.0, float(ts), activity,
            f"part{participant}/part{participant}dev{device}.csv", received)


def test_repeated_readings_treat_nan_and_null_as_values(spark):
    rows = [_sample(1, 10, NAN), _sample(2, 10, NAN), _sample(3, 20, None), _sample(4, 20, 1.0),
            _sample(5, 30, 2.0), _sample(6, 30, 2.0), _sample(7, 30, 2.0), _sample(8, 40)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r["ts_raw"]: (r["n_rows"], r["min_sample_id"], r["max_sample_id"], r["same_values"])
           for r in readings.repeated_readings(df).collect()}
    assert got == {10.0: (2, 1, 2, True), 20.0: (2, 3, 4, False), 30.0: (3, 5, 7, True)}


def test_latest_copy_wins_with_ties_to_the_greatest_id(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [_sample(1, 10, 1.0, T0), _sample(2, 10, 2.0, later), _sample(3, 20, 3.0, T0), _sample(4, 20, 4.0, T0)]
    got = {r["ts_raw"]: (r["sample_id"], r["acc_x"]) for r in
           readings.latest_per_reading(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()}
    assert got == {10.0: (2, 2.0), 20.0: (4, 4.0)}


def test_sampling_gaps_across_bucket_edges(spark):
    ticks = [0.0, 19.53125, 39.0625, 100.0, 119.53125, 1000.0, 1000.0]
    rows = [_sample(i, t) for i, t in enumerate(ticks)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    r = readings.sampling_gaps(df, bucket_steps=3).first()
    assert (r["n_readings"], r["first_ts"], r["last_ts"], r["n_gaps"], r["max_step"]) == (6, 0.0, 1000.0, 2, 880.46875)
    single = readings.sampling_gaps(spark.createDataFrame([_sample(1, 5)], SAMPLE_SCHEMA)).first()
    assert single["max_step"] is None and single["n_gaps"] == 0


def test_landing_delay_counts_rows_over_a_day_late(spark):
    rows = [_sample(1, 1, received=T0), _sample(2, 2, received=T0 + dt.timedelta(hours=24)),
            _sample(3, 3, received=T0 + dt.timedelta(hours=30))]
    r = readings.landing_delay(spark.createDataFrame(rows, SAMPLE_SCHEMA)).first()
    assert (r["n_rows"], r["n_after_1d"], r["max_delay_hours"]) == (3, 1, 30.0)


def _content(spark, store):
    return sorted(tuple(r) for r in read_store(spark, store).collect())


def test_upsert_is_idempotent_and_keeps_the_latest_copy(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = spark.createDataFrame([_sample(1, 10, 1.0), _sample(2, 20, 2.0), _sample(5, 20, 2.5, T0, device=3)],
                                  SAMPLE_SCHEMA)
    upsert_readings(spark, store, first)
    before = _content(spark, store)
    assert len(before) == 3
    upsert_readings(spark, store, first)
    assert _content(spark, store) == before
    late = spark.createDataFrame([_sample(3, 10, 9.0, T0 + dt.timedelta(days=1))], SAMPLE_SCHEMA)
    upsert_readings(spark, store, late)
    got = {(r["device_id"], r["ts_raw"]): r["acc_x"] for r in read_store(spark, store).collect()}
    assert got == {(2, 10.0): 9.0, (2, 20.0): 2.0, (3, 20.0): 2.5}


def test_upsert_rewrites_only_the_partitions_it_touches(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    hour = 3_600_000
    rows = [_sample(1, 10, 1.0), _sample(2, hour + 10, 1.0), _sample(3, 10, 1.0, device=3)]
    upsert_readings(spark, store, spark.createDataFrame(rows, SAMPLE_SCHEMA))

    def files(rel):
        folder = os.path.join(store, rel)
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder) if f.endswith(".parquet")}

    untouched = [files("device_id=3/participant_id=1/clock_bucket=0"), files("device_id=2/participant_id=1/clock_bucket=1")]
    update = spark.createDataFrame([_sample(4, 10, 7.0, T0 + dt.timedelta(days=2))], SAMPLE_SCHEMA)
    upsert_readings(spark, store, update)
    assert [files("device_id=3/participant_id=1/clock_bucket=0"),
            files("device_id=2/participant_id=1/clock_bucket=1")] == untouched
    got = {(r["device_id"], r["ts_raw"]): (r["sample_id"], r["acc_x"]) for r in read_store(spark, store).collect()}
    assert got == {(2, 10.0): (4, 7.0), (2, float(hour + 10)): (2, 1.0), (3, 10.0): (3, 1.0)}


@pytest.mark.parametrize("folder_limit", [0, 20_000])
def test_upsert_keeps_the_latest_copy_of_readings_without_a_clock(spark, scratch_dir, monkeypatch, folder_limit):
    monkeypatch.setattr(store_module, "TOUCHED_FOLDER_LIMIT", folder_limit)
    store = os.path.join(scratch_dir, "store")
    for sid, acc_x, received in ((1, 2.0, T0 + dt.timedelta(days=1)), (2, 1.0, T0)):
        row = _sample(sid, 0, acc_x, received)
        upsert_readings(spark, store, spark.createDataFrame([row[:12] + (None,) + row[13:]], SAMPLE_SCHEMA))
    assert [(r["sample_id"], r["acc_x"]) for r in read_store(spark, store).collect()] == [(1, 2.0)]


def test_upsert_leaves_no_staged_copy(spark, scratch_dir):
    def staged():
        base = checkpoint_root(spark).removeprefix("file:")
        return {f for f in os.listdir(base) if f.startswith("store_upsert")} if os.path.isdir(base) else set()

    before = staged()
    upsert_readings(spark, os.path.join(scratch_dir, "store"), spark.createDataFrame([_sample(1, 10)], SAMPLE_SCHEMA))
    assert staged() == before


def test_upsert_writes_merged_rows_once(spark, scratch_dir, monkeypatch):
    written, parquet = [], DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        written.append(path)
        parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    store = os.path.join(scratch_dir, "store")
    for batch in ([_sample(1, 10, 1.0), _sample(2, 20, None)], [_sample(3, 10, 3.0), _sample(4, 30, NAN), _sample(4, 30, NAN)], []):
        upsert_readings(spark, store, spark.createDataFrame(batch, SAMPLE_SCHEMA))
    assert written == [store] * 3
    got = {r["ts_raw"]: (r["sample_id"], str(r["acc_x"])) for r in read_store(spark, store).collect()}
    assert got == {10.0: (3, "3.0"), 20.0: (2, "None"), 30.0: (4, "nan")}


def _land(spark, source, folder, parts):
    """Split a sample table into ``parts`` landing files, in sample-id order."""
    df = spark.read.parquet(source).repartitionByRange(parts, "sample_id")
    df.write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
