"""Audits of deliveries and recordings: repeats, merge, coverage, clock gaps and landing delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionscope.operators import readings
from motionscope.plans.store import read_store, upsert_readings
from motionscope.session import new_work_dir
from motionscope.sources.tables import samples


def repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once, with whether all copies agree."""
    return readings.repeated_readings(samples(spark, root))


_AGREE = " AND ".join(
    f"((count({c}) = 0) OR (count({c}) = count(*) AND "
    f"(CAST(min({c}) AS VARCHAR) = CAST(max({c}) AS VARCHAR))))"
    for c in ("acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z", "activity"))

REPEATED_READINGS_SQL = f"""SELECT participant_id, device_id, ts_raw, count(*) AS n_rows,
       min(sample_id) AS min_sample_id, max(sample_id) AS max_sample_id,
       {_AGREE} AS same_values
FROM motion_samples GROUP BY participant_id, device_id, ts_raw HAVING count(*) >= 2"""


def merge_sample_deliveries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert all landed rows into a sample store and return its content: one row per reading."""
    store = store or new_work_dir(spark, "sample_store")
    upsert_readings(spark, store, samples(spark, root))
    return read_store(spark, store)


MERGE_SAMPLE_DELIVERIES_SQL = """SELECT participant_id, device_id, ts_raw, sample_id, acc_x, acc_y, acc_z,
       gyro_x, gyro_y, gyro_z, mag_x, mag_y, mag_z, activity, source_file, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, device_id, ts_raw
                                   ORDER BY received_at DESC, sample_id DESC) AS rn
      FROM motion_samples) WHERE rn = 1"""


def activity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct readings and seconds recorded per participant, device and activity."""
    return readings.activity_coverage(samples(spark, root))


ACTIVITY_COVERAGE_SQL = """SELECT participant_id, device_id, activity, count(*) AS n_rows,
       count(DISTINCT ts_raw) AS n_readings, count(DISTINCT ts_raw) / 51.2e0 AS seconds
FROM motion_samples GROUP BY participant_id, device_id, activity"""


def approx_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct readings per device, to size repeated deliveries."""
    return readings.approx_distinct_readings(samples(spark, root))


def sampling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clock span, gaps over 1.5 nominal steps and largest step of every recorded file."""
    return readings.sampling_gaps(samples(spark, root))


SAMPLING_GAPS_SQL = """WITH t AS (SELECT DISTINCT source_file, ts_raw FROM motion_samples),
d AS (SELECT source_file, ts_raw, ts_raw - lag(ts_raw) OVER (PARTITION BY source_file ORDER BY ts_raw) AS step FROM t)
SELECT source_file, count(*) AS n_readings, min(ts_raw) AS first_ts, max(ts_raw) AS last_ts,
       CAST(count(*) FILTER (WHERE step > 29.296875e0) AS BIGINT) AS n_gaps, max(step) AS max_step
FROM d GROUP BY source_file"""


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late each file's rows landed after its first landed row."""
    return readings.landing_delay(samples(spark, root))


LANDING_DELAY_SQL = """WITH f AS (SELECT source_file, min(received_at) AS first_landed FROM motion_samples GROUP BY 1)
SELECT s.source_file, count(*) AS n_rows, f.first_landed, max(s.received_at) AS last_landed,
       CAST(count(*) FILTER (WHERE epoch_us(s.received_at) - epoch_us(f.first_landed) > 86400000000) AS BIGINT)
         AS n_after_1d,
       (max(epoch_us(s.received_at)) - epoch_us(f.first_landed)) / 3600e6 AS max_delay_hours
FROM motion_samples s JOIN f ON f.source_file = s.source_file
GROUP BY s.source_file, f.first_landed"""
