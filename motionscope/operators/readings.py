"""Audits of repeated deliveries, clock gaps and landing delays.

A reading is one tick of a device clock, keyed by participant, device and
``ts_raw``; repeated deliveries load it again under new sample ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionscope.operators.joins import join_small
from motionscope.schema import AXIS_COLUMNS, NOMINAL_STEP_MS, READING_KEY, SAMPLE_COLUMNS, SAMPLING_RATE_HZ


def repeated_readings(df: DataFrame, key: Sequence[str] = READING_KEY,
                      compared: Sequence[str] = AXIS_COLUMNS + ("activity",)) -> DataFrame:
    """Readings with two or more rows, their sample-id range and whether all copies agree.

    Copies agree when every compared column is equal across them, nulls equal
    to nulls and NaN equal to NaN: per column, either all values are null or
    none is and the minimum equals the maximum (Spark orders NaN last and
    treats NaN as equal to NaN).  Everything is one partial aggregation.
    """
    key = list(key)
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows"), F.min("sample_id").alias("min_sample_id"), F.max("sample_id").alias("max_sample_id")]
    same = F.lit(True)
    for c in compared:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
        agree = (F.col(f"_n_{c}") == 0) | ((F.col(f"_n_{c}") == F.col("n_rows"))
                                          & F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")))
        same = same & agree
    agg = df.groupBy(*key).agg(*aggs).where(F.col("n_rows") >= 2)
    return agg.select(*key, "n_rows", "min_sample_id", "max_sample_id", same.alias("same_values"))


def latest_per_reading(df: DataFrame, key: Sequence[str] = READING_KEY,
                       columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """One row per reading: the copy that landed last, ties to the greatest sample id.

    ``max`` over a struct led by (received_at, sample_id) picks that copy with
    map-side partial aggregation, so a reading's copies never need sorting.
    """
    key = list(key)
    rest = [c for c in columns if c not in key and c not in ("received_at", "sample_id")]
    latest = F.max(F.struct("received_at", "sample_id", *rest)).alias("_latest")
    agg = df.groupBy(*key).agg(latest)
    return agg.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in ("sample_id", *rest, "received_at")])


def activity_coverage(df: DataFrame, by: Sequence[str] = ("participant_id", "device_id", "activity"),
                      reading: str = "ts_raw") -> DataFrame:
    """Rows, distinct readings and recorded seconds per group.

    Readings are first collapsed per (group, clock value), then counted per
    group; both steps combine map-side, so a participant holding a large
    share of the rows does not overload one task.
    """
    by = list(by)
    per_reading = df.groupBy(*by, reading).agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_reading.groupBy(*by).agg(F.sum("_rows").cast("bigint").alias("n_rows"),
                                       F.count(F.lit(1)).alias("n_readings"))
    return agg.withColumn("seconds", F.col("n_readings") / F.lit(SAMPLING_RATE_HZ))


def approx_distinct_readings(df: DataFrame, by: Sequence[str] = ("device_id",),
                             key: Sequence[str] = READING_KEY, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct readings per group, capped at the rows."""
    est = F.approx_count_distinct(F.xxhash64(*key), rsd)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), est.alias("_est"))
    return agg.select(*by, "n_rows", F.least(F.col("_est"), F.col("n_rows")).cast("bigint").alias("approx_readings"))


def sampling_gaps(df: DataFrame, by: Sequence[str] = ("source_file",), clock: str = "ts_raw",
                  step: float = NOMINAL_STEP_MS, gap_factor: float = 1.5,
                  bucket_steps: int = 3072) -> DataFrame:
    """Clock span, gap count and largest step of each file's distinct clock values.

    Consecutive values are compared inside fixed clock buckets of
    ``bucket_steps`` nominal steps (one minute at 51.2 Hz), so a long
    recording is split over many tasks whatever the clock's unit; the step
    across each bucket boundary is then taken from a small table holding the
    first and last value of every bucket.
    """
    by = list(by)
    bucket_span = float(step * bucket_steps)
    limit = F.lit(float(step * gap_factor))
    # One shuffle by (file, bucket) serves both the de-duplication of clock
    # values and the window over each bucket.
    ticks = df.select(*by, F.col(clock).alias("_t")).where(F.col("_t").isNotNull())
    ticks = ticks.withColumn("_b", F.floor(F.col("_t") / F.lit(float(bucket_span))).cast("bigint"))
    ticks = ticks.repartition(*by, "_b").dropDuplicates([*by, "_b", "_t"])
    inner = Window.partitionBy(*by, "_b").orderBy("_t")
    diffs = ticks.withColumn("_d", F.col("_t") - F.lag("_t").over(inner))
    buckets = diffs.groupBy(*by, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count_if(F.col("_d") > limit).alias("_gaps"), F.max("_d").alias("_max_d"))
    across = Window.partitionBy(*by).orderBy("_b")
    buckets = buckets.withColumn("_edge", F.col("_first") - F.lag("_last").over(across))
    agg = buckets.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("n_readings"), F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        (F.sum("_gaps") + F.count_if(F.col("_edge") > limit)).cast("bigint").alias("n_gaps"),
        F.greatest(F.max("_max_d"), F.max("_edge")).alias("max_step"))
    return agg


def landing_delay(df: DataFrame, by: Sequence[str] = ("source_file",), landed: str = "received_at",
                  late_after_hours: float = 24.0) -> DataFrame:
    """Per file: rows, first and last landing time, rows landing over a day late, largest delay in hours."""
    by = list(by)
    firsts = df.groupBy(*by).agg(F.min(landed).alias("first_landed"))
    joined = join_small(df.select(*by, landed), firsts, by)
    delay_us = F.unix_micros(F.col(landed)) - F.unix_micros(F.col("first_landed"))
    late_us = F.lit(int(late_after_hours * 3600 * 1_000_000))
    agg = joined.groupBy(*by, "first_landed").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(landed).alias("last_landed"),
        F.count_if(delay_us > late_us).cast("bigint").alias("n_after_1d"),
        (F.max(delay_us) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"))
    return agg.select(*by, "n_rows", "first_landed", "last_landed", "n_after_1d", "max_delay_hours")
