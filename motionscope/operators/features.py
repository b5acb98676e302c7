"""Magnitudes, filters, projections and group listings of the sample table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionscope.functions.vectors import magnitude
from motionscope.schema import AXES, NORMS, RIGHT_WRIST, SENSORS, WALKING


def add_magnitudes(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Append ``<sensor>_norm``, the Euclidean norm of each sensor's axes."""
    return df.withColumns({NORMS[s]: magnitude(*AXES[s]) for s in sensors})


def filter_device(df: DataFrame, device: int = RIGHT_WRIST) -> DataFrame:
    """Rows of one device."""
    return df.where(F.col("device_id") == F.lit(device))


def filter_device_activity(df: DataFrame, device: int | None = RIGHT_WRIST,
                           activity: int = WALKING) -> DataFrame:
    """Rows of one activity, within one device or, with ``device=None``, across all."""
    cond = F.col("activity") == F.lit(activity)
    if device is not None:
        cond = (F.col("device_id") == F.lit(device)) & cond
    return df.where(cond)


def select_sensor_axes(df: DataFrame, sensor: str = "acc",
                       keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """One sensor's axes as a point set with columns x, y, z (values unchanged)."""
    x, y, z = AXES[sensor]
    return df.select(*keep, F.col(x).alias("x"), F.col(y).alias("y"), F.col(z).alias("z"))


def magnitudes_long(df: DataFrame, ids: Sequence[str] = ("sample_id", "device_id", "activity"),
                    sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Three rows per sample: ``sensor`` (acc, gyro, mag) and its magnitude ``value``.

    Expects the magnitude columns; the unpivot is a narrow generate, so it
    adds no shuffle.
    """
    entries = [F.struct(F.lit(s).alias("sensor"), F.col(NORMS[s]).alias("value")) for s in sensors]
    return df.select(*ids, F.inline(F.array(*entries)))


def axes_long(df: DataFrame, ids: Sequence[str] = ("sample_id",),
              sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Three rows per sample: ``sensor`` and that sensor's raw axes x, y, z."""
    entries = [
        F.struct(F.lit(s).alias("sensor"), *[F.col(a).alias(n) for a, n in zip(AXES[s], "xyz")])
        for s in sensors
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def device_list(df: DataFrame) -> DataFrame:
    """Devices present with their row counts, ascending."""
    return df.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_samples")).orderBy("device_id")


def device_activities(df: DataFrame) -> DataFrame:
    """(device, activity) pairs present with their row counts, ascending."""
    return (df.groupBy("device_id", "activity").agg(F.count(F.lit(1)).alias("n_samples"))
            .orderBy("device_id", "activity"))


def magnitude_histogram(df: DataFrame, width: float = 0.25,
                        by: Sequence[str] = ("device_id", "activity")) -> DataFrame:
    """Counts of each magnitude per group, sensor and bin ``floor(value / width)``."""
    long = magnitudes_long(df, ids=list(by)).where(F.col("value").isNotNull())
    binned = long.withColumn("bin", F.floor(F.col("value") / F.lit(float(width))).cast("bigint"))
    return (binned.groupBy(*by, "sensor", "bin").agg(F.count(F.lit(1)).alias("n"))
            .select(*by, "sensor", "bin", (F.col("bin") * F.lit(float(width))).alias("bin_start"), "n"))
