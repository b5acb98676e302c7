"""Temporal and spectral features of short windows of a recording.

A window holds the readings of 2.5 seconds of one device clock.  Clocks tick
unevenly and packets get lost, so spectra are sums over the readings' own times
at fixed frequencies, whole periods of which fit into a window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.functions.vectors import all_finite, magnitude
from motionscope.operators.readings import latest_per_reading
from motionscope.schema import AXES, AXIS_COLUMNS, NORMS, SENSORS

WINDOW_MS = 2500
FREQUENCIES = 63  # multiples of one period per window: 0.4 Hz to 25.2 Hz
STEP_WINDOWS = 500  # windows measured at once, as spectra take many times the memory of the readings
WINDOW_KEY = ("participant_id", "device_id", "activity", "window_id")
FEATURES = ("mean", "sd", "min", "max", "mean_step", "dominant_hz", "spectral_entropy")
VECTOR_FEATURES = tuple(f"{s}_{f}" for s in SENSORS for f in FEATURES)


def _sensor_features(time: np.ndarray, value: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Features of each window with a value; rows are ordered by window and time, ``time`` is a share of the window."""
    start = np.flatnonzero(np.diff(window, prepend=-1))
    n = np.diff(np.append(start, len(window)))
    of = np.repeat(np.arange(len(start)), n)
    low, high = np.minimum.reduceat(value, start), np.maximum.reduceat(value, start)
    still = low == high
    mean = np.where(still, low, np.add.reduceat(value, start) / n)
    off = value - mean[of]
    step = np.abs(np.diff(value, prepend=0.0))
    step[start] = 0.0
    turn = np.exp(-2j * np.pi * time)
    wave, power = turn.copy(), np.empty((FREQUENCIES, len(start)))
    for k in range(FREQUENCIES):
        power[k] = np.abs(np.add.reduceat(off * wave, start)) ** 2
        wave *= turn
    with np.errstate(divide="ignore", invalid="ignore"):
        share = power / power.sum(axis=0)
        entropy = -np.where(share > 0, share * np.log(share), 0.0).sum(axis=0)
        mean_step = np.add.reduceat(step, start) / (n - 1)
    hz = (power.argmax(axis=0) + 1) * 1000 / WINDOW_MS
    null = {"mean_step": n == 1, "dominant_hz": still, "spectral_entropy": still}
    found = {"n": n, "mean": mean, "sd": np.sqrt(np.add.reduceat(off * off, start) / n), "min": low, "max": high,
             "mean_step": mean_step, "dominant_hz": hz, "spectral_entropy": entropy}
    return window[start], {c: pa.array(v, mask=null.get(c)) for c, v in found.items()}


def measure_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each sensor of windows that hold their ``readings`` in order of time, ``STEP_WINDOWS`` at once."""
    for batch in (b.slice(i, STEP_WINDOWS) for b in batches for i in range(0, len(b), STEP_WINDOWS)):
        lists = batch.column("readings")
        window = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
        time, *sensors = (pc.fill_null(x, np.nan).to_numpy() for x in lists.flatten().flatten())
        time = time / WINDOW_MS - batch.column("window_id").to_numpy()[window]
        for sensor, value in zip(SENSORS, sensors):
            held = ~np.isnan(value)
            if held.any():
                row, found = _sensor_features(time[held], value[held], window[held])
                keys = [batch.column(c).take(pa.array(row)) for c in WINDOW_KEY]
                yield pa.RecordBatch.from_arrays([*keys, pa.array([sensor] * len(row)), *found.values()],
                                                 [*WINDOW_KEY, "sensor", "n", *FEATURES])


def window_features(samples: DataFrame) -> DataFrame:
    """One row per participant, device, activity, window and sensor with a value.

    Of a reading delivered several times the copy that landed last counts.
    Magnitudes with a null or non-finite axis are left out, as are readings
    without a finite clock value.  One shuffle by window serves both the
    choice of the copy and the gathering of the window, which a recording
    fills with 128 readings.
    """
    ticks = samples.where(all_finite("ts_raw")) \
        .withColumn("window_id", F.floor(F.col("ts_raw") / WINDOW_MS).cast("long")) \
        .repartition("participant_id", "device_id", "window_id")
    key = ["participant_id", "device_id", "window_id", "ts_raw"]
    latest = latest_per_reading(ticks, key, [*key, "activity", *AXIS_COLUMNS])
    values = [F.when(all_finite(*AXES[s]), magnitude(*AXES[s])).alias(NORMS[s]) for s in SENSORS]
    windows = latest.groupBy(*WINDOW_KEY).agg(F.sort_array(F.collect_list(F.struct("ts_raw", *values))).alias("readings"))
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in WINDOW_KEY), T.StructField("sensor", T.StringType()),
                           T.StructField("n", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in FEATURES)])

    return windows.mapInArrow(measure_windows, schema)


def feature_vectors(features: DataFrame, keep: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Windows whose three sensors have all features, as one array in the order of ``VECTOR_FEATURES``."""
    sides = [F.max(F.when(F.col("sensor") == s, F.array(*FEATURES))).alias(s) for s in SENSORS]
    joined = features.groupBy(*keep).agg(*sides).select(*keep, F.concat(*SENSORS).alias("features"))
    return joined.where(F.col("features").isNotNull() & ~F.exists("features", lambda x: x.isNull()))
