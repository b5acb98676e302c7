"""Runs, repairs and alignment of readings in time.

Recordings are cut into one-minute stretches of their clock, each of which fits
into a task however long the recording is.  What crosses the edge of a stretch
comes from a table with one row per stretch, or from readings near the edge that
lie in both stretches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionscope.functions.vectors import all_finite
from motionscope.operators.joins import join_small
from motionscope.operators.readings import latest_per_reading
from motionscope.schema import AXIS_COLUMNS, NOMINAL_STEP_MS

STRETCH_MS = 60_000
# A longer step than this breaks a run of readings.
LONGEST_STEP_MS = 1.5 * NOMINAL_STEP_MS


def stretch(clock: str | Column = "ts_raw") -> Column:
    """Number of the one-minute stretch that a clock value lies in."""
    return F.floor((F.col(clock) if isinstance(clock, str) else clock) / STRETCH_MS).cast("long")


def latest_readings(samples: DataFrame) -> DataFrame:
    """Each reading with a finite clock value once, as it landed last, with its ``stretch``; one shuffle by stretch."""
    key = ["participant_id", "device_id", "stretch", "ts_raw"]
    ticks = samples.where(all_finite("ts_raw")).withColumn("stretch", stretch()).repartition(*key[:3])
    return latest_per_reading(ticks, key, [*key, "activity", *AXIS_COLUMNS]).drop("sample_id", "received_at")


def _merge_runs(parts: DataFrame, within: Sequence[str], same: Sequence[str], longest_step: float,
                measures: Mapping[str, Column]) -> DataFrame:
    """Join neighbouring ``parts`` (start_ts to end_ts) with equal ``same`` columns and no longer step between."""
    order = Window.partitionBy(*within).orderBy("start_ts")
    broken = F.col("start_ts") - F.lag("end_ts").over(order) > longest_step
    for c in same:
        broken = broken | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    starts = parts.withColumn("_new", F.coalesce(broken, F.lit(False)).cast("long"))
    runs = starts.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    return runs.groupBy(*within, "_run", *same).agg(*ends, *(m.alias(name) for name, m in measures.items())).drop("_run")


def runs(rows: DataFrame, by: Sequence[str], measures: Mapping[str, Column], same: Sequence[str] = (),
         longest_step: float = LONGEST_STEP_MS) -> DataFrame:
    """The longest runs of ``rows`` in order of ``ts_raw`` within ``by``: start_ts, end_ts and ``measures``.

    A run ends before a step longer than ``longest_step`` or a change in a
    column of ``same``.  Measures are aggregates that give the same when taken
    over parts first and then over the parts' results, such as sums and
    extremes, each of the column of its name.  ``rows`` has a ``stretch``.
    """
    parts = rows.withColumns({"start_ts": F.col("ts_raw"), "end_ts": F.col("ts_raw")})
    for within in ([*by, "stretch"], list(by)):
        parts = _merge_runs(parts, within, same, longest_step, measures)
    return parts


def interpolate(rows: DataFrame, by: Sequence[str], known: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace columns where they aren't known by values interpolated in ``ts_raw`` within ``by``.

    ``known`` maps a boolean column to the columns it speaks for.  Before the
    first and after the last known row its values are taken unchanged; without
    any the result is null.  ``rows`` has a ``stretch`` and one row per clock value.
    """
    by = list(by)
    here = [*by, "stretch"]
    values = {f"_{k}": F.when(F.col(k), F.struct("ts_raw", *cols)) for k, cols in known.items()}
    # The last known row of all stretches before, and the first of all after.
    edges = rows.withColumns(values).groupBy(*here).agg(*(end(f"_{k}").alias(f"{name}_{k}") for k in known
                                                          for end, name in ((F.max, "_last"), (F.min, "_first"))))
    sides = (("_last", "_before", F.col("stretch").asc(), F.col("ts_raw").asc()),
             ("_first", "_after", F.col("stretch").desc(), F.col("ts_raw").desc()))
    outside = edges.select(*here, *(
        F.last(f"{end}_{k}", ignorenulls=True).over(
            Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)).alias(f"{side}_{k}")
        for end, side, order, _ in sides for k in known))
    # Values are put together after the shuffle and replace the columns they hold, so none is moved or sorted twice.
    held = rows.repartition(*here).withColumns(values).drop(*(c for cols in known.values() for c in cols))
    inside = held.withColumns({f"_in{side}_{k}": F.last(f"_{k}", ignorenulls=True).over(
        Window.partitionBy(*here).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        for _, side, _, order in sides for k in known})
    joined = join_small(inside, outside, here)
    filled = {}
    for k, cols in known.items():
        before, after = (F.coalesce(f"_in{side}_{k}", f"{side}_{k}") for side in ("_before", "_after"))
        share = (F.col("ts_raw") - before["ts_raw"]) / (after["ts_raw"] - before["ts_raw"])
        for c in cols:
            between = before[c] + (after[c] - before[c]) * share
            filled[c] = F.when(F.col(k), F.col(f"_{k}")[c]).when(before.isNull(), after[c]) \
                .when(after.isNull(), before[c]).otherwise(between)
    return joined.withColumns(filled).select(*rows.columns)


def align(readings: DataFrame, clock_device: int, devices: Sequence[int], values: Sequence[str],
          tolerance: float = NOMINAL_STEP_MS) -> DataFrame:
    """Each reading of ``clock_device`` with the nearest reading in time of every device of the same participant.

    Per device d: ``ts_d`` and ``<value>_d``, null if no reading is within
    ``tolerance``; of two equally near the earlier counts.  Readings near the
    edge of a stretch are looked up in both, so one shuffle serves all devices.
    """
    t, reach = F.col("ts_raw"), 2 * tolerance
    shared = readings.withColumn("home", F.col("stretch")).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(stretch(t - reach), "home", stretch(t + reach)))))
    found = {}
    for d in devices:
        reading = F.when(F.col("device_id") == d, F.struct("ts_raw", *values))
        # Frames by value take in readings of the same moment, whatever their order.
        for side, order in (("before", t.asc()), ("after", t.desc())):
            frame = Window.partitionBy("participant_id", "stretch").orderBy(order)
            found[f"_{side}_{d}"] = F.last(reading, ignorenulls=True).over(frame)
    rows = shared.withColumns(found).where((F.col("device_id") == clock_device) & (F.col("stretch") == F.col("home")))
    columns = []
    for d in devices:
        before, after = F.col(f"_before_{d}"), F.col(f"_after_{d}")
        later = before.isNull() | F.coalesce(after["ts_raw"] - t < t - before["ts_raw"], F.lit(False))
        nearest = F.when(later, after).otherwise(before)
        near = F.when(F.abs(nearest["ts_raw"] - t) <= tolerance, nearest)
        columns += [near["ts_raw"].alias(f"ts_{d}"), *(near[v].alias(f"{v}_{d}") for v in values)]
    return rows.select("participant_id", "ts_raw", "activity", *columns)
