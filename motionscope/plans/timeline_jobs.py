"""Recordings in time: bouts of activity, events of outliers, repaired tables and devices side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionscope.functions.vectors import all_finite, finite_magnitude
from motionscope.operators import features, outliers, timeline
from motionscope.operators.materialize import checkpoint_small
from motionscope.plans.sql_parts import MAGNITUDES_CTE, moments_cte, zscores_cte
from motionscope.schema import AXES, AXIS_COLUMNS, NORMS, RIGHT_WRIST, SENSORS
from motionscope.session import new_work_dir
from motionscope.sources.tables import samples

DEVICES = (1, 2, 3, 4, 5)

# Transitions and the activities before and after them that their labels name.
TRANSITIONS = ((8, 1, 2), (9, 2, 1), (10, 1, 3), (11, 3, 1), (12, 1, 4), (13, 4, 1), (14, 1, 6), (14, 1, 7), (15, 6, 4),
               (16, 7, 5))

# Each reading with a finite clock value, as it landed last.
_READINGS = """r AS (
  SELECT * FROM motion_samples WHERE isfinite(ts_raw)
  QUALIFY row_number() OVER (PARTITION BY participant_id, device_id, ts_raw ORDER BY received_at DESC, sample_id DESC) = 1
)"""


def _finite_magnitudes() -> dict:
    return {NORMS[s]: finite_magnitude(*AXES[s]) for s in SENSORS}


def activity_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken bouts of one activity, and whether labelled transitions join the activities they name."""
    by = ["participant_id", "device_id"]
    readings = timeline.latest_readings(samples(spark, root)).withColumn("n_readings", F.lit(1).cast("long"))
    bouts = timeline.runs(readings, by, {"n_readings": F.sum("n_readings")}, same=["activity"])
    order = Window.partitionBy(*by).orderBy("start_ts")
    gap = F.col("start_ts") - F.lag("end_ts").over(order), F.lead("start_ts").over(order) - F.col("end_ts")
    joined = bouts.withColumns({
        "previous_activity": F.when(gap[0] <= timeline.LONGEST_STEP_MS, F.lag("activity").over(order)),
        "next_activity": F.when(gap[1] <= timeline.LONGEST_STEP_MS, F.lead("activity").over(order))})
    named = F.array(*(F.struct(*map(F.lit, t)) for t in TRANSITIONS))
    seen = F.struct(*(F.coalesce(c, F.lit(-1)).cast("int") for c in ("activity", "previous_activity", "next_activity")))
    fits = F.when(F.col("activity").isin(sorted({t[0] for t in TRANSITIONS})), F.array_contains(named, seen))
    return joined.select(*by, "start_ts", "end_ts", "activity", "n_readings", "previous_activity", "next_activity",
                         fits.alias("fits_label"))


ACTIVITY_BOUTS_SQL = f"""WITH {_READINGS},
s AS (SELECT *, coalesce(ts_raw - lag(ts_raw) OVER w > 29.296875 OR activity <> lag(activity) OVER w, true) AS new
      FROM r WINDOW w AS (PARTITION BY participant_id, device_id ORDER BY ts_raw)),
n AS (SELECT *, sum(new::int) OVER (PARTITION BY participant_id, device_id ORDER BY ts_raw) AS run FROM s),
b AS (SELECT participant_id, device_id, min(ts_raw) AS start_ts, max(ts_raw) AS end_ts, any_value(activity) AS activity,
             count(*) AS n_readings FROM n GROUP BY participant_id, device_id, run),
j AS (SELECT *, CASE WHEN start_ts - lag(end_ts) OVER w <= 29.296875 THEN lag(activity) OVER w END AS previous_activity,
             CASE WHEN lead(start_ts) OVER w - end_ts <= 29.296875 THEN lead(activity) OVER w END AS next_activity
      FROM b WINDOW w AS (PARTITION BY participant_id, device_id ORDER BY start_ts))
SELECT *, CASE WHEN activity BETWEEN 8 AND 16 THEN
  coalesce((activity, previous_activity, next_activity) IN ({", ".join(map(str, TRANSITIONS))}), false) END AS fits_label
FROM j"""


def outlier_events(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Outlying readings of all devices of a participant gathered into events in time."""
    flagged = outliers.zscore_outliers(features.add_magnitudes(samples(spark, root)), threshold, by=["device_id", "activity"])
    moments = flagged.where(F.col("is_outlier") & all_finite("ts_raw")).withColumn("stretch", timeline.stretch()) \
        .groupBy("participant_id", "stretch", "ts_raw").agg(
            F.countDistinct("device_id").alias("n_readings"), F.collect_set("device_id").alias("devices"),
            F.max("max_abs_z").alias("peak_z"))
    return timeline.runs(moments, ["participant_id"], {
        "n_readings": F.sum("n_readings"), "devices": F.array_sort(F.array_distinct(F.flatten(F.collect_set("devices")))),
        "peak_z": F.max("peak_z")})


OUTLIER_EVENTS_SQL = f"""WITH {MAGNITUDES_CTE},
{moments_cte('device_id, activity')},
{zscores_cte('device_id, activity')},
o AS (SELECT * FROM z WHERE max_abs_z > 3 AND isfinite(ts_raw)),
s AS (SELECT *, coalesce(ts_raw - lag(ts_raw) OVER (PARTITION BY participant_id ORDER BY ts_raw) > 29.296875, true) AS new FROM o),
n AS (SELECT *, sum(new::int) OVER (PARTITION BY participant_id ORDER BY ts_raw ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT participant_id, ts_raw, bool_or(new) AS new FROM s GROUP BY ALL))
SELECT participant_id, min(ts_raw) AS start_ts, max(ts_raw) AS end_ts, count(DISTINCT (device_id, ts_raw)) AS n_readings,
       list_sort(list(DISTINCT device_id)) AS devices, max(max_abs_z) AS peak_z
FROM o JOIN n USING (participant_id, ts_raw) GROUP BY participant_id, run"""


def repair_outliers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every reading once, outlying and missing sensor values interpolated in time, and read the table back."""
    output = output or new_work_dir(spark, "repaired_samples")
    readings = checkpoint_small(timeline.latest_readings(samples(spark, root)).withColumns(_finite_magnitudes()), "readings")
    flagged = outliers.iqr_outliers(readings, by=["device_id", "activity"])
    states = {f"{s}_state": F.when(F.col(NORMS[s]).isNull(), "missing").when(F.col(f"{s}_out"), "outlier").otherwise("kept")
              for s in SENSORS}
    marked = flagged.withColumns(states).withColumns({f"{s}_kept": F.col(f"{s}_state") == "kept" for s in SENSORS})
    repaired = timeline.interpolate(marked, ["participant_id", "device_id"], {f"{s}_kept": AXES[s] for s in SENSORS}) \
        .select("participant_id", "device_id", "ts_raw", "activity", *AXIS_COLUMNS, *states)
    repaired.write.parquet(output)
    return spark.read.schema(repaired.schema).parquet(output)


def align_devices(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """Magnitudes of a participant's devices at the moments of one device's readings."""
    readings = timeline.latest_readings(samples(spark, root)).withColumns(
        {s: value for s, value in zip(SENSORS, _finite_magnitudes().values())})
    return timeline.align(readings.select("participant_id", "device_id", "stretch", "ts_raw", "activity", *SENSORS), device,
                          DEVICES, SENSORS)


def _nearest_sql(device: int) -> str:
    return f"""LEFT JOIN LATERAL (
  SELECT ts_raw AS ts_{device}, acc AS acc_{device}, gyro AS gyro_{device}, mag AS mag_{device} FROM v
  WHERE v.participant_id = a.participant_id AND v.device_id = {device} AND abs(v.ts_raw - a.ts_raw) <= 19.53125
  ORDER BY abs(v.ts_raw - a.ts_raw), v.ts_raw LIMIT 1) d{device} ON true"""


_FINITE_MAGNITUDES = ", ".join(
    f"CASE WHEN isfinite({s}_x) AND isfinite({s}_y) AND isfinite({s}_z) "
    f"THEN sqrt({s}_x * {s}_x + {s}_y * {s}_y + {s}_z * {s}_z) END AS {s}" for s in SENSORS)

ALIGN_DEVICES_SQL = f"""WITH {_READINGS},
v AS (SELECT participant_id, device_id, ts_raw, activity, {_FINITE_MAGNITUDES} FROM r)
SELECT a.participant_id, a.ts_raw, a.activity, {", ".join(f"ts_{d}, acc_{d}, gyro_{d}, mag_{d}" for d in DEVICES)}
FROM v a {" ".join(_nearest_sql(d) for d in DEVICES)} WHERE a.device_id = 2"""
