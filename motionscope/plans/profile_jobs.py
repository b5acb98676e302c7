"""Distribution profiles of the sample table: magnitudes, listings, box plots, histograms.

Each job takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.operators import features, quantiles
from motionscope.plans.sql_parts import LONG_CTE, MAGNITUDES_CTE, fences_cte
from motionscope.schema import RIGHT_WRIST, SAMPLE_COLUMNS, WALKING
from motionscope.session import new_work_dir
from motionscope.sources.tables import samples


def add_magnitudes(spark: SparkSession, root: str) -> DataFrame:
    """Sample id and the three sensor magnitudes of every sample."""
    return features.add_magnitudes(samples(spark, root)).select("sample_id", "acc_norm", "gyro_norm", "mag_norm")


ADD_MAGNITUDES_SQL = f"WITH {MAGNITUDES_CTE} SELECT sample_id, acc_norm, gyro_norm, mag_norm FROM m"


def enrich_samples(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write samples with their magnitudes as a table partitioned by device and read it back.

    Partitioning by device lets later per-device analyses prune whole folders.
    """
    output = output or new_work_dir(spark, "enriched_samples")
    enriched = features.add_magnitudes(samples(spark, root)).select(
        "sample_id", "participant_id", "device_id", "activity", "acc_norm", "gyro_norm", "mag_norm")
    enriched.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("device_id").parquet(output)
    back = spark.read.schema(enriched.schema).parquet(output)
    return back.select("sample_id", "participant_id", F.col("device_id").cast("bigint"), "activity",
                       "acc_norm", "gyro_norm", "mag_norm")


ENRICH_SAMPLES_SQL = f"""WITH {MAGNITUDES_CTE}
SELECT sample_id, participant_id, device_id, activity, acc_norm, gyro_norm, mag_norm FROM m"""


def filter_device(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """Every column of one device's rows."""
    return features.filter_device(samples(spark, root), device).select(*SAMPLE_COLUMNS)


FILTER_DEVICE_SQL = "SELECT * FROM motion_samples WHERE device_id = 2"


def filter_device_activity(spark: SparkSession, root: str, device: int = RIGHT_WRIST,
                           activity: int = WALKING) -> DataFrame:
    """Every column of one device's rows during one activity."""
    return features.filter_device_activity(samples(spark, root), device, activity).select(*SAMPLE_COLUMNS)


FILTER_DEVICE_ACTIVITY_SQL = "SELECT * FROM motion_samples WHERE device_id = 2 AND activity = 4"


def select_sensor_axes(spark: SparkSession, root: str, device: int = RIGHT_WRIST, activity: int = WALKING,
                       sensor: str = "acc") -> DataFrame:
    """One sensor's axes of the clustering subset as x, y, z, values unchanged."""
    subset = features.filter_device_activity(samples(spark, root), device, activity)
    return features.select_sensor_axes(subset, sensor)


SELECT_SENSOR_AXES_SQL = """SELECT sample_id, acc_x AS x, acc_y AS y, acc_z AS z
FROM motion_samples WHERE device_id = 2 AND activity = 4"""


def magnitudes_long(spark: SparkSession, root: str) -> DataFrame:
    """Three rows per sample: sensor and its magnitude."""
    return features.magnitudes_long(features.add_magnitudes(samples(spark, root)))


MAGNITUDES_LONG_SQL = f"WITH {MAGNITUDES_CTE}, {LONG_CTE} SELECT sample_id, device_id, activity, sensor, value FROM l"


def device_list(spark: SparkSession, root: str) -> DataFrame:
    """Devices present and their row counts, ascending."""
    return features.device_list(samples(spark, root))


DEVICE_LIST_SQL = "SELECT device_id, count(*) AS n_samples FROM motion_samples GROUP BY device_id ORDER BY device_id"


def device_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities present per device and their row counts, ascending."""
    return features.device_activities(samples(spark, root))


DEVICE_ACTIVITIES_SQL = """SELECT device_id, activity, count(*) AS n_samples FROM motion_samples
GROUP BY device_id, activity ORDER BY device_id, activity"""


def _long(spark: SparkSession, root: str) -> DataFrame:
    return features.magnitudes_long(features.add_magnitudes(samples(spark, root)),
                                    ids=("sample_id", "participant_id", "device_id", "activity"))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles, IQR and fences per device, activity and sensor."""
    return quantiles.iqr_fences(_long(spark, root), ["device_id", "activity", "sensor"])


IQR_FENCES_SQL = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE}, {fences_cte('device_id, activity')}
SELECT device_id, activity, sensor, n, q1, q3, iqr, lower, upper FROM f"""


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles and fences per device, activity and sensor, for very large inputs."""
    return quantiles.iqr_fences(_long(spark, root), ["device_id", "activity", "sensor"], exact=False)


def box_stats_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per activity and sensor, all devices pooled."""
    return quantiles.box_stats(_long(spark, root), ["activity", "sensor"])


def _box_sql(keys: str) -> str:
    return f"""WITH {MAGNITUDES_CTE}, {LONG_CTE},
q AS (
  SELECT {keys}, sensor, count(value) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM l WHERE value IS NOT NULL GROUP BY {keys}, sensor
), fq AS (
  SELECT *, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper FROM q
)
SELECT {', '.join('fq.' + k.strip() for k in keys.split(','))}, fq.sensor, fq.n, fq.q1, fq.median, fq.q3,
       least(fq.q1, min(l.value) FILTER (WHERE l.value >= fq.lower)) AS whisker_lo,
       greatest(fq.q3, max(l.value) FILTER (WHERE l.value <= fq.upper)) AS whisker_hi,
       CAST(count(*) FILTER (WHERE l.value < fq.lower OR l.value > fq.upper) AS BIGINT) AS n_fliers
FROM fq JOIN l ON {' AND '.join(f'l.{k.strip()} = fq.{k.strip()}' for k in keys.split(','))}
             AND l.sensor = fq.sensor AND l.value IS NOT NULL
GROUP BY {', '.join('fq.' + k.strip() for k in keys.split(','))}, fq.sensor, fq.n, fq.q1, fq.median, fq.q3"""


BOX_STATS_BY_ACTIVITY_SQL = _box_sql("activity")


def box_stats_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per device, activity and sensor."""
    return quantiles.box_stats(_long(spark, root), ["device_id", "activity", "sensor"])


BOX_STATS_BY_DEVICE_SQL = _box_sql("device_id, activity")


def approx_box_stats_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per activity and sensor from quantile sketches."""
    return quantiles.box_stats(_long(spark, root), ["activity", "sensor"], exact=False)


def box_fliers(spark: SparkSession, root: str) -> DataFrame:
    """Each magnitude strictly outside its activity and sensor fences, all devices pooled."""
    return quantiles.box_fliers(_long(spark, root), ["activity", "sensor"], ids=["sample_id", "device_id"])


BOX_FLIERS_SQL = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE}, {fences_cte('activity')}
SELECT l.sample_id, l.device_id, l.activity, l.sensor, l.value,
       CASE WHEN l.value < f.lower THEN 'low' ELSE 'high' END AS side
FROM l JOIN f ON l.activity = f.activity AND l.sensor = f.sensor
WHERE l.value < f.lower OR l.value > f.upper"""


def magnitude_histogram(spark: SparkSession, root: str, width: float = 0.25) -> DataFrame:
    """Counts per device, activity, sensor and magnitude bin of the given width."""
    return features.magnitude_histogram(features.add_magnitudes(samples(spark, root)), width)


MAGNITUDE_HISTOGRAM_SQL = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE}
SELECT device_id, activity, sensor, CAST(floor(value / 0.25e0) AS BIGINT) AS bin,
       CAST(floor(value / 0.25e0) AS BIGINT) * 0.25e0 AS bin_start, count(*) AS n
FROM l WHERE value IS NOT NULL GROUP BY ALL"""
