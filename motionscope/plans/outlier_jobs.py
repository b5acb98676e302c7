"""IQR and z-score outlier jobs over the sample table.

Fences are exact 1.5 IQR fences per group and sensor; z-scores use the
population deviation per group.  Null magnitudes never flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.operators import features, outliers
from motionscope.plans.sql_parts import (LONG_CTE, MAGNITUDES_CTE, fences_cte, iqr_flags_cte, moments_cte,
                                         zscores_cte)
from motionscope.schema import RIGHT_WRIST, ZSCORE_THRESHOLDS
from motionscope.sources.tables import read_table, samples


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return features.add_magnitudes(samples(spark, root))


def _device(spark: SparkSession, root: str, device: int) -> DataFrame:
    return features.add_magnitudes(features.filter_device(samples(spark, root), device))


# Rows of device 2 with magnitudes, the fences of its activities and the flags.
_DEVICE_FLAGS = f"""WITH {MAGNITUDES_CTE},
d AS (SELECT * FROM m WHERE device_id = 2),
{LONG_CTE.replace('FROM m', 'FROM d')},
{fences_cte('activity')},
{iqr_flags_cte('activity', rows='d')},
flagged AS (SELECT *, acc_out OR gyro_out OR mag_out AS is_outlier FROM flags)"""

# Rows of every device with the fences of their device and activity.
_ALL_FLAGS = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE},
{fences_cte('device_id, activity')},
{iqr_flags_cte('device_id, activity')},
flagged AS (SELECT *, acc_out OR gyro_out OR mag_out AS is_outlier FROM flags)"""


def iqr_outliers(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """Per-sensor and combined IQR flags of one device, fences per activity and sensor."""
    flagged = outliers.iqr_outliers(_device(spark, root, device), by=["activity"])
    return flagged.select("sample_id", "activity", "acc_out", "gyro_out", "mag_out", "is_outlier")


IQR_OUTLIERS_SQL = _DEVICE_FLAGS + "\nSELECT sample_id, activity, acc_out, gyro_out, mag_out, is_outlier FROM flagged"


def iqr_outlier_density(spark: SparkSession, root: str, device: int = RIGHT_WRIST, exact: bool = True) -> DataFrame:
    """Percentage of each activity's rows of one device that are IQR outliers in any magnitude."""
    flagged = outliers.iqr_outliers(_device(spark, root, device), by=["activity"], exact=exact)
    return outliers.outlier_density(flagged, ["activity"])


IQR_OUTLIER_DENSITY_SQL = _DEVICE_FLAGS + """
SELECT activity, count(*) AS n_total, CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct
FROM flagged GROUP BY activity"""


def approx_iqr_outlier_density(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """As :func:`iqr_outlier_density` with sketch-based quartiles, for very large inputs."""
    return iqr_outlier_density(spark, root, device, exact=False)


def iqr_outlier_count(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """One row: rows of the device and how many are IQR outliers."""
    flagged = outliers.iqr_outliers(_device(spark, root, device), by=["activity"])
    return outliers.outlier_count(flagged)


IQR_OUTLIER_COUNT_SQL = _DEVICE_FLAGS + """
SELECT count(*) AS n_total, CAST(coalesce(count(*) FILTER (WHERE is_outlier), 0) AS BIGINT) AS n_outliers FROM flagged"""


def iqr_outlier_rows(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """The device's rows that are IQR outliers in any magnitude, with their magnitudes."""
    flagged = outliers.iqr_outliers(_device(spark, root, device), by=["activity"])
    _, outlying = outliers.split_outliers(flagged)
    return outlying.select("sample_id", "activity", "acc_norm", "gyro_norm", "mag_norm")


IQR_OUTLIER_ROWS_SQL = _DEVICE_FLAGS + "\nSELECT sample_id, activity, acc_norm, gyro_norm, mag_norm FROM flagged WHERE is_outlier"


def iqr_inlier_rows(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """The device's rows that are not IQR outliers in any magnitude."""
    flagged = outliers.iqr_outliers(_device(spark, root, device), by=["activity"])
    inlying, _ = outliers.split_outliers(flagged)
    return inlying.select("sample_id", "activity", "acc_norm", "gyro_norm", "mag_norm")


IQR_INLIER_ROWS_SQL = _DEVICE_FLAGS + "\nSELECT sample_id, activity, acc_norm, gyro_norm, mag_norm FROM flagged WHERE NOT is_outlier"


def iqr_outliers_all_devices(spark: SparkSession, root: str) -> DataFrame:
    """IQR flags of every row, fences per device, activity and sensor."""
    flagged = outliers.iqr_outliers(_enriched(spark, root), by=["device_id", "activity"])
    return flagged.select("sample_id", "device_id", "activity", "acc_out", "gyro_out", "mag_out", "is_outlier")


IQR_OUTLIERS_ALL_DEVICES_SQL = _ALL_FLAGS + """
SELECT sample_id, device_id, activity, acc_out, gyro_out, mag_out, is_outlier FROM flagged"""


def iqr_outlier_density_all_devices(spark: SparkSession, root: str) -> DataFrame:
    """IQR outlier percentage per device and activity."""
    flagged = outliers.iqr_outliers(_enriched(spark, root), by=["device_id", "activity"])
    return outliers.outlier_density(flagged, ["device_id", "activity"])


IQR_OUTLIER_DENSITY_ALL_DEVICES_SQL = _ALL_FLAGS + """
SELECT device_id, activity, count(*) AS n_total, CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct
FROM flagged GROUP BY device_id, activity"""


def outlier_density_by_participant(spark: SparkSession, root: str) -> DataFrame:
    """IQR outlier percentage per participant, device and activity; fences pool all participants."""
    flagged = outliers.iqr_outliers(_enriched(spark, root), by=["device_id", "activity"])
    return outliers.outlier_density(flagged, ["participant_id", "device_id", "activity"])


OUTLIER_DENSITY_BY_PARTICIPANT_SQL = _ALL_FLAGS + """
SELECT participant_id, device_id, activity, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct
FROM flagged GROUP BY participant_id, device_id, activity"""


def transition_vs_basic_density(spark: SparkSession, root: str) -> DataFrame:
    """IQR outlier percentage per device for basic activities versus postural transitions."""
    flagged = outliers.iqr_outliers(_enriched(spark, root), by=["device_id", "activity"])
    codes = read_table(spark, root, "activity_codes").select("activity", "kind")
    # The code list has one row per activity code and does not grow with the data.
    labelled = flagged.join(F.broadcast(codes), "activity", "left")
    return outliers.outlier_density(labelled, ["device_id", "kind"])


TRANSITION_VS_BASIC_DENSITY_SQL = _ALL_FLAGS + """
SELECT flagged.device_id, c.kind, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct
FROM flagged LEFT JOIN activity_codes c ON c.activity = flagged.activity
GROUP BY flagged.device_id, c.kind"""


def outlier_samples_labelled(spark: SparkSession, root: str) -> DataFrame:
    """IQR outlier rows of all devices with device location, activity label and flagging sensors."""
    flagged = outliers.iqr_outliers(_enriched(spark, root), by=["device_id", "activity"])
    devices = read_table(spark, root, "wear_devices").select("device_id", "location")
    codes = read_table(spark, root, "activity_codes").select("activity", "label", "kind")
    sensors = F.concat_ws(",", *[F.when(F.col(f"{s}_out"), F.lit(s)) for s in ("acc", "gyro", "mag")])
    rows = flagged.where(F.col("is_outlier"))
    # Both code lists are fixed, tiny tables.
    rows = rows.join(F.broadcast(devices), "device_id", "left").join(F.broadcast(codes), "activity", "left")
    return rows.select("sample_id", "participant_id", "device_id", "location", "activity", "label", "kind",
                       sensors.alias("flagged_sensors"))


OUTLIER_SAMPLES_LABELLED_SQL = _ALL_FLAGS + """
SELECT f.sample_id, f.participant_id, f.device_id, w.location, f.activity, c.label, c.kind,
       concat_ws(',', CASE WHEN acc_out THEN 'acc' END, CASE WHEN gyro_out THEN 'gyro' END,
                 CASE WHEN mag_out THEN 'mag' END) AS flagged_sensors
FROM flagged f LEFT JOIN wear_devices w ON w.device_id = f.device_id
LEFT JOIN activity_codes c ON c.activity = f.activity
WHERE is_outlier"""


def group_moments(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """Mean and population deviation of each magnitude per activity of one device."""
    return outliers.group_moments_long(_device(spark, root, device), by=["activity"])


GROUP_MOMENTS_SQL = f"""WITH {MAGNITUDES_CTE},
d AS (SELECT * FROM m WHERE device_id = 2),
{LONG_CTE.replace('FROM m', 'FROM d')}
SELECT activity, sensor, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS sd
FROM l WHERE value IS NOT NULL GROUP BY activity, sensor"""

# Rows of device 2 with z-scores over the moments of their activity.
_DEVICE_Z = f"""WITH {MAGNITUDES_CTE},
d AS (SELECT * FROM m WHERE device_id = 2),
{moments_cte('activity', rows='d')},
{zscores_cte('activity', rows='d')}"""

_ALL_Z = f"""WITH {MAGNITUDES_CTE},
{moments_cte('device_id, activity')},
{zscores_cte('device_id, activity')}"""


def zscore_outliers(spark: SparkSession, root: str, device: int = RIGHT_WRIST, threshold: float = 3.0) -> DataFrame:
    """Per-sensor z-scores of one device within its activities and the any-sensor flag."""
    flagged = outliers.zscore_outliers(_device(spark, root, device), threshold, by=["activity"])
    return flagged.select("sample_id", "activity", "z_acc", "z_gyro", "z_mag", "is_outlier")


ZSCORE_OUTLIERS_SQL = _DEVICE_Z + """
SELECT sample_id, activity, z_acc, z_gyro, z_mag, coalesce(max_abs_z > 3, false) AS is_outlier FROM z"""


def zscore_sweep(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """Z-score outlier counts of one device per activity at thresholds 3, 3.5 and 4."""
    sweep = outliers.zscore_sweep(_device(spark, root, device), ZSCORE_THRESHOLDS, by=["activity"])
    return sweep.select("threshold", "activity", "n_total", "n_outliers")


ZSCORE_SWEEP_SQL = _DEVICE_Z + """,
t AS (SELECT unnest([3.0e0, 3.5e0, 4.0e0]) AS threshold)
SELECT t.threshold, z.activity, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE z.max_abs_z > t.threshold) AS BIGINT) AS n_outliers
FROM z, t GROUP BY t.threshold, z.activity"""


def zscore_outliers_by_device_activity(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Z-score flags of every row with moments per device and activity."""
    flagged = outliers.zscore_outliers(_enriched(spark, root), threshold, by=["device_id", "activity"])
    return flagged.select("sample_id", "device_id", "activity", "max_abs_z", "is_outlier")


ZSCORE_OUTLIERS_BY_DEVICE_ACTIVITY_SQL = _ALL_Z + """
SELECT sample_id, device_id, activity, max_abs_z, coalesce(max_abs_z > 3, false) AS is_outlier FROM z"""


def zscore_sweep_all_devices(spark: SparkSession, root: str) -> DataFrame:
    """Z-score outlier counts per device at thresholds 3, 3.5 and 4, moments per device and activity."""
    sweep = outliers.zscore_sweep(_enriched(spark, root), ZSCORE_THRESHOLDS, by=["device_id", "activity"],
                                  count_by=["device_id"])
    return sweep.select("device_id", "threshold", "n_total", "n_outliers",
                        (F.lit(100.0) * F.col("n_outliers") / F.col("n_total")).alias("outlier_pct"))


ZSCORE_SWEEP_ALL_DEVICES_SQL = _ALL_Z + """,
t AS (SELECT unnest([3.0e0, 3.5e0, 4.0e0]) AS threshold)
SELECT z.device_id, t.threshold, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE z.max_abs_z > t.threshold) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE z.max_abs_z > t.threshold) / count(*) AS outlier_pct
FROM z, t GROUP BY z.device_id, t.threshold"""


def outlier_strip(spark: SparkSession, root: str, device: int = RIGHT_WRIST, threshold: float = 3.0,
                  magnitude: str = "acc_norm") -> DataFrame:
    """One magnitude against activity, each point marked by its z-score flag."""
    flagged = outliers.zscore_outliers(_device(spark, root, device), threshold, by=["activity"])
    return (flagged.where(F.col(magnitude).isNotNull())
            .select("sample_id", "activity", F.col(magnitude).alias("value"), "is_outlier"))


OUTLIER_STRIP_SQL = _DEVICE_Z + """
SELECT sample_id, activity, acc_norm AS value, coalesce(max_abs_z > 3, false) AS is_outlier
FROM z WHERE acc_norm IS NOT NULL"""


def outlier_strip_binned(spark: SparkSession, root: str, device: int = RIGHT_WRIST, threshold: float = 3.0,
                         width: float = 0.5) -> DataFrame:
    """Counts of the accelerometer magnitude per activity, bin and z-score flag."""
    strip = outlier_strip(spark, root, device, threshold)
    binned = strip.withColumn("bin", F.floor(F.col("value") / F.lit(float(width))).cast("bigint"))
    return binned.groupBy("activity", "bin", "is_outlier").agg(F.count(F.lit(1)).alias("n"))


OUTLIER_STRIP_BINNED_SQL = _DEVICE_Z + """
SELECT activity, CAST(floor(acc_norm / 0.5e0) AS BIGINT) AS bin, coalesce(max_abs_z > 3, false) AS is_outlier,
       count(*) AS n
FROM z WHERE acc_norm IS NOT NULL GROUP BY ALL"""


def outlier_magnitude_cloud(spark: SparkSession, root: str, device: int = RIGHT_WRIST) -> DataFrame:
    """The device's rows in magnitude space, flagged at thresholds 3, 3.5 and 4."""
    scored = outliers.zscores(_device(spark, root, device), by=["activity"])
    entries = [F.struct(F.lit(float(t)).alias("threshold"),
                        F.coalesce(F.col("max_abs_z") > F.lit(float(t)), F.lit(False)).alias("is_outlier"))
               for t in ZSCORE_THRESHOLDS]
    return scored.select("sample_id", "acc_norm", "gyro_norm", "mag_norm", F.inline(F.array(*entries))).select(
        "threshold", "sample_id", "acc_norm", "gyro_norm", "mag_norm", "is_outlier")


OUTLIER_MAGNITUDE_CLOUD_SQL = _DEVICE_Z + """,
t AS (SELECT unnest([3.0e0, 3.5e0, 4.0e0]) AS threshold)
SELECT t.threshold, z.sample_id, z.acc_norm, z.gyro_norm, z.mag_norm,
       coalesce(z.max_abs_z > t.threshold, false) AS is_outlier
FROM z, t"""


def outlier_magnitude_cloud_binned(spark: SparkSession, root: str, device: int = RIGHT_WRIST,
                                   threshold: float = 3.0, width: float = 1.0) -> DataFrame:
    """3-D binned counts of the three magnitudes by z-score flag."""
    flagged = outliers.zscore_outliers(_device(spark, root, device), threshold, by=["activity"])
    complete = flagged.where(F.col("acc_norm").isNotNull() & F.col("gyro_norm").isNotNull()
                             & F.col("mag_norm").isNotNull())
    w = F.lit(float(width))
    bins = {f"{s}_bin": F.floor(F.col(f"{s}_norm") / w).cast("bigint") for s in ("acc", "gyro", "mag")}
    return complete.select(*[e.alias(n) for n, e in bins.items()], "is_outlier").groupBy(
        "acc_bin", "gyro_bin", "mag_bin", "is_outlier").agg(F.count(F.lit(1)).alias("n"))


OUTLIER_MAGNITUDE_CLOUD_BINNED_SQL = _DEVICE_Z + """
SELECT CAST(floor(acc_norm / 1e0) AS BIGINT) AS acc_bin, CAST(floor(gyro_norm / 1e0) AS BIGINT) AS gyro_bin,
       CAST(floor(mag_norm / 1e0) AS BIGINT) AS mag_bin, coalesce(max_abs_z > 3, false) AS is_outlier, count(*) AS n
FROM z WHERE acc_norm IS NOT NULL AND gyro_norm IS NOT NULL AND mag_norm IS NOT NULL GROUP BY ALL"""


def detector_agreement(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """How many rows the IQR and z-score detectors flag per device and activity, and how many both."""
    enriched = _enriched(spark, root)
    by = ["device_id", "activity"]
    iqr = outliers.iqr_outliers(enriched, by=by).withColumnRenamed("is_outlier", "iqr_flag")
    both = outliers.zscore_outliers(iqr, threshold, by=by).withColumnRenamed("is_outlier", "z_flag")
    i, z = F.col("iqr_flag"), F.col("z_flag")
    agg = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(i).cast("bigint").alias("n_iqr"),
        F.count_if(z).cast("bigint").alias("n_zscore"), F.count_if(i & z).cast("bigint").alias("n_both"),
        F.count_if(i | z).cast("bigint").alias("n_either"))
    return agg.withColumn("jaccard", F.when(F.col("n_either") > 0, F.col("n_both") / F.col("n_either")))


DETECTOR_AGREEMENT_SQL = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE},
{fences_cte('device_id, activity')},
{iqr_flags_cte('device_id, activity')},
{moments_cte('device_id, activity')},
{zscores_cte('device_id, activity', rows='flags')},
b AS (SELECT device_id, activity, acc_out OR gyro_out OR mag_out AS i, coalesce(max_abs_z > 3, false) AS zf FROM z)
SELECT device_id, activity, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE i) AS BIGINT) AS n_iqr, CAST(count(*) FILTER (WHERE zf) AS BIGINT) AS n_zscore,
       CAST(count(*) FILTER (WHERE i AND zf) AS BIGINT) AS n_both,
       CAST(count(*) FILTER (WHERE i OR zf) AS BIGINT) AS n_either,
       CASE WHEN count(*) FILTER (WHERE i OR zf) > 0
            THEN count(*) FILTER (WHERE i AND zf) / count(*) FILTER (WHERE i OR zf) END AS jaccard
FROM b GROUP BY device_id, activity"""


def zscore_sweep_by_participant(spark: SparkSession, root: str) -> DataFrame:
    """Z-score outlier counts per participant and device at thresholds 3, 3.5 and 4.

    Moments are taken per participant, device and activity, so each person's
    own movement sets the scale instead of the pool of all participants.
    """
    by = ["participant_id", "device_id", "activity"]
    sweep = outliers.zscore_sweep(_enriched(spark, root), ZSCORE_THRESHOLDS, by=by,
                                  count_by=["participant_id", "device_id"])
    return sweep.select("participant_id", "device_id", "threshold", "n_total", "n_outliers",
                        (F.lit(100.0) * F.col("n_outliers") / F.col("n_total")).alias("outlier_pct"))


ZSCORE_SWEEP_BY_PARTICIPANT_SQL = f"""WITH {MAGNITUDES_CTE},
{moments_cte('participant_id, device_id, activity')},
{zscores_cte('participant_id, device_id, activity')},
t AS (SELECT unnest([3.0e0, 3.5e0, 4.0e0]) AS threshold)
SELECT z.participant_id, z.device_id, t.threshold, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE z.max_abs_z > t.threshold) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE z.max_abs_z > t.threshold) / count(*) AS outlier_pct
FROM z, t GROUP BY z.participant_id, z.device_id, t.threshold"""


def outlier_flags_per_sample(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """The IQR and z-score flags of every sample side by side, both per device and activity.

    Both detectors read one enriched scan; the fences and the moments are
    small group tables joined to the rows by broadcast.
    """
    by = ["device_id", "activity"]
    iqr = outliers.iqr_outliers(_enriched(spark, root), by=by).withColumnRenamed("is_outlier", "iqr_outlier")
    both = outliers.zscore_outliers(iqr, threshold, by=by).withColumnRenamed("is_outlier", "zscore_outlier")
    return both.select("sample_id", "device_id", "activity", "iqr_outlier", "zscore_outlier", "max_abs_z")


OUTLIER_FLAGS_PER_SAMPLE_SQL = f"""WITH {MAGNITUDES_CTE}, {LONG_CTE},
{fences_cte('device_id, activity')},
{iqr_flags_cte('device_id, activity')},
{moments_cte('device_id, activity')},
{zscores_cte('device_id, activity', rows='flags')}
SELECT sample_id, device_id, activity, acc_out OR gyro_out OR mag_out AS iqr_outlier,
       coalesce(max_abs_z > 3, false) AS zscore_outlier, max_abs_z
FROM z"""
