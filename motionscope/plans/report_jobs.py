"""The full outlier analysis run as one report table.

Rows are (method, param, [device_id,] activity, n_total, n_outliers,
outlier_pct): IQR density per activity, the z-score sweep, small k-means
clusters and DBSCAN noise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.functions.vectors import all_numbers
from motionscope.operators import clustering, density, features, outliers
from motionscope.plans.outlier_jobs import _ALL_FLAGS
from motionscope.plans.sql_parts import moments_cte, zscores_cte
from motionscope.schema import (AXES, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, KMEANS_K, RIGHT_WRIST, SMALL_CLUSTER_PCT,
                                WALKING, ZSCORE_THRESHOLDS)
from motionscope.session import new_work_dir
from motionscope.sources.tables import samples

REPORT_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()), T.StructField("param", T.DoubleType()),
    T.StructField("activity", T.LongType()), T.StructField("n_total", T.LongType()),
    T.StructField("n_outliers", T.LongType()), T.StructField("outlier_pct", T.DoubleType())])


def _pct(df: DataFrame) -> DataFrame:
    return df.withColumn("outlier_pct", F.try_divide(F.lit(100.0) * F.col("n_outliers"), F.col("n_total")))


def _row(method: str, param: float | None, activity: int | None, flagged: DataFrame) -> DataFrame:
    agg = flagged.agg(F.count(F.lit(1)).alias("n_total"),
                      F.count_if(F.col("is_outlier")).cast("bigint").alias("n_outliers"))
    return _pct(agg.select(F.lit(method).alias("method"), F.lit(param).cast("double").alias("param"),
                           F.lit(activity).cast("bigint").alias("activity"), "n_total", "n_outliers"))


def outlier_report_frame(rows: DataFrame, device: int = RIGHT_WRIST, activity: int = WALKING,
                         thresholds=ZSCORE_THRESHOLDS, k: int = KMEANS_K, pct: float = SMALL_CLUSTER_PCT,
                         eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Run the four detectors on one device's rows of a sample table and combine their counts.

    Magnitudes are computed once on a persisted copy of the device's rows and
    shared by every detector.  An empty sample table gives an empty report
    before any statistics run; fewer than ``k`` points of the activity raise,
    as in every k-means job.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        return spark.createDataFrame([], REPORT_SCHEMA)
    dev = features.add_magnitudes(features.filter_device(rows, device)).persist(StorageLevel.MEMORY_AND_DISK)
    iqr = outliers.outlier_density(outliers.iqr_outliers(dev, by=["activity"]), ["activity"])
    parts = [iqr.select(F.lit("iqr").alias("method"), F.lit(None).cast("double").alias("param"), "activity",
                        "n_total", "n_outliers", "outlier_pct")]
    sweep = outliers.zscore_sweep(dev, thresholds, by=["activity"], count_by=[])
    parts.append(_pct(sweep.select(F.lit("zscore").alias("method"), F.col("threshold").alias("param"),
                                   F.lit(None).cast("bigint").alias("activity"), "n_total", "n_outliers")))
    pts = features.select_sensor_axes(
        dev.where((F.col("activity") == F.lit(activity)) & all_numbers(*AXES["acc"])), "acc")
    labels = clustering.kmeans(pts, k=k).labels
    parts.append(_row("kmeans", pct, activity, clustering.small_cluster_outliers(labels, pct=pct)))
    noise = density.dbscan_noise(pts, eps, min_samples, count_neighbors=False)
    parts.append(_row("dbscan", eps, activity, noise))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def outlier_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The right-wrist analysis run, written as a report table and read back."""
    report = outlier_report_frame(samples(spark, root))
    output = output or new_work_dir(spark, "outlier_report")
    report.coalesce(1).write.mode("overwrite").parquet(output)
    return spark.read.schema(REPORT_SCHEMA).parquet(output)


def outlier_report_all_devices(spark: SparkSession, root: str, thresholds=ZSCORE_THRESHOLDS) -> DataFrame:
    """The IQR and z-score parts of the analysis run for every device."""
    rows = samples(spark, root)
    enriched = features.add_magnitudes(rows).persist(StorageLevel.MEMORY_AND_DISK)
    by = ["device_id", "activity"]
    iqr = outliers.outlier_density(outliers.iqr_outliers(enriched, by=by), by)
    iqr = iqr.select(F.lit("iqr").alias("method"), F.lit(None).cast("double").alias("param"), "device_id",
                     "activity", "n_total", "n_outliers", "outlier_pct")
    sweep = outliers.zscore_sweep(enriched, thresholds, by=by, count_by=["device_id"])
    z = _pct(sweep.select(F.lit("zscore").alias("method"), F.col("threshold").alias("param"), "device_id",
                          F.lit(None).cast("bigint").alias("activity"), "n_total", "n_outliers"))
    return iqr.unionByName(z)


OUTLIER_REPORT_ALL_DEVICES_SQL = _ALL_FLAGS + f""",
{moments_cte('device_id, activity')},
{zscores_cte('device_id, activity')},
t AS (SELECT unnest([3.0e0, 3.5e0, 4.0e0]) AS threshold)
SELECT 'iqr' AS method, CAST(NULL AS DOUBLE) AS param, device_id, activity, count(*) AS n_total,
       CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_outliers,
       100e0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct
FROM flagged GROUP BY device_id, activity
UNION ALL
SELECT 'zscore', t.threshold, z.device_id, CAST(NULL AS BIGINT), count(*),
       CAST(count(*) FILTER (WHERE z.max_abs_z > t.threshold) AS BIGINT),
       100e0 * count(*) FILTER (WHERE z.max_abs_z > t.threshold) / count(*)
FROM z, t GROUP BY z.device_id, t.threshold"""
