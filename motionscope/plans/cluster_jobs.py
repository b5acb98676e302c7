"""k-means and DBSCAN jobs on the right-wrist walking accelerometer subset and on every group.

Points are samples whose three axes of the chosen sensor are neither null
nor NaN; repeated readings are separate points.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.functions.vectors import all_finite, all_numbers, finite_magnitude
from motionscope.operators import cells, clustering, density, features, outliers
from motionscope.operators.materialize import checkpoint_small
from motionscope.schema import (AXES, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, KMEANS_K, KMEANS_SEED, NORMS, RIGHT_WRIST, SENSORS,
                                SMALL_CLUSTER_PCT, WALKING)
from motionscope.sources.tables import samples


def subset_points(spark: SparkSession, root: str, device: int = RIGHT_WRIST, activity: int = WALKING,
                  sensor: str = "acc") -> DataFrame:
    """(sample_id, x, y, z) of one sensor for one device and activity, valid axes only."""
    rows = features.filter_device_activity(samples(spark, root), device, activity)
    return features.select_sensor_axes(rows.where(all_numbers(*AXES[sensor])), sensor)


def group_points(spark: SparkSession, root: str, sensor: str = "acc") -> DataFrame:
    """(sample_id, device_id, activity, x, y, z) of every sample with valid axes."""
    rows = samples(spark, root).where(all_numbers(*AXES[sensor]))
    return features.select_sensor_axes(rows, sensor, keep=("sample_id", "device_id", "activity"))


def _fit(spark, root, k=KMEANS_K, sensor="acc"):
    return clustering.kmeans(subset_points(spark, root, sensor=sensor), k=k)


def kmeans_labels(spark: SparkSession, root: str, k: int = KMEANS_K, sensor: str = "acc") -> DataFrame:
    """Cluster label of each subset point and the centre it was assigned to."""
    fit = _fit(spark, root, k, sensor)
    centres = fit.centres.select("cluster", F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("z").alias("cz"))
    return fit.labels.join(F.broadcast(centres), "cluster").select("sample_id", "cluster", "cx", "cy", "cz")


def kmeans_centroids(spark: SparkSession, root: str, k: int = KMEANS_K, sensor: str = "acc") -> DataFrame:
    """The centres of the subset's clusters with their sizes."""
    return _fit(spark, root, k, sensor).centres.select("cluster", "size", "x", "y", "z")


def kmeans_lloyd_first_points(spark: SparkSession, root: str, k: int = KMEANS_K, sensor: str = "acc") -> DataFrame:
    """Reproducible labels: Lloyd rounds from the k lowest sample ids, centres rounded to 9 decimals."""
    fit = clustering.kmeans(subset_points(spark, root, sensor=sensor), k=k, init="first", round_digits=9)
    return fit.labels.select("sample_id", "cluster")


def kmeans_per_sensor(spark: SparkSession, root: str, k: int = KMEANS_K) -> DataFrame:
    """Accelerometer, gyroscope and magnetometer axes of the subset clustered independently."""
    rows = features.filter_device_activity(samples(spark, root), RIGHT_WRIST, WALKING)
    long = features.axes_long(rows, ids=("sample_id",), sensors=SENSORS).where(all_numbers("x", "y", "z"))
    fit = clustering.kmeans(long, k=k, by=["sensor"])
    if {r["sensor"] for r in fit.centres.select("sensor").distinct().collect()} != set(SENSORS):
        raise ValueError(f"k-means needs at least k={k} points of every sensor")
    return fit.labels.select("sensor", "sample_id", "cluster")


def kmeans_per_group(spark: SparkSession, root: str, k: int = KMEANS_K) -> DataFrame:
    """k-means on accelerometer axes within every device and activity group at once."""
    fit = clustering.kmeans(group_points(spark, root), k=k, by=["device_id", "activity"],
                            min_points="skip")
    return fit.labels.select("sample_id", "device_id", "activity", "cluster")


def kmeans_elbow(spark: SparkSession, root: str, device: int = RIGHT_WRIST, activity: int = WALKING,
                 least: int = 2, most: int = 12) -> DataFrame:
    """Sum of squares and centres of k-means on one subset's accelerometer axes for every k, to choose k."""
    rows = features.filter_device_activity(samples(spark, root), device, activity)
    points = features.select_sensor_axes(rows.where(all_finite(*AXES["acc"])), "acc").persist(StorageLevel.MEMORY_AND_DISK)
    if points.count() < most:
        raise ValueError(f"k-means needs at least {most} points")
    fits = cells.elbow(points, range(least, most + 1), KMEANS_SEED)
    points.unpersist()
    return spark.createDataFrame([(k, n, float(cost), [tuple(c) for c in centres.tolist()]) for k, (n, cost, centres) in
                                  fits.items()],
                                 "k int, n_points long, wcss double, centres array<struct<x:double,y:double,z:double>>")


def cluster_sizes(spark: SparkSession, root: str, pct: float = SMALL_CLUSTER_PCT) -> DataFrame:
    """Size of each subset cluster, the small-cluster threshold and whether it falls under it."""
    return clustering.cluster_sizes(_fit(spark, root).labels, pct=pct)


def small_cluster_outliers(spark: SparkSession, root: str, pct: float = SMALL_CLUSTER_PCT) -> DataFrame:
    """Subset points in clusters holding less than ``pct`` percent of the points."""
    flagged = clustering.small_cluster_outliers(_fit(spark, root).labels, pct=pct)
    return flagged.select("sample_id", "cluster", "is_outlier")


def small_cluster_outliers_per_group(spark: SparkSession, root: str, pct: float = SMALL_CLUSTER_PCT) -> DataFrame:
    """Small-cluster flags from k-means within every device and activity group."""
    fit = clustering.kmeans(group_points(spark, root), k=KMEANS_K, by=["device_id", "activity"],
                            min_points="skip")
    flagged = clustering.small_cluster_outliers(fit.labels, by=["device_id", "activity"], pct=pct)
    return flagged.select("sample_id", "device_id", "activity", "cluster", "is_outlier")


def small_cluster_flags_from_labels(spark: SparkSession, root: str, pct: float = SMALL_CLUSTER_PCT) -> DataFrame:
    """Small-cluster flags over the reproducible lowest-id labelling."""
    labels = kmeans_lloyd_first_points(spark, root)
    return clustering.small_cluster_outliers(labels, pct=pct).select("sample_id", "cluster", "cluster_size",
                                                                     "is_outlier")


def cluster_cloud(spark: SparkSession, root: str) -> DataFrame:
    """Subset points in axis space with their k-means cluster."""
    return _fit(spark, root).labels.select("sample_id", "x", "y", "z", "cluster")


def kmeans_outlier_axis_cloud(spark: SparkSession, root: str, pct: float = SMALL_CLUSTER_PCT) -> DataFrame:
    """Subset points in axis space with cluster and small-cluster flag."""
    flagged = clustering.small_cluster_outliers(_fit(spark, root).labels, pct=pct)
    return flagged.select("sample_id", "x", "y", "z", "cluster", "is_outlier")


def dbscan_outliers(spark: SparkSession, root: str, eps: float = DBSCAN_EPS,
                    min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Neighbour count, core flag and noise flag of every subset point."""
    return density.dbscan_noise(subset_points(spark, root), eps, min_samples)


# Points of the subset: device 2, activity 4, accelerometer axes neither null nor NaN.
_SUBSET_POINTS = """p AS (
  SELECT sample_id, acc_x AS x, acc_y AS y, acc_z AS z FROM motion_samples
  WHERE device_id = 2 AND activity = 4
    AND CAST(acc_x AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(acc_y AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(acc_z AS VARCHAR) NOT IN ('nan', '-nan')
)"""

_SUBSET_DBSCAN = f"""WITH {_SUBSET_POINTS},
c AS (SELECT a.sample_id, count(*) AS n_neighbors FROM p a JOIN p b
        ON (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 0.25e0
      GROUP BY a.sample_id),
k AS (SELECT p.*, c.n_neighbors, c.n_neighbors >= 20 AS is_core FROM p JOIN c USING (sample_id)),
n AS (SELECT a.sample_id, bool_or(b.is_core) AS near_core FROM k a JOIN k b
        ON (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 0.25e0
      GROUP BY a.sample_id),
r AS (SELECT k.*, NOT k.is_core AND NOT n.near_core AS is_outlier FROM k JOIN n USING (sample_id))"""

DBSCAN_OUTLIERS_SQL = _SUBSET_DBSCAN + "\nSELECT sample_id, n_neighbors, is_core, is_outlier FROM r"


def dbscan_axis_cloud(spark: SparkSession, root: str) -> DataFrame:
    """Subset points in axis space marked as DBSCAN noise or not."""
    pts = subset_points(spark, root)
    flags = density.dbscan_noise(pts, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, count_neighbors=False)
    return pts.join(flags.select("sample_id", "is_outlier"), "sample_id").select("sample_id", "x", "y", "z",
                                                                                  "is_outlier")


DBSCAN_AXIS_CLOUD_SQL = _SUBSET_DBSCAN + "\nSELECT sample_id, x, y, z, is_outlier FROM r"


def dbscan_outliers_per_group(spark: SparkSession, root: str, eps: float = DBSCAN_EPS,
                              min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """DBSCAN core and noise flags within every device and activity group at once."""
    flags = density.dbscan_noise(group_points(spark, root), eps, min_samples, by=["device_id", "activity"],
                                 count_neighbors=False)
    return flags.select("sample_id", "device_id", "activity", "is_core", "is_outlier")


DBSCAN_OUTLIERS_PER_GROUP_SQL = """WITH p AS (
  SELECT sample_id, device_id, activity, acc_x AS x, acc_y AS y, acc_z AS z FROM motion_samples
  WHERE CAST(acc_x AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(acc_y AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(acc_z AS VARCHAR) NOT IN ('nan', '-nan')
),
c AS (SELECT a.sample_id, count(*) >= 20 AS is_core FROM p a JOIN p b
        ON a.device_id = b.device_id AND a.activity = b.activity
       AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 0.25e0
      GROUP BY a.sample_id),
k AS (SELECT p.*, c.is_core FROM p JOIN c USING (sample_id)),
n AS (SELECT a.sample_id, bool_or(b.is_core) AS near_core FROM k a JOIN k b
        ON a.device_id = b.device_id AND a.activity = b.activity
       AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 0.25e0
      GROUP BY a.sample_id)
SELECT k.sample_id, k.device_id, k.activity, k.is_core, NOT k.is_core AND NOT n.near_core AS is_outlier
FROM k JOIN n USING (sample_id)"""


def dbscan_outliers_by_sensor(spark: SparkSession, root: str, device: int = RIGHT_WRIST, activity: int = WALKING,
                              eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """DBSCAN noise on each sensor's axes for every sample of a subset; null where a sensor has no finite point."""
    rows = features.filter_device_activity(samples(spark, root), device, activity)
    points = features.axes_long(rows).where(all_finite("x", "y", "z"))
    flags = density.dbscan_noise(points, eps, min_samples, by=["sensor"], count_neighbors=False)
    noise = [F.max(F.when(F.col("sensor") == s, F.col("is_outlier"))).alias(f"{s}_out") for s in SENSORS]
    return rows.select("sample_id").join(flags.groupBy("sample_id").agg(*noise), "sample_id", "left")


def _sensor_noise_sql(sensor: str) -> str:
    near = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in AXES[sensor])
    return f"""{sensor}_p AS (SELECT * FROM s WHERE {" AND ".join(f"isfinite({c})" for c in AXES[sensor])}),
{sensor}_k AS (SELECT a.* FROM {sensor}_p a SEMI JOIN
  (SELECT a.sample_id FROM {sensor}_p a JOIN {sensor}_p b ON {near} <= 0.25e0 GROUP BY ALL HAVING count(*) >= 20) c USING (sample_id)),
{sensor} AS (SELECT sample_id, NOT EXISTS (SELECT 1 FROM {sensor}_k b WHERE {near} <= 0.25e0) AS {sensor}_out FROM {sensor}_p a)"""


DBSCAN_OUTLIERS_BY_SENSOR_SQL = f"""WITH s AS (SELECT * FROM motion_samples WHERE device_id = 2 AND activity = 4),
{", ".join(map(_sensor_noise_sql, SENSORS))}
SELECT sample_id, acc_out, gyro_out, mag_out
FROM s LEFT JOIN acc USING (sample_id) LEFT JOIN gyro USING (sample_id) LEFT JOIN mag USING (sample_id)"""


def outlier_flags_all_detectors(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Flags of all four detectors for every sample, each within the sample's device and activity.

    Clusters and DBSCAN noise are null where the accelerometer has no finite
    point, clusters also in groups with fewer points than clusters.
    """
    by = ["device_id", "activity"]
    rows = samples(spark, root)
    points = features.select_sensor_axes(rows.where(all_finite(*AXES["acc"])), "acc", keep=("sample_id", *by))
    labels = clustering.kmeans(points, by=by, min_points="skip").labels
    clusters = clustering.small_cluster_outliers(labels, by=by).select("sample_id", "cluster", F.col("is_outlier").alias("kmeans_out"))
    noise = density.dbscan_noise(points, by=by, count_neighbors=False).select("sample_id", F.col("is_outlier").alias("dbscan_out"))
    norms = checkpoint_small(rows.select("sample_id", *by, *(finite_magnitude(*AXES[s]).alias(NORMS[s]) for s in SENSORS)), "norms")
    fenced = outliers.iqr_outliers(norms, by=by).withColumnRenamed("is_outlier", "iqr_out")
    scored = outliers.zscore_outliers(fenced, threshold, by=by).withColumnRenamed("is_outlier", "zscore_out")
    return scored.join(clusters, "sample_id", "left").join(noise, "sample_id", "left") \
        .select("sample_id", *by, "iqr_out", "zscore_out", "cluster", "kmeans_out", "dbscan_out")
