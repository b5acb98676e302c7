"""Column names and constants of the motion-sensor data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The three sensors of every wearable device, in the order results list them.
SENSORS = ("acc", "gyro", "mag")

# Axis columns of each sensor, x then y then z.
AXES = {
    "acc": ("acc_x", "acc_y", "acc_z"),
    "gyro": ("gyro_x", "gyro_y", "gyro_z"),
    "mag": ("mag_x", "mag_y", "mag_z"),
}

# Magnitude column of each sensor.
NORMS = {"acc": "acc_norm", "gyro": "gyro_norm", "mag": "mag_norm"}

AXIS_COLUMNS = tuple(c for s in SENSORS for c in AXES[s])
NORM_COLUMNS = tuple(NORMS[s] for s in SENSORS)

# A reading of a device clock: repeated deliveries share this key.
READING_KEY = ("participant_id", "device_id", "ts_raw")

# Default subjects of the analysis run: the right-wrist device while walking.
RIGHT_WRIST = 2
WALKING = 4

# Devices sample at 51.2 Hz, so consecutive readings are 19.53125 ms apart.
SAMPLING_RATE_HZ = 51.2
NOMINAL_STEP_MS = 1000.0 / SAMPLING_RATE_HZ

# Parameters of the standard analysis run: IQR multiplier, z-score thresholds, k-means and DBSCAN settings.
IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLDS = (3.0, 3.5, 4.0)
KMEANS_K = 8
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
SMALL_CLUSTER_PCT = 1.0
DBSCAN_EPS = 0.5
DBSCAN_MIN_SAMPLES = 20

# The twelve numeric fields of a delivered sensor CSV line, in file order.
LINE_FIELDS = ("device_id",) + AXIS_COLUMNS + ("ts_raw", "activity")

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("participant_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in AXIS_COLUMNS],
        T.StructField("ts_raw", T.DoubleType()),
        T.StructField("activity", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SAMPLE_COLUMNS = tuple(f.name for f in SAMPLE_SCHEMA.fields)
