"""The sample store, and committed snapshots of small streaming results.

The sample store holds one row per reading, partitioned by device,
participant and an hour of the device clock.  An upsert reads only the
partitions that its rows fall in (a semi-join on the partition columns lets
Spark prune the rest), keeps the latest-landed row of each reading and
replaces exactly those partitions with a dynamic overwrite.  Spark writes the
new partitions beside the old ones and swaps them once all tasks are done, so
the store can be read and replaced in one job.  The cost of an upsert follows
the partitions it touches, not the size of the store.  Merging is idempotent,
so a retried or replayed upsert, even after a failure that replaced only some
partitions, leaves the same content.

Small complete results of streaming queries are written as numbered
snapshots ``v=<n>`` marked complete by a ``_COMMITTED`` file; readers take
the highest complete one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.operators.readings import latest_per_reading
from motionscope.schema import READING_KEY, SAMPLE_SCHEMA

MARKER = "_COMMITTED"

STORE_COLUMNS = tuple(READING_KEY) + tuple(c for c in SAMPLE_SCHEMA.names if c not in READING_KEY)

# Partition columns of the sample store; clock_bucket is floor(ts_raw / CLOCK_BUCKET).
STORE_PARTITIONS = ("device_id", "participant_id", "clock_bucket")
# One hour of a millisecond device clock.
CLOCK_BUCKET = 3_600_000.0
# Most touched partitions read by their folders; beyond it the store is filtered by a join.
TOUCHED_FOLDER_LIMIT = 20_000
# Folder name Spark gives a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

STORE_SCHEMA = T.StructType(SAMPLE_SCHEMA.fields + [T.StructField("clock_bucket", T.LongType())])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete snapshots of a snapshot table, ascending."""
    fs, root = _fs_and_path(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath().toString() + "/" + MARKER)
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def snapshot_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:010d}"


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The content of a sample store: one row per reading, or None for a store never written."""
    if not _exists(spark, store):
        return None
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


def _touched_partitions(spark: SparkSession, store: str, touched: DataFrame) -> DataFrame | None:
    """The store rows of the partitions listed in ``touched``, reading only those folders.

    The touched partitions are counted first; up to ``TOUCHED_FOLDER_LIMIT``
    their folders are read directly, beyond it the store is scanned and
    filtered by a join on the partition columns.
    """
    parts = list(STORE_PARTITIONS)
    touched = touched.persist()
    if touched.count() > TOUCHED_FOLDER_LIMIT:
        current = spark.read.schema(STORE_SCHEMA).parquet(store)
        listed = touched.select(*[F.col(c).alias(f"touched_{c}") for c in parts])
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in parts))
        return current.join(listed, same, "left_semi")
    fs, _ = _fs_and_path(spark, store)
    folders = []
    for row in touched.collect():
        rel = "/".join(f"{c}={NULL_PARTITION if row[c] is None else row[c]}" for c in parts)
        folder = f"{store.rstrip('/')}/{rel}"
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)):
            folders.append(folder)
    touched.unpersist()
    if not folders:
        return None
    return spark.read.schema(STORE_SCHEMA).option("basePath", store).parquet(*folders)


def upsert_readings(spark: SparkSession, store: str, updates: DataFrame, key: Sequence[str] = READING_KEY,
                    bucket_width: float = CLOCK_BUCKET) -> None:
    """Merge ``updates`` into the store, keeping the latest-landed row of each reading.

    Only the partitions that hold an updated reading are read and rewritten.
    """
    bucket = F.floor(F.col("ts_raw") / F.lit(float(bucket_width))).cast("bigint")
    rows = updates.select(*SAMPLE_SCHEMA.names).withColumn("clock_bucket", bucket)
    parts = list(STORE_PARTITIONS)
    if _exists(spark, store):
        current = _touched_partitions(spark, store, rows.select(*parts).distinct())
        if current is not None:
            rows = rows.unionByName(current.select(*rows.columns))
    merged = latest_per_reading(rows, key, STORE_SCHEMA.names)
    # One task per partition: an hour of one device's clock is bounded by its sampling rate.
    (merged.repartition(*parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(store))


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the marker that makes a fully written snapshot visible to readers."""
    fs, path = _fs_and_path(spark, folder.rstrip("/") + "/" + MARKER)
    fs.create(path, True).close()


def write_snapshot(df: DataFrame, table: str, version: int, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as complete snapshot ``version`` of ``table`` and mark it committed."""
    target = snapshot_path(table, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    mark_committed(df.sparkSession, target)
    return target


def read_latest(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The highest committed snapshot of ``table``, or None when there is none."""
    found = versions(spark, table)
    if not found:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(table, found[-1]))
