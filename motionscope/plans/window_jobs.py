"""Window features of every recording, what is learned from them, and tests between activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.functions.vectors import all_finite, magnitude
from motionscope.operators import moments, separation, significance, windows
from motionscope.operators.materialize import checkpoint_small
from motionscope.schema import AXES, SENSORS
from motionscope.session import new_work_dir
from motionscope.sources.tables import samples

# Participants are dealt to this many folds; none is judged by a model that saw its fold.
FOLDS = 5


def window_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the features of all 2.5-second windows as a new table and read it back."""
    output = output or new_work_dir(spark, "window_features")
    found = windows.window_features(samples(spark, root))
    found.write.parquet(output)
    return spark.read.schema(found.schema).parquet(output)


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint_small(windows.feature_vectors(windows.window_features(samples(spark, root))), "feature-vectors")


def recognise_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activity of every window as recognised from its features by a model of other participants."""
    vectors = _vectors(spark, root).withColumn("fold", F.pmod("participant_id", F.lit(FOLDS)).cast("int"))
    found = moments.classify_held_out(vectors, len(windows.VECTOR_FEATURES))
    return found.select(*windows.WINDOW_KEY, "fold", "predicted", "baseline")


def feature_pca(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the window features of each device, with the variance each explains."""
    return moments.principal_components(_vectors(spark, root), len(windows.VECTOR_FEATURES))


def feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """How well each window feature separates the activities, per device."""
    return separation.feature_scores(_vectors(spark, root), windows.VECTOR_FEATURES)


def activity_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether each device's motion magnitudes differ between activities, and how much."""
    entries = [F.struct(F.lit(s).alias("sensor"), F.when(all_finite(*AXES[s]), magnitude(*AXES[s])).alias("value"))
               for s in SENSORS]
    values = samples(spark, root).select("device_id", "activity", F.inline(F.array(*entries)))
    found = significance.kruskal_wallis(values, ["device_id", "sensor"], "activity")
    return found.select("device_id", "sensor", "n", F.col("n_labels").alias("n_activities"), "df", "h", "p_value", "effect")
