"""Hand-sized edge cases for quartiles, whiskers, magnitudes, z-scores, small clusters and DBSCAN."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from motionscope.operators import  features, outliers, quantiles

QUARTILE_CASES = [
    # values, (q1, median, q3), (lower, upper), (whisker_lo, whisker_hi), flagged values
    ([1, 2, 3, 4, 5, 100], (2.25, 3.5, 4.75), (-1.5, 8.5), (1, 5), [100]),
    ([1, 2, 3, 4, 7], (2, 3, 4), (-1, 7), (1, 7), []),
    ([1, 1, 1, 100], (1, 1, 25.75), (-36.125, 62.875), (1, 25.75), [100]),
    ([5, 5, 5, 5, 6], (5, 5, 5), (5, 5), (5, 5), [6]),
    ([5], (5, 5, 5), (5, 5), (5, 5), []),
]


@pytest.mark.parametrize("values,quarts,fences,whiskers,flagged", QUARTILE_CASES)
def test_quartiles_fences_whiskers(spark, values, quarts, fences, whiskers, flagged):
    long = spark.createDataFrame([(1, float(v)) for v in values], "g long, value double")
    box = quantiles.box_stats(long, ["g"]).first()
    assert (box["q1"], box["median"], box["q3"]) == pytest.approx(quarts)
    assert (box["whisker_lo"], box["whisker_hi"]) == pytest.approx(whiskers)
    assert box["n_fliers"] == len(flagged)
    fence = quantiles.iqr_fences(long, ["g"]).first()
    assert (fence["lower"], fence["upper"]) == pytest.approx(fences)
    fliers = sorted(r["value"] for r in quantiles.box_fliers(long, ["g"], ids=["g"]).collect())
    assert fliers == [float(v) for v in flagged]


def test_magnitudes_of_known_vectors(spark):
    rows = [(1, 3.0, 4.0, 0.0), (2, 1.0, 2.0, 2.0), (3, 0.0, 0.0, 0.0), (4, float("nan"), 1.0, 1.0), (5, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "sample_id long, acc_x double, acc_y double, acc_z double")
    got = {r["sample_id"]: r["acc_norm"] for r in features.add_magnitudes(df, sensors=("acc",)).collect()}
    assert got == {1: 5.0, 2: 3.0, 3: 0.0, 4: None, 5: None}


def test_density_counts_a_row_once_across_sensors(spark):
    values = [1, 2, 3, 4, 5, 100]
    rows = [(i, 1, float(v), float(v), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sample_id long, activity long, acc_norm double, gyro_norm double, mag_norm double")
    got = outliers.outlier_density(outliers.iqr_outliers(df, by=["activity"]), ["activity"]).first()
    assert (got["n_total"], got["n_outliers"]) == (6, 1)
    assert got["outlier_pct"] == pytest.approx(100 / 6)
    empty = outliers.outlier_density(outliers.iqr_outliers(df.where("activity = 9"), by=["activity"]), ["activity"])
    assert empty.count() == 0


ZSCORE_CASES = [
    ([0.0] * 10 + [11.0], 3.1, [10]),
    ([0.0, 0.0, 0.0, 0.0, 5.0], 2.0, []),
    ([5.0, 5.0, 5.0, 5.0], 3.0, []),
    ([7.0], 3.0, []),
    ([0.0] * 10 + [11.0, float("nan")], 3.0, [10]),
]


@pytest.mark.parametrize("values,threshold,flagged", ZSCORE_CASES)
def test_zscore_cases(spark, values, threshold, flagged):
    rows = [(i, 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sample_id long, activity long, acc_norm double")
    df = df.withColumn("acc_norm", F.nanvl("acc_norm", F.lit(None).cast("double")))
    got = outliers.zscore_outliers(df, threshold, by=["activity"], sensors=("acc",))
    assert sorted(r["sample_id"] for r in got.where("is_outlier").collect()) == flagged


def test_zscore_of_the_lone_value_uses_population_deviation(spark):
    rows = [(i, 1, 0.0) for i in range(10)] + [(10, 1, 11.0)]
    df = spark.createDataFrame(rows, "sample_id long, activity long, acc_norm double")
    z = outliers.zscore_outliers(df, 3.1, by=["activity"], sensors=("acc",)).where("sample_id = 10").first()["z_acc"]
    assert z == pytest.approx(math.sqrt(10.0), rel=1e-12)
