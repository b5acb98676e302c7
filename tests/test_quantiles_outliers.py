"""Quartiles, fences, box statistics, IQR and z-score flags on hand-sized inputs."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionscope.operators import outliers, quantiles


def _long(spark, rows):
    return spark.createDataFrame(rows, "g long, value double")


def _by_group(df, key="g"):
    return {r[key]: r for r in df.collect()}


def test_quartiles_interpolate_linearly(spark):
    q = _by_group(quantiles.exact_quantiles(_long(spark, [(1, float(v)) for v in (1, 2, 3, 4, 5, 100)]), ["g"]))
    assert q[1]["q1"] == 2.25 and q[1]["median"] == 3.5 and q[1]["q3"] == 4.75 and q[1]["n"] == 6


def test_one_value_group_has_equal_quartiles(spark):
    q = _by_group(quantiles.exact_quantiles(_long(spark, [(7, 3.5), (7, None)]), ["g"]))
    assert (q[7]["n"], q[7]["q1"], q[7]["median"], q[7]["q3"]) == (1, 3.5, 3.5, 3.5)


def test_approximate_quartiles_keep_exact_counts(spark):
    rows = [(1, float(v)) for v in range(1000)]
    q = _by_group(quantiles.approx_quantiles(_long(spark, rows), ["g"]))
    assert q[1]["n"] == 1000
    # A returned quartile is a value of the group whose rank is within 1 % of the exact one.
    for level, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert abs(q[1][name] - level * 999) <= 10


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=80),
       st.integers(1, 9))
def test_exact_quantiles_equal_numpy_for_any_partitioning(spark, rows, parts):
    df = _long(spark, rows).repartition(parts)
    got = _by_group(quantiles.exact_quantiles(df, ["g"], num_partitions=parts))
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for level, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            expected = float(np.quantile(np.array(values), level))
            assert math.isclose(got[g][name], expected, rel_tol=1e-9, abs_tol=1e-6), (g, name)


def test_exact_quantiles_of_large_groups_keep_few_rows(spark):
    rng = np.random.default_rng(8)
    spread = rng.normal(size=6000)
    # Group 2 holds one value nine times out of ten.
    heavy = np.where(rng.random(6000) < 0.9, 1.5, rng.normal(size=6000))
    df = _long(spark, [(g, float(v)) for g, values in ((1, spread), (2, heavy)) for v in values]).repartition(5)
    got = _by_group(quantiles.exact_quantiles(df, ["g"], accuracy=200))
    for g, values in ((1, spread), (2, heavy)):
        for level, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert math.isclose(got[g][name], float(np.quantile(values, level)), rel_tol=1e-12), (g, name)


def test_a_missed_bracket_is_widened(spark, monkeypatch):
    asked = []
    brackets = quantiles._brackets

    def narrow(values, by, levels, accuracy, margin):
        asked.append(margin)
        found = brackets(values, by, levels, accuracy, margin)
        # The first brackets are moved off the wanted ranks.
        return found.withColumn("_from", F.col("_to")) if len(asked) == 1 else found

    monkeypatch.setattr(quantiles, "_brackets", narrow)
    got = _by_group(quantiles.exact_quantiles(_long(spark, [(1, float(v)) for v in range(5000)]), ["g"], accuracy=200))
    assert len(asked) == 2 and (got[1]["q1"], got[1]["median"], got[1]["q3"]) == (1249.75, 2499.5, 3749.25)


def test_whiskers_are_observations_inside_the_fences(spark):
    values = [1, 2, 3, 4, 5, 100]
    box = _by_group(quantiles.box_stats(_long(spark, [(1, float(v)) for v in values]), ["g"]))[1]
    # q1 2.25, q3 4.75, iqr 2.5: fences -1.5 and 8.5.
    assert box["whisker_lo"] == 1.0 and box["whisker_hi"] == 5.0 and box["n_fliers"] == 1


def test_whisker_never_inside_the_box(spark):
    # Fences collapse onto the quartiles when iqr is 0; whiskers stay at q1 and q3.
    values = [5, 5, 5, 5, 5, 9]
    box = _by_group(quantiles.box_stats(_long(spark, [(1, float(v)) for v in values]), ["g"]))[1]
    assert (box["q1"], box["q3"], box["whisker_lo"], box["whisker_hi"], box["n_fliers"]) == (5, 5, 5, 5, 1)


def _norms(spark, rows):
    return spark.createDataFrame(rows, "sample_id long, activity long, acc_norm double")


def test_iqr_flags_are_strict(spark):
    # q1 2.25, q3 4.75: fences -1.5 and 8.5; a value on a fence stays an inlier.
    values = [1, 2, 3, 4, 5, 8.5, 100]
    rows = [(i, 1, float(v)) for i, v in enumerate(values)]
    flagged = outliers.iqr_outliers(_norms(spark, rows), by=["activity"], sensors=("acc",))
    flags = {r["sample_id"]: r["is_outlier"] for r in flagged.collect()}
    q = quantiles.exact_quantiles(_long(spark, [(1, float(v)) for v in values]), ["g"]).first()
    upper = q["q3"] + 1.5 * (q["q3"] - q["q1"])
    expected = {i: v > upper for i, v in enumerate(values)}
    assert flags == expected


def test_iqr_zero_flags_every_other_value_and_never_nulls(spark):
    rows = [(0, 1, 2.0), (1, 1, 2.0), (2, 1, 2.0), (3, 1, 2.0), (4, 1, 2.5), (5, 1, None), (6, 1, float("nan"))]
    df = _norms(spark, rows).withColumn("acc_norm", F.nanvl("acc_norm", F.lit(None).cast("double")))
    flagged = outliers.iqr_outliers(df, by=["activity"], sensors=("acc",))
    flags = {r["sample_id"]: r["is_outlier"] for r in flagged.collect()}
    assert flags == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False, 6: False}


def test_zscore_uses_population_deviation_and_is_strict(spark):
    # Ten zeros and one 10: mean 10/11, population sd sqrt(10)*10/11, so z of the 10 is sqrt(10) > 3.
    rows = [(i, 1, 0.0) for i in range(10)] + [(10, 1, 10.0)]
    scored = outliers.zscore_outliers(_norms(spark, rows), 3.0, by=["activity"], sensors=("acc",))
    got = {r["sample_id"]: (r["z_acc"], r["is_outlier"]) for r in scored.collect()}
    assert math.isclose(got[10][0], math.sqrt(10.0), rel_tol=1e-12)
    assert got[10][1] and not any(got[i][1] for i in range(10))
    at_limit = outliers.zscore_outliers(_norms(spark, rows), math.sqrt(10.0) + 1e-9, by=["activity"],
                                        sensors=("acc",))
    assert at_limit.where("is_outlier").count() == 0


def test_zscore_constant_or_single_groups_flag_nothing(spark):
    rows = [(0, 1, 4.0), (1, 1, 4.0), (2, 1, 4.0), (3, 2, 9.0), (4, 3, None)]
    scored = outliers.zscore_outliers(_norms(spark, rows), 3.0, by=["activity"], sensors=("acc",))
    got = {r["sample_id"]: (r["z_acc"], r["is_outlier"]) for r in scored.collect()}
    assert all(z is None and not flag for z, flag in got.values())


def test_zscore_sweep_never_grows_with_the_threshold(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 2), float(v)) for i, v in enumerate(rng.standard_t(2, 400))]
    sweep = outliers.zscore_sweep(_norms(spark, rows), (3.0, 3.5, 4.0), by=["activity"], sensors=("acc",))
    counts = {}
    for r in sweep.collect():
        counts.setdefault(r["activity"], {})[r["threshold"]] = r["n_outliers"]
    for by_t in counts.values():
        assert by_t[3.0] >= by_t[3.5] >= by_t[4.0]


def test_density_counts_a_sample_once(spark):
    rows = spark.createDataFrame([(1, True, True), (1, False, False), (2, False, True)],
                                 "activity long, a boolean, b boolean")
    flagged = rows.withColumn("is_outlier", F.col("a") | F.col("b"))
    got = _by_group(outliers.outlier_density(flagged, ["activity"]), "activity")
    assert (got[1]["n_total"], got[1]["n_outliers"], got[1]["outlier_pct"]) == (2, 1, 50.0)
    assert got[2]["outlier_pct"] == 100.0
