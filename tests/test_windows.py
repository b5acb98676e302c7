"""Window features, components, recognition and rank tests against direct computations."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motionscope.operators import moments, significance, windows
from motionscope.schema import NORMS, SAMPLE_COLUMNS, SAMPLE_SCHEMA


def _samples(spark, rows):
    """Sample rows from dicts; axes not given are 1, 2 and 3."""
    full = []
    for i, row in enumerate(rows):
        base = dict.fromkeys(SAMPLE_COLUMNS, 1.0) | {
            "sample_id": i, "participant_id": 1, "device_id": 1, "activity": 4, "source_file": "f", "received_at": None}
        full.append(tuple((base | row)[c] for c in SAMPLE_COLUMNS))
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def _direct(ts, v):
    """Features of one window, summed frequency by frequency."""
    ts, v = np.array(ts), np.array(v)
    order = np.argsort(ts)
    ts, v = ts[order], v[order]
    power = [abs(sum((x - v.mean()) * np.exp(-2j * np.pi * k * 0.4 * t / 1000) for x, t in zip(v, ts))) ** 2
             for k in range(1, 64)]
    p = np.array(power) / sum(power)
    return (len(v), v.mean(), v.std(), v.min(), v.max(), np.abs(np.diff(v)).mean(),
            0.4 * (1 + int(np.argmax(power))), -(p * np.log(p)).sum())


def test_features_equal_direct_sums(spark):
    rng = np.random.default_rng(8)
    rows, expected = [], {}
    for window in (0, 3, 700_000):
        ts = window * 2500 + np.sort(rng.choice(2500, 60, replace=False)) + rng.random(60) / 2
        wave = 10 + 3 * np.sin(2 * np.pi * 2.4 * ts / 1000) + rng.normal(0, 0.2, 60)
        rows += [{"ts_raw": float(t), "acc_x": float(x), "acc_y": 0.0, "acc_z": 0.0} for t, x in zip(ts, wave)]
        expected[window] = _direct(ts, np.abs(wave))
    rng.shuffle(rows)
    found = windows.window_features(_samples(spark, rows)).where("sensor = 'acc'").collect()
    assert {r["window_id"] for r in found} == set(expected)
    for r in found:
        assert np.allclose([r[c] for c in ("n", *windows.FEATURES)], expected[r["window_id"]], rtol=1e-9)
        assert r["dominant_hz"] == pytest.approx(2.4)


def test_deliveries_and_damaged_readings(spark):
    nan, inf = float("nan"), float("inf")
    rows = [{"ts_raw": 10.0, "acc_x": 5.0}, {"ts_raw": 10.0, "acc_x": 7.0}, {"ts_raw": 20.0, "acc_x": nan},
            {"ts_raw": 30.0, "gyro_y": inf, "mag_z": None}, {"ts_raw": nan}, {"ts_raw": inf}, {"ts_raw": -1.0}]
    found = {(r["window_id"], r["sensor"]): r for r in windows.window_features(_samples(spark, rows)).collect()}
    assert set(found) == {(w, s) for w in (0, -1) for s in ("acc", "gyro", "mag")}
    assert found[0, "acc"]["n"] == 2 and found[0, "acc"]["max"] == pytest.approx(math.sqrt(51))
    assert found[0, "gyro"]["n"] == found[0, "mag"]["n"] == 2
    assert found[0, "gyro"]["sd"] == 0 and found[0, "gyro"]["mean_step"] == 0 and found[0, "gyro"]["dominant_hz"] is None
    assert found[-1, "acc"]["mean_step"] is None and found[-1, "acc"]["spectral_entropy"] is None
    assert windows.feature_vectors(windows.window_features(_samples(spark, rows))).count() == 0
    again = _samples(spark, rows + rows[::-1])
    assert windows.window_features(again.where("ts_raw > 15")).collect()
    assert windows.window_features(_samples(spark, [])).count() == 0


def _vectors(spark, x, **keys):
    names = list(keys)
    rows = [(*(int(keys[k][i]) for k in names), row.tolist()) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, ", ".join(f"{k} long" for k in names) + ", features array<double>").repartition(3)


def test_components_equal_those_of_the_correlation_matrix(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) + 50
    x[:, 2] = 7.7
    device = np.arange(200) % 2
    x[device == 1, 0] = 0.1
    found = moments.principal_components(_vectors(spark, np.vstack((x, x[:1])), device_id=np.append(device, 9)), 4).collect()
    assert len(found) == 12
    for d, constant in ((0, [2]), (1, [0, 2])):
        rows = sorted((r for r in found if r["device_id"] == d), key=lambda r: r["component"])
        own = np.delete(x[device == d], constant, axis=1)
        expected = np.sort(np.linalg.eigvalsh(np.corrcoef(own.T)))[::-1]
        variance = np.array([r["variance"] for r in rows])
        assert np.allclose(variance, np.append(expected, [0] * len(constant)), atol=1e-9)
        assert rows[-1]["cumulative_share"] == pytest.approx(1) and rows[0]["n"] == 100
        loadings = np.array([r["loadings"] for r in rows])
        assert np.allclose(loadings @ loadings.T, np.eye(4))
        z = np.where(x[device == d].std(axis=0) > 1e-9, x[device == d] - x[device == d].mean(axis=0), 0)
        z = z / np.where(z.std(axis=0) > 0, z.std(axis=0), 1)
        assert np.allclose((z @ loadings.T).var(axis=0), variance, atol=1e-8)
    alone = [r for r in found if r["device_id"] == 9]
    assert all(r["variance"] == 0 and r["share"] is None and r["cumulative_share"] is None for r in alone)


def test_predictions_never_see_their_own_fold(spark):
    rng = np.random.default_rng(6)
    activity, fold = rng.integers(1, 4, 300), rng.integers(0, 3, 300)
    x = rng.normal(size=(300, 3)) + activity[:, None] * 4
    x[fold == 2, 0] += 100
    activity = np.where(fold == 2, 9, activity)
    rows = moments.classify_held_out(_vectors(spark, x, activity=activity, fold=fold, row=np.arange(300)), 3).collect()
    for r in rows:
        seen = activity[fold != r["fold"]]
        values, n = np.unique(seen, return_counts=True)
        assert r["baseline"] == values[n.argmax()] and r["predicted"] in values
    hits = [r["predicted"] == r["activity"] for r in rows if r["fold"] != 2]
    assert np.mean(hits) > 0.9
    # The labels of a fold have no part in its own predictions.
    other = np.where(fold == 1, 1, activity)
    again = moments.classify_held_out(_vectors(spark, x, activity=other, fold=fold, row=np.arange(300)), 3)
    assert {r["row"]: r["predicted"] for r in again.where("fold = 1").collect()} == \
        {r["row"]: r["predicted"] for r in rows if r["fold"] == 1}


def test_one_fold_alone_has_no_model(spark):
    found = moments.classify_held_out(_vectors(spark, np.eye(3), activity=[1, 2, 3], fold=[4, 4, 4]), 3).collect()
    assert [(r["predicted"], r["baseline"]) for r in found] == [(None, None)] * 3


def _kruskal(values, labels):
    values, labels = np.array(values), np.array(labels)
    ranks = np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])
    n = len(values)
    h = 12 / (n * (n + 1)) * sum(ranks[labels == a].sum() ** 2 / (labels == a).sum() for a in set(labels.tolist())) - 3 * (n + 1)
    ties = sum(t ** 3 - t for t in np.unique(values, return_counts=True)[1].astype(float))
    return h / (1 - ties / (n ** 3 - n))


def test_rank_test_equals_ranks_counted_one_by_one(spark):
    rng = np.random.default_rng(5)
    groups = {1: (rng.normal(size=300), rng.integers(0, 4, 300)), 2: (rng.integers(0, 3, 300) * 1.5, rng.integers(0, 2, 300)),
              3: (rng.normal(size=20), np.ones(20)), 4: (np.ones(20), np.arange(20) % 3), 5: (np.ones(1), np.ones(1)),
              6: (np.where(rng.random(400) < 0.9, 2.0, rng.normal(size=400)), rng.integers(0, 16, 400))}
    rows = [(g, float(v), int(a)) for g, (vs, labels) in groups.items() for v, a in zip(vs, labels)] + [(1, None, 3)]
    data = spark.createDataFrame(rows, "g long, value double, activity long")
    found = {r["g"]: r for r in significance.kruskal_wallis(data.repartition(5), ["g"], "activity").collect()}
    scaled = significance.kruskal_wallis(data.withColumn("value", F.col("value") * 8), ["g"], "activity").collect()
    assert {r["g"]: r["h"] for r in scaled} == {g: r["h"] for g, r in found.items()}
    for g, (vs, labels) in groups.items():
        r = found[g]
        assert (r["n"], r["n_labels"], r["df"]) == (len(vs), len(set(labels)), len(set(labels)) - 1)
        if g in (3, 4, 5):
            assert r["h"] is None and r["p_value"] is None and r["effect"] is None
        else:
            assert r["h"] == pytest.approx(_kruskal(vs, labels), rel=1e-9)
            assert r["effect"] == pytest.approx(r["h"] / (len(vs) - 1))


def test_chi_squared_tail_equals_the_integrated_density():
    for df in (1, 2, 3, 4, 7, 15):
        for x in (0.01, 1.0, 8.3, 30.0, 80.0):
            # t = u * u takes the density's pole at 0 away for one degree.
            u = np.linspace(math.sqrt(x), math.sqrt(x + 400), 400_001)
            density = 2 * u ** (df - 1) * np.exp(-u * u / 2) / (2 ** (df / 2) * math.gamma(df / 2))
            assert abs(significance.chi_squared_tail(x, df) - np.trapezoid(density, u)) < 1e-9
    assert significance.chi_squared_tail(0.0, 3) == 1 and significance.chi_squared_tail(1e5, 3) == 0


def test_memory_of_spectra_does_not_grow_with_the_batch():
    def peak(n):
        # Made-up readings: 128 per window, evenly spaced.
        times = np.arange(n * 128) * (windows.WINDOW_MS / 128)
        values = np.sin(times)
        readings = pa.StructArray.from_arrays([pa.array(v) for v in (times, values, values, values)], ["ts_raw", *NORMS.values()])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * 128, pa.int32()), readings)
        keys = [pa.array(np.zeros(n, np.int64))] * 3
        batch = pa.RecordBatch.from_arrays([*keys, pa.array(np.arange(n)), lists], [*windows.WINDOW_KEY, "readings"])
        tracemalloc.start()
        rows = sum(len(b) for b in windows.measure_windows(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == 3 * n
        return most

    assert peak(4 * windows.STEP_WINDOWS) < 1.5 * peak(windows.STEP_WINDOWS)
