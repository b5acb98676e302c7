"""Window, significance and k-means jobs over a data folder: columns, keys and what holds between their results."""

from __future__ import annotations

import pytest

from motionscope.operators.windows import WINDOW_KEY
from motionscope.plans import cluster_jobs, window_jobs
from tests.compare import data_root


def test_features_are_written_and_the_jobs_build_on_them(spark, scratch_dir):
    root = data_root("sf0.001")
    features = window_jobs.window_features(spark, root, f"{scratch_dir}/features")
    key = [*WINDOW_KEY, "sensor"]
    assert spark.read.parquet(f"{scratch_dir}/features").count() == features.count() == features.select(key).distinct().count()
    found = window_jobs.recognise_activities(spark, root)
    assert found.columns == [*WINDOW_KEY, "fold", "predicted", "baseline"]
    assert found.where("fold <> pmod(participant_id, 5)").count() == 0
    components = window_jobs.feature_pca(spark, root).toPandas()
    assert (components.groupby("device_id")["component"].count() == 21).all()
    assert components.groupby("device_id")["n"].first().sum() == found.count()


def test_ranking_scores_every_feature_of_every_device(spark):
    found = window_jobs.feature_ranking(spark, data_root("sf0.001")).toPandas()
    assert (found.groupby("device_id")["feature"].nunique() == 21).all() and len(found) % 21 == 0
    assert found["relieff_weight"].between(-1, 1).all() and (found["fisher_score"].dropna() >= 0).all()


def test_significance_has_a_row_per_device_and_sensor(spark):
    found = window_jobs.activity_significance(spark, data_root("sf0.001")).collect()
    assert len({(r["device_id"], r["sensor"]) for r in found}) == len(found) > 0
    assert all(r["df"] == r["n_activities"] - 1 and 0 <= r["p_value"] <= 1 for r in found if r["h"] is not None)


def test_elbow_needs_a_point_for_every_centre(spark):
    fits = cluster_jobs.kmeans_elbow(spark, data_root("sf0.001")).orderBy("k").collect()
    assert [r["k"] for r in fits] == list(range(2, 13)) and all(len(r["centres"]) == r["k"] for r in fits)
    assert all(a["wcss"] >= b["wcss"] for a, b in zip(fits, fits[1:]))
    with pytest.raises(ValueError):
        cluster_jobs.kmeans_elbow(spark, data_root("sf0.001"), device=99)
