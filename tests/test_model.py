"""Parameter candidates, a small boosted-tree fit, scoring and persistence."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from roundlens.operators import model as MD
from roundlens.plans import training as TR


def test_candidates_are_seeded_and_on_their_grids(spark):
    a = MD.param_candidates(spark, 20, seed=42).orderBy("trial").collect()
    b = MD.param_candidates(spark, 20, seed=42).orderBy("trial").collect()
    assert a == b and len(a) == 20
    for r in a:
        for name, (kind, low, high, step) in MD.NOTEBOOK_SPACE.items():
            v = r[name]
            assert low <= v <= high, (name, v)
            if step is not None:
                assert abs((v - low) / step - round((v - low) / step)) < 1e-6, (name, v)
    assert a != MD.param_candidates(spark, 20, seed=7).orderBy("trial").collect()


def test_settings_map_leaves_and_gain(spark):
    s = MD.gbt_settings({"num_leaves": 20, "max_depth": 12, "min_gain_to_split": 8.0}, training_rows=100)
    assert s.gbt["maxDepth"] == 5
    assert s.gbt["minInfoGain"] == pytest.approx(4 * 8.0 / 100)
    assert MD.gbt_settings({"lambda_l1": 0.2}).unsupported == {"lambda_l1": 0.2}


@pytest.fixture(scope="module")
def small_fit(spark, tmp_path_factory):
    data = TR.TrainingData.prepare(spark, scale_dir("sf0.001"), folder=str(tmp_path_factory.mktemp("train")))
    model = MD.fit_win_model(data.train(), {"n_estimators": 5, "max_depth": 3}, data.train().count())
    return data, model


def test_scores_are_probabilities_with_matching_predictions(small_fit):
    data, model = small_fit
    scored = MD.score(model, data.validation())
    assert scored.count() == data.validation().count()
    bad = scored.where(
        (F.col("probability") < 0) | (F.col("probability") > 1)
        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1).otherwise(0))
    )
    assert bad.count() == 0
    assert MD.tree_count(model) == 5


def test_fits_hold_all_requested_trees(small_fit):
    data, _ = small_fit
    rows = data.train().count()
    for params in ({"min_gain_to_split": 1e6}, {"min_data_in_leaf": 1}):
        assert MD.tree_count(MD.fit_win_model(data.train(), {"n_estimators": 25, **params}, rows)) == 25


def test_saved_model_scores_the_same(spark, small_fit, tmp_path):
    data, model = small_fit
    path = str(tmp_path / "model")
    MD.save_model(model, data.codes, path)
    reloaded, codes = MD.load_model(spark, path)
    assert Counter(map(tuple, codes.collect())) == Counter(map(tuple, data.codes.collect()))
    keys = ["demo_file", "tick", "user_name", "attacker_name"]
    a = MD.score(model, data.validation()).select(*keys, F.col("probability").alias("a"))
    b = MD.score(reloaded, data.validation()).select(*keys, F.col("probability").alias("b"))
    diff = a.join(b, keys).where(F.abs(F.col("a") - F.col("b")) > 1e-12)
    assert diff.count() == 0


def test_swing_is_signed_for_the_attackers_side(spark):
    # made-up scored kills of one round: T, CT, then T again
    rows = [
        ("m.dem", 1, 10, "v1", "A", "T", 0.6),
        ("m.dem", 1, 20, "v2", "B", "CT", 0.4),
        ("m.dem", 1, 30, "v3", "A", "T", 0.9),
        ("m.dem", 2, 5, "v4", "B", "CT", 0.3),
    ]
    scored = spark.createDataFrame(
        rows, "demo_file STRING, round INT, tick BIGINT, user_name STRING, attacker_name STRING, "
        "attacker_side STRING, probability DOUBLE",
    )
    got = {r["attacker_name"]: r for r in TR.win_probability_swing_leaders(scored).collect()}
    assert (got["A"]["kills"], got["A"]["swing_kills"]) == (2, 1)
    assert got["A"]["total_swing"] == pytest.approx(0.5)
    assert (got["B"]["kills"], got["B"]["swing_kills"]) == (2, 1)
    assert got["B"]["total_swing"] == pytest.approx(0.2) and got["B"]["mean_swing"] == pytest.approx(0.2)
