"""Metrics on hand-worked predictions and on edge cases."""

from __future__ import annotations

import pytest

from roundlens.operators import metrics as M

# label, probability; predicted class is 1 above 0.5
GOLDEN = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.4), (0, 0.2), (0, 0.1), (0, 0.1)]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(y, p, 1 if p > 0.5 else 0) for y, p in GOLDEN]
    return spark.createDataFrame(data, "label INT, score DOUBLE, prediction INT")


def test_auc_counts_ties_half(rows):
    r = M.roc_auc(rows).first()
    assert r["auc"] == pytest.approx(23 / 24) and (r["positives"], r["negatives"]) == (3, 4)


def test_f1_is_class_one_only(rows):
    r = M.f1_score(rows).first()
    assert r["f1"] == pytest.approx(0.8) and (r["tp"], r["fp"], r["fn"]) == (2, 0, 1)


def test_selection_metrics(rows):
    r = M.selection_metrics(rows).first()
    assert r["balanced_accuracy"] == pytest.approx(5 / 6)
    import math
    want = -sum(math.log(p) if y else math.log(1 - p) for y, p in GOLDEN) / len(GOLDEN)
    assert r["log_loss"] == pytest.approx(want)


def test_classification_report(rows):
    got = {r["label"]: r for r in M.classification_report(rows).collect()}
    assert got["0"]["precision"] == pytest.approx(4 / 5) and got["0"]["recall"] == pytest.approx(1.0)
    assert got["0"]["f1_score"] == pytest.approx(8 / 9) and got["0"]["support"] == 4
    assert got["1"]["precision"] == pytest.approx(1.0) and got["1"]["recall"] == pytest.approx(2 / 3)
    assert got["accuracy"]["f1_score"] == pytest.approx(6 / 7) and got["accuracy"]["support"] == 7
    assert got["macro avg"]["f1_score"] == pytest.approx(0.844444, abs=1e-6)
    assert got["weighted avg"]["f1_score"] == pytest.approx(0.850794, abs=1e-6)


def test_metrics_table_repeats_accuracy_and_auc(rows):
    table = {r["metric"]: r for r in M.metrics_table(M.classification_report(rows), M.roc_auc(rows)).collect()}
    assert set(table) == {"precision", "recall", "f1-score", "support"}
    for r in table.values():
        assert r["accuracy"] == pytest.approx(6 / 7) and r["auc"] == pytest.approx(23 / 24)
    assert table["support"]["class_0"] == 4 and table["support"]["weighted_avg"] == 7


def test_never_predicted_class_has_zero_precision(spark):
    rows = spark.createDataFrame([(1, 0.2, 0), (0, 0.1, 0)], "label INT, score DOUBLE, prediction INT")
    got = {r["label"]: r for r in M.classification_report(rows).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["f1_score"] == 0.0


def test_auc_is_null_with_one_class(spark):
    rows = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label INT, score DOUBLE")
    assert M.roc_auc(rows).first()["auc"] is None


def test_best_trial_direction(spark):
    trials = spark.createDataFrame([(0, 0.6, 0.6), (1, 0.8, 0.8)], "trial INT, balanced_accuracy DOUBLE, log_loss DOUBLE")
    assert M.best_trial(trials, "balanced_accuracy").first()["trial"] == 1
    assert M.best_trial(trials, "log_loss").first()["trial"] == 0


def test_calibration_rows_sum(rows):
    got = M.probability_calibration(rows).collect()
    assert sum(r["rows"] for r in got) == len(GOLDEN)
    assert {r["bin"] for r in got} == {9, 6, 4, 2, 1}
