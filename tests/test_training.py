"""The training job: resuming, sharing work between sessions, own settings, and the monthly backtest."""

from __future__ import annotations

from datetime import datetime

import pytest

from conftest import scale_dir
from golden import match_rows, write_tables
from roundlens import jobs
from roundlens.operators import features as FT
from roundlens.operators import model as MD
from roundlens.plans import training as TR

SMALL = {"n_estimators": ("int", 2, 4, 1), "max_depth": 2, "learning_rate": 0.25, "lambda_l1": 0.0}


def test_a_stopped_search_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    fits, fit = [], MD.fit_win_model

    def stops_after_two(*args):
        if len(fits) == 2:
            raise RuntimeError("stopped")
        fits.append(args[1])
        return fit(*args)

    def store():
        return TR.WinModelStore(spark, scale_dir("sf0.001"), n_trials=2, k=2, metric="log_loss", space=SMALL, model_path=str(tmp_path / "model"))

    monkeypatch.setattr(MD, "ThreadPoolExecutor", lambda max_workers: TR.ThreadPoolExecutor(1))
    monkeypatch.setattr(MD, "fit_win_model", stops_after_two)
    with pytest.raises(RuntimeError):
        store().trials()
    monkeypatch.setattr(MD, "fit_win_model", lambda *args: fits.append(args[1]) or fit(*args))
    trials = store().trials().collect()
    assert len(fits) == 4 and len(trials) == 2
    assert all((row.learning_rate, row.max_depth) == (0.25, 2) for row in trials)
    best = min(trials, key=lambda row: (row.cv_score, row.trial))
    assert [row.trial for row in trials if row.is_best] == [best.trial]
    # the model is refitted once, saved where it was asked for, and read from there
    row = TR.custom_training(store()).first()
    assert (row.metric, row.trials, row.best_trial, row.learning_rate) == ("log_loss", 2, best.trial, 0.25)
    assert row.support == store().data().validation().count() and MD.tree_count(MD.load_model(spark, str(tmp_path / "model"))[0]) == best.n_estimators
    done = len(fits)
    assert TR.custom_training(store()).first() == row and len(fits) == done


def test_new_files_in_the_same_folder_are_another_job(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("a.dem", "/r/a.dem")])
    before = TR.WinModelStore(spark, folder).root
    assert TR.WinModelStore(spark, folder).root == before
    write_tables(spark, folder, [match_rows("a.dem", "/r/a.dem"), match_rows("b.dem", "/r/b.dem")])
    assert TR.WinModelStore(spark, folder).root != before


def test_a_later_month_changes_no_earlier_row(spark, tmp_path):
    def backtest(months):
        matches = [match_rows(f"{month}-{i}.dem", f"/r/{month}-{i}.dem") for month in months for i in range(4)]
        for rows in matches:
            day = datetime(2026, int(rows["headers"][0][0][0]), 28, 23, 59)
            rows["headers"][0] = (*rows["headers"][0][:6], day, day)
        folder = write_tables(spark, str(tmp_path / str(len(months))), matches)
        tel = jobs.Telemetry(spark, folder)
        return sorted(TR.monthly_backtest(jobs.match_dataset_frame(spark, folder), tel.headers(), {"n_estimators": 3}).collect())

    two, three = backtest((1, 3)), backtest((1, 3, 4))
    # each made-up match gives four snapshots
    assert [(row.month.month, row.training_rows, row.test_matches, row.test_rows) for row in three] == [(3, 16, 4, 16), (4, 32, 4, 16)]
    assert two == three[:1] and three[1].auc is not None


def test_features_are_listed_least_important_first(spark):
    rows = spark.createDataFrame([("a", 3), ("b", 9), ("c", 3), ("d", 0)], "feature STRING, importance BIGINT")
    assert [tuple(row) for row in MD.top_features(rows, 3).collect()] == [(1, "a", 3), (2, "c", 3), (3, "b", 9)]


def test_evaluation_of_known_predictions(spark):
    # labels 1, 1, 0, 0, 0 with one miss on each side; five of the six pairs are ranked rightly
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 1, 0.6), (0, 0, 0.2), (0, 0, 0.1)]
    got = TR.evaluation(spark.createDataFrame(rows, "t_won_round INT, prediction INT, probability DOUBLE")).first()
    assert got.auc == pytest.approx(5 / 6) and got.f1 == pytest.approx(0.5) and got.accuracy == pytest.approx(0.6)
    assert got.macro_f1 == pytest.approx((1 / 2 + 2 / 3) / 2) and got.support == 5


def test_cross_validation_scores_each_fold_by_a_model_of_the_others(spark, monkeypatch):
    """With a model that knows the labels of its training rows' matches, only unseen matches are missed."""
    rows = spark.createDataFrame([(i % 3, i % 2, i) for i in range(12)], "fold INT, t_won_round INT, tick INT")
    seen = []
    monkeypatch.setattr(MD, "fit_win_model", lambda train, params, n: seen.append((n, train.count())) or {row.tick for row in train.collect()})
    right = lambda model, held: MD.F.when(held["tick"].isin(sorted(model)), held["t_won_round"]).otherwise(1)
    monkeypatch.setattr(MD, "score", lambda model, held: held.withColumn("prediction", right(model, held)).withColumn("probability", MD.F.lit(0.5)))
    scores = {row.fold: (row.rows, row.score) for row in MD.cross_val_score(rows).collect()}
    # every held-out row is predicted as 1, which is right for one of the two labels
    assert scores == {0: (4, 0.5), 1: (4, 0.5), 2: (4, 0.5), None: (12, 0.5)} and seen == [(8, 8)] * 3


def test_folds_are_dealt_out_before_the_few_tasks_of_a_fit_read_them(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 2, i) for i in range(40)], "t_won_round INT, tick INT")
    plans = []
    monkeypatch.setattr(MD, "fit_win_model", lambda train, *_: plans.append(train._jdf.queryExecution().toString()))
    monkeypatch.setattr(MD, "score", lambda _, held: held.selectExpr("*", "1 AS prediction", "0.5D AS probability"))
    assert MD.cross_val_score(FT.stratified_folds(rows.repartition(8), 4)).count() == 5
    assert len(plans) == 4 and not any("Window" in plan for plan in plans)


def test_codes_are_saved_with_the_model_and_all_tables_are_checked(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), [match_rows("a.dem", "/r/a.dem")])
    codes = jobs.label_encode(spark, folder, str(tmp_path / "model")).collect()
    assert codes and sorted(spark.read.parquet(str(tmp_path / "model/codes")).collect()) == sorted(codes)
    spark.createDataFrame([("a.dem", "no number")], "demo_file STRING, steamid STRING").write.mode("overwrite").parquet(f"{folder}/players.parquet")
    with pytest.raises(jobs.scans.SchemaMismatchError):
        jobs.match_dataset(spark, folder)
