"""Model jobs: prepare features, tune, refit, evaluate, save, score and trace.

``TrainingData.prepare`` stores the snapshot table, the category codes and
the split feature table once per run (Parquet under the run folder), so the
many fits of a search read a short, written lineage instead of recomputing
the snapshot plan.

``WinModelStore`` is the saved result of the training job: the trials table,
the tuned pipeline with its codes, and predictions. It lies under the session's
checkpoint folder and belongs to one state of the input files, one library
version and one set of search settings. Every part is written to a new folder
and noted when it is finished, and so is the score of every single fit. A
stopped job goes on where it was, sessions that train at once share the work,
and later jobs (scoring, comparisons) load the finished parts.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens import __version__
from roundlens.functions.columns import pistol_round_flag
from roundlens.operators import features as FT
from roundlens.operators import metrics as M
from roundlens.operators import model as MD
from roundlens.plans import snapshots as S
from roundlens.sources.notes import Notes, folder_state
from roundlens.sources.scans import Telemetry, table_path
from roundlens.sources.workdir import checkpoint_root, run_folder, stored_rows

IDS = ["demo_file", "tick", "user_name", "attacker_name"]
# The tables that snapshots, and so the model, are made from.
INPUTS = ("headers", "players", "player_ticks", "round_starts", "round_ends", "bomb_plants", "deaths")


def stored_dataset_and_codes(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The snapshot table and its fitted category codes, each written once.

    Codes are fitted on the snapshot table and then joined back to it once
    per categorical column; reading a stored copy keeps every one of those
    branches from re-running the whole snapshot plan.
    """
    run = folder or run_folder(spark, "snapshot_features")
    S.match_dataset(Telemetry(spark, data_dir)).write.mode("overwrite").parquet(f"{run}/dataset")
    dataset = spark.read.parquet(f"{run}/dataset")
    FT.label_encode(dataset).write.mode("overwrite").parquet(f"{run}/codes")
    return dataset, spark.read.parquet(f"{run}/codes")


@dataclass
class TrainingData:
    dataset: DataFrame
    codes: DataFrame
    features: DataFrame

    @classmethod
    def prepare(cls, spark: SparkSession, data_dir: str, seed: int = MD.SEED, folder: str | None = None) -> "TrainingData":
        run = folder or run_folder(spark, "training_data")
        dataset, codes = stored_dataset_and_codes(spark, data_dir, run)
        features, _ = FT.training_feature_table(dataset, codes)
        FT.train_val_split(features, seed).write.mode("overwrite").parquet(f"{run}/features")
        return cls(dataset, codes, spark.read.parquet(f"{run}/features"))

    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == F.lit("train")).drop("split")

    def validation(self) -> DataFrame:
        return self.features.where(F.col("split") == F.lit("validation")).drop("split")


def predictions(model, rows: DataFrame) -> DataFrame:
    """Identifiers, label, prediction and probability of each row."""
    return MD.score(model, rows).select(*IDS, FT.LABEL, "prediction", "probability")


def evaluation(pred: DataFrame) -> DataFrame:
    """One row: auc, f1 of class 1, accuracy, macro and weighted F1, support."""
    rows = pred.select(F.col(FT.LABEL).cast("int").alias("label"), "prediction", F.col("probability").alias("score"))
    report = M.classification_report(rows)
    picks = {"accuracy": ("accuracy", "f1_score"), "macro_f1": ("macro avg", "f1_score"),
             "weighted_f1": ("weighted avg", "f1_score"), "support": ("accuracy", "support")}
    long = M.roc_auc(rows).select(F.lit("auc").alias("name"), F.col("auc").alias("value")).unionByName(
        M.f1_score(rows).select(F.lit("f1").alias("name"), F.col("f1").alias("value"))
    )
    for name, (label, column) in picks.items():
        long = long.unionByName(
            report.where(F.col("label") == F.lit(label)).select(
                F.lit(name).alias("name"), F.col(column).cast("double").alias("value")
            )
        )
    names = ["auc", "f1", "accuracy", "macro_f1", "weighted_f1", "support"]
    wide = long.groupBy().pivot("name", names).agg(F.first("value"))
    return wide.select(*names[:-1], F.col("support").cast("long").alias("support"))


def metrics_of(pred: DataFrame) -> DataFrame:
    """metrics_table rows of validation predictions."""
    rows = pred.select(F.col(FT.LABEL).cast("int").alias("label"), "prediction", F.col("probability").alias("score"))
    return M.metrics_table(M.classification_report(rows), M.roc_auc(rows))


class WinModelStore:
    """Saved outputs of the training job for one state of an input folder.

    ``space`` gives each parameter a range or a fixed value. The tuned model is also saved at ``model_path``
    if that is given.
    """

    def __init__(self, spark: SparkSession, data_dir: str, n_trials: int = 10, k: int = 5, metric: str = "balanced_accuracy",
                 seed: int = MD.SEED, space: dict | None = None, model_path: str | None = None):
        state = [(name, folder_state(spark, table_path(data_dir, name))) for name in INPUTS]
        settings = [__version__, state, n_trials, k, metric, seed, sorted((space or MD.NOTEBOOK_SPACE).items())]
        self.spark, self.data_dir, self.space = spark, data_dir, space
        self.n_trials, self.k, self.metric, self.seed = n_trials, k, metric, seed
        self.root = f"{checkpoint_root(spark)}/roundlens/win_model/{hashlib.sha256(repr(settings).encode()).hexdigest()[:24]}"
        self.notes = Notes(spark, self.root)
        self.chosen_path = model_path

    def data(self) -> TrainingData:
        """Snapshots, category codes and split features, written once."""
        path = self.notes.folder("data", lambda new: TrainingData.prepare(self.spark, self.data_dir, self.seed, folder=new))
        return TrainingData(*(self.spark.read.parquet(f"{path}/{name}") for name in ("dataset", "codes", "features")))

    def trials(self) -> DataFrame:
        """Every trial's parameters and cross-validated score, the best one marked."""

        def search(new: str) -> None:
            folds = self.notes.folder("folds", lambda path: FT.stratified_folds(self.data().train(), self.k, self.seed).write.parquet(path))
            candidates = MD.param_candidates(self.spark, self.n_trials, self.seed, self.space)
            MD.hyperparameter_search(self.spark.read.parquet(folds), candidates, self.metric, 8, self.notes).write.parquet(new)

        return self.spark.read.parquet(self.notes.folder("trials", search))

    def model_path(self, name: str = "tuned") -> str:
        """The ``tuned`` model, refitted with the best trial's parameters on all train rows, or the untuned ``baseline``."""

        def fit(new: str) -> None:
            params, data = MD.best_params(self.trials()) if name == "tuned" else None, self.data()
            rows = data.train().count()
            train = MD.right_sized(data.train(), rows).persist()
            MD.save_model(MD.fit_win_model(train, params, rows), data.codes, new)
            train.unpersist()

        return self.notes.folder(f"{name}-model", fit)

    def ensure(self) -> "WinModelStore":
        """Finish the training job: both models and their predictions, and the copy at the chosen path."""
        for name in ("tuned", "baseline"):
            self.predictions(name)
        if self.chosen_path:
            model, codes = MD.load_model(self.spark, self.model_path())
            MD.save_model(model, codes, self.chosen_path)
        return self

    def predictions(self, name: str) -> DataFrame:
        """Validation rows scored with one of the models."""
        score = lambda new: predictions(MD.load_model(self.spark, self.model_path(name))[0], self.data().validation()).write.parquet(new)
        return self.spark.read.parquet(self.notes.folder(f"{name}-predictions", score))


def custom_training(store: WinModelStore) -> DataFrame:
    """One row on a search with the user's own settings, its model read back from the place it was saved at."""
    spark, trials = store.spark, store.trials()
    model, codes = MD.load_model(spark, store.ensure().chosen_path or store.model_path())
    rows = store.data().dataset
    features, _ = FT.training_feature_table(rows, codes)
    validation = FT.train_val_split(features, store.seed).where(F.col("split") == F.lit("validation"))
    scored = MD.score(model, validation).select(F.col(FT.LABEL).cast("int").alias("label"), "prediction", F.col("probability").alias("score"))
    best = trials.where("is_best = 1").select(F.col("trial").alias("best_trial"), "learning_rate", "cv_score")
    quality = M.roc_auc(scored).crossJoin(M.selection_metrics(scored))
    # every part is a single row
    return trials.agg(F.count("*").cast("int").alias("trials")).crossJoin(best).crossJoin(quality).select(
        F.lit(store.metric).alias("metric"), "trials", "best_trial", "learning_rate", "cv_score", "auc", "log_loss", "balanced_accuracy",
        (F.col("positives") + F.col("negatives")).alias("support"),
    )


def monthly_backtest(dataset: DataFrame, headers: DataFrame, params: dict | None = None, parallelism: int = 8) -> DataFrame:
    """For each month: train a model, by default the untuned one, on all earlier months and score the month's own rows.

    Category codes are fitted on the earlier months only. There is one fit per month, some at a time, so their
    number grows with the calendar and not with the matches.
    """
    spark = dataset.sparkSession
    month = F.trunc(F.col("recorded_at").cast("date"), "month").alias("month")
    dated = stored_rows(dataset.join(headers.select("demo_file", month), "demo_file"), "monthly_rows", "month")
    months = sorted(row.month for row in dated.select("month").distinct().collect())

    def backtest(month) -> tuple:
        earlier, own = dated.where(F.col("month") < F.lit(month)), dated.where(F.col("month") == F.lit(month))
        codes = stored_rows(FT.label_encode(earlier), "monthly_codes")
        (train, _), (test, _) = FT.training_feature_table(earlier, codes), FT.training_feature_table(own, codes)
        n_train, labels = train.agg(F.count("*"), F.countDistinct(FT.LABEL)).first()
        n_matches, n_test = test.agg(F.countDistinct("demo_file"), F.count("*")).first()
        auc = loss = None
        if labels > 1:
            # in a fixed order and layout, so that the fit doesn't depend on how the rows are stored
            in_order = train.repartitionByRange(MD.fit_partitions(n_train), *train.columns).sortWithinPartitions(*train.columns)
            model = MD.fit_win_model(stored_rows(in_order, "monthly_train"), params, n_train)
            scored = MD.score(model, test).select(F.col(FT.LABEL).cast("int").alias("label"), "prediction", F.col("probability").alias("score"))
            scored = stored_rows(scored, "monthly_scores")
            auc, loss = M.roc_auc(scored).first()["auc"], M.selection_metrics(scored).first()["log_loss"]
        return month, n_train, n_matches, n_test, auc, loss

    with ThreadPoolExecutor(parallelism) as pool:
        rows = list(pool.map(backtest, months[1:]))
    return spark.createDataFrame(rows, "month DATE, training_rows BIGINT, test_matches BIGINT, test_rows BIGINT, auc DOUBLE, log_loss DOUBLE")


def win_model_metrics(store: WinModelStore) -> DataFrame:
    """metrics_table rows of the tuned and the baseline model on validation rows."""
    parts = [metrics_of(store.predictions(m)).withColumn("model", F.lit(m)) for m in ("tuned", "baseline")]
    out = parts[0].unionByName(parts[1])
    return out.select("model", "metric", "class_0", "class_1", "accuracy", "macro_avg", "weighted_avg", "auc")


def baseline_comparison(store: WinModelStore) -> DataFrame:
    parts = []
    for m in ("tuned", "baseline"):
        ev = evaluation(store.predictions(m))
        parts.append(ev.select(F.lit(m).alias("model"), "auc", "f1", "accuracy", "support"))
    return parts[0].unionByName(parts[1])


def score_snapshots(spark: SparkSession, store: WinModelStore, dataset: DataFrame) -> DataFrame:
    """Every snapshot row scored with the saved tuned model and codes."""
    model, codes = MD.load_model(spark, store.model_path())
    rows = FT.apply_codes(dataset.withColumn("is_pistol_round", pistol_round_flag(F.col("round"))), codes)
    return MD.score(model, rows).select(
        "demo_file", "tick", "round", "user_name", "attacker_name", FT.LABEL, "prediction", "probability"
    )


def round_win_probability_timeline(scored: DataFrame) -> DataFrame:
    """Kill-by-kill T win probability per round, with the change from the previous kill."""
    order = [F.col(c).asc_nulls_first() for c in ("tick", "user_name", "attacker_name", "probability")]
    w = Window.partitionBy("demo_file", "round").orderBy(*order)
    return scored.select(
        "demo_file",
        "round",
        F.row_number().over(w).cast("int").alias("kill_seq"),
        "tick",
        "probability",
        (F.col("probability") - F.lag("probability").over(w)).alias("delta"),
        FT.LABEL,
    )


def scored_with_sides(spark: SparkSession, store: WinModelStore, dataset: DataFrame) -> DataFrame:
    """Every snapshot row scored with the saved tuned model, keeping the attacker's side name."""
    model, codes = MD.load_model(spark, store.model_path())
    rows = dataset.withColumn("is_pistol_round", pistol_round_flag(F.col("round"))).withColumn(
        "attacker_side", F.col("attacker_team_name")
    )
    return MD.score(model, FT.apply_codes(rows, codes)).select(
        "demo_file", "round", "tick", "user_name", "attacker_name", "attacker_side", "probability"
    )


def win_probability_swing_leaders(scored: DataFrame) -> DataFrame:
    """Per player and match: how far their kills moved the modelled win chance of their side.

    A kill's swing is the change of the T win probability from the previous
    kill of the round (same order as the round timeline), signed for the
    attacker's side: as is for T, negated for CT. The round's first kill has
    no previous kill and no swing. Sums and means are over kills with a swing.
    """
    order = [F.col(c).asc_nulls_first() for c in ("tick", "user_name", "attacker_name", "probability")]
    w = Window.partitionBy("demo_file", "round").orderBy(*order)
    delta = F.col("probability") - F.lag("probability").over(w)
    side = F.col("attacker_side")
    swing = F.when(side == F.lit("T"), delta).when(side == F.lit("CT"), -delta)
    per_kill = scored.select("demo_file", "attacker_name", swing.alias("swing"))
    return per_kill.groupBy("demo_file", "attacker_name").agg(
        F.count(F.lit(1)).alias("kills"),
        F.count("swing").alias("swing_kills"),
        F.sum("swing").alias("total_swing"),
        F.avg("swing").alias("mean_swing"),
    )
