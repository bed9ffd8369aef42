"""Runnable jobs: each takes a session and a folder of telemetry tables.

Every job reads the seven telemetry tables of ``data_dir`` (one Parquet
table each), restricted to the matches the folder scan keeps, and returns a
lazy DataFrame. Jobs that must write (CSV, quarantine table, models, stored
snapshots) write under a fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.operators import features as FT
from roundlens.operators import kills as K
from roundlens.operators import metrics as M
from roundlens.operators import model as MD
from roundlens.operators import timeline as T
from roundlens.plans import analytics as A
from roundlens.plans import careers as C
from roundlens.plans import incremental as INC
from roundlens.plans import match_results as R
from roundlens.plans import round_states as RS
from roundlens.plans import snapshots as S
from roundlens.plans import training as TR
from roundlens.sources import csv_io, scans
from roundlens.sources.scans import Telemetry
from roundlens.sources.schemas import SNAPSHOT_COLUMNS
from roundlens.sources.workdir import run_folder
from roundlens.streaming import match_stream as MS


def _kill_stage(spark: SparkSession, data_dir: str):
    tel = Telemetry(spark, data_dir)
    return tel, S.Timeline.build(tel)


# --- scans -----------------------------------------------------------------


def match_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).kept_matches()


def tick_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.tick_scan(Telemetry(spark, data_dir))


def event_scan(spark: SparkSession, data_dir: str, kind: str = "player_death") -> DataFrame:
    return scans.event_scan(Telemetry(spark, data_dir), kind)


def match_info_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.match_info_scan(Telemetry(spark, data_dir))


# --- timeline --------------------------------------------------------------


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_warmup(Telemetry(spark, data_dir).player_ticks())


def round_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.round_clock(Telemetry(spark, data_dir).player_ticks())


def alive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.alive_counts(Telemetry(spark, data_dir).player_ticks())


def last_round_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.last_round_start(Telemetry(spark, data_dir).round_starts())


def renumber_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.renumber_rounds(Telemetry(spark, data_dir).round_ends())


def round_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    tel = Telemetry(spark, data_dir)
    return T.round_intervals(tel.round_ends(), tel.round_starts())


def match_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    tel = Telemetry(spark, data_dir)
    intervals = T.round_intervals(tel.round_ends(), tel.round_starts())
    return T.match_bounds(tel.kept_keys(), tel.round_starts(), intervals)


def bomb_plant_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tl = _kill_stage(spark, data_dir)
    return tl.plants


# --- kill joins ------------------------------------------------------------


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.drop_missing(Telemetry(spark, data_dir).deaths()).select(*K.KILL_ID)


def clock_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.clock_join(K.drop_missing(tel.deaths()), tl.clock)
    return kills.select(*K.KILL_ID, "round_time")


def live_play_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.live_play_filter(K.clock_join(K.drop_missing(tel.deaths()), tl.clock), tl.bounds)
    return kills.select(*K.KILL_ID, "round_time")


def round_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return S.live_kills(tel, tl).select(*K.KILL_ID, "round_time", "round")


def round_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.round_outcome_join(S.live_kills(tel, tl), tl.intervals)
    return kills.select(*K.KILL_ID, "round", "winner", "reason", "t_won_round")


def round_plant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.round_plant_join(S.live_kills(tel, tl), tl.plants)
    return kills.select(
        *K.KILL_ID, "round", "plant_tick", "bomb_site", "is_bomb_planted", "round_time_left"
    )


def attacker_alive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.attacker_alive_join(S.live_kills(tel, tl), tl.alive)
    return kills.select(*K.KILL_ID, "round", "attacker_team_name", "attacker_alive_count")


def victim_alive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    kills = K.victim_alive_join(S.live_kills(tel, tl), tl.alive)
    return kills.select(*K.KILL_ID, "round", "user_team_name", "user_alive_count")


def event_player_props(spark: SparkSession, data_dir: str) -> DataFrame:
    tel = Telemetry(spark, data_dir)
    props = K.event_player_props(tel.deaths(), tel.player_ticks())
    return props.select(
        "demo_file",
        "tick",
        "user_steamid",
        "attacker_steamid",
        "user_is_alive",
        "user_team_num",
        "user_last_place_name",
        "attacker_is_alive",
        "attacker_team_num",
        "attacker_last_place_name",
    )


def recording_player_name(players: DataFrame) -> str | None:
    """Name of the account that appears in the most matches (the recording user);
    ties go to the lowest steamid, then name. A single small aggregate row."""
    per_account = players.groupBy("steamid").agg(
        F.countDistinct("demo_file").alias("matches"), F.min("name").alias("name")
    )
    top = per_account.orderBy(F.desc("matches"), "steamid").select("name").first()
    return None if top is None else top["name"]


def teammates(spark: SparkSession, data_dir: str, gamer_tag: str | None = None) -> DataFrame:
    players = Telemetry(spark, data_dir).players()
    tag = gamer_tag if gamer_tag is not None else recording_player_name(players)
    return K.teammates(players, tag if tag is not None else "")


# --- snapshots -------------------------------------------------------------


def kill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.kill_snapshots(Telemetry(spark, data_dir))


def kill_snapshots_masked_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.kill_snapshots(Telemetry(spark, data_dir), mask_future_site=True)


def match_snapshots(spark: SparkSession, data_dir: str, demo_file: str | None = None) -> DataFrame:
    """Kill snapshots of one match, by default the one recorded last, whatever its path ends in."""
    return S.kill_snapshots(scans.one_match(spark, data_dir, demo_file))


def match_dataset_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column snapshot table, lazily, without writing it."""
    return S.match_dataset(Telemetry(spark, data_dir))


def map_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill snapshots with each match's map name from its header row."""
    tel = Telemetry(spark, data_dir)
    return S.with_map(S.kill_snapshots(tel), tel)


def snapshot_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 snapshot columns of every joined kill row, before de-duplication."""
    return S.snapshot_rows(Telemetry(spark, data_dir)).select(*SNAPSHOT_COLUMNS)


def match_dataset(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Build the snapshot table, write it as CSV (overwriting) and return its rows.

    The plan runs once: its result is stored as Parquet in the run folder
    (which keeps empty strings, unlike CSV), the CSV is written from that
    copy, and the returned DataFrame reads the stored copy. The schemas of all
    input tables are checked first, so a broken delivery stops before any work.
    """
    tel = Telemetry(spark, data_dir)
    for name in TR.INPUTS:
        tel.raw(name)
    run = run_folder(spark, "match_dataset")
    stored = f"{run}/snapshots_parquet"
    match_dataset_frame(spark, data_dir).write.mode("overwrite").parquet(stored)
    rows = spark.read.parquet(stored)
    csv_io.write_csv(rows, output_path or f"{run}/snapshots_csv")
    return rows


def snapshot_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "snapshot_csv_roundtrip") + "/snapshots_csv"
    return csv_io.csv_roundtrip(spark, match_dataset_frame(spark, data_dir), out)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return S.preview_rows(match_dataset_frame(spark, data_dir), n)


def excluded_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the deaths the snapshot job leaves out and return the stored table."""
    tel, tl = _kill_stage(spark, data_dir)
    out = run_folder(spark, "excluded_deaths") + "/quarantine"
    S.excluded_deaths(tel, tl).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return S.telemetry_quality_report(tel, tl)


# --- analytics -------------------------------------------------------------


def empirical_win_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.empirical_win_rate_by_state(match_dataset_frame(spark, data_dir))


def side_win_rate_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    tel = Telemetry(spark, data_dir)
    intervals = T.round_intervals(tel.round_ends(), tel.round_starts())
    return A.side_win_rate_by_map(intervals, tel.kept_matches())


def plant_site_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return A.plant_site_outcomes(tl.plants, tl.intervals, tel.kept_matches())


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return A.player_match_stats(S.live_kills(tel, tl))


def weapon_kill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weapon_kill_counts(match_dataset_frame(spark, data_dir))


def round_time_left_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.round_time_left_quantiles(match_dataset_frame(spark, data_dir))


def opening_kill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.opening_kill_impact(match_dataset_frame(spark, data_dir))


def trade_kill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return A.trade_kill_rate(S.live_kills(tel, tl), tel.kept_matches())


def clutch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clutch_outcomes(match_dataset_frame(spark, data_dir))


def weapon_engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tel, tl = _kill_stage(spark, data_dir)
    return A.weapon_engagement_stats(S.live_kills(tel, tl), tel.kept_matches())


def _intervals(tel: Telemetry) -> DataFrame:
    return T.round_intervals(tel.round_ends(), tel.round_starts())


def round_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled game state at every sampled moment of every round."""
    tel = Telemetry(spark, data_dir)
    return RS.round_state_timeline(tel.player_ticks(), tel.bomb_plants(), _intervals(tel))


def _team_rounds(tel: Telemetry) -> DataFrame:
    return R.team_rounds(tel.players(), tel.player_ticks(), tel.round_ends())


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score of both teams in every match, through their side switches."""
    tel = Telemetry(spark, data_dir)
    return R.match_results(_team_rounds(tel), tel.players(), tel.headers())


def match_win_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a team goes on to win the match from each score."""
    return R.match_win_rate_by_score(_team_rounds(Telemetry(spark, data_dir)))


def economy_round_outcomes(spark: SparkSession, data_dir: str, band: int = R.EQUIPMENT_BAND) -> DataFrame:
    """T round-win rate by both sides' equipment value at round start."""
    tel = Telemetry(spark, data_dir)
    return R.economy_round_outcomes(_intervals(tel), tel.table("player_economy"), band)


def player_career_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's record over all matches."""
    tel = Telemetry(spark, data_dir)
    intervals = _intervals(tel)
    return C.player_career_report(tel.players(), C.round_deaths(tel.deaths(), intervals, tel.table("assists")), intervals)


def player_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's record as it stood when a match began."""
    tel, results = Telemetry(spark, data_dir), match_results(spark, data_dir)
    return C.player_history_features(tel.players(), tel.headers(), player_match_stats(spark, data_dir), results)


# --- metrics on fixed scores -----------------------------------------------


def scored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows scored with the fixed, model-free win score."""
    return M.scored_snapshots(match_dataset_frame(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_snapshots(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.f1_score(scored_snapshots(spark, data_dir))


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.selection_metrics(scored_snapshots(spark, data_dir))


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored snapshot rows (label, score, prediction), written once for this run.

    The report and its averages read these rows in several branches; a
    stored copy keeps each branch from re-running the snapshot plan.
    """
    out = run_folder(spark, "scored_snapshots") + "/scores"
    scored_snapshots(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(stored_scores(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_scores(spark, data_dir)
    return M.metrics_table(M.classification_report(rows), M.roc_auc(rows))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.probability_calibration(scored_snapshots(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str, metric: str = "balanced_accuracy") -> DataFrame:
    trials = M.threshold_trials(scored_snapshots(spark, data_dir))
    best = M.best_trial(trials, metric)
    return best.select(F.col("trial").cast("int"), "threshold", F.col(metric).alias("score"))


# --- features --------------------------------------------------------------


def label_encode(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the category codes and save them where a model's codes lie, so that later jobs can load them."""
    _, codes = TR.stored_dataset_and_codes(spark, data_dir)
    path = (model_path or run_folder(spark, "label_encode")) + "/codes"
    codes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset, codes = TR.stored_dataset_and_codes(spark, data_dir)
    features, _ = FT.training_feature_table(dataset, codes)
    return features


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input only: the 16 encoded features and the label, identifiers removed."""
    return training_feature_table(spark, data_dir).select(*FT.FEATURE_COLUMNS, FT.LABEL)


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.train_val_split(training_feature_table(spark, data_dir))


def grouped_train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.grouped_train_val_split(training_feature_table(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_val_split(spark, data_dir)
    train = split.where(F.col("split") == F.lit("train")).drop("split")
    return FT.stratified_folds(train)


# --- model -----------------------------------------------------------------


def _fitted(spark: SparkSession, data_dir: str, params: dict | None = None):
    data = TR.TrainingData.prepare(spark, data_dir)
    train = data.train()
    n = train.count()
    train = MD.right_sized(train, n).persist()
    return data, train, n, MD.fit_win_model(train, params, n)


def train_classifier(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Fit the default (or given) model on the training rows; one row describing the fit."""
    _, train, n, model = _fitted(spark, data_dir, params)
    auc = MD.auc_of(MD.score(model, train))
    return auc.select(
        F.lit(MD.tree_count(model)).cast("int").alias("trees"),
        F.lit(len(FT.FEATURE_COLUMNS)).cast("int").alias("features"),
        F.lit(n).cast("long").alias("training_rows"),
        F.col("auc").alias("train_auc"),
    )


def predict_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _, model = _fitted(spark, data_dir)
    return TR.predictions(model, data.validation())


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _, model = _fitted(spark, data_dir)
    return TR.evaluation(TR.predictions(model, data.validation()))


def model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model and codes, load them back and score validation rows with both."""
    data, _, _, model = _fitted(spark, data_dir)
    path = run_folder(spark, "model_persist") + "/model"
    MD.save_model(model, data.codes, path)
    reloaded, _ = MD.load_model(spark, path)
    first = MD.score(model, data.validation()).withColumnRenamed("probability", "_in_memory").drop("prediction")
    both = MD.score(reloaded, first)
    return both.select(
        "demo_file", "tick", "user_name", F.col("_in_memory").alias("probability"),
        F.col("probability").alias("reloaded_probability"),
    )


def top_features(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    data, _, _, model = _fitted(spark, data_dir)
    path = run_folder(spark, "top_features") + "/model"
    MD.save_model(model, data.codes, path)
    return MD.top_features(MD.split_counts(spark, path), top_n)


def cross_val_score(spark: SparkSession, data_dir: str, params: dict | None = None,
                    metric: str = "balanced_accuracy", k: int = 5) -> DataFrame:
    data = TR.TrainingData.prepare(spark, data_dir)
    folds = FT.stratified_folds(data.train(), k, MD.SEED)
    return MD.cross_val_score(folds, params, metric, parallelism=k)


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trials table of the training job (10 trials, 5 folds, balanced accuracy)."""
    return TR.WinModelStore(spark, data_dir).trials()


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.baseline_comparison(TR.WinModelStore(spark, data_dir).ensure())


def win_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, tune, refit, evaluate and save; returns the stored metrics tables."""
    store = TR.WinModelStore(spark, data_dir).ensure()
    return spark.read.parquet(store.notes.folder("metrics", lambda new: TR.win_model_metrics(store).write.parquet(new)))


def custom_win_model_training(spark: SparkSession, data_dir: str, n_trials: int = 10, metric: str = "log_loss",
                              space: dict | None = None, model_path: str | None = None) -> DataFrame:
    """Train with own search settings, save the model at ``model_path`` and evaluate the one saved there."""
    path = model_path or run_folder(spark, "custom_model")
    space = MD.CUSTOM_SPACE | (space or {})
    return TR.custom_training(TR.WinModelStore(spark, data_dir, n_trials, metric=metric, space=space, model_path=path))


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, train on all earlier matches and score that month's matches."""
    tel = Telemetry(spark, data_dir)
    return TR.monthly_backtest(match_dataset_frame(spark, data_dir), tel.headers())


def win_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current snapshot of the kept matches with the saved tuned model; stored and returned."""
    store = TR.WinModelStore(spark, data_dir)
    out = run_folder(spark, "win_model_scoring") + "/scored"
    TR.score_snapshots(spark, store, match_dataset_frame(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def round_win_probability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.round_win_probability_timeline(win_model_scoring(spark, data_dir))


def win_probability_swing_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose kills moved their side's modelled round win chance most, per match."""
    store = TR.WinModelStore(spark, data_dir)
    return TR.win_probability_swing_leaders(TR.scored_with_sides(spark, store, match_dataset_frame(spark, data_dir)))


# --- incremental and streaming ---------------------------------------------


def match_dataset_incremental(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refresh a stored, match-partitioned snapshot table and return its current rows."""
    return INC.refresh(spark, data_dir, store or run_folder(spark, "match_dataset_incremental") + "/store")


def match_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot stream over everything that has landed, then return its output."""
    run = run_folder(spark, "match_files_stream")
    query = MS.start_match_stream(spark, data_dir, f"{run}/snapshots", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not INC._exists(spark, f"{run}/snapshots"):
        return spark.createDataFrame([], S.MATCH_DATASET_SCHEMA)
    return MS.read_stream_output(spark, f"{run}/snapshots")
