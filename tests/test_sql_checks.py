"""Every job with a plain SQL statement agrees with DuckDB on the small tables."""

from __future__ import annotations

import pytest

from conftest import duck_views, scale_dir
from roundlens import jobs
from roundlens.operators import features_sql, kills_sql, metrics_sql, timeline_sql
from roundlens.plans import analytics_sql, match_reports_sql, snapshots_sql
from support import assert_same_rows, spark_rows, sql_rows

CHECKS = {
    "match_folder_scan": (jobs.match_folder_scan, timeline_sql.MATCH_FOLDER_SCAN_SQL),
    "tick_scan": (jobs.tick_scan, timeline_sql.TICK_SCAN_SQL),
    "event_scan": (jobs.event_scan, timeline_sql.EVENT_SCAN_SQL),
    "match_info_scan": (jobs.match_info_scan, timeline_sql.MATCH_INFO_SCAN_SQL),
    "drop_warmup": (jobs.drop_warmup, timeline_sql.DROP_WARMUP_SQL),
    "round_clock": (jobs.round_clock, timeline_sql.ROUND_CLOCK_SQL),
    "alive_counts": (jobs.alive_counts, timeline_sql.ALIVE_COUNTS_SQL),
    "last_round_start": (jobs.last_round_start, timeline_sql.LAST_ROUND_START_SQL),
    "renumber_rounds": (jobs.renumber_rounds, timeline_sql.RENUMBER_ROUNDS_SQL),
    "round_intervals": (jobs.round_intervals, timeline_sql.ROUND_INTERVALS_SQL),
    "match_bounds": (jobs.match_bounds, timeline_sql.MATCH_BOUNDS_SQL),
    "bomb_plant_rounds": (jobs.bomb_plant_rounds, timeline_sql.BOMB_PLANT_ROUNDS_SQL),
    "drop_missing": (jobs.drop_missing, kills_sql.DROP_MISSING_SQL),
    "clock_join": (jobs.clock_join, kills_sql.CLOCK_JOIN_SQL),
    "live_play_filter": (jobs.live_play_filter, kills_sql.LIVE_PLAY_FILTER_SQL),
    "round_interval_join": (jobs.round_interval_join, kills_sql.ROUND_INTERVAL_JOIN_SQL),
    "round_outcome_join": (jobs.round_outcome_join, kills_sql.ROUND_OUTCOME_JOIN_SQL),
    "round_plant_join": (jobs.round_plant_join, kills_sql.ROUND_PLANT_JOIN_SQL),
    "attacker_alive_join": (jobs.attacker_alive_join, kills_sql.ATTACKER_ALIVE_JOIN_SQL),
    "victim_alive_join": (jobs.victim_alive_join, kills_sql.VICTIM_ALIVE_JOIN_SQL),
    "event_player_props": (jobs.event_player_props, kills_sql.EVENT_PLAYER_PROPS_SQL),
    "teammates": (jobs.teammates, snapshots_sql.TEAMMATES_SQL),
    "kill_snapshots": (jobs.kill_snapshots, snapshots_sql.KILL_SNAPSHOTS_SQL),
    "kill_snapshots_masked_site": (jobs.kill_snapshots_masked_site, snapshots_sql.KILL_SNAPSHOTS_MASKED_SITE_SQL),
    "match_dataset": (jobs.match_dataset, snapshots_sql.MATCH_DATASET_SQL),
    "map_name_join": (jobs.map_name_join, snapshots_sql.MATCH_DATASET_SQL),
    "snapshot_projection": (jobs.snapshot_projection, snapshots_sql.SNAPSHOT_PROJECTION_SQL),
    "snapshot_csv_roundtrip": (jobs.snapshot_csv_roundtrip, snapshots_sql.MATCH_DATASET_SQL),
    "match_dataset_incremental": (jobs.match_dataset_incremental, snapshots_sql.MATCH_DATASET_SQL),
    "match_files_stream": (jobs.match_files_stream, snapshots_sql.MATCH_DATASET_SQL),
    "preview_rows": (jobs.preview_rows, snapshots_sql.PREVIEW_ROWS_SQL),
    "excluded_deaths": (jobs.excluded_deaths, snapshots_sql.EXCLUDED_DEATHS_SQL),
    "telemetry_quality_report": (jobs.telemetry_quality_report, snapshots_sql.TELEMETRY_QUALITY_REPORT_SQL),
    "empirical_win_rate_by_state": (jobs.empirical_win_rate_by_state, analytics_sql.EMPIRICAL_WIN_RATE_BY_STATE_SQL),
    "side_win_rate_by_map": (jobs.side_win_rate_by_map, analytics_sql.SIDE_WIN_RATE_BY_MAP_SQL),
    "plant_site_outcomes": (jobs.plant_site_outcomes, analytics_sql.PLANT_SITE_OUTCOMES_SQL),
    "player_match_stats": (jobs.player_match_stats, analytics_sql.PLAYER_MATCH_STATS_SQL),
    "weapon_kill_counts": (jobs.weapon_kill_counts, analytics_sql.WEAPON_KILL_COUNTS_SQL),
    "opening_kill_impact": (jobs.opening_kill_impact, analytics_sql.OPENING_KILL_IMPACT_SQL),
    "trade_kill_rate": (jobs.trade_kill_rate, analytics_sql.TRADE_KILL_RATE_SQL),
    "clutch_outcomes": (jobs.clutch_outcomes, analytics_sql.CLUTCH_OUTCOMES_SQL),
    "weapon_engagement_stats": (jobs.weapon_engagement_stats, analytics_sql.WEAPON_ENGAGEMENT_STATS_SQL),
    "match_snapshots": (jobs.match_snapshots, match_reports_sql.MATCH_SNAPSHOTS_SQL),
    "round_state_timeline": (jobs.round_state_timeline, match_reports_sql.ROUND_STATE_TIMELINE_SQL),
    "match_results": (jobs.match_results, match_reports_sql.MATCH_RESULTS_SQL),
    "match_win_rate_by_score": (jobs.match_win_rate_by_score, match_reports_sql.MATCH_WIN_RATE_BY_SCORE_SQL),
    "economy_round_outcomes": (jobs.economy_round_outcomes, match_reports_sql.ECONOMY_ROUND_OUTCOMES_SQL),
    "player_career_report": (jobs.player_career_report, match_reports_sql.PLAYER_CAREER_REPORT_SQL),
    "player_history_features": (jobs.player_history_features, match_reports_sql.PLAYER_HISTORY_FEATURES_SQL),
    "roc_auc": (jobs.roc_auc, metrics_sql.ROC_AUC_SQL),
    "f1_score": (jobs.f1_score, metrics_sql.F1_SCORE_SQL),
    "selection_metrics": (jobs.selection_metrics, metrics_sql.SELECTION_METRICS_SQL),
    "classification_report": (jobs.classification_report, metrics_sql.CLASSIFICATION_REPORT_SQL),
    "metrics_table": (jobs.metrics_table, metrics_sql.METRICS_TABLE_SQL),
    "probability_calibration": (jobs.probability_calibration, metrics_sql.PROBABILITY_CALIBRATION_SQL),
    "best_trial": (jobs.best_trial, metrics_sql.BEST_TRIAL_SQL),
    "label_encode": (jobs.label_encode, features_sql.LABEL_ENCODE_SQL),
    "training_feature_table": (jobs.training_feature_table, features_sql.TRAINING_FEATURE_TABLE_SQL),
    "feature_projection": (jobs.feature_projection, features_sql.FEATURE_PROJECTION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, folder, name):
    job, sql = CHECKS[name]
    got = spark_rows(job(spark, folder))
    want = sql_rows(duck_views(folder), sql)
    assert_same_rows(got, want, context=name)
