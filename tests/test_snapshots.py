"""Kill snapshots on the hand-worked match and its edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import EXPECTED, match_rows, write_tables
from roundlens import jobs
from roundlens.operators import kills as K
from roundlens.operators import timeline as T

COLS = [
    "tick", "round", "bomb_site", "is_bomb_planted", "round_time_left", "attacker_alive_count",
    "user_alive_count", "attacker_team_name", "user_team_name", "t_won_round",
]


def _snapshots(spark, folder, demo_file):
    df = jobs.kill_snapshots(spark, folder).where(F.col("demo_file") == demo_file)
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_golden_match(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("golden.dem", r"C:\replays\golden.dem")])
    assert _snapshots(spark, folder, "golden.dem") == sorted(EXPECTED)


def test_two_matches_with_the_same_ticks_do_not_mix(spark, tmp_path):
    other = match_rows("twin.dem", "/replays/twin.dem")
    folder = write_tables(spark, str(tmp_path), [match_rows("golden.dem", "/r/golden.dem"), other])
    assert _snapshots(spark, folder, "golden.dem") == sorted(EXPECTED)
    assert _snapshots(spark, folder, "twin.dem") == sorted(EXPECTED)


def test_uppercase_suffix_is_not_kept(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("shout.DEM", "/r/shout.DEM")])
    assert jobs.match_folder_scan(spark, folder).count() == 0
    assert jobs.kill_snapshots(spark, folder).count() == 0


def test_base_name_splits_on_both_separators(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        [match_rows("a.dem", r"D:\x\y\a.dem"), match_rows("b.dem", "/x/y/b.dem"), match_rows("c.dem", "c.dem")],
    )
    got = {r["demo_file"]: r["base_name"] for r in jobs.match_folder_scan(spark, folder).collect()}
    assert got == {"a.dem": "a.dem", "b.dem": "b.dem", "c.dem": "c.dem"}


def test_excluded_deaths_partition_all_deaths(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("golden.dem", "/r/golden.dem")])
    excluded = {(r["tick"], r["reason"]) for r in jobs.excluded_deaths(spark, folder).collect()}
    assert excluded == {
        (100, "before_first_round"),
        (1050, "between_rounds"),
        (1300, "no_attacker"),
        (2100, "after_last_end"),
    }
    report = jobs.telemetry_quality_report(spark, folder).first()
    assert report["deaths_total"] == 8 and report["kept_kills"] == 4
    assert report["rounds"] == 2 and report["rounds_without_start"] == 0


def test_masked_site_hides_future_plants(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("golden.dem", "/r/golden.dem")])
    rows = {r["tick"]: r["bomb_site"] for r in jobs.kill_snapshots_masked_site(spark, folder).collect()}
    assert rows == {300: 0, 1000: 1, 1500: 0, 1700: 0}


def test_round_gap_attaches_starts_by_number(spark):
    ends = spark.createDataFrame(
        [("m", 0, 500, 2, "T", "x"), ("m", 1, 900, 4, "CT", "y")],
        "demo_file STRING, event_seq INT, tick BIGINT, round INT, winner STRING, reason STRING",
    )
    starts = spark.createDataFrame(
        [("m", 100, 1), ("m", 600, 3), ("m", 550, 2)], "demo_file STRING, tick BIGINT, round INT"
    )
    got = sorted(tuple(r) for r in T.round_intervals(ends, starts).select("round", "start_tick", "end_tick").collect())
    assert got == [(1, 100, 500), (3, 600, 900)]


def test_overlapping_rounds_take_lowest_event_seq(spark):
    intervals = spark.createDataFrame(
        [("m", 5, 1, 0, 100, "T", "r"), ("m", 2, 2, 50, 150, "CT", "r"), ("m", 3, 3, None, 300, "T", "r")],
        "demo_file STRING, event_seq INT, round INT, start_tick BIGINT, end_tick BIGINT, winner STRING, reason STRING",
    )
    events = spark.createDataFrame([("m", 60), ("m", 20), ("m", 200), ("m", 50)], "demo_file STRING, tick BIGINT")
    got = sorted(tuple(r) for r in T.assign_rounds(events, intervals).collect())
    assert got == [("m", 20, 1), ("m", 50, 1), ("m", 60, 2)]


def test_plant_and_kill_on_one_tick(spark):
    kills = spark.createDataFrame([("m", 700, 1, 30.0)], "demo_file STRING, tick BIGINT, round INT, round_time DOUBLE")
    plants = spark.createDataFrame(
        [("m", 700, "B", 1, 30)], "demo_file STRING, tick BIGINT, bomb_site STRING, round INT, bomb_plant_time BIGINT"
    )
    row = K.round_plant_join(kills, plants).first()
    assert (row["is_bomb_planted"], row["bomb_site"], row["round_time_left"]) == (1, 2, 40.0)


def test_two_plants_give_two_rows(spark):
    kills = spark.createDataFrame([("m", 700, 1, 30.0)], "demo_file STRING, tick BIGINT, round INT, round_time DOUBLE")
    plants = spark.createDataFrame(
        [("m", 600, "A", 1, 20), ("m", 800, "B", 1, 40)],
        "demo_file STRING, tick BIGINT, bomb_site STRING, round INT, bomb_plant_time BIGINT",
    )
    got = sorted((r["bomb_site"], r["is_bomb_planted"]) for r in K.round_plant_join(kills, plants).collect())
    assert got == [(1, 1), (2, 0)]


def test_clock_rounds_after_deduplication(spark):
    ticks = spark.createDataFrame(
        [("m", 5, 1, 120.1, 100.0, False), ("m", 5, 2, 120.2, 100.0, False), ("m", 5, 3, 120.2, 100.0, False),
         ("m", 6, 1, 120.5, 100.0, None)],
        "demo_file STRING, tick BIGINT, steamid BIGINT, game_time DOUBLE, round_start_time DOUBLE, is_warmup_period BOOLEAN",
    )
    got = sorted(r["round_time"] for r in T.round_clock(ticks).collect())
    assert got == [20.0, 20.0]
