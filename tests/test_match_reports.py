"""Round states, match results, economy, careers and single matches on hand-worked matches.

All players, kills and values here are made up for the tests.
"""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from golden import EXPECTED, PLAYERS, match_rows, write_tables
from roundlens import jobs
from roundlens.sources.scans import UnknownMatchError

T1, T2, C1, C2 = (PLAYERS[name][0] for name in ("t1", "t2", "c1", "c2"))


def _rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def _tick(tick, steamid, team):
    return ("golden.dem", tick, steamid, 1000.0, 1000.0, False, True, team, team, "Mid", 1.0, 2.0, 3.0)


def _death(tick, victim, attacker):
    sides = [(name, PLAYERS[name][0], 1.0, 2.0, 3.0, PLAYERS[name][1]) for name in (victim, attacker)]
    return ("golden.dem", tick, "ak47", False, *sides[0], *sides[1])


@pytest.fixture
def match():
    return match_rows("golden.dem", "/r/golden.dem")


def test_round_states_carry_round_and_plant_forward(spark, tmp_path, match):
    got = _rows(jobs.round_state_timeline(spark, write_tables(spark, str(tmp_path), [match])).drop("demo_file"))
    assert got == [
        # tick, round, clock, living T and CT, planted, site, time left, T win; the plant is at 500
        (300, 1, 20.0, 2, 1, 0, 0, 95.0, 1),
        (500, 1, 32.0, 2, 1, 1, 1, 40.0, 1),
        (1000, 1, 75.0, 2, 0, 1, 1, -3.0, 1),
        (1300, 2, 10.0, 2, 1, 0, 0, 105.0, 0),
        (1500, 2, 22.0, 1, 1, 0, 0, 93.0, 0),
        (1700, 2, 40.0, 0, 2, 0, 0, 75.0, 0),
    ]


def test_overlapping_rounds_take_the_lowest_event(spark, tmp_path, match):
    # round 1 ends again at 1050, with a later event and another winner: only tick 1050 belongs to that end
    match["round_ends"].append(("golden.dem", 7, 1050, 2, "CT", "t_killed"))
    got = _rows(jobs.round_state_timeline(spark, write_tables(spark, str(tmp_path), [match])).select("tick", "round", "t_won_round"))
    assert got[:4] == [(300, 1, 1), (500, 1, 1), (1000, 1, 1), (1050, 1, 0)]


def test_results_follow_a_side_switch_and_skip_a_tied_vote(spark, tmp_path, match):
    # round 1: team 2 plays T and wins. Round 2: sides are switched, CT win. Round 3: T win, and of team 2
    # one member is on each side, so the round counts for team 3 only.
    match["player_ticks"] += [_tick(2000, T1, 3), _tick(2000, T2, 3), _tick(2000, C1, 2), _tick(2000, C2, 2)]
    match["player_ticks"] += [_tick(3000, T1, 2), _tick(3000, T2, 3), _tick(3000, C1, 2), _tick(3000, C2, 2)]
    match["round_ends"].append(("golden.dem", 3, 3000, 4, "T", "ct_killed"))
    folder, recorded = write_tables(spark, str(tmp_path), [match]), datetime(2026, 1, 1, 12)
    assert _rows(jobs.match_results(spark, folder)) == [
        ("golden.dem", 2, "de_test", recorded, 2, 0, "win"),
        ("golden.dem", 3, "de_test", recorded, 1, 2, "loss"),
    ]
    assert _rows(jobs.match_win_rate_by_score(spark, folder)) == [
        (0, 1, 1, 0, 0.0), (0, 2, 1, 0, 0.0), (1, 0, 1, 1, 1.0), (1, 2, 1, 0, 0.0), (2, 0, 1, 1, 1.0),
    ]


def test_economy_takes_each_players_latest_value(spark, tmp_path, match):
    value = lambda tick, steamid, team, worth: ("golden.dem", tick, steamid, team, 800, 900, worth)
    match["player_economy"] = [
        value(200, T1, 2, 4000), value(900, T1, 2, 7000), value(900, T1, 2, 7000), value(950, T1, 2, None),
        value(900, C1, 3, 2500), value(900, C2, 1, 9000),
        # nobody of the CT side has a value in round 2
        value(1500, T1, 2, 5000),
    ]
    folder = write_tables(spark, str(tmp_path), [match])
    assert _rows(jobs.economy_round_outcomes(spark, folder)) == [(5000, 0, 1, 1, 1.0)]
    assert _rows(jobs.economy_round_outcomes(spark, folder, band=1000)) == [(7000, 2000, 1, 1, 1.0)]


def test_careers_count_trades_assists_and_survivors(spark, tmp_path, match):
    # c1 falls at 300 and is avenged at 500; c2 helps at 1500; t1 and t2 fall in round 2 without a contribution
    match["deaths"].append(_death(500, "t1", "c2"))
    match["assists"] = [("golden.dem", 1500, T1, "c2", C2)] * 2
    match["players"].append(("golden.dem", 1005, "coach", 1))
    assert _rows(jobs.player_career_report(spark, write_tables(spark, str(tmp_path), [match]))) == [
        # steamid, matches, rounds, kills, deaths, assists, rounds with a contribution, their share
        (T1, 1, 2, 1, 2, 0, 1, 0.5), (T2, 1, 2, 1, 1, 0, 1, 0.5), (C1, 1, 2, 1, 1, 0, 2, 1.0), (C2, 1, 2, 1, 2, 1, 2, 1.0),
    ]


def test_history_ignores_later_and_equally_old_matches(spark, tmp_path):
    matches = [match_rows(f"{name}.dem", f"/r/{name}.dem") for name in ("a", "b", "c")]
    for rows, day in zip(matches, (1, 2, 2), strict=True):
        rows["headers"][0] = (*rows["headers"][0][:6], datetime(2026, 1, day), datetime(2026, 1, day))
    got = _rows(jobs.player_history_features(spark, write_tables(spark, str(tmp_path), matches)).where(f"steamid = {T1}"))
    # in match a, team 2 wins the one round with player rows at its end; t1 has one enemy kill and one death
    past = (1, 1, 1, 1, 1, datetime(2026, 1, 1))
    assert got == [("a.dem", T1, 0, 0, 0, 0, 0, None), ("b.dem", T1, *past), ("c.dem", T1, *past)]


def test_one_match_is_read_alone(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [match_rows("one.DEM", "/r/one.DEM"), match_rows("two.dem", "/r/two.dem")])
    snapshots = jobs.match_snapshots(spark, folder, "one.DEM")
    assert {(row.demo_file, row.tick) for row in snapshots.collect()} == {("one.DEM", row[0]) for row in EXPECTED}
    filters = re.findall(r"PushedFilters: \[(.*?)\]", snapshots._jdf.queryExecution().executedPlan().toString())
    assert filters and all("EqualTo(demo_file,one.DEM)" in pushed for pushed in filters)
    with pytest.raises(UnknownMatchError):
        jobs.match_snapshots(spark, folder, "three.dem")


def test_no_match_at_all_gives_no_snapshots(spark, tmp_path):
    assert jobs.match_snapshots(spark, write_tables(spark, str(tmp_path), [])).count() == 0
