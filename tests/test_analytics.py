"""Round statistics on the hand-worked match, whose answers are worked out by hand."""

from __future__ import annotations

from golden import match_rows, write_tables
from roundlens import jobs


def _folder(spark, tmp_path):
    return write_tables(spark, str(tmp_path), [match_rows("golden.dem", "/r/golden.dem")])


def test_opening_kills(spark, tmp_path):
    # round 1 opens with t1's kill at 300 and T win; round 2 with c1's kill at 1500 and CT win
    got = {tuple(r) for r in jobs.opening_kill_impact(spark, _folder(spark, tmp_path)).collect()}
    assert got == {("de_test", "T", 1, 1, 1.0), ("de_test", "CT", 1, 0, 0.0)}


def test_trades(spark, tmp_path):
    # no killer dies to an enemy later in the same round; the kill at 1700 is a team kill
    got = {tuple(r) for r in jobs.trade_kill_rate(spark, _folder(spark, tmp_path)).collect()}
    assert got == {("de_test", "T", 2, 0, 0.0), ("de_test", "CT", 1, 0, 0.0)}


def test_trade_inside_the_window(spark, tmp_path):
    rows = match_rows("golden.dem", "/r/golden.dem")
    # an extra, made-up kill: c2 kills t1 at 400, 100 ticks after t1's kill at 300
    opening = next(r for r in rows["deaths"] if r[1] == 300)
    rows["deaths"].append(
        ("golden.dem", 400, "m4a1", False, "t1", 1001, 1.5, 2.5, 3.5, 2, "c2", 1004, 5.0, 6.0, 7.0, 3)
    )
    assert opening[10] == "t1"
    rows["player_ticks"] += [
        ("golden.dem", 400, sid, 1030.0, 1000.0, False, name not in {"c1", "t1"}, team, team, "Mid", 1.0, 2.0, 3.0)
        for name, (sid, team) in {"t1": (1001, 2), "t2": (1002, 2), "c1": (1003, 3), "c2": (1004, 3)}.items()
    ]
    folder = write_tables(spark, str(tmp_path), [rows])
    got = {tuple(r) for r in jobs.trade_kill_rate(spark, folder).collect()}
    assert got == {("de_test", "T", 2, 1, 0.5), ("de_test", "CT", 2, 0, 0.0)}


def test_clutches(spark, tmp_path):
    # 300: CT left with c2 against two; 1500: t2 against c1, one against one on both sides
    got = {tuple(r) for r in jobs.clutch_outcomes(spark, _folder(spark, tmp_path)).collect()}
    assert got == {
        ("de_test", "CT", 2, 1, 0, 0.0),
        ("de_test", "T", 1, 1, 0, 0.0),
        ("de_test", "CT", 1, 1, 1, 1.0),
    }
