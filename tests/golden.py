"""A hand-worked match written as small telemetry tables.

All names, ids and paths here are made up for the tests. Players t1 and t2
play team 2 (T), c1 and c2 team 3 (CT). Rounds: round 1 covers ticks
(100, 1000], round 2 covers (1100, 2000].
"""

from __future__ import annotations

from datetime import datetime

from roundlens.sources import schemas

PLAYERS = {"t1": (1001, 2), "t2": (1002, 2), "c1": (1003, 3), "c2": (1004, 3)}

# tick -> (elapsed round seconds, players dead at that tick)
TICK_STATE = {
    100: (0.0, set()),
    300: (20.5, {"c1"}),
    500: (31.5, {"c1"}),
    1000: (75.0, {"c1", "c2"}),
    1050: (80.0, {"c1", "c2", "t2"}),
    1300: (10.0, {"c2"}),
    1500: (21.5, {"t1", "c2"}),
    1700: (40.0, {"t1", "t2"}),
    2100: (70.0, {"t1", "t2", "c1", "c2"}),
}

# (tick, attacker or None, victim); the kill at 1500 is recorded twice.
KILLS = [
    (100, "t1", "c1"),
    (300, "t1", "c1"),
    (1000, "t2", "c2"),
    (1050, "t1", "t2"),
    (1300, None, "c2"),
    (1500, "c1", "t1"),
    (1500, "c1", "t1"),
    (1700, "t1", "t2"),
    (2100, "t2", "c1"),
]

EXPECTED = [
    # tick, round, bomb_site, is_bomb_planted, round_time_left, attacker_alive_count,
    # user_alive_count, attacker_team_name, user_team_name, t_won_round
    (300, 1, 1, 0, 95.0, 1, 1, "T", "CT", 1),
    (1000, 1, 1, 1, -3.0, 1, 0, "T", "CT", 1),
    (1500, 2, 0, 0, 93.0, 0, 1, "CT", "T", 0),
    (1700, 2, 0, 0, 75.0, -1, 0, "T", "T", 0),
]


def match_rows(demo_file: str, path: str, map_name: str = "de_test") -> dict[str, list[tuple]]:
    """Rows of every telemetry table for one copy of the golden match."""
    ts = datetime(2026, 1, 1, 12, 0, 0)
    rows: dict[str, list[tuple]] = {name: [] for name in schemas.TABLES}
    rows["headers"].append((demo_file, path, map_name, "server", "client", 3000, ts, ts))
    for name, (sid, team) in PLAYERS.items():
        rows["players"].append((demo_file, sid, name, team))
    for tick, (elapsed, dead) in TICK_STATE.items():
        start = 1000.0
        for name, (sid, team) in PLAYERS.items():
            rows["player_ticks"].append(
                (demo_file, tick, sid, start + elapsed, start, False, name not in dead, team, team,
                 "Mid", 1.0, 2.0, 3.0)
            )
    rows["round_starts"] += [(demo_file, 50, 1), (demo_file, 100, 1), (demo_file, 1100, 2)]
    rows["round_ends"] += [
        (demo_file, 0, 10, 1, None, "game_commencing"),
        (demo_file, 1, 1000, 2, "T", "target_bombed"),
        (demo_file, 2, 2000, 3, "CT", "t_killed"),
    ]
    rows["bomb_plants"].append((demo_file, 500, 7, "t1", 1001, "BombsiteA"))
    for tick, attacker, victim in KILLS:
        vid, vteam = PLAYERS[victim]
        if attacker is None:
            att = (None, None, None, None, None, None)
        else:
            aid, ateam = PLAYERS[attacker]
            att = (attacker, aid, 5.0, 6.0, 7.0, ateam)
        rows["deaths"].append((demo_file, tick, "ak47", False, victim, vid, 1.5, 2.5, 3.5, vteam) + att)
    return rows


def write_tables(spark, folder: str, matches: list[dict[str, list[tuple]]]) -> str:
    """Write the union of the given matches as one Parquet table per name."""
    for name, schema in schemas.TABLES.items():
        data = [row for m in matches for row in m[name]]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
