"""Declared schemas of the decoded telemetry tables and of the snapshot output.

Every table carries ``demo_file``, the base name of the replay file, as the
match key. Reads use these schemas and reject files whose columns or types
differ, so a decoder change cannot silently shift columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HEADERS = _schema(
    ("demo_file", StringType()),
    ("demo_path", StringType()),
    ("map_name", StringType()),
    ("server_name", StringType()),
    ("client_name", StringType()),
    ("playback_ticks", LongType()),
    ("recorded_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)

PLAYERS = _schema(
    ("demo_file", StringType()),
    ("steamid", LongType()),
    ("name", StringType()),
    ("team_number", IntegerType()),
)

PLAYER_TICKS = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("steamid", LongType()),
    ("game_time", DoubleType()),
    ("round_start_time", DoubleType()),
    ("is_warmup_period", BooleanType()),
    ("is_alive", BooleanType()),
    ("team_num", IntegerType()),
    ("pending_team_num", IntegerType()),
    ("last_place_name", StringType()),
    ("X", DoubleType()),
    ("Y", DoubleType()),
    ("Z", DoubleType()),
)

ROUND_STARTS = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("round", IntegerType()),
)

ROUND_ENDS = _schema(
    ("demo_file", StringType()),
    ("event_seq", IntegerType()),
    ("tick", LongType()),
    ("round", IntegerType()),
    ("winner", StringType()),
    ("reason", StringType()),
)

BOMB_PLANTS = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("site", IntegerType()),
    ("user_name", StringType()),
    ("user_steamid", LongType()),
    ("user_last_place_name", StringType()),
)

DEATHS = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("weapon", StringType()),
    ("headshot", BooleanType()),
    ("user_name", StringType()),
    ("user_steamid", LongType()),
    ("user_X", DoubleType()),
    ("user_Y", DoubleType()),
    ("user_Z", DoubleType()),
    ("user_pending_team_num", IntegerType()),
    ("attacker_name", StringType()),
    ("attacker_steamid", LongType()),
    ("attacker_X", DoubleType()),
    ("attacker_Y", DoubleType()),
    ("attacker_Z", DoubleType()),
    ("attacker_pending_team_num", IntegerType()),
)

PLAYER_ECONOMY = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("steamid", LongType()),
    ("team_num", IntegerType()),
    ("balance", IntegerType()),
    ("current_equip_value", IntegerType()),
    ("round_start_equip_value", IntegerType()),
)

ASSISTS = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("user_steamid", LongType()),
    ("assister_name", StringType()),
    ("assister_steamid", LongType()),
)

TABLES: dict[str, StructType] = {
    "headers": HEADERS,
    "players": PLAYERS,
    "player_ticks": PLAYER_TICKS,
    "round_starts": ROUND_STARTS,
    "round_ends": ROUND_ENDS,
    "bomb_plants": BOMB_PLANTS,
    "deaths": DEATHS,
    "player_economy": PLAYER_ECONOMY,
    "assists": ASSISTS,
}

# Event kinds of the decoder and the table holding each.
EVENT_TABLES: dict[str, str] = {
    "round_start": "round_starts",
    "round_end": "round_ends",
    "bomb_planted": "bomb_plants",
    "player_death": "deaths",
}

# The 20 snapshot columns in output order, then the map name of the match.
SNAPSHOT = _schema(
    ("demo_file", StringType()),
    ("tick", LongType()),
    ("round", IntegerType()),
    ("attacker_X", DoubleType()),
    ("attacker_Y", DoubleType()),
    ("attacker_Z", DoubleType()),
    ("attacker_name", StringType()),
    ("user_X", DoubleType()),
    ("user_Y", DoubleType()),
    ("user_Z", DoubleType()),
    ("user_name", StringType()),
    ("weapon", StringType()),
    ("bomb_site", IntegerType()),
    ("is_bomb_planted", IntegerType()),
    ("round_time_left", DoubleType()),
    ("attacker_alive_count", LongType()),
    ("user_alive_count", LongType()),
    ("attacker_team_name", StringType()),
    ("user_team_name", StringType()),
    ("t_won_round", IntegerType()),
)

MATCH_DATASET = StructType(SNAPSHOT.fields + [StructField("map", StringType(), True)])

SNAPSHOT_COLUMNS: list[str] = SNAPSHOT.fieldNames()
MATCH_DATASET_COLUMNS: list[str] = MATCH_DATASET.fieldNames()
