"""Column expressions shared by the telemetry jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decoder team numbers and the side each one plays; any other number
# (1 for spectators and coaches, 0 for unassigned) has no side.
TEAM_SIDES = {2: "T", 3: "CT"}

# Bomb site letters and their feature codes; no plant or another area is 0.
SITE_CODES = {"A": 1, "B": 2}

# Round timer before a plant and bomb fuse after it, in seconds.
ROUND_SECONDS = 115.0
FUSE_SECONDS = 40.0

# Played rounds that open a half with pistols only.
PISTOL_ROUNDS = (1, 13)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def file_basename(path: Column) -> Column:
    """Text after the last '/' or '\\' of a path; a path without either is itself."""
    return F.regexp_extract(path, r"[^/\\]*$", 0)


def side_name(team_number: Column) -> Column:
    """'T' for team 2, 'CT' for team 3, NULL for any other number or NULL."""
    expr = F.when(team_number == F.lit(2), F.lit(TEAM_SIDES[2]))
    return expr.when(team_number == F.lit(3), F.lit(TEAM_SIDES[3]))


def site_letter(place_name: Column) -> Column:
    """The planter's area with every 'Bombsite' removed ('BombsiteA' -> 'A')."""
    return F.regexp_replace(place_name, "Bombsite", "")


def site_code(site: Column) -> Column:
    """1 for site A, 2 for B, 0 for anything else including NULL."""
    return (
        F.when(site == F.lit("A"), F.lit(SITE_CODES["A"]))
        .when(site == F.lit("B"), F.lit(SITE_CODES["B"]))
        .otherwise(F.lit(0))
        .cast("int")
    )


def elapsed_seconds(game_time: Column, round_start_time: Column) -> Column:
    """Seconds since the round clock started; NULL when either input is NULL/NaN."""
    return nan_to_null(game_time) - nan_to_null(round_start_time)


def whole_seconds(seconds: Column) -> Column:
    """Round to a whole second, halves to the even neighbour (20.5 -> 20, 21.5 -> 22)."""
    return F.bround(seconds, 0)


def planted_flag(plant_tick: Column, tick: Column) -> Column:
    """1 when the round's plant happened at or before the tick, else 0 (no plant included)."""
    return F.when(plant_tick <= tick, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_time_left(
    planted: Column,
    round_time: Column,
    plant_time: Column,
    round_seconds: float = ROUND_SECONDS,
    fuse_seconds: float = FUSE_SECONDS,
) -> Column:
    """Seconds left on the round timer, or on the bomb fuse once planted.

    No clamping: late kills give negative values; a NULL input gives NULL.
    """
    return F.when(
        planted == F.lit(1),
        F.lit(fuse_seconds) - (round_time - plant_time.cast("double")),
    ).otherwise(F.lit(round_seconds) - round_time)


def side_flag(side: Column, wanted: str = "T") -> Column:
    """1 when the side equals ``wanted`` exactly, else 0 (NULL included)."""
    return F.when(side == F.lit(wanted), F.lit(1)).otherwise(F.lit(0)).cast("int")


def pistol_round_flag(round_number: Column, pistol_rounds=PISTOL_ROUNDS) -> Column:
    """1 for the rounds that open each half, else 0."""
    return F.when(round_number.isin(*pistol_rounds), F.lit(1)).otherwise(F.lit(0)).cast("int")
