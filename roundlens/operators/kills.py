"""Kill-level steps: filters and joins that turn death events into snapshots.

Each function takes and returns DataFrames and keys every join on the match
key ``demo_file`` plus ``tick`` or ``round``; repeated input rows stay
repeated until the final de-duplication of the snapshot job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.columns import (
    FUSE_SECONDS,
    ROUND_SECONDS,
    planted_flag,
    round_time_left,
    side_flag,
    side_name,
    site_code,
    site_letter,
)
from roundlens.operators.timeline import assign_rounds

KILL_ID = ["demo_file", "tick", "user_steamid", "attacker_steamid", "weapon"]


def drop_missing(deaths: DataFrame) -> DataFrame:
    """Deaths with an attacker; world and bomb deaths go, suicides and team kills stay."""
    return deaths.where(F.col("attacker_name").isNotNull())


def clock_join(kills: DataFrame, clock: DataFrame) -> DataFrame:
    """Elapsed round time at exactly the kill tick (no nearest-tick lookup).

    One row per matching clock row; a kill with none keeps a NULL round_time.
    """
    return kills.join(clock, ["demo_file", "tick"], "left")


def live_play_filter(kills: DataFrame, bounds: DataFrame) -> DataFrame:
    """Kills with first_round_tick < tick <= last_end_tick; a NULL bound drops the match."""
    cols = kills.columns
    return (
        kills.join(bounds, "demo_file", "inner")
        .where((F.col("first_round_tick") < F.col("tick")) & (F.col("tick") <= F.col("last_end_tick")))
        .select(*cols)
    )


def round_interval_join(kills: DataFrame, intervals: DataFrame) -> DataFrame:
    """The round whose interval contains each kill; kills between rounds are dropped."""
    return assign_rounds(kills, intervals)


def round_outcome_join(kills: DataFrame, intervals: DataFrame) -> DataFrame:
    """Winner, reason and label of the kill's round; a round ended twice gives two rows."""
    outcome = intervals.select("demo_file", "round", "winner", "reason")
    return kills.join(outcome, ["demo_file", "round"], "inner").withColumn(
        "t_won_round", side_flag(F.col("winner"), "T")
    )


def bomb_plant_rounds(plants: DataFrame, intervals: DataFrame, clock: DataFrame) -> DataFrame:
    """Each plant inside a round, with its site letter and round time.

    Plants outside every round are dropped; a plant with no clock row at its
    tick keeps a NULL plant time, and several clock rows give several rows.
    """
    sited = plants.select("demo_file", "tick", site_letter(F.col("user_last_place_name")).alias("bomb_site"))
    in_round = assign_rounds(sited, intervals)
    return in_round.join(clock, ["demo_file", "tick"], "left").select(
        "demo_file",
        "tick",
        "bomb_site",
        "round",
        F.col("round_time").cast("long").alias("bomb_plant_time"),
    )


def round_plant_join(
    kills: DataFrame,
    plant_rounds: DataFrame,
    round_seconds: float = ROUND_SECONDS,
    fuse_seconds: float = FUSE_SECONDS,
    mask_future_site: bool = False,
) -> DataFrame:
    """The round's plant on every kill of the round, with bomb state and time left.

    The site code is set even for plants after the kill, as the original
    features did, unless ``mask_future_site`` zeroes it before the plant.
    """
    plant = plant_rounds.select(
        "demo_file",
        "round",
        F.col("tick").alias("plant_tick"),
        F.col("bomb_site").alias("plant_site"),
        "bomb_plant_time",
    )
    joined = kills.join(plant, ["demo_file", "round"], "left")
    planted = planted_flag(F.col("plant_tick"), F.col("tick"))
    site = site_code(F.col("plant_site"))
    if mask_future_site:
        site = F.when(planted == F.lit(1), site).otherwise(F.lit(0)).cast("int")
    return (
        joined.withColumn("is_bomb_planted", planted)
        .withColumn("bomb_site", site)
        .withColumn(
            "round_time_left",
            round_time_left(
                F.col("is_bomb_planted"),
                F.col("round_time"),
                F.col("bomb_plant_time"),
                round_seconds,
                fuse_seconds,
            ),
        )
        .drop("plant_site", "bomb_plant_time")
    )


def _alive_lookup(kills: DataFrame, alive: DataFrame, team_col: str, out_col: str, offset: int) -> DataFrame:
    """Left join of the alive count at the kill tick for the side in ``team_col``.

    NULL sides match NULL sides (teams without a side), one row per match.
    """
    a = alive.select(
        F.col("demo_file").alias("_a_demo_file"),
        F.col("tick").alias("_a_tick"),
        F.col("team_name").alias("_a_team_name"),
        F.col("alive_count").alias("_a_alive_count"),
    )
    cond = [
        F.col("demo_file") == F.col("_a_demo_file"),
        F.col("tick") == F.col("_a_tick"),
        F.col(team_col).eqNullSafe(F.col("_a_team_name")),
    ]
    return (
        kills.join(a, cond, "left")
        .withColumn(out_col, F.col("_a_alive_count") - F.lit(offset))
        .drop("_a_demo_file", "_a_tick", "_a_team_name", "_a_alive_count")
    )


def attacker_alive_join(kills: DataFrame, alive: DataFrame) -> DataFrame:
    """Living teammates of the attacker: the side's alive count minus one.

    The attacker is subtracted even when already dead, so the count can be -1.
    """
    named = kills.withColumn("attacker_team_name", side_name(F.col("attacker_pending_team_num")))
    return _alive_lookup(named, alive, "attacker_team_name", "attacker_alive_count", 1)


def victim_alive_join(kills: DataFrame, alive: DataFrame) -> DataFrame:
    """Living players on the victim's side at the kill tick, unchanged."""
    named = kills.withColumn("user_team_name", side_name(F.col("user_pending_team_num")))
    return _alive_lookup(named, alive, "user_team_name", "user_alive_count", 0)


def event_player_props(deaths: DataFrame, player_ticks: DataFrame) -> DataFrame:
    """Victim and attacker state at the death tick, from distinct tick rows.

    One row per death and per combination of matching state rows; a role
    with no state row (or no attacker) gets NULLs. Only tick rows of a
    player at one of their death events can match, so the tick table is
    first cut to those (match, tick, player) keys with a semi-join. The
    whole-row de-duplication then runs on that small remainder, and the two
    role joins never shuffle the full tick table.
    """
    keys = deaths.select("demo_file", "tick", F.col("user_steamid").alias("steamid")).unionByName(
        deaths.select("demo_file", "tick", F.col("attacker_steamid").alias("steamid"))
    )
    at_deaths = player_ticks.join(keys, ["demo_file", "tick", "steamid"], "left_semi")
    state = at_deaths.distinct().select(
        "demo_file", "tick", "steamid", "is_alive", "team_num", "last_place_name"
    )

    def role(prefix: str) -> DataFrame:
        return state.select(
            F.col("demo_file").alias(f"_{prefix}demo_file"),
            F.col("tick").alias(f"_{prefix}tick"),
            F.col("steamid").alias(f"_{prefix}steamid"),
            F.col("is_alive").alias(f"{prefix}is_alive"),
            F.col("team_num").alias(f"{prefix}team_num"),
            F.col("last_place_name").alias(f"{prefix}last_place_name"),
        )

    out = deaths
    for prefix in ("user_", "attacker_"):
        r = role(prefix)
        cond = [
            F.col("demo_file") == F.col(f"_{prefix}demo_file"),
            F.col("tick") == F.col(f"_{prefix}tick"),
            F.col(f"{prefix}steamid") == F.col(f"_{prefix}steamid"),
        ]
        out = out.join(r, cond, "left").drop(f"_{prefix}demo_file", f"_{prefix}tick", f"_{prefix}steamid")
    return out


def teammates(players: DataFrame, gamer_tag: str) -> DataFrame:
    """Roster rows on the named player's team, in every match where the name appears.

    The name must match exactly. If it appears more than once in a match, the
    row with the lowest steamid decides the team.
    """
    own_team = (
        players.where(F.col("name") == F.lit(gamer_tag))
        .groupBy("demo_file")
        .agg(F.min(F.struct("steamid", "team_number"))["team_number"].alias("team_number"))
    )
    return players.join(own_team, ["demo_file", "team_number"], "left_semi").select(
        "demo_file", "name", "steamid", "team_number"
    )
