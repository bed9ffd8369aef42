"""The state of every round at every sampled tick, for following its win chance between kills.

The tick table is aggregated once, to one row per match and tick. These rows, the starts and ends of
the rounds and the bomb plants of a match are then read in tick order, and the latest round and plant
are carried along. No tick is joined with the rounds of its match. A match is one recording of at most
a few hours, so its ticks fit one task's sort with ease.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlens.functions.columns import (
    elapsed_seconds,
    planted_flag,
    round_time_left,
    side_flag,
    site_code,
    site_letter,
    whole_seconds,
)


def tick_states(player_ticks: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per match and tick: round clock, living players of both sides and a plant at this tick.

    ``is_live`` is false for ticks with warm-up rows only, and for plants at a tick without player rows.
    """
    live = F.col("is_warmup_period") == F.lit(False)
    alive = F.coalesce(F.col("is_alive"), F.lit(False)).cast("long")
    clock = whole_seconds(elapsed_seconds(F.col("game_time"), F.col("round_start_time")))
    sampled = player_ticks.select(
        "demo_file",
        "tick",
        F.coalesce(live, F.lit(False)).alias("is_live"),
        F.when(live, clock).alias("round_time"),
        F.when(F.col("team_num") == F.lit(2), alive).alias("t_alive"),
        F.when(F.col("team_num") == F.lit(3), alive).alias("ct_alive"),
    )
    site = site_letter(F.col("user_last_place_name"))
    planted = plants.select("demo_file", "tick", F.struct(site.isNull().alias("unnamed"), site.alias("site")).alias("plant"))
    return (
        sampled.unionByName(planted, allowMissingColumns=True)
        .groupBy("demo_file", "tick")
        .agg(
            F.coalesce(F.bool_or("is_live"), F.lit(False)).alias("is_live"),
            F.min("round_time").alias("round_time"),
            F.sum("t_alive").alias("t_alive_count"),
            F.sum("ct_alive").alias("ct_alive_count"),
            F.min("plant").alias("plant"),
        )
    )


def round_segments(intervals: DataFrame) -> DataFrame:
    """The tick after which each round, or a time between rounds, begins: ``demo_file``, ``tick``, ``segment``.

    Where intervals overlap, the one with the lowest event_seq counts. ``segment.owner`` is NULL between rounds.
    """
    whole = intervals.where(F.col("start_tick") < F.col("end_tick"))
    interval = F.struct("event_seq", "round", side_flag(F.col("winner")).alias("t_won_round"), "start_tick", "end_tick")
    # one short list per match: its rounds
    matches = whole.groupBy("demo_file").agg(F.collect_list(interval).alias("rounds"))
    cuts = matches.select("demo_file", "rounds", F.explode(F.array_distinct(F.concat("rounds.start_tick", "rounds.end_tick"))).alias("tick"))
    inside = F.filter("rounds", lambda r: (r["start_tick"] <= F.col("tick")) & (F.col("tick") < r["end_tick"]))
    return cuts.select("demo_file", "tick", F.struct(F.array_min(inside).alias("owner")).alias("segment"))


def round_state_timeline(player_ticks: DataFrame, plants: DataFrame, intervals: DataFrame) -> DataFrame:
    """Labelled game state at every live tick inside a round."""
    rows = tick_states(player_ticks, plants).unionByName(round_segments(intervals), allowMissingColumns=True)
    # a round begins after its start tick and includes its end tick: segments come behind the tick's own row
    along = Window.partitionBy("demo_file").orderBy("tick", F.col("segment").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("owner", F.last("segment", ignorenulls=True).over(along)["owner"])
    placed = placed.where(F.col("segment").isNull() & F.col("owner").isNotNull()).withColumn("round", F.col("owner.round"))
    plant = F.when(F.col("plant").isNotNull(), F.struct("tick", "plant.site", "round_time"))
    so_far = Window.partitionBy("demo_file", "round").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    states = placed.withColumn("planted", F.first(plant, ignorenulls=True).over(so_far)).where("is_live")
    is_planted = planted_flag(F.col("planted.tick"), F.col("tick"))
    return states.select(
        "demo_file",
        "tick",
        "round",
        "round_time",
        "t_alive_count",
        "ct_alive_count",
        is_planted.alias("is_bomb_planted"),
        site_code(F.col("planted.site")).alias("bomb_site"),
        round_time_left(is_planted, F.col("round_time"), F.col("planted.round_time")).alias("round_time_left"),
        F.col("owner.t_won_round").alias("t_won_round"),
    )
