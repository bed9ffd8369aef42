"""Kill snapshots: one labelled game-state row per kill in live play.

The whole folder is one lazy plan; there is no loop over matches. Steps:

1. round clock, alive counts and round intervals from the tick and event tables;
2. deaths with an attacker, given the round clock at their tick;
3. cut to the live window of the match and assign each kill its round;
4. attach the round's outcome and bomb plant, derive bomb state and time left;
5. name the sides, look up both alive counts, label and de-duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.columns import FUSE_SECONDS, ROUND_SECONDS, side_flag
from roundlens.operators import kills as K
from roundlens.operators import timeline as T
from roundlens.sources.schemas import MATCH_DATASET as MATCH_DATASET_SCHEMA
from roundlens.sources.schemas import MATCH_DATASET_COLUMNS, SNAPSHOT_COLUMNS
from roundlens.sources.scans import KEY_ROW_OVERHEAD_BYTES, MAX_BROADCAST_KEY_BYTES, Telemetry


def event_ticks(tel: Telemetry, broadcast_key_bytes: int = MAX_BROADCAST_KEY_BYTES) -> DataFrame:
    """Tick rows the kill steps can look up: those at a death or plant tick.

    The round clock and alive counts are only ever read at death and plant
    ticks. When the distinct (match, tick) keys of those events measure
    under ``broadcast_key_bytes`` they are broadcast and the tick table is
    cut to them map-side, before any aggregation. A larger key list leaves
    the tick table whole: the partial aggregates then shuffle less than a
    shuffle semi-join of raw tick rows would.
    """
    ticks = tel.player_ticks()
    keys = tel.deaths().select("demo_file", "tick").unionByName(tel.bomb_plants().select("demo_file", "tick"))
    keys = keys.distinct()
    size = keys.agg(
        F.coalesce(
            F.sum(F.octet_length("demo_file") + F.lit(8 + KEY_ROW_OVERHEAD_BYTES)), F.lit(0)
        ).alias("bytes")
    ).first()["bytes"]
    if size <= broadcast_key_bytes:
        return ticks.join(F.broadcast(keys), ["demo_file", "tick"], "left_semi")
    return ticks


@dataclass
class Timeline:
    """Per-match side tables derived once and shared by the kill joins."""

    clock: DataFrame
    alive: DataFrame
    intervals: DataFrame
    bounds: DataFrame
    plants: DataFrame

    @classmethod
    def build(cls, tel: Telemetry, broadcast_key_bytes: int = MAX_BROADCAST_KEY_BYTES) -> "Timeline":
        ticks = event_ticks(tel, broadcast_key_bytes)
        clock = T.round_clock(ticks)
        intervals = T.round_intervals(tel.round_ends(), tel.round_starts())
        return cls(
            clock=clock,
            alive=T.alive_counts(ticks),
            intervals=intervals,
            bounds=T.match_bounds(tel.kept_keys(), tel.round_starts(), intervals),
            plants=K.bomb_plant_rounds(tel.bomb_plants(), intervals, clock),
        )


def live_kills(tel: Telemetry, tl: Timeline) -> DataFrame:
    """Kills in live play with their round clock and round (steps 2 and 3)."""
    kills = K.drop_missing(tel.deaths())
    kills = K.clock_join(kills, tl.clock)
    kills = K.live_play_filter(kills, tl.bounds)
    return K.round_interval_join(kills, tl.intervals)


def snapshot_rows(
    tel: Telemetry,
    tl: Timeline | None = None,
    mask_future_site: bool = False,
    round_seconds: float = ROUND_SECONDS,
    fuse_seconds: float = FUSE_SECONDS,
) -> DataFrame:
    """All snapshot columns before projection and de-duplication."""
    tl = tl or Timeline.build(tel)
    kills = live_kills(tel, tl)
    kills = K.round_outcome_join(kills, tl.intervals)
    kills = K.round_plant_join(kills, tl.plants, round_seconds, fuse_seconds, mask_future_site)
    kills = K.attacker_alive_join(kills, tl.alive)
    kills = K.victim_alive_join(kills, tl.alive)
    return kills.withColumn("t_won_round", side_flag(F.col("winner"), "T"))


def kill_snapshots(
    tel: Telemetry,
    mask_future_site: bool = False,
    round_seconds: float = ROUND_SECONDS,
    fuse_seconds: float = FUSE_SECONDS,
) -> DataFrame:
    """The 20 snapshot columns, distinct rows, over every kept match."""
    rows = snapshot_rows(tel, None, mask_future_site, round_seconds, fuse_seconds)
    return rows.select(*SNAPSHOT_COLUMNS).distinct()


def with_map(snapshots: DataFrame, tel: Telemetry) -> DataFrame:
    """Append the header's map name of each match as ``map``."""
    maps = tel.kept_matches().select("demo_file", F.col("map_name").alias("map"))
    return snapshots.join(maps, "demo_file", "inner").select(*MATCH_DATASET_COLUMNS)


def match_dataset(tel: Telemetry, mask_future_site: bool = False) -> DataFrame:
    """Kill snapshots of all kept matches with the map name: 21 columns."""
    return with_map(kill_snapshots(tel, mask_future_site), tel)


def preview_rows(dataset: DataFrame, n: int = 5) -> DataFrame:
    """First n rows in a total order: demo_file, tick, user_name, then the rest, nulls first."""
    lead = ["demo_file", "tick", "user_name"]
    order = lead + [c for c in dataset.columns if c not in lead]
    return dataset.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


EXCLUSION_REASONS = ("no_attacker", "before_first_round", "after_last_end", "between_rounds")


def classify_deaths(tel: Telemetry, tl: Timeline) -> DataFrame:
    """Each distinct death with the first reason the snapshot job drops it, or NULL if kept.

    Reasons in order: no_attacker, before_first_round (tick <= first start of
    round 1, or no such start), after_last_end (tick > last round end, or no
    end), between_rounds (inside no round interval).
    """
    deaths = tel.deaths().distinct()
    rounds = T.tick_rounds(deaths, tl.intervals).withColumn("_in_round", F.lit(True))
    tagged = deaths.join(tl.bounds, "demo_file", "left").join(
        rounds.select("demo_file", "tick", "_in_round"), ["demo_file", "tick"], "left"
    )
    first, last, tick = F.col("first_round_tick"), F.col("last_end_tick"), F.col("tick")
    reason = (
        F.when(F.col("attacker_name").isNull(), F.lit("no_attacker"))
        .when(first.isNull() | (tick <= first), F.lit("before_first_round"))
        .when(last.isNull() | (tick > last), F.lit("after_last_end"))
        .when(F.col("_in_round").isNull(), F.lit("between_rounds"))
    )
    return tagged.withColumn("reason", reason).drop("first_round_tick", "last_end_tick", "_in_round")


def excluded_deaths(tel: Telemetry, tl: Timeline | None = None) -> DataFrame:
    """Distinct deaths that yield no snapshot, with the reason they were left out."""
    tl = tl or Timeline.build(tel)
    return classify_deaths(tel, tl).where(F.col("reason").isNotNull()).select(*K.KILL_ID, "reason")


def telemetry_quality_report(tel: Telemetry, tl: Timeline | None = None) -> DataFrame:
    """Per kept match: deaths dropped per reason, round anomalies, plants and kills
    without a round or clock. Counts are 0 when nothing qualifies."""
    tl = tl or Timeline.build(tel)
    deaths = classify_deaths(tel, tl)
    clocked = tl.clock.select("demo_file", "tick").distinct().withColumn("_clocked", F.lit(True))
    death_counts = (
        deaths.join(clocked, ["demo_file", "tick"], "left")
        .groupBy("demo_file")
        .agg(
            F.count(F.lit(1)).alias("deaths_total"),
            *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in EXCLUSION_REASONS],
            F.count_if(F.col("reason").isNull()).alias("kept_kills"),
            F.count_if(F.col("reason").isNull() & F.col("_clocked").isNull()).alias("kills_without_clock"),
        )
    )
    per_round = tl.intervals.groupBy("demo_file", "round").agg(
        F.count(F.lit(1)).alias("_ends"), F.count_if(F.col("start_tick").isNull()).alias("_no_start")
    )
    round_counts = per_round.groupBy("demo_file").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("_no_start") > 0).alias("rounds_without_start"),
        F.count_if(F.col("_ends") > 1).alias("rounds_multi_end"),
    )
    plants = tel.bomb_plants().distinct()
    plant_rounds = T.tick_rounds(plants, tl.intervals).withColumn("_in_round", F.lit(True))
    plant_counts = (
        plants.join(plant_rounds.select("demo_file", "tick", "_in_round"), ["demo_file", "tick"], "left")
        .groupBy("demo_file")
        .agg(F.count_if(F.col("_in_round").isNull()).alias("plants_outside_round"))
    )
    columns = [
        "deaths_total",
        *EXCLUSION_REASONS,
        "kept_kills",
        "rounds",
        "rounds_without_start",
        "rounds_multi_end",
        "plants_outside_round",
        "kills_without_clock",
    ]
    report = (
        tel.kept_keys()
        .join(death_counts, "demo_file", "left")
        .join(round_counts, "demo_file", "left")
        .join(plant_counts, "demo_file", "left")
    )
    return report.select(
        "demo_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    )
