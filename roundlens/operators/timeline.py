"""Round timeline of each match: clock, alive counts, round intervals, bounds.

Every grouping and join keys on the match key ``demo_file`` first, so
matches never contaminate each other. Aggregations run as partial (map-side)
then final hash aggregates, which keeps the shuffle of the large
``player_ticks`` table down to one row per group and partition.

Round assignment is an interval join: an event at ``tick`` belongs to the
round with ``start_tick < tick <= end_tick``. Instead of pairing every event
of a match with every round of it, each round interval is cut into fixed
tick buckets and joined on ``(demo_file, bucket)``: an equi-join that spreads
a long match over many keys and only pairs an event with the one to three
rounds overlapping its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.columns import elapsed_seconds, side_name, whole_seconds

# Width of the tick buckets used by the interval join (64 s at 64 ticks/s).
ROUND_BUCKET_TICKS = 4096


def drop_warmup(player_ticks: DataFrame) -> DataFrame:
    """Player-state rows recorded outside warm-up; a NULL flag counts as warm-up."""
    return player_ticks.where(F.col("is_warmup_period") == F.lit(False))


def round_clock(player_ticks: DataFrame) -> DataFrame:
    """Elapsed round seconds of every live tick: (demo_file, tick, round_time).

    De-duplication happens on the exact elapsed time, rounding after it, so a
    tick whose players disagree on the round start keeps one row per value.
    """
    live = drop_warmup(player_ticks).select(
        "demo_file",
        "tick",
        elapsed_seconds(F.col("game_time"), F.col("round_start_time")).alias("elapsed"),
    )
    return live.distinct().select(
        "demo_file", "tick", whole_seconds(F.col("elapsed")).alias("round_time")
    )


def alive_counts(player_ticks: DataFrame) -> DataFrame:
    """Living players per (demo_file, tick, team_num), warm-up included.

    Repeated rows count again and a NULL alive flag counts as dead; rows with
    no team are dropped. team_name is the side of the team number.
    """
    return (
        player_ticks.where(F.col("team_num").isNotNull())
        .groupBy("demo_file", "tick", "team_num")
        .agg(F.count_if(F.col("is_alive")).alias("alive_count"))
        .select(
            "demo_file",
            "tick",
            "team_num",
            side_name(F.col("team_num")).alias("team_name"),
            "alive_count",
        )
    )


def last_round_start(round_starts: DataFrame) -> DataFrame:
    """Latest start tick per (demo_file, round): restarts replace earlier starts."""
    return (
        round_starts.where(F.col("round").isNotNull())
        .groupBy("demo_file", "round")
        .agg(F.max("tick").alias("start_tick"))
    )


def renumber_rounds(round_ends: DataFrame) -> DataFrame:
    """Round-end events as played rounds: raw number minus one, warm-up end dropped."""
    played = F.col("round") - F.lit(1)
    return round_ends.where(played > F.lit(0)).select(
        "demo_file",
        "event_seq",
        played.cast("int").alias("round"),
        F.col("tick").alias("end_tick"),
        "winner",
        "reason",
    )


def round_intervals(round_ends: DataFrame, round_starts: DataFrame) -> DataFrame:
    """One row per round-end event with the round's last start tick.

    Starts attach by played round number, never by row position, so gaps or
    repeats in the raw numbers cannot shift a start onto another round.
    """
    return renumber_rounds(round_ends).join(
        last_round_start(round_starts), ["demo_file", "round"], "left"
    ).select("demo_file", "event_seq", "round", "start_tick", "end_tick", "winner", "reason")


def decided_rounds(ends: DataFrame) -> DataFrame:
    """One end event per won round: the lowest event_seq whose winner is T or CT.

    ``ends`` are renumbered round ends or round intervals; all their columns are kept.
    """
    others = [c for c in ends.columns if c not in ("demo_file", "round")]
    first = F.min_by(F.struct(*others), "event_seq").alias("_end")
    won = ends.where(F.col("winner").isin("T", "CT")).groupBy("demo_file", "round").agg(first)
    return won.select("demo_file", "round", "_end.*")


def match_bounds(kept_keys: DataFrame, round_starts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Live-play window of each kept match: last start of round 1, last round end."""
    first = (
        round_starts.where(F.col("round") == F.lit(1))
        .groupBy("demo_file")
        .agg(F.max("tick").alias("first_round_tick"))
    )
    last = intervals.groupBy("demo_file").agg(F.max("end_tick").alias("last_end_tick"))
    return (
        kept_keys.select("demo_file")
        .join(first, "demo_file", "left")
        .join(last, "demo_file", "left")
        .select("demo_file", "first_round_tick", "last_end_tick")
    )


def tick_bucket(tick, width: int = ROUND_BUCKET_TICKS):
    """The tick bucket that the interval join matches on."""
    return F.floor(tick / F.lit(width)).cast("long")


def interval_buckets(intervals: DataFrame, width: int = ROUND_BUCKET_TICKS) -> DataFrame:
    """Each round interval once per tick bucket it overlaps.

    An interval (start, end] covers ticks start+1 .. end; a NULL start or an
    empty interval covers nothing and yields no row.
    """
    start, end = F.col("start_tick"), F.col("end_tick")
    return intervals.where(start.isNotNull() & end.isNotNull() & (start < end)).select(
        "demo_file",
        "event_seq",
        "round",
        "start_tick",
        "end_tick",
        F.explode(F.sequence(tick_bucket(start + F.lit(1), width), tick_bucket(end, width))).alias("bucket"),
    )


def tick_rounds(ticks: DataFrame, intervals: DataFrame, width: int = ROUND_BUCKET_TICKS) -> DataFrame:
    """Round of each distinct (demo_file, tick): the containing interval with the
    lowest event_seq. Ticks in no round are absent."""
    keys = ticks.select("demo_file", "tick").distinct().withColumn("bucket", tick_bucket(F.col("tick"), width))
    candidates = keys.join(interval_buckets(intervals, width), ["demo_file", "bucket"]).where(
        (F.col("start_tick") < F.col("tick")) & (F.col("tick") <= F.col("end_tick"))
    )
    return candidates.groupBy("demo_file", "tick").agg(
        F.min(F.struct("event_seq", "round"))["round"].alias("round")
    )


def assign_rounds(events: DataFrame, intervals: DataFrame, width: int = ROUND_BUCKET_TICKS) -> DataFrame:
    """Add ``round`` to events by tick; events between rounds are dropped."""
    return events.join(tick_rounds(events, intervals, width), ["demo_file", "tick"], "inner")
