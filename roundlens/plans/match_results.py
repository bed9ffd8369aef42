"""Match results per team and what follows from them: win rates by score, and by equipment value.

A team is named by the side it plays at the end of a match. Sides switch at half-time and in overtime, so
which side a team played in a round is decided by its members at the round's last tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlens.operators import timeline as T

EQUIPMENT_BAND = 5000


def team_rounds(players: DataFrame, player_ticks: DataFrame, round_ends: DataFrame) -> DataFrame:
    """Each round that counts for a team, with ``won``: (demo_file, team_number, round, won).

    The team played the side with more of its members at the round's end tick; if both have as many, the
    round doesn't count for it. Only tick rows at a round's end are needed. Their keys are joined before any
    grouping, and adaptive execution or a runtime filter keeps other rows out of the shuffle.
    """
    rounds = T.decided_rounds(T.renumber_rounds(round_ends)).select("demo_file", "round", F.col("end_tick").alias("tick"), "winner")
    members = players.where(F.col("team_number").isin(2, 3)).select("demo_file", "steamid", "team_number").distinct()
    sides = player_ticks.where(F.col("team_num").isin(2, 3)).select("demo_file", "tick", "steamid", "team_num")
    present = sides.join(rounds, ["demo_file", "tick"]).distinct().join(members, ["demo_file", "steamid"])
    votes = present.groupBy("demo_file", "team_number", "round", "winner").agg(
        F.count_if(F.col("team_num") == F.lit(2)).alias("t"), F.count_if(F.col("team_num") == F.lit(3)).alias("ct")
    )
    on_t = F.col("t") > F.col("ct")
    return votes.where("t <> ct").select("demo_file", "team_number", "round", (on_t == (F.col("winner") == F.lit("T"))).alias("won"))


def match_results(rounds: DataFrame, players: DataFrame, headers: DataFrame) -> DataFrame:
    """Final score of every team with members, from its counted ``rounds``; teams without any have 0 to 0."""
    teams = players.where(F.col("team_number").isin(2, 3)).select("demo_file", "team_number").distinct()
    scores = rounds.groupBy("demo_file", "team_number").agg(F.count_if("won").alias("rounds_won"), F.count_if(~F.col("won")).alias("rounds_lost"))
    won, lost = (F.coalesce(name, F.lit(0)).alias(name) for name in ("rounds_won", "rounds_lost"))
    played = teams.join(scores, ["demo_file", "team_number"], "left").join(headers.select("demo_file", "map_name", "recorded_at"), "demo_file")
    final = played.select("demo_file", "team_number", "map_name", "recorded_at", won, lost)
    result = F.when(F.col("rounds_won") > F.col("rounds_lost"), "win").when(F.col("rounds_won") < F.col("rounds_lost"), "loss")
    return final.withColumn("result", result.otherwise("draw"))


def match_win_rate_by_score(rounds: DataFrame) -> DataFrame:
    """How often teams that stood at a score went on to win the match."""
    team = Window.partitionBy("demo_file", "team_number")
    so_far = team.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    own, other = F.count_if("won"), F.count_if(~F.col("won"))
    stood = rounds.select(
        own.over(so_far).alias("own_score"), other.over(so_far).alias("opponent_score"), (own.over(team) > other.over(team)).alias("wins_match")
    )
    rates = stood.groupBy("own_score", "opponent_score").agg(F.count("*").alias("teams"), F.count_if("wins_match").alias("wins"))
    return rates.withColumn("win_rate", F.col("wins") / F.col("teams"))


def economy_round_outcomes(intervals: DataFrame, player_economy: DataFrame, band: int = EQUIPMENT_BAND) -> DataFrame:
    """T round-win rate by both sides' equipment value at the start of the round, in steps of ``band``.

    A player's value is that of their latest row inside the round: during buying time a row still shows the
    round before. Partial aggregation keeps one row per player, round and task before the shuffle.
    """
    rounds = T.decided_rounds(intervals)
    known = player_economy.where(F.col("team_num").isin(2, 3) & F.col("round_start_equip_value").isNotNull())
    rows = known.select("demo_file", "tick", "steamid", "team_num", "round_start_equip_value")
    rows = rows.withColumn("bucket", T.tick_bucket(F.col("tick"))).join(T.interval_buckets(rounds), ["demo_file", "bucket"])
    latest = F.max(F.struct("tick", "team_num", F.col("round_start_equip_value").alias("value"))).alias("last")
    players = rows.where("start_tick < tick and tick <= end_tick").groupBy("demo_file", "round", "steamid").agg(latest)
    side = lambda number: F.sum(F.when(F.col("last.team_num") == F.lit(number), F.col("last.value").cast("long")))
    values = players.groupBy("demo_file", "round").agg(side(2).alias("t"), side(3).alias("ct")).where("t is not null and ct is not null")
    start_of_band = lambda value: (F.col(value) - F.pmod(value, F.lit(band))).cast("long")
    banded = values.join(rounds.select("demo_file", "round", "winner"), ["demo_file", "round"]).groupBy(
        start_of_band("t").alias("t_equip_from"), start_of_band("ct").alias("ct_equip_from")
    )
    rates = banded.agg(F.count("*").alias("rounds"), F.count_if(F.col("winner") == F.lit("T")).alias("t_wins"))
    return rates.withColumn("t_win_rate", F.col("t_wins") / F.col("rounds"))
