"""Players' records over all their matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlens.operators import timeline as T

# A kill is traded if its killer falls within this time (5 s at 64 ticks/s).
TRADE_TICKS = 320


def round_deaths(deaths: DataFrame, intervals: DataFrame, assists: DataFrame) -> DataFrame:
    """Distinct deaths inside a round, with ``is_kill`` (by an enemy), ``is_traded`` and ``assister_steamid``."""
    identity = ["demo_file", "tick", "user_steamid", "attacker_steamid", "user_pending_team_num", "attacker_pending_team_num"]
    placed = T.assign_rounds(deaths.select(*identity).distinct(), intervals)
    teams = F.array_sort(F.array("user_pending_team_num", "attacker_pending_team_num"))
    kills = placed.withColumn("is_kill", F.coalesce(teams == F.array(F.lit(2), F.lit(3)), F.lit(False)))
    # the next time that a killer falls to an enemy: each kill gives one row to its victim and one to its killer
    roles = F.array(
        F.struct(F.col("user_steamid").alias("steamid"), F.when(F.col("is_kill"), F.col("tick")).alias("fell")),
        F.struct(F.col("attacker_steamid").alias("steamid"), F.lit(None).cast("long").alias("fell")),
    )
    events = kills.select("*", F.posexplode(roles).alias("role", "who"))
    later = Window.partitionBy("demo_file", "round", "who.steamid").orderBy("tick").rangeBetween(1, TRADE_TICKS)
    traded = events.withColumn("is_traded", F.col("is_kill") & (F.count("who.fell").over(later) > 0)).where("role = 1")
    helped = assists.groupBy("demo_file", "tick", "user_steamid").agg(F.min("assister_steamid").alias("assister_steamid"))
    joined = traded.join(helped, ["demo_file", "tick", "user_steamid"], "left")
    return joined.select(*identity, "round", "is_kill", "is_traded", F.when(F.col("is_kill"), F.col("assister_steamid")).alias("assister_steamid"))


def player_career_report(players: DataFrame, deaths: DataFrame, intervals: DataFrame) -> DataFrame:
    """Kills, deaths, assists and the share of rounds a player contributed to, over all matches.

    A player contributes to a round by a kill, an assist, surviving or a traded death. So the grid of players
    and rounds is never built: from a player's rounds, those are taken off in which they died for nothing.
    ``deaths`` comes from ``round_deaths``.
    """
    roster = players.where(F.col("team_number").isin(2, 3)).select("demo_file", "steamid").distinct()
    lengths = intervals.where(F.col("start_tick").isNotNull()).groupBy("demo_file").agg(F.countDistinct("round").alias("rounds"))
    played = roster.join(lengths, "demo_file", "left").groupBy("steamid").agg(
        F.count("*").alias("matches"), F.coalesce(F.sum("rounds"), F.lit(0)).alias("rounds")
    )
    one = lambda condition: F.when(condition, 1).otherwise(0)
    part = lambda who, kills, died, assists, helpful: F.struct(
        F.col(who).alias("steamid"), kills.alias("kills"), died.alias("deaths"), assists.alias("assists"), helpful.alias("helpful")
    )
    kill, none = one(F.col("is_kill")), F.lit(0)
    roles = F.array(
        part("attacker_steamid", kill, none, none, kill),
        part("user_steamid", none, F.lit(1), none, one(F.col("is_traded"))),
        part("assister_steamid", none, none, F.lit(1), F.lit(1)),
    )
    events = deaths.select("demo_file", "round", F.inline(roles)).where(F.col("steamid").isNotNull())
    totals = [F.sum(name).alias(name) for name in ("kills", "deaths", "assists")]
    per_round = events.groupBy("demo_file", "round", "steamid").agg(*totals, F.max("helpful").alias("helpful"))
    listed = per_round.join(roster.withColumn("listed", F.lit(True)), ["demo_file", "steamid"], "left")
    lost = F.count_if(F.col("listed") & (F.col("deaths") > 0) & (F.col("helpful") == 0)).alias("lost")
    careers = played.join(listed.groupBy("steamid").agg(*totals, lost), "steamid", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    kast = F.col("rounds") - zero("lost")
    return careers.select(
        "steamid", "matches", "rounds", *(zero(name).alias(name) for name in ("kills", "deaths", "assists")), kast.alias("kast_rounds"),
        F.when(F.col("rounds") > 0, kast / F.col("rounds")).alias("kast"),
    )


def player_history_features(players: DataFrame, headers: DataFrame, stats: DataFrame, results: DataFrame) -> DataFrame:
    """Each player's record at the start of every match, from matches recorded strictly earlier.

    ``stats`` holds kills and deaths per player and match, ``results`` the score of each team.
    """
    listed = players.where(F.col("team_number").isin(2, 3)).select("demo_file", "steamid", "team_number").distinct()
    scores = results.select("demo_file", "team_number", (F.col("rounds_won") + F.col("rounds_lost")).alias("rounds"), (F.col("result") == "win").cast("int").alias("win"))
    teams = listed.join(scores, ["demo_file", "team_number"]).groupBy("demo_file", "steamid").agg(F.sum("rounds").alias("rounds"), F.sum("win").alias("wins"))
    matches = (
        listed.select("demo_file", "steamid").distinct()
        .join(headers.select("demo_file", "recorded_at"), "demo_file")
        .join(teams, ["demo_file", "steamid"], "left")
        .join(stats.select("demo_file", "steamid", "kills", "deaths"), ["demo_file", "steamid"], "left")
    )
    # matches recorded at the same time see the same past
    at_once = matches.groupBy("steamid", "recorded_at").agg(F.count("*").alias("matches"), *(F.sum(name).alias(name) for name in ("wins", "rounds", "kills", "deaths")))
    before = Window.partitionBy("steamid").orderBy("recorded_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"earlier_{name}") for name in ("matches", "wins", "rounds", "kills", "deaths")]
    past = at_once.select("steamid", "recorded_at", *sums, F.max("recorded_at").over(before).alias("last_played_at"))
    known = matches.select("demo_file", "steamid", "recorded_at").join(past, ["steamid", "recorded_at"])
    return known.select("demo_file", "steamid", *(f"earlier_{name}" for name in ("matches", "wins", "rounds", "kills", "deaths")), "last_played_at")
