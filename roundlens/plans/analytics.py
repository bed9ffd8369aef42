"""Round and kill statistics over the snapshot table and the round timeline.

Every statistic is a grouped aggregate with partial (map-side) aggregation,
so a heavily played map or one very long match only adds rows to a partial
aggregate, never a single huge group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.columns import PISTOL_ROUNDS, side_name
from roundlens.operators import kills as K


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den).cast("double"))


def empirical_win_rate_by_state(dataset: DataFrame) -> DataFrame:
    """Observed T round-win rate per kill state: attacker side, alive counts, bomb state."""
    keys = ["attacker_team_name", "attacker_alive_count", "user_alive_count", "is_bomb_planted"]
    return (
        dataset.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("kills"), F.count_if(F.col("t_won_round") == F.lit(1)).alias("t_wins"))
        .withColumn("t_win_rate", _rate("t_wins", "kills"))
    )


def side_win_rate_by_map(intervals: DataFrame, kept_matches: DataFrame) -> DataFrame:
    """Share of rounds won by T per map, overall and in pistol rounds.

    A round counts once per distinct winner among its end events; rounds
    without a winner are left out.
    """
    rounds = intervals.where(F.col("winner").isNotNull()).select("demo_file", "round", "winner").distinct()
    t_win = F.col("winner") == F.lit("T")
    pistol = F.col("round").isin(*PISTOL_ROUNDS)
    per_map = (
        rounds.join(kept_matches.select("demo_file", "map_name"), "demo_file", "inner")
        .groupBy("map_name")
        .agg(
            F.count(F.lit(1)).alias("rounds"),
            F.count_if(t_win).alias("t_wins"),
            F.count_if(pistol).alias("pistol_rounds"),
            F.count_if(pistol & t_win).alias("pistol_t_wins"),
        )
    )
    return per_map.select(
        "map_name",
        "rounds",
        "t_wins",
        _rate("t_wins", "rounds").alias("t_win_rate"),
        "pistol_rounds",
        "pistol_t_wins",
        _rate("pistol_t_wins", "pistol_rounds").alias("pistol_t_win_rate"),
    )


def plant_site_outcomes(plants: DataFrame, intervals: DataFrame, kept_matches: DataFrame) -> DataFrame:
    """How often T win the round after planting, per map and bomb site."""
    joined = plants.join(intervals.select("demo_file", "round", "winner"), ["demo_file", "round"], "inner").join(
        kept_matches.select("demo_file", "map_name"), "demo_file", "inner"
    )
    return (
        joined.groupBy("map_name", "bomb_site")
        .agg(F.count(F.lit(1)).alias("plants"), F.count_if(F.col("winner") == F.lit("T")).alias("t_wins"))
        .withColumn("t_win_rate", _rate("t_wins", "plants"))
    )


def player_match_stats(live_kills: DataFrame) -> DataFrame:
    """Kills, deaths, suicides and team kills per player and match in live rounds.

    ``live_kills`` are kills with their round (and the deaths row's pending
    teams); equal rows count once. Each event gives one row for the attacker
    and one for the victim, summed per (demo_file, steamid).
    """
    events = live_kills.select(
        *K.KILL_ID, "round_time", "round", "user_pending_team_num", "attacker_pending_team_num"
    ).distinct()
    same_player = F.col("attacker_steamid").eqNullSafe(F.col("user_steamid"))
    same_team = F.coalesce(F.col("attacker_pending_team_num") == F.col("user_pending_team_num"), F.lit(False))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    roles = events.select(
        "demo_file",
        F.explode(
            F.array(
                F.struct(
                    F.col("attacker_steamid").alias("steamid"),
                    F.when(~same_player & ~same_team, one).otherwise(zero).alias("kills"),
                    zero.alias("deaths"),
                    F.when(same_player, one).otherwise(zero).alias("suicides"),
                    F.when(~same_player & same_team, one).otherwise(zero).alias("team_kills"),
                ),
                F.struct(
                    F.col("user_steamid").alias("steamid"),
                    zero.alias("kills"),
                    one.alias("deaths"),
                    zero.alias("suicides"),
                    zero.alias("team_kills"),
                ),
            )
        ).alias("r"),
    ).select("demo_file", "r.*")
    return (
        roles.where(F.col("steamid").isNotNull())
        .groupBy("demo_file", "steamid")
        .agg(*[F.sum(c).alias(c) for c in ("kills", "deaths", "suicides", "team_kills")])
    )


def weapon_kill_counts(dataset: DataFrame) -> DataFrame:
    """Live-play kills per map and weapon, with the share made by T attackers."""
    return (
        dataset.groupBy("map", "weapon")
        .agg(
            F.count(F.lit(1)).alias("kills"),
            F.count_if(F.col("attacker_team_name") == F.lit("T")).alias("t_kills"),
        )
        .withColumn("t_share", _rate("t_kills", "kills"))
    )


def round_time_left_quantiles(dataset: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 10/50/90% quantiles of time left at kills, per map.

    percentile_approx returns actual values whose rank is within n/accuracy
    of the exact rank; its sketches merge across partitions.
    """
    rtl = F.col("round_time_left")
    qs = F.percentile_approx(rtl, [0.1, 0.5, 0.9], accuracy)
    return (
        dataset.where(rtl.isNotNull())
        .groupBy("map")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select("map", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))
    )


def _enemy_kills(dataset: DataFrame) -> DataFrame:
    """Snapshot rows where attacker and victim play different, known sides."""
    a, u = F.col("attacker_team_name"), F.col("user_team_name")
    return dataset.where(a.isNotNull() & u.isNotNull() & (a != u))


def opening_kill_impact(dataset: DataFrame) -> DataFrame:
    """T round-win rate by the side that made the round's first enemy kill, per map.

    The opening kill is the earliest enemy kill of a round. When kills by
    both sides share that tick the round counts under ``both``. A round's
    outcome is the highest label among its opening rows (a round with two
    end events counts as a T win if either names T). One aggregation per
    round picks the earliest rows without a join back.
    """
    opening_won = F.col("opening_won")
    per_round = _enemy_kills(dataset).groupBy("demo_file", "round", "map").agg(
        F.min(F.struct("tick", "attacker_team_name")).alias("_low"),
        F.max(F.struct((-F.col("tick")).alias("neg_tick"), "attacker_team_name")).alias("_high"),
        F.max(F.struct((-F.col("tick")).alias("neg_tick"), "t_won_round")).alias("_won"),
    ).select(
        "map",
        F.when(
            F.col("_low.attacker_team_name") == F.col("_high.attacker_team_name"), F.col("_low.attacker_team_name")
        ).otherwise(F.lit("both")).alias("opening_side"),
        F.col("_won.t_won_round").alias("opening_won"),
    )
    return (
        per_round.groupBy("map", "opening_side")
        .agg(F.count(F.lit(1)).alias("rounds"), F.count_if(opening_won == F.lit(1)).alias("t_wins"))
        .withColumn("t_win_rate", _rate("t_wins", "rounds"))
    )


# Ticks per second of the recorded matches, and the default trade window.
TICK_RATE = 64
TRADE_WINDOW_SECONDS = 5.0


def trade_kill_rate(
    live_kills: DataFrame,
    kept_matches: DataFrame,
    window_seconds: float = TRADE_WINDOW_SECONDS,
    tick_rate: int = TICK_RATE,
) -> DataFrame:
    """Share of enemy kills whose killer is killed by an enemy soon after, per map and side.

    A kill at tick t is traded when the killer dies to an enemy kill of the
    same match and round at a tick in (t, t + window]. Equal kill rows count
    once. The self-join keys on (match, round, player), so it pairs a kill
    only with the deaths of its own killer in that round.
    """
    window = int(round(window_seconds * tick_rate))
    kills = (
        live_kills.select(
            *K.KILL_ID,
            "round",
            side_name(F.col("attacker_pending_team_num")).alias("attacker_team_name"),
            side_name(F.col("user_pending_team_num")).alias("user_team_name"),
        )
        .distinct()
        .where(
            F.col("attacker_team_name").isNotNull()
            & F.col("user_team_name").isNotNull()
            & (F.col("attacker_team_name") != F.col("user_team_name"))
        )
    )
    later = kills.select(
        F.col("demo_file").alias("_d_demo_file"),
        F.col("round").alias("_d_round"),
        F.col("user_steamid").alias("_d_victim"),
        F.col("tick").alias("_d_tick"),
    )
    traded = kills.join(
        later,
        [
            F.col("demo_file") == F.col("_d_demo_file"),
            F.col("round") == F.col("_d_round"),
            F.col("attacker_steamid") == F.col("_d_victim"),
            F.col("_d_tick") > F.col("tick"),
            F.col("_d_tick") <= F.col("tick") + F.lit(window),
        ],
        "left_semi",
    )
    flagged = kills.withColumn("_traded", F.lit(0)).unionByName(traded.withColumn("_traded", F.lit(1)))
    return (
        flagged.join(kept_matches.select("demo_file", "map_name"), "demo_file", "inner")
        .groupBy("map_name", "attacker_team_name")
        .agg(
            F.count_if(F.col("_traded") == F.lit(0)).alias("kills"),
            F.count_if(F.col("_traded") == F.lit(1)).alias("traded_kills"),
        )
        .withColumn("trade_rate", _rate("traded_kills", "kills"))
    )


def clutch_outcomes(dataset: DataFrame) -> DataFrame:
    """Rounds where one side is down to its last player against N opponents, and how they end.

    After an enemy kill the victim's side has ``user_alive_count`` players
    alive and the attacker's side ``attacker_alive_count + 1`` (that count
    leaves out the attacker). A side's clutch starts at the first such kill
    of the round that leaves it exactly one player against one or more; at
    a tick with several kill rows the largest opponent count is taken. The
    clutch is won when the round label favours the side (for CT: T did not
    win the round).
    """
    t_attacks = F.col("attacker_team_name") == F.lit("T")
    after = _enemy_kills(dataset).select(
        "demo_file",
        "round",
        "map",
        "tick",
        "t_won_round",
        F.when(t_attacks, F.col("attacker_alive_count") + 1).otherwise(F.col("user_alive_count")).alias("t_alive"),
        F.when(t_attacks, F.col("user_alive_count")).otherwise(F.col("attacker_alive_count") + 1).alias("ct_alive"),
    )
    sides = after.select(
        "demo_file",
        "round",
        "map",
        "tick",
        F.explode(
            F.array(
                F.struct(F.lit("T").alias("side"), F.col("t_alive").alias("own"), F.col("ct_alive").alias("opponents"),
                         F.col("t_won_round").alias("won")),
                F.struct(F.lit("CT").alias("side"), F.col("ct_alive").alias("own"), F.col("t_alive").alias("opponents"),
                         (F.lit(1) - F.col("t_won_round")).alias("won")),
            )
        ).alias("s"),
    ).select("demo_file", "round", "map", "tick", "s.*")
    starts = (
        sides.where((F.col("own") == F.lit(1)) & (F.col("opponents") >= F.lit(1)))
        .groupBy("demo_file", "round", "map", "side")
        .agg(F.max(F.struct((-F.col("tick")).alias("neg_tick"), "opponents", "won")).alias("_first"))
        .select("map", "side", F.col("_first.opponents").alias("opponents"), F.col("_first.won").alias("won"))
    )
    return (
        starts.groupBy("map", "side", "opponents")
        .agg(F.count(F.lit(1)).alias("clutches"), F.count_if(F.col("won") == F.lit(1)).alias("won"))
        .withColumn("win_rate", _rate("won", "clutches"))
    )


def weapon_engagement_stats(live_kills: DataFrame, kept_matches: DataFrame) -> DataFrame:
    """Headshot rate and attacker-victim distance of enemy kills, per map and weapon.

    Equal kill rows count once (a kill seen at several clock rows too).
    Distance is the straight-line distance between the two recorded
    positions; a kill with a missing coordinate counts for the headshot
    rate but not for the distances.
    """
    cols = [c for c in live_kills.columns if c != "round_time"]
    a_side = side_name(F.col("attacker_pending_team_num"))
    u_side = side_name(F.col("user_pending_team_num"))
    kills = live_kills.select(*cols).distinct().where(a_side.isNotNull() & u_side.isNotNull() & (a_side != u_side))
    distance = F.sqrt(
        F.pow(F.col("attacker_X") - F.col("user_X"), 2)
        + F.pow(F.col("attacker_Y") - F.col("user_Y"), 2)
        + F.pow(F.col("attacker_Z") - F.col("user_Z"), 2)
    )
    return (
        kills.join(kept_matches.select("demo_file", "map_name"), "demo_file", "inner")
        .groupBy("map_name", "weapon")
        .agg(
            F.count(F.lit(1)).alias("kills"),
            F.count_if(F.col("headshot")).alias("headshots"),
            F.avg(distance).alias("mean_distance"),
            F.max(distance).alias("max_distance"),
        )
        .select("map_name", "weapon", "kills", "headshots", _rate("headshots", "kills").alias("headshot_rate"),
                "mean_distance", "max_distance")
    )
