"""Plain SQL statements of the round and kill statistics, used as independent checks."""

from roundlens.operators.kills_sql import KILL_CTES

EMPIRICAL_WIN_RATE_BY_STATE_SQL = KILL_CTES + """
SELECT attacker_team_name, attacker_alive_count, user_alive_count, is_bomb_planted,
    count(*) AS kills, count_if(coalesce(t_won_round = 1, false)) AS t_wins,
    count_if(coalesce(t_won_round = 1, false)) / count(*) AS t_win_rate
FROM dataset
GROUP BY attacker_team_name, attacker_alive_count, user_alive_count, is_bomb_planted
"""

SIDE_WIN_RATE_BY_MAP_SQL = KILL_CTES + """,
won AS (SELECT DISTINCT demo_file, round, winner FROM intervals WHERE winner IS NOT NULL)
SELECT k.map_name, count(*) AS rounds, count_if(coalesce(winner = 'T', false)) AS t_wins,
    count_if(coalesce(winner = 'T', false)) / count(*) AS t_win_rate,
    count_if(coalesce(round IN (1, 13), false)) AS pistol_rounds,
    count_if(coalesce(round IN (1, 13) AND winner = 'T', false)) AS pistol_t_wins,
    CASE WHEN count_if(coalesce(round IN (1, 13), false)) > 0
         THEN count_if(coalesce(round IN (1, 13) AND winner = 'T', false)) / count_if(coalesce(round IN (1, 13), false)) END AS pistol_t_win_rate
FROM won w JOIN kept k ON k.demo_file = w.demo_file
GROUP BY k.map_name
"""

PLANT_SITE_OUTCOMES_SQL = KILL_CTES + """
SELECT k.map_name, p.bomb_site, count(*) AS plants, count_if(coalesce(i.winner = 'T', false)) AS t_wins,
    count_if(coalesce(i.winner = 'T', false)) / count(*) AS t_win_rate
FROM plant_rounds p
JOIN intervals i ON i.demo_file = p.demo_file AND i.round = p.round
JOIN kept k ON k.demo_file = p.demo_file
GROUP BY k.map_name, p.bomb_site
"""

PLAYER_MATCH_STATS_SQL = KILL_CTES + """,
ev AS (
    SELECT DISTINCT demo_file, tick, user_steamid, attacker_steamid, weapon, round_time, round,
        user_pending_team_num, attacker_pending_team_num
    FROM k_round
),
roles AS (
    SELECT demo_file, attacker_steamid AS steamid,
        CASE WHEN attacker_steamid IS DISTINCT FROM user_steamid
             AND NOT coalesce(attacker_pending_team_num = user_pending_team_num, false) THEN 1 ELSE 0 END AS kills,
        0 AS deaths,
        CASE WHEN attacker_steamid IS NOT DISTINCT FROM user_steamid THEN 1 ELSE 0 END AS suicides,
        CASE WHEN attacker_steamid IS DISTINCT FROM user_steamid
             AND coalesce(attacker_pending_team_num = user_pending_team_num, false) THEN 1 ELSE 0 END AS team_kills
    FROM ev WHERE attacker_steamid IS NOT NULL
    UNION ALL
    SELECT demo_file, user_steamid, 0, 1, 0, 0 FROM ev WHERE user_steamid IS NOT NULL
)
SELECT demo_file, steamid, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
    CAST(sum(suicides) AS BIGINT) AS suicides, CAST(sum(team_kills) AS BIGINT) AS team_kills
FROM roles GROUP BY demo_file, steamid
"""

WEAPON_KILL_COUNTS_SQL = KILL_CTES + """
SELECT map, weapon, count(*) AS kills, count_if(coalesce(attacker_team_name = 'T', false)) AS t_kills,
    count_if(coalesce(attacker_team_name = 'T', false)) / count(*) AS t_share
FROM dataset GROUP BY map, weapon
"""

ENEMY_KILLS_CTE = """,
ek AS (
    SELECT * FROM dataset
    WHERE attacker_team_name IS NOT NULL AND user_team_name IS NOT NULL AND attacker_team_name <> user_team_name
)
"""

OPENING_KILL_IMPACT_SQL = KILL_CTES + ENEMY_KILLS_CTE + """,
firsts AS (SELECT demo_file, round, min(tick) AS first_tick FROM ek GROUP BY demo_file, round),
opening AS (
    SELECT e.demo_file, e.round, e.map,
        CASE WHEN min(e.attacker_team_name) = max(e.attacker_team_name) THEN min(e.attacker_team_name)
             ELSE 'both' END AS opening_side,
        max(e.t_won_round) AS t_won
    FROM ek e JOIN firsts f ON f.demo_file = e.demo_file AND f.round = e.round AND f.first_tick = e.tick
    GROUP BY e.demo_file, e.round, e.map
)
SELECT map, opening_side, count(*) AS rounds, count_if(t_won = 1) AS t_wins,
    count_if(t_won = 1) / count(*) AS t_win_rate
FROM opening GROUP BY map, opening_side
"""

TRADE_KILL_RATE_SQL = KILL_CTES + """,
sided AS (
    SELECT DISTINCT demo_file, tick, user_steamid, attacker_steamid, weapon, round,
        CASE attacker_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS attacker_team_name,
        CASE user_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS user_team_name
    FROM k_round
),
ek AS (
    SELECT * FROM sided
    WHERE attacker_team_name IS NOT NULL AND user_team_name IS NOT NULL AND attacker_team_name <> user_team_name
),
flagged AS (
    SELECT e.*, EXISTS (
        SELECT 1 FROM ek d WHERE d.demo_file = e.demo_file AND d.round = e.round
            AND d.user_steamid = e.attacker_steamid AND d.tick > e.tick AND d.tick <= e.tick + 320
    ) AS traded
    FROM ek e
)
SELECT k.map_name, f.attacker_team_name, count(*) AS kills, count_if(f.traded) AS traded_kills,
    count_if(f.traded) / count(*) AS trade_rate
FROM flagged f JOIN kept k ON k.demo_file = f.demo_file
GROUP BY k.map_name, f.attacker_team_name
"""

CLUTCH_OUTCOMES_SQL = KILL_CTES + ENEMY_KILLS_CTE + """,
after AS (
    SELECT demo_file, round, map, tick, t_won_round,
        CASE WHEN attacker_team_name = 'T' THEN attacker_alive_count + 1 ELSE user_alive_count END AS t_alive,
        CASE WHEN attacker_team_name = 'T' THEN user_alive_count ELSE attacker_alive_count + 1 END AS ct_alive
    FROM ek
),
cand AS (
    SELECT demo_file, round, map, tick, 'T' AS side, ct_alive AS opponents, t_won_round AS won
    FROM after WHERE t_alive = 1 AND ct_alive >= 1
    UNION ALL
    SELECT demo_file, round, map, tick, 'CT', t_alive, 1 - t_won_round
    FROM after WHERE ct_alive = 1 AND t_alive >= 1
),
clutch_starts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY demo_file, round, map, side ORDER BY tick ASC, opponents DESC, won DESC) AS n
        FROM cand
    ) WHERE n = 1
)
SELECT map, side, opponents, count(*) AS clutches, count_if(won = 1) AS won,
    count_if(won = 1) / count(*) AS win_rate
FROM clutch_starts GROUP BY map, side, opponents
"""

WEAPON_ENGAGEMENT_STATS_SQL = KILL_CTES + """,
ev AS (
    SELECT DISTINCT demo_file, tick, weapon, headshot, user_name, user_steamid, user_X, user_Y, user_Z,
        user_pending_team_num, attacker_name, attacker_steamid, attacker_X, attacker_Y, attacker_Z,
        attacker_pending_team_num, round
    FROM k_round
),
ek AS (
    SELECT *, sqrt(pow(attacker_X - user_X, 2) + pow(attacker_Y - user_Y, 2) + pow(attacker_Z - user_Z, 2)) AS distance
    FROM ev
    WHERE attacker_pending_team_num IN (2, 3) AND user_pending_team_num IN (2, 3)
        AND attacker_pending_team_num <> user_pending_team_num
)
SELECT k.map_name, e.weapon, count(*) AS kills, count_if(coalesce(e.headshot, false)) AS headshots,
    count_if(coalesce(e.headshot, false)) / count(*) AS headshot_rate,
    avg(e.distance) AS mean_distance, max(e.distance) AS max_distance
FROM ek e JOIN kept k ON k.demo_file = e.demo_file
GROUP BY k.map_name, e.weapon
"""
