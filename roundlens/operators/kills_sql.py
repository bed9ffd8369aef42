"""Plain SQL statements of the kill-level steps, used as independent checks.

Built on :data:`roundlens.operators.timeline_sql.TELEMETRY_CTES`; the round
of a kill is found with a correlated subquery (the lowest event_seq among
containing intervals), a formulation independent of the bucketed join the
DataFrame steps use.
"""

from roundlens.operators.timeline_sql import TELEMETRY_CTES

KILL_CTES = TELEMETRY_CTES + r""",
k_attacker AS (SELECT * FROM d WHERE attacker_name IS NOT NULL),
k_clock AS (
    SELECT k.*, c.round_time
    FROM k_attacker k LEFT JOIN clock c ON c.demo_file = k.demo_file AND c.tick = k.tick
),
k_live AS (
    SELECT k.* FROM k_clock k JOIN bounds b ON b.demo_file = k.demo_file
    WHERE b.first_round_tick < k.tick AND k.tick <= b.last_end_tick
),
k_round AS (
    SELECT * FROM (
        SELECT k.*,
            (SELECT arg_min(i.round, i.event_seq) FROM intervals i
             WHERE i.demo_file = k.demo_file AND i.start_tick < k.tick AND k.tick <= i.end_tick) AS round
        FROM k_live k
    ) WHERE round IS NOT NULL
),
k_outcome AS (
    SELECT k.*, i.winner, i.reason, CASE WHEN i.winner = 'T' THEN 1 ELSE 0 END AS t_won_round
    FROM k_round k JOIN intervals i ON i.demo_file = k.demo_file AND i.round = k.round
),
k_plant AS (
    SELECT k.*, p.tick AS plant_tick,
        CASE WHEN p.tick <= k.tick THEN 1 ELSE 0 END AS is_bomb_planted,
        CASE p.bomb_site WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 0 END AS bomb_site,
        CASE WHEN p.tick <= k.tick THEN 40 - (k.round_time - p.bomb_plant_time)
             ELSE 115 - k.round_time END AS round_time_left,
        CASE WHEN p.tick <= k.tick THEN CASE p.bomb_site WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 0 END
             ELSE 0 END AS masked_bomb_site
    FROM k_outcome k LEFT JOIN plant_rounds p ON p.demo_file = k.demo_file AND p.round = k.round
),
k_sides AS (
    SELECT k.*,
        CASE attacker_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS attacker_team_name,
        CASE user_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS user_team_name
    FROM k_plant k
),
k_attacker_alive AS (
    SELECT k.*, a.alive_count - 1 AS attacker_alive_count
    FROM k_sides k LEFT JOIN alive a
        ON a.demo_file = k.demo_file AND a.tick = k.tick AND a.team_name IS NOT DISTINCT FROM k.attacker_team_name
),
k_all AS (
    SELECT k.*, a.alive_count AS user_alive_count
    FROM k_attacker_alive k LEFT JOIN alive a
        ON a.demo_file = k.demo_file AND a.tick = k.tick AND a.team_name IS NOT DISTINCT FROM k.user_team_name
),
snapshots AS (
    SELECT DISTINCT demo_file, tick, round, attacker_X, attacker_Y, attacker_Z, attacker_name,
        user_X, user_Y, user_Z, user_name, weapon, bomb_site, is_bomb_planted, round_time_left,
        attacker_alive_count, user_alive_count, attacker_team_name, user_team_name, t_won_round
    FROM k_all
),
snapshots_masked AS (
    SELECT DISTINCT demo_file, tick, round, attacker_X, attacker_Y, attacker_Z, attacker_name,
        user_X, user_Y, user_Z, user_name, weapon, masked_bomb_site AS bomb_site, is_bomb_planted,
        round_time_left, attacker_alive_count, user_alive_count, attacker_team_name, user_team_name,
        t_won_round
    FROM k_all
),
dataset AS (
    SELECT s.*, k.map_name AS map FROM snapshots s JOIN kept k ON k.demo_file = s.demo_file
)
"""

KILL_ID_SQL = "demo_file, tick, user_steamid, attacker_steamid, weapon"

DROP_MISSING_SQL = KILL_CTES + f"SELECT {KILL_ID_SQL} FROM k_attacker"

CLOCK_JOIN_SQL = KILL_CTES + f"SELECT {KILL_ID_SQL}, round_time FROM k_clock"

LIVE_PLAY_FILTER_SQL = KILL_CTES + f"SELECT {KILL_ID_SQL}, round_time FROM k_live"

ROUND_INTERVAL_JOIN_SQL = KILL_CTES + f"SELECT {KILL_ID_SQL}, round_time, round FROM k_round"

ROUND_OUTCOME_JOIN_SQL = KILL_CTES + f"SELECT {KILL_ID_SQL}, round, winner, reason, t_won_round FROM k_outcome"

ROUND_PLANT_JOIN_SQL = KILL_CTES + """
SELECT k.demo_file, k.tick, k.user_steamid, k.attacker_steamid, k.weapon, k.round, p.tick AS plant_tick,
    CASE p.bomb_site WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 0 END AS bomb_site,
    CASE WHEN p.tick <= k.tick THEN 1 ELSE 0 END AS is_bomb_planted,
    CASE WHEN p.tick <= k.tick THEN 40 - (k.round_time - p.bomb_plant_time)
         ELSE 115 - k.round_time END AS round_time_left
FROM k_round k LEFT JOIN plant_rounds p ON p.demo_file = k.demo_file AND p.round = k.round
"""

ATTACKER_ALIVE_JOIN_SQL = KILL_CTES + """
SELECT k.demo_file, k.tick, k.user_steamid, k.attacker_steamid, k.weapon, k.round, k.attacker_team_name, a.alive_count - 1 AS attacker_alive_count
FROM (SELECT *, CASE attacker_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS attacker_team_name
      FROM k_round) k
LEFT JOIN alive a ON a.demo_file = k.demo_file AND a.tick = k.tick
    AND a.team_name IS NOT DISTINCT FROM k.attacker_team_name
"""

VICTIM_ALIVE_JOIN_SQL = KILL_CTES + """
SELECT k.demo_file, k.tick, k.user_steamid, k.attacker_steamid, k.weapon, k.round, k.user_team_name, a.alive_count AS user_alive_count
FROM (SELECT *, CASE user_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS user_team_name
      FROM k_round) k
LEFT JOIN alive a ON a.demo_file = k.demo_file AND a.tick = k.tick
    AND a.team_name IS NOT DISTINCT FROM k.user_team_name
"""

EVENT_PLAYER_PROPS_SQL = KILL_CTES + """,
state AS (SELECT DISTINCT * FROM pt)
SELECT d.demo_file, d.tick, d.user_steamid, d.attacker_steamid,
    u.is_alive AS user_is_alive, u.team_num AS user_team_num, u.last_place_name AS user_last_place_name,
    a.is_alive AS attacker_is_alive, a.team_num AS attacker_team_num,
    a.last_place_name AS attacker_last_place_name
FROM d
LEFT JOIN state u ON u.demo_file = d.demo_file AND u.tick = d.tick AND u.steamid = d.user_steamid
LEFT JOIN state a ON a.demo_file = d.demo_file AND a.tick = d.tick AND a.steamid = d.attacker_steamid
"""
