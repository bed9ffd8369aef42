"""Plain SQL statements of the category codes and feature table, used as checks."""

from roundlens.operators.kills_sql import KILL_CTES

CODES_CTES = KILL_CTES + """,
pairs AS (
    SELECT DISTINCT column_name, value FROM (
        SELECT 'weapon' AS column_name, weapon AS value FROM dataset
        UNION ALL SELECT 'attacker_team_name', attacker_team_name FROM dataset
        UNION ALL SELECT 'user_team_name', user_team_name FROM dataset
        UNION ALL SELECT 'map', map FROM dataset
    )
),
codes AS (
    SELECT p.column_name, p.value,
        CAST(CASE WHEN p.value IS NULL THEN n.n
                  ELSE row_number() OVER (PARTITION BY p.column_name ORDER BY p.value ASC NULLS LAST) - 1 END
             AS INTEGER) AS code
    FROM pairs p JOIN (SELECT column_name, count(value) AS n FROM pairs GROUP BY column_name) n
        ON n.column_name = p.column_name
)
"""

LABEL_ENCODE_SQL = CODES_CTES + "SELECT * FROM codes"

TRAINING_FEATURE_TABLE_SQL = CODES_CTES + """
SELECT d.demo_file, d.tick, d.user_name, d.attacker_name, d.attacker_X, d.attacker_Y, d.attacker_Z,
    d.user_X, d.user_Y, d.user_Z, w.code AS weapon, d.bomb_site, d.is_bomb_planted, d.round_time_left,
    d.attacker_alive_count, d.user_alive_count, a.code AS attacker_team_name, u.code AS user_team_name,
    m.code AS map, CASE WHEN d.round IN (1, 13) THEN 1 ELSE 0 END AS is_pistol_round, d.t_won_round
FROM dataset d
JOIN codes w ON w.column_name = 'weapon' AND w.value IS NOT DISTINCT FROM d.weapon
JOIN codes a ON a.column_name = 'attacker_team_name' AND a.value IS NOT DISTINCT FROM d.attacker_team_name
JOIN codes u ON u.column_name = 'user_team_name' AND u.value IS NOT DISTINCT FROM d.user_team_name
JOIN codes m ON m.column_name = 'map' AND m.value IS NOT DISTINCT FROM d.map
"""

FEATURE_PROJECTION_SQL = f"""
SELECT attacker_X, attacker_Y, attacker_Z, user_X, user_Y, user_Z, weapon, bomb_site, is_bomb_planted,
    round_time_left, attacker_alive_count, user_alive_count, attacker_team_name, user_team_name, map,
    is_pistol_round, t_won_round
FROM ({TRAINING_FEATURE_TABLE_SQL})
"""
