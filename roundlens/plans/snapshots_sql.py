"""Plain SQL statements of the snapshot jobs, used as independent checks."""

from roundlens.operators.kills_sql import KILL_CTES

SNAPSHOT_COLUMNS_SQL = (
    "demo_file, tick, round, attacker_X, attacker_Y, attacker_Z, attacker_name, user_X, user_Y, "
    "user_Z, user_name, weapon, bomb_site, is_bomb_planted, round_time_left, attacker_alive_count, "
    "user_alive_count, attacker_team_name, user_team_name, t_won_round"
)

KILL_SNAPSHOTS_SQL = KILL_CTES + "SELECT * FROM snapshots"

SNAPSHOT_PROJECTION_SQL = KILL_CTES + f"SELECT {SNAPSHOT_COLUMNS_SQL} FROM k_all"

KILL_SNAPSHOTS_MASKED_SITE_SQL = KILL_CTES + "SELECT * FROM snapshots_masked"

MATCH_DATASET_SQL = KILL_CTES + "SELECT * FROM dataset"

PREVIEW_ROWS_SQL = KILL_CTES + f"""
SELECT * FROM dataset
ORDER BY demo_file ASC NULLS FIRST, tick ASC NULLS FIRST, user_name ASC NULLS FIRST,
    round ASC NULLS FIRST, attacker_X ASC NULLS FIRST, attacker_Y ASC NULLS FIRST,
    attacker_Z ASC NULLS FIRST, attacker_name ASC NULLS FIRST, user_X ASC NULLS FIRST,
    user_Y ASC NULLS FIRST, user_Z ASC NULLS FIRST, weapon ASC NULLS FIRST,
    bomb_site ASC NULLS FIRST, is_bomb_planted ASC NULLS FIRST, round_time_left ASC NULLS FIRST,
    attacker_alive_count ASC NULLS FIRST, user_alive_count ASC NULLS FIRST,
    attacker_team_name ASC NULLS FIRST, user_team_name ASC NULLS FIRST,
    t_won_round ASC NULLS FIRST, map ASC NULLS FIRST
LIMIT 5
"""

DEATH_REASONS_CTES = KILL_CTES + """,
death_reasons AS (
    SELECT dd.*,
        CASE
            WHEN dd.attacker_name IS NULL THEN 'no_attacker'
            WHEN b.first_round_tick IS NULL OR dd.tick <= b.first_round_tick THEN 'before_first_round'
            WHEN b.last_end_tick IS NULL OR dd.tick > b.last_end_tick THEN 'after_last_end'
            WHEN NOT EXISTS (SELECT 1 FROM intervals i WHERE i.demo_file = dd.demo_file
                             AND i.start_tick < dd.tick AND dd.tick <= i.end_tick) THEN 'between_rounds'
        END AS reason
    FROM (SELECT DISTINCT * FROM d) dd LEFT JOIN bounds b ON b.demo_file = dd.demo_file
)
"""

EXCLUDED_DEATHS_SQL = DEATH_REASONS_CTES + """
SELECT demo_file, tick, user_steamid, attacker_steamid, weapon, reason
FROM death_reasons WHERE reason IS NOT NULL
"""

TELEMETRY_QUALITY_REPORT_SQL = DEATH_REASONS_CTES + """,
dc AS (
    SELECT r.demo_file,
        count(*) AS deaths_total,
        count_if(coalesce(reason = 'no_attacker', false)) AS no_attacker,
        count_if(coalesce(reason = 'before_first_round', false)) AS before_first_round,
        count_if(coalesce(reason = 'after_last_end', false)) AS after_last_end,
        count_if(coalesce(reason = 'between_rounds', false)) AS between_rounds,
        count_if(coalesce(reason IS NULL, false)) AS kept_kills,
        count_if(coalesce(reason IS NULL AND NOT EXISTS (
            SELECT 1 FROM clock c WHERE c.demo_file = r.demo_file AND c.tick = r.tick), false)) AS kills_without_clock
    FROM death_reasons r GROUP BY r.demo_file
),
rc AS (
    SELECT demo_file, count(*) AS rounds,
        count_if(coalesce(no_start > 0, false)) AS rounds_without_start,
        count_if(coalesce(n_end > 1, false)) AS rounds_multi_end
    FROM (SELECT demo_file, round, count(*) AS n_end, count_if(coalesce(start_tick IS NULL, false)) AS no_start
          FROM intervals GROUP BY demo_file, round)
    GROUP BY demo_file
),
pc AS (
    SELECT p.demo_file, count_if(coalesce(NOT EXISTS (
        SELECT 1 FROM intervals i WHERE i.demo_file = p.demo_file
        AND i.start_tick < p.tick AND p.tick <= i.end_tick), false)) AS plants_outside_round
    FROM (SELECT DISTINCT * FROM bp) p GROUP BY p.demo_file
)
SELECT k.demo_file,
    CAST(coalesce(dc.deaths_total, 0) AS BIGINT) AS deaths_total,
    CAST(coalesce(dc.no_attacker, 0) AS BIGINT) AS no_attacker,
    CAST(coalesce(dc.before_first_round, 0) AS BIGINT) AS before_first_round,
    CAST(coalesce(dc.after_last_end, 0) AS BIGINT) AS after_last_end,
    CAST(coalesce(dc.between_rounds, 0) AS BIGINT) AS between_rounds,
    CAST(coalesce(dc.kept_kills, 0) AS BIGINT) AS kept_kills,
    CAST(coalesce(rc.rounds, 0) AS BIGINT) AS rounds,
    CAST(coalesce(rc.rounds_without_start, 0) AS BIGINT) AS rounds_without_start,
    CAST(coalesce(rc.rounds_multi_end, 0) AS BIGINT) AS rounds_multi_end,
    CAST(coalesce(pc.plants_outside_round, 0) AS BIGINT) AS plants_outside_round,
    CAST(coalesce(dc.kills_without_clock, 0) AS BIGINT) AS kills_without_clock
FROM kept k
LEFT JOIN dc ON dc.demo_file = k.demo_file
LEFT JOIN rc ON rc.demo_file = k.demo_file
LEFT JOIN pc ON pc.demo_file = k.demo_file
"""

TEAMMATES_SQL = KILL_CTES + """,
kp AS (SELECT * FROM players WHERE demo_file IN (SELECT demo_file FROM kept)),
tag AS (
    SELECT name FROM (
        SELECT steamid, count(DISTINCT demo_file) AS matches, min(name) AS name FROM kp GROUP BY steamid
    ) ORDER BY matches DESC, steamid LIMIT 1
),
own AS (
    SELECT demo_file, arg_min(team_number, steamid) AS team_number
    FROM kp WHERE name = (SELECT name FROM tag) GROUP BY demo_file
)
SELECT p.demo_file, p.name, p.steamid, p.team_number
FROM kp p WHERE EXISTS (SELECT 1 FROM own o WHERE o.demo_file = p.demo_file AND o.team_number = p.team_number)
"""
