"""Plain SQL for round states, match results, economy and careers, as independent checks.

The statements look each thing up where it is needed, with joins on tick ranges, which is clear but
only fit for small tables.
"""

from __future__ import annotations

from roundlens.operators.kills_sql import KILL_CTES
from roundlens.operators.timeline_sql import TELEMETRY_CTES
from roundlens.plans.analytics_sql import PLAYER_MATCH_STATS_SQL

ROUND_STATE_TIMELINE_SQL = TELEMETRY_CTES + """,
first_clock AS (SELECT demo_file, tick, min(round_time) AS round_time FROM clock GROUP BY demo_file, tick),
placed AS (
    SELECT t.demo_file, t.tick, arg_min(i.round, i.event_seq) AS round,
        arg_min(CASE WHEN i.winner = 'T' THEN 1 ELSE 0 END, i.event_seq) AS t_won_round
    FROM (SELECT DISTINCT demo_file, tick FROM pt WHERE is_warmup_period = false) t
    JOIN intervals i ON i.demo_file = t.demo_file AND i.start_tick < t.tick AND t.tick <= i.end_tick
    GROUP BY t.demo_file, t.tick
),
first_plant AS (
    SELECT demo_file, round, tick AS plant_tick, bomb_site AS site
    FROM plant_rounds
    QUALIFY row_number() OVER (PARTITION BY demo_file, round ORDER BY tick, bomb_site NULLS LAST) = 1
),
states AS (
    SELECT p.*, c.round_time, coalesce(f.plant_tick <= p.tick, false) AS planted, f.site, pc.round_time AS plant_time
    FROM placed p
    LEFT JOIN first_clock c ON c.demo_file = p.demo_file AND c.tick = p.tick
    LEFT JOIN first_plant f ON f.demo_file = p.demo_file AND f.round = p.round
    LEFT JOIN first_clock pc ON pc.demo_file = f.demo_file AND pc.tick = f.plant_tick
)
SELECT s.demo_file, s.tick, s.round, s.round_time, t.alive_count, ct.alive_count, CAST(planted AS INTEGER),
    CASE WHEN planted AND site = 'A' THEN 1 WHEN planted AND site = 'B' THEN 2 ELSE 0 END,
    CASE WHEN planted THEN 40 - (s.round_time - plant_time) ELSE 115 - s.round_time END, s.t_won_round
FROM states s
LEFT JOIN alive t ON t.demo_file = s.demo_file AND t.tick = s.tick AND t.team_num = 2
LEFT JOIN alive ct ON ct.demo_file = s.demo_file AND ct.tick = s.tick AND ct.team_num = 3
"""

_RESULT_CTES = """
won AS (
    SELECT demo_file, round, arg_min(winner, event_seq) AS winner, arg_min(end_tick, event_seq) AS end_tick
    FROM ends WHERE winner IN ('T', 'CT') GROUP BY demo_file, round
),
members AS (
    SELECT DISTINCT p.demo_file, p.team_number, p.steamid
    FROM players p JOIN kept USING (demo_file) WHERE p.team_number IN (2, 3)
),
played AS (
    SELECT m.demo_file, m.team_number, w.round, w.winner,
        count(*) FILTER (EXISTS (SELECT 1 FROM pt WHERE pt.demo_file = m.demo_file AND pt.tick = w.end_tick
            AND pt.steamid = m.steamid AND pt.team_num = 2)) AS on_t,
        count(*) FILTER (EXISTS (SELECT 1 FROM pt WHERE pt.demo_file = m.demo_file AND pt.tick = w.end_tick
            AND pt.steamid = m.steamid AND pt.team_num = 3)) AS on_ct
    FROM members m JOIN won w ON w.demo_file = m.demo_file
    GROUP BY ALL
),
counted AS (
    SELECT demo_file, team_number, round, winner = CASE WHEN on_t > on_ct THEN 'T' ELSE 'CT' END AS won
    FROM played WHERE on_t <> on_ct
),
results AS (
    SELECT m.demo_file, m.team_number, h.map_name, h.recorded_at,
        count(*) FILTER (c.won) AS rounds_won, count(*) FILTER (NOT c.won) AS rounds_lost,
        CASE sign(count(*) FILTER (c.won) - count(*) FILTER (NOT c.won)) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'draw' END AS result
    FROM (SELECT DISTINCT demo_file, team_number FROM members) m
    JOIN headers h USING (demo_file)
    LEFT JOIN counted c ON c.demo_file = m.demo_file AND c.team_number = m.team_number
    GROUP BY ALL
)
"""

MATCH_RESULTS_SQL = TELEMETRY_CTES + "," + _RESULT_CTES + "SELECT * FROM results"

MATCH_WIN_RATE_BY_SCORE_SQL = TELEMETRY_CTES + "," + _RESULT_CTES + """,
stood AS (
    SELECT a.demo_file, a.team_number, a.round,
        count(*) FILTER (b.won) AS own_score, count(*) FILTER (NOT b.won) AS opponent_score
    FROM counted a JOIN counted b
        ON b.demo_file = a.demo_file AND b.team_number = a.team_number AND b.round <= a.round
    GROUP BY ALL
)
SELECT own_score, opponent_score, count(*) AS teams, count(*) FILTER (result = 'win') AS wins,
    count(*) FILTER (result = 'win') / count(*) AS win_rate
FROM stood JOIN results USING (demo_file, team_number) GROUP BY own_score, opponent_score
"""

ECONOMY_ROUND_OUTCOMES_SQL = TELEMETRY_CTES + """,
won AS (
    SELECT * FROM intervals WHERE winner IN ('T', 'CT')
    QUALIFY row_number() OVER (PARTITION BY demo_file, round ORDER BY event_seq) = 1
),
latest AS (
    SELECT w.demo_file, w.round, w.winner, e.steamid, e.team_num, e.round_start_equip_value AS value
    FROM won w JOIN (SELECT DISTINCT * FROM player_economy) e
        ON e.demo_file = w.demo_file AND w.start_tick < e.tick AND e.tick <= w.end_tick
    WHERE e.team_num IN (2, 3) AND e.round_start_equip_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY w.demo_file, w.round, e.steamid ORDER BY e.tick DESC) = 1
),
sides AS (
    SELECT demo_file, round, winner, sum(value) FILTER (team_num = 2) AS t, sum(value) FILTER (team_num = 3) AS ct
    FROM latest GROUP BY demo_file, round, winner
)
SELECT CAST(floor(t / 5000) * 5000 AS BIGINT), CAST(floor(ct / 5000) * 5000 AS BIGINT), count(*),
    count(*) FILTER (winner = 'T'), count(*) FILTER (winner = 'T') / count(*)
FROM sides WHERE t IS NOT NULL AND ct IS NOT NULL GROUP BY 1, 2
"""

PLAYER_CAREER_REPORT_SQL = TELEMETRY_CTES + """,
falls AS (
    SELECT *, (least(user_pending_team_num, attacker_pending_team_num) = 2
            AND greatest(user_pending_team_num, attacker_pending_team_num) = 3
            AND user_pending_team_num IS NOT NULL AND attacker_pending_team_num IS NOT NULL) AS is_kill
    FROM (
        SELECT DISTINCT d.demo_file, d.tick, d.user_steamid, d.attacker_steamid, d.user_pending_team_num, d.attacker_pending_team_num,
            (SELECT arg_min(i.round, i.event_seq) FROM intervals i
             WHERE i.demo_file = d.demo_file AND i.start_tick < d.tick AND d.tick <= i.end_tick) AS round
        FROM d
    ) WHERE round IS NOT NULL
),
kills AS (
    SELECT k.*, a.assister_steamid,
        EXISTS (SELECT 1 FROM falls l WHERE l.is_kill AND l.demo_file = k.demo_file AND l.round = k.round
            AND l.user_steamid = k.attacker_steamid AND l.tick > k.tick AND l.tick <= k.tick + 320) AS is_traded
    FROM falls k LEFT JOIN (SELECT DISTINCT demo_file, tick, user_steamid, assister_steamid FROM assists) a
        ON a.demo_file = k.demo_file AND a.tick = k.tick AND a.user_steamid = k.user_steamid
    WHERE k.is_kill
),
roster AS (SELECT DISTINCT demo_file, steamid FROM players JOIN kept USING (demo_file) WHERE team_number IN (2, 3)),
grid AS (
    SELECT DISTINCT r.steamid, r.demo_file, i.round FROM roster r JOIN intervals i USING (demo_file) WHERE i.start_tick IS NOT NULL
),
contributed AS (
    SELECT g.steamid, count(*) AS rounds, count(*) FILTER (
        NOT EXISTS (SELECT 1 FROM falls f WHERE f.demo_file = g.demo_file AND f.round = g.round AND f.user_steamid = g.steamid)
        OR EXISTS (SELECT 1 FROM kills k WHERE k.demo_file = g.demo_file AND k.round = g.round
            AND (k.attacker_steamid = g.steamid OR k.assister_steamid = g.steamid OR (k.user_steamid = g.steamid AND k.is_traded)))
    ) AS kast_rounds
    FROM grid g GROUP BY g.steamid
)
SELECT r.steamid, r.matches, coalesce(c.rounds, 0),
    (SELECT count(*) FROM kills k WHERE k.attacker_steamid = r.steamid),
    (SELECT count(*) FROM falls f WHERE f.user_steamid = r.steamid),
    (SELECT count(*) FROM kills k WHERE k.assister_steamid = r.steamid),
    coalesce(c.kast_rounds, 0), c.kast_rounds / c.rounds
FROM (SELECT steamid, count(*) AS matches FROM roster GROUP BY steamid) r LEFT JOIN contributed c USING (steamid)
"""

PLAYER_HISTORY_FEATURES_SQL = f"""
WITH stats AS ({PLAYER_MATCH_STATS_SQL}),
results AS ({MATCH_RESULTS_SQL}),
listed AS (
    SELECT DISTINCT demo_file, steamid, team_number FROM players
    WHERE team_number IN (2, 3) AND demo_file IN (SELECT demo_file FROM results)
),
took_part AS (
    SELECT l.demo_file, l.steamid, h.recorded_at,
        coalesce(sum(r.rounds_won + r.rounds_lost), 0) AS rounds, count(*) FILTER (r.result = 'win') AS wins,
        coalesce(any_value(s.kills), 0) AS kills, coalesce(any_value(s.deaths), 0) AS deaths
    FROM listed l
    JOIN headers h USING (demo_file)
    JOIN results r USING (demo_file, team_number)
    LEFT JOIN stats s ON s.demo_file = l.demo_file AND s.steamid = l.steamid
    GROUP BY ALL
)
SELECT n.demo_file, n.steamid, count(e.demo_file), coalesce(sum(e.wins), 0), coalesce(sum(e.rounds), 0),
    coalesce(sum(e.kills), 0), coalesce(sum(e.deaths), 0), max(e.recorded_at)
FROM took_part n LEFT JOIN took_part e ON e.steamid = n.steamid AND e.recorded_at < n.recorded_at
GROUP BY n.demo_file, n.steamid
"""

# the match recorded last, whatever its path ends in, in place of the kept matches
MATCH_SNAPSHOTS_SQL = KILL_CTES.replace(
    "WHERE suffix(demo_path, '.dem')",
    "WHERE demo_file = (SELECT demo_file FROM headers ORDER BY recorded_at DESC, demo_file LIMIT 1)",
) + "SELECT * FROM snapshots"
