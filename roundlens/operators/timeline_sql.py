"""Plain SQL statements of the timeline steps, used as independent checks.

Each constant is one DuckDB-dialect statement over the stored tables
(``headers``, ``players``, ``player_ticks``, ``round_starts``,
``round_ends``, ``bomb_plants``, ``deaths``) and computes what the
DataFrame step of the same name computes. ``TELEMETRY_CTES`` holds the
shared common table expressions: the kept matches, NaN-free scans and the
timeline tables; the kill statements build on it.

NaN is tested on the value cast to text and back: a plain ``isnan(col)``
can be folded to false from Parquet column statistics, which never record
NaN, so stored NaN would pass through.
"""

TELEMETRY_CTES = r"""
WITH kept AS (
    SELECT demo_file, demo_path, regexp_extract(demo_path, '[^/\\]*$', 0) AS base_name, map_name
    FROM headers
    WHERE suffix(demo_path, '.dem')
),
pt AS (
    SELECT demo_file, tick, steamid,
        CASE WHEN isnan(CAST(CAST(game_time AS VARCHAR) AS DOUBLE)) THEN NULL ELSE game_time END AS game_time,
        CASE WHEN isnan(CAST(CAST(round_start_time AS VARCHAR) AS DOUBLE)) THEN NULL ELSE round_start_time END AS round_start_time,
        is_warmup_period, is_alive, team_num, pending_team_num, last_place_name,
        CASE WHEN isnan(CAST(CAST(X AS VARCHAR) AS DOUBLE)) THEN NULL ELSE X END AS X,
        CASE WHEN isnan(CAST(CAST(Y AS VARCHAR) AS DOUBLE)) THEN NULL ELSE Y END AS Y,
        CASE WHEN isnan(CAST(CAST(Z AS VARCHAR) AS DOUBLE)) THEN NULL ELSE Z END AS Z
    FROM player_ticks
    WHERE demo_file IN (SELECT demo_file FROM kept)
),
rs AS (SELECT * FROM round_starts WHERE demo_file IN (SELECT demo_file FROM kept)),
re AS (SELECT * FROM round_ends WHERE demo_file IN (SELECT demo_file FROM kept)),
bp AS (SELECT * FROM bomb_plants WHERE demo_file IN (SELECT demo_file FROM kept)),
d AS (
    SELECT demo_file, tick, weapon, headshot, user_name, user_steamid,
        CASE WHEN isnan(CAST(CAST(user_X AS VARCHAR) AS DOUBLE)) THEN NULL ELSE user_X END AS user_X,
        CASE WHEN isnan(CAST(CAST(user_Y AS VARCHAR) AS DOUBLE)) THEN NULL ELSE user_Y END AS user_Y,
        CASE WHEN isnan(CAST(CAST(user_Z AS VARCHAR) AS DOUBLE)) THEN NULL ELSE user_Z END AS user_Z,
        user_pending_team_num, attacker_name, attacker_steamid,
        CASE WHEN isnan(CAST(CAST(attacker_X AS VARCHAR) AS DOUBLE)) THEN NULL ELSE attacker_X END AS attacker_X,
        CASE WHEN isnan(CAST(CAST(attacker_Y AS VARCHAR) AS DOUBLE)) THEN NULL ELSE attacker_Y END AS attacker_Y,
        CASE WHEN isnan(CAST(CAST(attacker_Z AS VARCHAR) AS DOUBLE)) THEN NULL ELSE attacker_Z END AS attacker_Z,
        attacker_pending_team_num
    FROM deaths
    WHERE demo_file IN (SELECT demo_file FROM kept)
),
clock AS (
    SELECT demo_file, tick, round_even(elapsed, 0) AS round_time
    FROM (
        SELECT DISTINCT demo_file, tick, game_time - round_start_time AS elapsed
        FROM pt WHERE is_warmup_period = false
    )
),
alive AS (
    SELECT demo_file, tick, team_num,
        CASE team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS team_name,
        CAST(count_if(coalesce(is_alive, false)) AS BIGINT) AS alive_count
    FROM pt WHERE team_num IS NOT NULL
    GROUP BY demo_file, tick, team_num
),
starts AS (
    SELECT demo_file, round, max(tick) AS start_tick
    FROM rs WHERE round IS NOT NULL GROUP BY demo_file, round
),
ends AS (
    SELECT demo_file, event_seq, CAST(round - 1 AS INTEGER) AS round, tick AS end_tick, winner, reason
    FROM re WHERE round - 1 > 0
),
intervals AS (
    SELECT e.demo_file, e.event_seq, e.round, s.start_tick, e.end_tick, e.winner, e.reason
    FROM ends e LEFT JOIN starts s ON s.demo_file = e.demo_file AND s.round = e.round
),
bounds AS (
    SELECT k.demo_file, f.first_round_tick, l.last_end_tick
    FROM kept k
    LEFT JOIN (SELECT demo_file, max(tick) AS first_round_tick FROM rs WHERE round = 1 GROUP BY demo_file) f
        ON f.demo_file = k.demo_file
    LEFT JOIN (SELECT demo_file, max(end_tick) AS last_end_tick FROM intervals GROUP BY demo_file) l
        ON l.demo_file = k.demo_file
),
plant_sites AS (
    SELECT p.demo_file, p.tick, replace(p.user_last_place_name, 'Bombsite', '') AS bomb_site,
        (SELECT arg_min(i.round, i.event_seq) FROM intervals i
         WHERE i.demo_file = p.demo_file AND i.start_tick < p.tick AND p.tick <= i.end_tick) AS round
    FROM bp p
),
plant_rounds AS (
    SELECT p.demo_file, p.tick, p.bomb_site, p.round, CAST(c.round_time AS BIGINT) AS bomb_plant_time
    FROM plant_sites p LEFT JOIN clock c ON c.demo_file = p.demo_file AND c.tick = p.tick
    WHERE p.round IS NOT NULL
)
"""

MATCH_FOLDER_SCAN_SQL = TELEMETRY_CTES + "SELECT demo_file, demo_path, base_name, map_name FROM kept"

TICK_SCAN_SQL = TELEMETRY_CTES + "SELECT * FROM pt"

EVENT_SCAN_SQL = TELEMETRY_CTES + "SELECT * FROM d"

MATCH_INFO_SCAN_SQL = TELEMETRY_CTES + """
SELECT p.demo_file, k.map_name, p.steamid, p.name, p.team_number
FROM players p JOIN kept k ON k.demo_file = p.demo_file
"""

DROP_WARMUP_SQL = TELEMETRY_CTES + "SELECT * FROM pt WHERE is_warmup_period = false"

ROUND_CLOCK_SQL = TELEMETRY_CTES + "SELECT * FROM clock"

ALIVE_COUNTS_SQL = TELEMETRY_CTES + "SELECT * FROM alive"

LAST_ROUND_START_SQL = TELEMETRY_CTES + "SELECT * FROM starts"

RENUMBER_ROUNDS_SQL = TELEMETRY_CTES + "SELECT * FROM ends"

ROUND_INTERVALS_SQL = TELEMETRY_CTES + "SELECT * FROM intervals"

MATCH_BOUNDS_SQL = TELEMETRY_CTES + "SELECT * FROM bounds"

BOMB_PLANT_ROUNDS_SQL = TELEMETRY_CTES + "SELECT * FROM plant_rounds"
