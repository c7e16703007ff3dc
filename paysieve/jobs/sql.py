"""DuckDB SQL for the expected batch job outputs. Columns with random IDs or wall-clock timestamps are omitted."""

from paysieve.operators.sql import (
    BATCH_DAYS,
    COMBINED_STATS,
    DAILY_VERDICTS,
    NEXT_WINDOW,
    PARSED_LINES,
    PARSE_TIMESTAMP,
    PAYMENTS_BY_ROLE,
    STORED_PAYMENTS,
)

LOADED_AND_REJECTED_LINES = f"""
WITH {PARSED_LINES}
SELECT file_name, 'loaded' AS outcome, tx_dt, from_party_id, from_party_name, to_party_id, to_party_name FROM payments
UNION ALL BY NAME
SELECT file_name, fault AS outcome, line AS rejected_line FROM parsed WHERE fault IS NOT NULL
"""

FIRST_BLACKLIST = f"""
WITH RECURSIVE {PARSED_LINES}, {DAILY_VERDICTS}
SELECT role, party_id, day AS last_day, cnt AS last_cnt, if(cnt > 30, 'volume', 'acceleration') AS rule
FROM verdicts WHERE is_last AND blacklisted
"""

# The stats after `settings.windows` daily batches, each applied to the previous batch's output.
_STATS_AFTER_BATCHES = f"""{STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS},
counts AS (
    SELECT role, party_id, date_diff('microsecond', opens, tx_dt) // 86400000000 AS step, count(*) AS n
    FROM sightings, next_window, settings
    WHERE tx_dt >= opens AND (midnight OR date_diff('microsecond', opens, tx_dt) % 86400000000 <> 0) AND step < windows
    GROUP BY ALL),
states AS (
    SELECT 0 AS step, role, party_id, last_cnt::bigint AS last_cnt, max_cnt::bigint AS max_cnt, chg_limit, max_limit,
           blacklisted
    FROM stats FULL JOIN (SELECT DISTINCT role, party_id FROM counts) USING (role, party_id)
    UNION ALL
    SELECT step + 1, role, party_id, if(kept, last_cnt, n),
           CASE WHEN kept THEN max_cnt WHEN anew THEN n ELSE greatest(max_cnt, n) END,
           if(anew, 3, chg_limit), if(anew, 30, max_limit),
           CASE WHEN kept THEN blacklisted WHEN anew THEN n > 30
                ELSE coalesce(greatest(max_cnt, n) > max_limit OR n / nullif(last_cnt, 0) > chg_limit, false) END
    FROM (SELECT *, n IS NULL OR (sticky AND blacklisted IS TRUE) AS kept, NOT kept AND blacklisted IS NOT FALSE AS anew
          FROM states LEFT JOIN counts USING (role, party_id, step), settings WHERE step < windows))
SELECT states.* EXCLUDE (step) FROM states, settings WHERE step = windows
"""

STATS_AFTER_NEXT_BATCH = f"""
WITH RECURSIVE {NEXT_WINDOW}, settings(windows, sticky, midnight) AS (SELECT 1, false, false), {_STATS_AFTER_BATCHES}"""

STATS_AFTER_STICKY_BATCH = f"""
WITH RECURSIVE {NEXT_WINDOW}, settings(windows, sticky, midnight) AS (SELECT 1, true, false), {_STATS_AFTER_BATCHES}"""

STATS_AFTER_BATCH_WITH_MIDNIGHT = f"""
WITH RECURSIVE {NEXT_WINDOW}, settings(windows, sticky, midnight) AS (SELECT 1, false, true), {_STATS_AFTER_BATCHES}"""

STATS_AFTER_SEQUENTIAL_BATCH = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {NEXT_WINDOW},
active AS (SELECT DISTINCT role, party_id, true AS counted FROM sightings, next_window
           WHERE tx_dt > opens AND tx_dt < closes),
judged AS (SELECT *, counted AND blacklisted AS anew
           FROM ({STATS_AFTER_NEXT_BATCH}) LEFT JOIN active USING (role, party_id))
SELECT role, party_id, last_cnt, if(anew, last_cnt, max_cnt) AS max_cnt, if(anew, 3, chg_limit) AS chg_limit,
       if(anew, 30, max_limit) AS max_limit, if(anew, last_cnt > 30, blacklisted) AS blacklisted
FROM judged
"""

_READY_WINDOWS = """
    (SELECT greatest(0, max(date_diff('microsecond', opens, tx_dt)) // 86400000000) FROM tx, next_window)"""

STATS_AFTER_CATCH_UP = f"""
WITH RECURSIVE {NEXT_WINDOW}, settings(windows, sticky, midnight) AS (SELECT {_READY_WINDOWS}, false, false),
{_STATS_AFTER_BATCHES}"""

PENDING_WINDOWS = f"""
WITH {NEXT_WINDOW},
windows AS (SELECT opens + to_days(n) AS batch_start_dt, closes + to_days(n) AS batch_end_dt
            FROM next_window, unnest(generate_series(0, {_READY_WINDOWS})) t(n))
SELECT *, (SELECT count(*) FROM tx WHERE tx_dt > batch_start_dt AND tx_dt < batch_end_dt) AS tx_cnt,
       coalesce((SELECT max(tx_dt) FROM tx) >= batch_end_dt, false) AS ready
FROM windows
"""

REGISTRY_AFTER_NEXT_BATCH = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {NEXT_WINDOW},
seen AS (
    SELECT party_id, rtrim(party_name, chr(13) || chr(10)) AS seen_name
    FROM sightings, next_window WHERE tx_dt > opens AND tx_dt < closes
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY seen_name IS NULL, tx_dt DESC, seen_name DESC) = 1)
SELECT party_id, if(seen.party_id IS NULL, party_name, seen_name) AS party_name,
       CASE WHEN party.party_id IS NULL THEN 'inserted' WHEN seen.party_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM party FULL JOIN seen USING (party_id)
"""

REBUILT_STATS = f"""
WITH RECURSIVE {STORED_PAYMENTS}, {DAILY_VERDICTS}
SELECT role, party_id, cnt AS last_cnt, max_cnt, 3::float AS chg_limit, 30 AS max_limit, blacklisted
FROM verdicts WHERE is_last
"""

REBUILT_STICKY_STATS = f"""
WITH {STORED_PAYMENTS}, {BATCH_DAYS}
SELECT role, party_id, day AS state_day, cnt AS last_cnt, running_max AS max_cnt, trips AS blacklisted,
       CASE WHEN cnt > 30 AND tripled THEN 'both' WHEN cnt > 30 THEN 'volume' WHEN tripled THEN 'acceleration' END
           AS rule
FROM days
QUALIFY row_number() OVER (PARTITION BY role, party_id ORDER BY trips DESC, if(trips, n, -n)) = 1
"""

EDITED_STATS = f"""
WITH {COMBINED_STATS},
edits AS (
    SELECT party_role AS role, party_id,
           any_value(blacklisted ORDER BY edited_at DESC, edit_id DESC) AS blacklisted,
           any_value(chg_limit ORDER BY edited_at DESC, edit_id DESC) AS chg_limit,
           any_value(max_limit ORDER BY edited_at DESC, edit_id DESC) AS max_limit
    FROM stats_edits e
    WHERE party_role IN ('from', 'to')
      AND (e.blacklisted IS NOT NULL OR e.chg_limit IS NOT NULL OR e.max_limit IS NOT NULL)
    GROUP BY ALL)
SELECT role, party_id, last_cnt::bigint AS last_cnt, max_cnt::bigint AS max_cnt,
       coalesce(e.chg_limit, s.chg_limit) AS chg_limit, coalesce(e.max_limit, s.max_limit) AS max_limit,
       coalesce(e.blacklisted, s.blacklisted) AS blacklisted, reason,
       CASE WHEN s.role IS NULL THEN 'inserted' WHEN e.role IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM stats s FULL JOIN edits e USING (role, party_id)
"""

BLACKLISTED_PARTIES = f"""
WITH {COMBINED_STATS}
SELECT party_id, party_name, bool_or(role = 'from') AS as_sender, bool_or(role = 'to') AS as_receiver
FROM stats LEFT JOIN party USING (party_id) WHERE blacklisted GROUP BY ALL
"""

APPROVED_AND_DENIED_IN_ORDER = """
SELECT tx_id, if(denied, 'tx_denied', 'tx_approved') AS target,
       row_number() OVER (PARTITION BY target ORDER BY tx_dt NULLS LAST, tx_id) AS position,
       tx_dt, from_party_id, from_party_name, to_party_id, to_party_name, if(denied, reason, NULL) AS reason
FROM tx
"""

UNEXPIRED_TRANSACTIONS = """
SELECT tx_id, tx_dt, reason, written_at, if(ttl_seconds > 0, written_at + to_seconds(ttl_seconds), NULL) AS expires_at
FROM tx WHERE expires_at IS NULL OR expires_at > (SELECT max(written_at) FROM tx)
"""

FIRST_WRITES = """
SELECT tx_id, tx_dt, from_party_id, to_party_id, denied, count(*) OVER payment AS copies,
       count(DISTINCT denied IS TRUE) OVER payment = 2 AS conflicting
FROM tx
WINDOW payment AS (PARTITION BY tx_dt, from_party_id, to_party_id,
                                if(tx_dt IS NOT NULL AND from_party_id <> '' AND to_party_id <> '', NULL, tx_id))
QUALIFY row_number() OVER (payment ORDER BY written_at, tx_id) = 1
"""

TABLES_AFTER_RESET = r"""
WITH fields AS (SELECT line_id, target_table, string_split(line, ',') AS f FROM init_lines),
timed AS (
    SELECT *, [if(regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}[+-]\d\d[0-5]\d')
                      AND x NOT LIKE '0000%' AND x[25:] <= '1800',
                  try_strptime(x, '%Y-%m-%d %H:%M:%S.%g%z') AT TIME ZONE 'UTC', NULL) FOR x IN f] AS t
    FROM fields),
accepted AS (
    SELECT line_id, target_table AS table_name, f[1] AS id, t[2] AS batch_start_dt, t[3] AS batch_end_dt,
           t[4] AS process_start_dt, t[5] AS process_end_dt
    FROM timed
    WHERE target_table = 'ops_batch' AND len(f) = 5
      AND list_bool_and([f[i] = '' OR t[i] IS NOT NULL FOR i IN [2, 3, 4, 5]])
    UNION ALL BY NAME
    SELECT line_id, target_table AS table_name, f[1] AS id, try_cast(f[2] AS bigint) AS cnt
    FROM fields
    WHERE target_table = 'ops_tx_cnt' AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?\d+') AND cnt IS NOT NULL)
SELECT * EXCLUDE (line_id) FROM accepted WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY line_id DESC) = 1
"""

PACED_LINES = f"""
WITH dated AS (SELECT line, {PARSE_TIMESTAMP.format(text="split_part(line, ';', 1)")} AS tx_dt FROM tx_lines)
SELECT row_number() OVER (ORDER BY tx_dt NULLS FIRST, line) AS position,
       TIMESTAMP '2024-02-05 15:00:00'
           + to_seconds(coalesce(date_diff('second', min(tx_dt) OVER (), tx_dt) // 200, 0)) AS due_at,
       line
FROM dated
"""

DELIVERED_ROWS = f"""
WITH {COMBINED_STATS},
edited AS (SELECT role, party_id, last_cnt, max_cnt, chg_limit, max_limit, blacklisted, reason FROM ({EDITED_STATS})),
runs AS (SELECT 1 AS last_run, * FROM (FROM edited INTERSECT FROM stats)
         UNION ALL
         SELECT 2, * FROM (FROM edited EXCEPT FROM stats))
SELECT 'party' AS table_name, party_id AS row_key, 1 AS last_run, party_name FROM party
UNION ALL BY NAME
SELECT role || '_party_stats' AS table_name, party_id AS row_key, last_run, last_cnt::bigint AS last_cnt,
       max_cnt::bigint AS max_cnt, chg_limit, max_limit, blacklisted, reason
FROM runs
UNION ALL BY NAME
SELECT 'tx' AS table_name, tx_id AS row_key, 1 AS last_run, reason, tx_dt, from_party_id, from_party_name, to_party_id,
       to_party_name, denied
FROM tx
"""
