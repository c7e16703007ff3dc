"""DuckDB SQL equivalents of the reports."""

from paysieve.operators.sql import (
    BATCH_DAYS,
    BOTH_ROLES,
    COMBINED_STATS,
    CALENDAR_COUNTS,
    DAILY_VERDICTS,
    NEXT_WINDOW,
    PARSED_MESSAGES,
    PARSE_TIMESTAMP,
    SCREENED_MESSAGES,
    PAYMENTS_BY_ROLE,
    STORED_PAYMENTS,
)

FIRST_BLACKLISTED_PER_ROLE = f"""
WITH {COMBINED_STATS}
SELECT if(role = 'from', 'Senders', 'Receivers') AS type, party_id AS id, reason FROM stats WHERE blacklisted
QUALIFY row_number() OVER (PARTITION BY role ORDER BY party_id) <= 10
"""

DECISION_COUNTS = """
SELECT (SELECT cnt FROM ops_tx_cnt WHERE id = 'approved') AS approved,
       (SELECT cnt FROM ops_tx_cnt WHERE id = 'denied') AS denied,
       (SELECT cnt FROM ops_tx_cnt WHERE id = 'unknown') AS "unknown"
"""

BATCH_PROGRESS = f"""
WITH {NEXT_WINDOW},
windows AS (SELECT batch_start_dt, batch_end_dt FROM ops_batch WHERE batch_end_dt - batch_start_dt IS NOT NULL
            UNION FROM next_window)
SELECT batch_start_dt, batch_end_dt, count(id) AS runs, count(process_end_dt) AS completed_runs,
       max(process_end_dt) AS last_completed_at,
       max(date_diff('microsecond', process_start_dt, process_end_dt)) / 1e6 AS longest_seconds,
       batch_start_dt = opens AND batch_end_dt = closes AS is_next
FROM windows LEFT JOIN ops_batch USING (batch_start_dt, batch_end_dt), next_window GROUP BY ALL
"""

COUNTER_SERIES = f"""
WITH {SCREENED_MESSAGES}, stored AS ({DECISION_COUNTS}),
polls AS (SELECT date_trunc('second', max(arrived_at)) + to_seconds(1 - age) AS polled_at
          FROM tx_messages, range(11) t(age) GROUP BY age)
SELECT polled_at,
       coalesce(max(stored.approved), 0) + count(*) FILTER (NOT m.denied) AS approved,
       coalesce(max(stored.denied), 0) + count(*) FILTER (m.denied) AS denied,
       coalesce(max(stored."unknown"), 0) + count(*) FILTER (m.first_seen) AS "unknown"
FROM stored, polls LEFT JOIN screened m ON m.arrived_at < polled_at GROUP BY polled_at
"""

NEXT_BATCH_AUDIT = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS}, {NEXT_WINDOW},
counts AS (SELECT role, party_id, count(*) AS cnt FROM sightings, next_window WHERE tx_dt > opens AND tx_dt < closes
           GROUP BY ALL),
compared AS (
    SELECT role, party_id, if(s.role IS NULL, 'new_' || role || '_party', 'update') AS kind, cnt,
           last_cnt::bigint AS old_last_cnt, max_cnt::bigint AS old_max_cnt,
           if(s.role IS NULL, 3, chg_limit) AS chg_limit, if(s.role IS NULL, 30, max_limit) AS max_limit
    FROM counts LEFT JOIN (FROM stats WHERE NOT blacklisted) s USING (role, party_id))
SELECT *, coalesce(cnt > max_limit OR old_max_cnt > max_limit, false) AS volume,
       coalesce(cnt / nullif(old_last_cnt, 0) > chg_limit, false) AS acceleration, volume OR acceleration AS blacklisted
FROM compared
"""

PENDING_BLACKLIST_CHANGES = f"""
WITH {COMBINED_STATS}
SELECT role, party_id, cnt, s.blacklisted IS TRUE AS was_blacklisted, a.blacklisted,
       (s.chg_limit <> a.chg_limit OR s.max_limit <> a.max_limit) IS TRUE AS loses_limits, s.reason AS stored_reason
FROM ({NEXT_BATCH_AUDIT}) a LEFT JOIN stats s USING (role, party_id)
WHERE was_blacklisted <> a.blacklisted OR loses_limits
"""

RULE_PRECISION = f"""
WITH {STORED_PAYMENTS}, {BATCH_DAYS},
parties AS (
    SELECT role, unnest(['volume', 'acceleration', 'either']) AS rule,
           unnest([bool_or(cnt > 30), bool_or(tripled), bool_or(trips)]) AS caught, bool_or(abusive) AS abusive
    FROM days LEFT JOIN party_reviews USING (party_id) GROUP BY role, party_id)
SELECT role, rule, count(*) FILTER (caught) AS caught_parties, count(abusive) FILTER (caught) AS reviewed_parties,
       count(*) FILTER (caught AND abusive) AS abusive_parties,
       abusive_parties / nullif(reviewed_parties, 0) AS precision,
       abusive_parties / nullif(count(*) FILTER (abusive), 0) AS recall
FROM parties GROUP BY role, rule
"""

SOURCE_HEALTH = f"""
WITH {PARSED_MESSAGES},
sent AS (SELECT s[1] AS source, fault,
                date_diff('microsecond', {PARSE_TIMESTAMP.format(text="s[2]")}, parsed.arrived_at) / 1e6 AS seconds
         FROM fields JOIN parsed USING (msg_id))
SELECT source, count(*) AS messages, count(fault) AS malformed, count(*) - count(seconds) AS unstamped,
       avg(seconds) AS mean_delivery_seconds, max(seconds) AS longest_delivery_seconds
FROM sent GROUP BY source
"""

EXPLAINED_REASONS = rf"""
WITH {COMBINED_STATS},
texts AS (
    SELECT role, party_id, string_split(reason[2:-2], ',') AS f,
           regexp_full_match(
               reason, '\[(true|false),volume(,\d{{1,9}}){{3}},acceleration(,\d{{1,9}}){{2}},\d+(\.\d+)?\]'
           ) AS long_form,
           regexp_full_match(reason, '\[(true|false),volume(,\d{{1,9}}){{2}},new_(from|to)_party\]') AS short_form
    FROM stats WHERE blacklisted),
numbers AS (
    SELECT role, party_id,
           CASE WHEN long_form THEN f[4] WHEN short_form THEN f[3] END::bigint AS cnt,
           CASE WHEN long_form THEN f[5] WHEN short_form THEN f[4] END::bigint AS max_limit,
           if(long_form, f[3], NULL)::bigint AS old_max_cnt, if(long_form, f[8], NULL)::bigint AS old_last_cnt,
           if(long_form, f[9], NULL)::double AS chg_limit,
           cnt > max_limit OR old_max_cnt > max_limit AS volume,
           old_last_cnt > 0 AND cnt / old_last_cnt > chg_limit AS acceleration
    FROM texts)
SELECT role, party_id,
       CASE WHEN cnt IS NULL THEN 'unreadable' WHEN volume AND acceleration THEN 'both' WHEN volume THEN 'volume'
            WHEN acceleration THEN 'acceleration' ELSE 'neither' END AS rule,
       cnt, max_limit, old_max_cnt, old_last_cnt, chg_limit
FROM numbers
"""

RULE_HISTORY = f"""
WITH {STORED_PAYMENTS}, {BATCH_DAYS}
SELECT role, party_id, day, cnt, prev_day, prev_cnt, running_max, running_max > 30 AS volume, tripled AS acceleration
FROM days
"""

REENTRY_DISAGREEMENTS = f"""
WITH RECURSIVE {STORED_PAYMENTS}, {DAILY_VERDICTS}
SELECT role, party_id, bool_or(trips) AS sticky, bool_or(is_last AND blacklisted) AS "reset",
       bool_or(is_last AND cnt > 30) AS sequential, count(*) FILTER (trips) AS trip_days, arg_max(cnt, n) AS last_cnt
FROM verdicts GROUP BY ALL HAVING sticky <> "reset" OR sticky <> sequential
"""

BLACKLIST_SPELLS = f"""
WITH RECURSIVE {STORED_PAYMENTS}, {DAILY_VERDICTS},
listed_days AS (
    SELECT v.*, (SELECT min(day) FROM verdicts c
                 WHERE c.role = v.role AND c.party_id = v.party_id AND c.day > v.day AND NOT c.blacklisted) AS cleared
    FROM verdicts v WHERE blacklisted)
SELECT role, party_id, min(day) + INTERVAL 1 DAY AS valid_from, cleared + INTERVAL 1 DAY AS valid_to,
       count(*) AS active_days, max(cnt) AS peak_cnt
FROM listed_days GROUP BY role, party_id, cleared
"""

POINT_IN_TIME_DECISIONS = f"""
WITH RECURSIVE {STORED_PAYMENTS}, {DAILY_VERDICTS},
flags AS (
    SELECT tx_id, role, arg_max(blacklisted, v.day) AS flag
    FROM sightings s JOIN verdicts v USING (role, party_id) WHERE v.day < s.day GROUP BY ALL)
SELECT tx.tx_id, s.flag IS TRUE AS from_blacklisted, r.flag IS TRUE AS to_blacklisted,
       s.flag IS NULL OR r.flag IS NULL AS "unknown", from_blacklisted OR to_blacklisted AS denied,
       (from_blacklisted OR to_blacklisted) <> (tx.denied IS TRUE) AS changed
FROM tx
LEFT JOIN flags s ON s.tx_id = tx.tx_id AND s.role = 'from'
LEFT JOIN flags r ON r.tx_id = tx.tx_id AND r.role = 'to'
WHERE tx_dt IS NOT NULL
"""

LIMIT_SWEEP = f"""
WITH {STORED_PAYMENTS}, {BATCH_DAYS}, {BOTH_ROLES},
grid AS (FROM roles, unnest([10, 20, 30, 50, 100]) m(max_limit), unnest([2, 3, 5, 10]) c(chg_limit)),
tried AS (
    SELECT *, min(day) FILTER (cnt > max_limit OR cnt > chg_limit * prev_cnt)
                  OVER (PARTITION BY role, party_id, max_limit, chg_limit) AS caught_on
    FROM grid LEFT JOIN days USING (role))
SELECT role, max_limit, chg_limit, count(DISTINCT party_id) AS parties,
       count(*) FILTER (day = caught_on) AS caught_parties,
       coalesce(sum(cnt) FILTER (day > caught_on), 0)::bigint AS later_payments
FROM tried GROUP BY ALL
"""

BATCH_FREQUENCY_SWEEP = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {BOTH_ROLES},
grid AS (FROM roles, unnest([5, 60, 360, 1440]) i(interval_minutes)),
breached AS (SELECT role, party_id, day, tx_dt AS occurred FROM sightings WHERE day IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY role, party_id, day ORDER BY tx_dt) = 31),
caught AS (
    SELECT *, time_bucket(to_minutes(interval_minutes), occurred) + to_minutes(interval_minutes) AS caught_at
    FROM breached JOIN grid USING (role)),
leaks AS (
    SELECT role, party_id, day, interval_minutes, date_diff('microsecond', occurred, caught_at) / 1e6 AS delay,
           count(*) - 30 AS leaked
    FROM caught JOIN sightings USING (role, party_id, day) WHERE tx_dt < caught_at GROUP BY ALL)
SELECT role, interval_minutes, count(party_id) AS breaches, coalesce(sum(leaked), 0)::bigint AS leaked_cnt,
       avg(delay) AS mean_delay_seconds
FROM grid LEFT JOIN leaks USING (role, interval_minutes) GROUP BY ALL
"""

LEAKED_PAYMENTS = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS}
SELECT tx_id, role, party_id, tx_dt,
       row_number() OVER (PARTITION BY role, party_id, day ORDER BY tx_dt, tx_id) AS ordinal,
       coalesce(stats.max_limit, 30) AS max_limit
FROM sightings LEFT JOIN stats USING (role, party_id) WHERE day IS NOT NULL
QUALIFY ordinal > coalesce(stats.max_limit, 30) AND denied IS NOT TRUE
"""

ROLLING_DAY_BREACHES = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE},
rolling AS (
    SELECT role, party_id, tx_dt, count(*) OVER (PARTITION BY role, party_id, day) AS day_cnt,
           count(*) OVER (PARTITION BY role, party_id ORDER BY epoch_us(tx_dt)
                          RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS cnt
    FROM sightings WHERE day IS NOT NULL)
SELECT role, party_id, max(cnt) AS peak_cnt, first(tx_dt ORDER BY cnt DESC, tx_dt) AS peak_at,
       max(day_cnt) AS max_day_cnt, max(day_cnt) <= 30 AS evaded
FROM rolling GROUP BY ALL HAVING peak_cnt > 30
"""

FAILED_QUALITY_CHECKS = """
WITH failures(check_name, failed_rows) AS (
    SELECT 'undated', count(*) FROM tx WHERE tx_dt IS NULL
    UNION ALL SELECT 'missing_party', count(*) FROM tx
        WHERE coalesce(from_party_id, '') = '' OR coalesce(to_party_id, '') = ''
    UNION ALL SELECT 'self_payment', count(*) FROM tx WHERE from_party_id <> '' AND from_party_id = to_party_id
    UNION ALL SELECT 'unregistered_party', count(*) FROM tx
        WHERE (from_party_id <> '' AND from_party_id NOT IN (SELECT party_id FROM party))
           OR (to_party_id <> '' AND to_party_id NOT IN (SELECT party_id FROM party))
    UNION ALL SELECT 'missing_decision', count(*) FROM tx WHERE denied IS NULL OR reason IS NULL
    UNION ALL SELECT 'decision_mismatch', count(*) FROM tx
        WHERE denied <> (reason IN ('from party is blacklisted', 'to party is blacklisted',
                                    'both parties are blacklisted'))
    UNION ALL SELECT 'line_break_in_name', count(*) FROM tx
        WHERE regexp_matches(concat(from_party_name, to_party_name), '[\\r\\n]'))
SELECT *, (SELECT count(*) FROM tx) AS total_rows FROM failures
"""

_COMPLETED_RUNS = "runs AS (FROM ops_batch WHERE COLUMNS('_dt$') IS NOT NULL)"

ROWS_MISSED_BY_BATCHES = f"""
WITH {_COMPLETED_RUNS}
SELECT tx_id, tx_dt, written_at,
       CASE WHEN tx_dt IS NULL THEN 'undated'
            WHEN EXISTS (FROM runs WHERE tx_dt > batch_start_dt AND tx_dt < batch_end_dt) THEN 'late'
            WHEN EXISTS (FROM runs WHERE tx_dt IN (batch_start_dt, batch_end_dt)) THEN 'boundary'
            ELSE 'uncovered' END AS cause
FROM tx
WHERE (tx_dt IS NULL OR tx_dt <= (SELECT max(batch_end_dt) FROM runs))
  AND NOT EXISTS (FROM runs WHERE tx_dt > batch_start_dt AND tx_dt < batch_end_dt AND written_at <= process_start_dt)
"""

LATE_ROW_CORRECTIONS = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {_COMPLETED_RUNS},
windows AS (SELECT batch_start_dt, batch_end_dt, max(process_start_dt) AS read_at FROM runs GROUP BY ALL),
counts AS (
    SELECT batch_start_dt, batch_end_dt, role, party_id, count(*) FILTER (written_at <= read_at) AS seen_cnt,
           count(*) AS full_cnt
    FROM windows JOIN sightings ON tx_dt > batch_start_dt AND tx_dt < batch_end_dt GROUP BY ALL)
SELECT *, full_cnt > 30 AND seen_cnt <= 30 AS missed_breach FROM counts WHERE seen_cnt <> full_cnt
"""

STATS_FINDINGS = f"""
WITH {NEXT_WINDOW}, payments AS (SELECT tx.* FROM tx, next_window WHERE tx_dt < opens), {BATCH_DAYS}, {COMBINED_STATS}
SELECT role, party_id,
       CASE WHEN stats.role IS NULL THEN 'missing_row' WHEN day IS NULL THEN 'no_history'
            WHEN last_cnt IS DISTINCT FROM cnt THEN 'count_differs' END AS finding,
       day AS last_day, cnt AS recount, last_cnt::bigint AS stored_cnt
FROM (FROM days WHERE is_last) FULL JOIN stats USING (role, party_id) WHERE finding IS NOT NULL
"""

COUNTER_DRIFT = """
WITH stored AS (SELECT *, if(denied, 'denied', 'approved') AS id FROM tx WHERE reason IS DISTINCT FROM 'passthru')
SELECT id, coalesce(max(cnt), 0) AS counter, count(tx_id) AS stored_rows,
       count(DISTINCT (tx_dt, from_party_id, to_party_id)) FILTER (tx_id IS NOT NULL) AS distinct_payments,
       counter - stored_rows AS drift
FROM unnest(['approved', 'denied']) t(id) LEFT JOIN ops_tx_cnt USING (id) LEFT JOIN stored USING (id) GROUP BY id
"""

PARTY_PROFILES = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS},
everyone AS (SELECT party_id FROM sightings UNION SELECT party_id FROM party UNION SELECT party_id FROM stats)
SELECT party_id, party.party_name, count(*) FILTER (role = 'from') AS sent_cnt,
       count(*) FILTER (role = 'to') AS received_cnt,
       count(DISTINCT other_id) FILTER (other_id NOT IN ('', party_id)) AS counterparties,
       count(DISTINCT day) AS active_days, min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt,
       s.blacklisted AS from_blacklisted, r.blacklisted AS to_blacklisted
FROM everyone LEFT JOIN party USING (party_id) LEFT JOIN sightings USING (party_id)
LEFT JOIN from_party_stats s ON s.from_party_id = party_id
LEFT JOIN to_party_stats r ON r.to_party_id = party_id
WHERE party_id <> '' GROUP BY ALL
"""

NAME_HISTORY = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE},
named AS (SELECT party_id, rtrim(party_name, chr(13) || chr(10)) AS party_name, tx_dt FROM sightings)
SELECT party_id, party_name, count(*) AS sightings, min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt,
       row_number() OVER (PARTITION BY party_id ORDER BY max(tx_dt) DESC, party_name DESC) = 1 AS is_latest
FROM named WHERE party_name <> '' AND tx_dt IS NOT NULL GROUP BY party_id, party_name
"""

VOLUME_DISTRIBUTION = f"""
WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS}
SELECT role, cnt, count(*) AS party_days, count(DISTINCT party_id) AS parties, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY role ORDER BY cnt) AS share FROM counts) GROUP BY ALL
"""

TOP_PARTIES_PER_DAY = f"""
WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS}
SELECT role, day, (row_number() OVER (PARTITION BY role, day ORDER BY cnt DESC, party_id))::int AS position, party_id,
       party_name, cnt, cnt / sum(cnt) OVER (PARTITION BY role, day) AS share
FROM counts LEFT JOIN party USING (party_id) QUALIFY position <= 10
"""

DECISION_ROLLUP = """
SELECT ['day_reason', 'day', 'reason', 'total'][grouping(day, reason) + 1] AS level, day, reason, count(*) AS tx_cnt,
       count(*) FILTER (denied IS NOT TRUE) AS approved_cnt, count(*) FILTER (denied) AS denied_cnt,
       denied_cnt / tx_cnt AS denial_rate
FROM (SELECT *, tx_dt::date AS day FROM tx) GROUP BY CUBE (day, reason) HAVING tx_cnt > 0
"""

DENIAL_IMPACT = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS}
SELECT role, party_id, count(*) AS denied_cnt,
       count(DISTINCT other_id) FILTER (other_id NOT IN ('', party_id)) AS counterparties,
       min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt, blacklisted IS TRUE AS still_blacklisted
FROM sightings s LEFT JOIN stats USING (role, party_id)
WHERE denied AND s.reason IN (role || ' party is blacklisted', 'both parties are blacklisted') GROUP BY ALL
"""
