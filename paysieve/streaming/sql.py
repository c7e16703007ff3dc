"""DuckDB reference queries for each streaming job's output once all messages have arrived, excluding random IDs."""

from paysieve.operators.sql import (
    COMBINED_STATS,
    CALENDAR_COUNTS,
    PARSED_MESSAGES,
    SCREENED_MESSAGES,
    PAYMENTS_BY_ROLE,
)

_PAYMENT = "tx_dt, from_party_id, from_party_name, to_party_id, to_party_name"

_REASON = """
    CASE WHEN sender AND receiver THEN 'both parties are blacklisted' WHEN sender THEN 'from party is blacklisted'
         WHEN receiver THEN 'to party is blacklisted' ELSE 'neither party is blacklisted' END"""

UNSCREENED_PAYMENTS = f"""
WITH {PARSED_MESSAGES}
SELECT msg_id, {_PAYMENT}, false AS denied, 'passthru' AS reason FROM payments
"""

MALFORMED_MESSAGES = f"""
WITH {PARSED_MESSAGES}
SELECT msg_id, fault AS reason, payload, {_PAYMENT} FROM parsed WHERE fault IS NOT NULL
"""

SCREENED_PAYMENTS = f"""
WITH {SCREENED_MESSAGES}
SELECT msg_id, {_PAYMENT}, denied, {_REASON} AS reason, first_seen
FROM (SELECT *, from_stored AS sender, to_stored AS receiver FROM screened)
"""

COUNTERS_AFTER_SCREENING = f"""
WITH {SCREENED_MESSAGES},
additions AS (
    SELECT 'approved' AS id, count(*) AS added FROM screened WHERE NOT denied
    UNION ALL SELECT 'denied', count(*) FROM screened WHERE denied
    UNION ALL SELECT 'unknown', count(*) FROM screened WHERE first_seen)
SELECT id, coalesce(a.added, 0) AS added, coalesce(c.cnt, 0) + coalesce(a.added, 0) AS cnt
FROM additions a FULL JOIN ops_tx_cnt c USING (id)
"""

ANY_ROLE_DECISIONS = f"""
WITH {SCREENED_MESSAGES}, {COMBINED_STATS}
SELECT msg_id, sender OR receiver AS denied, {_REASON} AS reason, (sender OR receiver) AND NOT plain AS cross_role
FROM (SELECT msg_id, denied AS plain, from_party_id IN (FROM listed) AS sender, to_party_id IN (FROM listed) AS receiver
      FROM screened)
"""

LIVE_FLAG_DECISIONS = f"""
WITH {SCREENED_MESSAGES}, {PAYMENTS_BY_ROLE},
edited AS (
    SELECT msg_id, role, last(e.blacklisted ORDER BY edited_at, edit_id) AS flag
    FROM sightings s JOIN stats_edits e ON e.party_role = s.role AND e.party_id = s.party_id
    WHERE e.blacklisted IS NOT NULL AND edited_at <= arrived_at GROUP BY ALL)
SELECT m.msg_id, coalesce(s.flag, from_stored) AS from_blacklisted, coalesce(r.flag, to_stored) AS to_blacklisted,
       from_blacklisted OR to_blacklisted AS denied, (from_blacklisted OR to_blacklisted) <> m.denied AS changed
FROM screened m
LEFT JOIN edited s ON s.msg_id = m.msg_id AND s.role = 'from'
LEFT JOIN edited r ON r.msg_id = m.msg_id AND r.role = 'to'
"""

MESSAGES_PER_INTERVAL = f"""
WITH {PARSED_MESSAGES}
SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS interval_start, count(*) AS messages,
       count(*) FILTER (fault IS NULL) AS valid_messages, max(tx_dt) FILTER (fault IS NULL) AS latest_tx_dt
FROM parsed GROUP BY ALL
"""

PARTIES_WITHOUT_STATS = f"""
WITH {PARSED_MESSAGES}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS}
SELECT role, party_id, count(*) AS messages, first(msg_id ORDER BY arrived_at, msg_id) AS first_msg_id,
       min(tx_dt) AS first_tx_dt, party_id IN (SELECT party_id FROM party) AS registered
FROM sightings ANTI JOIN stats USING (role, party_id) GROUP BY role, party_id
"""

EXACT_MESSAGE_COUNTS = f"""
WITH {PARSED_MESSAGES}, {PAYMENTS_BY_ROLE}
SELECT role, party_id, count(*) AS cnt, (SELECT count(*) FROM payments) AS total FROM sightings GROUP BY role, party_id
"""

DAYS_OVER_LIMIT = f"""
WITH {PARSED_MESSAGES}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS},
running AS (
    SELECT role, party_id, day, tx_dt, coalesce(max_limit, 30) AS max_limit,
           count(*) OVER (PARTITION BY role, party_id, day ORDER BY tx_dt) AS so_far
    FROM sightings LEFT JOIN stats USING (role, party_id))
SELECT role, party_id, day, count(*) AS cnt, max_limit, min(tx_dt) FILTER (so_far > max_limit) AS breached_at
FROM running GROUP BY ALL HAVING cnt > max_limit
"""

SLIDING_DAYS_OVER_LIMIT = f"""
WITH {PARSED_MESSAGES}, {PAYMENTS_BY_ROLE},
windows AS (SELECT role, party_id, date_trunc('hour', tx_dt) - to_hours(h) AS window_start
            FROM sightings, range(24) t(h))
SELECT role, party_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS cnt
FROM windows GROUP BY ALL HAVING cnt > 30
"""

TRIPLED_DAYS = f"""
WITH {PARSED_MESSAGES}, {CALENDAR_COUNTS}
SELECT *, lag(day) OVER w AS prev_day, lag(cnt) OVER w AS prev_cnt
FROM counts WINDOW w AS (PARTITION BY role, party_id ORDER BY day) QUALIFY cnt > 3 * prev_cnt
"""

INLINE_LIMIT_DECISIONS = f"""
WITH {PARSED_MESSAGES}
SELECT msg_id,
       row_number() OVER (PARTITION BY from_party_id, tx_dt::date ORDER BY arrived_at, msg_id) AS from_ordinal,
       row_number() OVER (PARTITION BY to_party_id, tx_dt::date ORDER BY arrived_at, msg_id) AS to_ordinal,
       from_ordinal > coalesce(s.max_limit, 30) OR to_ordinal > coalesce(r.max_limit, 30) AS denied
FROM payments LEFT JOIN from_party_stats s USING (from_party_id) LEFT JOIN to_party_stats r USING (to_party_id)
"""

FIRST_ARRIVALS = f"""
WITH {PARSED_MESSAGES}
SELECT msg_id, arrived_at, tx_dt, from_party_id, to_party_id FROM payments
QUALIFY row_number() OVER (PARTITION BY {_PAYMENT} ORDER BY arrived_at, msg_id) = 1
"""

LATE_MESSAGES = f"""
WITH {PARSED_MESSAGES}
SELECT msg_id, topic_partition, tx_dt,
       max(tx_dt) OVER (PARTITION BY topic_partition ORDER BY arrived_at, msg_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress,
       date_diff('second', tx_dt, progress) AS late_seconds, progress::date > tx_dt::date AS day_passed
FROM payments QUALIFY late_seconds > 3600
"""

BURST_SESSIONS = f"""
WITH {PARSED_MESSAGES},
pauses AS (
    SELECT *, date_diff('second', lag(tx_dt) OVER (PARTITION BY from_party_id ORDER BY tx_dt), tx_dt) AS pause
    FROM payments),
sessions AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY from_party_id ORDER BY tx_dt) AS session FROM pauses)
SELECT from_party_id, min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt, count(*) AS cnt,
       count(DISTINCT to_party_id) AS receivers
FROM sessions GROUP BY from_party_id, session HAVING cnt >= 5
"""

FORWARDED_PAYMENTS = f"""
WITH {PARSED_MESSAGES}, transfers AS (SELECT * FROM payments WHERE from_party_id <> to_party_id)
SELECT o.msg_id, o.from_party_id AS party_id, o.tx_dt, count(*) AS incoming_cnt,
       min(date_diff('second', i.tx_dt, o.tx_dt)) AS gap_seconds
FROM transfers o JOIN transfers i ON i.to_party_id = o.from_party_id
WHERE date_diff('second', i.tx_dt, o.tx_dt) BETWEEN 1 AND 600 GROUP BY ALL
"""

RETAINED_TRANSACTIONS = f"""
WITH {SCREENED_MESSAGES},
stored AS (
    SELECT 'tx' AS origin, tx_id AS row_id, tx_dt, from_party_id, to_party_id, denied, written_at,
           if(ttl_seconds > 0, written_at + to_seconds(ttl_seconds), NULL) AS expires_at
    FROM tx
    UNION ALL
    SELECT 'stream', msg_id::varchar, tx_dt, from_party_id, to_party_id, denied, arrived_at,
           arrived_at + INTERVAL 1 HOUR
    FROM screened)
SELECT * FROM stored WHERE (expires_at <= (SELECT max(arrived_at) FROM tx_messages)) IS NOT TRUE
"""
