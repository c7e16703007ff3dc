"""DuckDB reference queries for model outputs that can be checked exactly. The rest is tested on held-out data."""

from paysieve.operators.sql import (
    BATCH_DAYS,
    CALENDAR_COUNTS,
    PAYMENTS_BY_ROLE,
    STORED_PAYMENTS,
)

VOLUME_ANOMALIES = f"""
WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS}
SELECT *,
       sum(cnt) OVER (PARTITION BY role, party_id) * sum(cnt) OVER (PARTITION BY role, day)
           / sum(cnt) OVER (PARTITION BY role) AS expected,
       (cnt - expected) / sqrt(expected) AS residual, cnt <= 30 AS under_limit
FROM counts QUALIFY cnt >= 5 AND residual > 4
"""

PARTY_LABELS = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}
SELECT party_id, bool_or(abusive) AS label, coalesce(min(reviewed_at) >= '2023-04-24', false) AS held_out
FROM (SELECT DISTINCT party_id FROM sightings) LEFT JOIN party_reviews USING (party_id) GROUP BY party_id
"""

HELD_OUT_TRIPS = f"""
WITH {STORED_PAYMENTS}, {BATCH_DAYS}
SELECT role, party_id, bool_or(trips AND day BETWEEN '2023-03-29' AND '2023-04-04') AS tripped
FROM days GROUP BY ALL HAVING min(day) < '2023-03-29'
"""

DAILY_COUNTS = f"WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS} FROM counts"

PARTY_ACTIVITY = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}
SELECT party_id, count(*) FILTER (role = 'from') AS sent_cnt, count(*) FILTER (role = 'to') AS received_cnt,
       count(DISTINCT other_id) AS counterparties, count(DISTINCT day) AS active_days
FROM sightings WHERE other_id NOT IN ('', party_id) GROUP BY ALL
"""
