"""DuckDB reference queries for the exact values that the sketches estimate."""

from paysieve.operators.sql import (
    COMBINED_STATS,
    CALENDAR_COUNTS,
    PARSED_MESSAGES,
    PAYMENTS_BY_ROLE,
    STORED_PAYMENTS,
)

EXACT_ACTIVE_PARTIES = f"""
WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS},
days AS (SELECT tx_dt::date AS day, count(*) AS tx_cnt FROM tx WHERE tx_dt IS NOT NULL GROUP BY ALL)
SELECT d.day, tx_cnt,
       count(DISTINCT party_id) FILTER (c.day = d.day AND role = 'from') AS senders,
       count(DISTINCT party_id) FILTER (c.day = d.day AND role = 'to') AS receivers,
       count(DISTINCT party_id) FILTER (c.day = d.day) AS parties,
       count(DISTINCT party_id) FILTER (c.day >= d.day - 6) AS week_parties,
       count(DISTINCT party_id) AS total_parties
FROM days d LEFT JOIN counts c ON c.day <= d.day GROUP BY ALL
"""

EXACT_COUNTERPARTIES = f"""
WITH {STORED_PAYMENTS}, {PAYMENTS_BY_ROLE}
SELECT role, party_id, count(*) AS tx_cnt, count(DISTINCT other_id) AS counterparties
FROM sightings WHERE other_id NOT IN ('', party_id) GROUP BY ALL
"""

EXACT_PARTY_LOOKUP = f"""
WITH {PARSED_MESSAGES}, {PAYMENTS_BY_ROLE}, {COMBINED_STATS}
SELECT DISTINCT role, party_id, stats.role IS NOT NULL AS known, blacklisted IS TRUE AS blacklisted
FROM sightings LEFT JOIN stats USING (role, party_id)
"""

VOLUME_QUANTILES = f"""
WITH {STORED_PAYMENTS}, {CALENDAR_COUNTS},
days AS (SELECT role, day, count(*) AS parties, list(cnt ORDER BY cnt) AS volumes FROM counts GROUP BY ALL)
SELECT role, day, permille, parties, volumes[(parties * permille + 999) // 1000] AS estimate
FROM days, unnest([500, 900, 990, 999]) p(permille)
"""
