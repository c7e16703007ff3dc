"""DuckDB SQL equivalents of the graph analyses. Iterative algorithms are tested against plain Python instead."""

from paysieve.operators.sql import PARSED_MESSAGES

_DEALINGS = """
dealings AS (SELECT from_party_id AS a, to_party_id AS b, tx_dt, denied FROM tx WHERE a <> '' AND b <> '' AND a <> b)"""

PAYMENT_EDGES = f"""
WITH {_DEALINGS},
edges AS (SELECT a AS from_party_id, b AS to_party_id, count(*) AS tx_cnt, count(*) FILTER (denied) AS denied_cnt,
                 min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt
          FROM dealings GROUP BY ALL)
SELECT e.*, coalesce(back.tx_cnt, 0) AS reverse_cnt
FROM edges e LEFT JOIN edges back ON back.from_party_id = e.to_party_id AND back.to_party_id = e.from_party_id
"""

PAYMENT_RINGS = f"""
WITH {_DEALINGS}, transfers AS (SELECT DISTINCT a, b, tx_dt FROM dealings WHERE denied IS NOT TRUE)
SELECT x.a AS party_a, y.a AS party_b, z.a AS party_c, min(x.tx_dt) AS first_start, count(DISTINCT x.tx_dt) AS starts
FROM transfers x
JOIN transfers y ON y.a = x.b AND y.tx_dt > x.tx_dt AND y.tx_dt < x.tx_dt + INTERVAL 1 DAY
JOIN transfers z ON z.a = y.b AND z.b = x.a AND z.tx_dt > y.tx_dt AND z.tx_dt <= x.tx_dt + INTERVAL 1 DAY
GROUP BY ALL
"""

ACQUAINTANCE_OF_PARTIES = f"""
WITH {PARSED_MESSAGES}, {_DEALINGS},
circles AS (SELECT a, list(b) AS known FROM (SELECT a, b FROM dealings UNION SELECT b, a FROM dealings) GROUP BY a),
asked AS (
    SELECT msg_id, from_party_id = to_party_id AS same, list_contains(s.known, to_party_id) AS direct,
           if(same, 0, coalesce(len(list_intersect(s.known, r.known)), 0)) AS shared_cnt
    FROM payments LEFT JOIN circles s ON s.a = from_party_id LEFT JOIN circles r ON r.a = to_party_id)
SELECT msg_id,
       CASE WHEN same THEN 'self' WHEN direct THEN 'direct' WHEN shared_cnt > 0 THEN 'mutual' ELSE 'stranger' END
           AS relation,
       shared_cnt
FROM asked
"""
