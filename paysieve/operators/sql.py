"""DuckDB common table expressions (CTEs) shared by the other packages' SQL statements.

Each package's `sql` module holds reference implementations of its queries, written for clarity rather than scale. The
tests compare the Spark results against them.
"""

# Parses `text` as a timestamp, returning NULL if it is invalid.
PARSE_TIMESTAMP = """
    CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z')
              AND {text} NOT LIKE '0000%'
         THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"""

_PAYMENT_FIELDS = f"""
    {PARSE_TIMESTAMP.format(text="f[-5]")} AS tx_dt, f[-4] AS from_party_id, f[-3] AS from_party_name, f[-2] AS to_party_id,
    f[-1] AS to_party_name,
    CASE WHEN f IS NULL THEN 'bad_field_count' WHEN tx_dt IS NULL THEN 'bad_timestamp'
         WHEN '' IN (from_party_id, to_party_id) THEN 'missing_party' END AS fault"""

# `parsed` holds every message or line with its fields and error code; `payments` holds only the valid records.
PARSED_MESSAGES = f"""
fields AS (SELECT *, string_split(rtrim(payload, chr(13) || chr(10)), ';') AS s, if(len(s) = 7, s, NULL) AS f
           FROM tx_messages),
parsed AS (SELECT msg_id, topic_partition, arrived_at, payload, {_PAYMENT_FIELDS} FROM fields),
payments AS (SELECT * FROM parsed WHERE fault IS NULL)"""

PARSED_LINES = f"""
fields AS (SELECT *, string_split(rtrim(line, chr(13) || chr(10)), ';') AS s, if(len(s) = 5, s, NULL) AS f
           FROM tx_lines),
parsed AS (SELECT file_name, line, {_PAYMENT_FIELDS} FROM fields),
payments AS (SELECT * FROM parsed WHERE fault IS NULL)"""

STORED_PAYMENTS = "payments AS (SELECT * FROM tx)"

# Unpivots `payments` to one row per payment and role.
PAYMENTS_BY_ROLE = """
sightings AS (
    SELECT 'from' AS role, from_party_id AS party_id, from_party_name AS party_name, to_party_id AS other_id,
           tx_dt::date AS day, * FROM payments WHERE from_party_id <> ''
    UNION ALL
    SELECT 'to', to_party_id, to_party_name, from_party_id, tx_dt::date, * FROM payments WHERE to_party_id <> '')"""

CALENDAR_COUNTS = f"""{PAYMENTS_BY_ROLE},
counts AS (SELECT role, party_id, day, count(*) AS cnt FROM sightings WHERE day IS NOT NULL GROUP BY ALL)"""

# `days` holds the daily counts excluding midnight payments, numbered per party and with the default rules applied.
BATCH_DAYS = f"""{PAYMENTS_BY_ROLE},
counts AS (SELECT role, party_id, day, count(*) AS cnt FROM sightings WHERE tx_dt > day::timestamp GROUP BY ALL),
days AS (
    SELECT *, row_number() OVER w AS n, n = count(*) OVER (PARTITION BY role, party_id) AS is_last,
           lag(day) OVER w AS prev_day, lag(cnt) OVER w AS prev_cnt, max(cnt) OVER w AS running_max,
           coalesce(cnt > 3 * prev_cnt, false) AS tripled, cnt > 30 OR tripled AS trips
    FROM counts WINDOW w AS (PARTITION BY role, party_id ORDER BY day))"""

# `verdicts` evaluates each party's `days` in order, one batch at a time. Requires WITH RECURSIVE.
DAILY_VERDICTS = f"""{BATCH_DAYS},
verdicts AS (
    SELECT *, cnt > 30 AS blacklisted, cnt AS max_cnt FROM days WHERE n = 1
    UNION ALL
    SELECT d.*, d.cnt > 30 OR (NOT v.blacklisted AND d.tripled), if(v.blacklisted, d.cnt, greatest(v.max_cnt, d.cnt))
    FROM verdicts v JOIN days d ON d.role = v.role AND d.party_id = v.party_id AND d.n = v.n + 1)"""

COMBINED_STATS = """
stats AS (
    SELECT 'from' AS role, from_party_id AS party_id, * EXCLUDE (from_party_id) FROM from_party_stats
    UNION ALL
    SELECT 'to', * FROM to_party_stats),
listed AS (SELECT DISTINCT party_id FROM stats WHERE blacklisted)"""

BOTH_ROLES = "roles(role) AS (VALUES ('from'), ('to'))"

NEXT_WINDOW = """
next_window AS (
    SELECT coalesce(max(batch_end_dt), date_trunc('second', now() AT TIME ZONE 'UTC') - INTERVAL 1 DAY) AS opens,
           opens + INTERVAL 1 DAY AS closes
    FROM ops_batch WHERE process_end_dt IS NOT NULL)"""

# Valid messages with the screening result of the baseline per-role lookup.
SCREENED_MESSAGES = f"""{PARSED_MESSAGES},
screened AS (
    SELECT p.*, coalesce(s.blacklisted, false) AS from_stored, coalesce(r.blacklisted, false) AS to_stored,
           from_stored OR to_stored AS denied, s.from_party_id IS NULL OR r.to_party_id IS NULL AS first_seen
    FROM payments p
    LEFT JOIN from_party_stats s ON s.from_party_id = p.from_party_id
    LEFT JOIN to_party_stats r ON r.to_party_id = p.to_party_id)"""
