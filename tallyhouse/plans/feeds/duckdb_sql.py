"""The feed queries stated a second time, in DuckDB's SQL, for the tests to compare with.

Each constant is named after its query and reads the tables of a data folder as views.
"""

from tallyhouse.plans.daily.duckdb_sql import DAILY_STATS_GAPS
from tallyhouse.schemas import COUNTERS

_COUNTERS = ", ".join(COUNTERS)
_REQUIRED = ", ".join(f"'{key}'" for key in ("txn_date", "update_date", *COUNTERS))
_VALUES = f"source_id, txn_date, {_COUNTERS}, updated_dt, data_updated_dt"
_JSON_TYPE = """CASE WHEN kind = 'VARCHAR' THEN 'string'
    WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END"""
_NEXT_ID = "(SELECT coalesce(max(id), 0) FROM daily_stats) + row_number() OVER (ORDER BY payload_id, pos)"

# DuckDB's JSON parser also takes trailing commas, NaN and Infinity, so those are looked for outside strings.
PARSED_PAYLOADS = rf"""
shaped AS MATERIALIZED (
    SELECT *,
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN NOT json_valid(body) OR regexp_matches(
                 regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN 'not_json'
             WHEN json_type(body) = 'ARRAY' THEN 'array' ELSE 'not_array' END AS shape,
        CASE WHEN shape = 'array' THEN json_extract(body, '$[*]') END AS items
    FROM feed_payloads
),
elements AS MATERIALIZED (
    SELECT *, coalesce(json_type(element) = 'OBJECT', false) AS is_object
    FROM (SELECT payload_id, source_id, fetched_at, unnest(items) AS element,
                 (generate_subscripts(items, 1) - 1)::INT AS pos FROM shaped)
),
fields AS MATERIALIZED (
    FROM (
        SELECT payload_id, pos, source_id, fetched_at, unnest(json_keys(element)) AS field_name,
               unnest(json_extract_string(element, '$.*')) AS text, unnest(json_type(element, '$.*')) AS kind,
               generate_subscripts(json_keys(element), 1) AS place
        FROM elements WHERE is_object
    ) QUALIFY place = max(place) OVER (PARTITION BY payload_id, pos, field_name)
),
converted AS MATERIALIZED (
    SELECT payload_id, pos, field_name, kind, length(text) > 10 AS is_longer,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             THEN coalesce(round(TRY_CAST(text AS DOUBLE)), 'inf') END AS number,
        CASE WHEN regexp_matches(text, '^\d{{4}}-\d\d-\d\d') AND text NOT LIKE '0000%'
             THEN TRY_CAST(text[:10] AS DATE) END AS day,
        CASE WHEN regexp_full_match(
                text[11:], '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
             THEN timezone('UTC', day + coalesce(TRY_CAST(nullif(text[12:19], '') AS TIME), TIME '00:00')
                  - to_minutes(IF(text[20] = '-', -1, 1)
                      * coalesce(60 * TRY_CAST(text[21:22] AS INT) + TRY_CAST(text[24:25] AS INT), 0)))
             END AS instant
    FROM (SELECT payload_id, pos, unnest([{_REQUIRED}]) AS field_name FROM elements WHERE is_object)
    LEFT JOIN fields USING (payload_id, pos, field_name)
),
faults AS MATERIALIZED (
    SELECT payload_id, pos, field_name,
        CASE WHEN kind IS NULL THEN 'missing'
             WHEN kind = 'NULL' THEN IF(field_name IN ('txn_date', 'update_date'), 'null', NULL)
             WHEN field_name = 'txn_date' THEN IF(day IS NULL OR is_longer, 'malformed', NULL)
             WHEN field_name = 'update_date' THEN IF(instant IS NULL, 'malformed', NULL)
             WHEN number IS NULL THEN 'malformed'
             WHEN number NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS problem
    FROM converted WHERE problem IS NOT NULL
    UNION ALL SELECT payload_id, pos, '*', 'not_object' FROM elements WHERE NOT is_object
),
valid AS MATERIALIZED (
    SELECT payload_id, pos, max(day) FILTER (field_name = 'txn_date') AS txn_date,
           {", ".join(f"(max(number) FILTER (field_name = '{name}'))::INT AS {name}" for name in COUNTERS)},
           max(instant) FILTER (field_name = 'update_date') AS updated_dt
    FROM converted ANTI JOIN faults USING (payload_id, pos) GROUP BY payload_id, pos
),
records AS (
    SELECT valid.*, source_id, fetched_at AS data_updated_dt FROM valid JOIN feed_payloads USING (payload_id)
),
accepted AS (FROM records ANTI JOIN faults USING (payload_id))"""

FEED_LOAD_ALL = f"""
WITH {PARSED_PAYLOADS} FROM daily_stats UNION ALL SELECT {_NEXT_ID}, {_VALUES} FROM accepted
"""

FEED_LOAD_FIRST = f"""
WITH {PARSED_PAYLOADS} FROM daily_stats UNION ALL SELECT {_NEXT_ID}, {_VALUES} FROM records WHERE pos = 0
"""

FEED_ROWS_APPENDED = f"""
WITH {PARSED_PAYLOADS} SELECT payload_id, pos, {_NEXT_ID} AS id, {_VALUES} FROM accepted
"""

FEED_LOAD_NEW_ONLY = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, pos, {_VALUES} FROM accepted ANTI JOIN daily_stats USING (source_id, txn_date, updated_dt)
QUALIFY row_number() OVER (PARTITION BY source_id, txn_date, updated_dt ORDER BY payload_id, pos) = 1
"""

FEED_LOAD_QUARANTINE = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, pos, IF(txn_date IS NULL, 'quarantined', 'loaded') AS outcome, {_VALUES}
FROM (
    SELECT payload_id, pos, source_id, fetched_at AS data_updated_dt FROM elements
    UNION ALL SELECT payload_id, -1, source_id, fetched_at FROM shaped WHERE shape <> 'array'
) LEFT JOIN valid USING (payload_id, pos)
"""

FEED_MERGE_LATEST = f"""
WITH {PARSED_PAYLOADS}
SELECT {_VALUES}, IF(id IS NULL, 'feed', 'stored') AS origin
FROM (FROM daily_stats UNION ALL BY NAME FROM accepted)
QUALIFY row_number() OVER (
    PARTITION BY source_id, txn_date ORDER BY updated_dt DESC, origin, payload_id DESC, pos DESC, id DESC) = 1
"""

FEED_PAYLOAD_VERDICTS = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, shape, len(items)::INT AS elements,
       IF(shape = 'array', coalesce(sound, 0), NULL)::INT AS valid_elements,
       IF(first_sound = 0, 1, NULL) AS first_load_rows,
       IF(valid_elements = elements, elements, NULL) AS all_load_rows
FROM shaped
LEFT JOIN (SELECT payload_id, count(*) AS sound, min(pos) AS first_sound FROM valid GROUP BY ALL)
    USING (payload_id)
"""

FEED_FIELD_VIOLATIONS = f"WITH {PARSED_PAYLOADS} FROM faults"

FEED_REPORT_CONFLICTS = f"""
WITH {PARSED_PAYLOADS}
SELECT source_id, txn_date, updated_dt, count(DISTINCT figures) AS variants,
       count(DISTINCT figures) FILTER (id IS NOT NULL) AS stored_variants, max(payload_id) AS last_payload_id
FROM (SELECT *, ({_COUNTERS}) AS figures FROM (FROM daily_stats UNION ALL BY NAME FROM records))
GROUP BY 1, 2, 3 HAVING variants > 1 AND variants > stored_variants
"""

FEED_GAP_COVERAGE = f"""
WITH {PARSED_PAYLOADS}
SELECT * EXCLUDE (still_open),
       (SELECT count(DISTINCT txn_date) FROM records
        WHERE source_id = gap.source_id AND txn_date BETWEEN gap_start AND gap_end)::INT AS days_offered
FROM ({DAILY_STATS_GAPS}) gap
"""

FEED_SCHEMA_DRIFT = f"""
WITH {PARSED_PAYLOADS}
SELECT source_id, field_name, {_JSON_TYPE} AS json_type,
       count(*) AS elements, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field_name IN ({_REQUIRED}) AS expected
FROM fields GROUP BY ALL
"""

FEED_RAW_LANDING = """
SELECT payload_id, source_id, fetched_at, timezone('UTC', fetched_at)::DATE AS fetch_date, http_status, body,
       strlen(body) AS body_bytes
FROM feed_payloads
"""

FEED_SOURCE_FRESHNESS = """
SELECT *, coalesce(
    epoch_us((SELECT max(fetched_at) FROM feed_payloads)) - epoch_us(last_success) > 48 * 3600e6, true) AS stale
FROM (
    SELECT s.source_id, count(payload_id) AS fetches,
           count(payload_id) FILTER (http_status IS DISTINCT FROM 200) AS failures,
           max(fetched_at) FILTER (http_status = 200) AS last_success,
           (SELECT max(txn_date) FROM daily_stats d WHERE d.source_id = s.source_id) AS newest_stored_date
    FROM feed_sources s LEFT JOIN feed_payloads USING (source_id) GROUP BY s.source_id
)
"""

FEED_OUTAGES = """
WITH log AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER fetches AS successes,
           lead(fetched_at) OVER fetches AS next_at, row_number() OVER fetches AS place
    FROM feed_payloads WINDOW fetches AS (PARTITION BY source_id ORDER BY fetched_at, payload_id)
)
SELECT arg_min(payload_id, place) AS first_payload_id, source_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failures, arg_max_null(next_at, place) AS recovered_at
FROM log WHERE http_status IS DISTINCT FROM 200 GROUP BY source_id, successes
"""

FEED_BODY_SHAPES = f"WITH {PARSED_PAYLOADS} SELECT payload_id, shape FROM shaped"

FEED_ELEMENT_TYPES = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, pos, {_JSON_TYPE} AS json_type
FROM (SELECT *, coalesce(json_type(element), 'NULL') AS kind FROM elements)
"""

FEED_MISSING_KEYS = f"""
WITH {PARSED_PAYLOADS} SELECT payload_id, pos, field_name FROM faults WHERE problem = 'missing'
"""


def _field_value_counts_sql(value: str, field_names: str) -> str:
    return f"""
WITH {PARSED_PAYLOADS}
SELECT field_name, {value} AS value, count(*) AS fields
FROM converted WHERE kind <> 'NULL' AND field_name {field_names} GROUP BY ALL
"""


FEED_COUNTER_READINGS = _field_value_counts_sql(
    "TRY_CAST(number AS INT)", "NOT IN ('txn_date', 'update_date')"
)
FEED_DATE_READINGS = _field_value_counts_sql("IF(is_longer, NULL, day)", "= 'txn_date'")
FEED_TIME_READINGS = _field_value_counts_sql("instant", "= 'update_date'")

FEED_VALID_RECORDS = (
    f"WITH {PARSED_PAYLOADS} SELECT payload_id, pos, {_VALUES} FROM records"
)
FEED_FIRST_RECORDS = f"{FEED_VALID_RECORDS} WHERE pos = 0"
FEED_RECORD_IDS = f"SELECT payload_id, pos, id FROM ({FEED_ROWS_APPENDED})"
