"""DuckDB batch SQL equivalents of the streaming queries, used as expected results in tests.

Each constant is named after its query and reads the tables of a data folder as views.
"""

from tallyhouse.plans.daily.duckdb_sql import DAILY_STATS_CURRENT
from tallyhouse.plans.feeds.duckdb_sql import FEED_ROWS_APPENDED
from tallyhouse.plans.personnel.duckdb_sql import HR_WITH_ADVISORS
from tallyhouse.schemas import ATTRIBUTES

# The ids assume that payloads arrive together or in order; out-of-order arrival permutes their id ranges.
STREAM_FEED_INGEST = FEED_ROWS_APPENDED

STREAM_FEED_DISTINCT_BODIES = """
SELECT source_id, sha256(body) AS body_sha256, min(payload_id) AS first_payload_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches
FROM feed_payloads WHERE body IS NOT NULL GROUP BY source_id, body
"""

STREAM_FETCH_HEALTH = """
SELECT region_code, window_start, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, failures / fetches AS failure_rate,
       sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM (
    SELECT *, to_timestamp((floor(epoch(fetched_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM feed_payloads LEFT JOIN feed_sources USING (source_id)
) GROUP BY region_code, window_start
"""

STREAM_PERSONNEL_STAGE = f"""
SELECT *, coalesce(length(rtrim(officer_code, ' ')) <= 8, false)
          AND coalesce(length(rtrim(active_flag, ' ')) <= 1, true)
          AND coalesce(officer_type BETWEEN -32768 AND 32767, true) AS fits
FROM ({HR_WITH_ADVISORS})
"""

STREAM_PERSONNEL_UPSERT = f"""
SELECT person AS officer_code, {", ".join(ATTRIBUTES)},
       min(snapshot_date) OVER (PARTITION BY person) AS first_seen, snapshot_date AS last_seen
FROM (SELECT *, rpad(officer_code, 8, ' ') AS person FROM hr_source WHERE length(rtrim(officer_code, ' ')) <= 8)
QUALIFY row_number() OVER (PARTITION BY person ORDER BY snapshot_date DESC, row_seq DESC) = 1
"""

STREAM_REGION_TOTALS = f"""
SELECT region_code, txn_date, count(*) AS sources, sum(new_case)::BIGINT AS cases,
       sum(new_death)::BIGINT AS deaths
FROM ({DAILY_STATS_CURRENT}) LEFT JOIN feed_sources USING (source_id) GROUP BY ALL
"""

STREAM_SOURCE_SILENCES = """
SELECT source_id, data_updated_dt AS silent_from,
       lead(data_updated_dt) OVER (PARTITION BY source_id ORDER BY data_updated_dt) AS resumed_at
FROM (SELECT DISTINCT source_id, data_updated_dt FROM daily_stats)
QUALIFY epoch_us(coalesce(resumed_at, max(data_updated_dt) OVER ())) - epoch_us(silent_from) > 36 * 3600e6
"""
