"""The daily-table queries stated a second time, in DuckDB's SQL, for the tests to compare with.

Each constant is named after its query and reads the tables of a data folder as views.
"""

from tallyhouse.schemas import COUNTERS

_COUNTERS = ", ".join(COUNTERS)

DAILY_STATS_CURRENT = """
SELECT *, count(*) OVER (PARTITION BY source_id, txn_date) AS loads FROM daily_stats
QUALIFY row_number() OVER (PARTITION BY source_id, txn_date ORDER BY updated_dt DESC, id DESC) = 1
"""

_CURRENT = f"current_rows AS ({DAILY_STATS_CURRENT})"

DAILY_STATS_COMPACT = f"""
SELECT *, count(*) OVER same AS copies FROM daily_stats
WINDOW same AS (PARTITION BY source_id, txn_date, updated_dt, {_COUNTERS}) QUALIFY id = min(id) OVER same
"""

DAILY_STATS_ROLLING_WEEK = f"""
WITH {_CURRENT},
near AS (
    SELECT day.source_id, day.txn_date, other.new_case, other.new_death,
           other.txn_date > day.txn_date - 7 AS in_week
    FROM current_rows day JOIN current_rows other
      ON other.source_id = day.source_id AND other.txn_date BETWEEN day.txn_date - 13 AND day.txn_date
)
SELECT source_id, txn_date, (sum(new_case) FILTER (in_week))::BIGINT AS cases_7d,
       (sum(new_death) FILTER (in_week))::BIGINT AS deaths_7d,
       (count(new_case) FILTER (in_week))::INT AS days_reported, avg(new_case) FILTER (in_week) AS mean_cases,
       cases_7d / nullif(greatest(sum(new_case) FILTER (NOT in_week), 0), 0) AS week_ratio
FROM near GROUP BY source_id, txn_date
"""

DAILY_STATS_WEEKLY_REGIONS = f"""
WITH {_CURRENT},
weeks AS (
    SELECT *, date_trunc('week', txn_date)::DATE AS week_start,
           sum(new_case) OVER (PARTITION BY source_id, week_start) AS source_cases
    FROM current_rows LEFT JOIN feed_sources USING (source_id)
)
SELECT region_code, week_start, count(DISTINCT source_id) AS sources, sum(new_case)::BIGINT AS cases,
       sum(new_case::BIGINT - new_case_excludeabroad)::BIGINT AS imported, sum(new_death)::BIGINT AS deaths,
       sum(new_recovered)::BIGINT AS recovered,
       first(source_id ORDER BY -source_cases, source_id) FILTER (source_cases IS NOT NULL) AS top_source_id
FROM weeks GROUP BY ALL
"""

DAILY_STATS_AS_KNOWN = """
WITH loads AS (SELECT *, timezone('UTC', data_updated_dt)::DATE AS loaded_on FROM daily_stats)
SELECT source_id, load_date, txn_date, new_case, total_case, total_death,
       (load_date - txn_date)::INT AS age_days
FROM loads JOIN (SELECT DISTINCT loaded_on AS load_date FROM loads) ON loaded_on <= load_date
QUALIFY row_number() OVER (
    PARTITION BY source_id, load_date ORDER BY txn_date DESC, updated_dt DESC, id DESC) = 1
"""

DAILY_STATS_REVISIONS = f"""
SELECT source_id, txn_date, count(DISTINCT ({_COUNTERS})) AS versions,
       first(new_case ORDER BY updated_dt, id) AS first_new_case,
       last(new_case ORDER BY updated_dt, id) AS last_new_case,
       last_new_case::BIGINT - first_new_case AS new_case_change,
       (epoch_us(max(updated_dt)) - epoch_us(min(updated_dt))) // 1000000 AS revised_after_seconds
FROM daily_stats GROUP BY source_id, txn_date HAVING versions > 1
"""

DAILY_STATS_LATE_LOADS = """
SELECT id, source_id, txn_date, (max(txn_date) OVER of_source - txn_date)::INT AS days_behind,
       CASE sign(epoch_us(updated_dt) - epoch_us(max(updated_dt) OVER of_day))
            WHEN 1 THEN 'revision' WHEN 0 THEN 'repeat' WHEN -1 THEN 'stale' ELSE 'backfill' END AS kind
FROM daily_stats
WINDOW of_source AS (PARTITION BY source_id ORDER BY data_updated_dt, id),
       of_day AS (PARTITION BY source_id, txn_date ORDER BY data_updated_dt, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY days_behind > 0
"""

DAILY_STATS_GAPS = """
WITH spans AS (
    SELECT source_id, min(txn_date) AS first_day, max(max(txn_date)) OVER () AS last_day
    FROM daily_stats GROUP BY source_id
),
missing AS (
    SELECT *, txn_date - (row_number() OVER (PARTITION BY source_id ORDER BY txn_date))::INT AS island
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS txn_date FROM spans)
    ANTI JOIN daily_stats USING (source_id, txn_date)
)
SELECT source_id, min(txn_date) AS gap_start, max(txn_date) AS gap_end, count(*)::INT AS days,
       gap_end = last_day AS still_open
FROM missing GROUP BY source_id, island, last_day
"""

DAILY_STATS_TOTAL_CHECK = f"WITH {_CURRENT}" + " UNION ALL ".join(
    f"""
SELECT day.source_id, day.txn_date, '{measure}' AS measure,
       eve.total_{measure}::BIGINT + day.new_{measure} AS expected_total,
       day.total_{measure}::BIGINT AS reported_total, reported_total - expected_total AS difference
FROM current_rows day
JOIN current_rows eve ON eve.source_id = day.source_id AND eve.txn_date = day.txn_date - 1
WHERE difference <> 0"""
    for measure in ("case", "case_excludeabroad", "death", "recovered")
)

DAILY_STATS_SPIKES = f"""
WITH {_CURRENT}
SELECT day.source_id, day.txn_date, day.new_case, median(other.new_case::DOUBLE) AS baseline,
       day.new_case / baseline AS ratio
FROM current_rows day JOIN current_rows other
  ON other.source_id = day.source_id AND other.txn_date BETWEEN day.txn_date - 14 AND day.txn_date - 1
GROUP BY 1, 2, 3 HAVING count(other.new_case) >= 7 AND baseline > 0 AND day.new_case > 3 * baseline
"""

CASE_TREND_SMOOTHING = f"""
WITH RECURSIVE {_CURRENT},
steps AS MATERIALIZED (
    SELECT source_id, txn_date, new_case::DOUBLE AS cases,
           row_number() OVER (PARTITION BY source_id ORDER BY txn_date) AS step
    FROM current_rows WHERE new_case IS NOT NULL
),
smoothed AS (
    SELECT source_id, txn_date, step, cases AS level, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT s.source_id, s.txn_date, s.step, 0.3 * cases + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed p JOIN steps s ON s.source_id = p.source_id AND s.step = p.step + 1
)
SELECT source_id, txn_date, level, level + trend AS next_expected FROM smoothed
"""

CASE_GROWTH_RATES = f"""
WITH {_CURRENT}
SELECT source_id, date_trunc('month', txn_date)::DATE AS month_start, count(*)::INT AS days_used,
       exp(regr_slope(ln(new_case), day(txn_date) - 1)) AS daily_factor,
       exp(regr_intercept(ln(new_case), day(txn_date) - 1)) AS start_level
FROM current_rows WHERE new_case > 0 GROUP BY 1, 2 HAVING count(*) >= 7
"""


def _interpolation_sql(name: str) -> str:
    amount = f"(later.total_{name}::BIGINT - later.new_{name} - earlier.total_{name})"
    return f"""(floor({amount} * k / n) - floor({amount} * (k - 1) / n))::BIGINT,
        earlier.total_{name} + floor({amount} * k / n)::BIGINT"""


DAILY_STATS_REPAIR_SERIES = f"""
WITH {_CURRENT},
gaps AS (
    SELECT earlier, later, later.txn_date - earlier.txn_date - 1 AS n
    FROM current_rows earlier ASOF JOIN current_rows later
      ON earlier.source_id = later.source_id AND earlier.txn_date < later.txn_date
)
SELECT source_id, txn_date, {_COUNTERS}, false AS filled FROM current_rows
UNION ALL
SELECT earlier.source_id, earlier.txn_date + k::INT,
       {", ".join(_interpolation_sql(name.removeprefix("new_")) for name in COUNTERS[::2])}, true
FROM (SELECT *, unnest(generate_series(1, n)) AS k FROM gaps)
"""
