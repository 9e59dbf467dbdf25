"""DuckDB SQL reference implementations of the personnel queries, used by the tests.

Each constant is named after its query and reads the tables of a data folder as views.
"""

from tallyhouse.schemas import ATTRIBUTES

_ATTRIBUTES = ", ".join(ATTRIBUTES)
_STAGE_CLOCK = "TIMESTAMPTZ '2024-02-29 00:00:00+00'"
_BACKLOG_CLOCK = "TIMESTAMPTZ '2024-03-13 00:00:00+00'"
_IS_PERSON = "length(rtrim(officer_code, ' ')) <= 8"
_PADDED = "rpad(rtrim(officer_code, ' '), 8, ' ')"
_IS_BAD = f"""coalesce(officer_code IS NULL OR NOT {_IS_PERSON} OR length(rtrim(active_flag, ' ')) > 1
    OR officer_type NOT BETWEEN -32768 AND 32767, false)"""
_RECODED = "CASE campus_code WHEN 'Z' THEN 'S' WHEN 'S' THEN 'C' ELSE campus_code END"
_CONFORMED = f"""* REPLACE ({_PADDED} AS officer_code, rpad(active_flag, 1, ' ') AS active_flag,
    TRY_CAST(officer_type AS SMALLINT) AS officer_type)"""

HR_WITH_ADVISORS = f"""
SELECT h.* REPLACE ({_RECODED} AS campus_code), a.advisor_id
FROM hr_source h
LEFT JOIN advisor_source a ON a.snapshot_date = h.snapshot_date AND a.officer_code = h.officer_code
"""

_COMMON = f"""
staged AS ({HR_WITH_ADVISORS}),
complete AS (
    SELECT snapshot_date, run_ts, row_number() OVER by_date AS run_number,
           lag(snapshot_date) OVER by_date AS previous_date, lead(snapshot_date) OVER by_date AS next_date
    FROM hr_extracts WHERE extract_status = 'complete' WINDOW by_date AS (ORDER BY snapshot_date)
),
direct_runs AS (
    FROM complete WHERE snapshot_date NOT IN (SELECT snapshot_date FROM hr_source WHERE {_IS_BAD})
),
staged_runs AS (
    FROM direct_runs WHERE snapshot_date NOT IN (
        SELECT snapshot_date FROM staged GROUP BY snapshot_date, rtrim(officer_code, ' ') HAVING count(*) > 1)
),
present AS (
    FROM (
        SELECT * REPLACE ({_PADDED} AS officer_code), officer_code AS raw_code
        FROM hr_source JOIN complete USING (snapshot_date) WHERE {_IS_PERSON}
    ) QUALIFY row_number() OVER (PARTITION BY snapshot_date, officer_code ORDER BY row_seq DESC) = 1
),
best_advisor AS (
    SELECT snapshot_date, officer_code AS raw_code, max(advisor_id) AS advisor_id
    FROM advisor_source GROUP BY ALL
)"""


def _merge_sql(advisor_expr: str, unmatched_select: str) -> str:
    """Build SQL that upserts ``incoming`` into the master, selecting ``unmatched_select`` for other master rows."""
    return f"""
SELECT officer_code, {", ".join(f"i.{name}" for name in ATTRIBUTES)}, {advisor_expr} AS advisor_id,
       IF(m.is_stored, m.created_dt, i.created_dt) AS created_dt,
       i.updated_dt, i.data_updated_dt, i.record_status
FROM incoming i LEFT JOIN (SELECT *, true AS is_stored FROM personnel_master) m USING (officer_code)
UNION ALL
SELECT {unmatched_select} FROM personnel_master WHERE officer_code NOT IN (SELECT officer_code FROM incoming)
"""


def _deactivate_sql(condition: str, run_ts: str) -> str:
    return f"""* REPLACE (IF({condition}, {run_ts}, data_updated_dt) AS data_updated_dt,
        IF({condition}, 'I', record_status) AS record_status)"""


def _audit_columns_sql(run_ts: str) -> str:
    return f"{run_ts} AS created_dt, {run_ts} AS updated_dt, {run_ts} AS data_updated_dt, 'A' AS record_status"


def _collapse_runs_sql(rows: str) -> str:
    return f"""
    SELECT *, arg_min(run_ts, snapshot_date) OVER (PARTITION BY officer_code) AS created_dt,
           run_ts AS updated_dt, (SELECT arg_max(run_ts, snapshot_date) FROM runs) AS data_updated_dt,
           IF(snapshot_date = (SELECT max(snapshot_date) FROM runs), 'A', 'I') AS record_status
    FROM (SELECT {_CONFORMED}, officer_code AS raw_code FROM {rows}) JOIN runs USING (snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY officer_code ORDER BY snapshot_date DESC, row_seq DESC) = 1"""


def _sync_sql(runs_sql: str, rows: str, advisor_expr: str) -> str:
    deactivated = _deactivate_sql(
        "EXISTS (FROM runs)", "(SELECT arg_max(run_ts, snapshot_date) FROM runs)"
    )
    return f"WITH {_COMMON}, runs AS ({runs_sql}), incoming AS ({_collapse_runs_sql(rows)}) {_merge_sql(advisor_expr, deactivated)}"


_NEWEST = "ORDER BY snapshot_date DESC LIMIT 1"

PERSONNEL_SYNC_STAGED = _sync_sql("FROM staged_runs", "staged", "i.advisor_id")
PERSONNEL_SYNC_LATEST = _sync_sql(
    f"FROM staged_runs {_NEWEST}", "staged", "i.advisor_id"
)
PERSONNEL_SYNC_DIRECT = _sync_sql("FROM direct_runs", "hr_source", "m.advisor_id")
PERSONNEL_SYNC_DIRECT_NEWEST = _sync_sql(
    f"FROM direct_runs {_NEWEST}", "hr_source", "m.advisor_id"
)

_NOT_HELD = "EXISTS (FROM runs) AND officer_code NOT IN (FROM held)"

PERSONNEL_SYNC_QUARANTINE = f"""
WITH {_COMMON},
runs AS (FROM complete {_NEWEST}),
examined AS (
    SELECT *, {_IS_BAD} OR count(*) OVER (PARTITION BY rtrim(officer_code, ' ')) > 1 AS is_held
    FROM staged SEMI JOIN runs USING (snapshot_date)
),
held AS (SELECT {_PADDED} FROM examined WHERE is_held AND {_IS_PERSON}),
incoming AS ({_collapse_runs_sql("(FROM examined WHERE NOT is_held)")})
{_merge_sql("i.advisor_id", _deactivate_sql(_NOT_HELD, "(SELECT run_ts FROM runs)"))}
"""

PERSONNEL_MASTER_REBUILD = f"""
WITH {_COMMON}, runs AS (FROM complete),
folded AS ({_collapse_runs_sql(f"(SELECT * REPLACE ({_RECODED} AS campus_code) FROM hr_source WHERE NOT {_IS_BAD})")})
SELECT officer_code, {_ATTRIBUTES}, advisor_id, created_dt, updated_dt, data_updated_dt, record_status
FROM folded LEFT JOIN best_advisor USING (snapshot_date, raw_code)
"""

PERSONNEL_SYNC_RESUME = f"""
WITH incoming AS (SELECT *, {_audit_columns_sql(_STAGE_CLOCK)} FROM personnel_stage)
{_merge_sql("i.advisor_id", _deactivate_sql("true", _STAGE_CLOCK))}
"""

PERSONNEL_UPSERT_SET = f"""
WITH incoming AS (SELECT *, {_audit_columns_sql(_STAGE_CLOCK)} FROM personnel_stage) {_merge_sql("i.advisor_id", "*")}
"""

PERSONNEL_UPSERT_LAST_WINS = f"""
WITH incoming AS (
    SELECT *, {_audit_columns_sql(_BACKLOG_CLOCK)} FROM (SELECT {_CONFORMED} FROM hr_source WHERE NOT {_IS_BAD})
    QUALIFY row_number() OVER (PARTITION BY officer_code ORDER BY snapshot_date DESC, row_seq DESC) = 1
) {_merge_sql("m.advisor_id", "*")}
"""

PERSONNEL_RUN_LOG = f"""
WITH {_COMMON},
repeats AS (
    SELECT snapshot_date FROM staged WHERE officer_code IS NOT NULL
    GROUP BY snapshot_date, rtrim(officer_code, ' ') HAVING count(*) > 1
),
counted AS (
    SELECT snapshot_date, extract_status,
        (SELECT count(*) FROM hr_source WHERE snapshot_date = e.snapshot_date) AS source_rows,
        (SELECT count(*) FROM staged WHERE snapshot_date = e.snapshot_date) AS staged_rows,
        (SELECT count(*) FROM hr_source WHERE snapshot_date = e.snapshot_date AND {_IS_BAD}) AS bad_rows,
        (SELECT count(*) FROM repeats WHERE snapshot_date = e.snapshot_date) AS repeated_codes
    FROM hr_extracts e
)
SELECT * EXCLUDE (extract_status),
    IF(extract_status = 'complete', IF(bad_rows > 0, 'rejected', 'accepted'), 'skipped') AS direct_outcome,
    IF(direct_outcome = 'accepted' AND repeated_codes > 0, 'rejected', direct_outcome) AS staged_outcome
FROM counted
"""

HR_CONSTRAINT_VIOLATIONS = """
SELECT row_seq, 'code_null' AS rule, snapshot_date, officer_code AS bad_value
FROM hr_source WHERE officer_code IS NULL
UNION ALL SELECT row_seq, 'code_too_long', snapshot_date, officer_code
FROM hr_source WHERE length(rtrim(officer_code, ' ')) > 8
UNION ALL SELECT row_seq, 'flag_too_long', snapshot_date, active_flag
FROM hr_source WHERE length(rtrim(active_flag, ' ')) > 1
UNION ALL SELECT row_seq, 'type_out_of_range', snapshot_date, officer_type::VARCHAR
FROM hr_source WHERE officer_type NOT BETWEEN -32768 AND 32767
"""

HR_DUPLICATE_KEYS = f"""
SELECT snapshot_date, {_PADDED} AS officer_code, count(DISTINCT row_seq) AS source_rows,
       count(*) AS staged_rows, count(DISTINCT ({_ATTRIBUTES})) AS variants
FROM hr_source LEFT JOIN advisor_source USING (snapshot_date, officer_code)
WHERE {_IS_PERSON} GROUP BY 1, 2 HAVING count(*) > 1
"""

ADVISOR_LINK_AUDIT = """
WITH grouped AS (
    SELECT snapshot_date, officer_code, count(*) AS advisor_rows, count(DISTINCT advisor_id) AS advisor_ids
    FROM advisor_source GROUP BY ALL
)
FROM (
    SELECT snapshot_date, officer_code,
        CASE WHEN officer_code IS NULL THEN 'null_code'
             WHEN NOT EXISTS (FROM hr_source h WHERE h.snapshot_date = a.snapshot_date
                              AND rtrim(h.officer_code, ' ') = rtrim(a.officer_code, ' ')) THEN 'orphan'
             WHEN NOT EXISTS (FROM hr_source h WHERE h.snapshot_date = a.snapshot_date
                              AND h.officer_code = a.officer_code) THEN 'padding_mismatch'
             WHEN advisor_rows > 1 THEN 'multiple' END AS verdict,
        advisor_rows, advisor_ids
    FROM grouped a
) WHERE verdict IS NOT NULL
"""

PERSONNEL_MASTER_AUDIT = """
FROM (
    SELECT officer_code, unnest([
        IF(created_dt IS NULL OR updated_dt IS NULL OR data_updated_dt IS NULL, 'missing_time', NULL),
        IF(created_dt > updated_dt OR updated_dt > data_updated_dt, 'time_order', NULL),
        IF(data_updated_dt < last_run, 'missed_run', NULL),
        IF(coalesce(record_status, '') NOT IN ('A', 'I'), 'bad_status', NULL),
        IF(record_status = 'A' AND updated_dt < last_run, 'active_unseen', NULL),
        IF(record_status = 'I' AND updated_dt = last_run, 'inactive_seen', NULL),
        IF(campus_code = 'Z', 'unrecoded_campus', NULL)]) AS rule
    FROM (SELECT *, max(data_updated_dt) OVER () AS last_run FROM personnel_master)
) WHERE rule IS NOT NULL
"""

HR_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
       count(DISTINCT {name}) AS distinct_values, max(length({name}::VARCHAR))::INT AS max_length
FROM hr_source GROUP BY snapshot_date""" for name in ("officer_code", *ATTRIBUTES))

_UNIT_MENTIONS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS unit_kind, {kind}_code AS unit_code, {kind}_name_th AS name_th,
           {kind}_name_en AS name_en, snapshot_date
    FROM hr_source WHERE {kind}_code IS NOT NULL"""
    for kind in ("campus", "faculty", "department", "project")
)


def _most_frequent_name_sql(name: str) -> str:
    return f"""
    SELECT unit_kind, unit_code, snapshot_date AS last_seen, {name} FROM mentions WHERE {name} IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY unit_kind, unit_code, snapshot_date ORDER BY count(*) DESC, {name}) = 1"""


ORG_UNIT_DIRECTORY = f"""
WITH mentions AS ({_UNIT_MENTIONS}),
units AS (
    SELECT unit_kind, unit_code, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(DISTINCT name_th) AS spellings_th, count(DISTINCT name_en) AS spellings_en
    FROM mentions GROUP BY ALL
)
SELECT unit_kind, unit_code, name_th, name_en, spellings_th, spellings_en, first_seen, last_seen
FROM units
LEFT JOIN ({_most_frequent_name_sql("name_th")}) USING (unit_kind, unit_code, last_seen)
LEFT JOIN ({_most_frequent_name_sql("name_en")}) USING (unit_kind, unit_code, last_seen)
"""

_DIFFERING = ", ".join(
    f"IF(s.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
    for name in (*ATTRIBUTES, "advisor_id")
)

PERSONNEL_SYNC_PREVIEW = f"""
SELECT officer_code,
       IF(record_status = 'A', IF(changed_columns = '', 'unchanged', 'update'), 'reactivate') AS action,
       changed_columns
FROM (
    SELECT officer_code, record_status, concat_ws(',', {_DIFFERING}) AS changed_columns
    FROM personnel_stage s JOIN personnel_master m USING (officer_code)
)
UNION ALL SELECT officer_code, 'insert', NULL
FROM personnel_stage ANTI JOIN personnel_master USING (officer_code)
UNION ALL SELECT officer_code, IF(record_status = 'A', 'deactivate', 'stay_inactive'), NULL
FROM personnel_master ANTI JOIN personnel_stage USING (officer_code)
"""

PERSONNEL_VARIANT_DIFF = f"""
WITH {_COMMON}
SELECT officer_code, campus_code AS direct_campus, {_RECODED} AS staged_campus,
       direct_advisor, advisor_id AS staged_advisor
FROM present
LEFT JOIN best_advisor USING (snapshot_date, raw_code)
LEFT JOIN (SELECT officer_code, advisor_id AS direct_advisor FROM personnel_master) USING (officer_code)
WHERE next_date IS NULL
  AND (direct_campus IS DISTINCT FROM staged_campus OR direct_advisor IS DISTINCT FROM staged_advisor)
"""

PERSONNEL_HEADCOUNT_ROLLUP = """
SELECT (3 - grouping(campus_code) - grouping(faculty_code) - grouping(department_code))::INT AS depth,
       campus_code, faculty_code, department_code, count(*) AS people,
       count(*) FILTER (record_status = 'A') AS active,
       count(advisor_id) FILTER (record_status = 'A') AS active_advisors,
       count(*) FILTER (record_status = 'A' AND active_flag = 'N') AS active_flagged_off
FROM personnel_master GROUP BY ROLLUP (campus_code, faculty_code, department_code)
"""

PERSONNEL_SENIORITY = """
SELECT officer_code, department_code,
       rank() OVER (PARTITION BY department_code ORDER BY created_dt) AS seniority_rank,
       count(*) OVER (PARTITION BY department_code) AS department_size,
       (timezone('UTC', updated_dt)::DATE - timezone('UTC', created_dt)::DATE)::INT AS days_known
FROM personnel_master WHERE record_status = 'A' AND created_dt IS NOT NULL
"""

PERSONNEL_DEACTIVATION_GUARD = f"""
WITH {_COMMON}
SELECT was.next_date AS snapshot_date, was.faculty_code, count(*) AS people_before,
       count(*) - count(now.officer_code) AS missing, missing / people_before AS missing_share,
       5 * missing > people_before AS alarm
FROM present was
LEFT JOIN present now ON now.officer_code = was.officer_code AND now.snapshot_date = was.next_date
WHERE was.next_date IS NOT NULL GROUP BY 1, 2
"""

_CELLS = " UNION ALL ".join(
    f"SELECT officer_code, snapshot_date, '{name}' AS column_name, {name}::VARCHAR AS new_value FROM present"
    for name in ATTRIBUTES
)

PERSONNEL_FIELD_CHANGES = f"""
WITH {_COMMON}
SELECT officer_code, snapshot_date, column_name, lag(snapshot_date) OVER cell AS previous_date,
       lag(new_value) OVER cell AS old_value, new_value
FROM ({_CELLS})
WINDOW cell AS (PARTITION BY officer_code, column_name ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

_PLACEMENT = "officer_type, officer_status_code, campus_code, faculty_code, department_code, project_code"

PERSONNEL_HISTORY = f"""
WITH {_COMMON},
islands AS (
    SELECT *,
        run_number - row_number() OVER (PARTITION BY officer_code, {_PLACEMENT} ORDER BY run_number) AS island
    FROM present
)
SELECT officer_code, (row_number() OVER (PARTITION BY officer_code ORDER BY min(run_number)))::INT AS version,
       min(snapshot_date) AS valid_from, arg_max_null(next_date, run_number) AS valid_to, {_PLACEMENT}
FROM islands GROUP BY officer_code, island, {_PLACEMENT}
"""

PERSONNEL_ABSENCES = f"""
WITH {_COMMON}
SELECT was.officer_code, was.next_date AS deactivated_on, min(now.snapshot_date) AS reactivated_on,
       min(now.run_number - was.run_number - 1)::INT AS runs_missed
FROM present was JOIN present now ON now.officer_code = was.officer_code AND now.run_number > was.run_number
GROUP BY 1, 2 HAVING runs_missed > 0
"""

PERSONNEL_DEPARTMENT_FLOWS = f"""
WITH {_COMMON},
events AS (
    SELECT now.snapshot_date, now.department_code,
           CASE WHEN was.officer_code IS NULL THEN 'joiner'
                WHEN was.department_code IS DISTINCT FROM now.department_code THEN 'in' ELSE 'here' END AS event
    FROM present now
    LEFT JOIN present was ON was.officer_code = now.officer_code AND was.snapshot_date = now.previous_date
    WHERE now.previous_date IS NOT NULL
    UNION ALL
    SELECT was.next_date, was.department_code, IF(now.officer_code IS NULL, 'leaver', 'out')
    FROM present was
    LEFT JOIN present now ON now.officer_code = was.officer_code AND now.snapshot_date = was.next_date
    WHERE was.next_date IS NOT NULL
      AND (now.officer_code IS NULL OR was.department_code IS DISTINCT FROM now.department_code)
)
SELECT snapshot_date, department_code, count(*) FILTER (event IN ('here', 'leaver', 'out')) AS opening,
       count(*) FILTER (event = 'joiner') AS joiners, count(*) FILTER (event = 'in') AS moved_in,
       count(*) FILTER (event = 'leaver') AS leavers, count(*) FILTER (event = 'out') AS moved_out,
       count(*) FILTER (event IN ('here', 'joiner', 'in')) AS closing
FROM events GROUP BY ALL
"""

HR_VIEW_COLUMNS = f"SELECT officer_code, {_ATTRIBUTES} FROM hr_source"

HR_NULL_COUNTS = """
SELECT snapshot_date, count(*) - count(COLUMNS(* EXCLUDE (row_seq, snapshot_date)))
FROM hr_source GROUP BY snapshot_date
"""

HR_PADDED_ROWS = f"""
SELECT row_seq, officer_code, active_flag, officer_type
FROM (SELECT {_CONFORMED} FROM hr_source WHERE NOT {_IS_BAD})
"""

HR_REPEATED_CODES = f"""
SELECT snapshot_date, {_PADDED} AS officer_code, count(*) AS occurrences
FROM hr_source WHERE {_IS_PERSON} GROUP BY 1, 2 HAVING count(*) > 1
"""

HR_RECODED_CAMPUSES = f"SELECT row_seq, campus_code AS source_campus, {_RECODED} AS campus_code FROM hr_source"

HR_WITHOUT_ADVISORS = f"SELECT *, NULL::VARCHAR AS advisor_id, 'A' AS record_status FROM ({HR_VIEW_COLUMNS})"

PERSONNEL_STAGE_RELOAD = f"""
WITH {_COMMON}
SELECT officer_code, {_ATTRIBUTES}, advisor_id
FROM (SELECT {_CONFORMED} FROM staged WHERE snapshot_date = (SELECT max(snapshot_date) FROM staged_runs))
"""

PERSONNEL_STAGE_STAMPED = (
    f"SELECT *, {_audit_columns_sql(_STAGE_CLOCK)} FROM personnel_stage"
)

PERSONNEL_ALL_INACTIVE = (
    f"SELECT {_deactivate_sql('true', _STAGE_CLOCK)} FROM personnel_master"
)

PERSONNEL_ADVISORS_KEPT = f"""
WITH incoming AS ({PERSONNEL_STAGE_STAMPED}) {_merge_sql("IF(m.is_stored, m.advisor_id, i.advisor_id)", "*")}
"""

PERSONNEL_RETENTION_CURVES = """
WITH stays AS (
    SELECT officer_type, (updated_dt::DATE - created_dt::DATE)::INT AS days_known, record_status,
           count(*) OVER (PARTITION BY officer_type ORDER BY days_known DESC) AS at_risk
    FROM personnel_master WHERE record_status IN ('A', 'I') AND created_dt <= updated_dt
), lengths AS (
    SELECT officer_type, days_known, at_risk, count(*) FILTER (record_status = 'I') AS ended,
           count(*) FILTER (record_status = 'A') AS ongoing
    FROM stays GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY officer_type ORDER BY days_known) AS retained FROM lengths
"""
