"""Brute-force DuckDB SQL reference implementations of the identity queries, used by the tests.

Each constant is named after its query and reads the tables of a data folder as views.
"""

import string


def _normalize_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '')"


PERSON_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holders AS (
    SELECT officer_code, 'account ' || {_normalize_sql("login_account")} AS identifier FROM personnel_master
    UNION ALL
    SELECT officer_code, 'card ' || replace(replace(idcard, '-', ''), ' ', '') AS card FROM personnel_master
    WHERE regexp_full_match(card, 'card [0-9]{{13}}') AND card <> 'card 0000000000000'
),
links AS MATERIALIZED (
    SELECT a.officer_code AS here, b.officer_code AS there FROM holders a JOIN holders b USING (identifier)
),
reached AS (
    SELECT officer_code, officer_code AS here FROM personnel_master
    UNION SELECT officer_code, there FROM reached JOIN links USING (here)
)
SELECT r.officer_code, min(here) AS cluster_code, count(*) AS cluster_size,
       count(*) FILTER (record_status = 'A') AS active_codes
FROM reached r JOIN personnel_master m ON m.officer_code = r.here GROUP BY r.officer_code
"""

# DuckDB's edit distance counts bytes, so it is only a prefilter for the exact check on code points.
PERSON_SIMILAR_NAMES = f"""
WITH people AS (
    SELECT officer_code, {_normalize_sql("first_name_en")} || ' ' || {_normalize_sql("last_name_en")} AS name
    FROM personnel_master WHERE name IS NOT NULL
),
close AS MATERIALIZED (
    SELECT a.officer_code, b.officer_code AS other_code, a.name AS x, b.name AS y
    FROM people a JOIN people b ON a.officer_code <> b.officer_code AND abs(length(a.name) - length(b.name)) <= 1
    WHERE levenshtein(a.name, b.name) <= 4
)
SELECT officer_code, count(*) FILTER (x = y) AS same_name, count(*) FILTER (x <> y) AS near_name,
       first(other_code ORDER BY x <> y, other_code) AS best_match
FROM close
WHERE list_bool_or([
    left(x, i - 1) = left(y, i - 1) AND (
        substr(x, i + 1) = substr(y, i + 1) OR substr(x, i + 1) = substr(y, i) OR substr(x, i) = substr(y, i + 1))
    FOR i IN range(1, greatest(length(x), length(y)) + 1)])
GROUP BY officer_code
"""
