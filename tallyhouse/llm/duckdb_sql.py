"""Independent DuckDB reference implementations of the parts of the corpus queries that SQL can express."""

QUALITY_COUNTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS 7 PRECEDING) AS eight FROM placed
), repeated AS (
    SELECT row_id, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY row_id, eight) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place - back) AS repeats FROM repeated, range(8) AS steps(back) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_id)
"""
