"""DuckDB reference queries for the ``user_code`` jobs with their default functions."""

USER_MAP_FILTER = """
SELECT * FROM (
    SELECT value, list_sum(regexp_extract_all(value::VARCHAR, '[0-9]')::INTEGER[])::INTEGER AS digit_sum
    FROM numbers
)
WHERE value % nullif(digit_sum, 0) = 0
"""

USER_FLAT_MAP = """
WITH pieces AS (
    SELECT line_id, unnest(found) AS token, generate_subscripts(found, 1) AS number
    FROM (SELECT line_id, string_split(value, ' ') AS found FROM stream_lines)
), located AS (
    SELECT *, sum(length(token) + 1) OVER (PARTITION BY line_id ORDER BY number) - length(token) - 1 AS start
    FROM pieces
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY number) - 1)::INTEGER AS pos,
       token, start::INTEGER AS char_offset
FROM located WHERE token <> ''
"""

USER_REDUCE_GLOBAL = """
SELECT list_reduce(list((value % 1000000006 + 1000000006) % 1000000006 + 1), lambda a, b: a * b % 1000000007)
           AS checksum,
       count(*) AS n_values
FROM numbers WHERE value IS NOT NULL
"""

USER_REDUCE_BY_KEY = """
SELECT dst, count(*) AS n_edges, array_to_string(list_sort(list(DISTINCT src))[1:3], ',') AS first_sources
FROM edges WHERE src IS NOT NULL
GROUP BY dst
"""
