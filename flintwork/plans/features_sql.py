"""DuckDB reference queries for the ``features`` jobs."""


def _is_number(expr: str) -> str:
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"coalesce(regexp_full_match({expr}, {pattern}) AND isfinite(try_cast({expr} AS DOUBLE)), false)"


_LINES_CTE = f"""
WITH pieces AS (
    SELECT line_id, line, generate_subscripts(found, 1) AS number, unnest(found) AS piece
    FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS found FROM libsvm_lines)
    WHERE found[1] NOT LIKE '#%'
), pairs AS (
    SELECT line_id, try_cast(split_part(piece, ':', 1) AS INTEGER) AS index, split_part(piece, ':', 2) AS text,
           regexp_full_match(piece, '[0-9]+:[^:]*') AND {_is_number("text")} AS readable, number
    FROM pieces WHERE number > 1
), checked AS (
    SELECT line_id, line, try_cast(piece AS DOUBLE) AS label,
           CASE WHEN NOT {_is_number("piece")} THEN 'label'
                WHEN bool_or(NOT readable) THEN 'pair'
                WHEN bool_or(readable AND coalesce(index, 0) = 0) THEN 'index'
                WHEN bool_or(index <= previous) THEN 'order' END AS reason
    FROM (SELECT line_id, line, piece FROM pieces WHERE number = 1)
    LEFT JOIN (SELECT *, lag(index) OVER (PARTITION BY line_id ORDER BY number) AS previous FROM pairs)
        USING (line_id)
    GROUP BY line_id, line, piece
), valid AS MATERIALIZED (
    SELECT line_id, label FROM checked WHERE reason IS NULL
), entries AS MATERIALIZED (
    SELECT line_id, index - 1 AS position, label, try_cast(text AS DOUBLE) AS value
    FROM valid LEFT JOIN pairs USING (line_id)
)
"""

LIBSVM_SCAN = (
    _LINES_CTE + "SELECT *, coalesce(max(position) OVER () + 1, 0) AS size FROM entries"
)

LIBSVM_VALIDATION = (
    _LINES_CTE + "SELECT line_id, line, reason FROM checked WHERE reason IS NOT NULL"
)

LIBSVM_SCALE = f"""{_LINES_CTE}, deviations AS (
    SELECT position, list_stddev_samp(list_resize(list(value), (SELECT count(*) FROM valid), 0)) AS deviation
    FROM entries GROUP BY position
)
SELECT line_id, position, coalesce(value / nullif(deviation, 0), 0) AS scaled
FROM entries JOIN deviations USING (position)
WHERE value <> 0
"""

FEATURES_ASSEMBLE_SCALE = """
SELECT id, position, value, coalesce(value / nullif(stddev_samp(value) OVER (PARTITION BY position), 0), 0) AS scaled
FROM (
    SELECT id, unnest([0, 1]) AS position, unnest([height, age])::DOUBLE AS value
    FROM people WHERE height IS NOT NULL AND age IS NOT NULL
)
"""
