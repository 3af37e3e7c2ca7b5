"""DuckDB reference queries for the ``run_logs`` jobs."""

from flintwork.plans.conversion_sql import (
    with_clean_code,
    is_strict_json,
    extract_json_strings,
)

ROUTED_MESSAGES = """
WITH routed AS (
    SELECT run_id, seq, split_part(content, ':', 1) AS kind,
           if(kind = 'prompt', split_part(content, ':', 2), NULL) AS subtype,
           regexp_replace(content, '^(prompt:[^:]*|selection|log|code):', '') AS payload,
           CASE WHEN content LIKE 'log:%Analyzing%' THEN 'analyzing'
                WHEN content LIKE 'log:%Generating%' THEN 'generating' END AS phase
    FROM run_messages WHERE regexp_matches(content, '^(prompt:[^:]*|selection|log|code):')
), runs AS (
    SELECT DISTINCT run_id FROM run_messages
), joined AS (
    SELECT run_id, count(seq) AS n_chunks, coalesce(string_agg(payload, '' ORDER BY seq), '') AS raw
    FROM runs LEFT JOIN (SELECT DISTINCT * FROM routed WHERE kind = 'code') USING (run_id)
    GROUP BY run_id
)
"""

MESSAGE_ROUTING = ROUTED_MESSAGES + "SELECT DISTINCT * FROM routed"

RUN_FINAL_CODE = (
    f"{ROUTED_MESSAGES} SELECT run_id, n_chunks, code FROM {with_clean_code('joined')}"
)

RUN_STATUS = f"""{ROUTED_MESSAGES}, latest AS (
    SELECT run_id, coalesce(arg_max(phase, seq) FILTER (phase IS NOT NULL), 'starting') AS phase,
           arg_max(payload, seq) FILTER (subtype = 'selection') AS selection_prompt,
           arg_max(payload, seq) FILTER (subtype = 'generation') AS generation_prompt,
           arg_max(payload, seq) FILTER (kind = 'selection' AND {is_strict_json("payload")}) AS selection
    FROM runs LEFT JOIN routed USING (run_id)
    GROUP BY run_id
)
SELECT * EXCLUDE (selection), len({extract_json_strings("selection")}) AS n_selected FROM latest
"""
