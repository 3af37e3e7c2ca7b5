"""DuckDB reference queries for the ``conversion`` jobs."""

_WHITESPACE_PATTERN = r"[\s\v\x1c-\x1f\x85\p{Z}]"
_FENCE_PATTERN = "(?:```|'''''')"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_strict_json(expr: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` is strictly valid JSON.

    DuckDB accepts trailing commas, NaN and infinities, so check for those outside string literals.
    """
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"coalesce(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'), false)"


def extract_json_strings(expr: str) -> str:
    """Build a SQL expression that extracts a JSON array's string elements, or an empty list for non-arrays."""
    strings = f"list_filter(json_extract({expr}, '$[*]'), lambda item: json_type(item) = 'VARCHAR')"
    return f"coalesce(list_transform({strings}, lambda item: json_extract_string(item, '$')), [])"


def with_clean_code(table: str) -> str:
    """Build a subquery over ``table`` that adds the code extracted from ``raw`` and flags for the stripped markup."""
    code_expr = "if(has_block, regexp_extract(raw, '(?s)<code>(.*?)</code>', 1), raw)"
    return f"""(
        SELECT *, raw LIKE '%<code>%</code>%' AS has_block,
               {_strip(code_expr)} AS extracted,
               regexp_replace(extracted, '^{_FENCE_PATTERN}{_WHITESPACE_PATTERN}*python', '') AS opened,
               regexp_replace(opened, '{_FENCE_PATTERN}$', '') AS closed,
               opened <> extracted AS opening_fence, closed <> opened AS closing_fence,
               {_strip("closed")} AS code
        FROM {table}
    )"""


_MARKER_PATTERN = "'# --- snippet: (.*), tags: (.*) ---'"
_UNFENCED_CONTENT = r"regexp_replace(content, '(?s)```json\n(.*?)\n```', '\1', 'g')"

_BASE_CTES = rf"""
WITH files AS (
    SELECT library_id, file_name, regexp_replace(content, '\r\n?', chr(10), 'g') AS text
    FROM snippet_files WHERE file_name LIKE '%.py' AND file_name NOT LIKE '%/%'
), sections AS (
    SELECT library_id, file_name,
           generate_subscripts(regexp_extract_all(text, {_MARKER_PATTERN}), 1) AS place,
           unnest(regexp_extract_all(text, {_MARKER_PATTERN}, 1)) AS name,
           unnest(regexp_extract_all(text, {_MARKER_PATTERN}, 2)) AS tag_text,
           unnest(regexp_split_to_array(text, {_MARKER_PATTERN})[2:]) AS section
    FROM files
), entries AS (
    SELECT library_id, (row_number() OVER (PARTITION BY library_id ORDER BY file_name, place) - 1)::INTEGER AS pos,
           file_name, name, list_transform(string_split(tag_text, ','), lambda tag: {_strip("tag")}) AS tag_list,
           list_aggregate(tag_list, 'string_agg', ', ') AS tags, {_strip("section")} AS body
    FROM sections
), listings AS (
    SELECT library_id, count(*) AS n_entries,
           string_agg('- ' || name || ': (Tags: ' || tags || ')', chr(10) ORDER BY pos) AS listing
    FROM entries GROUP BY library_id
), asked AS (
    SELECT * FROM requests WHERE request <> ''
), selection_texts AS (
    SELECT request_id, {_strip(_UNFENCED_CONTENT)} AS text, {is_strict_json("text")} AND text LIKE '{{%' AS parsed
    FROM (SELECT DISTINCT request_id, content FROM model_replies WHERE stage = 'selection' AND seq = 0)
), selection_values AS (
    SELECT request_id, arg_max(member.value, member.id) AS value
    FROM selection_texts, json_each(if(parsed, text, '{{}}')) AS member
    WHERE member.key = 'selected_snippets' GROUP BY request_id
), selections AS (
    SELECT request_id, parsed, {extract_json_strings("value")} AS names
    FROM selection_texts LEFT JOIN selection_values USING (request_id)
), offered AS (
    SELECT request_id, submitted_at, entries.*, coalesce(list_contains(names, name), false) AS selected
    FROM asked JOIN entries USING (library_id) LEFT JOIN selections USING (request_id)
), contexts AS (
    SELECT request_id, count(*) AS n, string_agg(name, chr(10) ORDER BY pos) AS snippets, string_agg(
        '<snippet name="' || name || e'"><![CDATA[\n' || body || e'\n]]></snippet>', chr(10) ORDER BY pos
    ) AS context
    FROM offered WHERE selected GROUP BY request_id
), prompts AS (
    SELECT request_id, coalesce(n, 0) AS n_snippets,
           e'<prompt>\n<user_request><![CDATA[\n' || request || e'\n]]></user_request>\n' AS head,
           concat(head, e'<available_snippets>\n', listing, e'\n</available_snippets>\n</prompt>') AS to_select,
           concat(head, e'<reference_snippets>\n', context, e'\n</reference_snippets>\n</prompt>') AS to_generate
    FROM asked LEFT JOIN listings USING (library_id) LEFT JOIN contexts USING (request_id)
), chunks AS (
    SELECT DISTINCT request_id, seq, content FROM model_replies WHERE stage = 'code'
), answers AS (
    SELECT request_id, coalesce(string_agg(content, '' ORDER BY seq), '') AS raw, count(*) AS n_chunks,
           greatest(max(seq) + 1, 0) - count(*) FILTER (seq >= 0) AS n_missing
    FROM chunks GROUP BY request_id
)
"""

SNIPPET_CATALOG = (
    _BASE_CTES + "SELECT library_id, pos, file_name, name, tags, body FROM entries"
)

CATALOG_LISTING = f"""{_BASE_CTES}
SELECT library_id, coalesce(n_entries, 0) AS n_entries, coalesce(listing, '') AS listing
FROM (SELECT DISTINCT library_id FROM snippet_files) LEFT JOIN listings USING (library_id)
"""

TAG_COUNTS = f"""{_BASE_CTES}
SELECT tag, count(DISTINCT (library_id, pos)) AS n_entries, count(DISTINCT library_id) AS n_libraries
FROM (SELECT library_id, pos, unnest(tag_list) AS tag FROM entries)
GROUP BY tag
"""

SELECTION_PROMPTS = _BASE_CTES + "SELECT request_id, to_select AS prompt FROM prompts"

SELECTION_PARSE = f"""{_BASE_CTES}
SELECT request_id, (generate_subscripts(names, 1) - 1)::INTEGER AS pos, unnest(names) AS name, parsed
FROM selections
UNION ALL
SELECT request_id, NULL, NULL, parsed FROM selections WHERE len(names) = 0
"""

SELECTED_SNIPPETS = (
    _BASE_CTES + "SELECT request_id, pos, name, tags FROM offered WHERE selected"
)

UNKNOWN_SELECTED_NAMES = f"""{_BASE_CTES}
SELECT request_id, name, count(*) AS n_mentions
FROM (SELECT request_id, library_id, unnest(names) AS name FROM asked JOIN selections USING (request_id))
ANTI JOIN entries USING (library_id, name)
GROUP BY request_id, name
"""

SNIPPET_USAGE = f"""{_BASE_CTES}
SELECT library_id, pos, name, count(*) AS n_requests, max(submitted_at) AS last_used_at
FROM offered WHERE selected
GROUP BY library_id, pos, name
"""

UNUSED_SNIPPETS = f"""{_BASE_CTES}
SELECT library_id, pos, file_name, name FROM entries
EXCEPT
SELECT library_id, pos, file_name, name FROM offered WHERE selected
"""

CATALOG_SELECTED_FIRST = f"""{_BASE_CTES}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY selected DESC, name, pos) - 1)::INTEGER AS place,
       pos, name, selected
FROM offered
"""

GENERATION_PROMPTS = (
    _BASE_CTES + "SELECT request_id, n_snippets, to_generate AS prompt FROM prompts"
)

ANSWERED_GENERATION_PROMPTS = (
    GENERATION_PROMPTS + " SEMI JOIN selections USING (request_id)"
)

REPLY_REASSEMBLY = (
    _BASE_CTES + "SELECT request_id, raw AS reply, n_chunks, n_missing FROM answers"
)

REPLY_FORMAT_REPORT = f"""{_BASE_CTES}
SELECT has_block, opening_fence, closing_fence,
       count(*) AS n_replies, count(*) FILTER (code = '') AS n_empty, avg(length(code)) AS mean_length
FROM {with_clean_code("answers")}
GROUP BY has_block, opening_fence, closing_fence
"""

CONVERSION_RESULTS = f"""{_BASE_CTES}
SELECT request_id, parsed, coalesce(n, 0) AS n_snippets, coalesce(snippets, '') AS snippets,
       coalesce(code, '') AS code
FROM asked
LEFT JOIN selections USING (request_id)
LEFT JOIN contexts USING (request_id)
LEFT JOIN {with_clean_code("answers")} USING (request_id)
"""

_ASCII_JSON_ARRAY = r"""
'[' || coalesce(list_aggregate(list_transform(names, lambda name: '"' || coalesce(list_aggregate(list_transform(
    regexp_extract_all(name, '(?s).'),
    lambda letter: CASE
        WHEN letter IN ('"', '\') THEN '\' || letter
        WHEN unicode(letter) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(letter) - 7]
        WHEN unicode(letter) BETWEEN 32 AND 126 THEN letter
        WHEN unicode(letter) < 65536 THEN printf('\u%04x', unicode(letter))
        ELSE printf('\u%04x\u%04x', 55232 + unicode(letter) // 1024, 56320 + unicode(letter) % 1024)
    END
), 'string_agg', ''), '') || '"'), 'string_agg', ', '), '') || ']'
"""

WORKFLOW_MESSAGES = f"""{_BASE_CTES}, runs AS (
    SELECT request_id, to_select, to_generate, parsed, names FROM prompts LEFT JOIN selections USING (request_id)
), messages AS (
    SELECT request_id, 0 AS part, unnest(range(7)) AS step, unnest([
        'log:Analyzing',
        'prompt:selection:' || to_select,
        if(parsed, NULL, 'log:Could not parse'),
        'selection:' || {_ASCII_JSON_ARRAY},
        coalesce(
            'log:Selected snippets: ' || list_aggregate(names, 'string_agg', ', '),
            'log:No specific snippets selected'
        ),
        'log:Generating',
        'prompt:generation:' || to_generate
    ]) AS content
    FROM runs
    UNION ALL
    SELECT request_id, 1, seq, 'code:' || content FROM chunks SEMI JOIN asked USING (request_id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY part, step) - 1 AS seq, content
FROM messages WHERE content IS NOT NULL
"""
