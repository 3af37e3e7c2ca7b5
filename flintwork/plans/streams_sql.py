"""DuckDB reference queries for the final results of the ``streams`` jobs."""

from flintwork.plans import clustering_sql, conversion_sql, run_logs_sql

_WORDS = (
    "(SELECT arrived_at, unnest(string_split(value, ' ')) AS word FROM stream_lines)"
)


def _window_start(time: str, length: str) -> str:
    return f"time_bucket(INTERVAL {length}, {time}, TIMESTAMP '1970-01-01')"


def _explode_sliding_windows(table: str, time: str) -> str:
    """Build a subquery that emits each row once per window containing it (30-second windows, 10-second slide)."""
    start_expr = (
        f"{_window_start(time, '10 SECONDS')} - to_seconds(unnest([0, 10, 20]))"
    )
    return f"(SELECT *, {start_expr} AS window_start FROM {table} WHERE {time} IS NOT NULL)"


_DELIVERED = f"""
WITH deliveries AS (
    SELECT date_trunc('hour', arrived_at) AS hour,
           max(max(event_time)) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTES AS watermark
    FROM stream_lines GROUP BY hour
), delivered AS (
    SELECT line_id, watermark, {_window_start("event_time", "5 MINUTES")} + INTERVAL 5 MINUTES AS window_end,
           CASE WHEN event_time IS NULL THEN 'no_time' WHEN window_end <= watermark THEN 'late' END AS reason
    FROM stream_lines JOIN deliveries ON date_trunc('hour', arrived_at) = hour
)
"""

WORD_COUNTS = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"

WINDOW_COUNT_BACKFILL = f"""
SELECT {_window_start("event_time", "5 MINUTES")} AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS n_lines
FROM stream_lines WHERE event_time IS NOT NULL
GROUP BY window_start
"""

STREAM_BATCH_WORD_COUNTS = f"""
SELECT date_trunc('second', arrived_at) AS batch_start, word, count(*) AS n FROM {_WORDS} GROUP BY ALL
"""

STREAM_RUNNING_WORD_COUNTS = WORD_COUNTS

STREAM_WORD_COUNTS_TO_PARQUET = WORD_COUNTS

STREAM_SLIDING_WORD_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, word, count(*) AS n
FROM {_explode_sliding_windows(_WORDS, "arrived_at")}
GROUP BY window_start, word
"""

STREAM_WINDOW_COUNTS = f"""{_DELIVERED}
SELECT window_end - INTERVAL 5 MINUTES AS window_start, window_end, count(*) AS n_lines
FROM delivered
WHERE reason IS NULL AND window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTES FROM stream_lines)
GROUP BY window_end
"""

STREAM_LATE_LINES = f"""{_DELIVERED}
SELECT line_id, reason, window_end, watermark FROM delivered WHERE reason IS NOT NULL
"""

STREAM_EVENT_SLIDING_SUMS = f"""
SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, event_type,
       count(*) AS n_events, sum(value) FILTER (isfinite(value)) AS total_value
FROM {_explode_sliding_windows("events", "ts")}
GROUP BY window_start, event_type
"""

STREAM_USER_REDUCE_WINDOW = f"""
SELECT window_start, sender, count(*) AS n_lines, first(value ORDER BY length(value) DESC, value) AS longest
FROM {_explode_sliding_windows("stream_lines", "arrived_at")}
WHERE value IS NOT NULL
GROUP BY window_start, sender
"""

STREAM_CLUSTER_SIZES = f"""
SELECT cluster, count(*) AS n_rows, avg(sq_distance) AS mean_sq_distance
FROM ({clustering_sql.NEAREST_CENTRE_ASSIGNMENT})
GROUP BY cluster
"""

STREAM_SELECTION_PROMPTS = conversion_sql.SELECTION_PROMPTS

STREAM_GENERATION_PROMPTS = conversion_sql.ANSWERED_GENERATION_PROMPTS

STREAM_MESSAGE_ROUTING = (
    run_logs_sql.ROUTED_MESSAGES
    + "SELECT run_id, seq, kind, subtype, payload FROM routed"
)

STREAM_RUN_CODE = f"""{run_logs_sql.ROUTED_MESSAGES}
SELECT run_id, n_chunks, raw, code FROM {conversion_sql.with_clean_code("joined")} WHERE n_chunks > 0
"""

STREAM_RUN_STATUS = run_logs_sql.RUN_STATUS
