"""DuckDB reference queries for the ``relational`` jobs."""

SEGMENT_ORDER_VALUE = """
SELECT c_mktsegment AS segment, count(*) AS n_orders, avg(o_totalprice) AS mean_price
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_totalprice > 100000 AND isfinite(o_totalprice)
GROUP BY c_mktsegment
"""

PEOPLE_PARQUET_EXPORT = "SELECT id, name, age, height FROM people"

PEOPLE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY name NULLS LAST, id) - 1)::INTEGER AS place, id, name, age, height
FROM people
QUALIFY place < 20
"""

MEAN_HEIGHT_BY_AGE = "SELECT age, avg(height) AS mean_height FROM people GROUP BY age"

PEOPLE_CITY_JOIN = (
    "SELECT name, id, age, height, city FROM people JOIN cities USING (name)"
)

INLINE_LOOKUP_JOIN = """
SELECT age, bond, count(*) AS n_edges, sum(points)::BIGINT AS points
FROM edges
JOIN people ON src = id
JOIN (VALUES ('friend', 'close'), ('follow', 'loose')) AS bonds (relationship, bond) USING (relationship)
JOIN (VALUES ('close', 3), ('loose', 1)) AS worth (bond, points) USING (bond)
WHERE age IN (18, 21, 30, 40, 65)
GROUP BY age, bond
"""

EXPRESSION_PROJECTION = """
SELECT line_id, line_id::VARCHAR AS id_text, value,
       epoch_us(arrived_at) - epoch_us(event_time) AS delay_micros,
       delay_micros > 600000000 AS delayed
FROM stream_lines
"""

NUMBERS_DOUBLED_SUM = """
SELECT sum(value::HUGEINT * 2)::DECIMAL(38, 0) AS total, count(value) AS n_values FROM numbers
"""

NUMBERS_EVEN = "SELECT value FROM numbers WHERE value % 2 = 0"
