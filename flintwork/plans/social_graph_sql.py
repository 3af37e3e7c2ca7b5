"""DuckDB reference queries for the ``social_graph`` jobs."""

_VALID_EDGES_CTE = """
WITH kept AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY src) AS weight
    FROM edges WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
)"""

_PAGERANK_ITERATION_TEMPLATE = """, ranks{next} AS (
    SELECT people.id, 0.15 + 0.85 * coalesce(sum(source.rank * weight), 0) AS rank
    FROM people LEFT JOIN kept ON dst = people.id LEFT JOIN ranks{last} AS source ON src = source.id
    GROUP BY people.id
)"""

_PAGERANK_CTE = f"""{_VALID_EDGES_CTE}, ranks0 AS (SELECT id, 1::DOUBLE AS rank FROM people)
{"".join(_PAGERANK_ITERATION_TEMPLATE.format(last=i, next=i + 1) for i in range(10))}, ranked AS (
    SELECT id, name, age, rank / avg(rank) OVER () AS pagerank FROM people JOIN ranks10 USING (id)
)"""

GRAPH_BUILD = """
SELECT src, a.name AS src_name, a.age AS src_age, dst, b.name AS dst_name, b.age AS dst_age, relationship
FROM edges JOIN people AS a ON src = a.id JOIN people AS b ON dst = b.id
"""

GRAPH_INTEGRITY_REPORT = f"""{_VALID_EDGES_CTE}
SELECT (SELECT count(*) FROM people) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM edges WHERE src IS NULL OR dst IS NULL) AS n_null_endpoint,
       (SELECT count(src || dst) FROM edges) - (SELECT count(*) FROM kept) AS n_unknown_endpoint,
       (SELECT count(*) FROM kept) AS n_kept,
       (SELECT count(*) FROM kept WHERE src = dst) AS n_self_loops,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM kept) AS n_parallel,
       (SELECT count(*) FROM people WHERE id NOT IN (SELECT src FROM kept UNION SELECT dst FROM kept))
           AS n_isolated,
       (SELECT count(*) FROM (SELECT dst FROM kept EXCEPT SELECT src FROM kept)) AS n_sinks
"""

GRAPH_DEGREES = f"""{_VALID_EDGES_CTE}, incoming AS (
    SELECT dst AS id, count(*) AS n, avg(age) AS mean_source_age FROM kept JOIN people ON src = id GROUP BY dst
), outgoing AS (
    SELECT src AS id, count(*) AS n FROM kept GROUP BY src
)
SELECT id, coalesce(incoming.n, 0) AS in_degree, coalesce(outgoing.n, 0) AS out_degree, mean_source_age
FROM people LEFT JOIN incoming USING (id) LEFT JOIN outgoing USING (id)
"""

GRAPH_PAGERANK = f"{_PAGERANK_CTE} SELECT * FROM ranked"

GRAPH_EDGE_WEIGHTS = (
    f"{_VALID_EDGES_CTE} SELECT src, dst, relationship, weight FROM kept"
)

CITY_PAGERANK = f"""{_PAGERANK_CTE}
SELECT city, count(*) AS n_people, sum(pagerank) AS total_rank, avg(pagerank) AS mean_rank
FROM ranked JOIN (SELECT DISTINCT name, city FROM cities) USING (name)
WHERE age > 21
GROUP BY city
"""

GRAPH_MUTUAL_EDGES = """
SELECT a.id AS a_id, a.name AS a_name, a.age AS a_age, e.relationship AS e_relationship,
       b.id AS b_id, b.name AS b_name, b.age AS b_age, e2.relationship AS e2_relationship
FROM edges AS e
JOIN edges AS e2 ON e.src = e2.dst AND e.dst = e2.src
JOIN people AS a ON e.src = a.id
JOIN people AS b ON e.dst = b.id
"""

GRAPH_ONE_WAY_EDGES = f"""{_VALID_EDGES_CTE}
SELECT src, dst, relationship FROM kept AS e
WHERE NOT EXISTS (SELECT 1 FROM kept AS back WHERE back.src = e.dst AND back.dst = e.src)
"""

GRAPH_MOTIF_CHAINS = f"""{_VALID_EDGES_CTE}
SELECT ab.src AS a_id, bc.dst AS c_id, count(*) AS n_chains, count(DISTINCT ab.dst) AS n_between
FROM kept AS ab JOIN kept AS bc ON ab.dst = bc.src
WHERE ab.relationship = 'friend' AND bc.relationship = 'friend' AND ab.src <> bc.dst
GROUP BY ab.src, bc.dst
"""

GRAPH_MOTIF_CYCLES = f"""{_VALID_EDGES_CTE}
SELECT ab.src AS a_id, bc.src AS b_id, ca.src AS c_id
FROM kept AS ab JOIN kept AS bc ON ab.dst = bc.src JOIN kept AS ca ON bc.dst = ca.src AND ca.dst = ab.src
"""
