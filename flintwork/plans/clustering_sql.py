"""Equivalent DuckDB SQL for ``clustering`` jobs that do not use random initialization."""

_POINTS_CTE = """
WITH usable AS (
    SELECT * FROM feature_rows WHERE isfinite(feature1) AND isfinite(feature2)
), points AS MATERIALIZED (
    SELECT row_id, label,
           coalesce(feature1 / nullif(stddev_samp(feature1) OVER (), 0), 0) AS x,
           coalesce(feature2 / nullif(stddev_samp(feature2) OVER (), 0), 0) AS y
    FROM usable
)"""

NEAREST_CENTRE_ASSIGNMENT = f"""{_POINTS_CTE}, centres AS (
    SELECT label, avg(x) AS x, avg(y) AS y FROM points WHERE label IS NOT NULL GROUP BY label
), nearest AS (
    SELECT row_id, list_min(list_transform(
        candidates, lambda c: {{'sq_distance': (x - c.x) ** 2 + (y - c.y) ** 2, 'cluster': c.label}}
    )) AS best
    FROM (SELECT *, (SELECT list(centres) FROM centres) AS candidates FROM points)
)
SELECT row_id, best.cluster, best.sq_distance FROM nearest WHERE best IS NOT NULL
"""

SILHOUETTE_BY_LABEL = f"""{_POINTS_CTE}, totals AS (
    SELECT label, count(*) AS n, sum(feature1) AS x, sum(feature2) AS y, sum(feature1 ** 2 + feature2 ** 2) AS squares
    FROM usable WHERE label IS NOT NULL GROUP BY label
), sums AS (
    SELECT label, list_transform(all_totals, lambda t: {{
        'own': t.label = label,
        'mean': (t.n * (feature1 ** 2 + feature2 ** 2) - 2 * (feature1 * t.x + feature2 * t.y) + t.squares)
                / nullif(t.n - (t.label = label)::INTEGER, 0)
    }}) AS distances
    FROM (SELECT *, (SELECT list(totals) FROM totals) AS all_totals FROM usable WHERE label IS NOT NULL)
), scores AS (
    SELECT label, list_filter(distances, lambda d: d.own)[1].mean AS a,
           list_min(list_filter(distances, lambda d: NOT d.own)).mean AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM sums
)
SELECT label, count(*) AS n_rows, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY label
"""
