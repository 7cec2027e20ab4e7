"""Brute-force DuckDB reference queries for the nearest-neighbour, coverage and region analyses."""

from lexmast.plans.clustering_sql import DISTANCE
from lexmast.plans.towers_sql import FINITE, IS_POINT, ON_MAP, X_Y

_HAVERSINE_METRES = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(c.y - p.y) / 2), 2)
    + cos(radians(p.y)) * cos(radians(c.y)) * pow(sin(radians(c.x - p.x) / 2), 2))))"""

_WITH_NETWORKS = f"""
WITH placed AS (SELECT *, {X_Y} FROM towers WHERE {ON_MAP} AND mcc IS NOT NULL AND net IS NOT NULL),
points AS (FROM placed WHERE {IS_POINT}),
sites AS (FROM placed WHERE radio = 'LTE')
"""

NEAREST_LTE = f"""
WITH points AS (SELECT row_id, {X_Y} FROM towers WHERE {IS_POINT}),
sites AS (SELECT row_id, {X_Y} FROM towers WHERE radio = 'LTE' AND {FINITE})
SELECT row_id, lte_row_id, distance
FROM points p, LATERAL (
    SELECT arg_min(c.row_id, ({DISTANCE}, c.row_id)) AS lte_row_id, min({DISTANCE}) AS distance
    FROM sites c
)
"""

NEAREST_LTE_IN_NETWORK = _WITH_NETWORKS + f"""
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY round(1000 * distance_m), lte_row_id))::INT
        AS neighbour_no,
    lte_row_id, distance_m
FROM (
    SELECT p.row_id, c.row_id AS lte_row_id, {_HAVERSINE_METRES} AS distance_m
    FROM points p JOIN sites c USING (mcc, net)
)
QUALIFY neighbour_no <= 3
"""

COVERAGE_GAPS = _WITH_NETWORKS + f"""
SELECT p.row_id, mcc, net, count(*) FILTER (c.range_m > 0 AND {_HAVERSINE_METRES} <= c.range_m) = 0 AS in_gap
FROM points p LEFT JOIN sites c USING (mcc, net) GROUP BY ALL
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE points AS (SELECT row_id, {X_Y} FROM towers WHERE {FINITE}),
neighbours AS MATERIALIZED (
    SELECT p.row_id AS a, c.row_id AS b
    FROM points p JOIN points c ON c.x BETWEEN p.x - 0.006 AND p.x + 0.006
    WHERE {DISTANCE} <= 0.005
),
cores AS MATERIALIZED (SELECT a FROM neighbours GROUP BY a HAVING count(*) >= 5),
labels(a, cluster_id) USING KEY (a) AS (
    SELECT a, a FROM cores
    UNION ALL
    SELECT known.a, min(labels.cluster_id)
    FROM labels JOIN neighbours USING (a) JOIN recurring.labels known ON known.a = b
    WHERE labels.cluster_id < known.cluster_id GROUP BY known.a
)
SELECT b AS row_id,
    CASE WHEN bool_or(labels.a = b) THEN 'core' WHEN count(cluster_id) > 0 THEN 'border'
        ELSE 'noise' END AS tower_role,
    min(cluster_id) AS cluster_id
FROM neighbours LEFT JOIN labels ON labels.a = neighbours.a GROUP BY b
"""

MAP_REGIONS = f"""
WITH RECURSIVE points AS (SELECT {X_Y} FROM towers WHERE {ON_MAP}),
boxed(box_path, west, east, south, north, x, y) AS (
    SELECT '', -180e0, 180e0, -90e0, 90e0, x, y FROM points
    UNION ALL
    SELECT box_path || ((x >= mid_x)::INT + 2 * (y >= mid_y)::INT),
        if(x >= mid_x, mid_x, west), if(x >= mid_x, east, mid_x),
        if(y >= mid_y, mid_y, south), if(y >= mid_y, north, mid_y), x, y
    FROM (
        SELECT *, (west + east) / 2 AS mid_x, (south + north) / 2 AS mid_y
        FROM boxed WHERE length(box_path) < 16
        QUALIFY 200 * count(*) OVER (PARTITION BY box_path) > (SELECT count(*) FROM points)
    )
)
SELECT box_path, west, east, south, north, count(*) AS n_towers FROM boxed GROUP BY ALL
HAVING length(box_path) = 16 OR 200 * count(*) <= (SELECT count(*) FROM points)
"""
