"""DuckDB reference queries for the cluster summaries, metrics and plots."""

from lexmast.plans.towers_sql import FINITE, ON_MAP

_DISTANCE_TO_MEAN = (
    "sqrt((lon - mean_lon) * (lon - mean_lon) + (lat - mean_lat) * (lat - mean_lat))"
)

_WITH_CLUSTERS = f"""
WITH points AS (FROM plot_points WHERE centroid IS NOT NULL AND {FINITE}),
clusters AS (
    SELECT run_id, centroid, count(*) AS n_points, avg(lon) AS mean_lon, avg(lat) AS mean_lat,
        min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
    FROM points GROUP BY run_id, centroid
)
"""

CLUSTER_SUMMARY = _WITH_CLUSTERS + "SELECT * FROM clusters"

CLUSTER_OUTLIERS = _WITH_CLUSTERS + f"""
SELECT *, sqrt(avg(distance * distance) OVER (PARTITION BY run_id, centroid)) AS radius
FROM (SELECT points.*, {_DISTANCE_TO_MEAN} AS distance FROM points JOIN clusters USING (run_id, centroid))
QUALIFY distance > 3 * radius * (1 + 5e-10)
"""

CLUSTER_SILHOUETTE = _WITH_CLUSTERS + f""",
measured AS (
    SELECT run_id, line_no, p.centroid,
        min({_DISTANCE_TO_MEAN}) FILTER (c.centroid = p.centroid) AS a,
        min({_DISTANCE_TO_MEAN}) FILTER (c.centroid <> p.centroid) AS b
    FROM points p JOIN clusters c USING (run_id) GROUP BY ALL
)
SELECT run_id, centroid, count(*) AS n_points,
    avg(CASE WHEN a = b THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
    count(*) FILTER (b < a - 1e-9) AS n_misplaced
FROM measured GROUP BY run_id, centroid
"""

RUN_AGREEMENT = _WITH_CLUSTERS + """,
positions AS (
    SELECT run_id, dense_rank() OVER (ORDER BY run_id) AS run_no, lon, lat, min(centroid) AS label
    FROM points GROUP BY run_id, lon, lat
),
shared AS (
    SELECT a.run_id, b.run_id AS next_run_id, a.label, b.label AS next_label,
        count(*) OVER (PARTITION BY a.run_id, a.label, b.label) - 1 AS in_both,
        count(*) OVER (PARTITION BY a.run_id, a.label) - 1 AS in_first,
        count(*) OVER (PARTITION BY a.run_id, b.label) - 1 AS in_second
    FROM positions a JOIN positions b ON b.run_no = a.run_no + 1 AND a.lon = b.lon AND a.lat = b.lat
),
pairs AS (
    SELECT run_id, next_run_id, count(*) AS n_shared, count(DISTINCT label) AS n_clusters,
        count(DISTINCT next_label) AS next_n_clusters, sum(in_both) / 2 AS observed,
        sum(in_first) * sum(in_second) / (2 * count(*) * (count(*) - 1)) AS expected,
        (sum(in_first) + sum(in_second)) / 4 AS most
    FROM shared GROUP BY run_id, next_run_id HAVING count(*) > 1
)
SELECT * EXCLUDE (observed, expected, most),
    if(most = expected, 1, round((observed - expected) / (most - expected), 9)) AS adjusted_rand
FROM pairs
"""

PLOT_GRID = _WITH_CLUSTERS + """
SELECT run_id, centroid, floor(64 * lon)::BIGINT AS gx, floor(64 * lat)::BIGINT AS gy,
    ((dense_rank() OVER (PARTITION BY run_id ORDER BY centroid) - 1) % 16)::INT AS color_index,
    count(*) AS n_points
FROM points GROUP BY run_id, centroid, gx, gy
"""

ZOOM_TILES = _WITH_CLUSTERS + f""",
counted AS (
    SELECT run_id, zoom, floor(lon * (1 << zoom))::INT AS tile_x,
        floor(lat * (1 << zoom))::INT AS tile_y, centroid, count(*) AS n
    FROM (SELECT *, unnest(range(9))::INT AS zoom FROM points WHERE {ON_MAP}) GROUP BY ALL
)
SELECT run_id, zoom, tile_x, tile_y, sum(n)::BIGINT AS n_points, count(*) AS n_clusters,
    first(centroid ORDER BY n DESC, centroid) AS top_centroid
FROM counted GROUP BY run_id, zoom, tile_x, tile_y
"""
