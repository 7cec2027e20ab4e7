"""DuckDB reference queries for the tower filters, data quality checks and storage jobs."""

FINITE = "isfinite(lon) AND isfinite(lat)"
ON_MAP = "abs(lon) <= 180 AND abs(lat) <= 90"
IS_SEED = f"radio = 'LTE' AND cell IS NOT NULL AND {FINITE}"
IS_POINT = f"radio NOT IN ('', 'LTE') AND {FINITE}"
HAS_CELL_KEY = " AND ".join(
    f"{column} IS NOT NULL" for column in ("radio", "mcc", "net", "area", "cell")
)
SEED_ID = "((cell & 2147483647) - (cell & 2147483648))::INT"
X_Y = "lon::DOUBLE AS x, lat::DOUBLE AS y"

CHOSEN_NETWORKS = """
SELECT row_id, radio, mcc, net, cell, lon, lat, net IN (12, 77, 410) AS exact_match
FROM towers WHERE contains('12,77,410', net::VARCHAR)
"""

LTE_TOWERS = "SELECT * FROM towers WHERE radio = 'LTE'"
NON_LTE_TOWERS = "SELECT * FROM towers WHERE radio <> 'LTE'"
SEED_CENTROIDS = f"SELECT {SEED_ID} AS id, {X_Y} FROM towers WHERE {IS_SEED}"
TOWER_POINTS = f"SELECT {X_Y} FROM towers WHERE {IS_POINT}"

FIRST_SEEDS = f"""
SELECT (row_number() OVER (ORDER BY cell, lon, lat))::INT AS seed_no, {SEED_ID} AS id, {X_Y}
FROM towers WHERE {IS_SEED} QUALIFY seed_no <= 500
"""

SEED_COUNTS = f"""
SELECT grouping(net) = 1 AS is_total, net, count(*) FILTER ({IS_SEED}) AS k,
    count(*) FILTER ({IS_POINT}) AS n_points, count(DISTINCT {SEED_ID}) FILTER ({IS_SEED}) AS n_ids
FROM towers WHERE radio <> '' AND {FINITE} GROUP BY ROLLUP (net)
"""

SEED_ID_COLLISIONS = f"""
SELECT id, count(*) AS n_seeds, count(DISTINCT cell) AS n_cell_numbers,
    count(DISTINCT [mcc, net]) AS n_networks,
    max(x) - min(x) AS lon_span, max(y) - min(y) AS lat_span
FROM (SELECT *, {SEED_ID} AS id, {X_Y} FROM towers WHERE {IS_SEED})
GROUP BY id HAVING count(*) > 1
"""

TOWER_AUDIT = f"""
SELECT mcc, net, count(*) AS n_rows,
    count(*) FILTER (({FINITE}) IS NOT TRUE) AS n_no_position,
    count(*) FILTER ({FINITE} AND NOT ({ON_MAP})) AS n_off_map,
    count(*) FILTER (lon = 0 AND lat = 0) AS n_at_origin,
    count(*) FILTER ((radio IN ('GSM', 'UMTS', 'LTE', 'CDMA', 'NR')) IS NOT TRUE) AS n_odd_radio,
    count(*) - count(DISTINCT [radio, area::VARCHAR, cell::VARCHAR]) AS n_repeats
FROM towers GROUP BY mcc, net
"""

CURRENT_TOWERS = f"""
SELECT * EXCLUDE (row_id, arrived_at)
FROM (SELECT * FROM towers UNION ALL BY NAME SELECT * FROM tower_updates)
WHERE {HAS_CELL_KEY}
QUALIFY 1 = row_number() OVER (
    PARTITION BY radio, mcc, net, area, cell
    ORDER BY updated DESC NULLS LAST, update_id DESC NULLS LAST, row_id DESC
)
"""

TOWERS_BY_REGION = f"""
SELECT floor(x / 10)::INT AS region_x, floor(y / 10)::INT AS region_y, count(*) AS n_towers,
    count(*) FILTER (radio = 'LTE') AS n_lte,
    min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat
FROM (
    SELECT radio, CASE WHEN {ON_MAP} THEN lon::DOUBLE END AS x,
        CASE WHEN {ON_MAP} THEN lat::DOUBLE END AS y
    FROM towers
)
GROUP BY region_x, region_y
"""
