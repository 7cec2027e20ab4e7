"""DuckDB reference queries for the file-based jobs."""

from lexmast.plans.clustering_sql import ASSIGNMENTS, with_kmeans, with_tower_kmeans
from lexmast.plans.towers_sql import ON_MAP
from lexmast.schemas import TOWER_HEADER


def _is_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL)"


def _is_number(expr: str, sql_type: str = "DOUBLE") -> str:
    pattern = "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND isfinite(TRY_CAST({expr} AS {sql_type})))"


_TOWER_LINES = f"""
SELECT *, coalesce(
    len(f) = 14 AND f[1] <> '' AND {_is_number("f[7]", "FLOAT")} AND {_is_number("f[8]", "FLOAT")}
    AND list_bool_and([v = '' OR {_is_integer("v")} FOR v IN f[2:6] || f[9:14]]), false) AS is_good
FROM (SELECT *, string_split(line, ',') AS f FROM tower_csv_lines)
"""

LOADED_TOWERS = f"""
SELECT file_id, line_no, f[1] AS radio, n[2] AS mcc, n[3] AS net, n[4] AS area, n[5] AS cell,
    n[6] AS unit, TRY_CAST(f[7] AS FLOAT) AS lon, TRY_CAST(f[8] AS FLOAT) AS lat,
    n[9] AS range_m, n[10] AS samples,
    n[11] AS changeable, n[12] AS created, n[13] AS updated, n[14] AS average_signal
FROM (SELECT *, [TRY_CAST(v AS BIGINT) FOR v IN f] AS n FROM ({_TOWER_LINES}))
WHERE line_no <> 1 AND is_good
"""

EXPORT_VALIDATION = f"""
SELECT file_id,
    bool_or(line_no = 1 AND line IN ('{TOWER_HEADER}', chr(65279) || '{TOWER_HEADER}'))
        AS has_header,
    count(*) FILTER (line_no <> 1) AS n_records,
    count(*) FILTER (line_no <> 1 AND len(f) <> 14) AS n_wrong_width,
    count(*) FILTER (line_no <> 1 AND len(f) = 14 AND NOT is_good) AS n_bad_values,
    min(line_no) FILTER (line_no <> 1 AND NOT is_good) AS first_bad_line,
    bool_and(line_no = 1 OR is_good) AS accepted
FROM ({_TOWER_LINES}) GROUP BY file_id
"""

PARSED_POINTS = f"""
SELECT TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y
FROM (SELECT string_split(line, ' ') AS f FROM point_lines)
WHERE len(f) = 2 AND {_is_number("f[1]")} AND {_is_number("f[2]")}
"""

PARSED_CENTERS = f"""
SELECT TRY_CAST(f[1] AS INT) AS id, TRY_CAST(f[2] AS DOUBLE) AS x, TRY_CAST(f[3] AS DOUBLE) AS y
FROM (SELECT string_split(line, ' ') AS f FROM center_lines)
WHERE len(f) = 3 AND {_is_integer("f[1]", "INT")} AND {_is_number("f[2]")} AND {_is_number("f[3]")}
"""

PARSED_ASSIGNMENTS = f"""
SELECT file_id, line_no, TRY_CAST(f[1] AS INT) AS centroid,
    TRY_CAST(f[2] AS DOUBLE) AS lon, TRY_CAST(f[3] AS DOUBLE) AS lat
FROM (SELECT *, [trim(v, ' ' || chr(9)) FOR v IN string_split(line, ',')] AS f FROM plot_csv_lines)
WHERE line_no <> 1
    AND {_is_integer("f[1]", "INT")} AND {_is_number("f[2]")} AND {_is_number("f[3]")}
"""

_TOWERS_IN_FILE_ORDER = f"""
(SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS row_id FROM ({LOADED_TOWERS}))
"""

TOWER_FILE_CLUSTERS = with_tower_kmeans(500, towers=_TOWERS_IN_FILE_ORDER) + ASSIGNMENTS

POINT_FILE_CLUSTERS = (
    with_kmeans(
        f"SELECT 0 AS part, row_number() OVER () AS row_id, x, y, 1 AS weight FROM ({PARSED_POINTS})",
        f"SELECT 0 AS part, * FROM ({PARSED_CENTERS})",
    )
    + "SELECT centroid, x, y FROM labelled"
)

PLOT_FILE_GRIDS = f"""
SELECT file_id, centroid, floor(64 * lon)::INT AS gx, floor(64 * lat)::INT AS gy,
    ((dense_rank() OVER (PARTITION BY file_id ORDER BY first_line) - 1) % 16)::INT AS color_index,
    count(*) AS n_points
FROM (
    SELECT *, min(line_no) OVER (PARTITION BY file_id, centroid) AS first_line
    FROM ({PARSED_ASSIGNMENTS}) WHERE {ON_MAP}
)
GROUP BY file_id, centroid, first_line, gx, gy
"""
