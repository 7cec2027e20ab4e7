"""Brute-force DuckDB reference queries for the k-means analyses."""

from lexmast.plans.towers_sql import (
    CURRENT_TOWERS,
    FINITE,
    IS_POINT,
    IS_SEED,
    ON_MAP,
    SEED_ID,
    X_Y,
)

DISTANCE = "sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))"


def labelling(points: str, centroids: str) -> str:
    """Build SQL that adds each point's nearest ``centroid`` and ``distance`` within ``part``."""
    return f"""
    SELECT p.*, coalesce(best.id, -1) AS centroid, best.distance
    FROM {points} p LEFT JOIN (
        SELECT part, row_id, arg_min(c.id, ({DISTANCE}, c.id)) AS id, min({DISTANCE}) AS distance
        FROM {points} p JOIN {centroids} c USING (part) GROUP BY part, row_id
    ) best USING (part, row_id)"""


def iterations(
    max_iter: int, points: str = "points", seeds: str = "seeds", cte_name: str = "steps"
) -> str:
    """Build a recursive CTE of the centroids after each k-means iteration.

    Points have columns (part, row_id, x, y, weight) and seeds have (part, id, x, y). Each ``part``
    is clustered independently.
    """
    return f"""
{cte_name}(iteration, part, id, x, y, n_points) AS (
    SELECT 0, part, id, x, y, 0::BIGINT FROM {seeds}
    UNION ALL
    SELECT iteration + 1, part, id,
        sum(weight * x) / sum(weight), sum(weight * y) / sum(weight), count(*)
    FROM (
        SELECT iteration, part, row_id, p.x, p.y, weight, arg_min(c.id, ({DISTANCE}, c.id)) AS id
        FROM {points} p JOIN {cte_name} c USING (part) WHERE iteration < {max_iter} GROUP BY ALL
    )
    GROUP BY iteration, part, id
)"""


def with_kmeans(points: str, seeds: str, max_iter: int = 10) -> str:
    """Build the CTEs ``points``, ``seeds``, ``steps``, final ``centroids`` and ``labelled``."""
    return f"""
WITH RECURSIVE points AS MATERIALIZED ({points}),
seeds AS MATERIALIZED ({seeds}),{iterations(max_iter)},
centroids AS MATERIALIZED (SELECT * FROM steps WHERE iteration = {max_iter}),
labelled AS MATERIALIZED ({labelling("points", "centroids")})
"""


def with_tower_kmeans(
    k: int | None,
    max_iter: int = 10,
    *,
    towers: str = "towers",
    part: str = "0",
    weight: str = "1",
) -> str:
    """Build k-means CTEs for non-LTE towers, seeded by the first ``k`` LTE towers per ``part``."""
    qualify = (
        f"QUALIFY row_number() OVER (PARTITION BY part ORDER BY row_id) <= {k}"
        if k
        else ""
    )
    return with_kmeans(
        f"SELECT *, {part} AS part, {X_Y}, {weight} AS weight FROM {towers} WHERE {IS_POINT}",
        f"""SELECT row_id, {part} AS part, {SEED_ID} AS id, {X_Y}
        FROM {towers} WHERE {IS_SEED} {qualify}""",
        max_iter,
    )


ASSIGNMENTS = "SELECT centroid, x AS lon, y AS lat FROM labelled"

_FINITE_XY = "isfinite(x) AND isfinite(y)"
_BLOB_POINTS = f"""
SELECT 0 AS part, point_id AS row_id, x, y, 1 AS weight FROM blob_points WHERE {_FINITE_XY}
"""
_START_CENTERS = (
    f"SELECT 0 AS part, center_id AS id, x, y FROM start_centers WHERE {_FINITE_XY}"
)
_N_POINTS = "(SELECT count(*) FROM labelled WHERE centroid = c.id) AS n_points"

NEAREST_CENTERS = with_kmeans(_BLOB_POINTS, _START_CENTERS, 0) + """
SELECT point_id, coalesce(centroid, -1) AS centroid, distance
FROM blob_points LEFT JOIN labelled ON point_id = row_id
"""

RUN_CENTROIDS = f"""
SELECT run_id, centroid AS id, avg(lon) AS lon, avg(lat) AS lat
FROM plot_points WHERE centroid IS NOT NULL AND {FINITE} GROUP BY run_id, centroid
"""

POINT_CENTROIDS = (
    with_kmeans(_BLOB_POINTS, _START_CENTERS)
    + f"SELECT id, x, y, {_N_POINTS} FROM centroids c"
)

TOWER_CENTROIDS = with_tower_kmeans(500) + "SELECT id, x, y FROM centroids"
TOWER_CLUSTERS = with_tower_kmeans(500) + ASSIGNMENTS
COARSE_TOWER_CLUSTERS = with_tower_kmeans(50) + ASSIGNMENTS
ALL_SEED_CLUSTERS = with_tower_kmeans(None) + ASSIGNMENTS

CHOSEN_NETWORK_CLUSTERS = (
    with_tower_kmeans(250, towers="(FROM towers WHERE contains('12,77', net::VARCHAR))")
    + ASSIGNMENTS
)

LONG_RUN_CENTROIDS = with_tower_kmeans(500, 50) + f"""
SELECT id AS centroid, x AS lon, y AS lat, {_N_POINTS} FROM centroids c
"""

CLUSTERS_PER_NETWORK = (
    with_tower_kmeans(
        50,
        towers="(FROM towers WHERE mcc IS NOT NULL AND net IS NOT NULL)",
        part="mcc || ' ' || net",
    )
    + "SELECT row_id, mcc, net, centroid FROM labelled"
)

CLUSTERS_PER_REGION = (
    with_tower_kmeans(
        None,
        towers=f"(FROM towers WHERE {ON_MAP})",
        part="1000 * floor(lon) + floor(lat)",
    )
    + "SELECT row_id, floor(x)::INT AS region_x, floor(y)::INT AS region_y, centroid FROM labelled"
)

WEIGHTED_CENTROIDS = with_tower_kmeans(500, weight="greatest(samples, 1)") + f"""
SELECT id AS centroid, x AS lon, y AS lat, {_N_POINTS},
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM labelled WHERE centroid = c.id) AS total_weight
FROM centroids c
"""

REFRESHED_CENTROIDS = with_tower_kmeans(500) + f""",
updated_points AS MATERIALIZED (
    SELECT 0 AS part, row_number() OVER () AS row_id, {X_Y}, 1 AS weight
    FROM ({CURRENT_TOWERS}) WHERE {IS_POINT}
),{iterations(5, "updated_points", "centroids", "refreshed")}
SELECT id AS centroid, x AS lon, y AS lat, n_points FROM refreshed WHERE iteration = 5
"""

BORDER_TOWERS = with_tower_kmeans(500) + f""",
nearest AS (
    SELECT row_id, min(struct_pack(distance := {DISTANCE}, id := c.id), 2) AS two
    FROM points p JOIN centroids c USING (part) GROUP BY row_id
)
SELECT row_id, two[1].id AS centroid, two[1].distance AS distance,
    two[2].id AS other_centroid, two[2].distance AS other_distance
FROM nearest WHERE two[2].distance <= 1.25 * two[1].distance
"""

RADIO_MIX = with_tower_kmeans(500) + """
SELECT centroid, radio, count(*) AS n_towers, count(DISTINCT [mcc, net]) AS n_networks,
    coalesce(sum(samples), 0)::BIGINT AS total_samples,
    count(*) / sum(count(*)) OVER (PARTITION BY centroid) AS tower_share
FROM labelled GROUP BY centroid, radio
"""

SEED_DRIFT = with_tower_kmeans(500) + f"""
SELECT p.row_id, p.id AS centroid, {DISTANCE} AS drift,
    (SELECT count(*) FROM labelled WHERE labelled.centroid = p.id) AS n_points,
    (SELECT nullif(max(iteration), 10) + 1 FROM steps WHERE steps.id = p.id) AS lost_in_round
FROM seeds p LEFT JOIN centroids c USING (id)
"""

SEED_TRIALS = (
    with_kmeans(
        f"SELECT unnest(range(1, 9)) AS part, row_id, {X_Y}, 1 AS weight FROM towers WHERE {IS_POINT}",
        f"""SELECT (row_number() OVER (ORDER BY row_id) + 49) // 50 AS part, {SEED_ID} AS id, {X_Y}
    FROM towers WHERE {IS_SEED}""",
    )
    + """
SELECT *, row_number() OVER (ORDER BY sse, trial) = 1 AS is_best
FROM (
    SELECT part::INT AS trial, count(DISTINCT centroid) AS n_clusters,
        sum(distance * distance) AS sse
    FROM labelled WHERE distance IS NOT NULL GROUP BY part
)
"""
)
