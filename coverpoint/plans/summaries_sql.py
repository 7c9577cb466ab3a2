"""DuckDB reference queries for the summary jobs."""

from coverpoint.plans.shared_sql import (
    PICKUP_HOUR,
    PICKUPS,
    READINGS,
    SPECTRA,
    is_valid_point,
    objective,
    squared_distance,
    farthest_first_traversal,
)


def _grouped_points_sql(
    points: str, group_key: str, predicate: str = "grp IS NOT NULL"
) -> str:
    return f"(SELECT {group_key} AS grp, id, coords, 1::BIGINT AS weight FROM {points} WHERE {predicate})"


_BUCKET = "((id % 64 + 64) % 64)::INT"
_EMBEDDINGS = (
    "(SELECT vec_id AS id, embedding::DOUBLE[] AS coords, label FROM embeddings)"
)

FARTHEST_FIRST = f"""
SELECT pick_idx, id AS scan_id, gap FROM {farthest_first_traversal(_grouped_points_sql(SPECTRA, "0"), 20, 48)}
"""

FARTHEST_FIRST_BY_FLEET = f"""
SELECT grp AS fleet_id, pick_idx, id AS pickup_id, gap
FROM {farthest_first_traversal(_grouped_points_sql(PICKUPS, "fleet_id"), 8, 2)}
"""

EMBEDDING_REPRESENTATIVES_BY_LABEL = f"""
SELECT grp AS label, pick_idx, id AS vec_id, weight
FROM {farthest_first_traversal(_grouped_points_sql(_EMBEDDINGS, "label", is_valid_point("coords", 64)), 6, 64)}
"""

WEIGHTED_CORESET = f"""
SELECT grp AS bucket, pick_idx, id AS pickup_id, coords[1] AS lat, coords[2] AS lon, weight, reach
FROM {farthest_first_traversal(_grouped_points_sql(PICKUPS, _BUCKET), 32, 2)}
"""

MERGE_CORESETS = f"""
WITH pooled AS (
    SELECT 0 AS grp, id, coords, weight FROM {farthest_first_traversal(_grouped_points_sql(READINGS, _BUCKET), 48, 7)}
)
SELECT pick_idx, id AS reading_id, weight FROM {farthest_first_traversal("pooled", 48, 7)}
"""

RADIUS_BY_CENTER_COUNT = f"""
WITH dists AS (
    SELECT pick_idx + 1 AS k, c.id AS reading_id,
           sqrt(min({squared_distance("p.coords", "c.coords", 7)})
                OVER (PARTITION BY p.id ORDER BY pick_idx)) AS dist
    FROM {READINGS} p, {farthest_first_traversal(_grouped_points_sql(READINGS, "0"), 24, 7)} c
)
SELECT k, reading_id, max(dist) AS radius, {objective(100)} AS objective
FROM dists GROUP BY k, reading_id
"""

REFRESH_HOURLY_CORESETS = f"""
SELECT grp AS hour_start, pick_idx, id AS pickup_id, weight
FROM {farthest_first_traversal(_grouped_points_sql(PICKUPS, PICKUP_HOUR), 29, 2)}
"""
