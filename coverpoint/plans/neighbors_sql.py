"""DuckDB reference queries for the distance join jobs."""

from coverpoint.plans.shared_sql import (
    PICKUPS,
    READINGS,
    SITES,
    STANDS,
    nearest_center,
    squared_distance,
)

_PAIR_DISTANCE = f"sqrt({squared_distance('a.coords', 'b.coords', 2)})"


def _within_radius_sql(radius: float) -> str:
    """Build the distance join condition. The first-axis range filter only prunes pairs for speed."""
    range_filter = (
        f"b.coords[1] BETWEEN a.coords[1] - {2 * radius} AND a.coords[1] + {2 * radius}"
    )
    return f"{range_filter} AND {_PAIR_DISTANCE} < {radius}::DOUBLE"


BALL_WEIGHTS = f"""
SELECT a.id AS site_id, sum(b.weight)::BIGINT AS ball_weight
FROM {SITES} a JOIN {SITES} b ON {_within_radius_sql(5)} GROUP BY a.id
"""

DENSEST_POINT = f"""
SELECT a.id AS site_id, sum(b.weight)::BIGINT AS ball_weight
FROM {SITES} a JOIN {SITES} b ON {_within_radius_sql(20)}
GROUP BY a.id ORDER BY ball_weight DESC, a.id LIMIT 1
"""

SITE_PAIRS_WITHIN_RADIUS = f"""
SELECT a.id AS site_a, b.id AS site_b, {_PAIR_DISTANCE} AS dist
FROM {SITES} a JOIN {SITES} b ON {_within_radius_sql(5)} WHERE a.id < b.id
"""

CLOSEST_DISTINCT_PAIR = f"""
SELECT reading_a, reading_b, sqrt(square) AS dist
FROM (
    SELECT a.id AS reading_a, b.id AS reading_b, {squared_distance("a.coords", "b.coords", 7)} AS square
    FROM {READINGS} a JOIN {READINGS} b ON a.id < b.id
) WHERE square > 0 ORDER BY square, reading_a, reading_b LIMIT 1
"""

ISOLATED_PICKUPS = f"""
SELECT a.id AS pickup_id, count(*) AS ball_weight
FROM (SELECT DISTINCT id, coords FROM {PICKUPS}) a JOIN {PICKUPS} b ON {_within_radius_sql(0.01)}
GROUP BY a.id HAVING count(*) <= 5
"""

NEAREST_STAND_JOIN = f"""
SELECT DISTINCT id AS pickup_id, center_id AS stand_id, dist FROM {nearest_center(PICKUPS, STANDS, 2)}
"""

PICKUPS_BEYOND_STAND_REACH = f"""
SELECT DISTINCT id AS pickup_id, coords[1] AS lat, coords[2] AS lon
FROM {nearest_center(PICKUPS, STANDS, 2)} WHERE (dist <= 0.003::DOUBLE) IS NOT TRUE
"""

STAND_SPACING = f"""
SELECT a.center_id AS stand_id, b.center_id AS neighbor_id, {_PAIR_DISTANCE} AS dist
FROM {STANDS} a LEFT JOIN {STANDS} b ON a.center_id != b.center_id
QUALIFY row_number() OVER (
    PARTITION BY a.center_id ORDER BY {squared_distance("a.coords", "b.coords", 2)}, b.center_id
) = 1
"""
