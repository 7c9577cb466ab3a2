"""DuckDB reference queries that compute the streaming jobs' final results from the full tables."""

from coverpoint.plans.shared_sql import (
    PARSED_LINES,
    PICKUP_HOUR,
    PICKUPS_WITH_NEAREST_HUB,
    objective,
)

POINT_FILE_COUNTS = f"""
SELECT dataset, file_name, count(coords) AS n_points, count(*) - count(coords) AS n_malformed,
       min(len(coords))::INT AS min_dim, max(len(coords))::INT AS max_dim
FROM {PARSED_LINES} GROUP BY dataset, file_name
"""

OUTLIER_ALERTS = f"""
SELECT DISTINCT id AS pickup_id, center_id, dist FROM {PICKUPS_WITH_NEAREST_HUB} WHERE dist > 0.25
"""

HOURLY_CENTER_WEIGHTS = f"""
SELECT {PICKUP_HOUR} AS hour_start, center_id, count(*) AS weight, max(dist) AS radius
FROM {PICKUPS_WITH_NEAREST_HUB} WHERE pickup_ts IS NOT NULL AND center_id IS NOT NULL GROUP BY ALL
"""

OBJECTIVE_BY_FLEET = f"""
SELECT fleet_id, count(*) AS n_points, {objective(10)} AS objective
FROM {PICKUPS_WITH_NEAREST_HUB} WHERE fleet_id IS NOT NULL GROUP BY fleet_id
"""
