"""DuckDB reference queries for the scoring jobs."""

from coverpoint.plans.shared_sql import (
    HUBS,
    MODES,
    PICKUP_DATE,
    PICKUPS,
    PICKUPS_WITH_NEAREST_HUB,
    READINGS,
    READINGS_WITH_NEAREST_MODE,
    SITES_WITH_NEAREST_DEPOT,
    SPECTRA,
    center_set,
    is_valid_point,
    nearest_center,
    objective,
    squared_distance,
)

DISTANCE_MATRIX = f"""
SELECT id AS reading_id, center_id, {squared_distance("p.coords", "c.coords", 7)} AS squared_dist,
       sqrt(squared_dist) AS dist
FROM {READINGS} p, {MODES} c
"""

ASSIGN_TO_CENTERS = f"""
SELECT DISTINCT id AS pickup_id, center_id, squared_dist FROM {PICKUPS_WITH_NEAREST_HUB}
"""

DISTANCE_TO_CENTERS = f"SELECT id AS reading_id, dist FROM {READINGS_WITH_NEAREST_MODE}"

CENTER_WEIGHTS = f"""
SELECT center_id, count(id) AS weight
FROM {HUBS} LEFT JOIN {PICKUPS_WITH_NEAREST_HUB} USING (center_id) GROUP BY center_id
"""

FARTHEST_POINT = f"""
SELECT id AS scan_id, center_id, squared_dist
FROM {nearest_center(SPECTRA, center_set("codebook", 48), 48)}
WHERE center_id IS NOT NULL ORDER BY squared_dist DESC, id LIMIT 1
"""

TOP_OUTLIERS = f"""
SELECT (row_number() OVER (ORDER BY dist DESC, id))::INT AS outlier_rank, id AS pickup_id, dist
FROM {PICKUPS_WITH_NEAREST_HUB} WHERE dist IS NOT NULL QUALIFY outlier_rank <= 100
"""

TOP_OUTLIERS_PER_CENTER = f"""
SELECT center_id,
       (row_number() OVER (PARTITION BY center_id ORDER BY dist DESC, id))::INT AS outlier_rank,
       id AS reading_id, dist
FROM {READINGS_WITH_NEAREST_MODE} WHERE dist IS NOT NULL QUALIFY outlier_rank <= 10
"""

CLUSTERING_OBJECTIVE = f"""
SELECT count(*) AS n_points, {objective(100)} AS objective FROM {READINGS_WITH_NEAREST_MODE}
"""

OBJECTIVE_BY_OUTLIER_BUDGET = f"""
SELECT z, dists[least(z + 1, len(dists))] AS objective
FROM (SELECT list(dist ORDER BY dist DESC) AS dists FROM {PICKUPS_WITH_NEAREST_HUB}),
     unnest([0, 1, 10, 100, 1000, 10000, 100000, 1000000]) budgets(z)
"""

WEIGHTED_OBJECTIVE = f"""
WITH ranked AS (
    SELECT dist, weight, sum(weight) OVER (ORDER BY dist DESC) AS from_here_on
    FROM {SITES_WITH_NEAREST_DEPOT}
), budgets AS (
    SELECT per_mille, ((SELECT coalesce(sum(weight), 0) FROM ranked) * per_mille // 1000)::BIGINT z
    FROM unnest([0, 1, 10, 100]) shares(per_mille)
)
SELECT per_mille, z, (SELECT max(dist) FROM ranked WHERE from_here_on > z) AS objective FROM budgets
"""

UNCOVERED_SITES = f"""
SELECT id AS site_id, weight FROM {SITES_WITH_NEAREST_DEPOT} WHERE (dist <= 3000) IS NOT TRUE
"""

COVERAGE_CHECK = f"""
SELECT radius, coalesce(sum(weight), 0)::BIGINT AS total_weight,
       coalesce(sum(weight) FILTER ((dist <= radius) IS NOT TRUE), 0)::BIGINT AS uncovered_weight,
       uncovered_weight <= 200 AS feasible
FROM unnest([375, 750, 1500, 3000, 6000, 12000, 24000]) radii(radius)
LEFT JOIN {SITES_WITH_NEAREST_DEPOT} ON true GROUP BY radius
"""

CLUSTER_PROFILES = f"""
SELECT center_id, count(*) FILTER (NOT outlier) AS n_inliers,
       count(*) FILTER (outlier) AS n_outliers,
       max(dist) FILTER (NOT outlier) AS radius, avg(dist) FILTER (NOT outlier) AS mean_dist
FROM {MODES} LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY dist DESC, id) <= 100 AS outlier FROM {READINGS_WITH_NEAREST_MODE}
) USING (center_id) GROUP BY center_id
"""

OUTLIER_SHARE_BY_FLEET = f"""
WITH scored AS {PICKUPS_WITH_NEAREST_HUB}
SELECT fleet_id, count(*) AS n_points,
       count(*) FILTER (dist > (SELECT {objective("count(*) // 100")} FROM scored)) AS n_outliers,
       n_outliers / n_points AS outlier_share
FROM scored GROUP BY fleet_id
"""

TRIM_OUTLIERS = f"""
SELECT id AS reading_id, dist FROM {READINGS_WITH_NEAREST_MODE}
QUALIFY dist IS NULL OR row_number() OVER (ORDER BY dist DESC, id) > count(*) OVER () // 50
"""

SCORE_DAYS_WITH_SAVED_CENTERS = f"""
SELECT {PICKUP_DATE} AS pickup_date, count(*) AS n_points, max(dist) AS max_dist,
       {objective(10)} AS objective
FROM {PICKUPS_WITH_NEAREST_HUB} GROUP BY pickup_date
"""

COMPARE_CENTER_SETS = f"""
WITH proposed AS (
    SELECT *, {is_valid_point("coords", 2)} AS usable FROM center_sets WHERE point_table = 'pickups'
), dists AS (
    SELECT set_name, id, sqrt(min({squared_distance("p.coords", "c.coords", 2)})) AS dist
    FROM {PICKUPS} p, proposed c WHERE usable GROUP BY set_name, id
), scores AS (
    SELECT set_name, {objective("count(*) // 100")} AS objective
    FROM {PICKUPS} JOIN dists USING (id) GROUP BY set_name
)
SELECT * FROM (SELECT set_name, (count(*) FILTER (usable))::INT n_centers FROM proposed GROUP BY 1)
LEFT JOIN (SELECT *, (rank() OVER (ORDER BY objective))::INT set_rank FROM scores) USING (set_name)
"""

CENTER_REMOVAL_IMPACT = f"""
WITH dists AS (
    SELECT gone.center_id, id, sqrt(min({squared_distance("p.coords", "c.coords", 2)})) AS dist
    FROM {PICKUPS} p, {HUBS} c, {HUBS} gone WHERE c.center_id != gone.center_id GROUP BY ALL
), scores AS (
    SELECT center_id, {objective("count(*) // 100")} AS objective_without
    FROM {PICKUPS} JOIN dists USING (id) GROUP BY center_id
)
SELECT center_id, weight AS n_moved, objective_without
FROM ({CENTER_WEIGHTS}) LEFT JOIN scores USING (center_id)
"""

ASSIGNMENT_CHANGES = f"""
SELECT was.center_id AS old_center_id, now.center_id AS new_center_id, count(*) AS n_points,
       count(*) FILTER (now.squared_dist < was.squared_dist) AS n_closer,
       count(*) FILTER (now.squared_dist > was.squared_dist) AS n_farther
FROM {PICKUPS_WITH_NEAREST_HUB} was
JOIN (SELECT DISTINCT * FROM {nearest_center(PICKUPS, center_set("hubs_next", 2), 2)}) now USING (id)
WHERE was.center_id IS NOT NULL AND now.center_id IS NOT NULL GROUP BY ALL
"""
