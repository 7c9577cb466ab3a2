"""DuckDB subqueries shared by the jobs' reference queries.

The queries use cross joins and full-table sorts. They define the expected results on small
datasets and are not meant to run at scale.
"""


def is_valid_point(coords: str, dim: int) -> str:
    finite_coords = f"list_filter({coords}, lambda x: isfinite(x))"
    return f"(len({coords}) = {dim} AND len({finite_coords}) = {dim})"


def squared_distance(a: str, b: str, dim: int) -> str:
    return " + ".join(
        f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1)
    )


def center_set(name: str, dim: int) -> str:
    predicate = f"set_name = '{name}' AND {is_valid_point('coords', dim)}"
    return f"(SELECT center_id, coords FROM center_sets WHERE {predicate})"


def nearest_center(points: str, centers: str, dim: int) -> str:
    """Build a subquery that adds the nearest `center_id`, `squared_dist` and `dist` to `points`."""
    return f"""(
    SELECT p.*, n.best.center_id, n.best.squared_dist, sqrt(n.best.squared_dist) AS dist
    FROM {points} p LEFT JOIN (
        SELECT p.id, min({{
            'squared_dist': {squared_distance("p.coords", "c.coords", dim)}, 'center_id': c.center_id
        }}) AS best
        FROM {points} p, {centers} c GROUP BY p.id
    ) n USING (id))"""


def objective(z: str | int) -> str:
    """Build an aggregate for the (z+1)-th largest `dist`, or the minimum if there are too few rows."""
    return f"(list(dist ORDER BY dist DESC))[least({z} + 1, count(*))]"


def farthest_first_traversal(points: str, size: int, dim: int) -> str:
    """Build a subquery for farthest-first traversal of weighted `points` within each `grp`.

    The result has one row per selected point, with its `gap`, `weight` and `reach`.
    """
    squared_dist_sql = squared_distance("coords", "pick", dim)
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT grp, id, coords, weight, 0 AS step, 'inf'::DOUBLE AS square, 0 AS owner
        FROM {points}
        UNION ALL
        SELECT grp, id, coords, weight, step + 1, least(square, {squared_dist_sql}),
               CASE WHEN {squared_dist_sql} < square THEN step ELSE owner END
        FROM (
            SELECT *, first_value(coords) OVER (PARTITION BY grp ORDER BY square DESC, id) AS pick
            FROM walk WHERE step < {size})
    ), picks AS (
        SELECT grp, step AS pick_idx, id, coords, CASE WHEN step > 0 THEN sqrt(square) END AS gap
        FROM walk WHERE step < {size} AND square > 0
        QUALIFY row_number() OVER (PARTITION BY grp, step ORDER BY square DESC, id) = 1
    )
    SELECT picks.*, sum(walk.weight)::BIGINT AS weight, sqrt(max(square)) AS reach
    FROM picks JOIN walk
      ON walk.grp IS NOT DISTINCT FROM picks.grp AND owner = pick_idx AND step = {size}
    GROUP BY ALL)"""


PICKUPS = """(
    SELECT pickup_id AS id, [lat, lon] AS coords, fleet_id, pickup_ts
    FROM pickups WHERE isfinite(lat) AND isfinite(lon))"""
STANDS = """(
    SELECT stand_id AS center_id, [lat, lon] AS coords
    FROM stands WHERE isfinite(lat) AND isfinite(lon))"""
READINGS = f"(SELECT reading_id AS id, coords FROM readings WHERE {is_valid_point('coords', 7)})"
SPECTRA = f"""(
    SELECT scan_id AS id, coords::DOUBLE[] AS coords FROM spectra WHERE {is_valid_point("coords", 48)})"""
SITES = f"""(
    SELECT site_id AS id, coords, weight
    FROM demand_sites WHERE weight >= 0 AND {is_valid_point("coords", 2)})"""

HUBS = center_set("hubs", 2)
MODES = center_set("modes", 7)
PICKUPS_WITH_NEAREST_HUB = nearest_center(PICKUPS, HUBS, 2)
READINGS_WITH_NEAREST_MODE = nearest_center(READINGS, MODES, 7)
SITES_WITH_NEAREST_DEPOT = nearest_center(SITES, center_set("depots", 2), 2)

PICKUP_HOUR = "date_trunc('hour', make_timestamp(epoch_us(pickup_ts)))"
PICKUP_DATE = "make_timestamp(epoch_us(pickup_ts))::DATE"

PARSED_LINES = r"""(
    SELECT * EXCLUDE (numbers), CASE
        WHEN len(list_filter(numbers, lambda x: isfinite(x))) = len(numbers) THEN numbers
    END AS coords
    FROM (
        SELECT *, list_transform(string_split(line_text, ','), lambda field: CASE
            WHEN regexp_full_match(field, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
            THEN TRY_CAST(trim(field, ' ' || chr(9)) AS DOUBLE) END) AS numbers
        FROM point_lines))"""
