"""Evaluation metrics for centers: the objective, outliers, cluster sizes and coverage.

A scored table is a point table with the `dist` column added by `assign_to_centers`.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import double
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.centers import Centers, validate_points_and_centers
from coverpoint.operators.groups import aggregate, join_on, sorted_list, top_n_per_group
from coverpoint.operators.points import weight_expr
from coverpoint.operators.selection import Budget, budget_weight, select_nth_largest
from coverpoint.parameters import (
    Keys,
    parse_key_columns,
    require_integer,
    require_nonnegative,
)
from coverpoint.runtime import create_small_df

# Up to this many outliers, a per-partition top-N is cheaper than histogram-based selection.
_MAX_TOP_N_OUTLIERS = 999
_MAX_ID = 2**63 - 1


def objective(
    scored: DataFrame,
    z: Budget,
    by: Keys = (),
    with_max: bool = False,
    points: DataFrame | None = None,
) -> DataFrame:
    """Compute `n_points` and the `objective`, the exact (z+1)-th largest `dist`, per key.

    The objective is the radius that covers all but the z farthest points. With too few points it
    is the smallest distance, and without centers it is null. A row of weight w counts as w points.
    Without keys, exactly one row is returned. `with_max` adds the largest distance as `max_dist`.

    An unweighted table with a small z and no keys is scanned once. Otherwise rows are counted in a
    separate pass; pass the original `points` to avoid recomputing distances in that pass.
    """
    keys = parse_key_columns(by)
    max_agg = {"max_dist": "max(dist)"} if with_max else {}
    aggregations = {
        "n_points": "coalesce(sum(n), 0)",
        "objective": "min(dist)",
        **max_agg,
    }
    if not _is_small_budget(z) or "weight" in scored.columns:
        top_distances = select_nth_largest(
            scored, "dist", [z, 0] if with_max else [z], keys
        )
        top_distances = top_distances.withColumnRenamed("value", "dist")
    elif keys:
        top_distances = top_n_per_group(
            scored.select(*keys, "dist"), keys, "dist DESC", z + 1
        )
    else:
        return aggregate(_count_and_top_distances(scored, z + 1), [], **aggregations)
    count_rows = scored if points is None else points
    count_rows = count_rows.selectExpr(
        *keys, f"{weight_expr(count_rows)} AS n", "double(NULL) AS dist"
    )
    return aggregate(
        count_rows.union(top_distances.selectExpr(*keys, "0L", "dist")),
        keys,
        **aggregations,
    )


def _count_and_top_distances(scored: DataFrame, n_largest: int) -> DataFrame:
    """Return a row with the row count `n`, plus the top `dist` values, using a single scan."""
    # The id's low 33 bits are the row number within a partition. Rows past the top N are only counted.
    top_n_sql = (
        f"IF(monotonically_increasing_id() % {2**33} < {n_largest}, dist, NULL) AS dist"
    )
    partition_top = (
        scored.select("dist").sortWithinPartitions(F.desc("dist")).selectExpr(top_n_sql)
    )
    count_keys_sql = "IF(dist IS NULL, array(double(NULL)), array(NULL, dist))"
    counts = aggregate(
        partition_top.selectExpr(f"explode({count_keys_sql}) AS dist"),
        ["dist"],
        n="count(1)",
    )
    top_counts = counts.orderBy(F.desc_nulls_first("dist")).limit(n_largest + 1)
    above_sql = (
        "sum(n) OVER (PARTITION BY dist IS NULL ORDER BY dist DESC) - n AS above"
    )
    top_distances = top_counts.selectExpr("*", above_sql).where(f"above < {n_largest}")
    return top_distances.selectExpr("IF(dist IS NULL, n, 0) AS n", "dist")


def score_centers(points: DataFrame, centers: DataFrame, z: Budget) -> DataFrame:
    """Return one row of `n_points`, sorted `center_ids` and `objective`, or none if it is null."""
    score = objective(assign_to_centers(points, centers), z, points=points)
    combined = score.unionByName(centers.select("center_id"), allowMissingColumns=True)
    report = aggregate(
        combined,
        [],
        n_points="max(n_points)",
        center_ids=sorted_list("center_id"),
        objective="max(objective)",
    )
    return report.where("objective IS NOT NULL")


def _is_small_budget(z: Budget) -> bool:
    if isinstance(z, Fraction):
        return False
    require_integer("z", z, 0)
    return z <= _MAX_TOP_N_OUTLIERS


def compute_objectives(scored: DataFrame, budgets: Sequence[Budget]) -> DataFrame:
    """Compute the exact objective for each budget, as `budget_no`, `z` and `objective`."""
    # Points with a null distance form a separate group, whose total weight still determines each z.
    flagged = scored.selectExpr("*", "dist IS NULL AS unscored")
    objectives = select_nth_largest(flagged, "coalesce(dist, 0)", budgets, ["unscored"])
    objectives = objectives.selectExpr(
        "budget_no", "z", "IF(unscored, NULL, value) AS objective"
    )
    default_rows = _explode_budgets(
        create_small_df(scored.sparkSession, [(0,)], "total bigint"), budgets
    )
    rows = objectives.unionByName(default_rows, allowMissingColumns=True)
    return aggregate(rows, ["budget_no"], z="max(z)", objective="max(objective)")


def approx_objectives(
    scored: DataFrame, fractions: Sequence[Fraction], accuracy: int
) -> DataFrame:
    """Approximate `compute_objectives` in one unweighted pass, within N / `accuracy` ranks."""
    quantiles_sql = ", ".join(double(1 - fraction) for fraction in fractions)
    sketch = aggregate(
        scored,
        [],
        total="count(1)",
        found=f"percentile_approx(dist, array({quantiles_sql}), {accuracy})",
    )
    return _explode_budgets(sketch, fractions).selectExpr(
        "budget_no", "z", "found[budget_no] AS objective"
    )


def _explode_budgets(totals: DataFrame, budgets: Sequence[Budget]) -> DataFrame:
    budgets_sql = ", ".join(budget_weight(budget, "total") for budget in budgets)
    return totals.selectExpr("*", f"posexplode(array({budgets_sql})) AS (budget_no, z)")


def top_outliers(scored: DataFrame, n: int, by: Keys = ()) -> DataFrame:
    """Return the `n` farthest rows per key with a 1-based `outlier_rank`; empty without centers."""
    require_integer("n", n, 0)
    ranked = top_n_per_group(scored, parse_key_columns(by), "dist DESC, id", n).where(
        "dist IS NOT NULL"
    )
    return ranked.withColumnRenamed("rank", "outlier_rank")


def farthest_point(points: DataFrame, centers: DataFrame | Centers) -> DataFrame:
    """Return the point farthest from its nearest center, as a row of `assign_to_centers`."""
    ranked = assign_to_centers(points, centers).orderBy(F.desc("squared_dist"), "id")
    return ranked.limit(1).where("center_id IS NOT NULL")


def flag_outliers(scored: DataFrame, z: Budget) -> DataFrame:
    """Add `is_outlier`, true for exactly the z farthest rows, breaking ties by lowest id.

    Ids must be unique. Only the cutoff distance and id are looked up, so the table is neither
    sorted nor shuffled, even if a large fraction of its rows is tied at that distance.
    """
    rows = scored.select("id", "dist")
    cutoff_id = _MAX_ID
    if not _is_small_budget(z):
        first_inlier = select_nth_largest(rows, "dist", [z])
        cutoff = first_inlier.selectExpr("value AS dist", "z - above AS n_tied").first()
        if cutoff and cutoff.n_tied:
            tied = rows.where(f"dist = {double(cutoff.dist)}")
            inverted_id_sql = f"CAST({_MAX_ID} AS decimal(20)) - id"
            cutoff_id -= int(
                select_nth_largest(tied, inverted_id_sql, [cutoff.n_tied - 1])
                .first()
                .value
            )
        else:
            cutoff_id = "NULL"
    else:
        cutoff = (
            rows.orderBy(F.desc("dist"), "id")
            .limit(z)
            .orderBy("dist", F.desc("id"))
            .first()
        )
        cutoff_id = cutoff and cutoff.id
    if not cutoff or cutoff.dist is None:
        return scored.withColumn("is_outlier", F.lit(False))
    is_outlier_sql = f"dist > {double(cutoff.dist)} OR dist = {double(cutoff.dist)} AND id <= {cutoff_id}"
    return scored.withColumn("is_outlier", F.expr(f"coalesce({is_outlier_sql}, false)"))


def outlier_shares(scored: DataFrame, z: Budget, by: Keys) -> DataFrame:
    """Compute the count and fraction of points per key strictly beyond the global objective."""
    cutoff = select_nth_largest(scored, "dist", [z]).first()
    weight_sql = weight_expr(scored)
    is_outlier_sql = f"dist > {double(cutoff.value)}" if cutoff else "false"
    counts = aggregate(
        scored,
        parse_key_columns(by),
        n_points=f"sum({weight_sql})",
        n_outliers=f"sum(IF({is_outlier_sql}, {weight_sql}, 0))",
    )
    return counts.selectExpr("*", "try_divide(n_outliers, n_points) AS outlier_share")


def center_weights(points: DataFrame, centers: DataFrame | Centers) -> DataFrame:
    """Sum the `weight` of the points assigned to each `center_id`, or 0 if there are none."""
    points, centers = validate_points_and_centers(points, centers)
    assigned = assign_to_centers(points, centers).selectExpr(
        "center_id", f"{weight_expr(points)} AS w"
    )
    with_all_centers = assigned.union(centers.table.selectExpr("center_id", "0L"))
    return aggregate(with_all_centers, ["center_id"], weight="sum(w)").where(
        "center_id IS NOT NULL"
    )


def cluster_profiles(
    points: DataFrame, centers: DataFrame | Centers, z: Budget
) -> DataFrame:
    """Compute each center's inlier and outlier counts, and its max and mean inlier distance."""
    points, centers = validate_points_and_centers(points, centers)
    profiles = aggregate(
        flag_outliers(assign_to_centers(points, centers), z),
        ["center_id"],
        n_inliers="count_if(NOT is_outlier)",
        n_outliers="count_if(is_outlier)",
        radius="max(dist) FILTER (WHERE NOT is_outlier)",
        mean_dist="avg(dist) FILTER (WHERE NOT is_outlier)",
    )
    with_all_centers = join_on(
        centers.table.select("center_id"), profiles, ["center_id"], "left"
    )
    return with_all_centers.fillna(0, ["n_inliers", "n_outliers"])


def uncovered(
    points: DataFrame, centers: DataFrame | Centers, radius: float
) -> DataFrame:
    """Return the rows that are strictly farther than `radius` from every center."""
    require_nonnegative("radius", radius)
    uncovered_rows = assign_to_centers(points, centers).where(
        f"coalesce(dist > {double(radius)}, true)"
    )
    return uncovered_rows.drop("center_id", "squared_dist", "dist")


def coverage(
    points: DataFrame, centers: DataFrame | Centers, radii: Sequence[float], z: int
) -> DataFrame:
    """Compute total and uncovered weight per `radius`, and whether at most `z` is uncovered."""
    require_integer("z", z, 0)
    for radius in radii:
        require_nonnegative("radius", radius)
    weight_sql = weight_expr(points)
    per_radius_sql = ", ".join(
        f"({r} AS radius, coalesce(sum(IF(dist <= {r}, 0, {weight_sql})), 0) AS uncovered_weight)"
        for r in map(double, radii)
    )
    scored = assign_to_centers(points, centers)
    total_sql = f"coalesce(sum({weight_sql}), 0)"
    sums = aggregate(
        scored, [], total_weight=total_sql, rungs=f"array({per_radius_sql})"
    )
    return sums.selectExpr("total_weight", "inline(rungs)").selectExpr(
        "radius",
        "total_weight",
        "uncovered_weight",
        f"uncovered_weight <= {z} AS feasible",
    )
