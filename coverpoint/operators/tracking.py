"""Cluster tracking across consecutive days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverpoint.functions.geometry import dist, double
from coverpoint.kernels.arrays import distance, matrix_to_list_array, to_matrix
from coverpoint.operators.assignment import assign_within_keys
from coverpoint.operators.fit import as_centers
from coverpoint.operators.groups import Lookup, aggregate
from coverpoint.operators.points import checked_points, dimension, with_dimension
from coverpoint.operators.selection import select_nth_largest
from coverpoint.operators.tasks import apply_per_group
from coverpoint.operators.tight import tight_fit
from coverpoint.runtime import checkpoint, checkpoint_and_measure


def daily_clusters(points: DataFrame, date_col: str, k: int, z: int) -> DataFrame:
    """Fit each day independently and merge overlapping balls into clusters.

    Returns `cluster_no` (in descending order of size), the inlier centroid as `coords`, the inlier
    count `n_points`, and a `radius` around the centroid that covers the inliers. Clusters with at
    most `z` points are flagged `is_minor`, since they may be surplus centers fitted to outliers.
    """
    points = checked_points(points).select(date_col, "id", "coords")
    dim = dimension(points)
    ball_keys = [date_col, "center_id"]
    centers = checkpoint(as_centers(tight_fit(points, k, z, date_col)))
    scored = assign_within_keys(points, centers, [date_col], k)
    objectives = Lookup(
        select_nth_largest(scored, "dist", [z], [date_col]), [date_col], width=6
    )
    mean_expr = f"array({', '.join(f'avg(coords[{axis}])' for axis in range(dim))})"
    inliers = objectives.onto(scored, condition="dist <= value")
    balls = aggregate(
        inliers, ball_keys, n_points="count(1)", radius="max(dist)", mean=mean_expr
    )
    schema = "cluster_no int, coords array<double>, n_points bigint, radius double"
    clusters = apply_per_group(
        balls.join(centers, ball_keys), [date_col], _merge_overlapping_balls, schema
    )
    return with_dimension(clusters.selectExpr("*", f"n_points <= {z} AS is_minor"), dim)


def _merge_overlapping_balls(balls: pa.Table) -> dict:
    balls = balls.sort_by("center_id")
    centers = to_matrix(balls["coords"])
    means = to_matrix(balls["mean"])
    radii = balls["radius"].to_numpy()
    sizes = balls["n_points"].to_numpy()
    connected = distance(centers[:, None], centers) <= radii[:, None] + radii
    for _ in range(len(connected).bit_length()):
        connected = connected @ connected
    clusters = sorted(
        np.unique(connected, axis=0), key=lambda members: -sizes[members].sum()
    )
    centroids = np.array(
        [np.average(means[members], 0, sizes[members]) for members in clusters]
    )
    return {
        "cluster_no": np.arange(len(clusters)),
        "coords": matrix_to_list_array(centroids),
        "n_points": np.array(clusters) @ sizes,
        "radius": np.where(
            clusters, distance(centroids[:, None], centers) + radii, 0
        ).max(axis=1),
    }


def link_daily_clusters(
    clusters: DataFrame, date_col: str, move_threshold: float = 0.25
) -> DataFrame:
    """Match the output of `daily_clusters` across consecutive calendar days and label each event.

    Two clusters on consecutive days overlap if either contains the other's center. Mutual nearest
    overlaps are labeled 'stayed', or 'moved' if the center's `shift` exceeds `move_threshold` times
    the larger radius. Any other current-day cluster is 'split' from its nearest overlap, or
    'appeared' if it has none. Any other previous-day cluster is 'merged' into its nearest overlap,
    or 'vanished' if it has none. Clusters on the first day are labeled 'initial'.
    """
    clusters, date_range = checkpoint_and_measure(
        clusters,
        first=f"coalesce(unix_date(min({date_col})), 0)",
        last=f"coalesce(unix_date(max({date_col})), 0)",
    )
    previous = clusters.where(
        f"unix_date({date_col}) < {date_range['last']}"
    ).selectExpr(
        f"date_add({date_col}, 1) AS {date_col}",
        "cluster_no AS previous_no",
        "coords AS was_at",
        "radius AS had_radius",
    )
    pairs = clusters.join(previous, date_col).selectExpr(
        date_col,
        "cluster_no",
        "previous_no",
        f"{dist('coords', 'was_at', dimension(clusters))} AS shift",
        "greatest(radius, had_radius) AS reach",
    )
    is_nearest_expr = (
        "row_number() OVER (PARTITION BY {}, {} ORDER BY shift, {}) = 1".format
    )
    links = pairs.where("shift <= reach").selectExpr(
        "*",
        f"{is_nearest_expr(date_col, 'cluster_no', 'previous_no')} AS is_source",
        f"{is_nearest_expr(date_col, 'previous_no', 'cluster_no')} AS is_heir",
    )
    links = links.where("is_source OR is_heir")
    event_expr = f"""CASE
        WHEN previous_no IS NULL THEN IF(unix_date({date_col}) = {date_range['first']}, 'initial', 'appeared')
        WHEN cluster_no IS NULL THEN 'vanished'
        WHEN NOT is_heir THEN 'split'
        WHEN NOT is_source THEN 'merged'
        WHEN shift > {double(move_threshold)} * reach THEN 'moved'
        ELSE 'stayed' END"""
    transitions = previous.join(links, [date_col, "previous_no"], "left")
    return clusters.join(transitions, [date_col, "cluster_no"], "full").selectExpr(
        *clusters.columns, "previous_no", "shift", f"{event_expr} AS event"
    )
