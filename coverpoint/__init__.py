"""k-center clustering with outliers on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from coverpoint.functions.geometry import distance, squared_distance
from coverpoint.operators.assignment import (
    assign_to_centers,
    distance_matrix,
    distance_to_centers,
)
from coverpoint.operators.centers import Centers
from coverpoint.operators.fit import (
    as_centers,
    fit_report,
    k_center_outliers,
    merge_coresets,
    weighted_coreset,
)
from coverpoint.operators.greedy import greedy_cover
from coverpoint.operators.neighbors import ball_weights, densest_point, pairs_within
from coverpoint.operators.points import (
    bucket_points,
    checked_points,
    point_stats,
    valid_points,
)
from coverpoint.operators.scoring import (
    center_weights,
    coverage,
    farthest_point,
    flag_outliers,
    objective,
    top_outliers,
    uncovered,
)
from coverpoint.operators.solver import initial_radius, weighted_k_center
from coverpoint.operators.traversal import farthest_first
from coverpoint.parameters import FitParameters
from coverpoint.sources.store import Table
from coverpoint.sources.text import MalformedPoints, read_points
from coverpoint.text_run import cluster_text_folder

__all__ = [
    "Centers",
    "FitParameters",
    "MalformedPoints",
    "Table",
    "as_centers",
    "assign_to_centers",
    "ball_weights",
    "bucket_points",
    "center_weights",
    "checked_points",
    "cluster_text_folder",
    "coverage",
    "densest_point",
    "distance",
    "distance_matrix",
    "distance_to_centers",
    "farthest_first",
    "farthest_point",
    "fit_report",
    "flag_outliers",
    "greedy_cover",
    "initial_radius",
    "k_center_outliers",
    "merge_coresets",
    "objective",
    "pairs_within",
    "point_stats",
    "read_points",
    "squared_distance",
    "top_outliers",
    "uncovered",
    "valid_points",
    "weighted_coreset",
    "weighted_k_center",
]

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
