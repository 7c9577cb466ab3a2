"""End-to-end clustering pipeline for text files: load, build a coreset, solve, score and report."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coverpoint.operators.fit import build_coreset, describe_fit, solve_coreset
from coverpoint.parameters import FitParameters
from coverpoint.runtime import checkpoint
from coverpoint.sources.text import MalformedPoints, read_and_count_points


@dataclass(frozen=True)
class RunReport:
    """The results of a clustering run, with the duration of each phase in `seconds`."""

    path: str
    n_points: int
    k: int
    z: int
    n_buckets: int
    n_centers: int
    r_init: float
    r_final: float
    n_guesses: int
    objective: float
    seconds: dict[str, float]
    centers: DataFrame

    def __str__(self) -> str:
        fields = {
            name: value for name, value in vars(self).items() if name != "centers"
        }
        timings = {
            f"{phase}_ms": int(1000 * secs)
            for phase, secs in fields.pop("seconds").items()
        }
        return "\n".join(
            f"{name:<12}{value}" for name, value in (fields | timings).items()
        )


def cluster_text_folder(
    spark: SparkSession,
    path: str,
    parameters: FitParameters,
    line_sep: str | None = None,
) -> RunReport:
    """Fit and score the points in a text file or folder. Raises `MalformedPoints` on bad input."""
    seconds: dict[str, float] = {}

    @contextmanager
    def timed(phase: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        seconds[phase] = time.perf_counter() - start_time

    with timed("load"):
        points, n_points = read_and_count_points(spark, path, line_sep)
    if not n_points:
        raise MalformedPoints(f"{path}: there are no points")
    parameters = parameters.sized_for(n_points)
    with timed("coreset"):
        coreset = checkpoint(build_coreset(points, parameters, n_points=n_points))
    with timed("solve"):
        centers = checkpoint(solve_coreset(coreset, parameters))
    with timed("score"):
        metrics = describe_fit(points, centers, parameters).first()
    return RunReport(path, **metrics.asDict(), seconds=seconds, centers=centers)
