"""Drift detection: score each micro-batch and refit when too many of its points are uncovered."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverpoint.functions.geometry import double
from coverpoint.operators.assignment import assign_to_centers
from coverpoint.operators.fit import as_centers
from coverpoint.operators.selection import select_nth_largest
from coverpoint.operators.tight import fit_ignoring_share
from coverpoint.runtime import checkpoint, create_small_df
from coverpoint.sources.store import Table

MODEL_SCHEMA = "center_id bigint, coords array<double>, radius double"
LOG_SCHEMA = "batch_no int, model_version int, n_points bigint, n_uncovered bigint, refitted boolean"


@dataclass(frozen=True)
class DriftMonitor:
    """Score micro-batches with the latest version in `models` and record their metrics in `log`.

    On drift, the model is refitted on a weighted summary of all of batch b and saved as version
    b + 1, with a radius that leaves `target_share` of the batch uncovered. Batch b is always scored
    with a version no later than b, so replays are idempotent: the batch reaches the same decision
    and skips writes that are already committed.
    """

    models: Table
    log: Table
    k: int
    tolerated_share: Fraction
    target_share: Fraction

    def start_from(self, centers: DataFrame, radius: float) -> None:
        """Commit the initial model as version 0, unless that version already exists."""
        self._save(centers, radius, version=0)

    def watch(self, points: DataFrame) -> DataStreamWriter:
        return points.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = max(v for v in self.models.versions() if v <= batch_id)
        model = self.models.latest(version)
        radius = model.selectExpr("coalesce(max(radius), 0)").first()[0]
        n_points, n_covered = (
            assign_to_centers(batch_df, model)
            .selectExpr("count(1)", f"count_if(dist <= {double(radius)})")
            .first()
        )
        has_drift = n_points - n_covered > self.tolerated_share * n_points
        if has_drift:
            fit = fit_ignoring_share(batch_df, self.k, self.target_share / 2)
            centers = checkpoint(as_centers(fit, "id"))
            radius_df = select_nth_largest(
                assign_to_centers(batch_df, centers), "dist", [self.target_share]
            )
            self._save(centers, radius_df.first().value, version=batch_id + 1)
        log_row = batch_id, version, n_points, n_points - n_covered, has_drift
        self.log.write(
            create_small_df(batch_df.sparkSession, [log_row], LOG_SCHEMA), batch_id
        )

    def _save(self, centers: DataFrame, radius: float, version: int) -> None:
        model = centers.selectExpr("center_id", "coords", f"{double(radius)} AS radius")
        self.models.write(model, version)
