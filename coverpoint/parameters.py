"""Fit parameters and validation of user-supplied arguments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from numbers import Integral, Real

Keys = str | Sequence[str]

# Point columns, plus columns that operators add and that would overwrite a key of the same name.
_RESERVED_COLUMNS = {"id", "coords", "weight", "rank", "shard", "accepted"}


def require_integer(name: str, value: object, minimum: int) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def require_nonnegative(name: str, value: object) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 <= value < math.inf
    ):
        raise ValueError(f"{name} must be a finite number of at least 0, got {value!r}")


def parse_key_columns(by: Keys) -> list[str]:
    """Validate an operator's `by` argument and return it as a list of plain column names."""
    keys = [by] if isinstance(by, str) else list(by)
    for key in keys:
        if (
            not (key.isidentifier() and key.isascii())
            or key in _RESERVED_COLUMNS
            or keys.count(key) > 1
        ):
            raise ValueError(f"cannot group by {key!r}: rename the column")
    return keys


def balanced_bucket_count(n_points: int, picks_per_bucket: int) -> int:
    """Return the bucket count that makes each bucket about as large as the whole coreset."""
    return max(1, math.ceil(math.sqrt(n_points / picks_per_bucket)))


@dataclass(frozen=True)
class FitParameters:
    """Parameters that determine the result of a coreset fit.

    k: maximum number of centers.
    z: maximum uncovered (outlier) weight; a point count if the points are unweighted.
    n_buckets: number of buckets to summarize independently. If None, derived from the data.
    alpha: slack in the two ball radii, which compensates for the coreset's approximation error.
    seed: random seed for bucket assignment and starting points. If None, both derive from the ids.
    """

    k: int
    z: int
    n_buckets: int | None = None
    alpha: float = 2.0
    seed: int | None = None

    def __post_init__(self) -> None:
        require_integer("k", self.k, 1)
        require_integer("z", self.z, 0)
        require_nonnegative("alpha", self.alpha)
        if self.n_buckets is not None:
            require_integer("n_buckets", self.n_buckets, 1)
        if self.seed is not None:
            require_integer("seed", self.seed, 0)

    @property
    def picks_per_bucket(self) -> int:
        """Coreset size per bucket. Two of any k + z + 1 points share a cluster, bounding the error."""
        return self.k + self.z + 1

    def sized_for(self, n_points: int) -> "FitParameters":
        """Return a copy with `n_buckets` derived from `n_points` if it is not already set."""
        default_n_buckets = balanced_bucket_count(n_points, self.picks_per_bucket)
        return replace(self, n_buckets=self.n_buckets or default_n_buckets)
