"""Exact order statistics without a global sort.

A histogram, built with map-side aggregation, identifies the bin that contains the target rank.
The next pass considers only the rows in that bin. Two passes usually suffice at any table size,
and no pass shuffles more than a histogram.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from coverpoint.functions.geometry import double
from coverpoint.operators.groups import Lookup, aggregate
from coverpoint.operators.points import weight_expr
from coverpoint.parameters import require_integer
from coverpoint.runtime import MAX_SORT_ROWS

# An outlier budget: an absolute weight, or a fraction of the total weight (rounded down).
Budget = int | Fraction

# The first pass uses logarithmic bins, each about 2% wide, so it needs no value range up front.
_LOG_BIN_SQL = "floor(ln(double(value) + 1e-300D) * 50)"
_LINEAR_BIN_SQL = "floor(try_divide(double(value - lo), double(hi - lo)) * 4096)"


def budget_weight(budget: Budget, total_sql: str) -> str:
    """Return SQL for the outlier weight that a budget allows, given SQL for the total weight."""
    if not isinstance(budget, Fraction):
        require_integer("z", budget, 0)
        return f"{budget}L"
    if not 0 <= budget <= 1:
        raise ValueError(f"a share of outliers must lie between 0 and 1, got {budget}")
    return f"(CAST({total_sql} AS decimal(19)) * {budget.numerator} div {budget.denominator})"


def select_nth_largest(
    df: DataFrame,
    value_sql: str,
    budgets: Sequence[Budget],
    keys: Sequence[str] = (),
    lowest_only: bool = False,
) -> DataFrame:
    """Select the (z+1)-th largest value per key and budget z, or the smallest if there are too few.

    Values must be non-negative. Each row counts `weight` times, and nulls are skipped.
    Returns the keys, `budget_no` (the index into `budgets`), `z`, the `total` weight, `value`,
    and `above`, the weight of strictly larger values. Keys with zero total weight produce no rows.
    With `lowest_only`, a key may be pruned once another key is known to have a lower result.
    """
    values = df.selectExpr(
        *keys, f"{value_sql} AS value", f"{weight_expr(df)} AS weight"
    )
    values = values.where("weight > 0").selectExpr("*", f"{_LOG_BIN_SQL} AS magnitude")
    partition_keys = [*keys, "budget_no"]
    bins = _build_histogram(values, [*keys, "magnitude"]).where("hi IS NOT NULL")
    bins = bins.selectExpr(
        "*", f"explode(sequence(0, {len(budgets) - 1})) AS budget_no"
    )
    bins = bins.selectExpr(
        "*", f"sum(mass) OVER (PARTITION BY {', '.join(partition_keys)}) AS total"
    )
    budgets_sql = ", ".join(budget_weight(budget, "total") for budget in budgets)
    bins = bins.selectExpr("*", f"array({budgets_sql})[budget_no] AS z", "0L AS above")
    target_bins = _find_target_bins(bins, partition_keys)

    is_final = False
    while not is_final:
        unresolved_sql = "coalesce(max(IF(lo < hi, n_values, 0)), 0)"
        lookup = Lookup(
            target_bins,
            [*keys, "magnitude"],
            12,
            unresolved=unresolved_sql,
            lowest="min(hi)",
        )
        if not lookup.stats["unresolved"]:
            target_bins = lookup.table
            break
        is_final = lookup.stats["unresolved"] <= MAX_SORT_ROWS.of(df)
        candidate_filter = (
            f"lo <= {double(lookup.stats['lowest'])}" if lowest_only else None
        )
        candidates = lookup.onto(
            values, where=candidate_filter, condition="value BETWEEN lo AND hi"
        )
        rebinned = candidates.selectExpr(
            "*", f"{'value' if is_final else _LINEAR_BIN_SQL} AS bin"
        )
        bins = _build_histogram(
            rebinned, [*partition_keys, "magnitude", "total", "z", "above", "bin"]
        )
        target_bins = _find_target_bins(bins.drop("bin"), partition_keys)
    return target_bins.selectExpr(*partition_keys, "z", "total", "hi AS value", "above")


def _build_histogram(values: DataFrame, bin_keys: Sequence[str]) -> DataFrame:
    return aggregate(
        values,
        bin_keys,
        mass="sum(weight)",
        n_values="count(1)",
        lo="min(value)",
        hi="max(value)",
    )


def _find_target_bins(bins: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Return the bin containing the target rank in each group, with the weight `above` it."""
    running_sum_sql = (
        f"sum(mass) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY hi DESC)"
    )
    ranked_bins = bins.selectExpr(
        "* EXCEPT (above)", f"above + {running_sum_sql} - mass AS above"
    )
    return ranked_bins.where("least(z, total - 1) BETWEEN above AND above + mass - 1")
