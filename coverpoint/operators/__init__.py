"""Operators that take and return DataFrames.

A point table has columns `id bigint`, `coords array<double>` and optionally `weight bigint`. A
center table has `center_id` and `coords`. Ties are always broken by lowest id, so results do not
depend on row order or partitioning.
"""
