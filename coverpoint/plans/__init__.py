"""Predefined jobs over the tables in `coverpoint.sources.tables`.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write tables also accept an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules contain equivalent queries in plain DuckDB SQL.
"""
