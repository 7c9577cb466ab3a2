"""DuckDB reference queries for the covering jobs that can be expressed in SQL."""

from coverpoint.plans.shared_sql import READINGS, squared_distance

INITIAL_RADIUS = f"""
WITH taken AS (SELECT * FROM {READINGS} ORDER BY id LIMIT 211)
SELECT (SELECT count(*) FROM taken)::INT AS n_used,
       coalesce(min(sqrt({squared_distance("a.coords", "b.coords", 7)})) / 2, 0) AS r_init
FROM taken a JOIN taken b ON a.id < b.id
"""
