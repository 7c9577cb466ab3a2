"""DuckDB reference queries for the ingestion jobs."""

from coverpoint.plans.shared_sql import PARSED_LINES, READINGS, is_valid_point

READ_POINTS = f"""
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_id) - 1 AS point_no,
       coords
FROM {PARSED_LINES}
WINDOW whole AS (PARTITION BY dataset)
QUALIFY count(coords) OVER whole = count(*) OVER whole
    AND min(len(coords)) OVER whole = max(len(coords)) OVER whole
"""

INGEST_POINTS_WITH_QUARANTINE = f"""
WITH lines AS {PARSED_LINES}, usual AS (
    SELECT dataset, len(coords) AS dim FROM lines WHERE coords IS NOT NULL GROUP BY dataset, dim
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, dim) = 1
)
SELECT line_id, dataset,
       CASE WHEN coords IS NULL THEN 'malformed'
            WHEN len(coords) != dim THEN 'wrong_dimension' ELSE 'ok' END AS status,
       CASE WHEN len(coords) = dim THEN coords END AS coords
FROM lines LEFT JOIN usual USING (dataset)
"""

POINT_STATS = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (coords IS NULL) AS n_null,
       count(*) FILTER (len(coords) != 7) AS n_wrong_dim,
       count(*) FILTER (len(coords) = 7 AND NOT {is_valid_point("coords", 7)}) AS n_not_finite,
       count(*) FILTER ({is_valid_point("coords", 7)}) AS n_valid,
       min(len(coords))::INT AS min_dim,
       max(len(coords))::INT AS max_dim
FROM readings
"""

BUCKET_POINTS = (
    f"SELECT id AS reading_id, ((id % 32 + 32) % 32)::INT AS bucket FROM {READINGS}"
)
