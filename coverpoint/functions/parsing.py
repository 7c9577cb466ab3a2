"""Parse points from lines of comma-separated decimal numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.functions.geometry import all_finite

# Spark's cast alone would also accept 'nan', 'inf', '1.0d' and '0x1p3'. The quantifiers are
# possessive, so a line of any length is matched in one pass and without recursion.
_FIELD = r"[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+"
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def parse_lines(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Add a `coords` column with each line's parsed numbers, or null if the line is malformed."""
    coords_sql = f"IF({text_col} RLIKE r'{_LINE}', CAST(split({text_col}, ',') AS array<double>), NULL)"
    # Using a generator stops the optimizer from inlining the parse into every downstream filter.
    parsed = lines.selectExpr("*", f"explode(array({coords_sql})) AS coords")
    return parsed.withColumn(
        "coords", F.expr(f"IF({all_finite('coords')}, coords, NULL)")
    )
