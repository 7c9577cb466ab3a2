"""Remove boilerplate lines repeated across a site's pages, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverpoint.llm.frames import (
    Workspace,
    unique_column_name,
    intermediates,
    n_rows,
    materialize_results,
)

_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `ratio` of their host's pages.

    `host` is a column or an expression, such as `F.try_parse_url("url", F.lit("HOST"))`. A line
    must also appear on at least `min_pages` pages, which protects small hosts where a single page
    exceeds the ratio. Overwrites `text` and, if `count_as` is given, sets that column to the number
    of lines removed. Other columns pass through.

    Each row counts as a page and is retained, even if it is a duplicate or loses all its lines.
    Null hosts are grouped together. Text is split on line feeds, and lines are compared after
    trimming spaces, tabs and carriage returns. A line is counted once per page. Blank lines, lines
    exactly at the ratio, and null or empty texts are unchanged. Empty input returns empty output.

    Lines are counted as 64-bit hashes with partial aggregation before the shuffle, and no step
    collects a host's pages into one group. Texts are shuffled only if the line positions to remove
    are too many to broadcast.
    """
    if not 0 <= ratio <= 1 or min_pages < 1:
        raise ValueError("ratio must be between 0 and 1, and min_pages at least 1")
    site_hash = F.xxhash64(host)
    page_key = F.struct(
        site_hash.alias("site"), F.col("doc_id"), F.hash("text").alias("text_hash")
    )
    pages = docs.select(
        site_hash.alias("site"), page_key.alias("page"), _line_hashes().alias("lines")
    )
    lines = pages.select(
        "site", "page", F.posexplode_outer("lines").alias("position", "line")
    )
    with intermediates(docs.sparkSession, "boilerplate") as workspace:
        frequent_lines = _find_frequent_lines(pages, ratio, min_pages, workspace)
        matches = workspace.join_back(
            lines.where("line IS NOT NULL"), frequent_lines, "site", "line"
        )
        removals = matches.groupBy("page").agg(F.collect_set("position").alias("cuts"))
        removals = materialize_results(removals, "boilerplate-cuts", "3 + size(cuts)")

    key_col = unique_column_name(docs, "page")
    positions_col = unique_column_name(docs, "cuts")
    joined = docs.withColumn(key_col, page_key).join(
        removals.toDF(key_col, positions_col), key_col, "left"
    )
    columns = {
        "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(
            _remove_lines(F.col(positions_col))
        )
    }
    if count_as:
        columns[count_as] = F.coalesce(F.array_size(positions_col), F.lit(0))
    return joined.withColumns(columns).drop(key_col, positions_col)


def _line_hashes() -> Column:
    """Return an array with the hash of each trimmed line of `text`, or null for blank lines."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _find_frequent_lines(
    pages: DataFrame, ratio: float, min_pages: int, workspace: Workspace
) -> DataFrame:
    # Add a null sentinel line to every page so the same aggregation also counts pages per site.
    distinct_lines = F.array_union(F.coalesce("lines", F.array()), F.array(F.lit(None)))
    line_counts = workspace.store(
        pages.select("site", F.explode(distinct_lines).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    site_counts = line_counts.groupBy("site").agg(
        F.max("n_pages").alias("n_site_pages"), n_rows()
    )
    return (
        workspace.join_back(line_counts.where("line IS NOT NULL"), site_counts, "site")
        .where(F.col("n_pages") / F.col("n_site_pages") > ratio)
        .selectExpr("site", "line", "n_pages AS n_rows")
    )


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per remaining line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
