"""Removal of boilerplate lines: lines that many different pages of a site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.exact_dedup import normalized
from shelfspark.llm.storage import stored


def _key(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line)))


def boilerplate_lines(
    docs: DataFrame, host_col: str, text_col: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Per host, the keys of the lines that more than ``max_ratio`` of its pages hold.

    Pages are different texts: copies of one text, up to white space, are one
    page, or else a text copied often enough would be boilerplate as a whole.
    A host has at most (mean distinct lines per page) / ``max_ratio`` such
    lines, whatever its size, so the array stays short.
    """
    pages = docs.select(
        F.coalesce(F.col(host_col), F.lit("")).alias("host"),
        F.unhex(F.md5(F.trim(normalized(F.col(text_col))))).alias("page"),
        F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), F.trim)).alias("lines"),
    )
    totals = stored(pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    return (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .filter("line <> ''")
        .select("host", "page", _key(F.col("line")).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holding"))
        .filter(F.col("holding") >= min_pages)
        .join(totals, "host")
        .filter(F.col("holding") > max_ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """``docs`` without the lines that more than ``max_ratio`` of a host's pages repeat.

    Lines are compared without surrounding spaces, each counts once per page,
    and lines held by fewer than ``min_pages`` pages stay, so small sites keep
    their text. All rows stay. Adds ``n_lines`` (lines before) and
    ``n_removed``, replacing columns of these names. A null text stays null
    with 0 lines, blank lines are never removed, rows without a host form one
    site, and copies of one text count as one page.
    """
    found = stored(boilerplate_lines(docs, host_col, text_col, max_ratio, min_pages))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(host_col), F.lit("")).alias("host"))
    lines = F.split(F.col(f"row.`{text_col}`"), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("lines"), _key(x)))
    joined = rows.join(found, "host", "left").select(
        "row",
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("lines").isNull(), lines).otherwise(kept).alias("kept"),
    )
    out = {text_col: F.array_join("kept", "\n")}
    columns = [
        out.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")
    ]
    n_lines = F.greatest(F.col("n_lines"), F.lit(0))
    removed = n_lines - F.greatest(F.coalesce(F.size("kept"), F.lit(0)), F.lit(0))
    return joined.select(*columns, n_lines.alias("n_lines"), removed.alias("n_removed"))
