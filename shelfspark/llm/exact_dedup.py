"""Exact de-duplication of texts, safe for texts that make up a large share of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored


def normalized(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null counts as empty.

    The pattern passes over single spaces, which stay as they are.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), " [ \\t-\\r]+|[\\t-\\r][ \\t-\\r]*", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _distinct_texts(rows: DataFrame, salts: int) -> DataFrame:
    """One row per (digest, text): the smallest id and the number of rows.

    Each task first merges its own copies, then tasks that share a salt merge
    theirs, then the winners of all salts meet. The text itself is a grouping
    key in every step, so equal digests alone never merge two texts.
    """
    return (
        rows.groupBy("digest", "norm", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
        .groupBy("digest", "norm")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    )


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` (true for one row of each group) and
    ``digest``. Null and empty texts are equal. Rows that repeat an id and its
    text count as copies, of which one is kept; a null id is kept only where a
    group has no other. Other columns of ``docs`` are ignored.

    Texts leave the scan only towards their group's winner; members then find
    the winner by digest. Where two different texts share a digest, their rows
    are matched by digest and text instead.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("norm")).withColumn(
        "digest", digest(F.col("norm"))
    )
    winners = stored(_distinct_texts(rows, salts).select("digest", "keep_id", "group_size"))
    shared = winners.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest")
    repeats = Window.partitionBy("id", "digest").orderBy("id")
    found = rows.select("id", "digest").withColumn("nth", F.row_number().over(repeats))
    if shared.isEmpty():
        found = found.join(winners, "digest", "left")
    else:
        clashing = rows.join(shared, "digest", "left_semi")
        found = (
            found.join(shared, "digest", "left_anti")
            .join(winners, "digest", "left")
            .unionByName(
                clashing.withColumn("nth", F.row_number().over(Window.partitionBy("id", "norm").orderBy("id")))
                .join(_distinct_texts(clashing, salts), ["digest", "norm"])
                .drop("norm")
            )
        )
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "digest",
    )
