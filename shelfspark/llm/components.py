"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of every node in ``edges`` (two bigint columns).

    Returns columns named as the first of ``edges``, and ``root``. Every round
    takes the smallest root among a node's neighbours, then that root's own
    root, and is written to the shared folder; the rounds end when no root
    changes. A node's edges never meet in one task before being reduced.
    """
    name, other = edges.columns
    ways = edges.select(F.col(name).alias("a"), F.col(other).alias("b"))
    ways = stored(ways.union(ways.select("b", "a")).distinct())
    roots = stored(ways.groupBy("a").agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        near = ways.join(roots.withColumnRenamed("a", "b"), "b").select("a", "root")
        lower = near.union(roots).groupBy("a").agg(F.min("root").alias("root"))
        up = roots.select(F.col("a").alias("root"), F.col("root").alias("upper"))
        after = stored(lower.join(up, "root", "left").select("a", F.least("root", "upper").alias("root")))
        changed = after.join(roots.withColumnRenamed("root", "was"), "a").filter("root < was")
        roots = after
        if changed.isEmpty():
            return roots.withColumnRenamed("a", name)
