"""Exact quantiles without gathering a group's values into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window rank puts a whole group in one partition.
Here each order statistic is found by repeated bucket counting instead:
every pass is a partially aggregated count of values per (group, bucket),
narrowing the value interval that holds the wanted rank until at most
``final_rows`` values remain, which are then ranked directly. Work per pass
is one scan; the driver only holds one small state row per (group, rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

#: States of up to so many (group, rank) pairs, a few MB, are sent to all tasks.
MAX_BROADCAST_ROWS = 50_000


def _state_schema(by: list[str], df: DataFrame) -> T.StructType:
    fields = [df.schema[c] for c in by]
    return T.StructType(
        fields
        + [
            T.StructField("_k", T.LongType()),
            T.StructField("_a", T.DoubleType()),
            T.StructField("_b", T.DoubleType()),
            T.StructField("_below", T.LongType()),
            T.StructField("_inside", T.LongType()),
        ]
    )


def _small(df: DataFrame, rows: list) -> DataFrame:
    """``df`` with a broadcast hint if the ``rows`` it is made of are few; many groups join by a shuffle."""
    return F.broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df


def order_statistics(
    df: DataFrame,
    value: str,
    ranks: DataFrame,
    by: list[str],
    buckets: int = 4096,
    final_rows: int = 20000,
) -> DataFrame:
    """Exact k-th smallest value (0-based ``_k``) per group for each row of ``ranks``.

    ``ranks`` has the group columns, ``_k``, and the group's ``_n``, ``_min``, ``_max``.
    Ranks of a group whose search intervals coincide (all of them on the first
    pass, neighbouring ranks later) share one bucket histogram, so each value
    is counted once per pass however many ranks are wanted.
    """
    spark: SparkSession = df.sparkSession
    data = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    start = ranks.select(
        *by,
        "_k",
        F.col("_min").alias("_a"),
        F.col("_max").alias("_b"),
        F.lit(0).cast("long").alias("_below"),
        F.col("_n").cast("long").alias("_inside"),
    )
    rows = start.collect()
    schema = _state_schema(by, start)
    iv_schema = T.StructType([*[f for f in schema.fields if f.name != "_k"], T.StructField("_iv", T.LongType())])
    interval_cols = [*by, "_a", "_b", "_below", "_inside"]

    def intervals(states: list) -> tuple[DataFrame, dict]:
        ids: dict = {}
        for r in states:
            ids.setdefault(tuple(r[c] for c in interval_cols), len(ids))
        return spark.createDataFrame([(*key, i) for key, i in ids.items()], iv_schema), ids

    def state_frame(states: list, ids: dict) -> DataFrame:
        keyed = [(*(r[c] for c in by), r["_k"], ids[tuple(r[c] for c in interval_cols)]) for r in states]
        fields = [schema[c] for c in by] + [T.StructField("_k", T.LongType()), T.StructField("_iv", T.LongType())]
        return spark.createDataFrame(keyed, T.StructType(fields))

    def values_in(ivs: DataFrame) -> DataFrame:
        joined = data.join(_small(ivs, rows), by) if by else data.crossJoin(_small(ivs, rows))
        return joined.filter(F.col("_v").between(F.col("_a"), F.col("_b")))

    def is_open(r) -> bool:
        return r["_inside"] > final_rows and r["_a"] < r["_b"]

    while open_rows := [r for r in rows if is_open(r)]:
        done = [r for r in rows if not is_open(r)]
        ivs, ids = intervals(open_rows)
        width = F.col("_b") - F.col("_a")
        bucket = F.least(
            F.floor((F.col("_v") - F.col("_a")) / width * F.lit(float(buckets))).cast("long"),
            F.lit(buckets - 1).cast("long"),
        )
        counts = values_in(ivs).groupBy(*by, "_iv", "_below", bucket.alias("_bucket")).agg(
            F.count("*").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        w = Window.partitionBy(*by, "_iv").orderBy("_bucket")
        cum = counts.withColumn("_cum", F.sum("_c").over(w))
        hit = cum.join(_small(state_frame(open_rows, ids), rows), [*by, "_iv"]).filter(
            (F.col("_below") + F.col("_cum") > F.col("_k"))
            & (F.col("_below") + F.col("_cum") - F.col("_c") <= F.col("_k"))
        ).select(
            *by,
            "_k",
            F.col("_lo").alias("_a"),
            F.col("_hi").alias("_b"),
            (F.col("_below") + F.col("_cum") - F.col("_c")).alias("_below"),
            F.col("_c").alias("_inside"),
        )
        narrowed = hit.collect()
        rows = done + narrowed
        if {tuple(r) for r in narrowed} == {tuple(r) for r in open_rows}:
            break  # an interval with an infinite end has no buckets
    # A state whose interval has shrunk to one value is answered directly; the
    # rest hold at most ``final_rows`` candidates each, ranked once per interval.
    const = [r for r in rows if r["_a"] == r["_b"]]
    ranked = [r for r in rows if r["_a"] != r["_b"]]
    out = spark.createDataFrame(const, schema).select(*by, "_k", F.col("_a").alias("_value"))
    if ranked:
        ivs, ids = intervals(ranked)
        w = Window.partitionBy(*by, "_iv").orderBy("_v")
        cand = values_in(ivs).withColumn("_r", F.row_number().over(w) - 1 + F.col("_below"))
        out = out.unionByName(
            cand.join(_small(state_frame(ranked, ids), rows), [*by, "_iv"])
            .filter(F.col("_r") == F.col("_k"))
            .select(*by, "_k", F.col("_v").alias("_value"))
        )
    return out


def exact_quantiles(
    df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, materialized: bool = False, **kw
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per group.

    Returns the group columns, ``p`` and ``value``; groups with no non-null
    values are absent. The (group, value) projection is materialised once,
    since every refinement pass rereads it, unless the caller says ``df`` is
    already materialised.
    """
    by = list(by or [])
    df = df.select(*by, value).filter(F.col(value).isNotNull())
    if not materialized:
        df = materialize(df)
    stats = (
        df
        .groupBy(*by)
        .agg(
            F.count(value).alias("_n"),
            F.min(F.col(value).cast("double")).alias("_min"),
            F.max(F.col(value).cast("double")).alias("_max"),
        )
    )
    pos = F.col("_p") * (F.col("_n") - 1)
    targets = stats.select(
        *by, "_n", "_min", "_max", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("_p")
    ).select(
        *by,
        "_n",
        "_min",
        "_max",
        "_p",
        F.floor(pos).cast("long").alias("_k_lo"),
        F.ceil(pos).cast("long").alias("_k_hi"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    ranks = targets.select(*by, "_n", "_min", "_max", F.explode(F.array("_k_lo", "_k_hi")).alias("_k")).distinct()
    stats_rows = order_statistics(df, value, ranks, by, **kw)
    lo = stats_rows.select(*by, F.col("_k").alias("_k_lo"), F.col("_value").alias("_vlo"))
    hi = stats_rows.select(*by, F.col("_k").alias("_k_hi"), F.col("_value").alias("_vhi"))
    out = targets.join(lo, by + ["_k_lo"]).join(hi, by + ["_k_hi"])
    return out.select(
        *by,
        F.col("_p").alias("p"),
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value"),
    )


def quantile_columns(q: DataFrame, by: list[str], names: dict[float, str]) -> DataFrame:
    """Long (group, p, value) quantiles to one column per probability."""
    aggs = [F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(n) for p, n in names.items()]
    return q.groupBy(*by).agg(*aggs) if by else q.agg(*aggs)


def approx_quantiles(
    df: DataFrame, value: str, probs: list[float], by: list[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (rank error about n/accuracy) in one aggregation pass."""
    arr = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(arr.alias("_q"))
        .select(*by, F.posexplode("_q").alias("_i", "value"))
        .select(*by, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "value")
    )
