"""Table profiles, data-quality reports and distribution summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .quantiles import approx_quantiles, exact_quantiles, quantile_columns

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _long_form(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    """(column, value) rows for the given columns, values cast to one type."""
    if not cols:
        return df.sparkSession.createDataFrame([], f"column string, value {cast}")
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value")) for c in cols])
    return df.select(F.explode(arr).alias("r")).select("r.column", "r.value")


def profile_table(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: count and nulls; unique/top/freq for text; moments and quartiles for numbers.

    Quartiles are exact (linear interpolation) unless ``approximate``, which
    uses one ``percentile_approx`` pass with rank error about n/accuracy.
    """
    fields = df.schema.fields
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    # Counts and numeric moments in one wide aggregate (one scan, partial aggregation).
    numeric_pos = {f.name: i for i, f in enumerate(fields) if f.name in numbers}
    moments_aggs = []
    for name, i in numeric_pos.items():
        v = F.col(name).cast("double")
        moments_aggs += [F.avg(v).alias(f"mean_{i}"), F.stddev_samp(v).alias(f"std_{i}"), F.min(v).alias(f"min_{i}"),
                         F.max(v).alias(f"max_{i}")]
    counts = df.agg(
        *[F.count(F.col(f.name)).alias(f"c_{i}") for i, f in enumerate(fields)], *moments_aggs, F.count("*").alias("_rows")
    )

    def moment(kind: str, i: int) -> Column:
        return F.col(f"{kind}_{i}") if i in numeric_pos.values() else F.lit(None).cast("double")

    base = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(f.name).alias("column"),
                        F.col(f"c_{i}").alias("count"),
                        (F.col("_rows") - F.col(f"c_{i}")).alias("nulls"),
                        moment("mean", i).alias("mean"),
                        moment("std", i).alias("std"),
                        moment("min", i).alias("min"),
                        moment("max", i).alias("max"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("r")
    ).select("r.*")

    text = _long_form(df, strings, "string").filter(F.col("value").isNotNull())
    freq = text.groupBy("column", "value").agg(F.count("*").alias("freq"))
    # Most frequent value per column (ties: smallest) as a partially aggregated
    # min_by, so a column's distinct values are never ranked in one task.
    best = F.min_by(F.struct("value", "freq"), F.struct((-F.col("freq")).alias("a"), F.col("value").alias("b")))
    per_col = freq.groupBy("column").agg(best.alias("_b"), F.count("*").alias("unique"))
    tops = per_col.select("column", F.col("_b.value").alias("top"), F.col("_b.freq").alias("freq"))
    uniq = per_col.select("column", "unique")

    nums = _long_form(df, numbers, "double").filter(F.col("value").isNotNull())
    if approximate:
        q = approx_quantiles(nums, "value", [0.25, 0.5, 0.75], ["column"], accuracy)
    else:
        # Every pass reads the numeric columns again: a stored copy in long form would outgrow the table.
        q = exact_quantiles(nums, "value", [0.25, 0.5, 0.75], ["column"], materialized=True)
    quarts = quantile_columns(q, ["column"], {0.25: "p25", 0.5: "p50", 0.75: "p75"})
    return (
        base.join(uniq, "column", "left")
        .join(tops, "column", "left")
        .join(quarts, "column", "left")
        .select(
            "column", "count", "nulls", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"
        )
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Missing count and percent per column (NULL or blank), worst first, with fill rate and mean length."""
    cols = df.columns
    blank = {c: F.col(c).isNull() | (F.length(F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "")) == 0) for c in cols}
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.when(blank[c], 1).otherwise(0)).alias(f"m_{i}"))
        aggs.append(F.avg(F.when(~blank[c], F.length(F.col(c).cast("string")))).alias(f"l_{i}"))
    one = df.agg(*aggs)
    rows = one.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing"), F.col(f"l_{i}").alias("mean_length"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r"),
    ).select("r.column", F.coalesce(F.col("r.missing"), F.lit(0)).cast("bigint").alias("missing"), "r.mean_length", "_rows")
    pct = F.round(F.try_divide(F.col("missing").cast("double"), F.col("_rows").cast("double")) * 100.0, 2)
    return rows.select(
        "column",
        "missing",
        pct.alias("missing_pct"),
        (F.lit(100.0) - pct).alias("fill_rate"),
        F.col("mean_length").cast("double").alias("mean_length"),
    )


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, mean, whiskers (furthest points within 1.5 IQR) and outlier count per group."""
    data = materialize(df.select(*by, value).filter(F.col(value).isNotNull()))
    q = quantile_columns(
        exact_quantiles(data, value, [0.25, 0.5, 0.75], by, materialized=True), by, {0.25: "q1", 0.5: "median", 0.75: "q3"}
    )
    fences = q.select(
        *by, "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col(value)
    agg = data.join(fences, by).groupBy(*by, "q1", "median", "q3").agg(
        F.avg(v).alias("mean"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("outliers"),
    )
    return agg.select(*by, "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "outliers")


def histogram(df: DataFrame, value: str, bins: int = 25) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), with mean and median on every row."""
    data = materialize(df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v")))
    stats = data.agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.avg("_v").alias("mean"), F.count("*").alias("_n")
    ).withColumn("_nb", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))
    med = quantile_columns(exact_quantiles(data, "_v", [0.5], materialized=True), [], {0.5: "median"})
    idx = F.when(F.col("_nb") == 1, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int"), F.col("_nb") - 1) + 1
    )
    counts = data.crossJoin(F.broadcast(stats.select("_lo", "_w", "_nb"))).groupBy(idx.alias("bin")).agg(
        F.count("*").alias("count")
    )
    grid = stats.crossJoin(med).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin")
    )
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == F.col("_nb"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "mean",
        "median",
        "_n",
    )


def normal_fit(df: DataFrame, value: str, bins: int = 25) -> DataFrame:
    """Density histogram beside the normal density with the sample mean and population std."""
    data = df.filter(F.col(value).isNotNull())
    std = data.agg(F.stddev_pop(F.col(value).cast("double")).alias("std"))
    h = histogram(data, value, bins).crossJoin(std)
    width = F.col("hi") - F.col("lo")
    mid = (F.col("lo") + F.col("hi")) / 2
    z = F.try_divide(mid - F.col("mean"), F.col("std"))  # NULL when all values are equal
    pdf = F.try_divide(F.exp(-0.5 * z * z), F.col("std") * F.lit(math.sqrt(2 * math.pi)))
    return h.select(
        "bin",
        "lo",
        "hi",
        F.try_divide(F.col("count").cast("double"), F.col("_n") * width).alias("density"),
        pdf.alias("normal_density"),
        "mean",
        "std",
    )


def density_curve(df: DataFrame, value: str, bandwidth: float | None = None, steps: int = 2, bins: int = 8) -> DataFrame:
    """Gaussian kernel density of ``value`` (``x``, ``density``) at ``steps`` points per bandwidth.

    Values are counted in ``bins`` bins per bandwidth, and each bin adds to the
    points within four bandwidths. Points with nothing near them are left out,
    so a few extreme values add a few points and leave the rest of the curve as
    it is. The default bandwidth is Silverman's rule,
    0.9 * min(std, quartile range / 1.34) * n^(-1/5).
    """
    data = df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    found = data.agg(F.count("v"), F.stddev_samp("v"), F.percentile_approx("v", [0.25, 0.75], 10_000)).first()
    n, std, quartiles = found
    spreads = [s for s in (std, (quartiles[1] - quartiles[0]) / 1.34 if quartiles else 0) if s]
    h = bandwidth or (0.9 * min(spreads) * n**-0.2 if spreads else 1.0)
    counts = data.groupBy(F.floor(F.col("v") * (bins / h)).alias("bin")).agg(F.count(F.lit(1)).alias("held"))
    centre = (F.col("bin") + 0.5) / bins  # in bandwidths
    reached = F.sequence(F.ceil((centre - 4) * steps), F.floor((centre + 4) * steps))
    near = counts.select("held", centre.alias("centre"), F.explode(reached).alias("point"))
    away = F.col("point") / steps - F.col("centre")
    height = F.sum(F.col("held") * F.exp(-0.5 * away * away)) / (max(n, 1) * h * math.sqrt(2 * math.pi))
    return near.groupBy("point").agg(height.alias("density")).select((F.col("point") * (h / steps)).alias("x"), "density")
