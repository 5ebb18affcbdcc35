"""Holiday tagging and revenue uplift on holiday sale days.

Everything here runs on daily aggregates: one row per sale day, so the
trailing-mean window (which has no partition key) sees at most one row per
calendar day of the sales span, however many lines the days hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import revenue


def daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("trandate").agg(revenue().alias("revenue"))


def holiday_names(calendar: DataFrame) -> DataFrame:
    """One row per holiday date with its names joined by ', ' in ascending order."""
    return calendar.groupBy(F.col("Date").alias("trandate")).agg(
        F.array_join(F.array_sort(F.collect_set("Holiday")), ", ").alias("holiday_names")
    )


def tag_holidays(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    return daily.join(holiday_names(calendar), "trandate", "left").withColumn(
        "is_holiday", F.col("holiday_names").isNotNull()
    )


def daily_uplift(sales: DataFrame, calendar: DataFrame, n: int = 30) -> DataFrame:
    """Per sale day: revenue, holiday flag, trailing mean and the two uplifts (0 on ordinary days)."""
    tagged = tag_holidays(daily_revenue(sales), calendar)
    ordered = Window.orderBy("trandate").rowsBetween(-(n - 1), 0)
    everything = Window.partitionBy()
    with_means = tagged.select(
        "trandate",
        "revenue",
        "is_holiday",
        "holiday_names",
        F.avg("revenue").over(ordered).alias("rolling_mean"),
        F.avg(F.when(~F.col("is_holiday"), F.col("revenue"))).over(everything).alias("_ordinary"),
    )

    def uplift(base: str):
        pct = F.try_divide(F.col("revenue") - F.col(base), F.col(base)) * F.lit(100.0)
        return F.when(F.col("is_holiday"), pct).otherwise(F.lit(0.0))

    return with_means.select(
        "trandate",
        "revenue",
        "is_holiday",
        "holiday_names",
        "rolling_mean",
        uplift("_ordinary").alias("uplift_vs_ordinary"),
        uplift("rolling_mean").alias("uplift_vs_rolling"),
    )


def holiday_impact(sales: DataFrame, calendar: DataFrame, n: int = 30) -> DataFrame:
    """Mean uplift per holiday name over the sale days it falls on."""
    days = daily_uplift(sales, calendar, n).filter("is_holiday")
    cal = calendar.select(F.col("Date").alias("trandate"), "Holiday").distinct()
    return (
        days.join(cal, "trandate", "inner")
        .groupBy("Holiday")
        .agg(
            F.count("*").alias("days"),
            F.avg("uplift_vs_ordinary").alias("uplift_vs_ordinary"),
            F.avg("uplift_vs_rolling").alias("uplift_vs_rolling"),
        )
    )


def holiday_window_uplift(sales: DataFrame, calendar: DataFrame, before: int = 3, after: int = 3) -> DataFrame:
    """Per holiday name and day offset in [-before, after]: sale days found, their mean revenue and
    its percent uplift over the ordinary-day mean (days that are holidays themselves included).

    Each calendar row is expanded to its window of dates and joined with the
    daily totals, so the work stays at one row per day however many lines
    the days hold; the ordinary-day mean is a window over those daily rows,
    so the sales are read once.
    """
    daily = tag_holidays(daily_revenue(sales), calendar).select(
        "trandate",
        "revenue",
        F.avg(F.when(~F.col("is_holiday"), F.col("revenue"))).over(Window.partitionBy()).alias("_ordinary"),
    )
    around = (
        calendar.select("Date", "Holiday")
        .distinct()
        .select("Holiday", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("day_offset"), "Date")
        .select("Holiday", "day_offset", F.date_add(F.col("Date"), F.col("day_offset")).alias("trandate"))
    )
    per = around.join(daily, "trandate").groupBy("Holiday", "day_offset").agg(
        F.count("*").alias("days"), F.avg("revenue").alias("mean_revenue"), F.max("_ordinary").alias("_ordinary")
    )
    return per.select(
        "Holiday",
        "day_offset",
        "days",
        "mean_revenue",
        (F.try_divide(F.col("mean_revenue") - F.col("_ordinary"), F.col("_ordinary")) * F.lit(100.0)).alias(
            "uplift_vs_ordinary"
        ),
    )
