"""Channel, client, shop and product reports over de-duplicated sale lines.

Reports are long-form DataFrames (the table behind each chart). Top-k
selections are computed on aggregates and semi-joined back, so the
k-row side is the only one ever broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .sales import flag_keywords
from .tables import with_position, with_running_totals

# Items of baskets in a block, pairs that two blocks count in one task, and pairs counted at a time.
BLOCK_ITEMS, CELL_PAIRS, STRIP_PAIRS = 4_000_000, 50_000_000, 4_000_000


def revenue(amount: str = "amount") -> Column:
    """Sum of the non-null amounts; an empty sum is 0."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def period_start(date: Column, grain: str) -> Column:
    """First day of the day, month or quarter containing ``date``."""
    if grain == "day":
        return date
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(date, grain)


def period_totals(df: DataFrame, grain: str, keys: list[str], measure: str = "amount") -> DataFrame:
    """Sum a measure by day, month or quarter and any keys."""
    return df.groupBy(period_start(F.col("trandate"), grain).alias("period"), *keys).agg(
        revenue(measure).alias(measure)
    )


def top_keys(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """The k keys with the largest total measure; ties by key ascending.

    The result has at most k rows, so joining it back may broadcast it.
    """
    totals = df.groupBy(key).agg(measure.alias("_total"))
    w = Window.orderBy(F.col("_total").desc(), F.col(key).asc())
    return totals.orderBy(F.col("_total").desc(), F.col(key).asc()).limit(k).withColumn(
        "_rank", F.row_number().over(w)
    )


def keep_top_entities(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """Rows of the k entities with the largest total measure (semi join)."""
    top = top_keys(df, key, measure, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def client_share(sales: DataFrame) -> DataFrame:
    """Revenue per (channel, client) and its percent of the channel's revenue."""
    per = sales.filter(F.col("clients").isNotNull()).groupBy("channel", "clients").agg(
        revenue().alias("revenue")
    )
    # Channel totals come from a second aggregate joined back (one row per
    # channel), not a window: a channel's clients never meet in one task.
    totals = per.groupBy("channel").agg(F.sum("revenue").alias("_total"))
    return per.join(totals, "channel").select(
        "channel", "clients", "revenue", (F.try_divide(F.col("revenue"), F.col("_total")) * F.lit(100.0)).alias("share_pct")
    )


def top_clients(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top k clients per channel by revenue; shares stay relative to the whole channel."""
    w = Window.partitionBy("channel").orderBy(F.col("revenue").desc(), F.col("clients").asc())
    return (
        client_share(sales)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("channel", "rank", "clients", "revenue", "share_pct")
    )


def top_products(sales: DataFrame, products: DataFrame, measure: str = "quantity", k: int = 10) -> DataFrame:
    """The k best-selling products by units or revenue, with titles."""
    if measure == "quantity":
        total = F.sum("quantity").cast("double")
    elif measure == "amount":
        total = revenue()
    else:
        raise ValueError("measure must be 'quantity' or 'amount'")
    top = top_keys(sales, "product", total, k)
    return top.join(products.select("product", "title"), "product", "left").select(
        F.col("_rank").cast("int").alias("rank"),
        "product",
        "title",
        F.col("_total").alias("total"),
    )


def shop_labels(shops: DataFrame) -> DataFrame:
    return shops.groupBy("location").agg(F.min("shopname").alias("shopname"))


def _top_cells(lines: DataFrame, key: str, period: Column, k: int) -> DataFrame:
    """The k keys with the largest revenue, each with its revenue by period in ``cells``.

    Reads the lines once: totals come from the (key, period) sums, and a key
    has at most one cell per period.
    """
    per = lines.groupBy(key, period.alias("period")).agg(revenue().alias("revenue"))
    cells = F.collect_list(F.struct("period", "revenue")).alias("cells")
    totals = per.groupBy(key).agg(F.sum("revenue").alias("_total"), cells)
    return totals.orderBy(F.col("_total").desc(), F.col(key).asc()).limit(k)


def _cell(wanted: Column, value: str) -> Column:
    """``value`` of the first of ``cells`` that ``wanted`` (a column of cells, filtered) holds, or null."""
    return F.get(wanted, F.lit(0))[value]


def _filled(folded: DataFrame, key: str) -> DataFrame:
    """(key, quarter, revenue) for one row of ``quarters`` and ``keys`` (each with ``cells``); 0 without a cell."""
    pairs = folded.select(F.explode("quarters").alias("quarter"), "keys").select("quarter", F.inline("keys"))
    own = F.filter("cells", lambda c: c["period"] == F.col("quarter"))
    return pairs.select(key, "quarter", F.coalesce(_cell(own, "revenue"), F.lit(0.0)).alias("revenue"))


def _distinct_periods(cells: Column) -> Column:
    """The periods of all rows' cells, for rows whose number is bounded."""
    return F.array_compact(F.array_distinct(F.flatten(F.collect_list(cells["period"]))))


def top_shop_trend(
    sales: DataFrame, shops: DataFrame, after: str = "2023-12-31", k: int = 5, grain: str = "month"
) -> DataFrame:
    """Period revenue of the top k retail shops after a date, labelled 'code - name'."""
    lines = sales.filter(
        (F.col("channel") == "Retail")
        & (F.col("trandate") > F.lit(after).cast("date"))
        & F.col("location").isNotNull()
    )
    top = _top_cells(lines, "location", period_start(F.col("trandate"), grain), k)
    per = top.select("location", F.inline("cells"))
    label = F.when(
        F.col("shopname").isNull(), F.col("location")
    ).otherwise(F.concat(F.col("location"), F.lit(" - "), F.col("shopname")))
    return per.join(shop_labels(shops), "location", "left").select(
        label.alias("label"), "period", "revenue"
    )


def shop_quarter_matrix(sales: DataFrame, after: str = "2023-12-31", k: int = 10) -> DataFrame:
    """Quarterly revenue in thousands of the top k shops; empty cells are 0."""
    lines = sales.filter(
        F.col("location").isNotNull() & (F.col("trandate") > F.lit(after).cast("date"))
    )
    top = _top_cells(lines, "location", F.trunc("trandate", "quarter"), k)
    folded = top.agg(
        F.collect_list(F.struct("location", "cells")).alias("keys"), _distinct_periods(F.col("cells")).alias("quarters")
    )
    return _filled(folded, "location").select(
        "location", "quarter", (F.col("revenue") / F.lit(1000.0)).alias("revenue_k")
    )


def top_client_trend(sales: DataFrame, channel: str = "Wholesale", k: int = 5) -> DataFrame:
    """Quarterly revenue of a channel's top k clients; 0 where a client bought nothing.

    Every quarter with a line of the channel counts, also one whose lines name
    no client. The channel as a whole is one more row beside its top clients.
    """
    lines = sales.filter(F.col("channel") == channel)
    per = lines.groupBy("clients", F.trunc("trandate", "quarter").alias("period")).agg(revenue().alias("revenue"))
    sums = per.groupingSets([["clients", "period"], ["period"]], "clients", "period").agg(
        F.grouping("clients").alias("whole"), F.sum("revenue").alias("revenue")
    )
    top = (
        sums.filter("whole = 1 OR clients IS NOT NULL")
        .groupBy("whole", "clients")
        .agg(F.sum("revenue").alias("_total"), F.collect_list(F.struct("period", "revenue")).alias("cells"))
        .orderBy(F.col("whole").desc(), F.col("_total").desc(), F.col("clients").asc())
        .limit(k + 1)
    )
    folded = top.agg(
        F.collect_list(F.when(F.col("whole") == 0, F.struct("clients", "cells"))).alias("keys"),
        _distinct_periods(F.col("cells")).alias("quarters"),
    )
    return _filled(folded, "clients")


def price_history(enriched: DataFrame, product: str | None = None, channel: str = "Retail") -> DataFrame:
    """Realised unit price of one product in one channel, beside list price and cost.

    Without a product, the product with the most lines is used (ties by code).
    """
    lines = enriched.filter(F.col("channel") == channel)
    if product is None:
        busiest = top_keys(enriched, "product", F.count("*"), 1).select("product")
        lines = lines.join(F.broadcast(busiest), "product", "left_semi")
    else:
        lines = lines.filter(F.col("product") == product)
    return lines.filter(F.col("final_price").isNotNull()).select(
        "sale_id", "trandate", "final_price", "market_price", "avg_cost"
    )


def channel_mix(enriched: DataFrame, keywords: list[str]) -> DataFrame:
    """Units and percent of units per channel, over all titles and over flagged titles."""
    lines = enriched.filter(F.col("market_price") > 0).withColumn(
        "_flag", flag_keywords(F.col("title"), keywords, whole_word=True)
    )
    per = lines.groupBy("channel").agg(
        F.sum("quantity").alias("q_all"),
        F.sum(F.when(F.col("_flag") == 1, F.col("quantity"))).alias("q_flag"),
        F.max("_flag").alias("has_flag"),
    )
    long = per.select(
        "channel",
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("scope"), F.col("q_all").alias("quantity"), F.lit(True).alias("keep")),
                F.struct(
                    F.lit("flagged").alias("scope"),
                    F.col("q_flag").alias("quantity"),
                    (F.col("has_flag") == 1).alias("keep"),
                ),
            )
        ).alias("r"),
    ).select(F.col("r.scope").alias("scope"), "channel", F.col("r.quantity").alias("quantity"), F.col("r.keep").alias("keep"))
    long = long.filter("keep").drop("keep")
    total = F.sum("quantity").over(Window.partitionBy("scope"))
    return long.withColumn(
        "pct", F.round(F.try_divide(F.col("quantity").cast("double"), total.cast("double")) * 100.0, 1)
    )


def daily_discount_revenue(sales: DataFrame, since: str = "2019-01-01") -> DataFrame:
    """Daily retail revenue and plain mean discount of lines with discount under 100."""
    return (
        sales.filter(
            (F.col("channel") == "Retail")
            & (F.col("trandate") >= F.lit(since).cast("date"))
            & F.col("discount").isNotNull()
            & (F.col("discount") < 100)
        )
        .groupBy("trandate")
        .agg(
            revenue().alias("revenue"),
            F.avg("discount").alias("mean_discount"),
            F.count("*").alias("lines"),
        )
    )


def discount_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily revenue on mean discount."""
    return daily.agg(
        F.count("*").alias("n"),
        F.regr_intercept("revenue", "mean_discount").alias("intercept"),
        F.regr_slope("revenue", "mean_discount").alias("slope"),
        F.regr_r2("revenue", "mean_discount").alias("r_squared"),
    )


def dense_quarter_series(sales: DataFrame, channel: str | None = None) -> DataFrame:
    """Quarterly revenue and units with every quarter present; missing quarters are 0.

    The sums, one per quarter, are folded into one row that fills the gaps, so
    the lines are read once.
    """
    lines = sales if channel is None else sales.filter(F.col("channel") == channel)
    per = lines.groupBy(F.trunc("trandate", "quarter").alias("period")).agg(
        revenue().alias("revenue"), F.sum("quantity").alias("quantity")
    )
    folded = per.agg(
        F.sequence(F.min("period"), F.max("period"), F.expr("INTERVAL 3 MONTHS")).alias("quarters"),
        F.collect_list(F.struct("period", "revenue", "quantity")).alias("cells"),
    )
    own = F.filter("cells", lambda c: c["period"] == F.col("quarter"))
    return folded.select(F.explode("quarters").alias("quarter"), "cells").select(
        "quarter",
        F.coalesce(_cell(own, "revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(_cell(own, "quantity"), F.lit(0).cast("bigint")).alias("quantity"),
    )


def channel_quarter_report(sales: DataFrame, product: str | None = None) -> DataFrame:
    """Revenue and units per (quarter, channel); 0 for a channel silent in a quarter with sales.

    The sums, one per quarter and channel, are folded into one row that fills
    the gaps, so the lines are read once.
    """
    lines = sales if product is None else sales.filter(F.col("product") == product)
    per = lines.groupBy(F.trunc("trandate", "quarter").alias("quarter"), "channel").agg(
        revenue().alias("amount"), F.sum("quantity").alias("quantity")
    )
    folded = per.agg(
        F.collect_set("quarter").alias("quarters"),
        F.collect_set("channel").alias("channels"),
        F.collect_list(F.struct("quarter", "channel", "amount", "quantity")).alias("cells"),
    )
    pairs = folded.select(F.explode("quarters").alias("quarter"), "channels", "cells").select(
        "quarter", F.explode("channels").alias("channel"), "cells"
    )
    own = F.filter(
        "cells", lambda c: (c["quarter"] == F.col("quarter")) & (c["channel"] == F.col("channel"))
    )
    return pairs.select(
        "quarter",
        "channel",
        F.coalesce(_cell(own, "amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(_cell(own, "quantity"), F.lit(0).cast("bigint")).alias("quantity"),
    )


def monthly_shop_channel_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("location").isNotNull())
        .groupBy(F.trunc("trandate", "month").alias("month"), "location", "channel")
        .agg(revenue().alias("revenue"), F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
    )


def rolling_daily_mean(sales: DataFrame, n: int = 30) -> DataFrame:
    """Trailing mean of daily revenue over the current and previous n-1 sale days, per channel.

    The window runs over daily aggregates, so each channel partition holds one
    row per sale day, however many lines the channel has.
    """
    daily = sales.groupBy("channel", "trandate").agg(revenue().alias("revenue"))
    w = Window.partitionBy("channel").orderBy("trandate").rowsBetween(-(n - 1), 0)
    return daily.select(
        "channel",
        "trandate",
        "revenue",
        F.avg("revenue").over(w).alias("rolling_mean"),
        F.count("*").over(w).cast("int").alias("window_rows"),
    )


def crosstab(df: DataFrame, predictor: str, target: str, all_label: str = "All") -> DataFrame:
    """Counts with margins and row-normalised shares."""
    cube = df.cube(predictor, target).agg(
        F.count("*").alias("count"),
        F.grouping(predictor).alias("_gp"),
        F.grouping(target).alias("_gt"),
    )
    out = cube.select(
        F.when(F.col("_gp") == 1, F.lit(all_label)).otherwise(F.col(predictor)).alias(predictor),
        F.when(F.col("_gt") == 1, F.lit(all_label)).otherwise(F.col(target)).alias(target),
        "count",
        "_gt",
    )
    row_total = F.sum(F.when(F.col("_gt") == 1, F.col("count"))).over(Window.partitionBy(predictor))
    return out.withColumn("share", F.col("count") / row_total).drop("_gt")


def calendar_columns(df: DataFrame, date: str = "trandate") -> DataFrame:
    """Year, month, quarter number, three quarter-label styles and quarter start."""
    d = F.col(date)
    y = F.year(d)
    q = F.quarter(d)
    return df.select(
        d.alias(date),
        y.alias("year"),
        F.month(d).alias("month"),
        q.alias("quarter"),
        F.format_string("%d Q%d", y, q).alias("label_space"),
        F.format_string("%d-Q%d", y, q).alias("label_dash"),
        F.format_string("%dQ%d", y, q).alias("label_compact"),
        F.trunc(d, "quarter").alias("quarter_start"),
    )


def revenue_classes(totals: DataFrame, a_limit: float = 80.0, b_limit: float = 95.0) -> DataFrame:
    """Products ranked by ``revenue`` and classed by how much of all revenue those before them earned.

    Class A while that is under ``a_limit`` percent, B under ``b_limit``, then
    C. Only revenues above 0 count; products without any are always C.
    """
    earned = F.greatest("revenue", F.lit(0.0))
    ranked = with_running_totals(totals, [F.desc("revenue"), F.asc("product")], {"rank": F.lit(1), "_upto": earned})
    total = totals.agg(F.sum(earned).alias("_total"))
    before = 100 * F.try_divide(F.col("_upto") - F.col("revenue"), F.col("_total"))
    letter = F.when(F.col("revenue") <= 0, "C").when(before < a_limit, "A").when(before < b_limit, "B").otherwise("C")
    cum_pct = 100 * F.try_divide(F.col("_upto"), F.col("_total"))
    return ranked.crossJoin(total).select(*totals.columns, "rank", cum_pct.alias("cum_pct"), letter.alias("class"))


def pairs_in_baskets(lines: DataFrame, basket: list[str], item: str, min_baskets: int = 3) -> DataFrame:
    """Pairs of items that at least ``min_baskets`` baskets share, with how much more often than by chance (``lift``).

    Repeated items count once in a basket. Items in fewer baskets than asked
    for can't be in any such pair, so they are left out before items are
    paired. The others are numbered and dealt into blocks; every two blocks
    meet in a task of their own, which counts their pairs. So what is shuffled
    grows with the lines and blocks, and not with the square of a basket.
    """
    names = F.collect_set(item).alias("_items")
    baskets = materialize(lines.groupBy(*basket).agg(names).withColumn("_row", F.monotonically_increasing_id()))
    held = baskets.select("_row", *basket, F.explode("_items").alias(item))
    often = held.groupBy(item).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    often = materialize(with_position(often, [item], "id").withColumn("id", F.col("id").cast("int")))

    paired = baskets.dropna(subset=basket).filter(F.size("_items") > 1)
    size = F.size("_items").cast("double")
    total, pairs = paired.agg(F.sum(size), F.sum(size * size / 2)).first()
    blocks = max(1, math.ceil((total or 0) / BLOCK_ITEMS), math.ceil(math.sqrt(2 * (pairs or 0) / CELL_PAIRS)))

    block = F.pmod("id", F.lit(blocks)).alias("block")
    numbered = paired.select("_row", F.explode("_items").alias(item)).join(often, item).select("_row", block, "id")
    parts = numbered.groupBy("_row", "block").agg(F.collect_list("id").alias("ids"))
    whole = parts.groupBy("_row").agg(F.collect_list(F.struct("block", "ids")).alias("parts"))
    cells = (
        whole.select("parts", F.explode("parts").alias("x"))
        .select("x", F.explode("parts").alias("y"))
        .filter("x.block < y.block OR x.block = y.block AND size(x.ids) > 1")
        .select(F.col("x.block").alias("i"), F.col("y.block").alias("j"), F.col("x.ids").alias("left"), F.col("y.ids").alias("right"))
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    known = often.select(block, other, "id", item, "n").select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", item, "n"
    )

    def count(found: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("id")
        ids = items.column("id").to_numpy()
        same = found.num_rows > 0 and found.column("i")[0] == found.column("j")[0]
        a, b, both = shared_baskets(found.column("left"), found.column("right"), same, min_baskets)
        a, b = np.searchsorted(ids, a), np.searchsorted(ids, b)
        columns = [items.column(item).take(a), items.column(item).take(b), both, items.column("n").take(a), items.column("n").take(b)]
        return pa.table(columns, names=[f"{item}_a", f"{item}_b", "orders_both", "orders_a", "orders_b"])

    kind = f"{item}_a string, {item}_b string, orders_both bigint, orders_a bigint, orders_b bigint"
    counted = cells.groupBy("i", "j").cogroup(known.groupBy("i", "j")).applyInArrow(count, kind)
    lift = F.col("orders_both") * F.col("_all") / (F.col("orders_a") * F.col("orders_b"))
    return counted.crossJoin(baskets.agg(F.count(F.lit(1)).alias("_all"))).withColumn("lift", lift).drop("_all")


def shared_baskets(
    left: pa.ChunkedArray, right: pa.ChunkedArray, same: bool, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an item in ``left`` and one in ``right`` that ``least`` rows or more share, and how many do.

    A row has the numbers of a basket's items on each side: those of two
    blocks, or of the ``same`` one twice. The smaller number comes first.
    Pairs are counted a few million at a time, all those of an item together.
    """
    item, others = (pc.list_flatten(side).to_numpy() for side in (left, right))
    sizes, many = (pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right))
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(item, kind="stable")
    item, row = item[order].astype(np.int64), row[order]
    first, many = (np.cumsum(many) - many)[row], many[row]
    ends = np.append(np.flatnonzero(np.diff(item)) + 1, len(item))
    upto = np.cumsum(many)[ends - 1] if len(item) else ends
    found, at, done = [(np.zeros(0, np.int64),) * 2], 0, 0
    while at < len(item):
        k = max(np.searchsorted(upto, done + STRIP_PAIRS, "right") - 1, np.searchsorted(ends, at, "right"))
        part, each = slice(at, ends[k]), many[at : ends[k]]
        place = np.arange(each.sum()) + np.repeat(first[part] - (np.cumsum(each) - each), each)
        a, b = np.repeat(item[part], each), others[place]
        if same:
            a, b = a[a < b], b[a < b]
        keys = np.sort((np.minimum(a, b) << 32) | np.maximum(a, b))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        both = np.diff(starts, append=len(keys))
        found.append((keys[starts[both >= least]], both[both >= least]))
        at, done = ends[k], upto[k]
    keys, both = (np.concatenate(x) for x in zip(*found))
    return keys >> 32, keys & 0xFFFFFFFF, both
