"""Sales-line preparation: de-duplication, channel reassignment, costs and the star join.

All functions are DataFrame -> DataFrame and compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROADSHOW_CLIENT = "Roadshow Bookfair Team"
ROADSHOW_CHANNEL = "Bookfair - Roadshow"


def unique_sales(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """One row per sale line.

    Repeated loads of a line are exact copies in every column, so distinct
    rows of any projection that includes the line id are exactly one row per
    line. ``distinct`` plans as a hash aggregate on the projected columns
    (partial de-duplication before the exchange, no sort, no hot keys since
    the line id is in the key); select the needed columns first so only those
    travel through the shuffle.
    """
    if key not in sales.columns:
        raise ValueError(f"{key} must be among the selected columns")
    return sales.distinct()


def reassign_channel(
    df: DataFrame,
    client: str = ROADSHOW_CLIENT,
    channel: str = ROADSHOW_CHANNEL,
    client_col: str = "clients",
    channel_col: str = "channel",
) -> DataFrame:
    """Overwrite the channel of one client's lines (exact client match)."""
    return df.withColumn(
        channel_col,
        F.when(F.col(client_col) == F.lit(client), F.lit(channel)).otherwise(F.col(channel_col)),
    )


def average_cost(purchases: DataFrame) -> DataFrame:
    """Quantity-weighted unit cost per product: total amount over total quantity."""
    return purchases.groupBy("product").agg(
        F.sum("amount").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
    ).withColumn(
        "avg_cost", F.try_divide(F.col("total_amount"), F.col("total_quantity").cast("double"))
    )


def shop_names(shops: DataFrame) -> DataFrame:
    """One name per location; a location listed twice keeps its smallest name."""
    return shops.groupBy("location").agg(F.min("shopname").alias("shopname"))


def final_price(amount: Column, quantity: Column) -> Column:
    """Realised unit price; NULL when quantity is 0 or amount is NULL."""
    return F.try_divide(amount, quantity.cast("double"))


def final_discount(market_price: Column, price: Column) -> Column:
    """Realised discount in percent of list price; NULL when list price is 0 or NULL."""
    return F.try_divide(market_price - price, market_price) * F.lit(100.0)


def price_metrics(df: DataFrame, market_price: str = "market_price") -> DataFrame:
    return df.withColumn("final_price", final_price(F.col("amount"), F.col("quantity"))).withColumn(
        "final_discount", final_discount(F.col(market_price), F.col("final_price"))
    )


def enrich_sales(
    sales: DataFrame, shops: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Left-join shop name, title, list price, book key and average cost onto sale lines.

    Dimensions are reduced to one row per key first, so the joins never
    multiply fact rows. Products and costs become one table before they meet
    the lines, dealt out evenly: so the lines are joined on their hot product
    once, and adaptive execution can split its partition when the table is
    too large to broadcast.
    """
    prods = products.select("product", "title", F.col("price").alias("market_price"), "barcode2")
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    details = prods.join(costs.select("product", "avg_cost"), "product", "full").repartition(partitions)
    return (
        sales.join(shop_names(shops), "location", "left")
        .join(details, "product", "left")
        .transform(price_metrics)
        .transform(reassign_channel)
    )


def stock_and_margin(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units bought, sold and left, revenue and margin of every product bought or sold.

    Lines are summed per product before any join, so no product is hot.
    """
    sold = lines.groupBy("product").agg(
        F.sum("quantity").alias("sold"),
        F.sum("amount").alias("revenue"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("amount"))).alias("_amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("quantity"))).alias("_units"),
    )
    both = average_cost(purchases).join(sold, "product", "full").filter("product IS NOT NULL")
    none = F.lit(0).cast("bigint")
    margin = F.coalesce(F.col("_amount") - F.col("_units") * F.col("avg_cost"), F.lit(0.0))
    out = both.join(products.select("product", "title"), "product", "left").select(
        "product",
        "title",
        F.coalesce("total_quantity", none).alias("bought"),
        F.coalesce("sold", none).alias("sold"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.when(F.col("avg_cost").isNotNull(), margin).alias("margin"),
    )
    return out.select(
        "product",
        "title",
        "bought",
        "sold",
        (F.col("bought") - F.col("sold")).alias("stock_left"),
        "revenue",
        "margin",
        (F.try_divide("margin", "revenue") * 100).alias("margin_pct"),
        (F.try_divide("sold", "bought") * 100).alias("sell_through_pct"),
    )


def checked_lines(lines: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """``lines`` with shop codes in the shop list's spelling, and their ``faults`` in alphabetical order.

    Codes of shops match without regard to case and outer spaces. ``valid``
    lines have no fault; no line is dropped.
    """
    codes = shops.groupBy(F.lower(F.trim("location")).alias("_code")).agg(F.min("location").alias("_shop"))
    known = products.select("product", F.col("price").alias("_price"), "barcode2", F.lit(True).alias("_known"))
    found = lines.withColumn("_code", F.lower(F.trim("location"))).join(codes, "_code", "left")
    found = found.join(known, "product", "left")
    faults = {
        "no_amount": F.col("amount").isNull(),
        "no_book_key": F.col("_known") & F.col("barcode2").isNull(),
        "no_list_price": F.col("_known") & ~F.coalesce(F.col("_price") > 0, F.lit(False)),
        "unknown_product": F.col("_known").isNull(),
        "unknown_shop": F.col("_shop").isNull(),
        "zero_quantity": F.col("quantity") == 0,
    }
    return (
        found.withColumn("location", F.coalesce("_shop", "location"))
        .withColumn("faults", F.concat_ws(", ", *[F.when(test, name) for name, test in faults.items()]))
        .withColumn("valid", F.col("faults") == "")
        .select(*lines.columns, "valid", "faults")
    )


def write_checked_lines(checked: DataFrame, folder: str) -> DataFrame:
    """Write ``valid`` lines, the ``quarantine`` with its faults, and the number of lines per fault.

    All lines are written as ``checked`` first and returned from there, so
    that they are joined once however many tables are made of them.
    """
    checked.write.parquet(f"{folder}/checked")
    checked = checked.sparkSession.read.schema(checked.schema).parquet(f"{folder}/checked")
    checked.filter("valid").drop("valid", "faults").write.parquet(f"{folder}/valid")
    checked.filter("NOT valid").drop("valid").write.parquet(f"{folder}/quarantine")
    quarantine = checked.sparkSession.read.parquet(f"{folder}/quarantine")
    counts = quarantine.select(F.explode(F.split("faults", ", ")).alias("fault")).groupBy("fault")
    counts.agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{folder}/fault_counts")
    return checked


def keyword_pattern(keywords: list[str], whole_word: bool) -> str:
    """Case-insensitive alternation of literal keywords."""
    import re

    parts = [re.escape(k) for k in keywords]
    alt = "|".join(parts) if parts else "(?!)"
    if whole_word:
        return f"(?i)\\b(?:{alt})\\b"
    return f"(?i)(?:{alt})"


def flag_keywords(title: Column, keywords: list[str], whole_word: bool = False) -> Column:
    """1 when the text contains any keyword ignoring case, else 0; NULL text gives 0."""
    if whole_word:
        hit = title.rlike(keyword_pattern(keywords, True))
    else:
        low = F.lower(title)
        hit = F.lit(False)
        for k in keywords:
            hit = hit | F.contains(low, F.lit(k.lower()))
    return F.coalesce(hit, F.lit(False)).cast("int")


def store_by_product(sales: DataFrame, path: str, rows_in_group: int = 100_000) -> None:
    """Store sale lines sorted by product and date, at a path where nothing is stored yet.

    Each file holds a range of products, and a product with very many lines
    has several files. Minima, maxima and Bloom filters of the row groups then
    let a lookup skip nearly all of the table.
    """
    order = ["product", "trandate", "sale_id"]
    (
        sales.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.option("parquet.bloom.filter.enabled#product", "true")
        .option("parquet.block.row.count.limit", rows_in_group)
        .parquet(path)
    )


def slice_sales(
    df: DataFrame,
    channel: str | None = None,
    product: str | list[str] | None = None,
    after: str | None = None,
    from_year: int | None = None,
) -> DataFrame:
    """Optional filters: one channel, one product or any of a list, dates after ``after`` and from ``from_year`` on."""
    if channel is not None:
        df = df.filter(F.col("channel") == channel)
    if product is not None:
        df = df.filter(F.col("product").isin(product))
    if after is not None:
        df = df.filter(F.col("trandate") > F.lit(after).cast("date"))
    if from_year is not None:
        df = df.filter(F.col("trandate") >= F.make_date(F.lit(from_year), F.lit(1), F.lit(1)))
    return df
