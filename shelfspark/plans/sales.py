"""Sales analytics jobs over the stored tables under one folder.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame. ``*_SQL`` constants state the same results in plain SQL over
the same tables (registered under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import holidays, panel, profile, quantiles, reports, sales, tables
from ..session import new_folder
from ..sources.tables import SCHEMAS, read_table

SALES_COLUMNS = [
    "sale_id", "trandate", "location", "product", "channel", "clients", "quantity", "price", "discount", "amount",
]


def sale_lines(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Sale lines under ``root``, each line once, with only the columns asked for."""
    df = read_table(spark, root, "book_sales")
    if cols is not None:
        df = df.select(*dict.fromkeys(["sale_id", *cols]))
    return sales.unique_sales(df)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    lines = sale_lines(
        spark, root, ["trandate", "location", "product", "channel", "clients", "quantity", "amount"]
    )
    costs = sales.average_cost(read_table(spark, root, "purchases"))
    return sales.enrich_sales(
        lines, read_table(spark, root, "shop_list"), read_table(spark, root, "book_products"), costs
    )


UNIQUE_SALES = "s AS (SELECT DISTINCT * FROM book_sales)"

ENRICHED_CTE = f"""{UNIQUE_SALES},
sh AS (SELECT location, MIN(shopname) AS shopname FROM shop_list GROUP BY location),
c AS (SELECT product, CASE WHEN SUM(quantity) = 0 THEN NULL ELSE SUM(amount) / SUM(quantity) END AS avg_cost
      FROM purchases GROUP BY product),
j AS (
  SELECT s.sale_id, s.trandate, s.location, sh.shopname, s.product, p.title, p.barcode2,
         CASE WHEN s.clients = 'Roadshow Bookfair Team' THEN 'Bookfair - Roadshow' ELSE s.channel END AS channel,
         s.clients, s.quantity, s.amount, p.price AS market_price, c.avg_cost,
         CASE WHEN s.quantity = 0 THEN NULL ELSE s.amount / s.quantity END AS final_price
  FROM s LEFT JOIN sh ON s.location = sh.location
         LEFT JOIN book_products p ON s.product = p.product
         LEFT JOIN c ON s.product = c.product),
e AS (SELECT *, CASE WHEN market_price = 0 THEN NULL
                     ELSE (market_price - final_price) / market_price * 100 END AS final_discount FROM j)"""


# average_cost ---------------------------------------------------------------

def average_cost(spark: SparkSession, root: str) -> DataFrame:
    """Quantity-weighted average unit cost per product from stock purchases."""
    return sales.average_cost(read_table(spark, root, "purchases"))


AVERAGE_COST_SQL = """
SELECT product, SUM(amount) AS total_amount, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CASE WHEN SUM(quantity) = 0 THEN NULL ELSE SUM(amount) / SUM(quantity) END AS avg_cost
FROM purchases GROUP BY product
"""


# enriched_sales --------------------------------------------------------------

ENRICHED_COLUMNS = [
    "sale_id", "trandate", "location", "shopname", "product", "title", "barcode2", "channel", "clients",
    "quantity", "amount", "market_price", "avg_cost", "final_price", "final_discount",
]


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with shop name, title, list price, book key, cost, realised price and discount."""
    return enriched(spark, root).select(*ENRICHED_COLUMNS)


ENRICHED_SALES_SQL = f"WITH {ENRICHED_CTE} SELECT {', '.join(ENRICHED_COLUMNS)} FROM e"


def below_cost_sales(spark: SparkSession, root: str, channel: str | None = None, product: str | None = None) -> DataFrame:
    """Lines sold below the product's average purchase cost, with the gap."""
    e = enriched(spark, root).filter(
        F.col("final_price").isNotNull() & F.col("avg_cost").isNotNull() & (F.col("final_price") < F.col("avg_cost"))
    )
    if channel is not None:
        e = e.filter(F.col("channel") == channel)
    if product is not None:
        e = e.filter(F.col("product") == product)
    return e.select(
        "sale_id", "trandate", "product", "channel", "clients", "quantity", "final_price", "avg_cost",
        "market_price", (F.col("avg_cost") - F.col("final_price")).alias("gap"),
    )


BELOW_COST_SALES_SQL = f"""WITH {ENRICHED_CTE}
SELECT sale_id, trandate, product, channel, clients, quantity, final_price, avg_cost, market_price,
       avg_cost - final_price AS gap
FROM e WHERE final_price < avg_cost"""


# stock and load checks -------------------------------------------------------

def stock_and_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per product: units bought, sold and left, revenue, and margin over the average purchase cost."""
    lines = sale_lines(spark, root, ["product", "quantity", "amount"])
    return sales.stock_and_margin(lines, read_table(spark, root, "purchases"), read_table(spark, root, "book_products"))


STOCK_AND_MARGIN_SQL = f"""WITH {UNIQUE_SALES},
c AS (SELECT product, SUM(quantity) AS bought, SUM(amount) / NULLIF(SUM(quantity), 0) AS avg_cost
      FROM purchases GROUP BY product),
m AS (SELECT product, SUM(quantity) AS sold, COALESCE(SUM(amount), 0) AS revenue,
             COALESCE(SUM(amount - quantity * avg_cost), 0) AS margin
      FROM s LEFT JOIN c USING (product) GROUP BY product),
b AS (SELECT product, CAST(COALESCE(bought, 0) AS BIGINT) AS bought, CAST(COALESCE(sold, 0) AS BIGINT) AS sold,
             COALESCE(revenue, 0) AS revenue, CASE WHEN avg_cost IS NOT NULL THEN COALESCE(margin, 0) END AS margin
      FROM c FULL JOIN m USING (product) WHERE product IS NOT NULL)
SELECT product, title, bought, sold, bought - sold AS stock_left, revenue, margin,
       margin / NULLIF(revenue, 0) * 100 AS margin_pct, sold / NULLIF(bought, 0) * 100 AS sell_through_pct
FROM b LEFT JOIN book_products USING (product)"""


def sales_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Mend shop codes, write valid and faulty lines apart with a count per fault, and list every line's faults."""
    checked = sales.checked_lines(
        sale_lines(spark, root, SALES_COLUMNS),
        read_table(spark, root, "book_products"),
        read_table(spark, root, "shop_list"),
    )
    written = sales.write_checked_lines(checked, new_folder(spark, "load-check"))
    return written.select("sale_id", "location", "valid", "faults")


SALES_LOAD_CHECK_SQL = f"""WITH {UNIQUE_SALES},
sh AS (SELECT LOWER(TRIM(location)) AS code, MIN(location) AS shop FROM shop_list GROUP BY 1),
f AS (SELECT s.sale_id, COALESCE(sh.shop, s.location) AS location,
             CONCAT_WS(', ', CASE WHEN s.amount IS NULL THEN 'no_amount' END,
                       CASE WHEN p.product IS NOT NULL AND p.barcode2 IS NULL THEN 'no_book_key' END,
                       CASE WHEN p.product IS NOT NULL AND NOT COALESCE(p.price > 0, FALSE) THEN 'no_list_price' END,
                       CASE WHEN p.product IS NULL THEN 'unknown_product' END,
                       CASE WHEN sh.shop IS NULL THEN 'unknown_shop' END,
                       CASE WHEN s.quantity = 0 THEN 'zero_quantity' END) AS faults
      FROM s LEFT JOIN sh ON LOWER(TRIM(s.location)) = sh.code LEFT JOIN book_products p ON s.product = p.product)
SELECT sale_id, location, faults = '' AS valid, faults FROM f"""


# clients ---------------------------------------------------------------------

def client_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per client within each channel and its percent of the channel."""
    return reports.client_share(sale_lines(spark, root, ["channel", "clients", "amount"]))


CLIENT_SHARE_CTE = f"""{UNIQUE_SALES},
per AS (SELECT channel, clients, COALESCE(SUM(amount), 0) AS revenue FROM s
        WHERE clients IS NOT NULL GROUP BY channel, clients),
cs AS (SELECT channel, clients, revenue,
              CASE WHEN SUM(revenue) OVER (PARTITION BY channel) = 0 THEN NULL
                   ELSE revenue / SUM(revenue) OVER (PARTITION BY channel) * 100 END AS share_pct FROM per)"""

CLIENT_SHARE_SQL = f"WITH {CLIENT_SHARE_CTE} SELECT * FROM cs"


def top_clients(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k clients with the highest revenue in each channel."""
    return reports.top_clients(sale_lines(spark, root, ["channel", "clients", "amount"]), k)


TOP_CLIENTS_SQL = f"""WITH {CLIENT_SHARE_CTE},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY channel ORDER BY revenue DESC, clients) AS rn FROM cs)
SELECT channel, CAST(rn AS INTEGER) AS rank, clients, revenue, share_pct FROM r WHERE rn <= 5"""


def top_products(spark: SparkSession, root: str, measure: str = "quantity", k: int = 10) -> DataFrame:
    """The k best-selling products by units (default) or revenue."""
    return reports.top_products(
        sale_lines(spark, root, ["product", "quantity", "amount"]), read_table(spark, root, "book_products"), measure, k
    )


TOP_PRODUCTS_SQL = f"""WITH {UNIQUE_SALES},
t AS (SELECT product, CAST(SUM(quantity) AS DOUBLE) AS total FROM s GROUP BY product),
r AS (SELECT product, total, ROW_NUMBER() OVER (ORDER BY total DESC, product) AS rn FROM t)
SELECT CAST(rn AS INTEGER) AS rank, r.product, p.title, total
FROM r LEFT JOIN book_products p ON r.product = p.product WHERE rn <= 10"""


# shops -----------------------------------------------------------------------

def top_shop_trend(spark: SparkSession, root: str, after: str = "2023-12-31", k: int = 5, grain: str = "month") -> DataFrame:
    """Monthly retail revenue of the top k shops after a date, labelled 'code - name'."""
    return reports.top_shop_trend(
        sale_lines(spark, root, ["trandate", "location", "channel", "amount"]),
        read_table(spark, root, "shop_list"), after, k, grain,
    )


TOP_SHOP_TREND_SQL = f"""WITH {UNIQUE_SALES},
l AS (SELECT * FROM s WHERE channel = 'Retail' AND trandate > DATE '2023-12-31' AND location IS NOT NULL),
t AS (SELECT location FROM (SELECT location, COALESCE(SUM(amount), 0) AS tot FROM l GROUP BY location)
      ORDER BY tot DESC, location LIMIT 5),
sh AS (SELECT location, MIN(shopname) AS shopname FROM shop_list GROUP BY location),
per AS (SELECT l.location, CAST(date_trunc('month', trandate) AS DATE) AS period, COALESCE(SUM(amount), 0) AS revenue
        FROM l JOIN t ON l.location = t.location GROUP BY 1, 2)
SELECT CASE WHEN sh.shopname IS NULL THEN per.location ELSE per.location || ' - ' || sh.shopname END AS label,
       period, revenue
FROM per LEFT JOIN sh ON per.location = sh.location"""


def shop_quarter_matrix(spark: SparkSession, root: str, after: str = "2023-12-31", k: int = 10) -> DataFrame:
    """Quarterly revenue in thousands of the ten top-earning shops."""
    return reports.shop_quarter_matrix(sale_lines(spark, root, ["trandate", "location", "amount"]), after, k)


SHOP_QUARTER_MATRIX_SQL = f"""WITH {UNIQUE_SALES},
l AS (SELECT * FROM s WHERE location IS NOT NULL AND trandate > DATE '2023-12-31'),
t AS (SELECT location FROM (SELECT location, COALESCE(SUM(amount), 0) AS tot FROM l GROUP BY location)
      ORDER BY tot DESC, location LIMIT 10),
tl AS (SELECT l.location, l.amount, CAST(date_trunc('quarter', trandate) AS DATE) AS q FROM l JOIN t ON l.location = t.location),
qs AS (SELECT DISTINCT q FROM tl),
per AS (SELECT location, q, COALESCE(SUM(amount), 0) AS rev FROM tl GROUP BY 1, 2)
SELECT t.location, qs.q AS quarter, COALESCE(per.rev, 0) / 1000.0 AS revenue_k
FROM t CROSS JOIN qs LEFT JOIN per ON per.location = t.location AND per.q = qs.q"""


def top_client_trend(spark: SparkSession, root: str, channel: str = "Wholesale", k: int = 5) -> DataFrame:
    """Quarterly revenue of one channel's top clients, 0 where a client bought nothing."""
    return reports.top_client_trend(sale_lines(spark, root, ["trandate", "channel", "clients", "amount"]), channel, k)


TOP_CLIENT_TREND_SQL = f"""WITH {UNIQUE_SALES},
l AS (SELECT clients, amount, CAST(date_trunc('quarter', trandate) AS DATE) AS q FROM s
      WHERE channel = 'Wholesale'),
t AS (SELECT clients FROM (SELECT clients, COALESCE(SUM(amount), 0) AS tot FROM l
      WHERE clients IS NOT NULL GROUP BY clients)
      ORDER BY tot DESC, clients LIMIT 5),
qs AS (SELECT DISTINCT q FROM l WHERE q IS NOT NULL),
per AS (SELECT clients, q, COALESCE(SUM(amount), 0) AS rev FROM l GROUP BY 1, 2)
SELECT t.clients, qs.q AS quarter, COALESCE(per.rev, 0) AS revenue
FROM t CROSS JOIN qs LEFT JOIN per ON per.clients = t.clients AND per.q = qs.q"""


def price_history(spark: SparkSession, root: str, product: str | None = None, channel: str = "Retail") -> DataFrame:
    """Realised price of one product in one channel over time, beside list price and cost."""
    return reports.price_history(enriched(spark, root), product, channel)


PRICE_HISTORY_SQL = f"""WITH {ENRICHED_CTE},
b AS (SELECT product FROM e GROUP BY product ORDER BY COUNT(*) DESC, product LIMIT 1)
SELECT sale_id, trandate, final_price, market_price, avg_cost FROM e
WHERE channel = 'Retail' AND product IN (SELECT product FROM b) AND final_price IS NOT NULL"""


def channel_mix(spark: SparkSession, root: str, keywords: list[str] | None = None) -> DataFrame:
    """Units and unit share per channel, over all titles and over flagged series titles."""
    return reports.channel_mix(enriched(spark, root), keywords or panel.DEFAULT_SERIES_KEYWORDS).select(
        "scope", "channel", "quantity", "pct"
    )


CHANNEL_MIX_SQL = f"""WITH {ENRICHED_CTE},
l AS (SELECT channel, quantity,
             CASE WHEN title IS NOT NULL AND regexp_matches(lower(title), '\\b(dragon adventures|robot adventures)\\b')
                  THEN 1 ELSE 0 END AS flag
      FROM e WHERE market_price > 0),
u AS (SELECT 'all' AS scope, channel, quantity FROM l UNION ALL SELECT 'flagged', channel, quantity FROM l WHERE flag = 1),
g AS (SELECT scope, channel, CAST(SUM(quantity) AS BIGINT) AS quantity FROM u GROUP BY 1, 2)
SELECT scope, channel, quantity,
       ROUND(CAST(quantity AS DOUBLE) / CAST(SUM(quantity) OVER (PARTITION BY scope) AS DOUBLE) * 100, 1) AS pct FROM g"""


# daily and period series -------------------------------------------------------

def daily_discount_revenue(spark: SparkSession, root: str, since: str = "2019-01-01") -> DataFrame:
    """Daily retail revenue and mean discount of lines with a discount under 100."""
    return reports.daily_discount_revenue(sale_lines(spark, root, ["trandate", "channel", "discount", "amount"]), since)


DAILY_DISCOUNT_CTE = f"""{UNIQUE_SALES},
d AS (SELECT trandate, COALESCE(SUM(amount), 0) AS revenue, AVG(discount) AS mean_discount, COUNT(*) AS lines
      FROM s WHERE channel = 'Retail' AND trandate >= DATE '2019-01-01' AND discount IS NOT NULL AND discount < 100
      GROUP BY trandate)"""

DAILY_DISCOUNT_REVENUE_SQL = f"WITH {DAILY_DISCOUNT_CTE} SELECT * FROM d"


def discount_trend(spark: SparkSession, root: str, since: str = "2019-01-01") -> DataFrame:
    """Least-squares line of daily retail revenue on daily mean discount."""
    return reports.discount_trend(daily_discount_revenue(spark, root, since))


DISCOUNT_TREND_SQL = f"""WITH {DAILY_DISCOUNT_CTE}
SELECT COUNT(*) AS n, regr_intercept(revenue, mean_discount) AS intercept,
       regr_slope(revenue, mean_discount) AS slope, regr_r2(revenue, mean_discount) AS r_squared FROM d"""


def dense_quarter_series(spark: SparkSession, root: str, channel: str | None = None) -> DataFrame:
    """Revenue and units per quarter, every quarter from the first to the last sale present."""
    return reports.dense_quarter_series(sale_lines(spark, root, ["trandate", "channel", "quantity", "amount"]), channel)


DENSE_QUARTER_SERIES_SQL = f"""WITH {UNIQUE_SALES},
b AS (SELECT CAST(date_trunc('quarter', MIN(trandate)) AS TIMESTAMP) AS lo,
             CAST(date_trunc('quarter', MAX(trandate)) AS TIMESTAMP) AS hi FROM s),
qs AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM b),
per AS (SELECT CAST(date_trunc('quarter', trandate) AS DATE) AS quarter, COALESCE(SUM(amount), 0) AS revenue,
               CAST(SUM(quantity) AS BIGINT) AS quantity FROM s GROUP BY 1)
SELECT qs.quarter, COALESCE(per.revenue, 0) AS revenue, CAST(COALESCE(per.quantity, 0) AS BIGINT) AS quantity
FROM qs LEFT JOIN per ON qs.quarter = per.quarter"""


def monthly_shop_channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines by month, shop and channel."""
    return reports.monthly_shop_channel_totals(
        sale_lines(spark, root, ["trandate", "location", "channel", "quantity", "amount"])
    )


MONTHLY_SHOP_CHANNEL_TOTALS_SQL = f"""WITH {UNIQUE_SALES}
SELECT CAST(date_trunc('month', trandate) AS DATE) AS month, location, channel, COALESCE(SUM(amount), 0) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(*) AS lines
FROM s WHERE location IS NOT NULL GROUP BY 1, 2, 3"""


def channel_quarter_report(spark: SparkSession, root: str, product: str | None = None) -> DataFrame:
    """Revenue and units per quarter and channel (roadshow split out), zero-filled."""
    lines = sales.reassign_channel(sale_lines(spark, root, ["trandate", "product", "channel", "clients", "quantity", "amount"]))
    return reports.channel_quarter_report(lines, product)


CHANNEL_QUARTER_REPORT_SQL = f"""WITH {UNIQUE_SALES},
l AS (SELECT trandate, quantity, amount,
             CASE WHEN clients = 'Roadshow Bookfair Team' THEN 'Bookfair - Roadshow' ELSE channel END AS channel FROM s),
per AS (SELECT CAST(date_trunc('quarter', trandate) AS DATE) AS quarter, channel, COALESCE(SUM(amount), 0) AS amount,
               CAST(SUM(quantity) AS BIGINT) AS quantity FROM l GROUP BY 1, 2),
qs AS (SELECT DISTINCT quarter FROM per), cs AS (SELECT DISTINCT channel FROM per)
SELECT qs.quarter, cs.channel, COALESCE(per.amount, 0) AS amount, CAST(COALESCE(per.quantity, 0) AS BIGINT) AS quantity
FROM qs CROSS JOIN cs LEFT JOIN per ON per.quarter = qs.quarter AND per.channel = cs.channel"""


def rolling_daily_mean(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Trailing mean of daily revenue over the current and previous 29 sale days, per channel."""
    return reports.rolling_daily_mean(sale_lines(spark, root, ["trandate", "channel", "amount"]), n)


ROLLING_DAILY_MEAN_SQL = f"""WITH {UNIQUE_SALES},
d AS (SELECT channel, trandate, COALESCE(SUM(amount), 0) AS revenue FROM s GROUP BY 1, 2)
SELECT channel, trandate, revenue,
       AVG(revenue) OVER (PARTITION BY channel ORDER BY trandate ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean,
       CAST(COUNT(*) OVER (PARTITION BY channel ORDER BY trandate ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS INTEGER)
         AS window_rows
FROM d"""


# holidays ------------------------------------------------------------------------

def daily_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day: revenue, holiday flag and uplift over ordinary days and the trailing mean."""
    return holidays.daily_uplift(
        sale_lines(spark, root, ["trandate", "amount"]), read_table(spark, root, "holiday_calendar")
    )


DAILY_UPLIFT_CTE = f"""{UNIQUE_SALES},
d AS (SELECT trandate, COALESCE(SUM(amount), 0) AS revenue FROM s GROUP BY trandate),
h AS (SELECT "Date" AS trandate, string_agg(DISTINCT "Holiday", ', ' ORDER BY "Holiday") AS holiday_names
      FROM holiday_calendar GROUP BY 1),
t AS (SELECT d.trandate, d.revenue, h.holiday_names, h.holiday_names IS NOT NULL AS is_holiday
      FROM d LEFT JOIN h ON d.trandate = h.trandate),
m AS (SELECT *, AVG(revenue) OVER (ORDER BY trandate ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_mean,
             AVG(CASE WHEN NOT is_holiday THEN revenue END) OVER () AS ordinary FROM t),
u AS (SELECT trandate, revenue, is_holiday, holiday_names, rolling_mean,
             CASE WHEN is_holiday THEN (revenue - ordinary) / ordinary * 100 ELSE 0 END AS uplift_vs_ordinary,
             CASE WHEN is_holiday THEN (revenue - rolling_mean) / rolling_mean * 100 ELSE 0 END AS uplift_vs_rolling
      FROM m)"""

DAILY_UPLIFT_SQL = f"WITH {DAILY_UPLIFT_CTE} SELECT * FROM u"


def holiday_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue uplift on each named holiday."""
    return holidays.holiday_impact(
        sale_lines(spark, root, ["trandate", "amount"]), read_table(spark, root, "holiday_calendar")
    )


HOLIDAY_IMPACT_SQL = f"""WITH {DAILY_UPLIFT_CTE},
c AS (SELECT DISTINCT "Date" AS trandate, "Holiday" FROM holiday_calendar)
SELECT c."Holiday" AS Holiday, COUNT(*) AS days, AVG(uplift_vs_ordinary) AS uplift_vs_ordinary,
       AVG(uplift_vs_rolling) AS uplift_vs_rolling
FROM u JOIN c ON u.trandate = c.trandate WHERE u.is_holiday GROUP BY 1"""


def holiday_window_uplift(spark: SparkSession, root: str, before: int = 3, after: int = 3) -> DataFrame:
    """Revenue uplift on the days around each holiday, by day offset, over the ordinary-day mean."""
    return holidays.holiday_window_uplift(
        sale_lines(spark, root, ["trandate", "amount"]), read_table(spark, root, "holiday_calendar"), before, after
    )


HOLIDAY_WINDOW_UPLIFT_SQL = f"""WITH {DAILY_UPLIFT_CTE},
c AS (SELECT DISTINCT "Date" AS hdate, "Holiday" FROM holiday_calendar),
o AS (SELECT c."Holiday", CAST(r.k AS INTEGER) AS day_offset, CAST(c.hdate + CAST(r.k AS INTEGER) AS DATE) AS trandate
      FROM c, range(-3, 4) AS r(k)),
ord AS (SELECT AVG(revenue) AS ordinary FROM t WHERE NOT is_holiday)
SELECT o."Holiday" AS Holiday, o.day_offset, COUNT(*) AS days, AVG(t.revenue) AS mean_revenue,
       (AVG(t.revenue) - MAX(ord.ordinary)) / MAX(ord.ordinary) * 100 AS uplift_vs_ordinary
FROM o JOIN t ON o.trandate = t.trandate, ord GROUP BY 1, 2"""


# demand panel -----------------------------------------------------------------------

def demand_panel(spark: SparkSession, root: str, keywords: list[str] | None = None, fill: float | None = 0) -> DataFrame:
    lines = sale_lines(spark, root, ["trandate", "product", "channel", "clients", "quantity", "amount"])
    products = read_table(spark, root, "book_products")
    flags = panel.book_flags(products, keywords or panel.DEFAULT_SERIES_KEYWORDS)
    return panel.quarterly_panel(panel.panel_lines(lines, products), flags, fill=fill)


def quarterly_demand_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gap-free quarterly units per channel and book, with the previous and next four quarters.

    Stores the panel in the folder ``combined`` under ``out``, and one panel
    per channel in ``by_channel``. By default ``out`` is a new shared folder.
    """
    return panel.write_panels(demand_panel(spark, root), out or new_folder(spark, "demand-panel"))


QUARTERLY_PANEL_CTE = f"""{UNIQUE_SALES},
l AS (SELECT CASE WHEN s.clients = 'Roadshow Bookfair Team' THEN 1 WHEN s.channel = 'Retail' THEN 0 END AS channel,
             p.barcode2, s.trandate, s.quantity,
             year(s.trandate) * 4 + quarter(s.trandate) - 1 AS q,
             CASE WHEN s.quantity = 0 OR s.amount IS NULL THEN NULL
                  ELSE (p.price - s.amount / s.quantity) / p.price * 100 END AS disc
      FROM s JOIN book_products p ON s.product = p.product WHERE p.price > 0 AND p.barcode2 IS NOT NULL),
l2 AS (SELECT * FROM l WHERE channel IS NOT NULL),
agg AS (SELECT channel, barcode2, q, SUM(quantity) AS qty, AVG(disc) AS disc FROM l2 GROUP BY 1, 2, 3),
span AS (SELECT channel, barcode2, MIN(q) AS lo, MAX(q) AS hi, MIN(trandate) AS first_day FROM l2 GROUP BY 1, 2),
grid AS (SELECT channel, barcode2, lo, first_day, unnest(generate_series(lo, hi)) AS q FROM span),
f AS (SELECT g.channel, g.barcode2, g.q, g.lo, g.first_day, CAST(COALESCE(a.qty, 0) AS BIGINT) AS qty, a.disc
      FROM grid g LEFT JOIN agg a ON g.channel = a.channel AND g.barcode2 = a.barcode2 AND g.q = a.q),
fl AS (SELECT barcode2, MAX(CASE WHEN contains(lower(title), 'dragon adventures')
                                  OR contains(lower(title), 'robot adventures') THEN 1 ELSE 0 END) AS flag
       FROM book_products WHERE barcode2 IS NOT NULL GROUP BY 1),
panel AS (
  SELECT CAST(f.channel AS INTEGER) AS channel, f.barcode2,
         CAST(q // 4 AS VARCHAR) || 'Q' || CAST(q % 4 + 1 AS VARCHAR) AS Current_quarter,
         CAST(q % 4 + 1 AS INTEGER) AS Quarter_num, CAST(q - lo AS INTEGER) AS Quarters_since_first,
         CAST(COALESCE(LAG(qty) OVER w, 0) AS BIGINT) AS Previous_quarter_qty, qty AS Current_quarter_qty,
         COALESCE(disc, 0) AS Avg_discount, first_day AS First_day,
         CAST(COALESCE(LEAD(qty, 1) OVER w, 0) AS BIGINT) AS Next_Q1,
         CAST(COALESCE(LEAD(qty, 2) OVER w, 0) AS BIGINT) AS Next_Q2,
         CAST(COALESCE(LEAD(qty, 3) OVER w, 0) AS BIGINT) AS Next_Q3,
         CAST(COALESCE(LEAD(qty, 4) OVER w, 0) AS BIGINT) AS Next_Q4,
         CAST(COALESCE(fl.flag, 0) AS INTEGER) AS Book_Flag
  FROM f LEFT JOIN fl ON f.barcode2 = fl.barcode2
  WINDOW w AS (PARTITION BY f.channel, f.barcode2 ORDER BY q))"""

QUARTERLY_DEMAND_PANEL_SQL = f"WITH {QUARTERLY_PANEL_CTE} SELECT * FROM panel"


def monthly_demand_panel(spark: SparkSession, root: str, keywords: list[str] | None = None, horizon: int = 4) -> DataFrame:
    """Gap-free monthly units per channel and book, with the previous and next ``horizon`` months.

    The same panel as ``quarterly_demand_panel`` at month grain, for
    forecasters that need finer targets.
    """
    lines = sale_lines(spark, root, ["trandate", "product", "channel", "clients", "quantity", "amount"])
    products = read_table(spark, root, "book_products")
    flags = panel.book_flags(products, keywords or panel.DEFAULT_SERIES_KEYWORDS)
    return panel.period_panel(panel.panel_lines(lines, products), flags, "month", fill=0, horizon=horizon)


# The quarterly statement with month indexes, labels and column names.
MONTHLY_DEMAND_PANEL_SQL = (
    QUARTERLY_PANEL_CTE.replace("year(s.trandate) * 4 + quarter(s.trandate) - 1 AS q", "year(s.trandate) * 12 + month(s.trandate) - 1 AS q")
    .replace(
        "CAST(q // 4 AS VARCHAR) || 'Q' || CAST(q % 4 + 1 AS VARCHAR) AS Current_quarter",
        "CAST(q // 12 AS VARCHAR) || '-' || lpad(CAST(q % 12 + 1 AS VARCHAR), 2, '0') AS Current_month",
    )
    .replace("CAST(q % 4 + 1 AS INTEGER) AS Quarter_num", "CAST(q % 12 + 1 AS INTEGER) AS Month_num")
    .replace("AS Quarters_since_first", "AS Months_since_first")
    .replace("AS Previous_quarter_qty, qty AS Current_quarter_qty", "AS Previous_month_qty, qty AS Current_month_qty")
    .replace("AS Next_Q", "AS Next_M")
    + " SELECT * FROM panel"
).replace("s AS (SELECT DISTINCT", "WITH s AS (SELECT DISTINCT", 1)


def lifecycle_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per flagged retail book by quarters since its first sale."""
    return panel.lifecycle_curve(demand_panel(spark, root))


LIFECYCLE_CURVE_SQL = f"""WITH {QUARTERLY_PANEL_CTE}
SELECT Quarters_since_first, COUNT(*) AS books, AVG(Current_quarter_qty) AS mean_qty
FROM panel WHERE channel = 0 AND Book_Flag = 1 GROUP BY 1"""


def launch_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Launch summaries of the ``retail`` and of the ``roadshow`` lines, told apart by ``sold_at``."""
    roadshow = F.col("clients") == sales.ROADSHOW_CLIENT
    sold_at = F.when(roadshow, F.lit("roadshow")).when(F.col("channel") == "Retail", F.lit("retail"))
    lines = sale_lines(spark, root, ["trandate", "product", "channel", "clients", "quantity", "amount"])
    lines = lines.withColumn("sold_at", sold_at).filter(F.col("sold_at").isNotNull())
    prods = read_table(spark, root, "book_products").select("product", F.col("price").alias("market_price"), "barcode2")
    joined = lines.join(prods, "product", "inner").filter(F.col("barcode2").isNotNull()).withColumn(
        "final_discount",
        sales.final_discount(F.col("market_price"), sales.final_price(F.col("amount"), F.col("quantity"))),
    )
    return panel.launch_summary(joined, ("sold_at", "barcode2"))


def launch_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per retail book: first sale and units in its first weeks and launch month bands.

    Stores this table in the folder ``sold_at=retail`` under ``out``, and the
    same summary of the roadshow lines in ``sold_at=roadshow``. By default
    ``out`` is a new shared folder.
    """
    both = launch_summaries(spark, root)
    out = out or new_folder(spark, "launch-summary")
    both.write.partitionBy("sold_at").parquet(out)
    return spark.read.schema(both.schema).parquet(out).filter("sold_at = 'retail'").select(both.drop("sold_at").columns)


LAUNCH_SUMMARY_SQL = f"""WITH {UNIQUE_SALES},
l AS (SELECT p.barcode2, s.trandate, s.quantity,
             CASE WHEN p.price = 0 OR s.quantity = 0 OR s.amount IS NULL THEN NULL
                  ELSE (p.price - s.amount / s.quantity) / p.price * 100 END AS disc
      FROM s JOIN book_products p ON s.product = p.product
      WHERE p.barcode2 IS NOT NULL AND s.channel = 'Retail'
        AND (s.clients IS NULL OR s.clients <> 'Roadshow Bookfair Team')),
f AS (SELECT barcode2, MIN(trandate) AS first FROM l GROUP BY 1),
j AS (SELECT l.*, f.first, (year(trandate) * 12 + month(trandate)) - (year(first) * 12 + month(first)) + 1 AS m
      FROM l JOIN f ON l.barcode2 = f.barcode2)
SELECT barcode2, first AS First_sale, CAST(quarter(first) AS INTEGER) AS First_sale_quarter,
       CAST(year(first) AS VARCHAR) || '-Q' || CAST(quarter(first) AS VARCHAR) AS First_sale_year_quarter,
       CAST(COALESCE(SUM(CASE WHEN trandate <= first + 7 THEN quantity END), 0) AS BIGINT) AS first_week_qty,
       CAST(COALESCE(SUM(CASE WHEN trandate <= first + 14 THEN quantity END), 0) AS BIGINT) AS first_2weeks_qty,
       CAST(COALESCE(SUM(CASE WHEN trandate <= first + 28 THEN quantity END), 0) AS BIGINT) AS first_4weeks_qty,
       CAST(COALESCE(SUM(CASE WHEN m BETWEEN 1 AND 3 THEN quantity END), 0) AS BIGINT) AS qty_1_3_months,
       CAST(COALESCE(SUM(CASE WHEN m BETWEEN 4 AND 6 THEN quantity END), 0) AS BIGINT) AS qty_4_6_months,
       CAST(COALESCE(SUM(CASE WHEN m BETWEEN 7 AND 9 THEN quantity END), 0) AS BIGINT) AS qty_7_9_months,
       CAST(COALESCE(SUM(CASE WHEN m BETWEEN 10 AND 12 THEN quantity END), 0) AS BIGINT) AS qty_10_12_months,
       AVG(CASE WHEN m BETWEEN 1 AND 12 THEN disc END) AS avg_discount_12_months
FROM j GROUP BY barcode2, first"""


# product master audits ---------------------------------------------------------------

def title_search(spark: SparkSession, root: str, terms: tuple[str, ...] = ("dragon", "adventures")) -> DataFrame:
    """Products whose title contains every term, ignoring case (terms are literal)."""
    p = read_table(spark, root, "book_products")
    low = F.lower(F.col("title"))
    cond = F.col("title").isNotNull()
    for t in terms:
        cond = cond & F.contains(low, F.lit(t.lower()))
    return p.filter(cond).select("product", "title", "barcode2", "price")


TITLE_SEARCH_SQL = """SELECT product, title, barcode2, price FROM book_products
WHERE title IS NOT NULL AND contains(lower(title), 'dragon') AND contains(lower(title), 'adventures')"""


def duplicate_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Product rows whose book key is shared with another row (NULL keys count as equal)."""
    p = read_table(spark, root, "book_products")
    counts = (
        p.groupBy(F.col("barcode2").alias("_key"))
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return p.join(counts, F.col("barcode2").eqNullSafe(F.col("_key")), "inner").select(
        "product", "barcode2", "title", "price", "copies"
    )


DUPLICATE_BARCODES_SQL = """SELECT product, barcode2, title, price, copies FROM (
  SELECT product, barcode2, title, price, COUNT(*) OVER (PARTITION BY barcode2) AS copies FROM book_products)
WHERE copies > 1"""


def zero_price_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose list price is zero."""
    return read_table(spark, root, "book_products").filter(F.col("price") == 0).select(
        "product", "title", "barcode2", "book_original_price"
    )


ZERO_PRICE_PRODUCTS_SQL = "SELECT product, title, barcode2, book_original_price FROM book_products WHERE price = 0"


def distinct_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null book keys with the number of product rows carrying each."""
    return (
        read_table(spark, root, "book_products")
        .filter(F.col("barcode2").isNotNull())
        .groupBy("barcode2")
        .agg(F.count("*").alias("products"))
    )


DISTINCT_BARCODES_SQL = """SELECT barcode2, COUNT(*) AS products FROM book_products
WHERE barcode2 IS NOT NULL GROUP BY barcode2"""


# profiles and distributions -------------------------------------------------------------

def profile_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per column of the sales table as stored."""
    return profile.profile_table(read_table(spark, root, "book_sales"))


def _profile_sql() -> str:
    kinds = [
        ("sale_id", "num"), ("trandate", "other"), ("location", "text"), ("product", "text"), ("channel", "text"),
        ("clients", "text"), ("quantity", "num"), ("price", "num"), ("discount", "num"), ("amount", "num"),
        ("entered_at", "other"),
    ]
    parts = []
    for c, kind in kinds:
        base = f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, COUNT(*) - COUNT({c}) AS nulls"
        if kind == "text":
            top = (f"(SELECT {c} FROM book_sales WHERE {c} IS NOT NULL GROUP BY {c} "
                   f"ORDER BY COUNT(*) DESC, {c} LIMIT 1)")
            freq = (f"(SELECT COUNT(*) FROM book_sales WHERE {c} IS NOT NULL GROUP BY {c} "
                    f"ORDER BY COUNT(*) DESC, {c} LIMIT 1)")
            rest = (f", COUNT(DISTINCT {c}) AS \"unique\", {top} AS top, {freq} AS freq, "
                    "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
                    "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, "
                    "CAST(NULL AS DOUBLE) AS max")
        elif kind == "num":
            x = f"CAST({c} AS DOUBLE)"
            rest = (", CAST(NULL AS BIGINT) AS \"unique\", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, "
                    f"AVG({x}) AS mean, STDDEV_SAMP({x}) AS std, MIN({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
                    f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, MAX({x}) AS max")
        else:
            rest = (", CAST(NULL AS BIGINT) AS \"unique\", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, "
                    "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
                    "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, "
                    "CAST(NULL AS DOUBLE) AS max")
        parts.append(base + rest + " FROM book_sales")
    return "\nUNION ALL\n".join(parts)


PROFILE_SALES_TABLE_SQL = _profile_sql()


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and quarter labels for every distinct sale date."""
    return reports.calendar_columns(read_table(spark, root, "book_sales").select("trandate").distinct())


CALENDAR_COLUMNS_SQL = """SELECT trandate, CAST(year(trandate) AS INTEGER) AS year, CAST(month(trandate) AS INTEGER) AS month,
       CAST(quarter(trandate) AS INTEGER) AS quarter,
       CAST(year(trandate) AS VARCHAR) || ' Q' || CAST(quarter(trandate) AS VARCHAR) AS label_space,
       CAST(year(trandate) AS VARCHAR) || '-Q' || CAST(quarter(trandate) AS VARCHAR) AS label_dash,
       CAST(year(trandate) AS VARCHAR) || 'Q' || CAST(quarter(trandate) AS VARCHAR) AS label_compact,
       CAST(date_trunc('quarter', trandate) AS DATE) AS quarter_start
FROM (SELECT DISTINCT trandate FROM book_sales)"""


def crosstab_channel_return(spark: SparkSession, root: str) -> DataFrame:
    """Counts and row shares of returns versus sales per channel, with margins."""
    lines = sale_lines(spark, root, ["channel", "quantity"]).select(
        "channel", F.when(F.col("quantity") < 0, F.lit("return")).otherwise(F.lit("sale")).alias("target")
    )
    return reports.crosstab(lines, "channel", "target")


CROSSTAB_CHANNEL_RETURN_SQL = f"""WITH {UNIQUE_SALES},
t AS (SELECT channel, CASE WHEN quantity < 0 THEN 'return' ELSE 'sale' END AS target FROM s),
c AS (SELECT CASE WHEN GROUPING(channel) = 1 THEN 'All' ELSE channel END AS channel,
             CASE WHEN GROUPING(target) = 1 THEN 'All' ELSE target END AS target,
             COUNT(*) AS count, GROUPING(target) AS gt
      FROM t GROUP BY CUBE (channel, target))
SELECT channel, target, count,
       CAST(count AS DOUBLE) / SUM(CASE WHEN gt = 1 THEN count END) OVER (PARTITION BY channel) AS share FROM c"""


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, mean, whiskers and outlier count of line revenue per channel."""
    return profile.box_stats(sale_lines(spark, root, ["channel", "amount"]), "amount", ["channel"])


BOX_STATS_SQL = f"""WITH {UNIQUE_SALES},
v AS (SELECT channel, amount FROM s WHERE amount IS NOT NULL),
q AS (SELECT channel, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3, AVG(amount) AS mean FROM v GROUP BY channel),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.channel, q1, median, q3, mean,
       MIN(CASE WHEN amount >= lo THEN amount END) AS lower_whisker,
       MAX(CASE WHEN amount <= hi THEN amount END) AS upper_whisker,
       COUNT(CASE WHEN amount < lo OR amount > hi THEN 1 END) AS outliers
FROM v JOIN f ON v.channel = f.channel GROUP BY f.channel, q1, median, q3, mean"""


def amount_histogram(spark: SparkSession, root: str, bins: int = 25) -> DataFrame:
    """Equal-width histogram of line revenue with mean and median."""
    return profile.histogram(sale_lines(spark, root, ["amount"]), "amount", bins).drop("_n")


HISTOGRAM_CTE = f"""{UNIQUE_SALES},
v AS (SELECT amount FROM s WHERE amount IS NOT NULL),
st AS (SELECT MIN(amount) AS lo, MAX(amount) AS hi, AVG(amount) AS mean, quantile_cont(amount, 0.5) AS median,
              COUNT(*) AS n, STDDEV_POP(amount) AS std, CASE WHEN MAX(amount) > MIN(amount) THEN 25 ELSE 1 END AS nb FROM v),
st2 AS (SELECT *, (hi - lo) / nb AS w FROM st),
b AS (SELECT CASE WHEN nb = 1 THEN 1 ELSE LEAST(CAST(floor((amount - lo) / w) AS INTEGER), nb - 1) + 1 END AS bin
      FROM v, st2),
cnt AS (SELECT bin, COUNT(*) AS count FROM b GROUP BY bin),
g AS (SELECT CAST(unnest(generate_series(1, nb)) AS INTEGER) AS bin FROM st2),
h AS (SELECT g.bin, lo + (g.bin - 1) * w AS blo, CASE WHEN g.bin = nb THEN hi ELSE lo + g.bin * w END AS bhi,
             COALESCE(cnt.count, 0) AS count, mean, median, n, std
      FROM g CROSS JOIN st2 LEFT JOIN cnt ON g.bin = cnt.bin)"""

AMOUNT_HISTOGRAM_SQL = f"""WITH {HISTOGRAM_CTE}
SELECT bin, blo AS lo, bhi AS hi, CAST(count AS BIGINT) AS count, mean, median FROM h"""


def normal_fit(spark: SparkSession, root: str, bins: int = 25) -> DataFrame:
    """Density histogram of line revenue beside the fitted normal density."""
    return profile.normal_fit(sale_lines(spark, root, ["amount"]), "amount", bins)


NORMAL_FIT_SQL = f"""WITH {HISTOGRAM_CTE}
SELECT bin, blo AS lo, bhi AS hi, count / (n * (bhi - blo)) AS density,
       exp(-0.5 * (((blo + bhi) / 2 - mean) / std) * (((blo + bhi) / 2 - mean) / std)) / (std * sqrt(2 * pi()))
         AS normal_density,
       mean, std FROM h"""


def amount_density(spark: SparkSession, root: str, bandwidth: float | None = None) -> DataFrame:
    """Kernel density curve of line revenue, in order of the amounts."""
    return profile.density_curve(sale_lines(spark, root, ["amount"]), "amount", bandwidth).orderBy("x")


def approx_sales_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line revenue per channel, one aggregation pass."""
    return quantiles.approx_quantiles(
        sale_lines(spark, root, ["channel", "amount"]), "amount", [0.01, 0.25, 0.5, 0.75, 0.99], ["channel"], accuracy
    )


def sales_lookup(
    spark: SparkSession,
    root: str,
    products: list[str] | None = None,
    channel: str | None = None,
    after: str | None = None,
    from_year: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """All sale lines of the given products, read from a copy of the sales that is sorted by product.

    ``table`` is a folder that ``operators.sales.store_by_product`` filled
    before; without it a new copy is stored. The default product is the last
    code that was sold and is in the product master.
    """
    if table is None:
        table = new_folder(spark, "sales-by-product")
        sales.store_by_product(sale_lines(spark, root, read_table(spark, root, "book_sales").columns), table)
    stored = spark.read.schema(SCHEMAS["book_sales"]).parquet(table)
    if products is None:
        known = read_table(spark, root, "book_products").select("product")
        last = stored.select("product").distinct().join(known, "product", "left_semi").agg(F.max("product")).first()[0]
        products = [] if last is None else [last]
    return sales.slice_sales(stored, channel, products, after, from_year)


SALES_LOOKUP_SQL = """SELECT DISTINCT sale_id, trandate, location, product, channel, clients, quantity, price, discount,
       amount, entered_at
FROM book_sales WHERE product = (SELECT MAX(product) FROM book_sales SEMI JOIN book_products USING (product))"""


def revenue_classes(spark: SparkSession, root: str, a_limit: float = 80.0, b_limit: float = 95.0) -> DataFrame:
    """All products sold, ranked by revenue and classed A, B or C, to steer stock and shelf space."""
    lines = sale_lines(spark, root, ["product", "amount"])
    totals = lines.groupBy("product").agg(F.round(reports.revenue(), 2).alias("revenue"))
    titles = read_table(spark, root, "book_products").select("product", "title")
    named = totals.join(titles, "product", "left").select("product", "title", "revenue")
    return reports.revenue_classes(named, a_limit, b_limit)


REVENUE_CLASSES_SQL = f"""WITH {UNIQUE_SALES},
r AS (SELECT product, round(coalesce(sum(amount), 0), 2) AS revenue FROM s GROUP BY product),
k AS (SELECT *, row_number() OVER w AS rank, sum(greatest(revenue, 0)) OVER w AS upto,
             nullif(sum(greatest(revenue, 0)) OVER (), 0) AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, product ROWS UNBOUNDED PRECEDING))
SELECT product, title, revenue, rank, 100 * upto / total AS cum_pct,
       CASE WHEN revenue <= 0 THEN 'C' WHEN 100 * (upto - revenue) / total < 80 THEN 'A'
            WHEN 100 * (upto - revenue) / total < 95 THEN 'B' ELSE 'C' END AS class
FROM k LEFT JOIN book_products USING (product)"""

#: Client names that stand for many buyers.
SHARED_CLIENTS = ["Walk-in", "Roadshow Bookfair Team"]


def bought_together(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Pairs of books that clients order on one day, to offer one with the other."""
    lines = read_table(spark, root, "book_sales")  # a repeated line changes no order
    orders = lines.filter((F.col("quantity") > 0) & ~F.col("clients").isin(SHARED_CLIENTS))
    return reports.pairs_in_baskets(orders, ["clients", "trandate"], "product", min_orders)


BOUGHT_TOGETHER_SQL = """WITH h AS (
  SELECT DISTINCT clients, trandate, product FROM book_sales
  WHERE quantity > 0 AND clients NOT IN ('Walk-in', 'Roadshow Bookfair Team')),
n AS (SELECT product, count(*) AS orders FROM h GROUP BY product),
b AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders_both
      FROM h x JOIN h y ON x.clients = y.clients AND x.trandate = y.trandate AND x.product < y.product
      GROUP BY ALL HAVING count(*) >= 3)
SELECT product_a, product_b, orders_both, p.orders AS orders_a, q.orders AS orders_b,
       orders_both * (SELECT count(*) FROM (SELECT DISTINCT clients, trandate FROM h)) / (p.orders * q.orders) AS lift
FROM b JOIN n p ON p.product = product_a JOIN n q ON q.product = product_b"""


def channel_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, units and revenue of shops (0) and book fairs (1), one row per metric, for a chart of both."""
    lines = sales.reassign_channel(sale_lines(spark, root, ["trandate", "channel", "clients", "quantity", "amount"]))

    def monthly(channel: str) -> DataFrame:
        return (
            sales.slice_sales(lines, channel)
            .groupBy(F.trunc("trandate", "month").alias("month"))
            .agg(
                F.count(F.lit(1)).cast("double").alias("lines"),
                F.sum("quantity").cast("double").alias("units"),
                reports.revenue().alias("revenue"),
            )
        )

    both = tables.stack_tagged({0: monthly("Retail"), 1: monthly(sales.ROADSHOW_CHANNEL)}, "channel_code")
    return tables.melt(both, ["channel_code", "month"], ["lines", "units", "revenue"])


CHANNEL_METRICS_SQL = f"""WITH {UNIQUE_SALES},
m AS (SELECT CASE WHEN clients = 'Roadshow Bookfair Team' THEN 1 ELSE 0 END AS channel_code,
             CAST(date_trunc('month', trandate) AS DATE) AS month, CAST(count(*) AS DOUBLE) AS lines,
             CAST(sum(quantity) AS DOUBLE) AS units, coalesce(sum(amount), 0) AS revenue
      FROM s WHERE channel = 'Retail' OR clients = 'Roadshow Bookfair Team' GROUP BY 1, 2)
SELECT channel_code, month, 'lines' AS metric, lines AS value FROM m
UNION ALL SELECT channel_code, month, 'units', units FROM m
UNION ALL SELECT channel_code, month, 'revenue', revenue FROM m"""
