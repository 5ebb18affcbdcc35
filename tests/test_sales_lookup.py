import duckdb

from shelfspark.operators import sales
from shelfspark.plans.sales import SALES_LOOKUP_SQL, sales_lookup
from shelfspark.sources.tables import SCHEMAS, read_table


def rows_scanned(df):
    """Rows that the scan of ``df`` hands on, after skipping row groups and before any filter."""
    df.collect()
    todo = [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]


def test_a_lookup_reads_few_of_the_rows(spark, tmp_path):
    lines = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "id sale_id", "date_add(date('2020-01-01'), int(id % 900)) trandate", "'S01' location",
        "if(id % 3 = 0, 'p0500', concat('p', lpad(string(id % 997), 4, '0'))) product",
        "if(id % 2 = 0, 'Retail', 'Wholesale') channel", "'c' clients", "1L quantity", "1D price", "0D discount",
        "1D amount", "timestamp('2024-01-01 00:00:00') entered_at",
    )
    path = str(tmp_path / "sales")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges stay apart
    try:
        sales.store_by_product(lines, path, rows_in_group=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.schema(SCHEMAS["book_sales"]).parquet(path)
    rare = sales.slice_sales(stored, product=["p0100", "unknown"])
    assert rare.count() == lines.filter("product = 'p0100'").count() > 0
    assert rows_scanned(rare) <= 1000
    # A code within the range of a row group that doesn't hold it: only the Bloom filter can tell.
    assert rows_scanned(sales.slice_sales(stored, product="p0100x")) == 0
    # The product with a third of all lines is split, and dates narrow the search.
    some = sales.slice_sales(stored, "Retail", "p0500", after="2022-05-01")
    assert some.count() == lines.filter("product = 'p0500' AND channel = 'Retail' AND trandate > '2022-05-01'").count()
    assert rows_scanned(some) < 3000
    assert stored.selectExpr("_metadata.file_name f", "product").filter("product = 'p0500'").distinct().count() > 1


def test_lookup_filters(spark, sf001):
    want = duckdb.sql(SALES_LOOKUP_SQL.replace("book_sales", f"'{sf001}/book_sales.parquet'").replace(
        "JOIN book_products", f"JOIN '{sf001}/book_products.parquet'"))
    found = sales_lookup(spark, sf001)
    assert found.columns == want.columns
    assert sorted(r.sale_id for r in found.collect()) == sorted(r[0] for r in want.fetchall())
    raw = read_table(spark, sf001, "book_sales")
    code = raw.groupBy("product").count().orderBy("count", ascending=False).first()["product"]
    got = sales_lookup(spark, sf001, [code], "Retail", "2021-03-01", 2022)
    kept = raw.filter((raw.product == code) & (raw.channel == "Retail") & (raw.trandate >= "2022-01-01")).distinct()
    assert got.exceptAll(kept).count() == 0 and kept.exceptAll(got).count() == 0 and kept.count() > 0
    assert sales_lookup(spark, sf001, []).count() == 0
