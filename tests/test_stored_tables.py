"""Jobs that store tables: what is read back equals the plain SQL statement of each result."""

from compare import assert_same, duckdb_frame

from shelfspark.operators import catalog
from shelfspark.plans import catalog as records
from shelfspark.plans import regression, sales


def test_demand_panels_combined_and_by_channel(spark, sf001, tmp_path):
    want = duckdb_frame(sf001, sales.QUARTERLY_DEMAND_PANEL_SQL)
    assert_same(sales.quarterly_demand_panel(spark, sf001, str(tmp_path / "panel")), want)
    for code in (0, 1):
        part = spark.read.parquet(str(tmp_path / "panel" / "by_channel" / f"channel={code}"))
        assert_same(part, want[want["channel"] == code].drop(columns="channel"))


def test_launch_summaries_of_retail_and_roadshow(spark, sf001, tmp_path):
    out = tmp_path / "launches"
    want = duckdb_frame(sf001, sales.LAUNCH_SUMMARY_SQL)
    assert_same(sales.launch_summary(spark, sf001, str(out)), want)
    assert_same(spark.read.parquet(str(out / "sold_at=retail")), want)
    roadshow = sales.LAUNCH_SUMMARY_SQL.replace(
        "s.channel = 'Retail'\n        AND (s.clients IS NULL OR s.clients <> 'Roadshow Bookfair Team')",
        "s.clients = 'Roadshow Bookfair Team'",
    )
    assert roadshow != sales.LAUNCH_SUMMARY_SQL
    assert_same(spark.read.parquet(str(out / "sold_at=roadshow")), duckdb_frame(sf001, roadshow))


def test_catalog_archive_and_scaler(spark, sf001, tmp_path):
    records.keyword_enriched_catalog(spark, sf001, out=str(tmp_path / "catalog"))
    assert_same(spark.read.parquet(str(tmp_path / "catalog")), duckdb_frame(sf001, records.KEYWORD_ENRICHED_CATALOG_SQL))
    records.page_archive(spark, sf001, str(tmp_path / "pages"))
    want = duckdb_frame(sf001, records.PAGE_ARCHIVE_SQL)
    failed = spark.read.parquet(str(tmp_path / "pages" / "outcome=fail"))
    assert failed.count() == (want["outcome"] == "fail").sum() and failed.filter("content IS NOT NULL").count() == 0
    regression.standardize_features(spark, sf001, str(tmp_path / "scaler"))
    fitted = {r["column"]: r for r in spark.read.parquet(str(tmp_path / "scaler")).collect()}
    rows = regression.model_rows(spark, sf001).toPandas()
    assert abs(fitted["price"]["mean"] - rows["price"].mean()) < 1e-9 and abs(fitted["price"]["std"] - rows["price"].std()) < 1e-9


def test_the_last_fitting_pattern_names_the_publisher_group(spark):
    groups = spark.createDataFrame(
        [("press", "presses", 1), ("blue", "blue_group", 2), ("blue press", "early", 0)],
        "pattern string, publisher_group string, priority bigint",
    )
    names = spark.createDataFrame([("Blue Press; 2nd edition",), ("Red Press",), (" Green House ",), (None,)], "publisher string")
    found = {r["publisher"]: r["publisher_group"] for r in catalog.with_publisher_group(names, groups).collect()}
    assert found == {"Blue Press; 2nd edition": "blue_group", "Red Press": "presses", " Green House ": "green_house", None: None}
