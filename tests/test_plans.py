"""Physical-plan properties: no Python in the native jobs, filters reach the scan, narrow reads."""

import contextlib
import io

import pytest

from shelfspark.plans import catalog, regression, sales

NATIVE = [
    sales.demand_panel, sales.launch_summaries, sales.enriched_sales, sales.channel_quarter_report,
    sales.holiday_impact, sales.top_clients, sales.rolling_daily_mean, sales.top_shop_trend,
    catalog.dedupe_scraped_records, catalog.tfidf_keywords, catalog.parse_weights, catalog.split_publisher,
    regression.pca_scores, regression.partial_residuals,
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_run_no_python(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "MapInPandas" not in p and "ArrowEvalPython" not in p


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(sales.top_shop_trend(spark, sf001))
    assert "GreaterThan(trandate,2023-12-31)" in p
    scans = [line for line in p.splitlines() if line.startswith("ReadSchema: struct<sale_id")]
    assert scans and all("entered_at" not in s and "discount" not in s for s in scans)


def test_sale_lines_deduplicate_map_side(spark, sf001):
    p = plan(sales.sale_lines(spark, sf001, ["channel", "amount"]))
    assert p.count("HashAggregate") >= 2 and "SortAggregate" not in p


ONE_SCAN = [
    sales.top_shop_trend, sales.shop_quarter_matrix, sales.top_client_trend, sales.dense_quarter_series,
    sales.channel_quarter_report,
]


@pytest.mark.parametrize("job", ONE_SCAN, ids=[j.__name__ for j in ONE_SCAN])
def test_reports_scan_the_sale_lines_once(spark, sf001, job):
    scans = [line for line in plan(job(spark, sf001)).splitlines() if line.startswith("ReadSchema: struct<sale_id")]
    assert len(scans) == 1
