"""Sales jobs against plain-SQL statements of the same results, at sf0.01."""

import pytest
from compare import assert_same, duckdb_frame

from shelfspark.plans import sales as q

CASES = [
    (q.average_cost, q.AVERAGE_COST_SQL),
    (q.enriched_sales, q.ENRICHED_SALES_SQL),
    (q.below_cost_sales, q.BELOW_COST_SALES_SQL),
    (q.stock_and_margin, q.STOCK_AND_MARGIN_SQL),
    (q.sales_load_check, q.SALES_LOAD_CHECK_SQL),
    (q.client_share, q.CLIENT_SHARE_SQL),
    (q.top_clients, q.TOP_CLIENTS_SQL),
    (q.top_products, q.TOP_PRODUCTS_SQL),
    (q.top_shop_trend, q.TOP_SHOP_TREND_SQL),
    (q.shop_quarter_matrix, q.SHOP_QUARTER_MATRIX_SQL),
    (q.top_client_trend, q.TOP_CLIENT_TREND_SQL),
    (q.price_history, q.PRICE_HISTORY_SQL),
    (q.channel_mix, q.CHANNEL_MIX_SQL),
    (q.daily_discount_revenue, q.DAILY_DISCOUNT_REVENUE_SQL),
    (q.discount_trend, q.DISCOUNT_TREND_SQL),
    (q.dense_quarter_series, q.DENSE_QUARTER_SERIES_SQL),
    (q.monthly_shop_channel_totals, q.MONTHLY_SHOP_CHANNEL_TOTALS_SQL),
    (q.channel_quarter_report, q.CHANNEL_QUARTER_REPORT_SQL),
    (q.rolling_daily_mean, q.ROLLING_DAILY_MEAN_SQL),
    (q.daily_uplift, q.DAILY_UPLIFT_SQL),
    (q.holiday_impact, q.HOLIDAY_IMPACT_SQL),
    (q.holiday_window_uplift, q.HOLIDAY_WINDOW_UPLIFT_SQL),
    (q.quarterly_demand_panel, q.QUARTERLY_DEMAND_PANEL_SQL),
    (q.monthly_demand_panel, q.MONTHLY_DEMAND_PANEL_SQL),
    (q.lifecycle_curve, q.LIFECYCLE_CURVE_SQL),
    (q.launch_summary, q.LAUNCH_SUMMARY_SQL),
    (q.title_search, q.TITLE_SEARCH_SQL),
    (q.duplicate_barcodes, q.DUPLICATE_BARCODES_SQL),
    (q.zero_price_products, q.ZERO_PRICE_PRODUCTS_SQL),
    (q.distinct_barcodes, q.DISTINCT_BARCODES_SQL),
    (q.calendar_columns, q.CALENDAR_COLUMNS_SQL),
    (q.profile_sales_table, q.PROFILE_SALES_TABLE_SQL),
    (q.crosstab_channel_return, q.CROSSTAB_CHANNEL_RETURN_SQL),
    (q.box_stats, q.BOX_STATS_SQL),
    (q.amount_histogram, q.AMOUNT_HISTOGRAM_SQL),
    (q.normal_fit, q.NORMAL_FIT_SQL),
    (q.revenue_classes, q.REVENUE_CLASSES_SQL),
    (q.bought_together, q.BOUGHT_TOGETHER_SQL),
    (q.sales_lookup, q.SALES_LOOKUP_SQL),
    (q.channel_metrics, q.CHANNEL_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql), rtol=1e-6)


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(job(spark, odd), duckdb_frame(odd, sql), rtol=1e-6)
