"""Catalog jobs against plain-SQL statements of the same results, at sf0.01."""

import pytest
from compare import assert_same, duckdb_frame

from shelfspark.plans import catalog as q

CASES = [
    (q.parse_publication_dates, q.PARSE_PUBLICATION_DATES_SQL),
    (q.normalize_isbns, q.NORMALIZE_ISBNS_SQL),
    (q.parse_prices, q.PARSE_PRICES_SQL),
    (q.parse_weights, q.PARSE_WEIGHTS_SQL),
    (q.parse_dimensions, q.PARSE_DIMENSIONS_SQL),
    (q.split_publisher, q.SPLIT_PUBLISHER_SQL),
    (q.clean_authors, q.CLEAN_AUTHORS_SQL),
    (q.clean_descriptions, q.CLEAN_DESCRIPTIONS_SQL),
    (q.canonical_formats, q.CANONICAL_FORMATS_SQL),
    (q.reading_age_bands, q.READING_AGE_BANDS_SQL),
    (q.parse_counts_and_ratings, q.PARSE_COUNTS_AND_RATINGS_SQL),
    (q.parse_sales_rank, q.PARSE_SALES_RANK_SQL),
    (q.strip_invisible_text, q.STRIP_INVISIBLE_TEXT_SQL),
    (q.dedupe_scraped_records, q.DEDUPE_SCRAPED_RECORDS_SQL),
    (q.backfill_from_secondary, q.BACKFILL_FROM_SECONDARY_SQL),
    (q.impute_format_by_publisher, q.IMPUTE_FORMAT_BY_PUBLISHER_SQL),
    (q.frequent_publishers, q.FREQUENT_PUBLISHERS_SQL),
    (q.catalog_quality_report, q.CATALOG_QUALITY_REPORT_SQL),
    (q.term_frequencies, q.TERM_FREQUENCIES_SQL),
    (q.inverse_doc_frequencies, q.INVERSE_DOC_FREQUENCIES_SQL),
    (q.tfidf_keywords, q.TFIDF_KEYWORDS_SQL),
    (q.merge_keyword_lists, q.MERGE_KEYWORD_LISTS_SQL),
    (q.keyword_stats, q.KEYWORD_STATS_SQL),
    (q.keyword_enriched_catalog, q.KEYWORD_ENRICHED_CATALOG_SQL),
    (q.pending_barcodes, q.PENDING_BARCODES_SQL),
    (q.fetch_status_summary, q.FETCH_STATUS_SUMMARY_SQL),
    (q.blocked_pages, q.BLOCKED_PAGES_SQL),
    (q.page_archive, q.PAGE_ARCHIVE_SQL),
    (q.source_conflicts, q.SOURCE_CONFLICTS_SQL),
    (q.shop_catalog, q.SHOP_CATALOG_SQL),
    (q.shop_catalog_preview, q.SHOP_CATALOG_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duckdb_frame(sf001, sql), rtol=1e-6)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same(job(spark, odd), duckdb_frame(odd, sql), rtol=1e-6)


def test_variance_filter_matches_sql(spark, sf001):
    from shelfspark.plans import catalog_models as m

    assert_same(m.variance_filter(spark, sf001), duckdb_frame(sf001, m.VARIANCE_FILTER_SQL), rtol=1e-6)
