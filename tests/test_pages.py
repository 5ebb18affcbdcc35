"""Page extraction on small pages written for the test (all markup below is made up)."""

import datetime as dt

from shelfspark.operators import pages as P
from shelfspark.plans import pages as q

BULLETS = """<html><head><link rel="canonical" href="https://shop.test/dp/B001X/ref"/>
<script>var s = "</p>";</script></head><body>
<span id="productTitle">  A &amp; B   Book </span>
<div id="bylineInfo"><span class="author"><a class="contributor">Ann Lee (Author)</a></span></div>
<span id="acrPopover" title="4.5 out of 5 stars"><span class="a-icon-alt">ignored</span></span>
<span id="acrCustomerReviewText">1,234 ratings</span>
<div class="swatchElement unselected"><span class="slot-title">Kindle</span><span class="slot-price">$1.00</span></div>
<div class="swatchElement selected"><span class="slot-title"> Hardcover </span><span class="slot-price">$12.50</span></div>
<div id="imageBlock"><img src="https://img.test/I/x._SX300_.jpg" data-a-dynamic-image='{"https://img.test/I/x._SY500_.jpg": [1,2]}'></div>
<div id="feature-bullets"><span class="a-list-item"> one </span><span class="a-list-item"></span><span class="a-list-item">two</span></div>
<div id="detailBullets_feature_div"><ul>
<li><span class="a-list-item"><span class="a-text-bold">ISBN-13 ‏ : ‎</span><span>978-0-00-000001-9</span></span></li>
<li><span class="a-list-item"><span class="a-text-bold">Publisher :</span><span>Acme; 2nd edition (March 5, 2021)</span></span></li>
<li><span class="a-list-item"><span class="a-text-bold">Publisher :</span><span>Acme Books</span></span></li>
</ul></div>
<p>unclosed paragraph <div>and a div</body></html>"""

TABLE = """<html><body><span id="productTitle">T</span><span id="productSubtitle">3rd Edition</span>
<table id="productDetails_techSpec_section_1"><tr><th>Language</th><td> English </td></tr></table>
<span class="a-icon-alt">3.0 out of 5 stars</span></body></html>"""

NEWER = """<html><body><span id="productSubtitle"> Paperback </span>
<ul class="detail-bullet-list"><li><span class="a-text-bold">ASIN:</span> B00Z </li></ul></body></html>"""


def test_three_layouts_and_fallbacks():
    a = P.extract_page(BULLETS)
    assert a["title"] == "A & B Book"
    assert a["rating_text"] == "4.5 out of 5 stars"
    assert a["details"] == {"ISBN-13": "978-0-00-000001-9", "Publisher": "Acme Books"}
    assert (a["book_format"], a["price_text"]) == ("Hardcover", "$12.50")
    assert a["features"] == "one | two"
    assert a["authors"] == "Ann Lee (Author)"
    assert a["link"] == "https://shop.test/dp/B001X/ref"
    assert a["image_url"] == "https://img.test/I/x._SL1500_.jpg" and a["image_score"] == 500
    b = P.extract_page(TABLE)
    assert b["details"] == {"Language": "English"}
    assert (b["book_format"], b["price_text"]) == (None, None)
    assert b["rating_text"] == "3.0 out of 5 stars"
    c = P.extract_page(NEWER)
    assert c["details"] == {"ASIN": "B00Z"}
    assert c["book_format"] == "Paperback"
    assert c["title"] is None and c["authors"] is None


def test_typed_records_and_status(spark):
    ts = dt.datetime(2024, 11, 1, 12, 0)
    rows = [
        ("9780000000019", "https://shop.test/dp/B001X", BULLETS, "success", ts),
        ("9780000000026", "https://shop.test/dp/B00Z", NEWER, "success", ts),
    ]
    df = spark.createDataFrame(rows, "query string, url string, html string, status string, fetched_at timestamp")
    out = {r["query"]: r for r in q.product_records(df).collect()}
    good = out["9780000000019"]
    assert good["isbn"] == "9780000000019" and good["scrape_status"] == "success"
    assert good["rating"] == 4.5 and good["number_of_reviews"] == 1234 and good["customer_reviews"] == 4.5
    assert good["price"] == 12.5 and good["publisher"] == "Acme Books"
    bad = out["9780000000026"]
    assert bad["scrape_status"] == "fail" and "no ISBN" in bad["error_message"]
    assert bad["product_url"] == "https://shop.test/dp/B00Z"


def test_every_stored_page_gives_a_row(spark, sf001):
    pages = q.stored_pages(spark, sf001).count()
    assert q.page_core_fields(spark, sf001).count() == pages
    assert q.product_page_extraction(spark, sf001).count() == pages
    pairs = q.page_detail_pairs(spark, sf001)
    assert pairs.groupBy("query", "fetched_at", "label").count().filter("count > 1").count() == 0


def test_first_product_link_skips_offers_and_empty_links():
    # made-up search result page
    html = """<div class="s-result-item"><a href="/gp/offer-listing/X">offers</a><a href="/dp/B1"></a>
    <a href="/dp/B2/ref">Book two</a></div>"""
    assert P.first_product_link(P.parse_html(html)) == "/dp/B2/ref"
    assert P.first_product_link(P.parse_html("<p>none</p>")) is None


def test_only_wanted_fields_are_read(spark):
    pages = spark.createDataFrame([(1, TABLE), (2, "")], "n int, html string")
    some = P.extract_pages(pages, ["n"], fields=["title", "image_score"])
    assert some.columns == ["n", "title", "image_score"]
    whole = P.extract_pages(pages, ["n"]).select(*some.columns)
    assert sorted(some.collect()) == sorted(whole.collect())
    assert set(P.extract_page(TABLE)) == {f.split()[0] for f in P.PAGE_FIELDS.split(", ")}
