"""Streaming jobs: a stopped and restarted stream ends with the same rows as the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfspark.functions import cleaning as C
from shelfspark.sources.tables import read_table
from shelfspark.streaming import jobs


def _split(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order`` (one file per slice)."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(folder)


def test_page_ingest_resumes_without_loss_or_repeats(spark, sf001):
    log = read_table(spark, sf001, "fetch_log")
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    ranked = log.withColumn("_r", F.ntile(4).over(Window.orderBy("fetched_at", "url")))
    for i in (1, 2):
        ranked.filter(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(src)
    jobs.run_page_ingest(jobs.stream_files(spark, src, "fetch_log", max_files=1), out, ck)
    first = spark.read.parquet(out).count()
    for i in (3, 4):
        ranked.filter(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(src)
    jobs.run_page_ingest(jobs.stream_files(spark, src, "fetch_log", max_files=1), out, ck)
    got = jobs.page_ingest_result(spark, out)
    keyed = log.withColumn("key", C.digits_only(F.col("query")))
    w = Window.partitionBy("key").orderBy("fetched_at", "url")
    want = keyed.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select(
        "key", "status", "fetched_at", "url", (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_html")
    )
    assert first > 0
    assert got.count() == got.select("key").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    failed = spark.read.parquet(out).filter("status = 'fail'")
    assert failed.filter(F.col("html").isNotNull()).count() == 0
    assert os.path.isdir(f"{out}/status=success")


def test_status_counts_and_sales_ingest_match_batch(spark, sf001):
    counts = {r["status"]: r["count"] for r in jobs.fetch_status_stream(spark, sf001).collect()}
    log = read_table(spark, sf001, "fetch_log")
    assert counts == {r["status"]: r["count"] for r in log.groupBy("status").count().collect()}
    got = jobs.late_sales_ingest(spark, sf001)
    sales = read_table(spark, sf001, "book_sales")
    assert got.count() == sales.select("sale_id").distinct().count()
    assert got.count() == got.select("sale_id").distinct().count()
    late = sales.dropDuplicates(["sale_id"]).filter(F.col("entered_at") > F.to_timestamp(F.date_add("trandate", 7))).count()
    assert got.filter("late").count() == late


def test_late_lines_are_kept_and_repeats_dropped_across_batches(spark):
    work = tempfile.mkdtemp(prefix="sales-", dir="/tmp")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    columns = "sale_id bigint, day string, entered string"
    batches = [
        [(1, "2024-05-02", "2024-05-02 10:00:00"), (2, "2024-05-03", "2024-05-03 10:00:00")],
        # An older line that enters late, a repeat of a stored line, and a line without a date.
        [(3, "2023-01-09", "2023-03-01 10:00:00"), (2, "2024-05-03", "2024-05-03 10:00:00"), (4, None, None)],
    ]
    for rows in batches:
        lines = spark.createDataFrame(rows, columns).selectExpr(
            "sale_id", "date(day) trandate", "'p' product", "'Retail' channel", "1L quantity", "2D amount",
            "timestamp(entered) entered_at",
        )
        lines.write.mode("append").parquet(src)
        jobs.run_sales_ingest(jobs.stream_files(spark, f"file:{src}", "book_sales"), out, ck)
    found = spark.read.schema(jobs.SALES_SCHEMA).parquet(out)
    assert sorted((r.sale_id, r.late) for r in found.collect()) == [(1, False), (2, False), (3, True), (4, None)]


def test_streams_read_file_uris_and_read_errors_stop_a_batch(spark, sf001):
    counts = {r["status"]: r["count"] for r in jobs.fetch_status_stream(spark, f"file:{sf001}").collect()}
    assert counts == {r["status"]: r["count"] for r in jobs.fetch_status_stream(spark, sf001).collect()}
    work = tempfile.mkdtemp(prefix="broken-", dir="/tmp")
    with open(f"{work}/part-0.parquet", "w") as f:
        f.write("not a Parquet file, made up for the test")
    with pytest.raises(Exception):
        jobs.ingest_sales_batch(read_table(spark, sf001, "book_sales"), work)


def test_known_keys_are_remembered_without_reading_the_output(spark):
    work = tempfile.mkdtemp(prefix="keys-", dir="/tmp")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    batches = [
        [("97-8", "b", "fail", 5), ("978", "a", "success", 5), ("978", "c", "success", 9), ("x", "d", "success", 1)],
        [("978.", "e", "success", 1), ("1", "f", "fail", 2), ("", "g", "success", 0)],
    ]
    for i, rows in enumerate(batches):
        log = spark.createDataFrame(rows, "query string, url string, status string, at int").selectExpr(
            "query", "url", "if(url = 'd', '', 'page') html", "null modal_html", "null title", "status",
            "timestamp_seconds(at) fetched_at",
        )
        log.write.mode("append").parquet(src)
        # What the first run wrote is out of reach during the second: the checkpoint alone knows the keys.
        hidden = [f for f in os.listdir(out) if f.startswith("status=")] if i else []
        for f in hidden:
            os.rename(f"{out}/{f}", f"{work}/{f}")
        jobs.run_page_ingest(jobs.stream_files(spark, src, "fetch_log"), out, ck)
        for f in hidden:
            for name in os.listdir(f"{work}/{f}"):
                os.makedirs(f"{out}/{f}", exist_ok=True)
                os.rename(f"{work}/{f}/{name}", f"{out}/{f}/{name}")
    found = [(r.key, r.url, r.status, r.has_html) for r in jobs.page_ingest_result(spark, out).collect()]
    assert sorted(found) == [("", "d", "success", False), ("1", "f", "fail", True), ("978", "a", "success", True)]


def _fetches(spark, rows):
    return spark.createDataFrame(rows, "query string, url string, html string, status string, at int").selectExpr(
        "query", "url", "html", "null modal_html", "null title", "status", "timestamp_seconds(at) fetched_at"
    )


def test_first_fetch_of_odd_rows_is_found_without_python(spark):
    log = _fetches(spark, [
        (None, "b", "page", "success", 5), (None, "a", None, "success", 5),
        ("978", "c", "page", "success", 3), ("978", "d", "", "fail", None), ("978", "d", "", "fail", None),
        ("97", None, "page", "fail", 1), ("9-7", "a", "page", "success", 1),
    ])
    firsts = jobs.first_fetches(jobs.fetches_and_new_keys(log))
    found = {r.key: (r.url, r.html, r.has_html, r.status) for r in firsts.collect()}
    assert firsts.count() == len(found) == 3
    assert found == {
        None: ("a", None, False, "success"), "978": ("d", None, False, "fail"), "97": (None, None, True, "fail"),
    }
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    # Pages are not sorted before they are shuffled.
    assert "partial_min(fetch" in plan and "partial_min(fetch" not in plan.split("REPARTITION_BY_COL")[-1]


def test_a_repeated_page_batch_adds_only_what_is_missing(spark):
    work = tempfile.mkdtemp(prefix="again-", dir="/tmp")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    _fetches(spark, [(None, "a", "x", "success", 1), ("1", "b", "x", "success", 1), ("2", "c", "x", "fail", 1)]).write.parquet(src)
    jobs.run_page_ingest(jobs.stream_files(spark, src, "fetch_log"), out, ck)
    # As after a stop in the middle of a write: the batch is not committed, and its failed fetches are not stored.
    os.rename(f"{ck}/commits", f"{work}/commits")
    os.rename(f"{out}/status=fail", f"{work}/fail")
    jobs.run_page_ingest(jobs.stream_files(spark, src, "fetch_log"), out, ck)
    found = [(r.key, r.url, r.status) for r in jobs.page_ingest_result(spark, out).collect()]
    assert sorted(found, key=str) == [("1", "b", "success"), ("2", "c", "fail"), (None, "a", "success")]


def test_several_tasks_write_one_large_month(spark):
    out = tempfile.mkdtemp(prefix="month-", dir="/tmp") + "/sales"
    lines = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id sale_id", "date('2024-05-02') trandate", "string(hash(id)) product", "'Retail' channel", "1L quantity",
        "rand(1) amount", "timestamp('2024-05-02 10:00:00') entered_at",
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        jobs.ingest_sales_batch(lines, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert spark.read.parquet(out).count() == 60_000
    assert len([f for f in os.listdir(f"{out}/sale_month=2024-05") if f.endswith(".parquet")]) > 1
