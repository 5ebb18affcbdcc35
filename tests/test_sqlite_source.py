"""SQLite data source on a small database file the test writes."""

import sqlite3
import tempfile

import pytest

from shelfspark.sources import sqlite as S


def test_reads_whole_table_in_parallel_and_first_rows(spark):
    path = tempfile.mkdtemp(prefix="db-", dir="/tmp") + "/shop.db"
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE sales (product TEXT, quantity INTEGER, amount REAL)")
        con.executemany("INSERT INTO sales VALUES (?, ?, ?)", [(f"BK{i:05d}", i % 7 - 1, i * 1.5) for i in range(1000)])
        con.execute("CREATE TABLE shops (location TEXT, shopname TEXT)")
    S.register(spark)
    df = S.read_sqlite(spark, path, "sales", "product string, quantity bigint, amount double", partitions=5)
    assert df.rdd.getNumPartitions() == 5
    assert df.count() == 1000
    assert df.agg({"amount": "sum"}).first()[0] == pytest.approx(sum(i * 1.5 for i in range(1000)))
    head = S.read_sqlite(spark, path, "sales", "product string, quantity bigint, amount double", limit=3)
    assert [r["product"] for r in head.collect()] == ["BK00000", "BK00001", "BK00002"]
    assert S.list_tables(path) == ["sales", "shops"]
    with pytest.raises(FileNotFoundError):
        S.list_tables(path + ".missing")


def test_export_writes_every_table_and_reports_counts(spark):
    base = tempfile.mkdtemp(prefix="db-", dir="/tmp")
    path = base + "/shop.db"
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE sales (product TEXT, quantity INTEGER, amount REAL, note)")
        con.executemany("INSERT INTO sales VALUES (?, ?, ?, ?)", [(f"BK{i}", i, i / 2, None) for i in range(250)])
        con.execute("CREATE TABLE shops (location VARCHAR(10), shopname TEXT)")
        con.execute("INSERT INTO shops VALUES ('L1', 'Central')")
    report = {r["table"]: (r["rows"], r["columns"]) for r in S.export_database(spark, path, base + "/out").collect()}
    assert report == {"sales": (250, 4), "shops": (1, 2)}
    back = spark.read.parquet(base + "/out/sales")
    assert dict(back.dtypes) == {"product": "string", "quantity": "bigint", "amount": "double", "note": "string"}
    assert back.count() == 250
    S.export_database(spark, path, base + "/csv", fmt="csv")
    assert spark.read.option("header", "true").csv(base + "/csv/shops").count() == 1
    with pytest.raises(Exception, match="(?i)already exists"):
        S.export_database(spark, path, base + "/out")
    empty = base + "/empty.db"
    sqlite3.connect(empty).close()
    with pytest.raises(ValueError):
        S.export_database(spark, empty, base + "/none")
