"""Read tables of a SQLite database file as a Spark data source.

Each partition reads one rowid range with the standard library's ``sqlite3``,
so a large table is scanned by many tasks. The file must sit on storage every
executor can read. A missing file or table is an error.

    from shelfspark.sources.sqlite import register, read_sqlite
    register(spark)
    sales = read_sqlite(spark, "/shared/shop.db", "sales", "trandate string, quantity bigint")
"""

from __future__ import annotations

import os
import sqlite3

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("partitions", "4"))
        self.limit = options.get("limit")
        self.columns = [f.name for f in schema.fields]

    def _connect(self):
        if not os.path.exists(self.path):
            raise FileNotFoundError(self.path)
        return sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)

    def partitions(self):
        with self._connect() as con:
            lo, hi = con.execute(f'SELECT MIN(rowid), MAX(rowid) FROM "{self.table}"').fetchone()
        if lo is None or self.limit is not None:
            return [RowidRange(lo or 0, hi or 0)]
        step = max(1, (hi - lo + self.parts) // self.parts)
        return [RowidRange(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange):
        cols = ", ".join(f'"{c}"' for c in self.columns)
        sql = f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid'
        args: tuple = (partition.lo, partition.hi)
        if self.limit is not None:
            sql = f'SELECT {cols} FROM "{self.table}" ORDER BY rowid LIMIT ?'
            args = (int(self.limit),)
        with self._connect() as con:
            yield from con.execute(sql, args)


class SQLiteSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self):
        if "schema" not in self.options:
            raise ValueError("declare the schema of the table")
        return self.options["schema"]

    def reader(self, schema):
        return SQLiteReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SQLiteSource)


def read_sqlite(spark: SparkSession, path: str, table: str, schema: str, limit: int | None = None,
                partitions: int = 4) -> DataFrame:
    """A table (or its first ``limit`` rows by rowid) with a declared schema."""
    reader = spark.read.format("sqlite").schema(schema).option("path", path).option("table", table).option(
        "partitions", str(partitions)
    )
    if limit is not None:
        reader = reader.option("limit", str(limit))
    return reader.load()


def list_tables(path: str) -> list[str]:
    """User tables of a database file (internal sqlite_ tables excluded)."""
    if not os.path.exists(path):
        raise FileNotFoundError(path)
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        return [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type='table' AND name NOT LIKE 'sqlite_%' ORDER BY name")]


def _spark_type(declared: str) -> str:
    """Spark type for a SQLite declared column type, by SQLite's type-affinity rules."""
    t = (declared or "").upper()
    if "INT" in t:
        return "bigint"
    if any(k in t for k in ("CHAR", "CLOB", "TEXT")):
        return "string"
    if "BLOB" in t:
        return "binary"
    if any(k in t for k in ("REAL", "FLOA", "DOUB")):
        return "double"
    return "string"


def table_schema(path: str, table: str) -> str:
    """DDL schema of a table from its declared column types."""
    if not os.path.exists(path):
        raise FileNotFoundError(path)
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        cols = con.execute(f'PRAGMA table_info("{table}")').fetchall()
    if not cols:
        raise ValueError(f"no table {table} in {path}")
    return ", ".join(f"`{c[1]}` {_spark_type(c[2])}" for c in cols)


def export_database(spark: SparkSession, path: str, out: str, fmt: str = "parquet", partitions: int = 4,
                    mode: str = "errorifexists") -> DataFrame:
    """Write every user table of a database file under ``out/<table>`` and report its rows and columns.

    Each table is scanned in parallel rowid ranges and written by the
    executors; its row count is observed during the write, so nothing is
    read twice. A file without user tables is an error.
    """
    register(spark)
    tables = list_tables(path)
    if not tables:
        raise ValueError(f"no user tables in {path}")
    report = []
    for t in tables:
        df = read_sqlite(spark, path, t, table_schema(path, t), partitions=partitions)
        obs = Observation(f"export_{t}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(f"{out.rstrip('/')}/{t}")
        report.append((t, int(obs.get["rows"]), len(df.columns)))
    return spark.createDataFrame(report, "table string, rows bigint, columns int")
