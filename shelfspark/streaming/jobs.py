"""Structured Streaming jobs: page ingest, running fetch counts and sales ingest.

Each job reads a stored table as a file stream, keeps its progress in a
checkpoint folder, and writes to a table folder; stopping and restarting
with the same folders continues where it stopped without losing or
repeating rows. ``run_*`` functions start a job and wait for the data
available now; the query functions run one to completion in a fresh folder
under the session's shared checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..session import shared_folder
from ..sources.tables import SCHEMAS, table_path

PAGE_KEY_ORDER = ["fetched_at", "url"]
PAGE_SCHEMA = (
    "key string, query string, url string, fetched_at timestamp, html string, has_html boolean, status string"
)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the file system that Spark would read ``path`` from."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None):
    """A file stream over a stored table: its folder, or its single file through a name filter."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_files(spark: SparkSession, folder: str, name: str, max_files: int | None = None):
    """A file stream over a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_folder(spark: SparkSession) -> str:
    """A new folder for one run under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/shelfspark-runs/{uuid.uuid4().hex}"


def _table_exists(spark: SparkSession, path: str) -> bool:
    """False only where nothing is stored at ``path`` yet; any other read error stops the batch."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


# page ingest ---------------------------------------------------------------------------------

def fetches_and_new_keys(stream: DataFrame) -> DataFrame:
    """Every fetch with its key, and one row with ``new_key`` set for each key that no earlier batch had.

    Spark's state store remembers the keys between batches and restarts, so
    nothing that was written is read again. Failed fetches keep no HTML.
    """
    key = C.digits_only(F.col("query")).alias("key")
    fetch = F.struct(
        *PAGE_KEY_ORDER,
        "query",
        F.when(F.col("status") == "success", F.col("html")).alias("html"),
        (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_html"),
        "status",
    )
    new_keys = stream.select(key).dropDuplicates(["key"]).withColumn("new_key", F.lit(True))
    return stream.select(key, fetch.alias("fetch")).unionByName(new_keys, allowMissingColumns=True)


def first_fetches(batch: DataFrame) -> DataFrame:
    """The first fetch of each new key. Structs compare by their first fields, here ``PAGE_KEY_ORDER``.

    Aggregating structs sorts the rows. Dealing them out by key first keeps
    tasks from sorting whole pages before the shuffle as well.
    """
    firsts = batch.repartition("key").groupBy("key").agg(F.min("fetch").alias("fetch"), F.bool_or("new_key").alias("new_key"))
    return firsts.filter("new_key").select("key", "fetch.*")


def write_first_fetches(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append the first fetches of a batch, split by status.

    A batch that is repeated after a failure adds only the keys that its
    first try did not store.
    """
    firsts = first_fetches(batch).withColumn("batch", F.lit(batch_id))
    try:
        stored = batch.sparkSession.read.schema("key string").parquet(f"{out}/status=*/batch={batch_id}")
        firsts = firsts.join(stored, firsts["key"].eqNullSafe(stored["key"]), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    firsts.write.mode("append").partitionBy("status", "batch").parquet(out)


def run_page_ingest(stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Start the page ingest; with ``once`` it processes what is available now and returns."""
    w = fetches_and_new_keys(stream).writeStream.foreachBatch(lambda df, i: write_first_fetches(df, i, out))
    w = w.option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def page_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(out).select("key", "status", "fetched_at", "url", "has_html")


def page_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the fetch log as a stream, first fetch per key, split by status, resumable."""
    run = run_folder(spark)
    run_page_ingest(stream_table(spark, root, "fetch_log"), f"{run}/pages", f"{run}/checkpoint")
    return page_ingest_result(spark, f"{run}/pages")


# running fetch counts ------------------------------------------------------------------------

def write_counts(batch: DataFrame, out: str) -> None:
    batch.write.mode("overwrite").parquet(out)


def run_status_counts(stream: DataFrame, out: str, checkpoint: str):
    counts = stream.groupBy("status").agg(F.count("*").alias("count"))
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: write_counts(df, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def fetch_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running success and failure counts over the fetch log read as a stream."""
    run = run_folder(spark)
    run_status_counts(stream_table(spark, root, "fetch_log"), f"{run}/counts", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/counts")


# sales ingest -------------------------------------------------------------------------------------

SALES_OUT = ["sale_id", "trandate", "product", "channel", "quantity", "amount", "entered_at", "late"]
SALES_SCHEMA = (
    "sale_id bigint, trandate date, product string, channel string, quantity bigint, amount double, "
    "entered_at timestamp, late boolean, sale_month string"
)


def ingest_sales_batch(batch: DataFrame, out: str, late_days: int = 7) -> None:
    """Append the lines whose ``sale_id`` is not stored yet, however late they arrive.

    The table is partitioned by sale month. A repeated line has the same sale
    date, so only the months in the batch are read, and a replayed batch adds
    nothing twice. A month's lines are written together, by several tasks if
    they are many.
    """
    spark = batch.sparkSession
    lines = (
        batch.dropDuplicates(["sale_id"])
        .withColumn("late", F.col("entered_at") > F.to_timestamp(F.date_add("trandate", late_days)))
        .select(*SALES_OUT, F.coalesce(F.date_format("trandate", "yyyy-MM"), F.lit("none")).alias("sale_month"))
        .persist()
    )
    new = lines
    if _table_exists(spark, out):
        months = [r.sale_month for r in lines.select("sale_month").distinct().collect()]
        stored = spark.read.schema(SALES_SCHEMA).parquet(out).filter(F.col("sale_month").isin(months))
        new = lines.join(stored.select("sale_id"), "sale_id", "left_anti")
    new.hint("rebalance", F.col("sale_month")).write.mode("append").partitionBy("sale_month").parquet(out)
    lines.unpersist()


def run_sales_ingest(stream: DataFrame, out: str, checkpoint: str):
    q = (
        stream.writeStream.foreachBatch(lambda df, _: ingest_sales_batch(df, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def late_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines streamed by entry time into a clean table, repeats dropped, late arrivals noted."""
    run = run_folder(spark)
    run_sales_ingest(stream_table(spark, root, "book_sales"), f"{run}/sales", f"{run}/checkpoint")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{run}/sales").select(*SALES_OUT)
