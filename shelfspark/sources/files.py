"""File sources and sinks: CSV with declared schemas, stored HTML pages, image folders,
feature tables, and per-table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: str, bad_lines: str = "PERMISSIVE") -> DataFrame:
    """Header CSV with a declared schema (identifiers stay text); quoted newlines and doubled quotes
    are read correctly, a byte-order mark is tolerated. ``bad_lines`` is PERMISSIVE, DROPMALFORMED or
    FAILFAST."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", bad_lines)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists") -> None:
    """CSV with a header in a fixed column order; columns absent from ``df`` are written empty."""
    cols = columns or df.columns
    out = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols])
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored HTML pages under ``root`` (recursively): one row per file with its key and text.

    Keeps files whose stem is 13 characters long or starts with 'product_978'; empty files drop out.
    """
    pages = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.html")
        .text(root)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("html"))
    )
    stem = F.regexp_replace("file_name", r"\.html$", "")
    keep = (F.length(stem) == 13) | stem.startswith("product_978")
    return pages.filter(keep & (F.length("html") > 0)).select(stem.alias("key"), "html")


def read_images(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """One image per id folder: '<id>/<id>.jpg', else the first .jpg by name.

    With ``strict`` the folder must be 13 digits and the file name exact. Paths
    are chosen before the image bytes are read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.jpg")
        .load(root)
    )
    meta = files.select(
        "path",
        F.element_at(F.split("path", "/"), -2).alias("isbn"),
        F.element_at(F.split("path", "/"), -1).alias("file"),
    )
    exact = F.col("file") == F.concat(F.col("isbn"), F.lit(".jpg"))
    if strict:
        meta = meta.filter(F.col("isbn").rlike(r"^[0-9]{13}$") & exact)
    chosen = meta.groupBy("isbn").agg(F.min_by("path", F.struct((~exact).alias("a"), F.col("file").alias("b"))).alias("path"))
    return files.join(chosen, "path").select("isbn", "path", "content")


def save_features(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tensors, embeddings or fitted state by id as Parquet with array columns."""
    df.write.mode(mode).parquet(path)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_tables(spark: SparkSession, root: str, names: list[str], out: str, fmt: str = "parquet") -> DataFrame:
    """Write each named table under ``out`` and report its rows and columns."""
    from .tables import read_table

    if not names:
        raise ValueError("no tables to export")
    report = []
    for name in names:
        df = read_table(spark, root, name)
        df.write.format(fmt).option("header", True).save(f"{out.rstrip('/')}/{name}")
        report.append((name, spark.read.format(fmt).option("header", True).load(f"{out.rstrip('/')}/{name}").count(), len(df.columns)))
    return spark.createDataFrame(report, "table string, rows bigint, columns int")


def load_csv(spark: SparkSession, path: str, schema: str, out: str) -> DataFrame:
    """Load a header CSV in which some records are damaged, without losing any.

    Stores three tables under ``out``, where nothing is stored yet:
    ``records`` (every record, ``loaded`` or not), ``quarantine`` (the original
    text of the damaged ones) and ``counts`` (records by ``loaded``). Returns
    the records. A damaged one has too many or too few fields, or one that
    doesn't fit its type; it keeps its first field, and all others are NULL.
    Quotes are doubled inside quoted fields; line breaks, outer white space
    and the difference between NULL and an empty text (``""``) are kept; only
    a text that is a single NUL character becomes NULL.
    """
    columns = [f.name for f in T._parse_datatype_string(schema).fields]
    read = (
        spark.read.schema(f"{schema}, _damaged string")
        .options(header=True, multiLine=True, lineSep="\n", escape='"', columnNameOfCorruptRecord="_damaged")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="", nullValue="\0")
        .csv(path)
    )
    whole = F.col("_damaged").isNull()
    kept = [F.col(columns[0]), *(F.when(whole, F.col(c)).alias(c) for c in columns[1:])]
    read.select(whole.alias("loaded"), *kept, "_damaged").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    records.filter("NOT loaded").select(F.col("_damaged").alias("record")).write.parquet(f"{out}/quarantine")
    records.groupBy("loaded").agg(F.count(F.lit(1)).alias("records")).write.parquet(f"{out}/counts")
    return records.drop("_damaged")
