"""Jobs over the stored tables ``documents``, ``pages``, ``benchmark`` and ``conversations``.

Each takes (spark, folder holding the tables) and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.decontamination import benchmark_leaks
from shelfspark.llm.exact_dedup import exact_groups
from shelfspark.llm.language_id import fit_languages, with_language
from shelfspark.llm.line_dedup import drop_boilerplate
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.packing import packed, tokenized_pieces
from shelfspark.llm.quality_rules import fit_quality, with_statistics, with_verdict
from shelfspark.llm.ranked_search import ranked_search
from shelfspark.llm.repeated_passages import row_key, shortened_texts
from shelfspark.llm.storage import shared_path, stored
from shelfspark.llm.url_filter import judged_urls
from shelfspark.llm.web_archive import read_archive, write_archive

#: Sites and sections whose pages are taken or left whatever the model says.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that over 1% of its source's documents repeat."""
    return drop_boilerplate(_table(spark, root, "documents").select("doc_id", "source", "text"))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are the same text up to white space, and which one of each group stays."""
    groups = exact_groups(_table(spark, root, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into training sequences of 4,096 tokens.

    Gives each piece's place and the checksum of its token ids.
    """
    pieces = tokenized_pieces(_table(spark, root, "documents"))
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record and list what the archive holds; damaged parts are logged."""
    path = shared_path(spark)
    write_archive(_table(spark, root, "pages"), path)
    found = stored(read_archive(spark, path).drop("payload"))
    for gap in found.filter("kind = 'gap'").limit(100).collect():
        logging.warning("%s: %d damaged bytes from byte %d on", gap.path, gap.size, gap.at)
    records = found.filter("kind = 'record'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged_urls(_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_languages(docs.filter(F.coalesce(~held_out, F.lit(True))))
    found = with_language(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, and where."""
    return benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many other texts it is linked to."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", "class_id", "class_size", "n_links")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere."""
    docs = _table(spark, root, "documents")
    whole = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("all_bytes"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("all_sha256"),
    )
    cut = shortened_texts(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept", "doc_id")
    return whole.join(cut, "row_key", "left").select(
        "doc_id",
        F.col("all_bytes").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by their statistics, learned from the labelled ones."""
    counted = stored(with_statistics(_table(spark, root, "documents").select("doc_id", "text")))
    return with_verdict(counted, fit_quality(counted, _table(spark, root, "labels"))).drop("shares")


def documents_by_benchmark_item(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, as a first look for leaks and near misses."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
