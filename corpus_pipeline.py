"""From crawled documents to packed training sequences, in five stages.

Each stage takes (session, documents, folder holding the stored tables) and
returns the documents it keeps with all their columns; the last returns token
pieces and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.decontamination import without_leaks
from shelfspark.llm.language_id import fit_languages, with_language
from shelfspark.llm.line_dedup import drop_boilerplate
from shelfspark.llm.near_duplicates import without_near_duplicates
from shelfspark.llm.packing import packed, tokenized_pieces
from shelfspark.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps texts that are close to a language of the labelled ones."""
    found = with_language(docs, fit_languages(docs))
    return found.filter("NOT lang_rejected").select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps all documents, without the lines that over 1% of their source's documents repeat."""
    return drop_boilerplate(docs).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4,096."""
    return packed(tokenized_pieces(docs))


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", remove_boilerplate),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
