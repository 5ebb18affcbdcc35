"""Language identification: cosine similarity to a few clustered n-gram centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfspark.llm.characters import lower_codes, text_codes
from shelfspark.llm.storage import stored, text_slices

FEATURES = 8192
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Unit centroids (one row each), their languages, the least similarity each language's texts had, and feature weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the text's letter pairs and triples, word edges included; None without any letter."""
    codes = lower_codes(False)[text_codes(f" {text or ''} ")]
    codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]  # runs of other characters are one word edge
    if not codes.size:
        return None
    codes = np.concatenate([np.zeros(1, np.uint32), codes]) * np.uint32(2654435761)
    pairs = (codes[:-1] >> 3) ^ codes[1:]
    triples = (pairs[:-1] * np.uint32(2246822519) >> 5) ^ codes[2:]
    hashed = np.concatenate([pairs, triples]) * np.uint32(3266489917) >> 19
    return np.bincount(hashed, minlength=FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _feature_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies of all features over all texts; each task sends one row per feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                if (counts := ngram_counts(text.as_py())) is not None:
                    found += counts > 0
                    total += 1
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, FEATURES), "texts": np.append(total, found)})

    counted = texts.select("text").mapInArrow(count, "feature bigint, texts bigint")
    rows = counted.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    found = {r.feature: r.texts for r in rows}
    return np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(FEATURES)]))) + 1


def _clustered(rows: np.ndarray, clusters: int) -> tuple[np.ndarray, float]:
    """Centroids of unit ``rows`` by cosine, and the least similarity of a row to its nearest one."""
    picked = [_unit(rows.mean(0))]
    while len(picked) < min(clusters, len(rows)):
        picked.append(rows[np.argmin(np.max(rows @ np.array(picked).T, axis=1))])
    centroids = np.array(picked)
    for _ in range(15):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        centroids = _unit(
            np.array([rows[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        )
    return centroids, float((rows @ centroids.T).max(axis=1).min())


def fit_languages(labelled: DataFrame, clusters: int = 4, max_per_language: int = 1000) -> LanguageModel:
    """Learn centroids from ``labelled`` (``text``, ``lang``).

    Feature weights come from all rows; the centroids of a language from
    ``max_per_language`` different texts, chosen by hash, or all that it has.
    Rows without a language, and texts without a letter, teach nothing.
    """
    texts = labelled.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    weights = _feature_weights(texts)
    different = texts.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = stored(different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    sample = (
        texts.join(sizes, "lang")
        .withColumn("place", share)
        .filter(F.col("place") < 4 * max_per_language / F.col("n"))
        .select("lang", "text", "place")
        .distinct()
        .withColumn("nth", nth)
        .filter(F.col("nth") <= max_per_language)
    )

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(ngram_counts, rows["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, least = _clustered(_unit(np.log1p(np.array(counts, np.float32)) * weights), clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centroids), "least": least})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<double>, least double").collect()
    found.sort(key=lambda r: (r.lang, r.centroid))
    centroids = np.array([r.centroid for r in found]).reshape(-1, FEATURES)
    return LanguageModel([r.lang for r in found], centroids, np.array([r.least for r in found]), weights)


def with_language(docs: DataFrame, model: LanguageModel, tolerance: float = 0.5) -> DataFrame:
    """``docs`` with the language of each whole ``text``.

    Adds ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and
    ``lang_rejected``: the text is farther from its nearest centroid than
    all texts that taught that language, by more than ``tolerance`` allows.
    Null texts and texts without a letter are ``und`` with score 0, and
    rejected. Columns of these names are replaced; all others stay.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_rejected")]
    names = np.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                if len(names) > 1 and (counts := ngram_counts(text.as_py())) is not None:
                    near = model.centroids @ _unit(np.log1p(counts) * model.weights)
                    best[i] = np.argmax(near)
                    score[i] = min(max(near[best[i]], 0.0), 1.0)
            rejected = score < tolerance * np.append(model.least, 2 / tolerance)[best]
            added = [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *added], names=[*columns, "lang_pred", "score", "lang_rejected"]
            )

    rows = docs.select(*columns)
    kinds = (("lang_pred", T.StringType()), ("score", T.DoubleType()), ("lang_rejected", T.BooleanType()))
    return rows.mapInArrow(predict, T.StructType([*rows.schema.fields, *(T.StructField(*k) for k in kinds)]))
