"""Quality rules: fixed limits on repetition and length, then boosted trees over statistics of the text."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.llm.boosted_trees import Trees, fit_trees, tree_scores
from shelfspark.llm.characters import pieces
from shelfspark.llm.storage import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = [ord(c) for c in "#*$%&|<>"]

#: Further statistics, and whether more of one may only raise (1) or only lower (-1) the quality score.
SHARES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "same_as_last_share": -1,
    "commonest_share": 0,
    "distinct_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "mark_share": 0,
    "words_per_line": 0,
}


def _sum_windows(flags: np.ndarray, size: int) -> int:
    """How many places are covered by windows of ``size`` that start where ``flags`` is set."""
    edges = np.zeros(len(flags) + size, np.int64)
    edges[: len(flags)] += flags
    edges[size:] -= flags
    return int((np.cumsum(edges) > 0).sum())


def repeated_words(words: np.ndarray, size: int = 8) -> int:
    """Words (given as numbers) in runs of ``size`` that occur at least twice, the first occurrence included.

    Runs are numbered by pairs of their halves, so equal numbers mean equal
    words. ``size`` is a power of two.
    """
    runs, length, counts = words, 1, None
    while length < size and len(runs) > length:
        pairs = runs[:-length] * (int(runs.max()) + 1) + runs[length:]
        _, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        length *= 2
        if counts.max() < 2:
            return 0
    return _sum_windows(counts[runs] > 1, size) if length == size else 0


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The values of COUNTS and SHARES for a whole text; all zero without words."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    held, chars = [], np.zeros(256, np.int64)
    for piece in pieces(text):
        held.append(np.fromiter(map(numbers.__getitem__, piece.split()), np.int64))
        chars += np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
    words = np.concatenate(held) if held else np.zeros(0, np.int64)
    if not len(words):
        return [0] * len(COUNTS), [0.0] * len(SHARES)
    seen, lines, repeated = set(), 0, 0
    for line in io.BytesIO((text or "").encode()):
        if line.strip():
            line = line.rstrip(b"\n")
            lines, repeated = lines + 1, repeated + (line in seen)
            seen.add(line)
    n, word_chars = len(words), int(chars.sum() - chars[0x80:0xC0].sum() - chars[[32, *range(9, 14)]].sum())
    symbols, again = int(chars[SYMBOLS].sum()), repeated_words(words)
    digits, upper, lower = (int(chars[ord(a) : ord(b) + 1].sum()) for a, b in ("09", "AZ", "az"))
    marks = int(chars[33:128].sum()) - digits - upper - lower
    shares = [np.log(n), word_chars / n, symbols / n, repeated / lines, again / n, (words[1:] == words[:-1]).mean() if n > 1 else 0.0]
    shares += [np.bincount(words).max() / n, len(numbers) / n, *(x / word_chars for x in (upper, digits, marks)), n / lines]
    return [n, word_chars, symbols, repeated, again], [float(x) for x in shares]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the statistics of each whole text.

    Words are runs of anything but ASCII white space. Adds the numbers of
    words, of code points in words, of the symbols ``#*$%&|<>``, of lines
    (with a word) equal to an earlier line, of words in repeated runs of
    eight, and ``shares``, the values of SHARES. Null and empty texts have
    zeros. Columns of these names are replaced.
    """
    columns = [c for c in docs.columns if c not in (text_col, *COUNTS, "shares")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text.as_py()) for text in batch.column(text_col)]
            counts = [pa.array([f[0][i] for f in found], pa.int64()) for i in range(len(COUNTS))]
            shares = pa.array([f[1] for f in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *counts, shares], names=[*columns, *COUNTS, "shares"])

    added = [*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("shares", T.ArrayType(T.DoubleType()))]
    kept = [f for f in docs.schema.fields if f.name in columns]
    return docs.select(*columns, text_col).mapInArrow(read, T.StructType([*kept, *added]))


def fit_quality(
    counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 20_000
) -> Trees | None:
    """Learn from ``labels`` (0 or 1 per document) which statistics good texts have; None without a label.

    Fitted on about ``max_rows`` different (statistics, label) pairs at most,
    chosen by hash, so copies of one text count once. Rows with a null id or label
    teach nothing; a document with several labels teaches each.
    """
    known = labels.select(id_col, F.col(label_col).cast("double").alias("label")).filter("label IS NOT NULL")
    rows = stored(
        counted.filter("n_words > 0").select(id_col, "shares").join(known, id_col).select("shares", "label").distinct()
    )
    share = min(1.0, max_rows / max(rows.count(), 1))
    chosen = F.pmod(F.xxhash64("shares", "label"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = sorted(rows.filter(chosen).collect())
    if not sample:
        return None
    return fit_trees(np.array([r.shares for r in sample]), np.array([r.label for r in sample]), np.array([*SHARES.values()]))


def with_verdict(counted: DataFrame, model: Trees | None, least: float = 0.5) -> DataFrame:
    """``counted`` with ``base_failed``, ``quality`` and ``kept``.

    A text fails the base rules with under 20 words, or with over 30% of its
    words in repeated runs of eight. Others are kept if their score
    ``quality`` (0 to 1) is ``least`` or more. Without a model, quality is
    null and the base rules decide alone.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    if model is None:
        return judged.withColumn("quality", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))

    @F.pandas_udf("double")
    def score(shares: pd.Series) -> pd.Series:
        return pd.Series(tree_scores(model, np.array(shares.tolist()).reshape(-1, len(SHARES))))

    return judged.withColumn("quality", score("shares")).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
