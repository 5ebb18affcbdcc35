"""Ranked lexical search: the documents that score highest for each of a set of texts.

Documents are indexed in segments. Within a segment every term has a list of
documents by falling score, and lists are read only as far as needed: each
document met is scored at once by direct access to the other lists, which also
tells its places there. As every place up to a list's best position has then
been seen, no other document can score more than the sum of what stands at
these positions, and the search ends when that sum is below the kth score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.characters import pieces
from shelfspark.llm.storage import stored

#: ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
NO_ID = np.iinfo(np.int64).max


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in parts."""
    return (piece.translate(TERM_BYTES).split() for piece in pieces(text))


class Segment(NamedTuple):
    """Postings of some documents, sorted by term and document, and each term's postings by falling score."""

    ids: np.ndarray
    starts: np.ndarray  # by term: where its postings begin; one more for the end
    docs: np.ndarray
    scores: np.ndarray
    ranked: np.ndarray  # postings by term and falling score
    places: np.ndarray  # by posting: its place in the term's ranking


def build_segment(
    ids: np.ndarray, lengths: np.ndarray, held: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, mean: tuple[int, int]
) -> Segment:
    """Index documents of which each has ``lengths`` terms in all and ``held`` postings in a row.

    A posting scores ``w * (10^9 tf div (1000 tf + 20 m))`` with the document's
    ``m = 50 + 50 n N div L``; ``mean`` holds N and L.
    """
    docs = np.repeat(np.arange(len(ids)), held)
    order = np.argsort(terms, kind="stable")
    docs, terms, counts = docs[order], terms[order], counts[order]
    m = 50 + 50 * lengths * mean[0] // max(mean[1], 1)
    scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[docs]))
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    ranked = np.lexsort((-scores, terms))
    places = np.empty(len(ranked), np.int64)
    places[ranked] = np.arange(len(ranked)) - starts[terms]
    return Segment(ids, starts, docs, scores, ranked, places)


def best_documents(index: Segment, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Scores and documents of the segment's ``k`` best for ``terms``, equal scores by id, none below ``floor``."""
    begin, size = index.starts[terms], index.starts[terms + 1] - index.starts[terms]
    begin, size = begin[size > 0], size[size > 0]
    seen = [np.zeros(n + 1, bool) for n in size]  # the last stands for the end of the list and stays unseen
    best, known = np.zeros(len(size), np.int64), np.zeros(len(index.ids), bool)
    scores, docs, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 4 * k
    while len(size):
        bound = sum(int(index.scores[index.ranked[b + p]]) for b, p, n in zip(begin, best, size) if p < n)
        if not bound or bound < floor or (len(scores) >= k and bound < scores[-1]):
            break
        met = np.unique(np.concatenate([index.docs[index.ranked[b + p : b + min(p + step, n)]] for b, p, n in zip(begin, best, size)]))
        met = met[~known[met]]
        known[met] = True
        total = np.zeros(len(met), np.int64)
        for i, (b, n) in enumerate(zip(begin, size)):  # direct access
            at = b + np.searchsorted(index.docs[b : b + n], met)
            here = np.flatnonzero((at < b + n) & (index.docs[np.minimum(at, b + n - 1)] == met))
            total[here] += index.scores[at[here]]
            seen[i][index.places[at[here]]] = True
            best[i] += np.argmin(seen[i][best[i] :])
        scores, docs = np.concatenate([scores, total]), np.concatenate([docs, met])
        order = np.lexsort((index.ids[docs], -scores))[:k]
        scores, docs, step = scores[order], docs[order], 2 * step
    return scores[scores > 0], docs[scores > 0]


def _search_block(docs: DataFrame, items: list, k: int, segment_postings: int) -> DataFrame:
    """The best documents of ``items``, a list of (item id, text) rows whose terms every task holds."""
    numbers: dict[bytes, int] = {}
    wanted = []
    for _, text in items:
        found = {t for part in text_terms(text) for t in part}
        wanted.append(np.array([numbers.setdefault(t, len(numbers)) for t in sorted(found)], np.int64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, counts = 0, Counter()
                for part in text_terms(text.as_py()):
                    n += len(part)
                    counts.update(filter(numbers.__contains__, part))
                rows.append((n, [numbers[t] for t in counts], list(counts.values())))
            n, terms, counts = map(list, zip(*rows)) if rows else ([], [], [])
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    read_docs = stored(docs.mapInArrow(read, "id bigint, n bigint, terms array<int>, counts array<int>").filter("n > 0"))
    n_docs, n_terms = read_docs.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(numbers), np.int64)
    for r in read_docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[r["term"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of all documents of the task, segment by segment."""
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        waiting: list[pa.RecordBatch] = []

        def settle() -> None:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            ids = rows["id"].fill_null(NO_ID).to_numpy()
            terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
            held = terms.value_lengths().to_numpy()
            lists = (terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
            index = build_segment(ids, rows["n"].to_numpy(), held, *lists, weights, (n_docs, n_terms))
            for i, asked in enumerate(wanted):
                scores, found = top[i]
                more, at = best_documents(index, asked, k, int(scores[-1]) if len(scores) == k else 0)
                scores, found = np.concatenate([scores, more]), np.concatenate([found, ids[at]])
                order = np.lexsort((found, -scores))[:k]
                top[i] = scores[order], found[order]

        postings = 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > segment_postings:
                settle()
                waiting, postings = [], 0
        if waiting:
            settle()
        for i, (scores, found) in enumerate(top):
            ids = pa.array(found, mask=found == NO_ID)
            yield pa.RecordBatch.from_pydict({"item": pa.array(np.full(len(scores), i)), "doc_id": ids, "score": scores})

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = read_docs.mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(items)], "item bigint, item_id bigint")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    items_at_once: int = 10_000,
    segment_postings: int = 4_000_000,
) -> DataFrame:
    """The ``k`` documents of highest score for the text of each row of ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by ascending id, null ids last. Terms are runs of ASCII
    letters, digits and all characters beyond ASCII, with only A-Z
    lower-cased. Null and empty texts have no terms: such documents are never
    found and don't count, such items have no rows. Repeated documents are
    ranked each, repeated items answered each. Other columns are ignored.

    Items are searched in blocks of about ``items_at_once``, each with one
    pass over all texts, so what a task holds doesn't grow with their number.
    """
    docs = docs.select(F.col(id_col).cast("bigint"), text_col)
    asked = stored(items.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text")))
    blocks = max(1, -(-asked.count() // items_at_once))
    found = None
    for i in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        part = _search_block(docs, rows, k, segment_postings)
        found = part if found is None else found.unionByName(part)
    return found
