"""Finding benchmark passages in documents, up to a share of edited characters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.characters import lower_codes, text_codes
from shelfspark.llm.storage import text_slices

Q = 10
SHORT_Q = 5
LEAKS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"
_BASE, _BASE2, _BASE4 = (np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4))
_BREAK = np.uint32(0xFFFFFFFF)


def _squeezed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with one 0 for each run of others between them, and their places."""
    codes = lower_codes(True)[codes]
    places = np.flatnonzero((codes > 0) | (np.append(np.uint32(0), codes[:-1]) > 0))
    return codes[places], places


def _qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` codes from each position on, by doubling: 4 + 1 for 5, 8 + 2 for 10."""
    one = codes.astype(np.uint64)
    two = one[:-1] * _BASE + one[1:]
    four = two[:-2] * _BASE2 + two[2:]
    if q == SHORT_Q:
        mixed = four[:-1] * _BASE + one[4:]
        return (mixed ^ (mixed >> np.uint64(29))) * _BASE
    eight = four[:-4] * _BASE4 + four[4:]
    mixed = eight[:-2] * _BASE2 + two[8:]
    return (mixed ^ (mixed >> np.uint64(29))) * _BASE


class PassageIndex(NamedTuple):
    """All q-grams of a block of benchmark items, sorted by hash, with their item and position."""

    q: int
    ids: list[int | None]
    items: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    filled: np.ndarray


def passage_indexes(items: list[tuple[int | None, str | None]], max_edits: float) -> list[PassageIndex]:
    """Indexes of (id, text) pairs; each text may differ in ``max_edits`` of its characters.

    By the q-gram lemma, a text of m characters with e edits keeps at least
    m - q + 1 - q e of its q-grams. Texts for which that bound would fall below
    a tenth of their q-grams are indexed by shorter ones.
    """
    long, short = [], []
    for item, text in items:
        codes, _ = _squeezed(text_codes(text or ""))
        codes = codes[:-1] if codes.size and not codes[-1] else codes
        if codes.size >= Q:
            enough = int(codes.size * max_edits) <= _most_edits(codes.size, Q)
            (long if enough else short).append((item, codes))
    return [_passage_index(kept, max_edits, q) for kept, q in ((long, Q), (short, SHORT_Q)) if kept or q == Q]


def _most_edits(size: int | np.ndarray, q: int) -> int | np.ndarray:
    """The most edits that leave a text of ``size`` characters a tenth of its q-grams."""
    return 9 * (size - q + 1) // 10 // q


def _passage_index(kept: list[tuple[int | None, np.ndarray]], max_edits: float, q: int) -> PassageIndex:
    grams = [_qgrams(codes, q) for _, codes in kept]
    sizes = np.array([codes.size for _, codes in kept], np.int64)
    budgets = np.minimum((sizes * max_edits).astype(np.int64), _most_edits(sizes, q))
    hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    filled = np.zeros(1 << 22, bool)
    filled[hashes >> np.uint64(42)] = True
    return PassageIndex(
        q,
        [i for i, _ in kept],
        [codes for _, codes in kept],
        budgets,
        np.maximum(1, sizes - q + 1 - q * budgets),
        hashes[order],
        np.repeat(np.arange(len(kept)), [g.size for g in grams])[order],
        np.concatenate([*(np.arange(g.size) for g in grams), np.zeros(0, np.int64)])[order],
        filled,
    )


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Only alignments whose text position runs ``low`` to ``high`` ahead of the
    item position are tried, widened by ``budget`` on both sides.
    """
    ahead = np.arange(low - budget, high + budget + 1)
    padded = np.full(item.size + ahead.size, _BREAK)
    first, last = max(0, ahead[0]), min(text.size, ahead[-1] + item.size)
    if first < last:
        padded[first - ahead[0] : last - ahead[0]] = text[first:last]
    steps = np.arange(ahead.size)
    cost = np.zeros(ahead.size, np.int64)
    for i, code in enumerate(item):
        new = cost + (padded[i : i + ahead.size] != code)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
        if cost.min() > budget:
            return budget + 1, 0
    best = int(np.argmin(cost))
    return int(cost[best]), int(min(text.size, ahead[best] + item.size))


def find_passages(texts: list[str | None], index: PassageIndex) -> list[tuple[int, int, int, int, int]]:
    """The indexed items that ``texts`` hold, as (text number, item number, start, end, edits)."""
    arrays = [text_codes(text or "") for text in texts]
    sizes = np.array([a.size for a in arrays], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.zeros(starts[-1], np.uint32)
    for a, at in zip(arrays, starts):
        joined[at : at + a.size] = a
    codes, places = _squeezed(joined)
    if codes.size < index.q or not index.hashes.size:
        return []
    hashes = _qgrams(codes, index.q)
    at = np.flatnonzero(index.filled[hashes >> np.uint64(42)])
    low = np.searchsorted(index.hashes, hashes[at], "left")
    counts = np.searchsorted(index.hashes, hashes[at], "right") - low
    at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
    if not at.size:
        return []
    entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    at = np.repeat(at, counts)
    owner, ahead = index.owner[entry], at - index.place[entry] + (1 << 20)
    width = index.budgets[owner] + 1
    band = ahead // width  # each shared q-gram counts for its own band and the one before, which overlap
    keys = np.concatenate([(band << 24) + owner, ((band - 1) << 24) + owner])
    keys, shared = np.unique(keys, return_counts=True)
    owner = keys & ((1 << 24) - 1)
    keys = keys[shared >= index.needed[owner]]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for key in keys.tolist():
        number, band = key & ((1 << 24) - 1), key >> 24
        item, budget = index.items[number], int(index.budgets[number])
        low = band * (budget + 1) - (1 << 20)
        middle = min(max(low + budget, 0), codes.size - 1)
        text = int(np.searchsorted(starts, places[min(middle + item.size // 2, codes.size - 1)], "right")) - 1
        first, last = np.searchsorted(places, [starts[text], starts[text + 1]])
        own = codes[first:last]
        edits, end = banded_alignment(item, own, low - first, low - first + 2 * budget + 1, budget)
        if edits <= budget:
            end_at = int(places[first + end - 1] - starts[text]) + 1
            begin = int(places[first + max(0, end - item.size)] - starts[text])
            best[text, number] = min(best.get((text, number), (budget + 1, 0, 0)), (edits, begin, end_at))
    return [(text, number, begin, end, edits) for (text, number), (edits, begin, end) in sorted(best.items())]


def _indexes(benchmark: DataFrame, max_edits: float, block_chars: int) -> Iterator[PassageIndex]:
    """Indexes over blocks of the benchmark of about ``block_chars`` characters each."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        items = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield from passage_indexes([(r.item_id, r.text) for r in items], max_edits)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.08, block_chars: int = 4_000_000
) -> DataFrame:
    """Every benchmark item that a document holds, with up to ``max_edits`` of its characters edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Texts are compared by lower-case letters and digits, with one
    break for whatever stands between them. Returns ``doc_id``, ``item_id``,
    ``start`` and ``end`` of the passage in the text (the start is exact up to
    the edits) and ``edits``. Null and empty texts, and items of fewer than 10
    such characters, match nothing; repeated rows are found each. The benchmark
    is searched for in blocks of bounded size, each in one pass over ``docs``, or
    two if it has short items.
    """
    found = None
    for index in _indexes(benchmark, max_edits, block_chars):

        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000)):
                hits = find_passages(batch.column("text").to_pylist(), index)
                ids = batch.column("doc_id")
                rows = [(ids[t].as_py(), index.ids[i], start, end, edits) for t, i, start, end, edits in hits]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                names = [c.split()[0] for c in LEAKS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, LEAKS)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.08, block_chars: int = 4_000_000
) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, as ``benchmark_leaks`` finds them."""
    for index in _indexes(benchmark, max_edits, block_chars):

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000)):
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in find_passages(batch.column("text").to_pylist(), index)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
