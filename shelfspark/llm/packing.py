"""Packing of token sequences into training sequences of a fixed capacity."""

from __future__ import annotations

import functools
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored, text_slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
#: Ranks of equal lengths stay below this power of two, so (length, rank) fits one integer.
RANK_BITS = 44


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word-level BPE file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, from a cache of encoded words.

    Holds for tokenizers that drop white space and never join a letter with
    punctuation: there the ids of a text are the ids of its words in order. A
    corpus repeats its words, so most are encoded once. The cache has two
    generations of ``cached`` words; words in use move to the younger one
    before the older one goes.
    """

    MARK = re.compile("(?<=[a-z])([.,]) ")

    def __init__(self, tokenizer: str, cached: int = 300_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.cached = Tokenizer.from_str(tokenizer), cached
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        parts = [self.MARK.sub(r" \1 ", text.replace("\n", " ")).split(" ") for text in texts]
        new = set().union(*parts).difference(self.words)
        for word in new & self.older.keys():
            self.words[word] = self.older[word]
        unseen = list(new.difference(self.older))
        for at in range(0, len(unseen), 500):
            self._encode(unseen[at : at + 500])
        out = [b"".join([self.words[w] for w in words]) for words in parts]
        if len(self.words) > self.cached:
            self.older, self.words = self.words, {"": b""}
        return out

    def _encode(self, words: list[str]) -> None:
        """Encode ``words`` in one call; the tokens' positions tell them apart."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.asarray(encoded.ids, "<u4").tobytes()
        starts = np.asarray(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
        cuts = 4 * np.searchsorted(starts, np.cumsum([len(w) + 1 for w in words]))
        at = 0
        for word, end in zip(words, cuts.tolist()):
            self.words[word] = ids[at:end]
            at = end


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(tokenizer)


def tokenized_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """The token ids of every document, ended by ``end_id`` and cut only where longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (unsigned little-endian
    32-bit). A null or empty text is the end id alone; repeated rows are
    documents of their own. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    rules = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = word_encoder(rules), np.asarray([end_id], "<u4").tobytes(), 4 * capacity
        for batch in (part for whole in batches for part in text_slices(whole, "text", 2_000_000)):
            rows = []
            texts = encoder([text or "" for text in batch.column("text").to_pylist()])
            for doc, ids in zip(batch.column("doc_id").to_pylist(), (ids + end for ids in texts)):
                rows += [
                    (doc, i, at // 4, len(ids[at : at + size]) // 4, ids[at : at + size])
                    for i, at in enumerate(range(0, len(ids), size))
                ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are of each.

    Pieces above a third of the capacity go first, largest first, each with the
    largest other one that fits, so at most two share a sequence. The others
    follow from the largest on, each into the smallest gap that holds it, or a
    new sequence. Equal lengths and equal gaps are handled together, so the
    work depends on the number of lengths, not of pieces.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset): the pieces of that length from that rank on fill one sequence
    after another.
    """
    left = {n: c for n, c in counts.items() if c}
    done: dict[int, int] = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []  # gaps with sequences, ascending
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, done[length], sequence, each, offset))
        done[length] += count
        left[length] -= count

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        fits = large[: bisect_right(large, capacity - a)]
        if fits and fits[-1] == a and left[a] == 1:
            fits.pop()
        if not fits:
            count = left[a]
            put(a, count, opened, 1, 0)
            leave(capacity - a, opened, count)
        elif fits[-1] == a:
            count = left[a] // 2
            put(a, 2 * count, opened, 2, 0)
            leave(capacity - 2 * a, opened, count)
        else:
            b = fits[-1]
            count = min(left[a], left[b])
            put(a, count, opened, 1, 0)
            put(b, count, opened, 1, a)
            leave(capacity - a - b, opened, count)
            if not left[b]:
                large.remove(b)
        opened += count
        if not left[a]:
            large.remove(a)

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, free = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, free = capacity, opened, -(-left[length] // (capacity // length))
                opened += free
            each = min(gap // length, left[length])
            used = min(free, left[length] // each)
            put(length, used * each, first, each, capacity - gap)
            leave(gap - each * length, first, used)
            leave(gap, first + used, free - used)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the sequence and the offset at which each is packed.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    further columns stay, and existing ``sequence_id`` and ``offset`` are
    replaced. Only the number of pieces of each length, at most ``capacity``
    rows, reaches the driver. Pieces of one length are ranked in hashed
    buckets whose number grows with the table, so no length is sorted in one
    task, and further columns (token ids) wait aside meanwhile. An empty table stays empty.
    """
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    buckets = max(256, pieces.count() // 50_000)
    keyed = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(buckets)).alias("bucket"))
    sizes = stored(keyed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("size")))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("size").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    starts = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(starts, (length << RANK_BITS) + rank, "right") - 1]
            sequence, place = np.divmod(rank - row[:, 1], row[:, 3])
            out = [batch.column("_row"), pa.array(row[:, 2] + sequence), pa.array(row[:, 4] + place * length)]
            yield pa.RecordBatch.from_arrays(out, names=["_row", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("length", "bucket").orderBy("_row")
    earlier = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    ranked = keyed.withColumn("nth", F.row_number().over(within)).join(earlier, ["length", "bucket"])
    ranked = ranked.select("_row", "length", (F.col("earlier") + F.col("nth") - 1).alias("rank"))
    places = ranked.mapInArrow(place, "_row bigint, sequence_id bigint, offset bigint")
    return pieces.join(places, "_row").drop("_row")
