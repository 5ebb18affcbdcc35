"""Removal of passages that occur more than once in a corpus, exact to the byte.

A suffix sort of the whole corpus would carry every suffix through several
sorts. Passages of a fixed least length need less: as in induced sorting, a
sparse sample of suffixes stands for all others. The sample is chosen by
content, the smallest hash in each window, so equal windows hold equal samples
at equal places. Spark groups the samples by content on disk; samples met once
settle all windows around them, and samples with equal surroundings do too. The
windows around the rest go through the same steps in smaller blocks, down to
single windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored, text_slices

SAMPLE = 50  # bytes of text that a sample's hash covers
BLOCK = 16  # neighbouring windows compared together before single ones
PIECE = 4_000_000  # bytes hashed at once; places within fit 24 bits
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)
SAMPLES = "row_key bigint, place bigint, first int, last int, sample bigint, around bigint"


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretches of a byte string, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << int(data.size + 1).bit_length()
        terms = _BYTES[data] * _powers(_BASE, size)[: data.size]
        self.sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        self.back = _powers(_INVERSE, size)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Of every stretch of ``length`` bytes, by its start."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.back[: self.sums.size - length])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    count = values.size - width + 1
    padded = np.append(values, np.full(-values.size % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts in pieces: their bytes, the text numbers, where each begins here, and its offset in the text.

    A longer text goes through several pieces that overlap by one byte less than a window.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[at : at + PIECE + length - 1]
            if size + len(part) > 2 * PIECE:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((number, at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers, offsets, data = zip(*parts)
    starts = np.cumsum([0, *map(len, data)])
    return np.frombuffer(b"".join(data), np.uint8), np.array(numbers), starts, np.array(offsets)


def sampled_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """The sampled places of all windows of ``length`` bytes in ``texts``.

    Returns columns: text number, place of the sample, the first and the last
    window that it stands for (as bytes before the place), the hash of the
    sample, and that of everything these windows cover.
    """
    found = []
    for data, numbers, starts, offsets in _pieces(texts, length):
        if data.size < length:
            continue
        hashes = _Hashes(data)
        grams = hashes.all(SAMPLE)
        places = np.arange(grams.size, dtype=np.uint64)
        least = _sliding_least((grams & ~np.uint64(0xFFFFFF)) | places, length - SAMPLE + 1)
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        inside = np.zeros(data.size + 1, np.int32)
        np.add.at(inside, starts[:-1], 1)
        np.add.at(inside, np.maximum(starts[:-1], starts[1:] - length + 1), -1)
        inside = np.append(np.cumsum(inside)[: place.size] > 0, False)
        place = np.append(place, -1)
        changed = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]))
        begins = np.flatnonzero(changed)
        begins, ends = begins[:-1], begins[1:] - 1
        begins, ends = begins[inside[begins]], ends[inside[begins]]
        at = place[begins]
        text = np.searchsorted(starts, begins, "right") - 1
        around = hashes.between(begins, ends + length) ^ _mixed(((at - begins) * 512 + at - ends + 1).astype(np.uint64))
        in_text = at - starts[text] + offsets[text]
        found.append([numbers[text], in_text, at - begins, at - ends, _mixed(grams[at]), around])
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 6


def _samples(rows: DataFrame, length: int) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SAMPLES.split(", ")]
        for batch in (part for whole in batches for part in text_slices(whole, "bytes", 2_000_000)):
            text, place, first, last, sample, around = sampled_windows(batch.column("bytes").to_pylist(), length)
            keys = batch.column("row_key").to_numpy()[text.astype(np.int64)]
            columns = [keys, place, first.astype(np.int32), last.astype(np.int32)]
            columns += [sample.astype(np.uint64).view(np.int64), around.astype(np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return rows.filter(F.octet_length("bytes") >= length).mapInArrow(sample, SAMPLES)


def _smaller_blocks(texts: DataFrame, length: int, block: int) -> DataFrame:
    """Splits the windows of the marks in ``texts`` into blocks of ``block`` neighbours.

    A block's sample is what all its windows share, so it can't repeat where
    no window does; what they cover together decides as before.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "bytes", 2_000_000)):
            for key, data, marks in zip(*(batch.column(c) for c in ("row_key", "bytes", "marks"))):
                marks = [m for m in marks.as_py() if m["compare"]]
                if not marks:
                    continue
                columns = (np.array([m[c] for m in marks], np.int64) for c in ("place", "first", "last", "sample"))
                place, first, last, sample = columns
                counts = first // block - last // block + 1
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                place, first, last, sample, number = (
                    np.repeat(x, counts) for x in (place, first, last, sample, last // block)
                )
                low = (number + nth) * block
                first, last = np.minimum(first, low + block - 1), np.maximum(last, low)
                hashes = _Hashes(np.frombuffer(data.as_py(), np.uint8))
                shared = hashes.between(place - low, place - low - block + 1 + length)
                around = hashes.between(place - first, place - last + length)
                shared = _mixed(shared + sample.view(np.uint64) * np.uint64(_INVERSE) + low.astype(np.uint64))
                around ^= _mixed((first * 512 + last + 1).astype(np.uint64))
                out = [np.full(place.size, key.as_py()), place, first.astype(np.int32), last.astype(np.int32)]
                out += [shared.view(np.int64), around.view(np.int64)]
                names = [c.split()[0] for c in SAMPLES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=names)

    return texts.mapInArrow(split, SAMPLES)


def _settled(samples: DataFrame) -> DataFrame:
    """The samples that occur again: ``whole`` if with equal surroundings, ``compare`` if others differ.

    Of samples with equal surroundings one is enough for the comparison.
    """
    again = samples.groupBy("sample").agg(F.count(F.lit(1)).alias("met")).filter("met > 1").select("sample")
    again = stored(samples.join(stored(again).hint("merge"), "sample"))
    kinds = stored(
        again.groupBy("sample", "around").agg(
            F.count(F.lit(1)).alias("equal"), F.min(F.struct("row_key", "place")).alias("one")
        )
    )
    mixed = kinds.groupBy("sample").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    compare = F.col("mixed") & (F.struct("row_key", "place") == F.col("one"))
    return stored(
        again.join(kinds.join(mixed, "sample"), ["sample", "around"])
        .select("row_key", "place", "first", "last", "sample", (F.col("equal") > 1).alias("whole"), compare.alias("compare"))
        .filter("whole OR compare")
    )


def _with_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """``texts`` that have marks, with all of theirs; a text has fewer marks than bytes."""
    listed = marks.groupBy("row_key").agg(
        F.collect_list(F.struct("place", "first", "last", "sample", "whole", "compare")).alias("marks")
    )
    return texts.join(stored(listed).hint("merge"), "row_key")


def row_key() -> Column:
    """What tells the rows of a table with ``doc_id`` and ``text`` apart; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def shortened_texts(docs: DataFrame, length: int = 200) -> DataFrame:
    """The texts that lose bytes when every repeated string of ``length`` bytes goes, and what is left of them.

    ``docs`` has ``doc_id`` and ``text``. Texts are UTF-8 bytes, null is empty,
    and no string crosses texts. All places of a repeated string go, the first
    included; overlaps count, and the strings are judged on the texts as
    given. ``length`` is 100 to 250.

    Returns ``row_key``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes; equal rows of ``docs``
    have one row here. Texts without a repeated string have none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", row_key().alias("row_key"), text.cast("binary").alias("bytes"))
    marks = _settled(_samples(rows.select("row_key", "bytes"), length))
    marked = stored(_with_marks(rows, marks))
    blocks = _settled(_smaller_blocks(marked.select("row_key", "bytes", "marks"), length, BLOCK))
    open_texts = _with_marks(marked.select("row_key", "bytes"), blocks.filter("compare"))
    windows = _settled(_smaller_blocks(stored(open_texts), length, 1))
    covered = (
        blocks.unionByName(windows)
        .filter("whole")
        .groupBy("row_key")
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("place") - F.col("first")).alias("start"),
                    (F.col("place") - F.col("last") + length).alias("end"),
                )
            ).alias("covered")
        )
    )
    schema = "row_key bigint, doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    names = ["row_key", "doc_id", "bytes", "marks", "covered"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "bytes")):
            out = []
            for key, doc, data, marks, spans in zip(*(batch.column(c) for c in names)):
                data = data.as_py()
                edges = np.zeros(len(data) + 1, np.int64)
                bounds = [(x["start"], x["end"]) for x in spans.as_py() or []]
                whole = (m for m in marks.as_py() or [] if m["whole"])
                bounds += [(m["place"] - m["first"], m["place"] - m["last"] + length) for m in whole]
                if bounds:
                    starts, ends = np.array(bounds).T
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, ends, -1)
                removed = np.cumsum(edges)[:-1] > 0
                runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                out.append((key.as_py(), doc.as_py(), len(data), int(removed.sum()), runs, kept))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    cuts = marked.join(stored(covered), "row_key", "left").select(*names).mapInArrow(cut, schema)
    return cuts.filter("n_removed > 0").dropDuplicates(["row_key"])
