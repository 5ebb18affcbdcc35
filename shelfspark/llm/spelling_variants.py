"""Spelling variants: words one edit apart, found with k-d trees over their letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most one letter more and one letter less. So a tree that splits words by how
often they hold a letter needs to be searched only in the boxes that lie
within these two steps. Words of each length have a tree of their own, and a
word searches the trees of its own length and of the next one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.characters import pieces
from shelfspark.llm.storage import stored

LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")


class Split(NamedTuple):
    """Words holding a letter (by place in LETTERS) at most ``limit`` times are in ``few``, the others in ``many``."""

    letter: int
    limit: int
    few: Split | Box
    many: Split | Box


class Box(NamedTuple):
    """The words of one leaf, dealt by hash into ``parts`` groups numbered from ``first`` on."""

    first: int
    parts: int


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word (``word``, ``n``) occurs in all texts.

    Words are whole runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null texts have no words, and repeated rows count again. Each
    task sends every word once per half million different ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for piece in (p for text in batch.column(0) for p in pieces(text.as_py())):
                total.update(LETTER_RUN.findall(piece.lower().decode()))
                if len(total) > 500_000:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    counted = docs.select(text_col).mapInArrow(count, "word string, n bigint")
    found = counted.filter(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter(F.col("n") >= min_count)


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter (row) stands in each word (column)."""
    place = np.zeros(256, np.int64)
    place[LETTERS] = np.arange(len(LETTERS))
    out = np.empty((len(LETTERS), len(codes)), np.int32)
    for i in range(0, len(codes), 20_000):
        part = place[codes[i : i + 20_000]] + np.arange(len(codes[i : i + 20_000]))[:, None] * len(LETTERS)
        found = np.bincount(part.ravel(), minlength=part.shape[0] * len(LETTERS))
        out[:, i : i + 20_000] = found.reshape(-1, len(LETTERS)).T
    return out


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and limit that halve the words best; None if all words have the same counts."""
    middle = np.median(counts, axis=1).astype(np.int64)
    limits = np.stack([middle - 1, middle])
    off = np.abs((counts <= limits[:, :, None]).mean(2) - 0.5)
    side, letter = np.unravel_index(np.argmin(off), off.shape)
    return (int(letter), int(limits[side, letter])) if off[side, letter] < 0.5 else None


def plant(counts: np.ndarray, words_per_column: float, box_words: int, first: int = 0) -> tuple[Split | Box, int]:
    """A tree for words that each stand for ``words_per_column``, and the next free group number."""
    expected = counts.shape[1] * words_per_column
    split = best_split(counts) if expected > box_words and counts.shape[1] > 1 else None
    if split is None:
        parts = max(1, round(expected / box_words))
        return Box(first, parts), first + parts
    few = counts[split[0]] <= split[1]
    left, after = plant(counts[:, few], words_per_column, box_words, first)
    right, after = plant(counts[:, ~few], words_per_column, box_words, after)
    return Split(*split, left, right), after


def boxes(tree: Split | Box, counts: np.ndarray, more: bool, less: bool) -> Iterator[tuple[Box, np.ndarray]]:
    """The boxes that can hold a partner of each word, and those words' numbers.

    A partner may hold one letter ``more`` and one letter ``less`` than the
    word itself; each crossing of a split uses up one of these steps. A box
    may come several times, with other words each time.
    """
    todo = [(tree, np.arange(counts.shape[1]), more, less)]
    while todo:
        node, words, more, less = todo.pop()
        if not len(words):
            continue
        if isinstance(node, Box):
            yield node, words
            continue
        held = counts[node.letter][words]
        few = held <= node.limit
        todo += [(node.few, words[few], more, less), (node.many, words[~few], more, less)]
        if less:
            todo.append((node.few, words[held == node.limit + 1], more, False))
        if more:
            todo.append((node.many, words[held == node.limit], False, less))


def home(tree: Split | Box, counts: np.ndarray) -> np.ndarray:
    """The first group number of the box that each word itself lies in."""
    out = np.empty(counts.shape[1], np.int64)
    for box, words in boxes(tree, counts, False, False):
        out[words] = box.first
    return out


def one_edit(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows differ by one replaced letter or, where ``longer`` has one letter more, by that letter alone."""
    if longer.shape[1] == other.shape[1]:
        return (longer != other).sum(1) == 1
    start = np.logical_and.accumulate(longer[:, :-1] == other, axis=1).sum(1)
    end = np.logical_and.accumulate((longer[:, 1:] == other)[:, ::-1], axis=1).sum(1)
    return start + end >= other.shape[1]


def halves(codes: np.ndarray, head: int, tail: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``head`` and of the last ``tail`` letters of each word."""
    steps = np.cumprod(np.full(codes.shape[1], 6364136223846793005, np.uint64))
    return codes[:, :head] @ steps[:head], codes[:, codes.shape[1] - tail :] @ steps[:tail]


def near_pairs(points: np.ndarray, seekers: np.ndarray, leaf: int = 40) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all (point, seeker) pairs one edit apart.

    Seekers are as long as the points or one letter shorter. An edit leaves
    the first or the last half of a word as it is, so only pairs that share a
    half are compared letter by letter.
    """
    same, half = points.shape[1] == seekers.shape[1], (points.shape[1] - 1) // 2
    (head, tail), (first_half, last_half) = (halves(x, half, seekers.shape[1] - half) for x in (points, seekers))
    counts = letter_counts(points)
    tree, n = plant(counts, 1, leaf)
    own = home(tree, counts)
    order = np.argsort(own, kind="stable")
    ends = np.searchsorted(own[order], np.arange(n), "right")
    visits: dict[int, list[np.ndarray]] = {}
    for box, words in boxes(tree, letter_counts(seekers), True, same):
        visits.setdefault(box.first, []).append(words)
    for first, parts in visits.items():
        held, words = order[ends[first - 1] if first else 0 : ends[first]], np.concatenate(parts)
        step = max(1, 100_000 // len(held))
        for i in range(0, len(words), step):
            part = words[i : i + step]
            shared = (head[held, None] == first_half[part]) | (tail[held, None] == last_half[part])
            p, s = np.divmod(np.flatnonzero(shared), len(part))
            p, s = held[p], part[s]
            near = one_edit(points[p], seekers[s])
            yield p[near], s[near]


def fit_trees(words: DataFrame, max_sample: int, box_words: int) -> dict[int, Split | Box]:
    """A tree for each length of word, from at most about ``max_sample`` words chosen by hash.

    The sample only decides where the splits lie. Boxes hold about
    ``box_words`` words; every word is searched, whatever the sample held.
    """
    total = words.count()
    share = min(1.0, max_sample / max(total, 1))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    by_length: dict[int, list[str]] = {}
    for r in words.filter(chosen).select("word").toLocalIterator():
        by_length.setdefault(len(r.word), []).append(r.word)
    trees, after = {}, 0
    for length, sample in sorted(by_length.items()):
        trees[length], after = plant(letter_counts(letters(sample)), 1 / share, box_words, after)
    return trees


def spelling_variants(words: DataFrame, max_sample: int = 100_000, box_words: int = 20_000) -> DataFrame:
    """The common spelling that each of ``words`` (``word``, ``n``; each word once) is a variant of.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. Adds ``n_near`` (number of near words), ``form`` (the commonest
    near word, if at least twice as common; ties: the first by character
    codes), ``form_n``, and ``root``: the word at the end of the chain of
    forms, or the word itself. Words consist of the characters that
    ``word_counts`` takes; empty tables give empty results.
    """
    words = stored(words.select("word", "n"))
    trees = fit_trees(words, max_sample, box_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own group, and to all groups that can hold words near it."""
        for batch in batches:
            word = batch.column("word").to_pylist()
            lengths = np.fromiter(map(len, word), np.int64, len(word))
            part = np.fromiter((zlib.crc32(w.encode()) for w in word), np.int64, len(word))
            sent = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(letters([word[i] for i in rows]))
                own = home(trees.get(length, Box(-length, 1)), counts)
                for longer in (0, 1):
                    tree = trees.get(length + longer, Box(-length - longer, 1))
                    for box, seeking in boxes(tree, counts, True, not longer):
                        inside = (own[seeking] == box.first) & (not longer)
                        for k in range(box.parts):
                            mine = inside & (part[rows[seeking]] % box.parts == k)
                            sent.append((np.full(len(seeking), box.first + k), rows[seeking], mine))
            group, rows, mine = map(np.concatenate, zip(*sent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(mine), *batch.take(pa.array(rows)).columns], names=["box", "own", "word", "n"]
            )

    def search(group: pa.Table) -> pa.Table:
        """For each word of a group: how many near words it met there, and the commonest of them."""
        word, n = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
        own, lengths = group["own"].to_numpy(), np.fromiter(map(len, word), np.int64, len(word))
        order = np.lexsort((word.astype(str), -n))
        place = np.empty(len(word), np.int64)
        place[order] = np.arange(len(word))
        met, best = np.zeros(len(word), np.int64), np.full(len(word), len(word))
        points = np.flatnonzero(own)
        held = letters(list(word[points])) if len(points) else None
        for longer in (0, 1) if len(points) else ():
            seekers = np.flatnonzero(lengths == lengths[points[0]] - longer)
            if not len(seekers):
                continue
            for p, s in near_pairs(held, letters(list(word[seekers]))):
                p, s = points[p], seekers[s]
                for mine, other in ((s, p), (p, s))[: 1 + longer]:  # words of one length find each other
                    np.add.at(met, mine, 1)
                    np.minimum.at(best, mine, place[other])
        found = np.flatnonzero(met)
        top = order[best[found]]
        columns = [pa.array(word[found], pa.string()), pa.array(met[found]), pa.array(n[top]), pa.array(word[top], pa.string())]
        return pa.Table.from_arrays(columns, names=["word", "met", "top_n", "top"])

    dealt = words.mapInArrow(deal, "box bigint, own boolean, word string, n bigint")
    met = dealt.groupBy("box").applyInArrow(search, "word string, met bigint, top_n bigint, top string")
    near = met.groupBy("word").agg(
        F.sum("met").alias("n_near"), F.min(F.struct((-F.col("top_n")).alias("less"), "top")).alias("first")
    )
    common = -F.col("first.less") >= 2 * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("first.top")).alias("form"),
            F.when(common, -F.col("first.less")).alias("form_n"),
        )
    )
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame) -> DataFrame:
    """The last form of every word that has one. Each round doubles the steps taken, so few rounds are needed."""
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.filter("next IS NOT NULL").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")
