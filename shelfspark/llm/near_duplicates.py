"""Near-duplicate texts: a MinHash LSH forest finds candidates, exact Jaccard similarity decides."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.characters import lower_codes, text_codes
from shelfspark.llm.components import component_roots
from shelfspark.llm.storage import stored, text_slices

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, where each text's hashes start, and a hash of each text's words.

    Words are runs of letters and digits in lower case. A text of one to four
    words has one shingle, all of them; a text without a word has none, and 0
    as its hash.
    """
    arrays = [text_codes(text or "") for text in texts]
    ends = np.cumsum([a.size + 1 for a in arrays])
    codes = np.zeros(ends[-1], np.uint64)
    for a, end in zip(arrays, ends):
        codes[end - 1 - a.size : end - 1] = lower_codes(True)[a]
    size = 1 << int(codes.size).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(codes * _powers(_BASE, size)[: codes.size], dtype=np.uint64))
    inside = np.concatenate([[False], codes > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    words = _mixed((sums[last] - sums[first]) * _powers(_INVERSE, size)[first])

    counts = np.diff(np.searchsorted(first, np.append(0, ends)))
    starts = np.cumsum(counts) - counts
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    runs = np.zeros(words.size, np.uint64)
    for i in range(WORDS):
        alive = np.arange(words.size) + i < np.repeat(starts + counts, counts)
        runs = runs * np.uint64(_BASE) + np.where(alive, padded[i : i + words.size], np.uint64(0))
    found = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    runs = _mixed(runs[np.arange(words.size) - np.repeat(starts, counts) < np.repeat(found, counts)])
    at = np.cumsum(found) - found
    place = np.arange(words.size) - np.repeat(starts, counts)
    weighted = np.append(np.uint64(0), np.cumsum(_mixed(words + place.astype(np.uint64) * np.uint64(_INVERSE)), dtype=np.uint64))
    whole = np.where(counts > 0, _mixed(weighted[starts + counts] - weighted[starts] + counts.astype(np.uint64)), np.uint64(0))
    return runs, np.append(at, runs.size), whole


def shorter_prefix(similarity: float, trees: int, length: int, recall: float) -> int:
    """The longest prefix, ``length`` at most, that ``recall`` of the pairs at ``similarity`` share in some tree."""
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _signature_values(hashes: np.ndarray, starts: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """MinHash values of 16 bits by text, tree and place; texts need one shingle at least."""
    random = np.random.default_rng(7)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    values = np.zeros((starts.size - 1, trees * depth), ">u2")
    for i in range(trees * depth):
        salt, factor = random.integers(1 << 32, size=2, dtype=np.uint32)
        least = np.minimum.reduceat((short ^ salt) * (factor | np.uint32(1)), starts[:-1])
        values[:, i] = _mixed(least.astype(np.uint64)) >> np.uint64(48)
    return values


def _signatures(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """Per row: its id, a key of the row, a hash of its words, and its signature, tree after tree."""
    schema = "id bigint, row_key bigint, words bigint, signature binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000)):
            hashes, starts, whole = shingles(batch.column("text").to_pylist())
            some = np.flatnonzero(whole)
            signatures = np.full(whole.size, None, object)
            if some.size:
                values = _signature_values(hashes, np.append(starts[some], hashes.size), trees, depth)
                signatures[some] = [row.tobytes() for row in values]
            columns = [
                batch.column("id"),
                batch.column("row_key"),
                pa.array(whole.view(np.int64), mask=whole == 0),
                pa.array(signatures, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "row_key", "words", "signature"])

    return docs.mapInArrow(sign, schema)


def _meetings(signatures: np.ndarray, length: int) -> np.ndarray:
    """For every two texts and each tree, whether their signatures start with the same ``length`` values."""
    cut = np.where(np.arange(signatures.shape[2]) < length, signatures, 0)
    return np.stack([(cut[:, None, :, i] == cut[None, :, :, i]) for i in range(length)]).all(axis=0)


def _cell_links(
    texts: list[str], met: np.ndarray, left: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one cell: each text's number of new links, its component's first text, its least similar new link.

    Pairs that ``met`` in another cell are no new links. If some texts are not
    ``left``, only pairs of a left and another text count.
    """
    hashes, starts, _ = shingles(texts)
    who = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((who, hashes))
    hashes, who = hashes[order], who[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (who[1:] != who[:-1]))
    hashes, who = hashes[new], who[new]
    sizes = np.bincount(who, minlength=len(texts))
    begins = np.append(True, hashes[1:] != hashes[:-1])
    shared = np.diff(np.append(np.flatnonzero(begins), hashes.size)) > 1
    group = np.cumsum(begins) - 1
    who, column = who[shared[group]], (np.cumsum(shared) - 1)[group[shared[group]]]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(texts), 4096), np.float32)
        held[who[a:b], column[a:b] - low] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= threshold * union - 1e-6
    np.fill_diagonal(linked, False)
    if not left.all():
        linked &= left[:, None] != left[None, :]
    fresh = linked & ~met
    least_similar = np.where(fresh, common / np.maximum(union, 1), 1).min(axis=1)
    root = np.arange(len(texts))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(texts)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return fresh.sum(axis=1), root, least_similar
        root = least


def _links(members: DataFrame, trees: int, length: int, before: int | None, threshold: float) -> DataFrame:
    """Compares the texts of each cell; one row per text and cell, however many links it has.

    ``similarity`` is that of its least similar new link, 1 without any. Pairs
    that share ``before`` values were compared earlier.
    """
    schema = "words bigint, root bigint, links bigint, similarity double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(cell: dict[int, dict]) -> pa.RecordBatch:
            rows = list(cell.values())
            signatures = np.frombuffer(b"".join(r["signature"] for r in rows), ">u2").reshape(len(rows), trees, -1)
            met = _meetings(signatures[:, : rows[0]["tree"]], length).any(axis=2)
            if before:
                met |= _meetings(signatures, before).any(axis=2)
            left = np.array([r["part"] == r["i"] for r in rows])
            links, root, similarity = _cell_links([r["text"] for r in rows], met, left, threshold)
            words = np.array([r["words"] for r in rows], np.int64)
            keep = (links > 0) | (root != np.arange(len(rows)))
            columns = [words[keep], words[root][keep], links[keep].astype(np.int64), similarity[keep].astype(float)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["words", "root", "links", "similarity"]
            )

        key, cell = None, {}
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            for row in batch.to_pylist():
                now = row["tree"], row["node"], row["i"], row["j"]
                if now != key:
                    if len(cell) > 1:
                        yield result(cell)
                    key, cell = now, {}
                cell[row["words"]] = row
        if len(cell) > 1:
            yield result(cell)

    cells = members.repartition("tree", "node", "i", "j").sortWithinPartitions("tree", "node", "i", "j", "words")
    return cells.mapInArrow(compare, schema)


def _forest_links(
    rows: DataFrame, texts: DataFrame, trees: int, depth: int, length: int, before: int | None, seen: DataFrame | None,
    threshold: float, cell: int,
) -> tuple[DataFrame, DataFrame]:
    """Links between texts under one trie node at ``length`` values, and the sets of texts that were compared.

    Sets in ``seen`` were compared at a longer prefix and are left out.
    """
    prefixes = [F.substring("signature", 2 * depth * tree + 1, 2 * length) for tree in range(trees)]
    in_trees = texts.select("words", F.posexplode(F.array(*prefixes)).alias("tree", "node"))
    # Nodes that bring the same texts together are redundant: the one in the first tree stands for them.
    nodes = (
        in_trees.groupBy("tree", "node")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("words")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min(F.struct("tree", "node")).alias("kept"))
    )
    if seen is not None:
        nodes = nodes.join(seen, ["size", "members"], "left_anti")
    nodes = stored(nodes.select("size", "members", "kept.*"))
    wanted = in_trees.join(nodes.drop("members").hint("merge"), ["tree", "node"])
    wanted = wanted.groupBy("words").agg(F.collect_list(F.struct("tree", "node", "size")).alias("own"))
    wanted = stored(wanted.join(texts.select("words", "row_key", "signature"), "words"))

    parts = F.ceil(F.col("x.size") / cell).cast("int")
    part = F.pmod(F.xxhash64("words"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = (
        rows.select("row_key", "text")
        .join(wanted.hint("merge"), "row_key")  # grows with the corpus, so it is never broadcast
        .select("words", "text", "signature", F.explode("own").alias("x"))
        .select("words", "text", "signature", "x.tree", "x.node", parts.alias("parts"), part.alias("part"))
        .select("*", other.alias("other"))
        .select("*", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    return stored(_links(members, trees, length, before, threshold)), nodes.select("size", "members")


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    trees: int = 20,
    depth: int = 8,
    recall: float = 0.999,
    cell: int = 256,
) -> DataFrame:
    """Classes of texts that share ``threshold`` of their runs of five words, directly or through others.

    Every text has a MinHash signature of ``depth`` values in each of ``trees``
    prefix tries. Texts with equal signatures in a tree are compared exactly.
    Then prefixes are shortened until links like the weakest one found are met
    with a chance of ``recall``, and the texts that newly share a node are
    compared. Texts of the same words are one text throughout. A node with many texts is compared in cells of ``cell`` by
    ``cell`` texts, which return counts and one tree of links, never all pairs.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``class_id`` (smallest id of the class), ``class_size`` (rows), ``n_links``
    (other texts at the threshold), ``row_key`` and ``class_key`` (equal for
    the row that stands for the class). A null text and one without letters or
    digits are a class of their own with no links.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", "text").alias("row_key"), "text"
    )
    signed = stored(_signatures(rows, trees, depth))
    first = F.min(F.struct("id", "row_key")).alias("first")
    texts = signed.filter("words IS NOT NULL").groupBy("words")
    texts = stored(texts.agg(first, F.count(F.lit(1)).alias("rows"), F.min("signature").alias("signature")))
    by_key = texts.select("words", "first.row_key", "signature")

    length, before, seen, links = depth, None, None, None
    weakest = 1.0
    while length != before:
        new, compared = _forest_links(rows, by_key, trees, depth, length, before, seen, threshold, cell)
        links = new if links is None else links.union(new)
        seen = compared if seen is None else seen.union(compared)
        weakest = min(weakest, new.agg(F.min("similarity")).first()[0] or 1.0)
        length, before = shorter_prefix(weakest, trees, length, recall), length
    roots = component_roots(links.select("words", "root"))

    classes = (
        texts.select("words", "first", "rows")
        .join(roots, "words", "left")
        .join(links.groupBy("words").agg(F.sum("links").alias("n_links")), "words", "left")
        .withColumn("root", F.coalesce("root", "words"))
    )
    classes = stored(classes)
    named = classes.groupBy("root").agg(F.min("first").alias("least"), F.sum("rows").alias("class_size"))
    by_text = stored(classes.join(named, "root").select("words", "least", "class_size", "n_links"))
    return signed.join(by_text, "words", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("class_size").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row_key",
        F.coalesce("least.row_key", "row_key").alias("class_key"),
    )


def without_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, all columns as they are."""
    kept = near_duplicates(docs, **options).filter("row_key = class_key").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(stored(kept), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
