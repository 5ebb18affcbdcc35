"""Pairs of items counted in blocks match a plain count, over baskets made up for the test."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from shelfspark.operators import reports


def test_pairs_counted_in_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(reports, "BLOCK_ITEMS", 40)
    baskets = {b: {f"p{(b * i * i + i) % 23:02}" for i in range(b % 9)} for b in range(60)}
    rows = [(b, item) for b, items in baskets.items() for item in items] + [(8, "p00"), (8, "p00"), (None, "p01")]
    baskets[8].add("p00")
    baskets[None] = {"p01"}
    n = Counter(item for items in baskets.values() for item in items)
    both = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    all_baskets = sum(1 for items in baskets.values() if items)
    want = {(a, b, k, n[a], n[b], round(k * all_baskets / n[a] / n[b], 9)) for (a, b), k in both.items() if k >= 3}

    found = reports.pairs_in_baskets(spark.createDataFrame(rows, "basket int, item string"), ["basket"], "item").collect()
    assert len(found) == len(want) > 20
    assert {(r.item_a, r.item_b, r.orders_both, r.orders_a, r.orders_b, round(r.lift, 9)) for r in found} == want


def test_pairs_are_counted_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(reports, "STRIP_PAIRS", 5)
    rows = pa.chunked_array([pa.array([[1, 4, 2], [2, 1], [4, 1, 3]], pa.list_(pa.int32()))])
    a, b, both = reports.shared_baskets(rows, rows, True, 2)
    assert sorted(zip(a.tolist(), b.tolist(), both.tolist())) == [(1, 2, 2), (1, 4, 2)]
