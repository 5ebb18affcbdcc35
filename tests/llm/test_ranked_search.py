import math
import re
from collections import Counter

import pytest
from rows import odd_documents, words

from shelfspark.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def brute_force(docs, items, k):
    held = [(r.doc_id, Counter(terms(r.text))) for r in docs if terms(r.text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for t in set(terms(text)) & set(counts):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        best = enumerate(sorted(found)[:k], 1)
        out += [(item_id, rank, None if gone else doc_id, -less) for rank, (less, gone, doc_id) in best]
    return sorted(out, key=str)


@pytest.mark.parametrize(("k", "postings", "at_once"), [(50, 4_000_000, 10_000), (3, 400, 2), (1, 1, 10_000)])
def test_ranking_equals_scoring_every_document(spark, k, postings, at_once):
    texts = [words(i % 150, 5 + i % 90, pool=60 + i) for i in range(300)] + ["W1x É_é naïve-w2x [ONE] two", "one " * 3000]
    docs = odd_documents(spark, texts).repartition(5)
    items = [(1, words(1, 30, 80)), (2, "one É naïve W3X w3x"), (2, "one É naïve W3X w3x"), (3, "unknown"), (4, None), (None, "two")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search(docs, table, k, items_at_once=at_once, segment_postings=postings).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(docs.collect(), items, k)


def test_empty_tables(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
