import random
import re
from collections import Counter

import numpy as np
from rows import odd_documents, words

from shelfspark.llm.boosted_trees import fit_trees, tree_scores
from shelfspark.llm.quality_rules import fit_quality, with_statistics, with_verdict


def brute_force(text):
    found = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    again = {j for i in range(len(found) - 7) if runs[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(again)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = ["a b c d e f g h " * 3, "x " * 8, "x " * 9, "é ü #|\r\nb\vc\x1fd\n\n" * 2, "one line\none line\none line ", "ab\n" * 400_000]
    texts += [" ".join(rng.choices("ab", k=n)) + "\n" * (n % 3) + words(n, n) for n in range(1, 90)]
    docs = odd_documents(spark, texts)
    found = with_statistics(docs)
    assert "text" not in found.columns and {"source", "row", "kept"} <= set(found.columns)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    want = Counter((r.doc_id, *brute_force(r.text)) for r in docs.collect())
    assert Counter(map(tuple, found.select("doc_id", *names).collect())) == want
    assert with_statistics(docs.limit(0)).count() == 0


def test_junk_goes_and_held_out_prose_stays(spark):
    texts = [words(i, 60 + i % 50, pool=300) for i in range(600)]
    texts = [t if i % 5 else " ".join(w.upper() + "!!" for w in t.split()) for i, t in enumerate(texts)]
    docs = odd_documents(spark, [*texts, "too short", "the same eight words again and once more " * 9])
    labels = spark.createDataFrame([(100 + i, int(i % 5 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    counted = with_statistics(docs)
    rows = {r.doc_id: r for r in with_verdict(counted, fit_quality(counted, labels)).filter("doc_id >= 100").collect()}
    assert all(rows[100 + i].kept == (i % 5 > 0) for i in range(600))
    assert all(rows[i].base_failed and not rows[i].kept for i in (700, 701))
    plain = with_verdict(counted, fit_quality(counted, labels.limit(0))).filter("doc_id >= 100").collect()
    assert sum(r.kept for r in plain) == 600 and {r.quality for r in plain} == {None}


def test_scores_follow_the_signs():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] - rows[:, 1] + np.sin(9 * rows[:, 2]) / 2 + rng.normal(0, 0.5, 3000)) > 0).astype(float)
    trees = fit_trees(rows, labels, np.array([1, -1, 0]))
    steps = np.linspace(-0.1, 1.1, 60)
    for j, sign in ((0, 1), (1, -1)):
        for row in rows[:50]:
            line = np.tile(row, (60, 1))
            line[:, j] = steps
            assert (sign * np.diff(tree_scores(trees, line)) >= -1e-12).all()
    assert ((tree_scores(trees, rows) > 0.5) == labels).mean() > 0.75
    one = fit_trees(rows[:5], np.ones(5), np.zeros(3, int))
    assert tree_scores(one, rows).min() > 0.5 and len(tree_scores(one, rows[:0])) == 0
