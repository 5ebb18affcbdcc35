import random
from collections import Counter

import numpy as np
from rows import odd_documents

from shelfspark.llm import repeated_passages
from shelfspark.llm.repeated_passages import sampled_windows, shortened_texts


def brute_force(texts, length):
    met = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if met[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    return out


def test_every_repeated_byte_goes(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdé ", k=900)) for _ in range(4)]
    texts = [*base, base[0], base[1][100:500] + "#" + base[2][300:501], "ab" * 300, "x" * 199, "x" * 199]
    texts += [base[3][:450] + "!" + base[3][451:], "".join(rng.choices("é#", k=20)) + base[0][50:260], base[2][:120] * 3]
    docs = odd_documents(spark, texts)
    rows = docs.collect()
    want = brute_force([(r.text or "").encode() for r in rows], 200)
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in shortened_texts(docs).collect()}
    assert found == {r.doc_id: x for r, x in zip(rows, want) if x[0]}
    assert shortened_texts(docs.limit(0)).count() == 0


def test_long_texts_are_sampled_alike_in_pieces(monkeypatch):
    text = bytes(random.Random(1).choices(range(97, 123), k=5000))
    whole = set(zip(*sampled_windows([b"x", text], 200)[:2]))
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    assert set(zip(*sampled_windows([b"x", text], 200)[:2])) == whole
