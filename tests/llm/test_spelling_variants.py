import random
import re
from collections import Counter

from rows import odd_documents

from shelfspark.llm.spelling_variants import spelling_variants, word_counts


def one_edit_away(word, letters):
    cuts = range(len(word) + 1)
    made = {word[:i] + c + word[i + k :] for i in cuts for k in (0, 1) for c in letters} | {word[:i] + word[i + 1 :] for i in cuts}
    return made - {word}


def brute_force(counts):
    letters = set("".join(counts))
    forms, near = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[w], w) for w in one_edit_away(word, letters) if w in counts)
        near[word] = len(close)
        if close and -close[0][0] >= 2 * n:
            forms[word] = close[0][1]
    out = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, near[word], counts.get(form)))
    return out


def made_up_counts(seed, size, letters="abcé"):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randrange(5, 9))) for _ in range(size)}
    return {w: 3 + int(rng.paretovariate(0.7)) % 10**6 for w in sorted(words)}


def test_forms_and_roots_equal_a_search_of_all_edits(spark):
    counts = made_up_counts(1, 3000) | {"x" * 40: 5, "x" * 41: 50, "x" * 42: 500, "y" * 43: 3, "ÿÿÿÿÿ": 4, "ÿÿÿÿà": 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    want = brute_force(counts)
    for sample, box in ((100_000, 20_000), (400, 50), (1, 7)):
        found = spelling_variants(words, max_sample=sample, box_words=box).collect()
        assert len(found) == len(counts) and {tuple(r) for r in found} == want
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Écoles écoles ÉCOLES naïve-naïve 'Letters' lettersé", "letters " * 2000 + "x1abcde2", "abcdé abcdé abcd abcd abcd"]
    docs = odd_documents(spark, texts)
    want = Counter()
    for r in docs.collect():
        want.update(re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c < "\x7f" else c for c in r.text or "")))
    found = {r.word: r.n for r in word_counts(docs, min_letters=1, min_count=1).collect()}
    assert found == want
    assert {r.word for r in word_counts(docs).collect()} == {"letters"}
