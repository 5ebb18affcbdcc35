from rows import odd_documents, words

from shelfspark.llm.near_duplicates import near_duplicates, shorter_prefix, without_near_duplicates


def brute_force(rows):
    texts = [tuple((t or "").lower().replace("?", "").replace("!", "").split()) for _, t in rows]
    sets = [{t[i : i + 5] for i in range(max(1, len(t) - 4))} if t else set() for t in texts]
    linked = [
        [bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets
    ]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j, x in enumerate(linked[i]) if x)]) for i in range(len(rows))]
    links = [len({texts[j] for j, x in enumerate(linked[i]) if x and texts[j] != texts[i]}) for i in range(len(rows))]
    return [(root.count(root[i]), links[i]) for i in range(len(rows))]


def test_classes_and_links_match_brute_force(spark):
    base = words(1, 120, 5000).split()
    near = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(10, 110, 4)]
    chain = [" ".join(words(2, 140, 5000).split()[k : k + 100]) for k in range(0, 40, 5)]
    docs = odd_documents(spark, [*near, *near[:3], *chain, words(3, 80), words(3, 80).upper() + "!", words(4, 30_000)])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = sorted(zip((str(d) for d, _ in rows), brute_force(rows)))
    for cell in (256, 7):  # the small cells split the large class
        found = near_duplicates(docs, cell=cell)
        assert sorted((str(r.doc_id), (r.class_size, r.n_links)) for r in found.collect()) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len([i for i in ids if i and i >= 100]) == 4 and {1, 2, 3, 4} <= set(ids)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefixes_get_shorter_for_weaker_links():
    assert shorter_prefix(1.0, 20, 8, 0.999) == 8
    assert shorter_prefix(0.9, 20, 8, 0.999) == 8
    assert shorter_prefix(0.8, 20, 8, 0.999) == 5


def test_pairs_near_the_threshold_are_found(spark):
    texts = []
    for i in range(300):  # five changed words in a row of 100 leave 87 of 105 runs
        base = words(1000 + i, 100, 5000).split()
        texts += [" ".join(base), " ".join([*base[:40], *words(5000 + i, 5, 5000).split(), *base[45:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_duplicates(docs)
    assert found.filter("n_links = 1 AND class_size = 2 AND class_id = doc_id - doc_id % 2").count() >= 598
