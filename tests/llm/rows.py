"""Small tables made up for the tests of the corpus operators."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, row string, kept string"


def words(seed, n, pool=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(pool)}x" for _ in range(n))


def odd_documents(spark, texts=()):
    """``texts`` with ids from 100 on, and rows with nulls, empty texts, repeated rows and clashing column names."""
    odd = [(None, None), (1, None), (2, ""), (3, " \n\t"), (4, "?!"), (5, "one two"), (5, "one two"), (None, "one  two")]
    rows = [(i, t, None if i == 4 else "xx", None if i == 5 else "site", "a", "b") for i, t in odd]
    rows += [(100 + i, t, "xx", "site", "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
