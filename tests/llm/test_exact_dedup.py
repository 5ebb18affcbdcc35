import re

from pyspark.sql import functions as F
from rows import odd_documents

from shelfspark.llm.exact_dedup import exact_groups


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc)
    keep = {t: min((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    return sorted(
        (str(d), str(keep[t]), len(groups[t])) for d, text in rows for t in [re.sub("[ \t-\r]+", " ", text or "")]
    )


def test_groups_match_brute_force_even_if_all_digests_clash(spark):
    docs = odd_documents(spark, ["a b", "a\t\nb", "a  b", "a\u00a0b", "c", "x" * 100_000])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for options in ({}, {"digest": lambda text: F.unhex(F.lit("00"))}):
        found = exact_groups(docs, **options).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected(rows)
        assert sum(r.kept for r in found) == len({re.sub("[ \t-\r]+", " ", t or "") for _, t in rows})


def test_empty_table(spark):
    assert exact_groups(odd_documents(spark).limit(0)).count() == 0
