import random

from corpus_pipeline import STAGES, run


def sentence(rng, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(80))


def test_stages_drop_copies_and_leaks_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(3)  # two made-up languages
    texts = [(i, sentence(rng, "abcdefgh" if i % 2 else "mnopqrst"), "xx" if i % 2 else "yy") for i in range(120)]
    leak = sentence(rng, "abcdefgh")
    clean = [(i, f"Read more on our site\n{text}", lang, "site") for i, text, lang in texts]
    near = clean[0][1].rsplit(" ", 1)[0] + " mnop"
    rows = [*clean, (200, clean[1][1], "xx", "site"), (201, near, "yy", "other"), (202, f"{leak} abc", "xx", "site")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    pieces = run(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(120))
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 4096
