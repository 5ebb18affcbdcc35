import random

from rows import odd_documents, words

from shelfspark.llm.decontamination import benchmark_leaks, without_leaks


def test_passages_are_found_up_to_the_edit_budget(spark):
    items = [(i, words(i, 30, 9000)) for i in range(5)] + [(8, None), (9, "short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rng, passage = random.Random(5), list(items[2][1])
    for at in rng.sample(range(len(passage)), 6):  # a few made-up typing errors
        passage[at] = rng.choice(["", "q", passage[at] + "z"])
    half = items[3][1][: len(items[3][1]) // 2]
    texts = [f"{words(77, 50)} {items[1][1].upper()}! {words(78, 50)}", "".join(passage), half, words(79, 200), "short"]
    texts += [items[0][1] + " " + items[4][1]]
    docs = odd_documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(100, 1), (101, 2), (105, 0), (105, 4)}
    assert 0 < found[101, 2].edits <= 12 and found[100, 1].edits == 0
    assert texts[0][found[100, 1].start : found[100, 1].end] == items[1][1].upper()
    in_blocks = benchmark_leaks(docs, benchmark, block_chars=100)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == set(found)
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_get_their_whole_edit_budget(spark):
    items = ["photograph", "an old lamp", "seven blue kettles sing", "grandmother kept nine red lanterns"]
    edited = ["photograph", "an old lamp", "seven blu kettles sing", "grandmothr kept nine rad lanterns"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = odd_documents(spark, [f"{words(i, 40)} {text}, {words(9 + i, 40)}" for i, text in enumerate(edited)])
    found = {(r.doc_id - 100, r.item_id, r.edits) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 0), (1, 1, 0), (2, 2, 1), (3, 3, 2)}
