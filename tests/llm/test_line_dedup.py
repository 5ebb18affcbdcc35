from rows import odd_documents

from shelfspark.llm.line_dedup import drop_boilerplate


def test_lines_of_a_tenth_of_a_site_go_and_all_rows_stay(spark):
    texts = [f"Menu \nown line {i}\n\nend {i}" for i in range(8)] + ["Menu", "rare\nMenu\nrare"]
    docs = odd_documents(spark, texts)
    found = drop_boilerplate(docs, max_ratio=0.3)
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]
    rows = {r.doc_id: r for r in found.collect() if r.doc_id and r.doc_id != 5}
    assert found.count() == docs.count()
    assert rows[100].text == "own line 0\n\nend 0" and (rows[100].n_lines, rows[100].n_removed) == (4, 1)
    assert rows[108].text == "" and rows[109].text == "rare\nrare"
    assert rows[1].text is None and rows[1].n_lines == 0 and rows[3].text == " \n\t"


def test_small_sites_keep_their_lines_and_empty_tables_work(spark):
    docs = odd_documents(spark, ["Menu\na", "Menu\nb", "Menu\nc"])
    assert drop_boilerplate(docs, max_ratio=0.1, min_pages=4).filter("n_removed > 0").count() == 0
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_one_text_are_one_page(spark):
    copied = "first own line\nsecond own line"
    texts = [f"Menu\nline {i}" for i in range(20)] + [copied] * 15 + [copied.replace("\n", " \n") + "\n"] * 5
    rows = {r.doc_id: r for r in drop_boilerplate(odd_documents(spark, texts), max_ratio=0.1).collect()}
    assert all(rows[100 + i].text == f"line {i}" for i in range(20))
    assert all(rows[120 + i].text == texts[20 + i] and rows[120 + i].n_removed == 0 for i in range(20))


def test_headers_of_a_few_hundredths_of_a_site_go(spark):
    often = {"Header": 20, "Footer": 8, "Notice": 5, "rare line": 4}  # pages of 400 that hold the line
    texts = ["\n".join([f"own line {i}", *(line for line, n in often.items() if i < n)]) for i in range(400)]
    found = drop_boilerplate(odd_documents(spark, texts)).filter("doc_id >= 100").collect()
    assert {line for r in found for line in r.text.split("\n")} == {"rare line", *(f"own line {i}" for i in range(400))}
    assert sum(r.n_removed for r in found) == 20 + 8 + 5
