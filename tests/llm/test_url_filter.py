from shelfspark.llm.url_filter import judged_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_longest_rule_wins_and_hosts_are_cut_out(spark):
    urls = ["http://A.Example.ORG/es/1?q#f", "https://example.org/fr", "http://notexample.com/de/", "x://b.com?/de/", None]
    urls += ["no scheme", "http://org/", "a://b.ORG://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in judged_urls(pages, RULES).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/"),
        1: ("example.org", "/fr", "org/"),
        2: ("notexample.com", "/de/", "com/de/"),
        3: ("b.com", "", None),
        4: ("", "", None),
        5: ("", "", None),
        6: ("org", "/", "org/"),
        7: ("b.org:", "//c/d", None),
    }


def test_model_learns_from_labelled_urls(spark):
    labelled = [(f"http://pills{i}.net/buy/{i}", "block") for i in range(60)]
    labelled += [(f"http://library{i}.net/read/{i}", "allow") for i in range(60)]
    pages = [(1, "http://pills777.net/buy/x"), (2, "http://library99.net/read/y")]
    found = judged_urls(
        spark.createDataFrame(pages, "page_id bigint, url string"),
        {},
        spark.createDataFrame(labelled, "url string, verdict string"),
    )
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow"}


def test_copies_of_one_url_teach_once(spark):
    pages = [(i, f"http://a.com/de/{i}") for i in range(40)] + [(i, f"http://b.org/en/{i}") for i in range(40, 80)]
    asked = [(i, f"http://c{i}.net/de/{i}") for i in range(100, 130)]
    copies = spark.range(21_000).selectExpr("1000 + id page_id", "'http://b.org/en/x' url")
    table = spark.createDataFrame(pages + asked, "page_id bigint, url string")
    alone = {r.page_id: r.verdict for r in judged_urls(table, RULES).collect()}
    crowd = {r.page_id: r.verdict for r in judged_urls(table.union(copies), RULES).filter("page_id < 1000").collect()}
    assert crowd == alone and {alone[i] for i in range(100, 130)} == {"block"}
