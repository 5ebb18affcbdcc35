import random

from rows import odd_documents

from shelfspark.llm.language_id import fit_languages, with_language

#: Syllables of two languages made up for the test.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["schr", "ung", "eit", "ver"]}


def text(lang, seed, n=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    train = [(text(lang, i), lang) for lang in SYLLABLES for i in range(60)] + [("ka lo", None), (None, "aa"), ("1", "aa")]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string"), max_per_language=40)
    docs = odd_documents(spark, [text(lang, 1000 + i) for i in range(20) for lang in SYLLABLES] + ["яжшщ ъыь " * 9])
    found = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert all(found[100 + i].lang_pred == ("aa", "bb")[i % 2] for i in range(40))
    assert not any(found[100 + i].lang_rejected for i in range(40)) and found[140].lang_rejected
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].lang_rejected for i in (1, 2, 3, 4))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = odd_documents(spark, ["ka lo"])
    model = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in with_language(docs, model).collect()} == {"und"}


def test_a_language_of_mostly_copies_is_learned_from_its_other_texts(spark):
    train = [(text(lang, i), lang) for lang in SYLLABLES for i in range(60)]
    copies = spark.range(20000).selectExpr("'lo lo lo' AS text", "'aa' AS lang")
    labelled = spark.createDataFrame(train, "text string, lang string").unionByName(copies)
    model = fit_languages(labelled, max_per_language=10)
    docs = odd_documents(spark, [text("aa", 1000 + i) for i in range(20)])
    found = with_language(docs, model).filter("doc_id >= 100").collect()
    assert all(r.lang_pred == "aa" and not r.lang_rejected for r in found)
