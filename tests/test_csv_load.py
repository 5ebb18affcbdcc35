from shelfspark.sources.files import load_csv


def test_good_and_damaged_records_add_up_to_the_file(spark, tmp_path):
    # Deliberately damaged records, made up for the test: too few fields, too many, and a count that is no number.
    text = (
        'key,title,n\n1,"a ""b"", \\ c\nsecond line \r\n",2\n2, x ,\n3,cut\n4,"",5\n5,a,1,more\n6,"é\xa0",many\n7,,0\n'
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    found = load_csv(spark, str(tmp_path / "in.csv"), "key string, title string, n int", str(tmp_path / "out"))
    rows = {r.key: r for r in found.collect()}
    assert rows["1"].title == 'a "b", \\ c\nsecond line \r\n' and rows["2"].title == " x " and rows["2"].n is None
    assert rows["4"].title == "" and rows["7"].title is None
    assert [k for k in sorted(rows) if not rows[k].loaded] == ["3", "5", "6"] and rows["6"].title is None
    kept = {r.record for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()}
    assert kept == {"3,cut", "5,a,1,more", '6,"é\xa0",many'}
    counts = {r.loaded: r.records for r in spark.read.parquet(str(tmp_path / "out/counts")).collect()}
    assert counts == {True: 4, False: 3}
