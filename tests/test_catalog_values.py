"""Publisher groups, imputed ages, text-model keywords and stored images on hand-worked rows."""

from shelfspark.operators import catalog, profile
from shelfspark.sources.files import read_images
from pyspark.sql import functions as F


def test_publishers_fall_in_their_groups(spark):
    want = {
        "Egmont UK Ltd": "egmont", "Paragon Books": "parragon", "Parragon Inc": "parragon", "Scholastic Press": "scholastic",
        "Random House Books": "random_house", "RH Disney": "penguin_random_house", "Penguin Random House": "penguin_random_house",
        "Make Believe Ideas": "make_believe_ideas", "makebelieveideas": "make_believe_ideas", "Macmillan US": "macmillan_childrens",
        "HarperCollins": "harper_collins", "Henry Holt and Co": "henry_holt", "PI Kids": "phoenix_international",
        "Publications International": "publications_international", "QED": "qed_publishing", "EDC Pub": "edc_publishing",
        " Nobody  Known ": "nobody__known", "National Geographic Kids": "national_geographic", "Simon Spotlight": "simon_spotlight",
        # The last fitting rule counts: "rh" stands before "usborne" and after "random house".
        "Usborne RH": "usborne", "Random House RH": "penguin_random_house",
    }
    df = spark.createDataFrame([(k,) for k in want], "name string")
    found = {r["name"]: r["grp"] for r in df.select("name", catalog.canonical_publisher(F.col("name")).alias("grp")).collect()}
    assert found == want
    assert df.select(catalog.canonical_publisher(F.lit(None).cast("string"))).first()[0] is None


def test_missing_ages_come_from_publisher_then_format_then_title(spark):
    rows = [
        ("known stays", "paperback", "usborne", "baby", "baby", False),
        ("Dog Man 3", "paperback", "usborne", None, "toddler", True),
        ("Dog Man 3", "paperback", "other", None, "preschool", True),
        ("DOG MAN 3", "kindle", "other", None, "preadolescence", True),
        ("Baby Einstein", None, None, None, "toddler", True),
        ("Baby's First Words", None, None, None, "baby", True),
        ("Mr. Men", None, "scholastic", None, "preadolescence", True),
        ("Mr. Men", None, None, None, "preschool", True),
        ("MrXMen", None, None, None, None, False),
        (None, "cards", None, None, "preschool", True),
    ]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "i int, title string, book_format string, publisher string, reading_age string, want string, filled boolean",
    )
    for r in catalog.impute_reading_age(df).collect():
        assert (r.reading_age, bool(r.age_imputed)) == (r.want, r.filled), r


def test_one_stored_image_per_book(spark, tmp_path):
    for name in ("1/1.jpg", "1/0.jpg", "2/b.jpg", "2/a.jpg", "3/x.png", "9780000000011/9780000000011.jpg"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
    found = {r.isbn: bytes(r.content).decode() for r in read_images(spark, str(tmp_path)).collect()}
    assert found == {"1": "1/1.jpg", "2": "2/a.jpg", "9780000000011": "9780000000011/9780000000011.jpg"}
    assert [r.isbn for r in read_images(spark, str(tmp_path), strict=True).collect()] == ["9780000000011"]


def test_one_extreme_value_leaves_the_density_curve_as_it_is(spark):
    df = spark.range(20_000).selectExpr("double(id % 97 + (id * id) % 13) v")
    far = df.union(spark.createDataFrame([(1e9,)], "v double"))
    curve, longer = ({round(r.x, 6): r.density for r in profile.density_curve(x, "v", 1.5).collect()} for x in (df, far))
    assert set(curve) <= set(longer) and 0 < len(longer) - len(curve) < 20
    assert all(abs(longer[x] * 20_001 / 20_000 - d) < 1e-12 for x, d in curve.items())
    wide, same = (profile.density_curve(x, "v").agg(F.max("density")).first()[0] for x in (df, far))
    assert abs(wide / same - 1) < 0.01
    assert profile.density_curve(df.limit(0), "v").count() == 0
