"""Model-ready catalog jobs: whole-table cleaning, canonical groups, imputation,
feature screening, text-model keywords and catalog autoencoders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import autoencoder as A
from ..operators import catalog, features, model_features, text
from ..plans.catalog import scraped_records
from ..operators.reports import revenue
from ..plans.sales import sale_lines
from ..session import materialize, new_folder
from ..sources.tables import read_table

NUMERIC_FEATURES = [
    "price", "rating", "number_of_reviews", "print_length", "weight_oz", "length", "width", "height", "age",
    "best_sellers_rank",
]

MODEL_COLUMNS = [
    "isbn", "title", "publisher", "publication_date", "book_format", "reading_age", "print_length", "item_weight",
    "length", "width", "height", "rating", "number_of_reviews", "price", "best_sellers_rank", "customer_reviews",
]


def catalog_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every scraped record with each field cleaned into a typed column (dimensions split in three).

    The matching data-quality report is ``catalog_quality_report``.
    """
    return catalog.clean_catalog(read_table(spark, root, "raw_catalog"))


def canonical_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Publisher text to its normalised name and canonical group through substring rules."""
    raw = read_table(spark, root, "raw_catalog").select(F.col("publisher").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    name = catalog.normalized_publisher(F.col("raw"))
    # The normalised name is its own column first, so the rule chain reads it instead of re-deriving it per rule.
    named = raw.select("raw", name.alias("publisher"))
    return named.select("raw", "publisher", catalog.canonical_publisher(F.col("publisher")).alias("group"))


def record_features(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated records with typed numeric features, canonical format, publisher group and age band."""
    # Values read by several expressions below (the publisher name by every group rule, the age by every
    # band bound, the dimension triple by three columns) are computed once in a first projection.
    rec = scraped_records(spark, root).withColumns(
        {
            "_publisher_name": catalog.normalized_publisher(F.col("publisher")),
            "_age": C.reading_age(F.col("reading_age")),
            "_dims": C.dimensions_inches(F.col("dimensions")),
        }
    )
    age = F.col("_age")
    return rec.select(
        "key",
        C.normalize_isbn(F.col("isbn_13")).alias("isbn"),
        F.col("product_name").alias("title"),
        catalog.canonical_publisher(F.col("_publisher_name")).alias("publisher"),
        C.parse_date_text(F.col("publication_date")).alias("publication_date"),
        C.canonical_format(F.col("book_format")).alias("book_format"),
        age.alias("age"),
        C.age_band(age).alias("reading_age"),
        C.price_usd(F.col("price")).alias("price"),
        C.rating_value(F.col("rating")).alias("rating"),
        C.first_count(F.col("number_of_reviews")).cast("double").alias("number_of_reviews"),
        C.first_count(F.col("print_length")).cast("double").alias("print_length"),
        C.weight_ounces(F.col("item_weight")).alias("weight_oz"),
        F.col("_dims.length").alias("length"),
        F.col("_dims.width").alias("width"),
        F.col("_dims.height").alias("height"),
        C.sales_rank(F.col("best_sellers_rank")).cast("double").alias("best_sellers_rank"),
        C.rating_value(F.col("customer_reviews")).alias("customer_reviews"),
        "description",
    )


def impute_reading_age(spark: SparkSession, root: str) -> DataFrame:
    """Missing age bands filled from publisher, then format, then title rules."""
    f = record_features(spark, root)
    return catalog.impute_reading_age(f).select("key", "title", "book_format", "publisher", "reading_age", "age_imputed")


def model_catalog(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Model-ready books: successful records, canonical fields, frequent publishers, imputed format and age."""
    f = record_features(spark, root).filter(F.col("isbn").isNotNull() & F.col("title").isNotNull())
    back = catalog.backfill_from(
        scraped_records(spark, root).select("key", "isbn_13", "print_length", "description"),
        read_table(spark, root, "secondary_catalog"),
    ).select("key", F.col("print_length").cast("double").alias("_pl"))
    f = f.join(back, "key", "left").withColumn("print_length", F.coalesce("print_length", "_pl")).drop("_pl")
    # The parsed records feed the publisher counts, the format modes and the rows
    # themselves; materialising them once keeps every branch from re-parsing.
    f = materialize(f)
    f = catalog.keep_frequent(f, "publisher", min_count)
    f = catalog.impute_group_mode(f, "book_format", "publisher", F.col("age").isNull()).drop("imputed")
    f = catalog.impute_reading_age(f).drop("age_imputed")
    return f.withColumnRenamed("weight_oz", "item_weight").select(*MODEL_COLUMNS)


def variance_filter(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Numeric catalog features ranked by population variance, kept above the threshold."""
    return features.variance_ranking(record_features(spark, root), NUMERIC_FEATURES, threshold)


def frequent_words_model(k: int = 5) -> Callable[[str], str]:
    """A small stand-in text model: the k most frequent words longer than three letters."""

    def complete(prompt: str) -> str:
        words = [w.lower() for w in prompt.split() if len(w.strip(".,;:!?")) > 3]
        return ", ".join(w.strip(".,;:!?") for w, _ in Counter(words).most_common(k))

    return complete


def model_keywords(spark: SparkSession, root: str, complete: Callable[[str], str] | None = None, k: int = 5) -> DataFrame:
    """Keywords per record description from a caller-supplied text model (a frequency stand-in by default)."""
    return text.model_keywords(scraped_records(spark, root), "key", "description", complete or frequent_words_model(k), k)


# sales by publisher -----------------------------------------------------------------------

def publisher_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Books sold, units, revenue and revenue share per canonical publisher group.

    Sale lines are reduced to one row per product before any join, then
    linked to the product master's book key and to the scraped record with
    that key. Products without a record (or lines of unknown products) fall
    in a NULL group, so the groups add up to all sales.
    """
    lines = sale_lines(spark, root, ["product", "quantity", "amount"])
    per_product = lines.groupBy("product").agg(F.sum("quantity").alias("units"), revenue().alias("revenue"))
    products = read_table(spark, root, "book_products").select("product", "barcode2")
    records = scraped_records(spark, root).select("key", "publisher")
    groups = catalog.with_publisher_group(records, read_table(spark, root, "publisher_groups")).drop("publisher")
    per_book = per_product.join(products, "product", "left").join(groups, F.col("barcode2") == F.col("key"), "left")
    per_group = per_book.groupBy("publisher_group").agg(
        F.countDistinct("barcode2").alias("books"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    # The total runs over the per-group rows (one per publisher group), so the inputs are read once.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_group.select(
        "publisher_group", "books", "units", "revenue",
        (F.try_divide(F.col("revenue"), total) * F.lit(100.0)).alias("revenue_pct"),
    )


# model matrix ---------------------------------------------------------------------------

CATEGORICAL_FEATURES = ["book_format", "reading_age"]


def catalog_feature_matrix(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """The catalog's model matrix and its feature names (see ``features.feature_matrix``)."""
    return features.feature_matrix(
        materialize(record_features(spark, root)), "key", NUMERIC_FEATURES, CATEGORICAL_FEATURES, seed
    )


def feature_matrix(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per record: seeded 80/20 split and the sparse, scaled feature vector.

    Numeric catalog features, then an indicator for each format, age band and
    publisher of the train rows. The preparation is fitted on
    the train rows only and stored at ``model_path``, by default a new shared
    folder; the vectors come from the stored copy.
    """
    rows = materialize(record_features(spark, root).withColumn("split", features.split_column("key")))
    model_path = model_path or new_folder(spark, "catalog-features")
    categories = [*CATEGORICAL_FEATURES, "publisher"]
    model_features.fit_features(rows.filter("split = 'train'"), NUMERIC_FEATURES, categories).save(model_path)
    return model_features.add_features(rows, PipelineModel.load(model_path)).select("key", "split", "features")


# autoencoders ---------------------------------------------------------------------------

def autoencoder_features(spark: SparkSession, root: str, threshold: float = 0.01):
    """Kept numeric features, NULLs filled with column means, population z-scores fitted on train rows.

    Test rows are those whose key ends in 0 or 1. Returns (rows, feature names, scaler table).
    """
    f = record_features(spark, root)
    ranked = features.variance_ranking(f, NUMERIC_FEATURES, threshold)
    cols = [r["feature"] for r in ranked.filter("kept").orderBy("rank").collect()]
    means = f.agg(*[F.avg(c).alias(c) for c in cols]).first()
    f = f.select("key", *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in cols]).withColumn(
        "split", F.when(F.substring(F.col("key"), -1, 1).isin("0", "1"), F.lit("test")).otherwise(F.lit("train"))
    )
    params = features.fit_scaler(f.filter(F.col("split") == "train"), cols, ddof=0)
    scaled = features.apply_scaler(f, params, cols).select("key", "split", *[F.col(f"{c}_z").alias(c) for c in cols])
    scaled = scaled.fillna(0.0, subset=cols)
    return scaled, cols, params


def _history_frame(spark, history) -> DataFrame:
    return spark.createDataFrame([(int(e), float(a), float(b)) for e, a, b in history], "epoch int, train_loss double, test_loss double")


def train_catalog_model(spark: SparkSession, root: str, cfg: A.Config | None = None):
    rows, cols, params = autoencoder_features(spark, root)
    state, history = A.train(rows, cols, "split", cfg or A.Config())
    return rows, cols, params, state, history


def catalog_autoencoder(spark: SparkSession, root: str, epochs: int = 100) -> DataFrame:
    """Train a d-128-64-k autoencoder on the catalog features; train and test loss per epoch."""
    *_, history = train_catalog_model(spark, root, A.Config(epochs=epochs))
    return _history_frame(spark, history)


def denoising_autoencoder(spark: SparkSession, root: str, epochs: int = 100) -> DataFrame:
    """Train a d-256-128-k denoising autoencoder (Gaussian input noise in training only)."""
    rows, cols, params = autoencoder_features(spark, root)
    cfg = A.Config(hidden=(256, 128), code=max(1, min(64, len(cols) // 2)), noise=0.2, batch=64, epochs=epochs)
    _, history = A.train(rows, cols, "split", cfg)
    return _history_frame(spark, history)


def deep_autoencoder(spark: SparkSession, root: str, epochs: int = 200) -> DataFrame:
    """Train the deep d-256-128-64-k autoencoder and report train and test loss per epoch.

    The code width k is min(64, d // 2), so the bottleneck stays narrower than
    the d input features.

    Batch norm, leaky ReLU (0.2) and dropout (0.3) on the wide layers; AdamW
    (decay 1e-4), an L1 penalty of 1e-4 on all parameters, gradients clipped
    to norm 1, cosine annealing with warm restarts (20 epochs, doubling) and
    early stopping after 20 epochs without a better test loss.
    """
    rows, cols, params = autoencoder_features(spark, root)
    cfg = A.Config(
        hidden=(256, 128, 64), code=max(1, min(64, len(cols) // 2)), deep=True, dropout=0.3, slope=0.2,
        decoupled_decay=True, weight_decay=1e-4, l1=1e-4, clip=1.0, restart_period=20, restart_mult=2,
        early_stop=20, epochs=epochs,
    )
    _, history = A.train(rows, cols, "split", cfg)
    return _history_frame(spark, history)


def save_catalog_model(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Train, store weights, scaler and feature names, and return per-row bottleneck codes."""
    rows, cols, params, state, _ = train_catalog_model(spark, root)
    A.save_model(state, cols, params.toPandas(), path, spark)
    return A.apply_model(rows, state, cols, "key", "code")


def catalog_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per-record bottleneck codes of the trained catalog autoencoder (train and test rows)."""
    rows, cols, params, state, _ = train_catalog_model(spark, root)
    return A.apply_model(rows, state, cols, "key", "code")


def _test_reconstructions(spark: SparkSession, root: str):
    rows, cols, params, state, _ = train_catalog_model(spark, root)
    test = rows.filter(F.col("split") == "test")
    rebuilt = A.apply_model(test, state, cols, "key", "rebuilt")
    joined = test.select("key", F.array(*cols).alias("x")).join(rebuilt, "key")
    long = joined.select("key", F.posexplode(F.arrays_zip("x", "rebuilt")).alias("pos", "v")).select(
        "key", "pos", F.col("v.x").alias("x"), F.col("v.rebuilt").alias("r")
    )
    return long, cols, params


def reconstruction_quality(spark: SparkSession, root: str) -> DataFrame:
    """Variance explained, relative error and grade of the autoencoder on test rows."""
    long, _, _ = _test_reconstructions(spark, root)
    per = long.groupBy("pos").agg(F.var_pop(F.col("x") - F.col("r")).alias("ve"), F.var_pop("x").alias("vx"))
    ve = per.agg((1 - F.sum("ve") / F.sum("vx")).alias("variance_explained"))
    re_ = long.agg((F.avg(F.abs(F.col("x") - F.col("r"))) / F.avg(F.abs("x"))).alias("relative_error"))
    v, r = ve.first()[0], re_.first()[0]

    def grade(v: float, r: float) -> str:
        for name, vmin, rmax in (("excellent", 0.85, 0.08), ("good", 0.70, 0.15), ("acceptable", 0.50, 0.25)):
            if v > vmin and r < rmax:
                return name
        return "poor"

    return spark.createDataFrame(
        [(float(v), float(r), grade(v, r), bool(v > 0.60))],
        "variance_explained double, relative_error double, grade string, usable boolean",
    )


def reconstruction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, in original units: MSE, MAE, MAE over the feature's range, and worst rank."""
    long, cols, params = _test_reconstructions(spark, root)
    p = params.toPandas().set_index("column")
    scale = spark.createDataFrame(
        pd.DataFrame({"pos": range(len(cols)), "feature": cols, "mean": [float(p.loc[c, "mean"]) for c in cols],
                      "std": [float(p.loc[c, "std"]) for c in cols]})
    )
    orig = long.join(F.broadcast(scale), "pos").select(
        "feature", (F.col("x") * F.col("std") + F.col("mean")).alias("xo"), (F.col("r") * F.col("std") + F.col("mean")).alias("ro")
    )
    per = orig.groupBy("feature").agg(
        F.avg(F.pow(F.col("xo") - F.col("ro"), 2)).alias("mse"),
        F.avg(F.abs(F.col("xo") - F.col("ro"))).alias("mae"),
        (F.max("xo") - F.min("xo")).alias("_range"),
    )
    rng = F.when(F.col("_range") == 0, F.lit(1.0)).otherwise(F.col("_range"))
    out = per.withColumn("mae_over_range", F.col("mae") / rng)
    w = Window.orderBy(F.col("mae_over_range").desc(), F.col("feature"))
    return out.select("feature", "mse", "mae", "mae_over_range", F.row_number().over(w).alias("worst_rank"))


def compare_keywords(spark: SparkSession, root: str, complete: Callable[[str], str] | None = None) -> DataFrame:
    """TF-IDF keywords and text-model keywords side by side for every record."""
    rec = materialize(scraped_records(spark, root))
    tfidf = text.tfidf_keywords(rec, "key", "description", 5).withColumnRenamed("keywords", "tfidf_keywords")
    model = text.model_keywords(rec, "key", "description", complete or frequent_words_model(5), 5).withColumnRenamed(
        "keywords", "model_keywords"
    )
    return tfidf.join(model, "key", "left")


def _variance_filter_sql() -> str:
    from . import catalog as K

    dim = C.DIMENSIONS
    factor = f"CASE WHEN lower(regexp_extract(dimensions, '{dim}', 4)) IN ('cm', 'centimeters', 'centimetres') THEN 0.393701 ELSE 1.0 END"

    def part(i: int) -> str:
        return f"CASE WHEN regexp_matches(dimensions, '{dim}') THEN round(TRY_CAST(regexp_extract(dimensions, '{dim}', {i}) AS DOUBLE) * {factor}, 2) END"

    mixed, single = K._MIXED, K._SINGLE
    weight = f"""round(CASE WHEN regexp_matches(lower(item_weight), '{mixed}')
        THEN TRY_CAST(regexp_extract(lower(item_weight), '{mixed}', 1) AS DOUBLE) * 16.0
             + TRY_CAST(regexp_extract(lower(item_weight), '{mixed}', 2) AS DOUBLE)
        ELSE TRY_CAST(regexp_extract(lower(item_weight), '{single}', 1) AS DOUBLE) * CASE
          WHEN regexp_extract(lower(item_weight), '{single}', 2) IN ('ounces', 'ounce', 'oz') THEN 1.0
          WHEN regexp_extract(lower(item_weight), '{single}', 2) IN ('pounds', 'pound', 'lbs', 'lb') THEN 16.0
          WHEN regexp_extract(lower(item_weight), '{single}', 2) IN ('grams', 'gram', 'g') THEN 0.035274
          WHEN regexp_extract(lower(item_weight), '{single}', 2) IN ('kilograms', 'kilogram', 'kg') THEN 35.274 END END, 2)"""
    count = "CAST(TRY_CAST(replace(regexp_extract({x}, '([0-9][0-9,]*)', 1), ',', '') AS BIGINT) AS DOUBLE)"
    price_v = "TRY_CAST(replace(regexp_extract(price, '([0-9][0-9,]*(?:\\.[0-9]+)?)', 1), ',', '') AS DOUBLE)"
    exprs = {
        "price": f"CASE WHEN contains(price, 'EUR') OR contains(price, '€') THEN round({price_v} * 1.08, 2) ELSE {price_v} END",
        "rating": "round(TRY_CAST(regexp_extract(rating, '([0-9]+(?:\\.[0-9]+)?)\\s*out of', 1) AS DOUBLE), 1)",
        "number_of_reviews": count.format(x="number_of_reviews"),
        "print_length": count.format(x="print_length"),
        "weight_oz": f"CASE WHEN {weight} = 0 THEN NULL ELSE {weight} END",
        "length": part(1),
        "width": part(2),
        "height": part(3),
        "age": K.AGE_SQL_EXPR.format(x="reading_age"),
        "best_sellers_rank": "CAST(TRY_CAST(replace(regexp_extract(best_sellers_rank, '#([0-9][0-9,]*) in Books', 1), ',', '') AS BIGINT) AS DOUBLE)",
    }
    feats = ", ".join(f"{e} AS {n}" for n, e in exprs.items())
    rows = " UNION ALL ".join(f"SELECT '{n}' AS feature, VAR_POP({n}) AS variance FROM f" for n in NUMERIC_FEATURES)
    return f"""WITH {K.DEDUPE_CTE},
f AS (SELECT {feats} FROM d),
v AS ({rows})
SELECT feature, variance, COALESCE(variance > 0.01, false) AS kept,
       CAST(ROW_NUMBER() OVER (ORDER BY variance DESC NULLS LAST, feature) AS INTEGER) AS rank FROM v"""


VARIANCE_FILTER_SQL = _variance_filter_sql()
