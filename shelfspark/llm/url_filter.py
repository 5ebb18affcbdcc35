"""Judging pages by their URL: rules first, then a classifier on character n-grams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored

_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))


def _fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting.insert(0, F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fitting)


def _ngrams(rows: DataFrame, features: int, n: int) -> DataFrame:
    """``rows`` with ``features``: hashed character n-grams of host and path, told apart by their edges."""
    text = F.concat(F.lit("^"), F.col("host"), F.lit("|"), F.col("path"), F.lit("$"))
    chars = rows.withColumn("_chars", F.split(text, ""))
    grams = NGram(n=n, inputCol="_chars", outputCol="_grams").transform(chars)
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True)
    return hashed.transform(grams).drop("_chars", "_grams")


def judged_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: DataFrame | None = None,
    max_labelled: int = 20_000,
    features: int = 1 << 16,
    n: int = 4,
) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    ``rules`` maps a host with a path prefix (``example.org/en/``) to ``allow``
    or ``block``; a rule holds for the host and its subdomains, and the longest
    one wins. Other URLs get the verdict of a logistic regression on hashed
    character n-grams of host and path. It learns from ``labelled`` (``url``,
    ``verdict``), by default the pages that a rule decides, and from
    ``max_labelled`` different ones at most, chosen by hash.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where the model
    decides), ``verdict`` and ``p_block``. A null url has an empty host and
    path. With labels of one kind only, that kind is the model's verdict, and
    without any it is ``allow``.
    """
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    said = F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow")
    parts = _split(pages.select("page_id", "url")).withColumn("rule", _fitting_rule(rules)).withColumn("said", said)
    known = parts.select("host", "path", F.col("said").alias("verdict"))
    if labelled is not None:
        known = _split(labelled).select("host", "path", "verdict")
    sample = stored(
        known.filter("verdict IS NOT NULL").distinct().orderBy(F.xxhash64("host", "path")).limit(max_labelled).coalesce(1)
    )
    kinds = {r.verdict for r in sample.select("verdict").distinct().collect()}
    out = parts.drop("url")
    if len(kinds) == 2:
        label = (F.col("verdict") == "block").cast("double").alias("label")
        train = _ngrams(sample, features, n).select("_features", label)
        model = LogisticRegression(featuresCol="_features", regParam=0.001, maxIter=30, probabilityCol="_p").fit(train)
        scored = model.transform(_ngrams(out, features, n))
        out = scored.withColumn("p_block", vector_to_array("_p")[1])
    else:
        out = out.withColumn("p_block", F.lit(float(kinds == {"block"})))
    model_says = F.when(F.col("p_block") > 0.5, "block").otherwise("allow")
    return out.select("page_id", "host", "path", "rule", F.coalesce("said", model_says).alias("verdict"), "p_block")
