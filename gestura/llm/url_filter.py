"""URL verdicts by rule, and by gradient-boosted trees where no rule fits.

The trees see lexical features only and learn from URLs that rules have labelled.
Everything is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, small_side

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_blocked", "suffix_share")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` to (``url``); both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumn("host", F.translate(host, upper, lower)).withColumn(
        "path", F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    )


def matching_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest (rule, verdict) that fits ``host`` and ``path``, as columns; null if none does.

    A rule is a host, which stands for its subdomains too, and the beginning of a path.
    """
    chosen, verdicts = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        chosen, verdicts = F.when(fits, F.lit(rule)).otherwise(chosen), F.when(fits, F.lit(verdict)).otherwise(verdicts)
    return chosen, verdicts


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL's text alone gives, and its ``suffix``."""
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
    size = F.greatest(F.length("link"), F.lit(1))
    shares = F.transform(F.array_distinct(F.split("link", "")), lambda c: (F.length("link") - F.length(F.replace("link", c, F.lit("")))) / size)
    return (
        urls.withColumn("link", F.coalesce("url", F.lit("")))
        .withColumn("url_length", F.length("link"))
        .withColumn("host_length", F.length("host"))
        .withColumn("path_length", F.length("path"))
        .withColumn("depth", count(F.col("path"), "/"))
        .withColumn("host_parts", count(F.col("host"), "."))
        .withColumn("digit_ratio", F.length(F.regexp_replace("link", "[^0-9]", "")) / size)
        .withColumn("hyphens", count(F.col("host"), "-"))
        .withColumn("entropy", F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)))
        .withColumn("parameters", count(F.col("link"), "=") + count(F.col("link"), "&"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )


def judge(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
    labelled_rows: int = 20_000, trees: int = 15, depth: int = 4,
) -> DataFrame:
    """Give every URL a verdict.

    ``rules`` are (``allow`` or ``block``, ``host/path``) pairs; the longest that fits
    decides. The other URLs are judged by trees fitted on about ``labelled_rows`` of the
    URLs that rules decide, chosen by a hash. If those have one verdict only, it holds for
    all; without any, URLs are allowed. Returns one row for each row of ``pages``:
    (``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` double, null
    where a rule decides). Null URLs have an empty host and path.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    rule, decided = matching_rule(rules)
    parts = with_parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))
    urls = scratch.table(lexical_features(parts.withColumn("rule", rule).withColumn("decided", decided)).drop("link"), "urls")

    seen = {r.decided: r["count"] for r in urls.filter("decided is not null").groupBy("decided").count().collect()}
    out = ["page_id", "host", "path", "rule"]
    if len(seen) < 2:
        only = F.lit(next(iter(seen), "allow"))
        return urls.select(*out, F.coalesce("decided", only).alias("verdict"), F.lit(None).cast("double").alias("block_score"))

    total = sum(seen.values())
    suffixes = urls.groupBy("suffix").agg(
        F.count("*").alias("n"), F.count("decided").alias("known"), F.count_if(F.col("decided") == "block").alias("blocked")
    )
    prior = seen["block"] / total
    known = suffixes.selectExpr("suffix", f"(blocked + {prior}D) / (known + 1) suffix_blocked", "ln(n + 1) suffix_share")
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls.join(small_side(known), "suffix"))
    sample = ready.filter("decided is not null").filter(F.expr("pmod(xxhash64(url), 1000000)") < 1_000_000 * labelled_rows / total)
    examples = scratch.table(sample.select("features", (F.col("decided") == "block").cast("double").alias("blocked")), "examples")
    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(examples)
    score = vector_to_array("probability")[1]
    judged = model.transform(ready).withColumn("block_score", F.when(F.col("decided").isNull(), score))
    verdict = F.coalesce("decided", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scratch.result(judged.select(*out, verdict.alias("verdict"), "block_score"))
