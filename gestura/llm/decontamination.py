"""Benchmark passages inside documents, found by winnowing.

A text is fingerprinted by the smallest k-gram hash of each sliding window, so any
two texts that share a span as long as the window share a fingerprint. Documents that
share one with a benchmark item are searched for whole windows, and windows that
overlap or touch are extended into the stretches of words they cover. Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, small_side

#: Words are runs of ASCII digits and letters and of any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a k-gram.
GRAM = 5


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, with A-Z (and no other letters) lower-cased."""
    ascii_only = lambda w: F.length(w) == F.octet_length(w)
    return F.transform(words(text), lambda w: F.xxhash64(F.when(ascii_only(w), F.lower(w)).otherwise(F.translate(w, UPPER, LOWER))))


def over_spans(values: str, span: int, f) -> Column:
    """``f`` of every ``span`` neighbouring values of an array column; empty if it is shorter."""
    # The column is named twice, which keeps Spark from computing it anew for each span.
    starts = F.sequence(F.lit(1), F.size(values) - (span - 1))
    spans = F.transform(starts, lambda i: f(F.slice(values, i, span)))
    return F.when(F.size(values) >= span, spans).otherwise(F.array().cast("array<bigint>"))


def fingerprints(df: DataFrame, window: int) -> DataFrame:
    """Add ``marks``: for each window of the ``hashes`` column, its smallest k-gram hash."""
    gram = min(GRAM, window)
    return df.withColumn("grams", over_spans("hashes", gram, F.xxhash64)).withColumn(
        "marks", over_spans("grams", window - gram + 1, F.array_min)
    )


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """(``item_id``, ``length``, ``window_hash``, ``mark``) of every window of every item.

    An item of fewer words than ``window``, but not none, is one window, and its hash is
    its own fingerprint.
    """
    hashed = fingerprints(items.withColumn("hashes", word_hashes(F.col("text"))), window)
    whole = hashed.withColumn("windows", over_spans("hashes", window, F.xxhash64)).select(
        "item_id", F.lit(window).alias("length"), F.explode(F.arrays_zip("windows", "marks")).alias("x")
    )
    short = hashed.filter(F.size("hashes").between(1, window - 1)).select(
        "item_id", F.size("hashes").alias("length"), F.xxhash64("hashes").alias("window_hash")
    )
    return whole.selectExpr("item_id", "length", "x.windows window_hash", "x.marks mark").unionByName(
        short.withColumn("mark", F.col("window_hash"))
    ).distinct()


def placed_windows(length: int) -> Column:
    """(``at``, ``length``, ``window_hash``) of each run of ``length`` words."""
    place = lambda x, i: F.struct(i.alias("at"), F.lit(length).alias("length"), x.alias("window_hash"))
    return F.transform(over_spans("hashes", length, F.xxhash64), place)


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, share: float = 0.05,
) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    A window is ``window`` consecutive words of a benchmark item; a document word inside
    any occurrence of one is hit. Returns one row for each document row: (``doc_id``,
    ``n_words`` long, ``n_hit`` long, ``n_items`` long, ``items_sha256`` string,
    ``contaminated`` boolean). ``n_items`` counts the items with occurring windows, and
    ``items_sha256`` is the hash of their ids, sorted as text and joined by commas. A
    document is contaminated if at least ``share`` of its words are hit. Null texts have
    no words; documents and items without an id are left out; other columns are
    ignored. Ids should be distinct; rows that repeat an id share their hits.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    known = scratch.table(benchmark_windows(items.filter("item_id is not null"), window), "windows")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # at most `window` numbers

    hashed = texts.select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    marks = [F.col("marks")] + [over_spans("hashes", n, F.xxhash64) for n in lengths if n < window]
    marked = fingerprints(hashed, window).select("doc_id", F.explode(F.array_distinct(F.concat(*marks))).alias("mark"))
    suspects = scratch.table(
        marked.join(small_side(known.select("mark").distinct()), "mark", "left_semi").select("doc_id").distinct(), "suspects"
    )

    searched = texts.join(small_side(suspects), "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    spans = F.concat(*map(placed_windows, lengths), F.expr("cast(array() as array<struct<at:int,length:int,window_hash:bigint>>)"))
    found = scratch.table(
        searched.select("doc_id", F.explode(spans).alias("x")).select("doc_id", "x.*")
        .join(small_side(known.select("length", "window_hash").distinct()), ["length", "window_hash"], "left_semi"),
        "found",
    )

    before = Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        found.select("doc_id", "at", "length").distinct()
        .withColumn("covered", F.coalesce(F.max(F.col("at") + F.col("length")).over(before), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(F.lit(0), F.expr("at + length - greatest(at, covered)"))).alias("n_hit"))
    )
    owners = (
        found.select("doc_id", "length", "window_hash").distinct()
        .join(known.select("item_id", "length", "window_hash"), ["length", "window_hash"])
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return (
        texts.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .join(owners, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.greatest(F.size(F.coalesce("items", F.expr("cast(array() as array<string>)"))), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", F.coalesce("items", F.expr("cast(array() as array<string>)"))), 256).alias("items_sha256"),
            F.expr(f"coalesce(n_hit, 0) > 0 and n_hit >= {share}BD * n_words").alias("contaminated"),
        )
    )
