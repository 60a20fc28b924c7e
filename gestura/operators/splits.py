"""Leak-free splits: whole recordings, stratified by label, reproducible.

Within a label, recordings are ordered by ``md5(seed|stage|source_file)`` and
then by id, and the first ``ceil(fraction * n)`` are held out. The order does
not depend on partitioning or on other labels. Ranking runs per (label, hash
prefix) bucket, so a dominant label is spread over many window groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.operators.ranking import rank_within_groups

# Leading hex digits of the hash used as the ranking bucket (16^4 buckets).
PREFIX_DIGITS = 4


def _ranked(recs: DataFrame, seed: int, stage: str) -> DataFrame:
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(stage), F.col("source_file")))
    df = recs.withColumn("_h", h).withColumn(
        "_hb", F.conv(F.substring("_h", 1, PREFIX_DIGITS), 16, 10).cast("int")
    )
    return rank_within_groups(df, ["label"], ["_h", "source_file"], "_hb", "_rank").drop("_hb")


def hold_out(recs: DataFrame, fraction: float, seed: int = 42, stage: str = "test") -> DataFrame:
    """Adds ``held_out`` and ``_n`` (the label's recording count) to one row
    per recording (columns ``source_file``, ``label``)."""
    counts = recs.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    ranked = _ranked(recs, seed, stage).join(counts, "label")
    quota = F.ceil(F.lit(float(fraction)) * F.col("_n"))
    return ranked.withColumn("held_out", F.col("_rank") <= quota).withColumn("_quota", quota)


def stratified_group_split(
    recs: DataFrame, fraction: float = 0.25, seed: int = 42, stage: str = "test"
) -> tuple[DataFrame, DataFrame]:
    """(assignment, left-out labels): ``held_out`` per recording, and the
    labels whose training side would be empty, which are left out."""
    marked = hold_out(recs, fraction, seed, stage)
    empty_train = F.col("_quota") >= F.col("_n")
    kept = marked.filter(~empty_train).select("source_file", "label", "held_out")
    left_out = (
        marked.filter(empty_train)
        .groupBy("label")
        .agg(F.first("_n").alias("n_recordings"))
        .withColumn("reason", F.lit("empty training side"))
    )
    return kept, left_out


def three_way_split(
    recs: DataFrame,
    test: float = 0.25,
    validation: float = 0.2,
    seed: int = 42,
    min_per_label: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """(assignment, left-out labels). Test is held out first over each
    label's recordings, then validation over the rest; the remainder trains.
    Labels with fewer than ``min_per_label`` recordings are left out."""
    counts = recs.groupBy("label").agg(F.count(F.lit(1)).alias("n_recordings"))
    small = counts.filter(F.col("n_recordings") < min_per_label).withColumn(
        "reason", F.lit(f"fewer than {min_per_label} recordings")
    )
    usable = recs.join(small.select("label"), "label", "left_anti")
    first = hold_out(usable, test, seed, "test")
    test_side = first.filter("held_out").select("source_file", "label", F.lit("test").alias("split"))
    rest = first.filter(~F.col("held_out")).select("source_file", "label")
    second = hold_out(rest, validation, seed, "validation")
    other = second.select(
        "source_file", "label", F.when(F.col("held_out"), "validation").otherwise("train").alias("split")
    )
    return test_side.unionByName(other), small


def split_label_report(assigned: DataFrame) -> DataFrame:
    """Per label: recordings on each side, their total and each side's percent."""
    wide = assigned.groupBy("label").pivot("split", ["train", "validation", "test"]).agg(F.count(F.lit(1)))
    n = {s: F.coalesce(F.col(s), F.lit(0)).cast("long") for s in ("train", "validation", "test")}
    total = n["train"] + n["validation"] + n["test"]
    return wide.select(
        "label",
        n["train"].alias("n_train"),
        n["validation"].alias("n_validation"),
        n["test"].alias("n_test"),
        total.alias("n_total"),
        *[F.bround(F.try_divide(100.0 * n[s], total), 1).alias(f"pct_{s}") for s in ("train", "validation", "test")],
    )


def split_row_share(assigned: DataFrame, recs: DataFrame) -> DataFrame:
    """Count and percent (2 decimals) of sample rows in each split; ``recs``
    carries each recording's ``n_rows``."""
    per = (
        assigned.join(recs.select("source_file", "n_rows"), "source_file")
        .groupBy("split")
        .agg(F.sum("n_rows").cast("long").alias("n_rows"))
        .withColumn("_k", F.lit(0))
    )
    # One row (at most three splits summed), joined on a constant key.
    total = per.groupBy("_k").agg(F.sum("n_rows").alias("_t"))
    return per.join(F.broadcast(total), "_k").select(
        "split", "n_rows", F.bround(F.try_divide(100.0 * F.col("n_rows"), F.col("_t")), 2).alias("pct")
    )
