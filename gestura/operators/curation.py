"""Recording verdicts, curation, copies, profile and manifest of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.config import CHANNELS, MAX_SAMPLES, MIN_SAMPLES, REQUIRED_COLUMNS
from gestura.functions.labels import trim_label
from gestura.operators.runs import first_run_samples


def validate_recordings(
    recs: DataFrame, min_n: int = MIN_SAMPLES, max_n: int = MAX_SAMPLES, finite: bool = True
) -> DataFrame:
    """A verdict per recording (first run) and the first failing reason:
    empty, length outside ``[min_n, max_n]``, a missing cell, an infinite cell."""
    n = F.col("n_rows")
    reason = (
        F.when(n == 0, "empty")
        .when((n < min_n) | (n > max_n), "length")
        .when(F.col("n_missing_rows") > 0, "missing")
    )
    if finite:
        reason = reason.when(F.col("n_infinite_rows") > 0, "not_finite")
    return recs.select(
        "source_file",
        "label",
        "origine",
        F.col("n_rows").cast("long").alias("n_rows"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def curation_status(recs: DataFrame, min_n: int = MIN_SAMPLES, max_n: int = MAX_SAMPLES) -> DataFrame:
    """One row per source file with its curation status: conflicting labels,
    length, missing, not finite, or ok. Identical copies do not change it."""
    n = F.col("n_rows")
    status = (
        F.when(F.col("n_labels") > 1, "conflicting_labels")
        .when((n < min_n) | (n > max_n), "length")
        .when(F.col("n_missing_rows") > 0, "missing")
        .when(F.col("n_infinite_rows") > 0, "not_finite")
        .otherwise("ok")
    )
    return recs.select(
        "source_file",
        "label",
        "origine",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_runs") - 1).cast("int").alias("copies"),
        F.col("n_labels").cast("int").alias("labels"),
        status.alias("status"),
        "run_start",
    )


def ok_samples(samples: DataFrame, status: DataFrame) -> DataFrame:
    """First-run rows of the recordings whose status is ok, with trimmed label."""
    return first_run_samples(samples, status.filter(F.col("status") == "ok"))


def quarantined_samples(samples: DataFrame, status: DataFrame) -> DataFrame:
    """Every row of the rejected recordings, with their status."""
    bad = status.filter(F.col("status") != "ok").select("source_file", "status")
    return samples.join(bad, "source_file", "inner")


def write_curated(samples: DataFrame, status: DataFrame, store: str) -> None:
    """Write the curated store and the quarantine, replacing earlier outputs so
    that a rerun on the same input leaves both unchanged.

    ``{store}/curated`` holds the first run of each ok recording, partitioned
    by label; ``{store}/quarantine`` holds the rows of rejected recordings.
    """
    cols = ["source_file", "label", "origine", "sample_idx", "line_no"] + list(CHANNELS)
    (
        ok_samples(samples, status)
        .select(*cols)
        .repartition("source_file")
        .sortWithinPartitions("source_file", "sample_idx")
        .write.mode("overwrite")
        .partitionBy("label")
        .parquet(f"{store}/curated")
    )
    (
        quarantined_samples(samples, status)
        .select("status", "line_no", "source_file", "label", "origine", *CHANNELS)
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(f"{store}/quarantine")
    )


def conflicting_recordings(indexed: DataFrame, recs: DataFrame, channels=CHANNELS) -> DataFrame:
    """Files exported more than once or filed under more than one label.

    ``identical`` is true when every run has the first run's length, label and
    channel values (NaN equal to NaN, null equal to null). Only the rows of the
    conflicting files are compared, each against the first run's row of the
    same ``sample_idx``.
    """
    conflicts = recs.filter((F.col("n_runs") > 1) | (F.col("n_labels") > 1))
    rows = indexed.join(conflicts.select("source_file"), "source_file", "left_semi").withColumn(
        "_tl", trim_label("label")
    )
    first = rows.join(conflicts.select("source_file", "run_start"), ["source_file", "run_start"], "left_semi")
    first = first.select(
        "source_file",
        "sample_idx",
        F.col("_tl").alias("_f_label"),
        *[F.col(c).alias(f"_f_{c}") for c in channels],
    )
    same = F.col("_tl").eqNullSafe(F.col("_f_label"))
    for c in channels:
        same = same & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    compared = rows.join(first, ["source_file", "sample_idx"], "left").withColumn(
        "_same", F.coalesce(same, F.lit(False))
    )
    per_run = compared.groupBy("source_file", "run_start").agg(
        F.count(F.lit(1)).alias("_len"), F.bool_and("_same").alias("_all_same")
    )
    verdict = (
        per_run.join(conflicts.select("source_file", F.col("n_rows").alias("_first_len")), "source_file")
        .groupBy("source_file")
        .agg(F.bool_and((F.col("_len") == F.col("_first_len")) & F.col("_all_same")).alias("identical"))
    )
    return conflicts.join(verdict, "source_file").select(
        "source_file",
        F.col("n_runs").cast("int").alias("n_runs"),
        "labels",
        F.col("n_rows_all").cast("long").alias("n_rows"),
        "identical",
    )


def dataset_profile(recs: DataFrame) -> DataFrame:
    """One row: rows, required columns, missing cells (null, or NaN in a
    channel), recordings and recordings that occur more than once.

    Everything comes from the recording table, so the export is read once."""
    return recs.agg(
        F.coalesce(F.sum("n_rows_all"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(REQUIRED_COLUMNS)).cast("int").alias("n_columns"),
        F.coalesce(F.sum("n_missing_cells_all"), F.lit(0)).cast("long").alias("missing_cells"),
        F.count(F.lit(1)).cast("long").alias("n_recordings"),
        F.count_if(F.col("n_runs") > 1).cast("long").alias("repeated_recordings"),
    )


def recording_manifest(samples: DataFrame) -> DataFrame:
    """Rows per (source_file, label, origine) as stored, copies included."""
    return samples.groupBy("source_file", "label", "origine").agg(
        F.count(F.lit(1)).alias("nombre_echantillons")
    )
