"""Training logs: learning curves on one chained epoch axis, and the epoch
that early stopping keeps.

A log row is one (run, phase, epoch); rows sharing those keys are copies. The
step of a row is its 1-based position in its run ordered by phase then epoch.
Steps are numbered in (run, phase, epoch block) buckets and offset by the
sizes of earlier buckets, so a run with a very long log still spreads over
many window groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.operators.ranking import rank_within_groups

MEASURES = ("loss", "val_loss", "accuracy", "val_accuracy")
KEYS = ["run_id", "phase", "epoch"]

# Epochs per numbering bucket.
EPOCH_BLOCK = 1024


def distinct_epochs(history: DataFrame) -> DataFrame:
    """One row per (run_id, phase, epoch)."""
    return history.dropDuplicates(KEYS)


def with_steps(history: DataFrame) -> DataFrame:
    """Adds ``step`` (1-based, phases chained) and ``phase_start``."""
    rows = distinct_epochs(history).withColumn(
        "_b", F.col("phase").cast("long") * (1 << 32) + F.floor(F.col("epoch") / EPOCH_BLOCK)
    )
    ranked = rank_within_groups(rows, ["run_id"], ["phase", "epoch"], "_b", "step").drop("_b")
    firsts = rows.groupBy("run_id", "phase").agg(F.min("epoch").alias("_first_epoch"))
    first_phase = firsts.groupBy("run_id").agg(F.min("phase").alias("_first_phase"))
    marks = firsts.join(first_phase, "run_id")
    return ranked.join(marks, ["run_id", "phase"]).withColumn(
        "phase_start", (F.col("epoch") == F.col("_first_epoch")) & (F.col("phase") != F.col("_first_phase"))
    ).drop("_first_epoch", "_first_phase")


def training_curves(history: DataFrame) -> DataFrame:
    """One row per run, step and measure, with its value (NaN kept)."""
    stepped = with_steps(history)
    long = stepped.unpivot(
        ["run_id", "step", "phase", "epoch", "phase_start"], list(MEASURES), "measure", "value"
    )
    return long.select(
        "run_id",
        F.col("step").cast("int"),
        F.col("phase").cast("int"),
        F.col("epoch").cast("int"),
        "measure",
        F.col("value").cast("double"),
        "phase_start",
    )


def best_epoch_per_run(history: DataFrame) -> DataFrame:
    """Per run and phase: the epoch with the lowest validation loss (earliest
    on ties, NaN ignored), its loss and accuracy, the number of epochs
    logged and whether any loss is NaN."""
    rows = distinct_epochs(history)
    key = F.when(~F.isnan("val_loss") & F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch"))
    best = F.min_by(F.struct("epoch", "val_loss", "val_accuracy"), key)
    return rows.groupBy("run_id", "phase").agg(
        F.min("model_kind").alias("model_kind"),
        best.alias("_best"),
        F.count_distinct("epoch").cast("int").alias("n_epochs"),
        F.bool_or(F.isnan("loss") | F.isnan("val_loss")).alias("diverged"),
    ).select(
        "run_id",
        F.col("phase").cast("int"),
        "model_kind",
        F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best.val_loss").alias("best_val_loss"),
        F.col("_best.val_accuracy").alias("val_accuracy"),
        "n_epochs",
        F.coalesce("diverged", F.lit(False)).alias("diverged"),
    )
