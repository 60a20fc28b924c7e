"""Fixed-count windows of device logs, kept up to date and scored while lines arrive.

Every micro-batch stores its new samples and cuts again the windows from the one that the
earliest of them falls into, so after each batch the stored windows are those that the
batch job would find in the lines received so far. A window may so be replaced when a
late line belongs before its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators import framing
from gestura.streaming.batch_store import BatchStore, run_batches

SCHEMAS = {
    "ticks": "device_id string, seq long, ts timestamp, " + ", ".join(f"{c} double" for c in CHANNELS),
    "windows": "device_id string, window_no long, first_seq long, last_seq long, first_ts timestamp, last_ts timestamp, n_ticks int",
    "scores": "device_id string, window_no long, pred_idx int, pred_label string, score double",
}


def store_at(spark: SparkSession, out: str) -> BatchStore:
    return BatchStore(spark, out, SCHEMAS, "window_no")


def windows(spark: SparkSession, out: str) -> DataFrame:
    """Every full window of the samples received so far, once."""
    return store_at(spark, out).current("windows")


def scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores of :func:`windows`."""
    return store_at(spark, out).current("scores")


def add_lines(parsed: DataFrame, batch_id: int, out: str, size: int, gap: int = 0, score: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store a micro-batch of parsed lines, and cut and score again the windows that it changes.

    ``score`` gets the samples of full windows (``device_id``, ``window_no``, ``sample_idx`` and
    channels) and returns the columns of table ``scores``.
    """
    store = store_at(parsed.sparkSession, out)
    known = store.read("ticks", batch_id).select("device_id", "seq")
    usable = parsed.filter(F.col("device_id").isNotNull() & (F.col("kind") == "sample"))
    store.write(framing.distinct_lines(usable).join(known, ["device_id", "seq"], "left_anti"), "ticks", batch_id)
    starts = store.current("windows", batch_id).selectExpr("device_id", "window_no no", "first_seq seq")
    placed = framing.window_ticks(store.cut_again(starts, "ticks", batch_id).withColumn("kind", F.lit("sample")), size, gap)
    store.write(store.renumbered(framing.full_windows(placed, size), batch_id), "windows", batch_id)
    if score:
        full = store.written("windows", batch_id).select("device_id", "window_no")
        store.write(score(store.renumbered(placed, batch_id).join(full, ["device_id", "window_no"])), "scores", batch_id)


def run(parsed: DataFrame, out: str, size: int = 250, gap: int = 0, score: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Cut everything that the stream ``parsed`` has available now into windows in ``out``."""
    run_batches(parsed, out, lambda batch, batch_id: add_lines(batch, batch_id, out, size, gap, score))
