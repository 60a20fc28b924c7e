"""Frames of device logs, kept up to date while lines arrive.

Every micro-batch stores its new lines, then cuts again only what they can have
changed: for each device that sent something, the log from the frame that the
earliest new line falls into. Lines may so arrive in any order and however late,
``seq`` may start anywhere and have gaps, and after each batch the stored frames are
those that the batch job would find in the lines received so far.

No state is held in memory; see :mod:`gestura.streaming.batch_store`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS, FRAME_TIMEOUT_S
from gestura.operators import framing
from gestura.streaming.batch_store import BatchStore, run_batches

_CHANNELS = ", ".join(f"{c} double" for c in CHANNELS)
SCHEMAS = {
    "lines": f"device_id string, seq long, ts timestamp, kind string, {_CHANNELS}",
    "frames": "device_id string, frame_no long, status string, n_samples long, first_seq long, last_seq long, "
    "first_ts timestamp, last_ts timestamp, end_seq long",
    "samples": f"device_id string, frame_no long, sample_idx int, seq long, ts timestamp, {_CHANNELS}",
}


def store_at(spark: SparkSession, out: str, **more: str) -> BatchStore:
    """The stored frames in ``out``; ``more`` gives columns of further tables kept with them."""
    return BatchStore(spark, out, SCHEMAS | more, "frame_no")


def frames(spark: SparkSession, out: str) -> DataFrame:
    """Every frame of the lines received so far, once."""
    return store_at(spark, out).current("frames")


def samples(spark: SparkSession, out: str) -> DataFrame:
    """The kept samples of :func:`frames`, numbered from 0 in each frame."""
    return store_at(spark, out).current("samples")


def add_lines(parsed: DataFrame, batch_id: int, out: str, timeout_s: float = FRAME_TIMEOUT_S) -> None:
    """Store a micro-batch of parsed lines and cut again the frames that it changes."""
    store = store_at(parsed.sparkSession, out)
    known = store.read("lines", batch_id).select("device_id", "seq")
    usable = parsed.filter(F.col("device_id").isNotNull() & F.col("kind").isin("sample", "end", "fault"))
    store.write(framing.distinct_lines(usable).join(known, ["device_id", "seq"], "left_anti"), "lines", batch_id)
    starts = store.current("frames", batch_id).select("device_id", F.col("frame_no").alias("no"), F.coalesce("first_seq", "end_seq").alias("seq"))
    changed = store.cut_again(starts, "lines", batch_id)
    # Frames and samples read the cut log several times. It stays on disk for this batch only.
    segs = framing.segments(changed).persist(StorageLevel.DISK_ONLY)
    try:
        cut, kept = framing.frame_segments(segs, timeout_s)
        store.write(store.renumbered(framing.frame_samples(kept), batch_id), "samples", batch_id)
        store.write(store.renumbered(cut, batch_id), "frames", batch_id)
    finally:
        segs.unpersist()


def run(parsed: DataFrame, out: str) -> None:
    """Frame everything that the stream ``parsed`` has available now into ``out``."""
    run_batches(parsed, out, lambda batch, batch_id: add_lines(batch, batch_id, out))
