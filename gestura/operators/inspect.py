"""Inspection: a label's n-th or newest recording, and long signal traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.config import ACCEL_CHANNELS, CHANNELS


class RecordingIndexError(IndexError):
    """Raised when a label has fewer recordings than the requested position."""


def nth_recording(first_rows: DataFrame, recs: DataFrame, label: str, n: int) -> DataFrame:
    """Every sample of the label's n-th recording by first appearance.

    ``n`` is 0-based; a negative ``n`` counts from the end. Only the label's
    count and the chosen id reach the driver (a top-k of n + 1 rows)."""
    mine = recs.filter(F.col("label") == label).select("source_file", "run_start")
    count = mine.count()
    pos = n if n >= 0 else count + n
    if pos < 0 or pos >= count:
        raise RecordingIndexError(f"label {label!r} has {count} recordings; position {n} is out of range")
    order = F.asc("run_start") if n >= 0 else F.desc("run_start")
    skip = n if n >= 0 else -n - 1
    chosen = mine.orderBy(order).offset(skip).limit(1).first()["source_file"]
    return (
        first_rows.filter(F.col("source_file") == chosen)
        .select("source_file", "label", "sample_idx", *CHANNELS)
        .orderBy("sample_idx")
    )


def last_recording(first_rows: DataFrame, recs: DataFrame, head: int = 5, label: str | None = None) -> DataFrame:
    """Per label (or for one label), the newest recording: the one whose first
    row comes last. Returns its first ``head`` samples with its length."""
    r = recs if label is None else recs.filter(F.col("label") == label)
    newest = r.groupBy("label").agg(
        F.max_by("source_file", "run_start").alias("source_file"),
        F.max_by("n_rows", "run_start").cast("long").alias("n_rows"),
    )
    rows = first_rows.filter(F.col("sample_idx") < head).select("source_file", "sample_idx", *CHANNELS)
    return newest.join(rows, "source_file").select(
        "label", "source_file", "n_rows", "sample_idx", *CHANNELS
    )


def signal_traces(first_rows: DataFrame, channels=CHANNELS) -> DataFrame:
    """Long table: one row per recording, sample and channel, with the sensor
    (accelerometer or gyroscope) of the channel."""
    long = first_rows.unpivot(["source_file", "sample_idx"], list(channels), "channel", "value")
    sensor = F.when(F.col("channel").isin(*ACCEL_CHANNELS), "accelerometer").otherwise("gyroscope")
    return long.select("source_file", sensor.alias("sensor"), "channel", "sample_idx", "value")
