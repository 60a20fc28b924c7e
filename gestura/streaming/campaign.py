"""A collection campaign over live device logs.

Captures are framed as their lines arrive. Each micro-batch brings the list of kept
recordings up to date: recordings kept before stay, new valid captures fill the room that
their label has left. A kept frame that late lines make invalid gives its place back. Lists
are stored under the batch's id and computed from what earlier batches stored, so a restart
after any batch keeps nothing twice and exceeds no quota.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestura.config import CAPTURED_ORIGIN, CHANNELS
from gestura.functions.labels import label_slug
from gestura.functions.values import is_infinite, is_missing
from gestura.operators import framing
from gestura.streaming import live_frames
from gestura.streaming.batch_store import BatchStore, run_batches

_FRAME = "frame_no long, n_samples long, first_seq long, last_seq long, end_seq long, first_ts timestamp"
SCHEMAS = {
    "candidates": f"device_id string, label string, {_FRAME}",
    "kept": f"label string, number long, source_file string, origine string, device_id string, {_FRAME}, stored_in long",
    "recordings": "source_file string, label string, origine string, sample_idx int, " + ", ".join(f"{c} double" for c in CHANNELS),
}


def _store(spark: SparkSession, out: str) -> BatchStore:
    return live_frames.store_at(spark, out, **SCHEMAS)


def _latest(store: BatchStore) -> DataFrame:
    """The last list of kept recordings; every list has a row without a label, so that none is empty."""
    last = store.read("kept").agg(F.max("batch").alias("batch"))
    return store.read("kept").join(F.broadcast(last), "batch").filter("label is not null")  # one row


def kept(spark: SparkSession, out: str) -> DataFrame:
    """One row per kept recording, numbered from 1 within its label."""
    return _latest(_store(spark, out)).select("label", "number", "source_file", "device_id", "frame_no", "n_samples", "origine")


def recordings(spark: SparkSession, out: str) -> DataFrame:
    """The samples of all kept recordings."""
    store = _store(spark, out)
    own = _latest(store).selectExpr("source_file", "stored_in batch")
    return store.read("recordings").join(own, ["source_file", "batch"], "left_semi").select(*store.names("recordings"))


def choose(candidates: DataFrame, before: DataFrame, targets: DataFrame, batch_id: int) -> DataFrame:
    """The recordings kept after a batch, given those kept ``before``.

    Of a label's candidates those kept before come first, then the earliest."""
    most = targets.agg(F.max("quota")).first()[0] or 0
    known = before.selectExpr(
        "device_id", "end_seq", "number _number", "source_file _source_file", "struct(first_seq, last_seq, n_samples) _rows", "stored_in _stored_in"
    )
    order = Window.partitionBy("label").orderBy(F.col("_number").asc_nulls_last(), "first_ts", "device_id", "frame_no")
    # The fixed bound lets Spark drop most candidates of a label before they meet in one task.
    ranked = candidates.join(known, ["device_id", "end_seq"], "left").withColumn("number", F.row_number().over(order)).filter(F.col("number") <= int(most))
    named = (
        ranked.join(targets.select("label", "quota"), "label").filter("number <= quota")
        .withColumn("number", F.col("number").cast("long"))
        .withColumn("source_file", F.concat_ws("_", label_slug("label"), F.format_string("%03d", "number"), framing.utc_stamp(F.unix_micros("first_ts"))))
    )
    same = F.expr("source_file = _source_file and struct(first_seq, last_seq, n_samples) = _rows")
    return named.withColumns({"origine": F.lit(CAPTURED_ORIGIN), "stored_in": F.when(same, F.col("_stored_in")).otherwise(F.lit(batch_id))})


def add_lines(parsed: DataFrame, batch_id: int, out: str, requests: DataFrame, targets: DataFrame) -> None:
    """Frame a micro-batch and keep what the campaign still needs of it."""
    spark = parsed.sparkSession
    live_frames.add_lines(parsed, batch_id, out)
    store = _store(spark, out)
    unusable = F.lit(False)
    for c in CHANNELS:
        unusable = unusable | is_missing(c) | is_infinite(c)
    bad = store.written("samples", batch_id).filter(unusable).select("device_id", "frame_no").distinct()
    asked = framing.requested_captures(store.written("frames", batch_id), requests)
    found = asked.join(targets.select("label"), "label", "left_semi").join(bad, ["device_id", "frame_no"], "left_anti")
    store.write(found, "candidates", batch_id)

    before = store.written("kept", batch_id - 1).filter("label is not null")
    now = choose(store.current("candidates", batch_id + 1), before, targets, batch_id).select(*store.names("kept"))
    marker = spark.range(1).select(*[F.lit(None).cast(x.dataType).alias(x.name) for x in now.schema])
    store.write(now.unionByName(marker), "kept", batch_id)
    new = store.written("kept", batch_id).filter(F.col("stored_in") == batch_id)
    rows = store.current("samples", batch_id + 1).join(new.select("device_id", "frame_no", "source_file", "label", "origine"), ["device_id", "frame_no"])
    store.write(rows, "recordings", batch_id)


def run(parsed: DataFrame, out: str, requests: DataFrame, targets: DataFrame) -> None:
    """Collect from everything that the stream ``parsed`` has available now into ``out``.

    ``requests`` tell which label each capture was made for, ``targets`` how many
    recordings each label needs."""
    run_batches(parsed, out, lambda batch, batch_id: add_lines(batch, batch_id, out, requests, targets))
