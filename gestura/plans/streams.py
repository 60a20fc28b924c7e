"""Streaming jobs over device logs: frames, count windows, live scoring and collection.

Each job reads ``device_lines`` as a stream, runs it over everything
available into a fresh folder of the shared work area (with its
checkpoint beside it) and returns what is stored there as a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.functions.values import is_infinite, is_missing
from gestura.operators import framing
from gestura.operators import model as mdl
from gestura.plans.modeling import STORED_MODEL, classify, stored_model
from gestura.session import stored, work_dir
from gestura.sources.tables import read_table
from gestura.streaming import campaign, live_frames, live_windows

WINDOW_SIZE = 250


def stream_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """``device_lines`` read as a stream (schema taken from the files). A
    folder is watched for new files; a single file is watched by name in its
    folder, so files landing later under the same name pattern are picked up."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if stored(spark, path, file_only=True):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def device_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return framing.parse_lines(stream_lines(spark, os.path.join(folder, "device_lines.parquet")))


def stream_device_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames of every device's log, stored with their samples as lines arrive."""
    out = work_dir(spark, "stream-frames")
    live_frames.run(device_line_stream(spark, folder), out)
    return live_frames.frames(spark, out)


def stream_frame_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The samples of every frame that a stream finds in the device logs."""
    out = work_dir(spark, "stream-frames")
    live_frames.run(device_line_stream(spark, folder), out)
    return live_frames.samples(spark, out).select("device_id", "frame_no", "sample_idx", *CHANNELS)


def stream_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-count windows of every device's ticks, each once."""
    out = work_dir(spark, "stream-windows")
    live_windows.run(device_line_stream(spark, folder), out, WINDOW_SIZE)
    return live_windows.windows(spark, out)


def window_features(ticks: DataFrame, model: mdl.GestureModel) -> DataFrame:
    """(``device_id``, ``window_no``, ``features``) of every window whose values are all finite."""
    key = ["device_id", "window_no"]
    unusable = F.lit(False)
    for c in model.channels:
        unusable = unusable | is_missing(c) | is_infinite(c)
    finite = ticks.join(ticks.filter(unusable).select(*key).distinct(), key, "left_anti")
    # One recording for each window; its id is parted again afterwards.
    name = F.concat_ws("#", F.col("window_no").cast("string"), "device_id")
    rows = finite.select(name.alias("source_file"), F.lit(None).cast("string").alias("label"), "sample_idx", *model.channels)
    number = F.substring_index("source_file", "#", 1)
    device = F.substr("source_file", F.length(number) + 2)
    return mdl.featurize_for(rows, model).select(device.alias("device_id"), number.cast("long").alias("window_no"), "features")


def score_windows(ticks: DataFrame, model: mdl.GestureModel) -> DataFrame:
    """Label and score of every window whose values are all finite, from its samples."""
    return classify(window_features(ticks, model), model).select("device_id", "window_no", "pred_idx", "pred_label", "score")


def stream_classify_windows(spark: SparkSession, folder: str, model_id: str = STORED_MODEL) -> DataFrame:
    """Label and score of every window, scored as its micro-batch arrives."""
    model = stored_model(spark, folder, model_id)
    out = work_dir(spark, "stream-scores")
    live_windows.run(device_line_stream(spark, folder), out, WINDOW_SIZE, score=lambda ticks: score_windows(ticks, model))
    return live_windows.scores(spark, out)


def collect_campaign_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign over the logs of all devices: valid captures are filed under the
    label they were requested for until it has its quota of recordings."""
    out = work_dir(spark, "campaign")
    requests, targets = (read_table(spark, folder, name) for name in ("capture_requests", "campaign_targets"))
    campaign.run(device_line_stream(spark, folder), out, requests, targets)
    return campaign.kept(spark, out)
