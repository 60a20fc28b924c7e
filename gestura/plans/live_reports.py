"""Reports on live device logs: how well the deployed model does on each board, and how far
the boards' signals have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.operators import framing
from gestura.operators import model as mdl
from gestura.plans.datasets import captures
from gestura.plans.devices import parsed_lines
from gestura.plans.modeling import STORED_MODEL, stored_model
from gestura.plans.streams import WINDOW_SIZE, score_windows, window_features


def recognition_by_board(asked: DataFrame, samples: DataFrame, model: mdl.GestureModel) -> DataFrame:
    """Per device and requested label: captures, those named right, and the mean score.

    Captures with a missing or infinite value are left out."""
    own = samples.join(asked.select("device_id", "frame_no", "label"), ["device_id", "frame_no"])
    scored = score_windows(own.withColumn("window_no", F.col("frame_no")), model).withColumnRenamed("window_no", "frame_no")
    known = F.col("label").isin(*model.labels)
    counted = scored.join(asked.select("device_id", "frame_no", "label"), ["device_id", "frame_no"]).groupBy("device_id", "label").agg(
        F.count("*").alias("n"), F.count_if(F.col("pred_label") == F.col("label")).alias("n_right"), F.avg("score").alias("mean_score")
    )
    accuracy = F.when(known, F.col("n_right") / F.col("n"))
    return counted.select("device_id", "label", known.alias("known"), "n", "n_right", accuracy.alias("accuracy"), "mean_score")


def evaluate_live_captures(spark: SparkSession, folder: str, model_id: str = STORED_MODEL) -> DataFrame:
    """How well the deployed model recognises each gesture on each board."""
    return recognition_by_board(*captures(spark, folder), stored_model(spark, folder, model_id))


def feature_drift(parsed: DataFrame, model: mdl.GestureModel, size: int = WINDOW_SIZE) -> DataFrame:
    """Per device and feature: mean and deviation over its windows, in units of the model's scaler.

    Windows with a missing or infinite value are left out."""
    ticks = framing.window_ticks(parsed, size)
    full = framing.full_windows(ticks, size).select("device_id", "window_no")
    features = window_features(ticks.join(full, ["device_id", "window_no"]), model)
    names = mdl.model_feature_names(model)
    scaler = F.broadcast(features.sparkSession.createDataFrame(  # one row for each feature
        [(i, n, float(m), float(s)) for i, (n, m, s) in enumerate(zip(names, model.mean, model.scale, strict=True))],
        "pos int, feature string, mean double, scale double",
    ))
    z = features.select("device_id", F.posexplode("features").alias("pos", "x")).join(scaler, "pos").withColumn("z", (F.col("x") - F.col("mean")) / F.col("scale"))
    return z.groupBy("device_id", "feature").agg(F.count("*").alias("n_windows"), F.avg("z").alias("mean_z"), F.stddev_pop("z").alias("std_z"))


def device_drift(spark: SparkSession, folder: str, model_id: str = STORED_MODEL) -> DataFrame:
    """How far each board's live signals have moved from the data the model was scaled on."""
    return feature_drift(parsed_lines(spark, folder), stored_model(spark, folder, model_id))
