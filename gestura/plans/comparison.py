"""Comparison of stored models on recordings that none of them should have seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators import metrics
from gestura.operators import model as mdl
from gestura.plans.signals import ok_rows
from gestura.plans.splits import assignment
from gestura.session import cut_lineage
from gestura.sources.tables import read_table

MOMENTS = 3


def model_features(model: mdl.GestureModel, bins: int) -> F.Column:
    """A model's own features, cut out of vectors with ``bins`` bins from bin 0 for each channel."""
    width = MOMENTS + bins
    parts = []
    for channel in model.channels:
        start = CHANNELS.index(channel) * width + 1
        parts += [F.slice("features", start, MOMENTS), F.slice("features", start + MOMENTS + model.first_bin, model.n_fft)]
    return F.concat(*parts)


def compare_models(held_out: DataFrame, params: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per model card: whether it is usable, and how well it names ``held_out`` recordings.

    The samples are read once, into the widest spectrum that any model needs. Recordings of
    labels that a model lacks are counted but not scored; a model that is not usable has
    nulls. The models are the rows of ``cards``, a few that the driver goes through."""
    usable = mdl.integrity(params, cards).select("model_id", "usable")
    models = {r.model_id: mdl.load_model(params, cards, r.model_id) for r in usable.filter("usable").collect()}
    bins = max((m.first_bin + m.n_fft for m in models.values()), default=1)
    features = cut_lineage(mdl.feature_rows(held_out, CHANNELS, bins, 0).select("source_file", "label", "features"))
    result = usable
    scored = None
    for model_id, model in models.items():
        labels = F.array(*map(F.lit, model.labels))
        own = features.withColumns({"features": model_features(model, bins), "true_idx": F.nullif(F.array_position(labels, F.col("label")), F.lit(0)) - 1})
        rows = mdl.predict_proba(own, model).select(
            F.concat_ws("#", F.lit(model_id), "source_file").alias("pred_id"), F.lit(model_id).alias("model_id"), F.lit("test").alias("split"),
            F.col("true_idx").cast("int"), "probability",
        )
        scored = rows if scored is None else scored.unionByName(rows)
    names = ["n_scored", "n_unknown", "accuracy", "loss", "f1"]
    if scored is None:
        types = ["long", "long", "double", "double", "double"]
        return result.select("*", *[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)])
    scored = cut_lineage(scored)
    counts = scored.groupBy("model_id").agg(F.count("true_idx").alias("n_scored"), F.count_if(F.col("true_idx").isNull()).alias("n_unknown"))
    means = metrics.accuracy_and_loss(scored).select("model_id", "accuracy", "loss")
    f1 = metrics.weighted_prf(scored).filter("class_idx = -1").select("model_id", "f1")
    found = counts.join(means, "model_id", "left").join(f1, "model_id", "left")
    count = lambda c: F.when(F.col("usable"), F.coalesce(c, F.lit(0))).cast("long").alias(c)
    return result.join(found, "model_id", "left").select("model_id", "usable", count("n_scored"), count("n_unknown"), "accuracy", "loss", "f1")


def compare_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """How well each stored model names the test recordings, to choose the one to deploy."""
    test = assignment(spark, folder).filter("split = 'test'").select("source_file")
    held_out = ok_rows(spark, folder).join(test, "source_file", "left_semi")
    return compare_models(held_out, read_table(spark, folder, "model_params"), read_table(spark, folder, "model_cards"))
