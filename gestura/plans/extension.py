"""Extension of stored models with the gesture classes that a dataset adds."""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS, N_FFT
from gestura.operators import metrics, splits
from gestura.operators import model as mdl
from gestura.plans.modeling import fine_tune, save_trained
from gestura.plans.signals import ok_rows
from gestura.session import cut_lineage, work_dir
from gestura.sources.tables import read_table

#: From recordings' samples and a model card to (``source_file``, ``label``, ``features``).
Featurizer = Callable[[DataFrame, object], DataFrame]

RESULT = "model_id string, status string, new_labels array<string>, short_labels array<string>, test_f1 double"


def current_features(samples: DataFrame, card) -> DataFrame:
    """Moments and twenty bins of all channels, from the model's first bin on."""
    return mdl.feature_rows(samples, CHANNELS, N_FFT, card.first_bin)


def extension_status(usable: bool, classes: list[str], counts: dict[str, int], widths: tuple[int | None, int], least: int) -> str:
    """Why a model can't be extended with the labels of ``counts``, or ``extended``."""
    features, expected = widths
    if not usable:
        return "unusable"
    if features is not None and features != expected:
        return "width"
    if not counts.keys() - set(classes):
        return "no_new_label"
    if set(classes) - counts.keys():
        return "missing_label"
    return "too_few" if min(counts.values()) < least else "extended"


def extend(
    samples: DataFrame, params: DataFrame, cards: DataFrame, out: str,
    featurizers: dict[str, Featurizer] | None = None, min_per_label: int = 5,
) -> DataFrame:
    """Fine-tune every stored model that can take the new labels of some recordings.

    ``samples`` holds the rows of curated recordings; ``featurizers`` gives a model's own
    features by its id (:func:`current_features` where it has none). Returns one row for
    each model card: (``model_id``, ``status``, ``new_labels``, ``short_labels``,
    ``test_f1``). A model that is refused has its reason as status and doesn't stop the
    others. Under ``out`` are the widened models, their histories, and ``refused_labels``
    with the number of recordings of each label that is too small. Models and labels are
    few; samples and features stay on the executors."""
    spark = samples.sparkSession
    # Written once: every model reads all samples, and those of one recording.
    samples = cut_lineage(samples.select("source_file", "label", "sample_idx", *CHANNELS))
    recordings = cut_lineage(samples.groupBy("source_file").agg(F.first("label").alias("label")))
    counts = {r.label: r["count"] for r in recordings.groupBy("label").count().collect()}
    short = sorted(label for label, n in counts.items() if n < min_per_label)
    if short:
        warnings.warn(f"labels with fewer than {min_per_label} recordings: " + ", ".join(f"{x!r} has {counts[x]}" for x in short), stacklevel=2)
    usable = {r.model_id: r.usable for r in mdl.integrity(params, cards).collect()}
    expected = {r.model_id: r["count"] for r in params.filter("tensor = 'mean'").groupBy("model_id").count().collect()}
    assigned, _ = splits.three_way_split(recordings, 0.2, 0.2, 42, min_per_label)
    assigned = cut_lineage(assigned)
    refused = [(label, counts[label]) for label in short]
    spark.createDataFrame(refused, "label string, n_recordings long").write.mode("overwrite").parquet(f"{out}/refused_labels")

    one, found = recordings.first(), []
    for card in sorted(cards.collect(), key=lambda card: card.model_id):
        name, classes = card.model_id, list(card.labels)
        new = sorted(counts.keys() - set(classes))
        widths, f1 = (None, expected.get(name, 0)), None
        featurize = (featurizers or {}).get(name, current_features)
        if usable[name] and one:  # one recording tells the width
            widths = (featurize(samples.filter(F.col("source_file") == one.source_file), card).select(F.size("features")).first()[0], widths[1])
        status = extension_status(usable[name], classes, counts, widths, min_per_label)
        if status == "extended":
            rows, _ = mdl.assemble(featurize(samples, card), assigned)
            coded, model, history = fine_tune(cut_lineage(rows), mdl.load_model(params, cards, name))
            save_trained(spark, out, model, name, "finetune", history)
            f1 = held_out_f1(coded, model)
        found.append((name, status, new, short, f1))
    return spark.createDataFrame(found, RESULT)


def held_out_f1(coded: DataFrame, model: mdl.GestureModel) -> float | None:
    """Weighted F1 of a model on the test split."""
    scored = mdl.predict_proba(coded.filter("split = 'test'"), model).select(
        F.col("source_file").alias("pred_id"), F.lit("").alias("model_id"), "split", F.col("label_idx").alias("true_idx"), "probability"
    )
    row = metrics.weighted_prf(cut_lineage(scored)).filter("class_idx = -1").first()
    return row.f1 if row else None


def extend_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every stored model with the dataset's new gestures, or the reason why it can't have them."""
    params, cards = (read_table(spark, folder, name) for name in ("model_params", "model_cards"))
    return extend(ok_rows(spark, folder), params, cards, out or work_dir(spark, "extended"))
