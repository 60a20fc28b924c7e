"""Evaluation of scored windows: argmax labels, confusion matrix, weighted
precision / recall / F1, exact one-vs-rest ROC AUC, accuracy and loss.

Input rows carry ``model_id``, ``split``, ``true_idx`` and ``probability``
(one entry per class of the model). Every metric is a grouped aggregate with a
map-side partial stage; the class grid comes from the model catalogue and is
(groups x classes x classes) in size, independent of the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.functions.values import argmax_index
from gestura.operators.ranking import prefix_sum_within_groups

GROUP = ["model_id", "split"]

# Probabilities are clipped to [EPS, 1 - EPS] before the logarithm of the loss.
EPS = 1e-7

# The four lines of the metrics report, in report order.
REPORT_METRICS = (
    "Area under ROC Curve",
    "Weighted average Precision",
    "Weighted average Recall",
    "Weighted average F1 score",
)

# Score buckets used to spread one class's ROC sweep over many window groups.
SCORE_BUCKETS = 4096


def distinct_predictions(pred: DataFrame) -> DataFrame:
    """One row per ``pred_id``: rows sharing a pred_id are copies."""
    return pred.dropDuplicates(["pred_id"])


def class_names(cards: DataFrame) -> DataFrame:
    """(model_id, class_idx, class_label): one row per class of each model."""
    return cards.select("model_id", F.posexplode("labels").alias("class_idx", "class_label")).withColumn(
        "class_idx", F.col("class_idx").cast("int")
    )


def with_pred(pred: DataFrame) -> DataFrame:
    """Adds ``pred_idx`` (argmax, lowest index on ties) and ``score``."""
    idx = argmax_index("probability")
    return pred.withColumn("pred_idx", idx).withColumn(
        "score", F.try_element_at("probability", F.col("pred_idx") + 1)
    )


def predict_label(pred: DataFrame, cards: DataFrame) -> DataFrame:
    """pred_id, model_id, argmax index, its class label and its probability."""
    scored = with_pred(distinct_predictions(pred))
    labels = cards.select("model_id", "labels")
    return scored.join(labels, "model_id", "left").select(
        "pred_id",
        "model_id",
        "pred_idx",
        F.try_element_at("labels", F.col("pred_idx") + 1).alias("pred_label"),
        "score",
    )


def labelled(pred: DataFrame) -> DataFrame:
    """Distinct predictions with a known true class, with ``pred_idx``."""
    return with_pred(distinct_predictions(pred).filter(F.col("true_idx").isNotNull()))


def confusion_matrix(pred: DataFrame, cards: DataFrame) -> DataFrame:
    """Dense (true, predicted) counts per model and split, every pair of the
    model's classes present, with each cell as a percent of its true class."""
    rows = labelled(pred)
    counts = rows.groupBy(*GROUP, "true_idx", "pred_idx").agg(F.count(F.lit(1)).alias("n"))
    names = class_names(cards)
    groups = rows.select(*GROUP).distinct()
    grid = (
        groups.join(names.withColumnRenamed("class_idx", "true_idx").withColumnRenamed("class_label", "true_label"), "model_id")
        .join(names.withColumnRenamed("class_idx", "pred_idx").withColumnRenamed("class_label", "pred_label"), "model_id")
    )
    cells = grid.join(counts, [*GROUP, "true_idx", "pred_idx"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long")
    )
    per_true = cells.groupBy(*GROUP, "true_idx").agg(F.sum("n").alias("_row"))
    return cells.join(per_true, [*GROUP, "true_idx"]).select(
        *GROUP,
        "true_idx",
        "pred_idx",
        "true_label",
        "pred_label",
        "n",
        F.coalesce(F.try_divide(100.0 * F.col("n"), F.col("_row")), F.lit(0.0)).alias("pct"),
    )


def weighted_prf(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class present in true or
    predicted values, plus ``class_idx = -1`` with support-weighted means."""
    rows = labelled(pred)
    true_c = rows.groupBy(*GROUP, F.col("true_idx").alias("class_idx")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("pred_idx") == F.col("true_idx")).alias("tp")
    )
    pred_c = rows.groupBy(*GROUP, F.col("pred_idx").alias("class_idx")).agg(F.count(F.lit(1)).alias("predicted"))
    per = true_c.join(pred_c, [*GROUP, "class_idx"], "full").select(
        *GROUP,
        F.col("class_idx").cast("int"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", p).withColumn("recall", r)
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ),
    ).select(*GROUP, "class_idx", "precision", "recall", "f1", "support")
    weighted = per.groupBy(*GROUP).agg(
        F.lit(-1).cast("int").alias("class_idx"),
        *[
            F.try_divide(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m)
            for m in ("precision", "recall", "f1")
        ],
        F.sum("support").cast("long").alias("support"),
    )
    return per.unionByName(weighted)


def roc_auc_ovr(pred: DataFrame, cards: DataFrame) -> DataFrame:
    """Exact one-vs-rest ROC AUC per class of the model (null without
    positives or negatives) and, as ``class_idx = -1``, their mean weighted by
    the number of positives.

    Rows are first reduced to (group, class, score) counts; the sweep over
    scores is a running sum per (group, class, score bucket) plus a small
    table of bucket totals, so one class never sorts in a single task."""
    rows = labelled(pred)
    n_classes = cards.select("model_id", F.size("labels").alias("_c"))
    exploded = rows.join(n_classes, "model_id").select(
        *GROUP,
        "true_idx",
        F.posexplode(F.slice("probability", 1, F.col("_c"))).alias("class_idx", "score"),
    )
    per_score = exploded.groupBy(*GROUP, "class_idx", "score").agg(
        F.count_if(F.col("true_idx") == F.col("class_idx")).alias("pos"),
        F.count_if(F.col("true_idx") != F.col("class_idx")).alias("neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * SCORE_BUCKETS), F.lit(-1)), F.lit(SCORE_BUCKETS)).cast("int")
    per_score = per_score.withColumn("_sb", F.when(F.isnan("score"), SCORE_BUCKETS + 1).otherwise(bucket))
    swept = prefix_sum_within_groups(per_score, [*GROUP, "class_idx"], "_sb", ["score"], "neg", "neg_below")
    per_class = swept.groupBy(*GROUP, "class_idx").agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
    )
    per_class = per_class.select(
        *GROUP,
        F.col("class_idx").cast("int"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / F.col("P").cast("double") / F.col("N")).alias("auc"),
        F.col("P").cast("long").alias("positives"),
    )
    mean = per_class.groupBy(*GROUP).agg(
        F.lit(-1).cast("int").alias("class_idx"),
        F.try_divide(
            F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("positives"))),
            F.sum(F.when(F.col("auc").isNotNull(), F.col("positives"))),
        ).alias("auc"),
        F.sum("positives").cast("long").alias("positives"),
    )
    return per_class.unionByName(mean)


def accuracy_and_loss(pred: DataFrame) -> DataFrame:
    """Per model and split: rows, share of correct argmax, mean cross-entropy
    with probabilities clipped to [1e-7, 1 - 1e-7]."""
    rows = labelled(pred)
    p = F.try_element_at("probability", F.col("true_idx") + 1)
    clipped = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col("pred_idx") == F.col("true_idx")).cast("double")).alias("accuracy"),
        F.avg(-F.ln(clipped)).alias("loss"),
    )


def metrics_report(pred: DataFrame, cards: DataFrame) -> DataFrame:
    """The four report lines per model and split: weighted ROC AUC, then the
    support-weighted precision, recall and F1."""
    auc = roc_auc_ovr(pred, cards).filter(F.col("class_idx") == -1).select(*GROUP, F.col("auc").alias("a"))
    prf = weighted_prf(pred).filter(F.col("class_idx") == -1).select(*GROUP, "precision", "recall", "f1")
    wide = auc.join(prf, GROUP, "full")
    return wide.select(
        *GROUP,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(c).alias("value"))
                    for name, c in zip(REPORT_METRICS, ("a", "precision", "recall", "f1"))
                ]
            )
        ).alias("m"),
    ).select(*GROUP, "m.metric", "m.value")
