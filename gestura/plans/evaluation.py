"""Jobs over scored windows (``predictions`` with the ``model_cards``
catalogue) and over training logs (``train_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gestura.operators import history, metrics
from gestura.session import work_dir
from gestura.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "predictions"), read_table(spark, folder, "model_cards")


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Argmax class, its label and its probability for every scored window."""
    pred, cards = _inputs(spark, folder)
    return metrics.predict_label(pred, cards)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense true-by-predicted counts and row percents per model and split."""
    pred, cards = _inputs(spark, folder)
    return metrics.confusion_matrix(pred, cards)


def weighted_prf(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and their support-weighted means."""
    pred, _ = _inputs(spark, folder)
    return metrics.weighted_prf(pred)


def roc_auc_ovr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact one-vs-rest ROC AUC per class and its weighted mean."""
    pred, cards = _inputs(spark, folder)
    return metrics.roc_auc_ovr(pred, cards)


def accuracy_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and mean cross-entropy per model and split."""
    pred, _ = _inputs(spark, folder)
    return metrics.accuracy_and_loss(pred)


def evaluate_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The four-line metrics report per model and split.

    Writes the report and the confusion matrices under ``out``."""
    out = out or work_dir(spark, "evaluation")
    pred, cards = _inputs(spark, folder)
    metrics.metrics_report(pred, cards).write.mode("overwrite").parquet(f"{out}/report")
    metrics.confusion_matrix(pred, cards).write.mode("overwrite").partitionBy("model_id").parquet(f"{out}/confusion")
    return spark.read.parquet(f"{out}/report")


def training_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy by step for every run, phases chained."""
    return history.training_curves(read_table(spark, folder, "train_history"))


def best_epoch_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The epoch early stopping keeps, per run and phase, and divergence."""
    return history.best_epoch_per_run(read_table(spark, folder, "train_history"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_LABELLED_CTE = r"""
WITH d AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY pred_id) = 1),
p AS (SELECT d.*, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS pred_idx
      FROM d),
l AS (SELECT * FROM p WHERE true_idx IS NOT NULL)
"""

PREDICT_LABEL_SQL = _LABELLED_CTE + r"""
SELECT p.pred_id, p.model_id, p.pred_idx, c.labels[p.pred_idx + 1] AS pred_label,
       p.probability[p.pred_idx + 1] AS score
FROM p LEFT JOIN model_cards c USING (model_id)
"""

CONFUSION_MATRIX_SQL = _LABELLED_CTE + r"""
, names AS (SELECT model_id, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS idx, unnest(labels) AS name
            FROM model_cards),
g AS (SELECT DISTINCT model_id, split FROM l),
cnt AS (SELECT model_id, split, true_idx, pred_idx, count(*) AS n FROM l GROUP BY ALL),
cells AS (
  SELECT g.model_id, g.split, t.idx AS true_idx, q.idx AS pred_idx, t.name AS true_label, q.name AS pred_label,
         coalesce(cnt.n, 0) AS n
  FROM g JOIN names t ON t.model_id = g.model_id JOIN names q ON q.model_id = g.model_id
  LEFT JOIN cnt ON cnt.model_id = g.model_id AND cnt.split = g.split AND cnt.true_idx = t.idx
                AND cnt.pred_idx = q.idx)
SELECT *, coalesce(100.0 * n / nullif(sum(n) OVER (PARTITION BY model_id, split, true_idx), 0), 0.0) AS pct
FROM cells
"""

WEIGHTED_PRF_SQL = _LABELLED_CTE + r"""
, t AS (SELECT model_id, split, true_idx AS class_idx, count(*) AS support,
               count(*) FILTER (WHERE pred_idx = true_idx) AS tp FROM l GROUP BY ALL),
q AS (SELECT model_id, split, pred_idx AS class_idx, count(*) AS predicted FROM l GROUP BY ALL),
per AS (
  SELECT coalesce(t.model_id, q.model_id) AS model_id, coalesce(t.split, q.split) AS split,
         CAST(coalesce(t.class_idx, q.class_idx) AS INTEGER) AS class_idx,
         coalesce(tp, 0) AS tp, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted
  FROM t FULL JOIN q ON t.model_id = q.model_id AND t.split = q.split AND t.class_idx = q.class_idx),
m AS (
  SELECT model_id, split, class_idx,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m)
SELECT model_id, split, class_idx, precision, recall, f1, support FROM f
UNION ALL
SELECT model_id, split, -1, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)
FROM f GROUP BY model_id, split
"""

ROC_AUC_OVR_SQL = _LABELLED_CTE + r"""
, x AS (
  SELECT l.model_id, l.split, l.true_idx, CAST(i - 1 AS INTEGER) AS class_idx, l.probability[i] AS score
  FROM l JOIN model_cards c USING (model_id), range(1, len(c.labels) + 1) r(i)),
pc AS (
  SELECT p.model_id, p.split, p.class_idx, count(*) AS P,
         sum((SELECT count(*) FROM x n WHERE n.model_id = p.model_id AND n.split = p.split
                AND n.class_idx = p.class_idx AND n.true_idx <> p.class_idx AND n.score < p.score)
           + 0.5 * (SELECT count(*) FROM x n WHERE n.model_id = p.model_id AND n.split = p.split
                AND n.class_idx = p.class_idx AND n.true_idx <> p.class_idx AND n.score = p.score)) AS u
  FROM x p WHERE p.true_idx = p.class_idx GROUP BY ALL),
tot AS (SELECT model_id, split, class_idx, count(*) AS T FROM x GROUP BY ALL),
per AS (
  SELECT tot.model_id, tot.split, tot.class_idx, coalesce(pc.P, 0) AS positives,
         CASE WHEN coalesce(pc.P, 0) > 0 AND tot.T - pc.P > 0 THEN pc.u / (pc.P * (tot.T - pc.P)) END AS auc
  FROM tot LEFT JOIN pc USING (model_id, split, class_idx))
SELECT model_id, split, class_idx, auc, positives FROM per
UNION ALL
SELECT model_id, split, -1, sum(auc * positives) FILTER (WHERE auc IS NOT NULL)
                            / sum(positives) FILTER (WHERE auc IS NOT NULL), sum(positives)
FROM per GROUP BY model_id, split
"""

ACCURACY_AND_LOSS_SQL = _LABELLED_CTE + r"""
SELECT model_id, split, count(*) AS n, avg(CAST(pred_idx = true_idx AS DOUBLE)) AS accuracy,
       avg(-ln(least(greatest(probability[true_idx + 1], 1e-7), 1 - 1e-7))) AS loss
FROM l GROUP BY model_id, split
"""

EVALUATE_PREDICTIONS_SQL = (
    "WITH a AS (SELECT * FROM ("
    + ROC_AUC_OVR_SQL
    + ")), w AS (SELECT * FROM ("
    + WEIGHTED_PRF_SQL
    + r"""))
SELECT model_id, split, 'Area under ROC Curve' AS metric, auc AS value FROM a WHERE class_idx = -1
UNION ALL SELECT model_id, split, 'Weighted average Precision', precision FROM w WHERE class_idx = -1
UNION ALL SELECT model_id, split, 'Weighted average Recall', recall FROM w WHERE class_idx = -1
UNION ALL SELECT model_id, split, 'Weighted average F1 score', f1 FROM w WHERE class_idx = -1
"""
)

_EPOCHS_CTE = r"""
WITH d AS (SELECT * FROM train_history
           QUALIFY row_number() OVER (PARTITION BY run_id, phase, epoch ORDER BY logged_at) = 1)
"""

TRAINING_CURVES_SQL = _EPOCHS_CTE + r"""
, s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY phase, epoch) AS INTEGER) AS step,
         epoch = min(epoch) OVER (PARTITION BY run_id, phase)
           AND phase <> min(phase) OVER (PARTITION BY run_id) AS phase_start
  FROM d)
SELECT run_id, step, phase, epoch, measure, value, phase_start
FROM (SELECT run_id, step, phase, epoch, phase_start, 'loss' AS measure, loss AS value FROM s
      UNION ALL SELECT run_id, step, phase, epoch, phase_start, 'val_loss', val_loss FROM s
      UNION ALL SELECT run_id, step, phase, epoch, phase_start, 'accuracy', accuracy FROM s
      UNION ALL SELECT run_id, step, phase, epoch, phase_start, 'val_accuracy', val_accuracy FROM s)
"""

BEST_EPOCH_PER_RUN_SQL = _EPOCHS_CTE + r"""
, b AS (
  SELECT run_id, phase, epoch, val_loss, val_accuracy,
         row_number() OVER (PARTITION BY run_id, phase ORDER BY val_loss, epoch) AS r
  FROM d WHERE NOT isnan(val_loss))
SELECT g.run_id, g.phase, g.model_kind, b.epoch AS best_epoch, b.val_loss AS best_val_loss,
       b.val_accuracy, g.n_epochs, g.diverged
FROM (SELECT run_id, phase, min(model_kind) AS model_kind, CAST(count(DISTINCT epoch) AS INTEGER) AS n_epochs,
             bool_or(isnan(loss) OR isnan(val_loss)) AS diverged
      FROM d GROUP BY run_id, phase) g
LEFT JOIN b ON b.run_id = g.run_id AND b.phase = g.phase AND b.r = 1
"""
