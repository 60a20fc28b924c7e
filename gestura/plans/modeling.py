"""Jobs that prepare features, score with stored models, train, retrain and
fine-tune the gesture network.

The chain is: curated recordings -> one feature vector per recording (the
single large shuffle, by source_file) -> split assignment -> class codes and
scaler fitted on the training side -> network. Everything after featurizing
works on one row per recording.
"""

from __future__ import annotations

import warnings
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CHANNELS, FIRST_BIN, N_FFT, feature_names
from gestura.operators import metrics, model as mdl, splits
from gestura.operators.runs import first_run_samples
from gestura.operators.training import Network, TrainConfig, history_frame, train_network, widen_output
from gestura.plans.curation import load_samples
from gestura.plans.signals import OK_ROWS_CTE, ok_rows
from gestura.plans.splits import THREE_WAY_SPLIT_SQL, ok_recordings
from gestura.session import cut_lineage, work_dir
from gestura.sources.tables import read_table

STORED_MODEL = "m2026_04_b"

# Presets of the network: the current one, the one-job retrain, and fine-tuning.
CURRENT = TrainConfig(hidden=(64, 32), dropout=0.3, epochs=10, batch=16, patience=15)
RETRAIN = TrainConfig(hidden=(32, 16), dropout=0.2, epochs=20, batch=16, patience=10)


def assembled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(assembled rows, rejected rows) with the split assignment."""
    recs = ok_recordings(spark, folder)
    assigned, _ = splits.three_way_split(recs.select("source_file", "label"), 0.25, 0.2, 42, 3)
    return mdl.assemble(mdl.feature_rows(first_run_samples(load_samples(spark, folder), recs)), assigned)


def assemble_tables(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Pack the feature tables of the splits, one column for each feature, into vectors.

    Fails if a table lacks ``source_file`` or ``label``, or if its features differ from
    ``names`` (by default those of the first table) in name or order."""
    first = next(iter(tables.values()))
    names = names or [c for c in first.columns if c not in ("source_file", "label")]
    mdl.check_feature_tables(tables, names)
    packed = [df.select("source_file", "label", F.lit(split).alias("split"), F.array(*names).alias("features")) for split, df in tables.items()]
    return reduce(DataFrame.unionByName, packed).filter(~F.exists("features", lambda x: x.isNull()))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recording with its split and the 138 features as a vector."""
    rows, names = cut_lineage(assembled(spark, folder)[0]), feature_names()
    wide = rows.select("source_file", "label", "split", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    return assemble_tables({x: wide.filter(F.col("split") == x).drop("split") for x in ("train", "validation", "test")}, names)


def prepared(spark: SparkSession, folder: str):
    """(rows with label_idx, classes): assembled rows coded by training labels."""
    rows, _ = assembled(spark, folder)
    # Written once to the shared checkpoint folder: every later step (codes,
    # scaler, training, reports) starts from this small table instead of
    # re-planning and recomputing curation, features and split.
    rows = cut_lineage(rows)
    classes = mdl.fit_classes(rows.filter(F.col("split") == "train"))
    return mdl.encode_labels(rows, classes), classes


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class code of every recording, fitted on training labels only."""
    coded, _ = prepared(spark, folder)
    return coded.select("source_file", "label", "split", "label_idx")


def fitted_scaler(spark: SparkSession, folder: str, rows=None):
    """(coded rows, classes, scaler); ``rows`` is what :func:`prepared` returned, if it ran before."""
    coded, classes = rows or prepared(spark, folder)
    scaler = mdl.fit_scaler(coded.filter(F.col("split") == "train"), feature_names())
    return coded, classes, scaler


def _has_training_rows(coded: DataFrame) -> bool:
    return coded.filter(F.col("split") == "train").limit(1).count() > 0


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each feature over training recordings;
    empty when no recording reaches the training side."""
    rows = prepared(spark, folder)
    if not _has_training_rows(rows[0]):
        return spark.createDataFrame([], "pos int, feature string, mean double, scale double")
    _, _, scaler = fitted_scaler(spark, folder, rows)
    return scaler.table(spark)


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized features of every recording with the training statistics;
    empty when there are no training statistics."""
    rows = prepared(spark, folder)
    if not _has_training_rows(rows[0]):
        return spark.createDataFrame([], "source_file string, split string, scaled array<double>")
    coded, _, scaler = fitted_scaler(spark, folder, rows)
    return scaler.transform(coded).select("source_file", "split", "scaled")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training recordings."""
    coded, classes = prepared(spark, folder)
    return mdl.class_weights(coded.filter(F.col("split") == "train"), classes)


def model_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Finite values and consistent tensor sizes of every stored model."""
    return mdl.integrity(read_table(spark, folder, "model_params"), read_table(spark, folder, "model_cards"))


def stored_model(spark: SparkSession, folder: str, model_id: str = STORED_MODEL) -> mdl.GestureModel:
    return mdl.load_model(read_table(spark, folder, "model_params"), read_table(spark, folder, "model_cards"), model_id)


def predict_proba(spark: SparkSession, folder: str, model_id: str = STORED_MODEL) -> DataFrame:
    """Class probabilities of a stored model for every curated recording."""
    model = stored_model(spark, folder, model_id)
    feats = mdl.featurize_for(ok_rows(spark, folder), model)
    return mdl.predict_proba(feats, model).select("source_file", "probability")


def classify(feats: DataFrame, model: mdl.GestureModel) -> DataFrame:
    """Argmax class, its label and probability for feature rows."""
    scored = mdl.predict_proba(feats, model)
    scored = metrics.with_pred(scored)
    return scored.withColumn("pred_label", mdl.label_of(model))


def classify_recordings(spark: SparkSession, folder: str, model_id: str = STORED_MODEL, out: str | None = None) -> DataFrame:
    """Predicted gesture and score of every curated recording, written to ``out``."""
    out = out or work_dir(spark, "classified")
    model = stored_model(spark, folder, model_id)
    feats = mdl.featurize_for(ok_rows(spark, folder), model)
    classify(feats, model).select("source_file", "pred_idx", "pred_label", "score").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Training


def _fit(coded: DataFrame, scaler: mdl.Scaler, classes: list[str], cfg: TrainConfig, init=None, phase=1):
    scaled = cut_lineage(scaler.transform(coded))
    result = train_network(
        scaled.filter(F.col("split") == "train"),
        scaled.filter(F.col("split") == "validation"),
        len(classes),
        cfg,
        init=init,
        phase=phase,
    )
    return scaled, result


def _as_model(net: Network, scaler: mdl.Scaler, classes: list[str], first_bin: int = FIRST_BIN) -> mdl.GestureModel:
    return mdl.GestureModel(
        labels=list(classes),
        channels=list(CHANNELS),
        n_fft=N_FFT,
        first_bin=first_bin,
        mean=scaler.mean,
        scale=scaler.scale,
        weights=net.weights,
        biases=net.biases,
    )


def trained(spark: SparkSession, folder: str, cfg: TrainConfig = CURRENT):
    """(coded rows, fitted model, training result)."""
    coded, classes, scaler = fitted_scaler(spark, folder)
    _, result = _fit(coded, scaler, classes, cfg)
    return coded, _as_model(result.network, scaler, classes), result


def save_trained(spark: SparkSession, out: str, model: mdl.GestureModel, model_id: str, kind: str, history: list[dict]) -> None:
    """Write a model with its scaler and class list, and the history of its training."""
    mdl.save_model(spark, model, model_id, out)
    history_frame(spark, model_id, kind, history).write.mode("append").parquet(f"{out}/train_history")


def train_mlp(spark: SparkSession, folder: str, out: str | None = None, model_id: str = "trained") -> DataFrame:
    """Train the current network, save it under ``out`` and score the test recordings."""
    coded, model, result = trained(spark, folder, CURRENT)
    save_trained(spark, out or work_dir(spark, "models"), model, model_id, "base", result.history)
    test = coded.filter(F.col("split") == "test")
    return metrics.with_pred(mdl.predict_proba(test, model)).select(
        "source_file", "label_idx", "probability", "pred_idx"
    )


def _report(coded: DataFrame, model: mdl.GestureModel, split_names, model_id: str) -> tuple[DataFrame, DataFrame]:
    """(metrics report, confusion matrix) of a model on the given splits."""
    spark = coded.sparkSession
    scored = mdl.predict_proba(coded.filter(F.col("split").isin(*split_names)), model).select(
        F.monotonically_increasing_id().alias("pred_id"),
        F.lit(model_id).alias("model_id"),
        "split",
        F.col("source_file").alias("window_id"),
        F.col("label_idx").alias("true_idx"),
        "probability",
    )
    scored = cut_lineage(scored)
    card = spark.createDataFrame([(model_id, list(model.labels))], "model_id string, labels array<string>")
    return metrics.metrics_report(scored, card), metrics.confusion_matrix(scored, card)


def train_gesture_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Retrain from raw samples in one job and report on validation and test.

    Writes the model, its history, and the report and confusion matrices under ``out``."""
    out = out or work_dir(spark, "models")
    coded, model, result = trained(spark, folder, RETRAIN)
    save_trained(spark, out, model, "retrain", "retrain", result.history)
    report, confusion = _report(coded, model, ("validation", "test"), "retrain")
    confusion.write.mode("overwrite").parquet(f"{out}/confusion")
    report.select("split", "metric", "value").write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


class FineTuneError(ValueError):
    """Raised when the data cannot extend the base model's classes."""


def fine_tune(rows: DataFrame, base: mdl.GestureModel) -> tuple[DataFrame, mdl.GestureModel, list[dict]]:
    """(coded rows, widened model, history): the base model's scaler and hidden
    layers kept, the output widened to the sorted labels of ``rows``, trained
    head-only and then end to end with balanced class weights.

    ``rows`` has (``source_file``, ``label``, ``split``, ``features`` of the base model)."""
    classes = mdl.fit_classes(rows)
    new = [c for c in classes if c not in base.labels]
    gone = [c for c in base.labels if c not in classes]
    if not new:
        raise FineTuneError("the dataset adds no new label to the base model")
    if gone:
        raise FineTuneError(f"labels of the base model missing from the dataset: {', '.join(gone)}")
    coded = mdl.encode_labels(rows, classes)
    scaler = mdl.Scaler(base.mean, base.scale, mdl.model_feature_names(base))
    weights = {
        r["label_idx"]: r["weight"] for r in mdl.class_weights(coded.filter(F.col("split") == "train"), classes).collect()
    }
    init = widen_output(Network(base.weights, base.biases), base.labels, classes)
    n_layers = len(init.weights)
    head = TrainConfig(
        hidden=(), dropout=0.3, epochs=10, batch=16, patience=6, lr=1e-3, class_weight=weights,
        trainable=tuple([False] * (n_layers - 1) + [True]),
    )
    full = TrainConfig(hidden=(), dropout=0.3, epochs=20, batch=16, patience=6, lr=1e-4, class_weight=weights)
    scaled, first = _fit(coded, scaler, classes, head, init=init, phase=1)
    second = train_network(
        scaled.filter(F.col("split") == "train"),
        scaled.filter(F.col("split") == "validation"),
        len(classes),
        full,
        init=first.network,
        phase=2,
    )
    model = replace(base, labels=classes, weights=second.network.weights, biases=second.network.biases)
    return coded, model, first.history + second.history


def fine_tuned(
    spark: SparkSession, folder: str, base_id: str = STORED_MODEL, min_per_label: int = 5, leave_out_small: bool = False
):
    """What :func:`fine_tune` makes of a stored model and the dataset's recordings.

    Labels with fewer than ``min_per_label`` recordings fail the job, or with
    ``leave_out_small`` are left out with a warning that names them."""
    base = stored_model(spark, folder, base_id)
    recs = ok_recordings(spark, folder)
    assigned, too_small = splits.three_way_split(recs.select("source_file", "label"), 0.2, 0.2, 42, min_per_label)
    small = [f"{r.label!r} has {r.n_recordings}" for r in too_small.orderBy("label").collect()]  # labels only
    if small:
        message = f"every label needs {min_per_label} recordings: {', '.join(small)}"
        if not leave_out_small:
            raise FineTuneError(message)
        warnings.warn(message, stacklevel=2)
    samples = first_run_samples(load_samples(spark, folder), recs)
    rows, _ = mdl.assemble(mdl.featurize_for(samples, base), assigned)
    return fine_tune(cut_lineage(rows), base)


def fine_tune_new_label(spark: SparkSession, folder: str, out: str | None = None, model_id: str = "finetune") -> DataFrame:
    """Add the dataset's new classes that have enough recordings to the stored model; test-split report.

    Writes the widened model and its history of both phases under ``out``."""
    coded, model, history = fine_tuned(spark, folder, leave_out_small=True)
    save_trained(spark, out or work_dir(spark, "models"), model, model_id, "finetune", history)
    report, _ = _report(coded, model, ("test",), model_id)
    return report.select("split", "metric", "value")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), for the steps that SQL can state.
# Features in long form (one row per recording and feature position), then
# the split of each recording.

FEATURES_CTE = OK_ROWS_CTE + r"""
, mom AS (
  SELECT source_file, channel, sqrt(m2) AS rms,
         CASE WHEN m2 <= 1e-12 THEN 0 ELSE m3 / pow(m2, 1.5) END AS skewness,
         CASE WHEN m2 <= 1e-12 THEN 0 ELSE m4 / (m2 * m2) - 3 END AS kurtosis
  FROM (SELECT source_file, channel, avg(c * c) AS m2, avg(c * c * c) AS m3, avg(c * c * c * c) AS m4
        FROM centred GROUP BY source_file, channel)),
bins AS (
  SELECT source_file, channel, k,
         CASE WHEN k > any_value(n_) // 2 THEN NULL
              ELSE pow(sum(c * cos(2 * pi() * k * sample_idx / n_)), 2)
                 + pow(sum(c * sin(2 * pi() * k * sample_idx / n_)), 2) END AS p
  FROM centred CROSS JOIN range(1, 21) r(k) GROUP BY source_file, channel, k),
chan AS (SELECT * FROM (VALUES ('AxX', 0), ('AxY', 1), ('AxZ', 2), ('GxX', 3), ('GxY', 4), ('GxZ', 5)) t(channel, ci)),
feat AS (
  SELECT source_file, ci * 23 AS pos, rms AS v FROM mom JOIN chan USING (channel)
  UNION ALL SELECT source_file, ci * 23 + 1, skewness FROM mom JOIN chan USING (channel)
  UNION ALL SELECT source_file, ci * 23 + 2, kurtosis FROM mom JOIN chan USING (channel)
  UNION ALL SELECT source_file, ci * 23 + 2 + k, p FROM bins JOIN chan USING (channel)),
vec AS (SELECT source_file, list(v ORDER BY pos) AS features, bool_or(v IS NULL) AS has_null FROM feat GROUP BY 1)
"""

# The ranking steps of the split query, without its final SELECT.
_SPLIT_STEPS = THREE_WAY_SPLIT_SQL[
    THREE_WAY_SPLIT_SQL.index(", lab AS") : THREE_WAY_SPLIT_SQL.index("SELECT source_file, label, 'test' AS split")
]

ASSEMBLED_CTE = FEATURES_CTE + _SPLIT_STEPS + r"""
, asg AS (
  SELECT source_file, label, 'test' AS split FROM t1 WHERE r <= ceil(0.25::DOUBLE * n)
  UNION ALL
  SELECT source_file, label, CASE WHEN r2 <= ceil(0.2::DOUBLE * n2) THEN 'validation' ELSE 'train' END FROM t2),
asm AS (SELECT a.source_file, a.label, a.split, v.features FROM asg a JOIN vec v USING (source_file) WHERE NOT v.has_null),
classes AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_idx
            FROM (SELECT DISTINCT label FROM asm WHERE split = 'train')),
pos_ AS (SELECT asm.source_file, asm.split, CAST(i - 1 AS INTEGER) AS pos, features[i] AS x
         FROM asm, range(1, 139) r(i)),
stats AS (SELECT pos, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
          FROM pos_ WHERE split = 'train' GROUP BY pos)
"""

ASSEMBLE_FEATURES_SQL = ASSEMBLED_CTE + r"""
SELECT source_file, label, split, features FROM asm
"""

ENCODE_LABELS_SQL = ASSEMBLED_CTE + r"""
SELECT source_file, label, split, label_idx FROM asm JOIN classes USING (label)
"""

FIT_SCALER_SQL = ASSEMBLED_CTE + r"""
, names AS (SELECT CAST(ci * 23 + o AS INTEGER) AS pos, channel || '_' || name AS feature
            FROM chan, (SELECT * FROM (VALUES (0, 'rms'), (1, 'skewness'), (2, 'kurtosis')) t(o, name)
                        UNION ALL SELECT 2 + k, 'fft_' || CAST(k - 1 AS VARCHAR) FROM range(1, 21) r(k)))
SELECT pos, feature, mean, scale FROM stats JOIN names USING (pos)
"""

APPLY_SCALER_SQL = ASSEMBLED_CTE + r"""
SELECT p.source_file, p.split, list((p.x - s.mean) / s.scale ORDER BY p.pos) AS scaled
FROM pos_ p JOIN stats s USING (pos) GROUP BY p.source_file, p.split
"""

CLASS_WEIGHTS_SQL = ASSEMBLED_CTE + r"""
, c AS (SELECT label, count(*) AS n_c FROM asm WHERE split = 'train' GROUP BY label)
SELECT c.label, k.label_idx, c.n_c, (SELECT sum(n_c) FROM c) / ((SELECT count(*) FROM c) * c.n_c) AS weight
FROM c JOIN classes k USING (label)
"""

MODEL_INTEGRITY_CHECK_SQL = r"""
WITH t AS (
  SELECT model_id, tensor, count(*) AS cells, count(DISTINCT (i, j)) AS dc, min(i) AS i0, max(i) AS i1,
         min(j) AS j0, max(j) AS j1, count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS nf
  FROM model_params GROUP BY ALL),
c AS (SELECT model_id, len(channels) * (3 + n_fft) AS f, hidden[1] AS h1, hidden[2] AS h2, len(labels) AS nc
      FROM model_cards),
e AS (
  SELECT model_id, 'mean' AS tensor, f AS r, 1 AS k FROM c UNION ALL SELECT model_id, 'scale', f, 1 FROM c
  UNION ALL SELECT model_id, 'W1', f, h1 FROM c UNION ALL SELECT model_id, 'B1', h1, 1 FROM c
  UNION ALL SELECT model_id, 'W2', h1, h2 FROM c UNION ALL SELECT model_id, 'B2', h2, 1 FROM c
  UNION ALL SELECT model_id, 'W3', h2, nc FROM c UNION ALL SELECT model_id, 'B3', nc, 1 FROM c),
ok AS (
  SELECT e.model_id, bool_and(coalesce(t.cells = e.r * e.k AND t.dc = t.cells AND t.i0 >= 0 AND t.i1 < e.r
                                       AND t.j0 >= 0 AND t.j1 < e.k, false)) AS sizes_ok
  FROM e LEFT JOIN t USING (model_id, tensor) GROUP BY 1),
tot AS (SELECT model_id, sum(nf) AS nf, sum(cells) FILTER (WHERE tensor SIMILAR TO '[WB][0-9]+') AS np
        FROM t GROUP BY 1)
SELECT c.model_id, coalesce(tot.nf, 0) AS n_nonfinite, coalesce(ok.sizes_ok, false) AS sizes_ok,
       coalesce(tot.nf, 0) = 0 AND coalesce(ok.sizes_ok, false) AS usable, coalesce(tot.np, 0) AS n_params
FROM c LEFT JOIN ok USING (model_id) LEFT JOIN tot USING (model_id)
"""

_SCORES_CTE = FEATURES_CTE + r"""
, mp AS (SELECT * FROM model_params WHERE model_id = 'm2026_04_b'),
x0 AS (SELECT f.source_file, f.pos, (f.v - m.value) / s.value AS x
       FROM feat f JOIN mp m ON m.tensor = 'mean' AND m.i = f.pos JOIN mp s ON s.tensor = 'scale' AND s.i = f.pos),
h1 AS (SELECT x0.source_file, w.j AS pos, greatest(sum(x0.x * w.value) + any_value(b.value), 0) AS x
       FROM x0 JOIN mp w ON w.tensor = 'W1' AND w.i = x0.pos JOIN mp b ON b.tensor = 'B1' AND b.i = w.j GROUP BY ALL),
h2 AS (SELECT h1.source_file, w.j AS pos, greatest(sum(h1.x * w.value) + any_value(b.value), 0) AS x
       FROM h1 JOIN mp w ON w.tensor = 'W2' AND w.i = h1.pos JOIN mp b ON b.tensor = 'B2' AND b.i = w.j GROUP BY ALL),
z AS (SELECT h2.source_file, w.j AS pos, sum(h2.x * w.value) + any_value(b.value) AS x
      FROM h2 JOIN mp w ON w.tensor = 'W3' AND w.i = h2.pos JOIN mp b ON b.tensor = 'B3' AND b.i = w.j GROUP BY ALL),
zs AS (SELECT source_file, pos, exp(x - max(x) OVER (PARTITION BY source_file)) AS e FROM z),
pr AS (SELECT source_file, pos, e / sum(e) OVER (PARTITION BY source_file) AS p FROM zs),
probs AS (SELECT source_file, list(p ORDER BY pos) AS probability FROM pr GROUP BY 1)
"""

PREDICT_PROBA_SQL = _SCORES_CTE + r"""
SELECT source_file, probability FROM probs
"""

CLASSIFY_RECORDINGS_SQL = _SCORES_CTE + r"""
SELECT source_file, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS pred_idx,
       (SELECT labels FROM model_cards WHERE model_id = 'm2026_04_b')[list_position(probability, list_max(probability))]
         AS pred_label,
       list_max(probability) AS score
FROM probs
"""
