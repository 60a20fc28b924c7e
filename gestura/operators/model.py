"""Model preparation and scoring: feature vectors, label codes, the frozen
scaler, class weights, stored-model checks, loading and the forward pass.

Fitted objects (class list, scaler statistics, network weights) are
model-sized: they are computed by Spark aggregates, held on the driver like
the parameters of a Spark ML model, and sent to executors as literals or one
broadcast. Rows never leave the executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gestura.config import CHANNELS, FIRST_BIN, N_FFT, feature_names
from gestura.operators.signal import feature_vectors, pack_recordings

# Largest stored model (in parameters) that is loaded and broadcast.
MAX_MODEL_PARAMS = 20_000_000


class ModelError(ValueError):
    """Raised for a stored model that is unusable or disagrees with its card."""


class LabelError(ValueError):
    """Raised for a label that the fitted classes do not know."""


class FeatureError(ValueError):
    """Raised when feature tables disagree or a key column is missing."""


# ---------------------------------------------------------------------------
# Feature vectors


def feature_rows(ok_rows: DataFrame, channels=CHANNELS, n_fft: int = N_FFT, first_bin: int = FIRST_BIN) -> DataFrame:
    """One row per recording: ``source_file``, ``label``, ``n_samples`` and
    ``features`` (channel-major moments then bins)."""
    packed = pack_recordings(ok_rows, channels)
    return feature_vectors(packed, channels, n_fft, first_bin).select("source_file", "label", "n_samples", "features")


def check_feature_tables(tables: dict[str, DataFrame], names: list[str]) -> None:
    """Fail, naming them, if a split lacks ``source_file`` or ``label`` or if
    its feature columns differ from ``names`` in name or order."""
    for split, df in tables.items():
        missing = [c for c in ("source_file", "label") if c not in df.columns]
        if missing:
            raise FeatureError(f"{split} features lack {', '.join(missing)}")
        got = [c for c in df.columns if c not in ("source_file", "label")]
        if got != names:
            diff = [f"{i}: {a!r} != {b!r}" for i, (a, b) in enumerate(zip(got, names)) if a != b]
            raise FeatureError(
                f"{split} feature columns differ from the expected layout "
                f"({len(got)} vs {len(names)} columns; {'; '.join(diff[:5])})"
            )


def assemble(features: DataFrame, assignment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assembled, rejected): recordings with their split and a complete
    feature vector, and recordings rejected for a null feature."""
    joined = features.join(assignment.select("source_file", "split"), "source_file")
    has_null = F.exists("features", lambda x: x.isNull())
    rejected = joined.filter(has_null).select("source_file", "split", F.lit("null feature").alias("reason"))
    return joined.filter(~has_null).select("source_file", "label", "split", "features"), rejected


# ---------------------------------------------------------------------------
# Label codes, scaler and class weights


MAX_CLASSES = 10_000


def fit_classes(train: DataFrame) -> list[str]:
    """Distinct training labels sorted by code point: the class list. The
    list becomes the network's output layer, so it must stay model-sized."""
    rows = train.select("label").distinct().orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise LabelError(f"more than {MAX_CLASSES} distinct training labels")
    return [r["label"] for r in rows]


def encode_labels(df: DataFrame, classes: list[str]) -> DataFrame:
    """Adds ``label_idx``; fails naming any label that is not a class."""
    unseen = df.select("label").distinct().filter(~F.col("label").isin(*classes))
    unknown = [r["label"] for r in unseen.limit(50).collect()]
    if unknown:
        raise LabelError(f"labels not seen in training: {', '.join(sorted(map(str, unknown)))}")
    return df.withColumn("label_idx", class_code(classes))


def class_code(classes: list[str], col: str = "label") -> F.Column:
    """0-based position of the label in the class list (null if absent)."""
    if not classes:
        return F.lit(None).cast("int")
    codes = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    return codes[F.col(col)].cast("int")


@dataclass
class Scaler:
    """Per-feature mean and population standard deviation (1 where it is 0)."""

    mean: np.ndarray
    scale: np.ndarray
    names: list[str] = field(default_factory=list)

    def table(self, spark) -> DataFrame:
        rows = [(i, n, float(m), float(s)) for i, (n, m, s) in enumerate(zip(self.names, self.mean, self.scale))]
        return spark.createDataFrame(rows, "pos int, feature string, mean double, scale double")

    def transform(self, df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
        """``(x - mean) / scale`` per position, as JVM-side array arithmetic."""
        mean = F.array(*[F.lit(float(v)) for v in self.mean])
        scale = F.array(*[F.lit(float(v)) for v in self.scale])
        return df.withColumn(
            out,
            F.zip_with(F.zip_with(F.col(col), mean, lambda x, m: x - m), scale, lambda d, s: d / s),
        )


def fit_scaler(train: DataFrame, names: list[str], col: str = "features") -> Scaler:
    """Mean and population standard deviation of each position over the
    training rows: one aggregate keyed by position (a partial stage on every
    task, then one small row per position), so the plan stays narrow however
    wide the feature vector is."""
    width = len(names)
    if train.limit(1).count() == 0:
        raise ValueError("cannot fit a scaler without training rows")
    stats = (
        train.select(F.posexplode(col).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
        .toPandas()
        .set_index("pos")
        .reindex(range(width))
    )
    mean = stats["m"].to_numpy(dtype=np.float64)
    std = stats["s"].to_numpy(dtype=np.float64)
    scale = np.where(std == 0, 1.0, std)
    return Scaler(mean, scale, list(names))


def class_weights(train: DataFrame, classes: list[str]) -> DataFrame:
    """Balanced weight ``n / (C * n_c)`` per training label with its code."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_c")).withColumn("_k", F.lit(0))
    # One row of totals, joined on a constant key.
    total = counts.groupBy("_k").agg(F.sum("n_c").alias("_n"), F.count(F.lit(1)).alias("_C"))
    return counts.join(F.broadcast(total), "_k").select(
        "label",
        class_code(classes).alias("label_idx"),
        F.col("n_c").cast("long"),
        (F.col("_n") / (F.col("_C") * F.col("n_c"))).alias("weight"),
    )


# ---------------------------------------------------------------------------
# Stored models


def expected_shapes(card) -> dict[str, tuple[int, int]]:
    """Tensor shapes a model card implies: vectors are (n, 1)."""
    n_features = len(card["channels"]) * (3 + int(card["n_fft"]))
    sizes = [n_features, *[int(h) for h in card["hidden"]], len(card["labels"])]
    shapes = {"mean": (n_features, 1), "scale": (n_features, 1)}
    for k in range(len(sizes) - 1):
        shapes[f"W{k + 1}"] = (sizes[k], sizes[k + 1])
        shapes[f"B{k + 1}"] = (sizes[k + 1], 1)
    return shapes


def integrity(params: DataFrame, cards: DataFrame) -> DataFrame:
    """Per model card: non-finite values, whether every tensor has the shape
    the card implies with each cell once, usability and parameter count."""
    per_tensor = params.groupBy("model_id", "tensor").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("i", "j").alias("distinct_cells"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
        F.count_if(F.isnan("value") | (F.abs("value") == F.lit(float("inf")))).alias("nonfinite"),
    )
    n_features = F.size("channels") * (F.lit(3) + F.col("n_fft"))
    sizes = F.concat(F.array(n_features), F.col("hidden"), F.array(F.size("labels")))
    layers = F.sequence(F.lit(1), F.size(sizes) - 1)
    shapes = F.concat(
        F.array(
            F.struct(F.lit("mean").alias("tensor"), n_features.alias("rows"), F.lit(1).alias("cols")),
            F.struct(F.lit("scale").alias("tensor"), n_features.alias("rows"), F.lit(1).alias("cols")),
        ),
        F.transform(
            layers,
            lambda k: F.struct(
                F.concat(F.lit("W"), k.cast("string")).alias("tensor"),
                F.element_at(sizes, k).alias("rows"),
                F.element_at(sizes, k + 1).alias("cols"),
            ),
        ),
        F.transform(
            layers,
            lambda k: F.struct(
                F.concat(F.lit("B"), k.cast("string")).alias("tensor"),
                F.element_at(sizes, k + 1).alias("rows"),
                F.lit(1).alias("cols"),
            ),
        ),
    )
    expected = cards.select("model_id", F.explode(shapes).alias("s")).select("model_id", "s.*")
    checked = expected.join(per_tensor, ["model_id", "tensor"], "left").withColumn(
        "ok",
        F.coalesce(
            (F.col("cells") == F.col("rows") * F.col("cols"))
            & (F.col("distinct_cells") == F.col("cells"))
            & (F.col("min_i") >= 0)
            & (F.col("max_i") < F.col("rows"))
            & (F.col("min_j") >= 0)
            & (F.col("max_j") < F.col("cols")),
            F.lit(False),
        ),
    )
    shape_ok = checked.groupBy("model_id").agg(F.bool_and("ok").alias("sizes_ok"))
    totals = per_tensor.groupBy("model_id").agg(
        F.sum("nonfinite").alias("n_nonfinite"),
        F.sum(F.when(F.col("tensor").rlike("^[WB][0-9]+$"), F.col("cells")).otherwise(0)).alias("n_params"),
    )
    return (
        cards.select("model_id")
        .join(shape_ok, "model_id", "left")
        .join(totals, "model_id", "left")
        .select(
            "model_id",
            F.coalesce("n_nonfinite", F.lit(0)).cast("long").alias("n_nonfinite"),
            F.coalesce("sizes_ok", F.lit(False)).alias("sizes_ok"),
            ((F.coalesce("n_nonfinite", F.lit(0)) == 0) & F.coalesce("sizes_ok", F.lit(False))).alias("usable"),
            F.coalesce("n_params", F.lit(0)).cast("long").alias("n_params"),
        )
    )


@dataclass
class GestureModel:
    """A dense ReLU network with softmax output, its scaler and feature layout."""

    labels: list[str]
    channels: list[str]
    n_fft: int
    first_bin: int
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    interval_ms: int = 20

    @property
    def n_params(self) -> int:
        return int(sum(w.size for w in self.weights) + sum(b.size for b in self.biases))

    def validate(self) -> None:
        """Refuse non-finite values and sizes that disagree."""
        arrays = [self.mean, self.scale, *self.weights, *self.biases]
        if not all(np.isfinite(a).all() for a in arrays):
            raise ModelError("model has non-finite values")
        n_features = len(self.channels) * (3 + self.n_fft)
        if self.mean.shape != (n_features,) or self.scale.shape != (n_features,):
            raise ModelError(f"scaler size differs from the {n_features} features")
        width = n_features
        for k, (w, b) in enumerate(zip(self.weights, self.biases)):
            if w.shape[0] != width or b.shape != (w.shape[1],):
                raise ModelError(f"layer {k + 1} has shape {w.shape} and bias {b.shape} after width {width}")
            width = w.shape[1]
        if width != len(self.labels):
            raise ModelError(f"output width {width} differs from {len(self.labels)} classes")
        if np.any(self.scale == 0):
            raise ModelError("scaler has a zero scale")


def load_model(params: DataFrame, cards: DataFrame, model_id: str) -> GestureModel:
    """Check a stored model with :func:`integrity`, then load its tensors.

    The parameter count is checked against the card before anything is
    collected, so only a bounded, model-sized set of rows reaches the driver."""
    mine = params.filter(F.col("model_id") == model_id)
    card_rows = cards.filter(F.col("model_id") == model_id).collect()
    if not card_rows:
        raise ModelError(f"no model card for {model_id!r}")
    card = card_rows[0]
    shapes = expected_shapes(card)
    expected_cells = sum(r * c for r, c in shapes.values())
    if expected_cells > MAX_MODEL_PARAMS:
        raise ModelError(f"model {model_id!r} has {expected_cells} cells, above the {MAX_MODEL_PARAMS} limit")
    check = integrity(mine, cards.filter(F.col("model_id") == model_id)).first()
    if not check["usable"]:
        raise ModelError(
            f"model {model_id!r} is not usable: {check['n_nonfinite']} non-finite values, sizes_ok={check['sizes_ok']}"
        )
    tensors = {name: np.zeros(shape) for name, shape in shapes.items()}
    pdf = mine.filter(F.col("tensor").isin(*shapes)).select("tensor", "i", "j", "value").toPandas()
    for name, grp in pdf.groupby("tensor"):
        tensors[name][grp["i"].to_numpy(), grp["j"].to_numpy()] = grp["value"].to_numpy()
    n_layers = len(card["hidden"]) + 1
    model = GestureModel(
        labels=list(card["labels"]),
        channels=list(card["channels"]),
        n_fft=int(card["n_fft"]),
        first_bin=int(card["first_bin"]),
        mean=tensors["mean"][:, 0],
        scale=tensors["scale"][:, 0],
        weights=[tensors[f"W{k}"] for k in range(1, n_layers + 1)],
        biases=[tensors[f"B{k}"][:, 0] for k in range(1, n_layers + 1)],
        interval_ms=int(card["interval_ms"]),
    )
    model.validate()
    return model


def forward(x: np.ndarray, weights, biases) -> np.ndarray:
    """Softmax probabilities of a dense ReLU network (no dropout)."""
    h = x
    for k, (w, b) in enumerate(zip(weights, biases)):
        h = h @ w + b
        if k < len(weights) - 1:
            h = np.maximum(h, 0.0)
    h = h - h.max(axis=1, keepdims=True)
    e = np.exp(h)
    return e / e.sum(axis=1, keepdims=True)


def predict_proba(df: DataFrame, model: GestureModel, col: str = "features", out: str = "probability") -> DataFrame:
    """Adds class probabilities in the model's class order. The weights are
    broadcast once; rows are scored in Arrow batches with one matrix product
    per layer."""
    sc = df.sparkSession.sparkContext
    packed = sc.broadcast((model.mean, model.scale, model.weights, model.biases))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(features: pd.Series) -> pd.Series:
        mean, scale, weights, biases = packed.value
        if len(features) == 0:
            return pd.Series([], dtype=object)
        x = (np.stack(features.to_numpy()).astype(np.float64) - mean) / scale
        return pd.Series(list(forward(x, weights, biases)))

    return df.withColumn(out, score(F.col(col)))


def featurize_for(ok_rows: DataFrame, model: GestureModel) -> DataFrame:
    """Feature vectors in the layout the model was trained with."""
    return feature_rows(ok_rows, model.channels, model.n_fft, model.first_bin)


def label_of(model: GestureModel, idx_col: str = "pred_idx") -> F.Column:
    return F.element_at(F.array(*[F.lit(c) for c in model.labels]), F.col(idx_col) + 1)


def model_feature_names(model: GestureModel) -> list[str]:
    return feature_names(model.channels, model.n_fft)


# ---------------------------------------------------------------------------
# Saving and reading models in the stored-model table layout


def model_tables(spark, model: GestureModel, model_id: str) -> tuple[DataFrame, DataFrame]:
    """(card, params): one card row and one row per tensor cell, the same
    layout as the stored-model tables, so saved models load with
    :func:`load_model`. Refuses a model that fails :meth:`GestureModel.validate`."""
    model.validate()
    card = spark.createDataFrame(
        [(model_id, model.labels, model.channels, [int(w.shape[1]) for w in model.weights[:-1]],
          int(model.n_fft), int(model.first_bin), int(model.interval_ms))],
        "model_id string, labels array<string>, channels array<string>, hidden array<int>, "
        "n_fft int, first_bin int, interval_ms int",
    ).withColumn("created_at", F.current_timestamp())
    cells = []
    tensors = {"mean": model.mean[:, None], "scale": model.scale[:, None]}
    for k, (w, b) in enumerate(zip(model.weights, model.biases), start=1):
        tensors[f"W{k}"] = w
        tensors[f"B{k}"] = b[:, None]
    for name, arr in tensors.items():
        ii, jj = np.indices(arr.shape)
        cells.append(pd.DataFrame({"tensor": name, "i": ii.ravel(), "j": jj.ravel(), "value": arr.ravel()}))
    pdf = pd.concat(cells, ignore_index=True)
    pdf.insert(0, "model_id", model_id)
    params = spark.createDataFrame(pdf, "model_id string, tensor string, i int, j int, value double")
    return card, params


def save_model(spark, model: GestureModel, model_id: str, path: str) -> None:
    """Write the model's card and tensors under ``path`` (one folder each).

    Earlier saves of the id stay in place; each has a ``saved`` mark of its own,
    and :func:`read_saved_model` takes the newest. The card goes last, so a save that
    breaks off is never read."""
    card, params = model_tables(spark, model, model_id)
    mark = F.lit(uuid.uuid4().hex)
    params.withColumn("saved", mark).write.mode("append").partitionBy("model_id").parquet(f"{path}/model_params")
    card.withColumn("saved", mark).write.mode("append").parquet(f"{path}/model_cards")


def read_saved_model(spark, path: str, model_id: str) -> GestureModel:
    """Load the newest model written by :func:`save_model` under an id."""
    cards = spark.read.parquet(f"{path}/model_cards").filter(F.col("model_id") == model_id)
    newest = cards.agg(F.max_by("saved", "created_at")).first()[0]
    of_save = lambda df: df.filter(F.col("saved").eqNullSafe(F.lit(newest))).drop("saved")
    return load_model(of_save(spark.read.parquet(f"{path}/model_params")), of_save(cards), model_id)
