"""One dataset from many sources, new gestures, and model comparison, on small rows made up here."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators import framing
from gestura.operators import model as mdl
from gestura.plans import comparison, live_reports

CELLS = ", ".join(f"{c} double" for c in CHANNELS)
START = datetime(2026, 3, 1, 12)


def _rows(path, source_file, label, n, value=1.0, first=0):
    return [(path, source_file, label, "xiao", first + i, *[value] * 6) for i in range(n)]


@pytest.fixture(scope="module")
def sources(spark):
    schema = f"path string, source_file string, label string, origine string, sample_idx int, {CELLS}"
    exported = [
        ("a", "A ", 230), ("short", "A", 5), ("a", "A", 3), ("twice", "A", 221), ("twice", "B", 221), (None, "A", 9), ("", "A", 9), ("bare", None, 230),
    ]
    lines = [(file, label, "xiao", *[1.0] * 6) for file, label, n in exported for _ in range(n)]
    export = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], f"line_no long, source_file string, label string, origine string, {CELLS}")
    rows = {
        "csv": _rows("1.csv", "a", "A", 250) + _rows("2.csv", "c", "C", 240, first=7) + _rows("1.csv", "c", "C", 220, float("nan")),
        "json": _rows("j", "j", "A", 250, float("inf")),
        "zip": _rows("z", "z", "Z", 250),
        "device": _rows("d#1", "short", "A", 250),
    }
    return export.repartition(3), {k: spark.createDataFrame(v, schema).repartition(2) for k, v in rows.items()}


def test_models_are_compared_on_their_own_features(spark):
    rng = np.random.default_rng(4)
    signals = [(f"r{k}", "ab c"[k % 4], i, *map(float, row)) for k in range(8) for i, row in enumerate(rng.normal(size=(60, 6)))]
    rows = spark.createDataFrame(signals, f"source_file string, label string, sample_idx int, {CELLS}")
    size = lambda channels, n_fft: len(channels) * (3 + n_fft)
    model = lambda channels, n_fft, first_bin, labels: mdl.GestureModel(
        labels, list(channels), n_fft, first_bin, np.zeros(size(channels, n_fft)), np.ones(size(channels, n_fft)),
        [rng.normal(size=(size(channels, n_fft), len(labels))) / 100], [np.zeros(len(labels))],
    )
    models = {"current": model(CHANNELS, 20, 1, ["a", "b", "c"]), "legacy": model(CHANNELS[::-2], 5, 0, ["b", "z"])}
    broken = replace(models["current"], labels=["a", "b", "c"])
    tables = [mdl.model_tables(spark, m, name) for name, m in [*models.items(), ("broken", broken)]]
    cards, params = (tables[0][i].unionByName(tables[1][i]).unionByName(tables[2][i]) for i in range(2))
    params = params.withColumn("value", F.when(F.expr("model_id = 'broken' and tensor = 'B1' and i = 0"), float("nan")).otherwise(F.col("value")))
    got = {r.model_id: r for r in comparison.compare_models(rows, params, cards).collect()}
    assert tuple(got["broken"])[1:] == (False, None, None, None, None, None)
    for name, one in models.items():
        scored = mdl.predict_proba(mdl.featurize_for(rows, one), one).select("label", "probability").collect()
        known = [(one.labels.index(r.label), r.probability) for r in scored if r.label in one.labels]
        assert (got[name].n_scored, got[name].n_unknown) == (len(known), 8 - len(known))
        assert got[name].accuracy == pytest.approx(np.mean([int(np.argmax(p)) == t for t, p in known]))
        assert got[name].loss == pytest.approx(np.mean([-np.log(np.clip(p[t], 1e-7, 1 - 1e-7)) for t, p in known]))


def test_board_reports_leave_out_unusable_windows(spark):
    rng = np.random.default_rng(6)
    cell = lambda: ",".join(f"{x:.6f}" for x in rng.normal(size=6))
    texts = [cell() for _ in range(130)]
    texts[45] = "nan,0,0,0,0,0"
    lines = spark.createDataFrame([("b", 3 + i, START + timedelta(milliseconds=20 * i), x) for i, x in enumerate(texts)] * 2, "device_id string, seq long, ts timestamp, line string")
    size = len(CHANNELS) * 23
    model = mdl.GestureModel(["A", "B"], list(CHANNELS), 20, 1, np.ones(size), np.full(size, 2.0), [rng.normal(size=(size, 2))], [np.zeros(2)])
    values = [[float(v) for v in x.split(",")] for x in texts]
    windows = [(str(k), None, i, *row) for k in (0, 2) for i, row in enumerate(values[40 * k : 40 * k + 40])]
    rows = spark.createDataFrame(windows, f"source_file string, label string, sample_idx int, {CELLS}")
    scored = {r.source_file: r for r in mdl.predict_proba(mdl.featurize_for(rows, model), model).collect()}
    z = (np.array([scored[k].features for k in ("0", "2")]) - 1) / 2
    parsed = framing.parse_lines(lines)
    got = {r.feature: (r.n_windows, r.mean_z, r.std_z) for r in live_reports.feature_drift(parsed, model, 40).collect()}
    for i, name in enumerate(mdl.model_feature_names(model)):
        assert got[name] == (2, pytest.approx(z[:, i].mean()), pytest.approx(z[:, i].std(), abs=1e-9))
    asked = spark.createDataFrame([("b", 0, "A"), ("b", 1, "A"), ("b", 2, "New")], "device_id string, frame_no long, label string")
    samples = framing.window_ticks(parsed, 40).withColumnRenamed("window_no", "frame_no")
    report = {r.label: tuple(r)[2:] for r in live_reports.recognition_by_board(asked, samples, model).collect()}
    right = int(np.argmax(scored["0"].probability) == 0)
    assert report["A"] == (True, 1, right, float(right), pytest.approx(max(scored["0"].probability)))
    assert report["New"] == (False, 1, 0, None, pytest.approx(max(scored["2"].probability)))


def _leaves(df):
    """The tables that a plan reads, with a table listed each time that it is read."""
    found = df._jdf.queryExecution().analyzed().collectLeaves()
    return [found.apply(i).toString() for i in range(found.size())]


def _read_by(df):
    return {part for file in df.inputFiles() for part in file.split("/") if part.endswith(".parquet") and not part.startswith("part-")}
