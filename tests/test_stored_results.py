"""What jobs write beside the rows that they return, and that a rerun changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators.model import FeatureError, read_saved_model
from gestura.plans import curation, modeling


def test_exports_are_stored_once_and_continue_the_order(spark, tmp_path):
    cells = ", ".join(f"{c} double" for c in CHANNELS)
    schema = f"line_no long, source_file string, label string, origine string, {cells}"
    export = lambda names: spark.createDataFrame([(i, n, label, "xiao", *[0.5] * 6) for i, (n, label) in enumerate(names)], schema)
    first, second = export([("a", "A"), ("a", "A"), ("b", ""), ("c", None)]), export([("d", "A"), ("e", "B")])
    store = str(tmp_path / "store")
    for _ in range(2):
        one = curation.store_export(first, store, "march").select("source_file", "label", "rec_seq").distinct().collect()
        two = curation.store_export(second, store, "april").select("source_file", "label", "rec_seq").distinct().collect()
        assert sorted(map(tuple, one), key=str) == [("a", "A", 1), ("b", "", 2), ("c", None, 3)]
        assert sorted(map(tuple, two)) == [("d", "A", 4), ("e", "B", 5)]
    assert spark.read.parquet(store).count() == 6


def test_curated_store_and_quarantine(spark, data_root, tmp_path):
    out = str(tmp_path / "curated")
    for _ in range(2):
        status = curation.curate_recordings(spark, f"{data_root}/sf0.001", out)
        expected = {r.source_file: r.n_rows for r in status.filter("status = 'ok'").collect()}
        assert {r.source_file: r["count"] for r in spark.read.parquet(f"{out}/curated").groupBy("source_file").count().collect()} == expected
        held = {r.source_file for r in spark.read.parquet(f"{out}/quarantine").select("source_file").distinct().collect()}
        assert held == {r.source_file for r in status.filter("status != 'ok'").collect()}


def test_trained_model_is_saved_and_good(spark, data_root, tmp_path):
    out = str(tmp_path / "models")
    scored = modeling.train_mlp(spark, f"{data_root}/sf0.1", out)
    right = scored.agg(F.avg((F.col("pred_idx") == F.col("label_idx")).cast("double"))).first()[0]
    assert right >= 0.8
    model = read_saved_model(spark, out, "trained")
    assert (model.n_fft, model.first_bin, [w.shape[1] for w in model.weights]) == (20, 1, [64, 32, len(model.labels)])
    assert spark.read.parquet(f"{out}/train_history").count() == 10


def test_splits_with_other_features_are_refused(spark):
    table = lambda *names: spark.createDataFrame([("r", "A", *[1.0] * len(names))], "source_file string, label string, " + ", ".join(f"{n} double" for n in names))
    packed = modeling.assemble_tables({"train": table("x", "y"), "test": table("x", "y")})
    assert sorted(r.split for r in packed.collect()) == ["test", "train"]
    for other in (table("y", "x"), table("x"), table("x", "y").drop("label")):
        with pytest.raises(FeatureError, match="test"):
            modeling.assemble_tables({"train": table("x", "y"), "test": other})
