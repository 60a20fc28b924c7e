"""Extending stored models: every reason to refuse one, and what an extended one leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gestura.operators.model import read_saved_model
from gestura.plans.extension import current_features, extend, extension_status
from gestura.plans.signals import ok_rows
from gestura.sources.tables import read_table


@pytest.mark.parametrize(
    ("usable", "classes", "counts", "widths", "status"),
    [
        (False, ["A"], {"A": 1}, (1, 2), "unusable"),
        (True, ["A"], {"A": 9}, (1, 2), "width"),
        (True, ["A", "B"], {"A": 9}, (2, 2), "no_new_label"),
        (True, ["A"], {}, (None, 2), "no_new_label"),
        (True, ["A", "B"], {"A": 9, "C": 9}, (2, 2), "missing_label"),
        (True, ["A"], {"A": 9, "C": 4}, (2, 2), "too_few"),
        (True, ["A"], {"A": 5, "C": 5}, (2, 2), "extended"),
    ],
)
def test_first_reason_is_the_status(usable, classes, counts, widths, status):
    assert extension_status(usable, classes, counts, widths, 5) == status


def test_one_refused_model_does_not_stop_the_others(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.01", str(tmp_path / "extended")
    params, cards = (read_table(spark, folder, name) for name in ("model_params", "model_cards"))
    with pytest.warns(UserWarning, match="'Spiral Ward' has 2"):
        refused = extend(ok_rows(spark, folder), params, cards.filter("model_id = 'm2026_04_b'"), out).first()
    assert (refused.status, refused.short_labels, refused.test_f1) == ("too_few", ["Spiral Ward"], None)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/refused_labels").collect()] == [("Spiral Ward", 2)]

    narrow = lambda rows, card: current_features(rows, card).withColumn("features", F.slice("features", 1, 100))
    result = extend(ok_rows(spark, f"{data_root}/sf0.1"), params, cards, out, {"m2026_03_a": narrow}).collect()
    assert {r.model_id: r.status for r in result} == {"m2026_03_a": "width", "m2026_04_b": "extended", "m2026_05_x": "unusable"}
    extended = next(r for r in result if r.status == "extended")
    assert extended.new_labels == ["Spiral Ward", "Éclat Nova"] and extended.test_f1 >= 0.8
    base, saved = cards.filter("model_id = 'm2026_04_b'").first(), read_saved_model(spark, out, "m2026_04_b")
    assert saved.labels == sorted([*base.labels, *extended.new_labels]) and saved.first_bin == base.first_bin
    assert {r.phase for r in spark.read.parquet(f"{out}/train_history").collect()} == {1, 2}


def test_samples_are_curated_once_for_all_models(spark, data_root, tmp_path):
    folder, read = f"{data_root}/sf0.01", []
    params, cards = (read_table(spark, folder, name) for name in ("model_params", "model_cards"))

    def featurize(rows, card):
        read.extend(rows.inputFiles())
        return current_features(rows, card)

    with pytest.warns(UserWarning):
        extend(ok_rows(spark, folder), params, cards.filter("model_id = 'm2026_04_b'"), str(tmp_path), {"m2026_04_b": featurize})
    assert read == []  # the export itself is not read again
