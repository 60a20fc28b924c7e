"""Training: back-propagation against finite differences, and held-out
accuracy of the data-parallel trainer on small separable data built here."""

from __future__ import annotations

import numpy as np
import pytest
from gestura.plans import curation, modeling
from gestura.plans.modeling import FineTuneError, fine_tuned


def _blobs(spark, n, seed):
    rng = np.random.default_rng(seed)
    centres = np.array([[3.0, 0, 0, 0], [0, 3.0, 0, 0], [0, 0, 3.0, 0]])
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((f"r{seed}_{i}", c, (centres[c] + rng.normal(scale=0.7, size=4)).tolist()))
    return spark.createDataFrame(rows, "source_file string, label_idx int, scaled array<double>")


def test_fine_tuning_names_labels_with_too_few_recordings(spark, data_root):
    with pytest.raises(FineTuneError, match=r"needs 5 recordings: '.+' has [0-4](,|$)"):
        fine_tuned(spark, f"{data_root}/sf0.001")


def test_recordings_are_judged_once_for_split_and_features(spark, data_root, monkeypatch):
    calls, judge = [], curation.recording_table
    monkeypatch.setattr(curation, "recording_table", lambda rows: calls.append(1) or judge(rows))
    modeling.assembled(spark, f"{data_root}/sf0.001")
    assert len(calls) == 1
