"""Packed recordings reach Python in batches that fit in memory."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators import signal
from gestura.plans import live_reports, modeling
from gestura.session import BATCH_DEFAULT, BATCH_SETTING


@pytest.mark.parametrize("job", [signal.power_spectrum, signal.spectral_bins])
def test_recordings_go_to_python_in_small_batches(spark, job):
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_DEFAULT)
    try:
        rows = spark.range(40).select(F.lit("r").alias("source_file"), F.col("id").alias("sample_idx"), *[F.sin("id").alias(c) for c in CHANNELS])
        assert job(rows).count() == len(CHANNELS) * (21 if job is signal.power_spectrum else 20)
        assert int(spark.conf.get(BATCH_SETTING)) <= 1000
    finally:
        spark.conf.set(BATCH_SETTING, before)


def test_the_kernel_gets_few_recordings_at_a_time():
    column, sizes = pd.Series(range(120)), []

    def kernel(columns):
        sizes.append(len(columns[0]))
        return [a + b for a, b in zip(*columns, strict=True)]

    assert signal.in_parts(kernel, (column, column)) == [2 * i for i in range(120)] and max(sizes) <= 50


@pytest.mark.parametrize("job", [lambda *x: modeling.assembled(*x)[0], live_reports.device_drift])
def test_features_are_computed_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
