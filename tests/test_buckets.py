"""Bucketed passes give the same answer whatever the bucket size: runs that
cross bucket borders are stitched, and ranks continue across buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gestura.operators.ranking import global_rank
from gestura.operators.runs import index_runs
from gestura.plans.curation import load_samples


@pytest.mark.parametrize("width", [7, 64, 251])
def test_runs_do_not_depend_on_bucket_size(spark, folder, width):
    samples = load_samples(spark, folder)
    whole = index_runs(samples, 1 << 40).select("line_no", "run_start", "sample_idx")
    cut = index_runs(samples, width).select("line_no", "run_start", "sample_idx")
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


@pytest.mark.parametrize("width", [3, 50])
def test_global_rank_does_not_depend_on_bucket_size(spark, folder, width):
    starts = load_samples(spark, folder).groupBy("source_file").agg(F.min("line_no").alias("first"))
    whole = global_rank(starts, "first", "r", 1 << 40)
    cut = global_rank(starts, "first", "r", width)
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0
    assert sorted(r.r for r in cut.collect()) == list(range(1, starts.count() + 1))
