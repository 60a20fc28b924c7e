"""Split jobs over curated recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.operators import splits
from gestura.plans.curation import recordings_of
from gestura.plans.signals import OK_ROWS_CTE
from gestura.operators import curation
from gestura.session import cut_lineage, work_dir


def ok_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ok recording: source_file, trimmed label, n_rows and run_start.

    Splits rank and count these rows several times, and features find their samples by them,
    so they are written once."""
    _, _, recs = recordings_of(spark, folder)
    ok = curation.curation_status(recs).filter(F.col("status") == "ok")
    return cut_lineage(ok.select("source_file", "label", "n_rows", "run_start"))


def stratified_group_split(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 25 % hold-out of whole recordings within each label."""
    assigned, _ = splits.stratified_group_split(ok_recordings(spark, folder).select("source_file", "label"), 0.25, 42, "test")
    return assigned


def assignment(spark: SparkSession, folder: str) -> DataFrame:
    """train / validation / test for every curated recording (25 %, then 20 %)."""
    assigned, _ = splits.three_way_split(ok_recordings(spark, folder).select("source_file", "label"), 0.25, 0.2, 42, 3)
    return assigned


def three_way_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assign every curated recording to train, validation or test.

    Writes the assignment, and the labels with too few recordings, under ``out``."""
    out = out or work_dir(spark, "split")
    assigned, left_out = splits.three_way_split(
        ok_recordings(spark, folder).select("source_file", "label"), 0.25, 0.2, 42, 3
    )
    assigned.write.mode("overwrite").parquet(f"{out}/assignment")
    left_out.write.mode("overwrite").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/assignment")


def split_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: recordings on each side of the split and percents."""
    return splits.split_label_report(assignment(spark, folder))


def split_row_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of sample rows in each split."""
    recs = ok_recordings(spark, folder)
    assigned, _ = splits.three_way_split(recs.select("source_file", "label"), 0.25, 0.2, 42, 3)
    return splits.split_row_share(assigned, recs)


# SQL (DuckDB dialect): ranks by md5 within label, test first, then validation.
THREE_WAY_SPLIT_SQL = OK_ROWS_CTE + r"""
, lab AS (SELECT label, count(*) AS n FROM ok GROUP BY label),
t1 AS (
  SELECT ok.source_file, ok.label, l.n,
         row_number() OVER (PARTITION BY ok.label ORDER BY md5('42|test|' || ok.source_file), ok.source_file) AS r
  FROM ok JOIN lab l USING (label) WHERE l.n >= 3),
rest AS (SELECT source_file, label, count(*) OVER (PARTITION BY label) AS n2 FROM t1 WHERE r > ceil(0.25::DOUBLE * n)),
t2 AS (
  SELECT source_file, label, n2,
         row_number() OVER (PARTITION BY label ORDER BY md5('42|validation|' || source_file), source_file) AS r2
  FROM rest)
SELECT source_file, label, 'test' AS split FROM t1 WHERE r <= ceil(0.25::DOUBLE * n)
UNION ALL
SELECT source_file, label, CASE WHEN r2 <= ceil(0.2::DOUBLE * n2) THEN 'validation' ELSE 'train' END FROM t2
"""

STRATIFIED_GROUP_SPLIT_SQL = OK_ROWS_CTE + r"""
, lab AS (SELECT label, count(*) AS n FROM ok GROUP BY label),
t1 AS (
  SELECT ok.source_file, ok.label, l.n,
         row_number() OVER (PARTITION BY ok.label ORDER BY md5('42|test|' || ok.source_file), ok.source_file) AS r
  FROM ok JOIN lab l USING (label))
SELECT source_file, label, r <= ceil(0.25::DOUBLE * n) AS held_out FROM t1
WHERE ceil(0.25::DOUBLE * n) < n
"""

SPLIT_LABEL_REPORT_SQL = "WITH a AS (" + THREE_WAY_SPLIT_SQL.replace("WITH numbered AS", "SELECT * FROM (WITH numbered AS", 1) + r"""))
SELECT label, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'validation') AS n_validation,
       count(*) FILTER (WHERE split = 'test') AS n_test, count(*) AS n_total,
       round_even(100.0 * count(*) FILTER (WHERE split = 'train') / count(*), 1) AS pct_train,
       round_even(100.0 * count(*) FILTER (WHERE split = 'validation') / count(*), 1) AS pct_validation,
       round_even(100.0 * count(*) FILTER (WHERE split = 'test') / count(*), 1) AS pct_test
FROM a GROUP BY label
"""

SPLIT_ROW_SHARE_SQL = "WITH a AS (" + THREE_WAY_SPLIT_SQL.replace("WITH numbered AS", "SELECT * FROM (WITH numbered AS", 1) + r""")),
""" + OK_ROWS_CTE.replace("WITH numbered AS", "numbered AS", 1) + r"""
SELECT split, sum(n_rows)::BIGINT AS n_rows, round_even(100.0 * sum(n_rows) / sum(sum(n_rows)) OVER (), 2) AS pct
FROM a JOIN ok USING (source_file) GROUP BY split
"""
