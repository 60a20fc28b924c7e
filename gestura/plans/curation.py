"""Jobs over the raw sample export: indexing, verdicts, curation, profile,
manifest, per-label reports, inspection and undo of the newest capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.config import CAPTURED_ORIGIN, CHANNELS, IMPORTED_ORIGIN
from gestura.operators import curation, inspect, reports
from gestura.operators.ranking import global_rank
from gestura.operators.runs import BUCKET_ROWS, cell_figures, first_run_samples, index_runs, recording_table
from gestura.functions.labels import label_from_path as path_label
from gestura.functions.labels import trim_label
from gestura.session import cut_lineage, stored, work_dir
from gestura.sources.tables import read_table, require_columns

SAMPLE_COLUMNS = ["line_no", "source_file", "label", "origine", *CHANNELS]


def load_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The sample export with the nine required columns checked."""
    df = read_table(spark, folder, "imu_samples")
    require_columns(df, what="imu_samples")
    return df.select(*SAMPLE_COLUMNS)


def recordings_of(spark: SparkSession, folder: str):
    """The export, its indexed rows and its recording table.

    Nothing is cached, so a replaced export gives new answers. The recording
    table reads the export on its own, without the channel values."""
    samples = load_samples(spark, folder)
    return samples, index_runs(samples), recording_table(index_runs(cell_figures(samples)))


def index_export(samples: DataFrame) -> DataFrame:
    """The indexed sample table: ``sample_idx`` within each run and
    ``rec_seq``, the 1-based rank of each file by its first line."""
    indexed = index_runs(samples)
    starts = samples.groupBy("source_file").agg(F.min("line_no").alias("_first"))
    ranked = global_rank(starts, "_first", "rec_seq", BUCKET_ROWS).select("source_file", "rec_seq")
    return indexed.join(ranked, "source_file").select(
        "line_no", "source_file", "label", "origine", "rec_seq", "sample_idx", *CHANNELS
    )


def store_export(samples: DataFrame, store: str, export_id: str) -> DataFrame:
    """Add an export to a store of indexed samples, and return its rows as stored.

    An export is stored once: with an id that the store has, nothing is written. ``rec_seq``
    goes on after the recordings stored before. Files are parted by export and label."""
    spark, path = samples.sparkSession, f"{store}/export={export_id}"
    indexed = index_export(samples)
    if not stored(spark, f"{path}/_SUCCESS"):
        top = 0
        if stored(spark, store):
            top = spark.read.schema("rec_seq long").parquet(store).agg(F.coalesce(F.max("rec_seq"), F.lit(0))).first()[0]
        # The label stays in the rows as well, as a folder name cannot tell an empty one from null.
        numbered = indexed.withColumns({"rec_seq": F.col("rec_seq") + F.lit(top), "of_label": F.col("label")})
        numbered.write.mode("overwrite").partitionBy("of_label").parquet(path)
    return spark.read.schema(indexed.schema).parquet(path).select(*indexed.columns)


def ingest_sample_export(spark: SparkSession, folder: str, store: str | None = None, export_id: str = "first") -> DataFrame:
    """Load the raw export, check its columns, make row order explicit and store it."""
    return store_export(load_samples(spark, folder), store or work_dir(spark, "samples"), export_id)


def validate_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing reason for each recording (first run)."""
    _, _, recs = recordings_of(spark, folder)
    return curation.validate_recordings(recs, 220, 280, finite=True)


def curate_recordings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the curated recordings and the quarantine, and return the status of every
    source file; identical re-exports change nothing."""
    samples, _, recs = recordings_of(spark, folder)
    status = cut_lineage(curation.curation_status(recs))
    curation.write_curated(samples, status, out or work_dir(spark, "curated"))
    return status.drop("run_start")


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: rows, columns, missing cells, recordings, repeats."""
    _, _, recs = recordings_of(spark, folder)
    return curation.dataset_profile(recs)


def recording_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored (source_file, label, origine)."""
    return curation.recording_manifest(load_samples(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct recordings and rows per trimmed label, largest first."""
    return reports.label_counts(load_samples(spark, folder))


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per expected label: recordings, rows and recording lengths."""
    _, _, recs = recordings_of(spark, folder)
    return reports.label_summary(recs, read_table(spark, folder, "campaign_targets"))


def collection_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per expected label: recordings so far, quota, remaining, percent."""
    return reports.collection_progress(load_samples(spark, folder), read_table(spark, folder, "campaign_targets"))


def quota_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Expected labels whose recording count differs from the quota."""
    return reports.quota_violations(load_samples(spark, folder), read_table(spark, folder, "campaign_targets"))


def conflicting_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Files exported more than once or filed under several labels."""
    _, indexed, recs = recordings_of(spark, folder)
    return curation.conflicting_recordings(indexed, recs)


def nth_recording(spark: SparkSession, folder: str, label: str = "Ventara", n: int = 2) -> DataFrame:
    """Samples of a label's n-th recording in order of first appearance."""
    samples, _, recs = recordings_of(spark, folder)
    return inspect.nth_recording(first_run_samples(samples, recs), recs, label, n)


def last_recording(spark: SparkSession, folder: str, head: int = 5) -> DataFrame:
    """Per label, the newest recording's id, length and first rows."""
    samples, _, recs = recordings_of(spark, folder)
    return inspect.last_recording(first_run_samples(samples, recs), recs, head)


def signal_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel against sample number, grouped by sensor."""
    samples, _, recs = recordings_of(spark, folder)
    return inspect.signal_traces(first_run_samples(samples, recs))


def label_slug(spark: SparkSession, folder: str) -> DataFrame:
    """File-name slug of every label in use or expected."""
    return reports.label_slugs(load_samples(spark, folder), read_table(spark, folder, "campaign_targets"))


def label_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Class label of every uploaded file, from its path."""
    return read_table(spark, folder, "upload_files").select("path", path_label("path").alias("label"))


def label_diff(spark: SparkSession, folder: str, model_id: str = "m2026_04_b") -> DataFrame:
    """Data labels against a stored model's classes: known, new, missing."""
    cards = read_table(spark, folder, "model_cards").filter(F.col("model_id") == model_id)
    known = cards.select(F.explode("labels").alias("label"))
    return reports.label_diff(load_samples(spark, folder), known)


def drop_last_recording_from(samples: DataFrame, origin: str = CAPTURED_ORIGIN, label: str | None = None) -> DataFrame:
    """The export without every row of the newest recording of ``origin``
    (optionally of one label); unchanged when there is none."""
    cand = F.col("origine") == origin
    if label is not None:
        cand = cand & (trim_label("label") == label)
    files = samples.groupBy("source_file").agg(
        F.min("line_no").alias("_first"), F.bool_or(cand).alias("_cand")
    )
    newest = files.filter("_cand").agg(F.max_by("source_file", "_first").alias("source_file")).filter(
        F.col("source_file").isNotNull()
    )
    # At most one row: broadcasting it is bounded.
    return samples.join(F.broadcast(newest), "source_file", "left_anti").select(*samples.columns)


def drop_last_label_from(samples: DataFrame, origin: str = CAPTURED_ORIGIN, protected=(IMPORTED_ORIGIN,)) -> DataFrame:
    """The export without the label of the newest ``origin`` row, unless any
    row of that label has a protected provenance."""
    tl = trim_label("label")
    target = samples.filter(F.col("origine") == origin).agg(F.max_by(tl, "line_no").alias("_t"))
    guarded = samples.filter(F.col("origine").isin(*protected)).select(tl.alias("_t")).distinct()
    drop = target.filter(F.col("_t").isNotNull()).join(guarded, "_t", "left_anti")
    # At most one row: broadcasting it is bounded.
    return (
        samples.withColumn("_tl", tl)
        .join(F.broadcast(drop), F.col("_tl") == F.col("_t"), "left_anti")
        .select(*samples.columns)
    )


def drop_last_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the newest captured recording."""
    return drop_last_recording_from(load_samples(spark, folder))


def drop_last_label(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the most recently added class unless it is protected."""
    return drop_last_label_from(load_samples(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the tables as views.

# Runs of consecutive line_no per file, their start, and each file's first run.
RECORDING_ROWS_CTE = r"""
WITH numbered AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS g_
  FROM imu_samples),
runs AS (
  SELECT *, min(line_no) OVER (PARTITION BY source_file, g_) AS run_start,
         regexp_replace(label, '^\s+|\s+$', '', 'g') AS tl
  FROM numbered),
indexed AS (
  SELECT *, CAST(line_no - run_start AS INTEGER) AS sample_idx,
         min(line_no) OVER (PARTITION BY source_file) AS first_start
  FROM runs),
first_rows AS (
  SELECT *, arg_min(tl, line_no) OVER (PARTITION BY source_file) AS rec_label
  FROM indexed WHERE run_start = first_start),
recs AS (
  SELECT source_file, any_value(rec_label) AS label, arg_min(origine, line_no) AS origine,
         count(*) AS n_rows, min(line_no) AS run_start,
         bool_or(AxX IS NULL OR isnan(AxX) OR AxY IS NULL OR isnan(AxY) OR AxZ IS NULL OR isnan(AxZ)
              OR GxX IS NULL OR isnan(GxX) OR GxY IS NULL OR isnan(GxY) OR GxZ IS NULL OR isnan(GxZ)) AS has_missing,
         bool_or(coalesce(isinf(AxX) OR isinf(AxY) OR isinf(AxZ) OR isinf(GxX) OR isinf(GxY) OR isinf(GxZ), false)
             ) AS has_inf
  FROM first_rows GROUP BY source_file),
files AS (
  SELECT source_file, count(DISTINCT run_start) AS n_runs, count(DISTINCT tl) AS n_labels,
         list_sort(list(DISTINCT tl)) AS labels, count(*) AS n_rows_all
  FROM indexed GROUP BY source_file)
"""

INGEST_SAMPLE_EXPORT_SQL = RECORDING_ROWS_CTE + r"""
SELECT line_no, source_file, label, origine,
       dense_rank() OVER (ORDER BY first_start) AS rec_seq, sample_idx,
       AxX, AxY, AxZ, GxX, GxY, GxZ
FROM indexed
"""

VALIDATE_RECORDINGS_SQL = RECORDING_ROWS_CTE + r"""
SELECT source_file, label, origine, n_rows,
       reason IS NULL AS valid, reason
FROM (SELECT *, CASE WHEN n_rows = 0 THEN 'empty'
                     WHEN n_rows < 220 OR n_rows > 280 THEN 'length'
                     WHEN has_missing THEN 'missing'
                     WHEN has_inf THEN 'not_finite' END AS reason
      FROM recs)
"""

CURATE_RECORDINGS_SQL = RECORDING_ROWS_CTE + r"""
SELECT r.source_file, r.label, r.origine, r.n_rows,
       CAST(f.n_runs - 1 AS INTEGER) AS copies, CAST(f.n_labels AS INTEGER) AS labels,
       CASE WHEN f.n_labels > 1 THEN 'conflicting_labels'
            WHEN r.n_rows < 220 OR r.n_rows > 280 THEN 'length'
            WHEN r.has_missing THEN 'missing'
            WHEN r.has_inf THEN 'not_finite'
            ELSE 'ok' END AS status
FROM recs r JOIN files f USING (source_file)
"""

DATASET_PROFILE_SQL = RECORDING_ROWS_CTE + r"""
SELECT (SELECT count(*) FROM imu_samples) AS n_rows, 9 AS n_columns,
       (SELECT sum((AxX IS NULL OR isnan(AxX))::BIGINT + (AxY IS NULL OR isnan(AxY))::BIGINT
                 + (AxZ IS NULL OR isnan(AxZ))::BIGINT + (GxX IS NULL OR isnan(GxX))::BIGINT
                 + (GxY IS NULL OR isnan(GxY))::BIGINT + (GxZ IS NULL OR isnan(GxZ))::BIGINT
                 + (source_file IS NULL)::BIGINT + (label IS NULL)::BIGINT + (origine IS NULL)::BIGINT)
        FROM imu_samples) AS missing_cells,
       (SELECT count(*) FROM files) AS n_recordings,
       (SELECT count(*) FROM files WHERE n_runs > 1) AS repeated_recordings
"""

RECORDING_MANIFEST_SQL = r"""
SELECT source_file, label, origine, count(*) AS nombre_echantillons
FROM imu_samples GROUP BY source_file, label, origine
"""

LABEL_COUNTS_SQL = r"""
SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
       count(DISTINCT source_file) AS n_recordings, count(*) AS n_rows
FROM imu_samples GROUP BY 1 ORDER BY n_recordings DESC, label
"""

LABEL_SUMMARY_SQL = RECORDING_ROWS_CTE + r"""
SELECT t.label, coalesce(s.n, 0) AS n_recordings, coalesce(s.rows_, 0) AS n_rows,
       s.min_len, s.max_len, round_even(s.mean_len, 1) AS mean_len
FROM campaign_targets t LEFT JOIN (
  SELECT label, count(*) AS n, sum(n_rows) AS rows_, min(n_rows) AS min_len, max(n_rows) AS max_len,
         avg(n_rows) AS mean_len
  FROM recs GROUP BY label) s USING (label)
"""

_FILES_PER_LABEL = r"""
WITH c AS (SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') AS label, count(DISTINCT source_file) AS n
           FROM imu_samples GROUP BY 1)
"""

COLLECTION_PROGRESS_SQL = _FILES_PER_LABEL + r"""
SELECT t.label, coalesce(c.n, 0) AS n, t.quota,
       greatest(t.quota - coalesce(c.n, 0), 0) AS remaining,
       CASE WHEN t.quota = 0 THEN NULL ELSE round_even(100.0 * coalesce(c.n, 0) / t.quota, 1) END AS percent
FROM campaign_targets t LEFT JOIN c USING (label)
"""

QUOTA_VIOLATIONS_SQL = _FILES_PER_LABEL + r"""
SELECT t.label, coalesce(c.n, 0) AS n, t.quota, coalesce(c.n, 0) - t.quota AS difference
FROM campaign_targets t LEFT JOIN c USING (label)
WHERE coalesce(c.n, 0) <> t.quota
"""

CONFLICTING_RECORDINGS_SQL = RECORDING_ROWS_CTE + r"""
, cmp AS (
  SELECT i.source_file, i.run_start, count(*) AS len_,
         bool_and(f.sample_idx IS NOT NULL AND i.tl IS NOT DISTINCT FROM f.tl
             AND (i.AxX IS NOT DISTINCT FROM f.AxX OR (isnan(i.AxX) AND isnan(f.AxX)))
             AND (i.AxY IS NOT DISTINCT FROM f.AxY OR (isnan(i.AxY) AND isnan(f.AxY)))
             AND (i.AxZ IS NOT DISTINCT FROM f.AxZ OR (isnan(i.AxZ) AND isnan(f.AxZ)))
             AND (i.GxX IS NOT DISTINCT FROM f.GxX OR (isnan(i.GxX) AND isnan(f.GxX)))
             AND (i.GxY IS NOT DISTINCT FROM f.GxY OR (isnan(i.GxY) AND isnan(f.GxY)))
             AND (i.GxZ IS NOT DISTINCT FROM f.GxZ OR (isnan(i.GxZ) AND isnan(f.GxZ)))) AS same_
  FROM indexed i LEFT JOIN first_rows f ON i.source_file = f.source_file AND i.sample_idx = f.sample_idx
  GROUP BY i.source_file, i.run_start)
SELECT fl.source_file, CAST(fl.n_runs AS INTEGER) AS n_runs, fl.labels, fl.n_rows_all AS n_rows,
       bool_and(c.len_ = r.n_rows AND coalesce(c.same_, false)) AS identical
FROM files fl JOIN recs r USING (source_file) JOIN cmp c USING (source_file)
WHERE fl.n_runs > 1 OR fl.n_labels > 1
GROUP BY fl.source_file, fl.n_runs, fl.labels, fl.n_rows_all
"""

NTH_RECORDING_SQL = RECORDING_ROWS_CTE + r"""
SELECT source_file, rec_label AS label, sample_idx, AxX, AxY, AxZ, GxX, GxY, GxZ
FROM first_rows
WHERE source_file = (SELECT source_file FROM recs WHERE label = 'Ventara' ORDER BY run_start LIMIT 1 OFFSET 2)
"""

LAST_RECORDING_SQL = RECORDING_ROWS_CTE + r"""
SELECT n.label, n.source_file, n.n_rows, f.sample_idx, f.AxX, f.AxY, f.AxZ, f.GxX, f.GxY, f.GxZ
FROM (SELECT label, arg_max(source_file, run_start) AS source_file, arg_max(n_rows, run_start) AS n_rows
      FROM recs GROUP BY label) n
JOIN first_rows f USING (source_file)
WHERE f.sample_idx < 5
"""

SIGNAL_TRACES_SQL = RECORDING_ROWS_CTE + r"""
SELECT source_file, 'accelerometer' AS sensor, 'AxX' AS channel, sample_idx, AxX AS value FROM first_rows
UNION ALL SELECT source_file, 'accelerometer', 'AxY', sample_idx, AxY FROM first_rows
UNION ALL SELECT source_file, 'accelerometer', 'AxZ', sample_idx, AxZ FROM first_rows
UNION ALL SELECT source_file, 'gyroscope', 'GxX', sample_idx, GxX FROM first_rows
UNION ALL SELECT source_file, 'gyroscope', 'GxY', sample_idx, GxY FROM first_rows
UNION ALL SELECT source_file, 'gyroscope', 'GxZ', sample_idx, GxZ FROM first_rows
"""

LABEL_SLUG_SQL = r"""
SELECT label, regexp_replace(regexp_replace(label, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS slug
FROM (SELECT label FROM imu_samples UNION SELECT label FROM campaign_targets)
"""

LABEL_FROM_PATH_SQL = r"""
SELECT path, split_part(regexp_extract(path, '([^/]*)$', 1), '.', 1) AS label FROM upload_files
"""

LABEL_DIFF_SQL = r"""
WITH d AS (SELECT DISTINCT regexp_replace(label, '^\s+|\s+$', '', 'g') AS label FROM imu_samples),
     m AS (SELECT DISTINCT unnest(labels) AS label FROM model_cards WHERE model_id = 'm2026_04_b')
SELECT coalesce(d.label, m.label) AS label,
       CASE WHEN d.label IS NOT NULL AND m.label IS NOT NULL THEN 'known'
            WHEN d.label IS NOT NULL THEN 'new' ELSE 'missing' END AS status
FROM d FULL OUTER JOIN m ON d.label = m.label
ORDER BY 1
"""

DROP_LAST_RECORDING_SQL = r"""
SELECT * FROM imu_samples
WHERE source_file IS DISTINCT FROM (
  SELECT arg_max(source_file, first_) FROM (
    SELECT source_file, min(line_no) AS first_, bool_or(origine = 'xiao') AS cand_
    FROM imu_samples GROUP BY source_file) WHERE cand_)
"""

DROP_LAST_LABEL_SQL = r"""
WITH t AS (SELECT arg_max(regexp_replace(label, '^\s+|\s+$', '', 'g'), line_no) AS target
           FROM imu_samples WHERE origine = 'xiao'),
     d AS (SELECT target FROM t WHERE target IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM imu_samples s
             WHERE regexp_replace(s.label, '^\s+|\s+$', '', 'g') = t.target AND s.origine = 'edge_impulse'))
SELECT * FROM imu_samples
WHERE regexp_replace(label, '^\s+|\s+$', '', 'g') NOT IN (SELECT target FROM d)
"""
