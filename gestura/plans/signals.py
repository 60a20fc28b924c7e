"""Jobs over curated recordings: centring, moments, spectra, bins, the
feature table and per-label spectral signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gestura.config import CHANNELS
from gestura.operators import curation, signal
from gestura.operators.runs import first_run_samples
from gestura.plans.curation import RECORDING_ROWS_CTE
from gestura.plans.curation import recordings_of


def curated(spark: SparkSession, folder: str):
    """(indexed rows, status per file, first-run rows of ok recordings)."""
    samples, indexed, recs = recordings_of(spark, folder)
    status = curation.curation_status(recs)
    return indexed, status, curation.ok_samples(samples, status)


def ok_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First-run rows of the recordings whose curation status is ok."""
    return curated(spark, folder)[2]


def center_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording's channels minus their mean."""
    samples, _, recs = recordings_of(spark, folder)
    rows = first_run_samples(samples, recs)
    return signal.center_signals(rows.select("source_file", "sample_idx", *CHANNELS))


def moment_features(spark: SparkSession, folder: str) -> DataFrame:
    """RMS, skewness and kurtosis per curated recording and channel."""
    return signal.moment_features(ok_rows(spark, folder))


def power_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Whole one-sided power spectrum per curated recording and channel."""
    return signal.power_spectrum(ok_rows(spark, folder))


def spectral_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Power in the twenty current-layout bins per recording and channel."""
    return signal.spectral_bins(ok_rows(spark, folder), n_fft=20, first_bin=1)


def spectral_bins_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same in the legacy layout, bins 0 to 19."""
    return signal.spectral_bins(ok_rows(spark, folder), n_fft=20, first_bin=0)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per curated recording: 138 features, source_file, label."""
    return signal.feature_table(ok_rows(spark, folder))


def label_spectral_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every feature per label."""
    return signal.spectral_signature(build_feature_table(spark, folder))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect). Ok recordings, their first-run rows centred, in long form.
OK_ROWS_CTE = RECORDING_ROWS_CTE + r"""
, ok AS (
  SELECT r.* FROM recs r JOIN files f USING (source_file)
  WHERE f.n_labels = 1 AND r.n_rows BETWEEN 220 AND 280 AND NOT r.has_missing AND NOT r.has_inf),
ok_rows AS (
  SELECT f.*, ok.n_rows AS n_ FROM first_rows f JOIN ok USING (source_file)),
long_ AS (
  SELECT source_file, n_, sample_idx, 'AxX' AS channel, AxX AS x FROM ok_rows
  UNION ALL SELECT source_file, n_, sample_idx, 'AxY', AxY FROM ok_rows
  UNION ALL SELECT source_file, n_, sample_idx, 'AxZ', AxZ FROM ok_rows
  UNION ALL SELECT source_file, n_, sample_idx, 'GxX', GxX FROM ok_rows
  UNION ALL SELECT source_file, n_, sample_idx, 'GxY', GxY FROM ok_rows
  UNION ALL SELECT source_file, n_, sample_idx, 'GxZ', GxZ FROM ok_rows),
centred AS (
  SELECT *, x - avg(x) OVER (PARTITION BY source_file, channel) AS c FROM long_)
"""

CENTER_SIGNALS_SQL = RECORDING_ROWS_CTE + r"""
, m AS (SELECT source_file, avg(AxX) AS mAxX, avg(AxY) AS mAxY, avg(AxZ) AS mAxZ,
               avg(GxX) AS mGxX, avg(GxY) AS mGxY, avg(GxZ) AS mGxZ FROM first_rows GROUP BY source_file)
SELECT source_file, sample_idx,
  CASE WHEN AxX IS NULL THEN NULL WHEN isnan(mAxX) OR isinf(mAxX) THEN 'NaN'::DOUBLE ELSE AxX - mAxX END AS AxX,
  CASE WHEN AxY IS NULL THEN NULL WHEN isnan(mAxY) OR isinf(mAxY) THEN 'NaN'::DOUBLE ELSE AxY - mAxY END AS AxY,
  CASE WHEN AxZ IS NULL THEN NULL WHEN isnan(mAxZ) OR isinf(mAxZ) THEN 'NaN'::DOUBLE ELSE AxZ - mAxZ END AS AxZ,
  CASE WHEN GxX IS NULL THEN NULL WHEN isnan(mGxX) OR isinf(mGxX) THEN 'NaN'::DOUBLE ELSE GxX - mGxX END AS GxX,
  CASE WHEN GxY IS NULL THEN NULL WHEN isnan(mGxY) OR isinf(mGxY) THEN 'NaN'::DOUBLE ELSE GxY - mGxY END AS GxY,
  CASE WHEN GxZ IS NULL THEN NULL WHEN isnan(mGxZ) OR isinf(mGxZ) THEN 'NaN'::DOUBLE ELSE GxZ - mGxZ END AS GxZ
FROM first_rows JOIN m USING (source_file)
"""

MOMENT_FEATURES_SQL = OK_ROWS_CTE + r"""
SELECT source_file, channel, sqrt(m2) AS rms,
       CASE WHEN m2 <= 1e-12 THEN 0 ELSE m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 <= 1e-12 THEN 0 ELSE m4 / (m2 * m2) - 3 END AS kurtosis
FROM (SELECT source_file, channel, avg(c * c) AS m2, avg(c * c * c) AS m3, avg(c * c * c * c) AS m4
      FROM centred GROUP BY source_file, channel)
"""

POWER_SPECTRUM_SQL = OK_ROWS_CTE + r"""
SELECT source_file, channel, CAST(k AS INTEGER) AS k, k * (1000.0 / 20) / any_value(n_) AS freq_hz,
       CASE WHEN k = 0 THEN 0.0 ELSE pow(sum(c * cos(2 * pi() * k * sample_idx / n_)), 2)
                                 + pow(sum(c * sin(2 * pi() * k * sample_idx / n_)), 2) END AS power
FROM centred JOIN range(0, 141) r(k) ON k <= n_ // 2
GROUP BY source_file, channel, k
"""

SPECTRAL_BINS_SQL = OK_ROWS_CTE + r"""
SELECT source_file, channel, CAST(k - 1 AS INTEGER) AS i, CAST(k AS INTEGER) AS k,
       CASE WHEN k > any_value(n_) // 2 THEN NULL
            ELSE pow(sum(c * cos(2 * pi() * k * sample_idx / n_)), 2)
               + pow(sum(c * sin(2 * pi() * k * sample_idx / n_)), 2) END AS power
FROM centred CROSS JOIN range(1, 21) r(k)
GROUP BY source_file, channel, k
"""

LABEL_SPECTRAL_SIGNATURE_SQL = OK_ROWS_CTE + r"""
, mom AS (
  SELECT source_file, channel, sqrt(m2) AS rms,
         CASE WHEN m2 <= 1e-12 THEN 0 ELSE m3 / pow(m2, 1.5) END AS skewness,
         CASE WHEN m2 <= 1e-12 THEN 0 ELSE m4 / (m2 * m2) - 3 END AS kurtosis
  FROM (SELECT source_file, channel, avg(c * c) AS m2, avg(c * c * c) AS m3, avg(c * c * c * c) AS m4
        FROM centred GROUP BY source_file, channel)),
bins AS (
  SELECT source_file, channel, k,
         pow(sum(c * cos(2 * pi() * k * sample_idx / n_)), 2) + pow(sum(c * sin(2 * pi() * k * sample_idx / n_)), 2) AS p
  FROM centred CROSS JOIN range(1, 21) r(k) GROUP BY source_file, channel, k),
feat AS (
  SELECT source_file, channel || '_rms' AS feature, rms AS v FROM mom
  UNION ALL SELECT source_file, channel || '_skewness', skewness FROM mom
  UNION ALL SELECT source_file, channel || '_kurtosis', kurtosis FROM mom
  UNION ALL SELECT source_file, channel || '_fft_' || CAST(k - 1 AS VARCHAR), p FROM bins)
SELECT ok.label, feature, count(*) AS n_recordings, avg(v) AS mean_value
FROM feat JOIN ok USING (source_file)
GROUP BY ok.label, feature
"""
