"""Signal operators: centring, moments, spectra, spectral bins and the
138-column feature table, plus per-label spectral signatures.

Moments of rows are built-in aggregates. Spectra need the samples in order,
so curated recordings are packed into one row each (their length is bounded by
curation) and passed once, as Arrow batches, to a vectorised NumPy kernel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gestura.config import CHANNELS, FIRST_BIN, FLAT_VARIANCE, INTERVAL_MS, N_FFT, feature_names
from gestura.functions.spectral import feature_matrix, spectrum_lists
from gestura.functions.values import is_infinite
from gestura.session import small_batches


def center_signals(rows: DataFrame, channels=CHANNELS, key=("source_file",)) -> DataFrame:
    """Each channel minus its mean over the recording's non-null values.

    The means are an aggregate joined back on the recording key, so a very long
    recording is split by the join rather than sorted in one task. A NaN or
    infinite value makes the whole channel NaN; null stays null."""
    key = list(key)
    means = rows.groupBy(*key).agg(*[F.avg(c).alias(f"_m_{c}") for c in channels])
    out = rows.join(means, key)
    for c in channels:
        m = F.col(f"_m_{c}")
        bad = F.isnan(m) | is_infinite(m)
        out = out.withColumn(
            c, F.when(F.col(c).isNull(), None).when(bad, F.lit(float("nan"))).otherwise(F.col(c) - m)
        )
    return out.drop(*[f"_m_{c}" for c in channels])


def moment_features(rows: DataFrame, channels=CHANNELS, flat: str = "zero") -> DataFrame:
    """RMS, biased skewness and biased excess kurtosis per recording and channel.

    Built-in ``stddev_pop``, ``skewness`` and ``kurtosis`` (all biased) with a
    partial aggregation stage. A flat channel (variance at most 1e-12) gets
    skewness and kurtosis 0, or null with ``flat='null'``."""
    aggs = []
    for c in channels:
        aggs += [
            F.var_pop(c).alias(f"{c}__v"),
            F.skewness(c).alias(f"{c}__s"),
            F.kurtosis(c).alias(f"{c}__k"),
        ]
    wide = rows.groupBy("source_file").agg(*aggs)
    fill = F.lit(0.0) if flat == "zero" else F.lit(None).cast("double")
    per = [
        F.struct(
            F.lit(c).alias("channel"),
            F.sqrt(F.col(f"{c}__v")).alias("rms"),
            F.when(F.col(f"{c}__v") <= FLAT_VARIANCE, fill).otherwise(F.col(f"{c}__s")).alias("skewness"),
            F.when(F.col(f"{c}__v") <= FLAT_VARIANCE, fill).otherwise(F.col(f"{c}__k")).alias("kurtosis"),
        )
        for c in channels
    ]
    return wide.select("source_file", F.explode(F.array(*per)).alias("m")).select("source_file", "m.*")


def pack_recordings(rows: DataFrame, channels=CHANNELS, key: str = "source_file", extra=("label",)) -> DataFrame:
    """One row per recording with its samples as one array per channel, in
    ``sample_idx`` order. The input must be curated: its recordings have a
    bounded length, so a packed row stays small."""
    aggs = [F.min_by(e, "sample_idx").alias(e) for e in extra]
    packed = rows.groupBy(key).agg(
        *aggs,
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        F.array_sort(F.collect_list(F.struct("sample_idx", *channels))).alias("_s"),
    )
    return packed.select(key, *extra, "n_samples", *[F.col(f"_s.{c}").alias(c) for c in channels])


def in_parts(kernel, columns, rows: int = 50) -> list:
    """What ``kernel`` makes of packed recordings, a few at a time: it holds many arrays of their size."""
    return [x for i in range(0, len(columns[0]), rows) for x in kernel([c.iloc[i : i + rows] for c in columns])]


def _feature_udf(n_channels: int, n_fft: int, first_bin: int, flat: str):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(*cols: pd.Series) -> pd.Series:
        return pd.Series(in_parts(lambda some: feature_matrix(some, n_fft, first_bin, flat), cols))

    # Spark computes a deterministic function again for each filter on its result.
    return features.asNondeterministic()


def _spectrum_udf():
    @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def spectrum(*cols: pd.Series) -> pd.Series:
        return pd.Series(in_parts(spectrum_lists, cols))

    return spectrum


def feature_vectors(
    packed: DataFrame, channels=CHANNELS, n_fft: int = N_FFT, first_bin: int = FIRST_BIN, flat: str = "zero"
) -> DataFrame:
    """Adds ``features``: the channel-major vector of moments and bins."""
    small_batches(packed.sparkSession)
    udf = _feature_udf(len(channels), n_fft, first_bin, flat)
    return packed.withColumn("features", udf(*[F.col(c) for c in channels]))


def feature_table(
    rows: DataFrame,
    channels=CHANNELS,
    n_fft: int = N_FFT,
    first_bin: int = FIRST_BIN,
    flat: str = "zero",
    key: str = "source_file",
) -> DataFrame:
    """One row per recording: the 138 named features (for six channels and 20
    bins), then ``source_file`` and ``label`` (the first row's label)."""
    packed = pack_recordings(rows, channels, key)
    vec = feature_vectors(packed, channels, n_fft, first_bin, flat)
    names = feature_names(channels, n_fft)
    return vec.select(*[F.col("features")[i].alias(n) for i, n in enumerate(names)], key, "label")


def power_spectrum(rows: DataFrame, channels=CHANNELS, interval_ms: float = INTERVAL_MS) -> DataFrame:
    """The whole one-sided power spectrum per recording and channel, with the
    frequency axis ``k * (1000 / interval_ms) / N``."""
    if not interval_ms or interval_ms <= 0:
        raise ValueError("interval_ms must be positive")
    small_batches(rows.sparkSession)
    packed = pack_recordings(rows, channels, extra=())
    names = F.array(*[F.lit(c) for c in channels])
    per_channel = packed.select(
        "source_file", "n_samples", F.posexplode(_spectrum_udf()(*[F.col(c) for c in channels])).alias("_ci", "p")
    ).withColumn("channel", F.element_at(names, F.col("_ci") + 1))
    return per_channel.select(
        "source_file", "channel", "n_samples", F.posexplode("p").alias("k", "power")
    ).select(
        "source_file",
        "channel",
        F.col("k").cast("int"),
        (F.col("k") * (1000.0 / interval_ms) / F.col("n_samples")).alias("freq_hz"),
        "power",
    )


def spectral_bins(
    rows: DataFrame, channels=CHANNELS, n_fft: int = N_FFT, first_bin: int = FIRST_BIN
) -> DataFrame:
    """Power in ``n_fft`` bins per recording and channel: entry i holds bin
    ``k = i + first_bin``; null where k exceeds N // 2."""
    packed = pack_recordings(rows, channels, extra=())
    vec = feature_vectors(packed, channels, n_fft, first_bin)
    per = 3 + n_fft
    entries = [
        F.struct(
            F.lit(c).alias("channel"),
            F.lit(i).cast("int").alias("i"),
            F.lit(i + first_bin).cast("int").alias("k"),
            F.col("features")[ci * per + 3 + i].alias("power"),
        )
        for ci, c in enumerate(channels)
        for i in range(n_fft)
    ]
    return vec.select("source_file", F.explode(F.array(*entries)).alias("e")).select("source_file", "e.*")


def spectral_signature(features: DataFrame, channels=CHANNELS, n_fft: int = N_FFT) -> DataFrame:
    """Mean of every feature per label: aggregated wide, then unpivoted, so the
    long form has only labels x features rows."""
    names = feature_names(channels, n_fft)
    wide = features.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_recordings"), *[F.avg(n).alias(n) for n in names]
    )
    return wide.unpivot(["label", "n_recordings"], names, "feature", "mean_value").select(
        "label", "feature", "n_recordings", "mean_value"
    )
