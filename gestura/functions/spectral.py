"""NumPy kernels for moments and power spectra of packed recordings.

Recordings arrive as one row each, with one array per channel. Inside an Arrow
batch, recordings of equal length are stacked and transformed in one FFT call.
For N samples and centred values c, the power of bin k is
``(sum c[n] cos(2 pi k n / N))^2 + (sum c[n] sin(2 pi k n / N))^2`` for
k = 0 .. N // 2: no taper, padding or scaling; bin 0 is exactly 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from gestura.config import FLAT_VARIANCE


def _stack(columns: list[pd.Series]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths per row and, for each row, an index into equal-length groups."""
    lengths = np.array([0 if a is None else len(a) for a in columns[0]], dtype=np.int64)
    return lengths, np.unique(lengths)


def _group(columns: list[pd.Series], rows: np.ndarray) -> np.ndarray:
    """Array of shape (rows, channels, N) of float64 values."""
    return np.stack(
        [np.stack([np.asarray(col.iloc[r], dtype=np.float64) for r in rows]) for col in columns], axis=1
    )


def power(x: np.ndarray) -> np.ndarray:
    """One-sided power spectrum of centred signals along the last axis."""
    c = x - x.mean(axis=-1, keepdims=True)
    spec = np.fft.rfft(c, axis=-1)
    p = spec.real**2 + spec.imag**2
    p[..., 0] = 0.0
    return p


def moments(x: np.ndarray, flat: str = "zero") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """RMS of the centred signal, biased skewness and biased excess kurtosis."""
    c = x - x.mean(axis=-1, keepdims=True)
    m2 = (c**2).mean(axis=-1)
    m3 = (c**3).mean(axis=-1)
    m4 = (c**4).mean(axis=-1)
    flat_mask = m2 <= FLAT_VARIANCE
    with np.errstate(divide="ignore", invalid="ignore"):
        skew = m3 / m2**1.5
        kurt = m4 / m2**2 - 3.0
    fill = 0.0 if flat == "zero" else np.nan
    skew = np.where(flat_mask, fill, skew)
    kurt = np.where(flat_mask, fill, kurt)
    return np.sqrt(m2), skew, kurt


def feature_matrix(
    columns: list[pd.Series], n_fft: int, first_bin: int, flat: str = "zero"
) -> list[list[float | None]]:
    """Per row: for each channel rms, skewness, kurtosis and ``n_fft`` bin
    powers starting at ``first_bin``; bins above N // 2 are None."""
    n_rows = len(columns[0])
    width = len(columns) * (3 + n_fft)
    out: list = [None] * n_rows
    lengths, groups = _stack(columns)
    for n in groups:
        rows = np.nonzero(lengths == n)[0]
        if n == 0:
            for r in rows:
                out[r] = [None] * width
            continue
        x = _group(columns, rows)
        rms, skew, kurt = moments(x, flat)
        p = power(x)
        k = np.arange(first_bin, first_bin + n_fft)
        valid = k <= n // 2
        bins = np.full(x.shape[:2] + (n_fft,), np.nan)
        bins[..., valid] = p[..., k[valid]]
        block = np.concatenate([rms[..., None], skew[..., None], kurt[..., None], bins], axis=-1)
        block = block.reshape(len(rows), width)
        needs_nulls = (not valid.all()) or flat != "zero"
        for pos, r in enumerate(rows):
            vals = block[pos].tolist()
            if needs_nulls:
                vals = _with_nulls(vals, len(columns), n_fft, valid, flat)
            out[r] = vals
    return out


def _with_nulls(vals, n_channels, n_fft, valid, flat):
    per = 3 + n_fft
    for ch in range(n_channels):
        base = ch * per
        if flat != "zero":
            for m in (1, 2):
                if np.isnan(vals[base + m]):
                    vals[base + m] = None
        for i in range(n_fft):
            if not valid[i]:
                vals[base + 3 + i] = None
    return vals


def spectrum_lists(columns: list[pd.Series]) -> list[list[list[float]]]:
    """Per row, per channel: the whole power spectrum, bins 0 .. N // 2."""
    n_rows = len(columns[0])
    out: list = [None] * n_rows
    lengths, groups = _stack(columns)
    for n in groups:
        rows = np.nonzero(lengths == n)[0]
        if n == 0:
            for r in rows:
                out[r] = [[] for _ in columns]
            continue
        p = power(_group(columns, rows))
        for pos, r in enumerate(rows):
            out[r] = p[pos].tolist()
    return out
