"""Shared constants: channel names, feature layout and default parameters."""

from __future__ import annotations

# Accelerometer (g) then gyroscope (degrees/s) channel names, in feature order.
CHANNELS: tuple[str, ...] = ("AxX", "AxY", "AxZ", "GxX", "GxY", "GxZ")
ACCEL_CHANNELS: tuple[str, ...] = ("AxX", "AxY", "AxZ")
GYRO_CHANNELS: tuple[str, ...] = ("GxX", "GxY", "GxZ")

# The nine columns every sample export must carry.
REQUIRED_COLUMNS: tuple[str, ...] = CHANNELS + ("source_file", "label", "origine")

# Collection defaults: accepted recording length (inclusive), sample period.
MIN_SAMPLES = 220
MAX_SAMPLES = 280
INTERVAL_MS = 20
FRAME_TIMEOUT_S = 12

# Spectral layout: twenty bins per channel; feature `_fft_i` holds bin i + first_bin.
N_FFT = 20
FIRST_BIN = 1

# Line markers sent by the capture firmware.
READY_MARKER = "PRET"
END_MARKER = "FIN"
FAULT_MARKER = "ERREUR_IMU"

# Provenance values: captured on a board, or imported (protected from deletion).
CAPTURED_ORIGIN = "xiao"
IMPORTED_ORIGIN = "edge_impulse"

MOMENT_NAMES: tuple[str, ...] = ("rms", "skewness", "kurtosis")
FLAT_VARIANCE = 1e-12


def feature_names(channels=CHANNELS, n_fft: int = N_FFT) -> list[str]:
    """Channel-major feature names: rms, skewness, kurtosis, then the bins."""
    names: list[str] = []
    for ch in channels:
        names += [f"{ch}_{m}" for m in MOMENT_NAMES]
        names += [f"{ch}_fft_{i}" for i in range(n_fft)]
    return names
