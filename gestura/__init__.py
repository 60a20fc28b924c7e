"""Spark-native analytics for labelled six-channel motion-sensor (IMU) recordings.

The package curates raw sample exports and device logs, splits recordings without
leakage, extracts statistical and spectral features, trains and scores a small
gesture classifier, evaluates predictions, and runs the same logic on live streams.
Every operator is a lazy ``DataFrame -> DataFrame`` function; fitted objects are
model-sized and are the only values that reach the Spark driver.
"""

__version__ = "0.1.0"
