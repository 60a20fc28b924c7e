"""Loading the project's Parquet tables and checking required columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gestura.config import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that a job needs."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS, what: str = "input") -> DataFrame:
    """Fail, naming them, if any required column is missing; extra columns stay."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df
