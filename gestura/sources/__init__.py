"""Readers and writers: Parquet tables, CSV, JSON and ZIP uploads, stores."""
