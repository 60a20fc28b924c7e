"""File sources and sinks: the global sample CSV, folders of one-recording
CSV or JSON files, ZIP archives, and the appendable recording store.

Folder readers load each file whole (``wholetext`` or ``binaryFile``) with
its path from the file metadata, then hand the rows to the parsers of
:mod:`gestura.sources.uploads`, so headers bind by name in every file and a
folder of millions of small files is read by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestura.config import CHANNELS, REQUIRED_COLUMNS
from gestura.sources import uploads
from gestura.sources.tables import require_columns


def with_line_numbers(df: DataFrame, out: str = "line_no") -> DataFrame:
    """Adds the 1-based position of every row of files just read, by file name and
    then by place in the file.

    Each block of a file is read by one task in order; the offset of a block comes
    from a table with one row per block, so no row moves to another task."""
    blocks = ["_file", "_block"]
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )
    counts = tagged.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_c"), F.min("_at").alias("_first"))
    before = Window.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*blocks, "_first", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    # One row per block read: small next to the rows themselves.
    return (
        tagged.join(F.broadcast(offsets), blocks)
        .withColumn(out, (F.col("_off") + F.col("_at") - F.col("_first") + 1).cast("long"))
        .drop(*blocks, "_at", "_first", "_off")
    )


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """The global sample CSV (header row, no index): fails naming any of the
    nine required columns that is missing, keeps extra columns, casts the
    channels to double by name and numbers the rows in file order."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(raw, what=path)
    numbered = with_line_numbers(raw).withColumns({c: F.col(c).try_cast("double") for c in CHANNELS})
    return numbered.select("line_no", *REQUIRED_COLUMNS, *[c for c in raw.columns if c not in REQUIRED_COLUMNS])


def file_path(col: str = "_metadata.file_path") -> F.Column:
    """A file's path as written: the metadata path is a URI, so its escapes
    (such as %20 for a space) are undone, keeping any literal '+'."""
    return F.url_decode(F.regexp_replace(F.col(col), r"\+", "%2B"))


def _whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    # Passed to text() itself: its own wholetext default would override an option.
    whole = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    return whole.select(file_path().alias("path"), F.col("value").alias("body"))


def read_recording_dir(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """The one-recording CSV files of a folder (recursively), columns bound
    by header name, rows in file-name then line order. Fails on an empty
    folder or a file missing a required column. ``label`` keeps one label."""
    files = _whole_files(spark, folder, "*.csv")
    rows, _ = uploads.read_recording_csvs(files, skip=False)
    if label is not None:
        rows = rows.filter(F.col("label") == label)
    return rows


def read_sensor_json(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """JSON recordings of a folder (recursively): (rows, rejected files)."""
    docs = _whole_files(spark, folder, "*.json").select(F.col("path").alias("source_file"), "body")
    return uploads.parse_json_recordings(docs)


def read_sensor_zip(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Zipped JSON exports under ``path`` (searched recursively):
    (rows, rejected archives and members)."""
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(path)
    )
    return uploads.read_zip_exports(archives.select(file_path("path").alias("path"), "content"))


def write_recordings(samples: DataFrame, store: str, fmt: str = "parquet") -> None:
    """Append accepted recordings to a durable store partitioned by label, so
    collection resumes from what is stored. No file is written per recording."""
    samples.write.mode("append").partitionBy("label").format(fmt).option("header", True).save(store)
