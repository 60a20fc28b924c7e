"""Runs and recordings of a sample export.

A sample export has no time column: a recording's order is the export's row
order (``line_no``). A *run* is a maximal block of rows of one ``source_file``
with consecutive ``line_no`` values; a file exported twice has two runs and the
later ones are copies. Runs are contiguous stretches of the export, so they are
found by a gaps-and-islands pass over ``line_no`` alone, cut into buckets of
bounded size. A source file holding a large share of all rows therefore never
lands in one task: every window here is partitioned by a ``line_no`` bucket and
every per-file figure is an aggregate with a map-side partial stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestura.config import CHANNELS, REQUIRED_COLUMNS
from gestura.functions.labels import trim_label
from gestura.functions.values import is_infinite, is_missing

# Rows per line_no bucket: one sorted bucket is one window group, small enough
# that an export of a million samples already fills many tasks, and large enough
# that few runs cross a border and that the per-bucket summary (ordered in one
# task) stays about a million rows for an export of 10^11 samples.
BUCKET_ROWS = 1 << 16


def index_runs(samples: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Add ``run_start`` (line_no of the run's first row) and ``sample_idx``.

    ``sample_idx`` is the 0-based position of the row inside its run. Every
    input row is kept. Rows are processed in line_no buckets; a run crossing
    bucket boundaries is stitched together from a per-bucket summary that has
    one row per bucket.
    """
    width = int(bucket_rows or BUCKET_ROWS)
    df = samples.withColumn("_bucket", F.floor(F.col("line_no") / F.lit(width)).cast("long"))
    w = Window.partitionBy("_bucket").orderBy("line_no")
    continues = (F.lag("line_no").over(w) == F.col("line_no") - 1) & F.lag("source_file").over(w).eqNullSafe(
        F.col("source_file")
    )
    df = df.withColumn("_local_start", F.when(F.coalesce(continues, F.lit(False)), None).otherwise(F.col("line_no")))
    df = df.withColumn("_local_run", F.max("_local_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    summary = df.groupBy("_bucket").agg(
        F.min("line_no").alias("_first_line"),
        F.min_by("source_file", "line_no").alias("_first_sf"),
        F.max("line_no").alias("_last_line"),
        F.max_by("source_file", "line_no").alias("_last_sf"),
        F.max("_local_run").alias("_last_local"),
    )
    # One row per bucket: a small table ordered by bucket.
    ws = Window.orderBy("_bucket")
    joins_prev = F.coalesce(
        (F.col("_first_line") == F.lag("_last_line").over(ws) + 1)
        & F.lag("_last_sf").over(ws).eqNullSafe(F.col("_first_sf")),
        F.lit(False),
    )
    single_run = F.col("_last_local") == F.col("_first_line")
    summary = summary.withColumn("_joins_prev", joins_prev)
    anchor = F.when(~single_run, F.col("_last_local")).when(~F.col("_joins_prev"), F.col("_first_line"))
    summary = summary.withColumn("_carry", F.last(anchor, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn(
        "_true_first", F.when(F.col("_joins_prev"), F.lag("_carry").over(ws)).otherwise(F.col("_first_line"))
    ).select("_bucket", "_first_line", "_true_first")

    df = df.join(summary, "_bucket")
    run_start = F.when(F.col("_local_run") == F.col("_first_line"), F.col("_true_first")).otherwise(F.col("_local_run"))
    return (
        df.withColumn("run_start", run_start)
        .withColumn("sample_idx", (F.col("line_no") - F.col("run_start")).cast("int"))
        .drop("_bucket", "_local_start", "_local_run", "_first_line", "_true_first")
    )


def _any_channel(pred, channels) -> F.Column:
    out = F.lit(False)
    for ch in channels:
        out = out | pred(ch)
    return out


CELL_FIGURES = ("_missing", "_infinite", "_missing_cells")


def cell_figures(samples: DataFrame, channels=CHANNELS) -> DataFrame:
    """The columns that recording figures need: the channels are reduced to
    whether a row misses one or has an infinite one, and to its missing cells, so
    that no channel value is shuffled."""
    return samples.select(
        *[c for c in samples.columns if c not in CHANNELS],
        _any_channel(is_missing, channels).alias("_missing"),
        _any_channel(is_infinite, channels).alias("_infinite"),
        _missing_cells(channels).alias("_missing_cells"),
    )


def run_table(indexed: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per run: its file, start, length, first label and provenance,
    its distinct trimmed labels, and counts of rows with a missing or an infinite
    channel cell."""
    rows = indexed if set(CELL_FIGURES) <= set(indexed.columns) else cell_figures(indexed, channels)
    return rows.groupBy("source_file", "run_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(trim_label("label"), "line_no").alias("label"),
        F.min_by("origine", "line_no").alias("origine"),
        F.collect_set(trim_label("label")).alias("labels"),
        F.count_if("_missing").alias("n_missing_rows"),
        F.count_if("_infinite").alias("n_infinite_rows"),
        F.sum("_missing_cells").alias("n_missing_cells"),
    )


def _missing_cells(channels) -> F.Column:
    """Null cells of the nine required columns, NaN counting as missing in a channel."""
    total = F.lit(0).cast("long")
    for c in list(channels) + [c for c in REQUIRED_COLUMNS if c not in CHANNELS]:
        cell = is_missing(c) if c in channels else F.col(c).isNull()
        total = total + cell.cast("long")
    return total


def recording_table(indexed: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per source_file: its first run's figures, the number of runs,
    all rows, and the distinct trimmed labels over every run.

    The first run is picked with ``min_by`` (a partial aggregate), so a file
    with very many copies is reduced before any shuffle.
    """
    first = run_table(indexed, channels).groupBy("source_file").agg(
        F.min("run_start").alias("run_start"),
        F.count(F.lit(1)).cast("int").alias("n_runs"),
        F.sum("n_rows").alias("n_rows_all"),
        F.sum("n_missing_cells").alias("n_missing_cells_all"),
        F.min_by(
            F.struct("n_rows", "label", "origine", "n_missing_rows", "n_infinite_rows"), "run_start"
        ).alias("_first"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels"),
    )
    return first.select(
        "source_file",
        "run_start",
        "n_runs",
        "n_rows_all",
        "n_missing_cells_all",
        F.col("_first.n_rows").alias("n_rows"),
        F.col("_first.label").alias("label"),
        F.col("_first.origine").alias("origine"),
        F.col("_first.n_missing_rows").alias("n_missing_rows"),
        F.col("_first.n_infinite_rows").alias("n_infinite_rows"),
        "labels",
        F.size("labels").cast("int").alias("n_labels"),
    )


def first_run_samples(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """The rows of each file's first run (later runs are copies) with ``run_start``,
    ``sample_idx`` and the recording's trimmed first label in ``label``.

    A run is a range of ``line_no``, so its rows are found by their place in the export
    and the samples are shuffled by file alone."""
    keys = recordings.select("source_file", "run_start", F.col("n_rows").alias("_n"), F.col("label").alias("_label"))
    place = F.col("line_no") - F.col("run_start")
    return (
        samples.drop("run_start", "sample_idx")
        .join(keys, "source_file")
        .filter((place >= 0) & (place < F.col("_n")))
        .withColumns({"sample_idx": place.cast("int"), "label": F.col("_label")})
        .drop("_label", "_n")
    )


def recordings(samples: DataFrame, bucket_rows: int | None = None):
    """Shorthand: (indexed rows, recording table, first-run rows)."""
    indexed = index_runs(samples, bucket_rows)
    recs = recording_table(indexed)
    return indexed, recs, first_run_samples(samples, recs)
