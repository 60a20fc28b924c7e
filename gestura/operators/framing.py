"""Device text logs: line parsing, framing into recordings, fixed-count
windows, per-device health and tagging of new captures.

A board sends one text line per sample (six comma-separated numbers), plus
the markers PRET (ready), FIN (end) and ERREUR_IMU (fault). Lines are ordered
by ``seq`` within a device; rows sharing (device_id, seq) are copies.

Framing is expressed without a per-device sequential scan. The end and fault
markers cut a device's log into *segments*: segment s holds the lines after
the s-th marker up to and including the next one. A frame always starts right
after a marker (after a deadline is missed the rest of the segment is
discarded), so each segment yields one frame on its own: its samples up to
the first one more than the deadline after the segment's first sample. Segment
numbers are running counts of markers, computed per (device, seq block) with
block offsets from a small table, so a device that sends a large share of all
lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestura.config import CAPTURED_ORIGIN, CHANNELS, END_MARKER, FAULT_MARKER, FRAME_TIMEOUT_S, MAX_SAMPLES, MIN_SAMPLES, READY_MARKER
from gestura.functions.labels import label_slug, trim_label
from gestura.operators.ranking import prefix_sums_within_groups, rank_within_groups

# A field of a sample line: a decimal number with optional sign, fraction and
# exponent, or nan / inf / infinity in any case.
NUMBER_FIELD = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# Lines per (device, block) group of the running counts and ranks.
SEQ_BLOCK = 1 << 16

KINDS = ("sample", "ready", "end", "fault", "blank", "malformed")


# White space that a line or field may be padded with (that of ``\s``).
WHITE_SPACE = " \t\n\x0b\f\r"


def _strip(c) -> F.Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` and the six channels (doubles for samples, else null).

    Every input row is kept, copies included. The stripped text and its
    fields are projected once and then referenced, so each line is stripped
    and split a single time."""
    text = lines.withColumn("_t", _strip(F.col("line")))
    split = text.withColumn("_f", F.transform(F.split(F.col("_t"), ",", -1), _strip))
    is_sample = (F.size("_f") == len(CHANNELS)) & F.forall("_f", lambda x: x.rlike(NUMBER_FIELD))
    t = F.col("_t")
    kind = (
        F.when(t == "", "blank")
        .when(t == READY_MARKER, "ready")
        .when(t == END_MARKER, "end")
        .when(t == FAULT_MARKER, "fault")
        .when(is_sample, "sample")
        .otherwise("malformed")
    )
    out = split.withColumn("kind", kind)
    sample = F.col("kind") == "sample"
    return out.select(
        *[c for c in lines.columns],
        "kind",
        *[F.when(sample, _to_double(F.col("_f")[i])).otherwise(F.lit(None).cast("double")).alias(c)
          for i, c in enumerate(CHANNELS)],
    )


def _to_double(field: F.Column) -> F.Column:
    """A checked numeric field as a double; a signed nan is NaN as well."""
    return F.when(F.lower(field).isin("+nan", "-nan"), F.lit(float("nan"))).otherwise(field.try_cast("double"))


def distinct_lines(parsed: DataFrame) -> DataFrame:
    """One row per (device_id, seq)."""
    return parsed.dropDuplicates(["device_id", "seq"])


def _block(seq: str = "seq") -> F.Column:
    return F.floor(F.col(seq) / F.lit(SEQ_BLOCK)).cast("long")


def segments(parsed: DataFrame) -> DataFrame:
    """Distinct sample, end and fault lines with ``seg`` and ``sample_no``: the numbers of end
    or fault markers and of samples before the line in its device's log.

    Copies of a line share its block, so one shuffle serves to drop them and to count."""
    order = ["seq", "ts", "kind"]
    before = F.lag("seq").over(Window.partitionBy("device_id", "_blk").orderBy(*order))
    lines = parsed.select("device_id", "seq", "ts", "kind", *CHANNELS, _block().alias("_blk")).withColumn("_before", before)
    lines = lines.filter((F.col("_before").isNull() | (F.col("_before") != F.col("seq"))) & F.col("kind").isin("sample", "end", "fault"))
    is_sample = F.col("kind") == "sample"
    marked = lines.drop("_before").withColumns({"_sample": is_sample.cast("long"), "_term": (~is_sample).cast("long")})
    counted = prefix_sums_within_groups(marked, ["device_id"], "_blk", order, {"seg": "_term", "sample_no": "_sample"})
    return counted.drop("_blk", "_sample", "_term")


def frame_segments(segs: DataFrame, timeout_s: float = FRAME_TIMEOUT_S) -> tuple[DataFrame, DataFrame]:
    """(frames, kept samples). Frames: one row per segment that has a marker
    or at least one sample. Kept samples carry ``frame_no``.

    Only segments with a sample after the deadline are looked at line by line."""
    key = ["device_id", "seg"]
    samples = segs.filter(F.col("kind") == "sample")
    of_sample = lambda c: F.when(F.col("kind") == "sample", F.col(c))
    figures = lambda: (
        F.count_if(F.col("kind") == "sample").alias("n_samples"),
        F.min(of_sample("seq")).alias("first_seq"),
        F.max(of_sample("seq")).alias("last_seq"),
        F.min_by("ts", of_sample("seq")).alias("first_ts"),
        F.max_by("ts", of_sample("seq")).alias("last_ts"),
    )
    whole = segs.groupBy(*key).agg(
        *figures(),
        F.max(of_sample("ts")).alias("_latest"),
        F.max(F.when(F.col("kind") != "sample", F.col("seq"))).alias("end_seq"),
        F.bool_or(F.col("kind") == "end").alias("_ended"),
    )
    limit_us = int(round(timeout_s * 1_000_000))
    late = lambda ts, start: F.unix_micros(ts) - F.unix_micros(start) > limit_us
    overdue = whole.filter(late("_latest", "first_ts")).select(*key, F.col("first_ts").alias("_t0"))
    cuts = samples.join(overdue, key).filter(late("ts", "_t0")).groupBy(*key).agg(F.min("seq").alias("_cut"))
    kept = (
        samples.join(cuts, key, "left")
        .filter(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
        .drop("_cut")
    )
    shortened = samples.join(cuts, key).filter(F.col("seq") < F.col("_cut")).groupBy(*key).agg(F.struct(*figures()).alias("_kept"))
    own = lambda c: F.when(F.col("_kept").isNull(), F.col(c)).otherwise(F.col(f"_kept.{c}"))
    frames = whole.join(shortened, key, "left").select(
        "device_id",
        F.col("seg").cast("long").alias("frame_no"),
        F.when(F.col("_kept").isNotNull() | F.col("end_seq").isNull(), "timeout").when(F.col("_ended"), "ok").otherwise("fault").alias("status"),
        own("n_samples").cast("long").alias("n_samples"),
        *[own(c).cast("long").alias(c) for c in ("first_seq", "last_seq")],
        *[own(c).alias(c) for c in ("first_ts", "last_ts")],
        F.when(F.col("_kept").isNull(), F.col("end_seq")).cast("long").alias("end_seq"),
    )
    return frames, kept.withColumnRenamed("seg", "frame_no")


def frame_logs(parsed: DataFrame, timeout_s: float = FRAME_TIMEOUT_S) -> DataFrame:
    """One row per frame: status ok (closed by FIN), fault (ERREUR_IMU) or
    timeout (deadline missed, or an unterminated tail), with sample count,
    first and last sample and the closing marker's seq."""
    return frame_segments(segments(parsed), timeout_s)[0]


def frame_samples(kept: DataFrame) -> DataFrame:
    """The kept samples of every frame with a 0-based ``sample_idx``.

    A frame's samples follow each other in the device's log, so their places there tell it."""
    key = ["device_id", "frame_no"]
    firsts = kept.groupBy(*key).agg(F.min("sample_no").alias("_first"))
    return kept.join(firsts, key).select(
        "device_id",
        F.col("frame_no").cast("long"),
        (F.col("sample_no") - F.col("_first")).cast("int").alias("sample_idx"),
        "seq",
        "ts",
        *CHANNELS,
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Distinct malformed lines, kept aside with their device and seq."""
    return distinct_lines(parsed).filter(F.col("kind") == "malformed").select("device_id", "seq", "ts", "line")


def window_ticks(parsed: DataFrame, size: int = 250, gap: int = 0) -> DataFrame:
    """The sample lines inside fixed-count windows, with ``window_no`` and ``sample_idx``.

    Tick i of a device belongs to window ``i // (size + gap)`` when
    ``i % (size + gap) < size``."""
    if size <= 0 or gap < 0:
        raise ValueError("size must be positive and gap non-negative")
    ticks = distinct_lines(parsed).filter(F.col("kind") == "sample").withColumn("_blk", _block())
    ticks = rank_within_groups(ticks, ["device_id"], ["seq"], "_blk", "_r").withColumn("_i", F.col("_r") - 1)
    period = F.lit(size + gap)
    placed = ticks.withColumns({"window_no": F.floor(F.col("_i") / period).cast("long"), "sample_idx": F.pmod("_i", period).cast("int")})
    return placed.filter(F.col("sample_idx") < size).drop("_blk", "_r", "_i")


def full_windows(ticks: DataFrame, size: int = 250) -> DataFrame:
    """One row per window of :func:`window_ticks` that has all its ticks."""
    return (
        ticks.groupBy("device_id", "window_no")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("ts", "seq").alias("first_ts"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.count(F.lit(1)).cast("int").alias("n_ticks"),
        )
        .filter(F.col("n_ticks") == size)
    )


def count_windows(parsed: DataFrame, size: int = 250, gap: int = 0) -> DataFrame:
    """Full windows of ``size`` samples of each device, with ``gap`` samples left out between them."""
    return full_windows(window_ticks(parsed, size, gap), size)


def device_log_health(parsed: DataFrame, frames: DataFrame) -> DataFrame:
    """Per device: rows, repeats, line kinds, non-finite samples, frame
    outcomes and the active period."""
    raw = parsed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    nonfinite = F.lit(False)
    for c in CHANNELS:
        nonfinite = nonfinite | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
    kinds = distinct_lines(parsed).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("sample", "malformed", "blank", "ready")],
        F.count_if((F.col("kind") == "sample") & nonfinite).alias("n_nonfinite"),
    )
    outcomes = frames.groupBy("device_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"frames_{s}") for s in ("ok", "fault", "timeout")]
    )
    return (
        raw.join(kinds, "device_id", "left")
        .join(outcomes, "device_id", "left")
        .select(
            "device_id",
            F.col("n_rows").cast("long"),
            (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_repeated"),
            *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in ("sample", "malformed", "blank", "ready")],
            F.coalesce("n_nonfinite", F.lit(0)).cast("long").alias("n_nonfinite"),
            *[F.coalesce(f"frames_{s}", F.lit(0)).cast("long").alias(f"frames_{s}") for s in ("ok", "fault", "timeout")],
            "first_ts",
            "last_ts",
        )
        .withColumnRenamed("n_sample", "n_samples")
    )


def requested_captures(frames: DataFrame, requests: DataFrame, min_n: int = MIN_SAMPLES, max_n: int = MAX_SAMPLES) -> DataFrame:
    """Complete frames of ``min_n`` to ``max_n`` samples with the ``label`` they were made for.

    The label is that of the device's last request up to the frame's first sample, trimmed.
    Frames without a request and those of a trial request, which has no label, are left out."""
    ok = frames.filter((F.col("status") == "ok") & F.col("n_samples").between(min_n, max_n))
    asked = requests.select(
        "device_id", F.lit(None).cast("long").alias("frame_no"), F.col("requested_at").alias("_at"),
        F.col("request_id").alias("_id"), F.struct(trim_label("label").alias("label")).alias("_asked"),
    )
    # A request stands before a frame of the same microsecond.
    order = Window.partitionBy("device_id").orderBy("_at", F.col("frame_no").asc_nulls_first(), "_id")
    return (
        ok.withColumn("_at", F.col("first_ts"))
        .unionByName(asked, allowMissingColumns=True)
        .withColumn("label", F.last("_asked", ignorenulls=True).over(order)["label"])
        .filter("frame_no is not null and label != ''")
        .select(*ok.columns, "label")
    )


def tag_captures(captures: DataFrame, existing: DataFrame, origin: str = CAPTURED_ORIGIN) -> DataFrame:
    """Ids for new captures with a ``label``: ``slug_NNN_yyyyMMdd_HHmmss_ffffff``.

    NNN continues the label's recordings in the sample export ``existing``; captures of
    a label are ranked by first sample time, then device and frame number."""
    counts = existing.groupBy(trim_label("label").alias("label")).agg(F.count_distinct("source_file").alias("_c"))
    day = F.floor(F.unix_micros("first_ts") / F.lit(86_400_000_000)).cast("long")
    ranked = rank_within_groups(captures.withColumn("_day", day), ["label"], ["first_ts", "device_id", "frame_no"], "_day", "_r")
    number = F.format_string("%03d", (F.coalesce("_c", F.lit(0)) + F.col("_r")).cast("long"))
    stamp = utc_stamp(F.unix_micros("first_ts"))
    return ranked.join(counts, "label", "left").select(
        "device_id",
        F.col("frame_no").cast("long"),
        F.concat_ws("_", label_slug("label"), number, stamp).alias("source_file"),
        "label",
        F.lit(origin).alias("origine"),
    )


def tag_frames(frames: DataFrame, existing: DataFrame, label: str, min_n: int = MIN_SAMPLES, max_n: int = MAX_SAMPLES) -> DataFrame:
    """Ids for the complete frames of ``min_n`` to ``max_n`` samples, all filed under ``label``."""
    ok = frames.filter((F.col("status") == "ok") & F.col("n_samples").between(min_n, max_n))
    return tag_captures(ok.withColumn("label", F.lit(label)), existing)


def utc_stamp(micros: F.Column) -> F.Column:
    """``yyyyMMdd_HHmmss_ffffff`` in UTC of microseconds since 1970.

    Built from the number alone, so ids don't depend on the session's time zone."""
    day, rest = F.floor(micros / F.lit(86_400_000_000)), F.pmod(micros, F.lit(86_400_000_000))
    date = F.regexp_replace(F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")).cast("string"), "-", "")
    part = lambda unit, size, form: F.format_string(form, F.floor(rest / F.lit(unit)).cast("long") % size)
    time = F.concat(part(3_600_000_000, 24, "%02d"), part(60_000_000, 60, "%02d"), part(1_000_000, 60, "%02d"))
    return F.concat_ws("_", date, time, part(1, 1_000_000, "%06d"))
