"""Frames kept up to date by a stream equal those of the batch job, in any order of arrival."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gestura.operators import framing
from gestura.plans.streams import stream_lines
from gestura.streaming import live_frames, live_windows
from tests.oracle import spark_rows

START = datetime(2026, 3, 1, 12)
SAMPLE = "0.1,0.2,0.3,1,2,3"


def _log(device, first_seq, texts, step_s=1.0):
    return [(device, first_seq + 2 * i, START + timedelta(seconds=i * step_s), text) for i, text in enumerate(texts)]


def _sorted(df):
    return sorted(map(repr, spark_rows(df)[1]))


def test_late_lines_restarts_and_gaps_give_the_batch_frames(spark, tmp_path):
    # Made-up logs: numbering starts above 0 and has gaps; b misses a deadline; c has empty frames.
    rows = (
        _log("a", 7, [SAMPLE, SAMPLE, "FIN", SAMPLE, "ERREUR_IMU", "PRET", SAMPLE, SAMPLE, "FIN", SAMPLE])
        + _log("b", 1, [SAMPLE, SAMPLE, SAMPLE, "FIN", SAMPLE, "FIN"], step_s=7)
        + _log("c", 0, ["FIN", "FIN", "", SAMPLE, "noise", "FIN"])
    )
    schema = "device_id string, seq long, ts timestamp, line string"
    batch = spark.createDataFrame(rows, schema)
    # Newest lines first, hours of event time apart or not; each file repeats a line of the one before.
    newest_first = rows[::-1]
    parts = [newest_first[i : i + 5] + newest_first[max(0, i - 1) : i] for i in range(0, len(rows), 5)]
    lines, out = str(tmp_path / "lines"), f"file://{tmp_path}/out"
    seen = []
    for part in parts:  # every call is a restart
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(lines)
        live_frames.run(framing.parse_lines(stream_lines(spark, lines)), out)
        seen += part
        so_far = framing.parse_lines(spark.createDataFrame(seen, schema))
        assert _sorted(live_frames.frames(spark, out)) == _sorted(framing.frame_logs(so_far))
    _, kept = framing.frame_segments(framing.segments(framing.parse_lines(batch)))
    assert _sorted(live_frames.samples(spark, out)) == _sorted(framing.frame_samples(kept))


def test_a_batch_cuts_its_log_once_and_keeps_no_copy(spark, tmp_path, monkeypatch):
    rows = _log("a", 0, [SAMPLE, SAMPLE, "FIN", SAMPLE])
    parsed = framing.parse_lines(spark.createDataFrame(rows, "device_id string, seq long, ts timestamp, line string"))
    cut, seen = framing.frame_segments, []

    def watched(segs, timeout_s):
        seen.append((segs, segs.storageLevel.useDisk))
        return cut(segs, timeout_s)

    monkeypatch.setattr(framing, "frame_segments", watched)
    live_frames.add_lines(parsed, 0, str(tmp_path / "out"))
    assert [on_disk for _, on_disk in seen] == [True] and not seen[0][0].storageLevel.useDisk
    assert live_frames.samples(spark, str(tmp_path / "out")).count() == 3


def test_late_lines_restarts_and_gaps_give_the_batch_windows(spark, tmp_path):
    # Made-up logs: numbering starts above 0 and has gaps, lines come late and twice.
    rows = _log("a", 1, [f"{i},0,0,0,0,{'nan' if i == 33 else 0}" for i in range(60)]) + _log("b", 40, [SAMPLE, "FIN", "noise"] * 12)
    schema = "device_id string, seq long, ts timestamp, line string"
    parts = [rows[40:70], rows[5:45], rows[90:], rows[:12], rows[60:95]]
    for gap in (0, 3):
        lines, out, seen = str(tmp_path / f"lines-{gap}"), str(tmp_path / f"out-{gap}"), []
        total = lambda ticks: ticks.groupBy("device_id", "window_no").agg(F.lit(0).alias("pred_idx"), F.lit("x").alias("pred_label"), F.sum("AxX").alias("score"))
        for part in parts:  # every call is a restart
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(lines)
            live_windows.run(framing.parse_lines(stream_lines(spark, lines)), out, size=7, gap=gap, score=total)
            seen += part
            so_far = framing.parse_lines(spark.createDataFrame(seen, schema))
            expected = framing.count_windows(so_far, 7, gap)
            assert _sorted(live_windows.windows(spark, out)) == _sorted(expected)
        ticks = framing.window_ticks(so_far, 7, gap).join(expected, ["device_id", "window_no"], "left_semi")
        assert _sorted(live_windows.scores(spark, out)) == _sorted(total(ticks))
