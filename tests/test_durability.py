"""Results that must not depend on the session, on earlier runs or on damaged input."""

import io
import shutil
import zipfile

import numpy as np
from pyspark.sql import functions as F

from gestura.config import CHANNELS
from gestura.operators.framing import utc_stamp
from gestura.operators.model import GestureModel, read_saved_model, save_model
from gestura.plans import curation, streams
from gestura.session import stored, work_dir
from gestura.sources.files import read_samples_csv


def test_ids_are_in_utc_at_a_clock_change(spark):
    micros = [1_774_745_999_000_001, 1_774_746_000_000_000, 1_792_890_000_500_000, 0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.createDataFrame(list(enumerate(micros)), "i int, us long")
        got = [r[1] for r in sorted(rows.select("i", utc_stamp(F.col("us"))).collect())]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["20260329_005959_000001", "20260329_010000_000000", "20261025_010000_500000", "19700101_000000_000000"]


def test_model_saved_twice_is_read_as_saved_last(spark):
    path = work_dir(spark, "models")
    weights = [np.ones((138, 2))]
    for bias in (1.0, 2.0):
        model = GestureModel(
            labels=["a", "b"], channels=list(CHANNELS), n_fft=20, first_bin=1, mean=np.zeros(138), scale=np.ones(138), weights=weights, biases=[np.full(2, bias)],
        )
        save_model(spark, model, "m", path)
    assert read_saved_model(spark, path, "m").biases[0].tolist() == [2.0, 2.0]


def test_csv_folder_is_numbered_by_file_and_place(spark, tmp_path):
    header = ",".join(["source_file", "label", "origine", *CHANNELS])
    line = lambda name: ",".join([name, "l", "xiao", *["1.0"] * 6])
    for part, n in (("part-0.csv", 3), ("part-1.csv", 500)):
        (tmp_path / part).write_text("\n".join([header, *(line(f"{part}-{i}") for i in range(n))]) + "\n")
    got = {r.line_no: r.source_file for r in read_samples_csv(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate([f"part-0.csv-{i}" for i in range(3)] + [f"part-1.csv-{i}" for i in range(500)], 1))


def test_replaced_export_gives_new_answers(spark, data_root, tmp_path):
    target = tmp_path / "imu_samples.parquet"
    counts = []
    for source in ("sf0.001", "sf0.01"):
        shutil.copyfile(f"{data_root}/{source}/imu_samples.parquet", target)
        spark.catalog.refreshByPath(str(target))
        counts.append(curation.dataset_profile(spark, str(tmp_path)).first()[0])
    assert counts[0] < counts[1]


def test_live_scores_are_found_by_uri(spark, data_root, monkeypatch):
    local = work_dir(spark, "scores")
    monkeypatch.setattr(streams, "work_dir", lambda *_: f"file://{local}" if "://" not in local else local)
    assert streams.stream_classify_windows(spark, f"{data_root}/sf0.001").count() > 0
    assert stored(spark, f"{local}/scores")
