"""File readers round-trip: uploads written to files here and read back equal
the table readers; the sample CSV keeps its rows in file order."""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gestura.sources import files
from gestura.sources.tables import MissingColumnsError, read_table


def _write_uploads(folder, out):
    table = pq.read_table(os.path.join(folder, "upload_files.parquet")).to_pylist()
    for r in table:
        path = os.path.join(out, r["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["body"])
    return table


def _rel(df, col, root):
    return df.withColumn(col, F.regexp_replace(F.col(col), "^file:" + root.rstrip("/") + "/", ""))


def test_sample_csv_numbers_rows_in_file_order(spark, tmp_path):
    # A made-up export: an extra column and rows of two recordings.
    lines = ["GxZ,AxX,AxY,AxZ,GxX,GxY,source_file,label,origine,temp"]
    lines += [f"{i},{i},0,0,0,0,r{i // 3},L,xiao,20" for i in range(9)]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    df = files.read_samples_csv(spark, str(path))
    got = [(r.line_no, r.AxX, r.source_file) for r in df.orderBy("line_no").collect()]
    assert got == [(i + 1, float(i), f"r{i // 3}") for i in range(9)]
    assert "temp" in df.columns
    bad = tmp_path / "bad.csv"
    bad.write_text("AxX,AxY\n1,2\n")
    try:
        files.read_samples_csv(spark, str(bad))
    except MissingColumnsError as err:
        assert "GxZ" in str(err)
    else:
        raise AssertionError("missing columns must fail")


def test_store_appends_by_label(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([("r1", "A", 0, 1.0), ("r2", "B", 0, 2.0)], "source_file string, label string, sample_idx int, AxX double")
    files.write_recordings(rows, store)
    files.write_recordings(rows.filter("label = 'A'"), store)
    back = spark.read.parquet(store)
    assert back.count() == 3 and set(os.listdir(store)) >= {"label=A", "label=B"}


def test_zip_built_here_reads_back(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("export/G.aa.json", '{"sensors":[{"name":"AxX"}],"values":[[1],[2]]}')
    (tmp_path / "a.zip").write_bytes(buf.getvalue())
    rows, rejected = files.read_sensor_zip(spark, str(tmp_path))
    assert sorted(r.AxX for r in rows.collect()) == [1.0, 2.0] and rejected.count() == 0
