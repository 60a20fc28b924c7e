"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "gestura") -> SparkSession:
    """A local session configured like the cluster one (AQE, UTC, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOT: str | None = None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The shared folder is read from ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a private folder of its own, because a
    machine-local folder is not visible to the executors of a real cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        global _LOCAL_ROOT
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="gestura-")
        root = _LOCAL_ROOT
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


#: Spark's setting of the most rows in an Arrow batch, its default, and what whole texts and packed recordings need.
BATCH_SETTING, BATCH_DEFAULT, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def small_batches(spark: SparkSession) -> None:
    """Lower the rows of an Arrow batch, unless the session has a setting of its own.

    Ten thousand whole texts or recordings in one buffer, on both sides of each Python worker, would
    take more memory than all else.
    """
    if spark.conf.get(BATCH_SETTING) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def stored(spark: SparkSession, path: str, file_only: bool = False) -> bool:
    """Whether ``path`` exists (as a file), on whatever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and (not file_only or files.getFileStatus(where).isFile())


def saved(df, name: str):
    """Write ``df`` once as a table in the shared folder and read it back.

    Unlike after a checkpoint, later steps read only the columns that they use."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Iterative jobs reuse the result many times; a reliable checkpoint keeps
    every pass from recomputing the upstream plan and lets a lost executor's
    share be re-read instead of recomputed.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        work_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)
