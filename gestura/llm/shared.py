"""Helpers of the corpus operators: intermediate tables, size-checked broadcasts, Arrow rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gestura.session import small_batches, work_dir


#: Spark's setting to delete the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one operator run, in the cluster's shared folder.

    A table that is written and read again outlives lost executors and is computed
    once. ``drop`` deletes tables that this object wrote and nothing else. With
    ``free_shuffles``, Spark deletes a table's shuffle files once it is written.
    """

    def __init__(self, spark: SparkSession, name: str, free_shuffles: bool = False):
        self.spark, self.free_shuffles = spark, free_shuffles
        self.root = work_dir(spark, name)
        self.written: dict[str, str] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true" if self.free_shuffles else before)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Write the operator's result and delete every other table of this run."""
        out = self.table(df, "result")
        self.drop(*(name for name in self.written if name != "result"))
        return out

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most ``max_rows``; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def regrouped(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Join small batches into ones of about ``size`` bytes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.nbytes for x in waiting) >= size:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
    waiting = []
    pa.default_memory_pool().release_unused()  # the worker stays for other tasks


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, Iterable]]], schema: str | StructType, rows: int = 1000) -> DataFrame:
    """Apply a batch function to Arrow batches of at most ``rows`` rows.

    ``make`` runs once in each task and returns the function, which gets and returns
    columns by name; models and tables that it loads are so kept for the whole task.
    """
    small_batches(df.sparkSession)
    types = df.sparkSession.createDataFrame([], schema).schema
    out = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                got = f(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(got[x.name], x.type) for x in out], schema=out)

    return df.mapInArrow(run, types)
