"""Tables that a stream keeps correct while rows arrive in any order.

Each micro-batch writes what it found under its own id. Where late rows change earlier
results, the batch records from which number on it has done a device's results again
(table ``cuts``), and earlier rows from there on count no more. A repeated batch rewrites the
same rows, computed from what earlier batches stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestura.session import stored

CUTS = "device_id string, from_seq long, from_no long"


class BatchStore:
    """``schemas`` gives the columns of each table; ``number`` is the column that results are numbered by."""

    def __init__(self, spark: SparkSession, out: str, schemas: dict[str, str], number: str):
        self.spark, self.out, self.schemas, self.number = spark, out, schemas | {"cuts": CUTS}, number

    def names(self, table: str) -> list[str]:
        return [c.split()[0] for c in self.schemas[table].split(", ")]

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """All rows of a table with the ``batch`` that wrote them."""
        schema, path = f"{self.schemas[table]}, batch long", os.path.join(self.out, table)
        rows = self.spark.read.schema(schema).parquet(path) if stored(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows if before is None else rows.filter(F.col("batch") < before)

    def current(self, table: str, before: int | None = None) -> DataFrame:
        """Rows of a table that no later batch (up to ``before``) has done again."""
        later = Window.partitionBy("device_id").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        valid = self.read("cuts", before).select("device_id", "batch", F.min("from_no").over(later).alias("_redone"))
        rows = self.read(table, before).join(valid, ["device_id", "batch"])
        return rows.filter(F.col("_redone").isNull() | (F.col(self.number) < F.col("_redone"))).select(*self.names(table))

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.select(*self.names(table)).write.mode("overwrite").parquet(os.path.join(self.out, table, f"batch={batch_id}"))

    def written(self, table: str, batch_id: int) -> DataFrame:
        return self.read(table).filter(F.col("batch") == batch_id).drop("batch")

    def cut_again(self, starts: DataFrame, lines: str, batch_id: int) -> DataFrame:
        """Record from where this batch's new ``lines`` change results, and return all lines from there on.

        ``starts`` has the earlier results as (``device_id``, ``no``, ``seq``), the first line of each.
        Per device the last result that begins before the earliest new line is done again.
        """
        earliest = self.written(lines, batch_id).groupBy("device_id").agg(F.min("seq").alias("_new"))
        before = starts.join(earliest, "device_id").filter("seq < _new")
        last = before.groupBy("device_id").agg(F.max("no").alias("from_no"), F.max("seq").alias("from_seq"))
        self.write(earliest.join(last, "device_id", "left").withColumn("from_no", F.coalesce("from_no", F.lit(0))), "cuts", batch_id)
        stored_lines = self.read(lines, batch_id + 1).drop("batch")
        return stored_lines.join(self.written("cuts", batch_id), "device_id").filter("from_seq is null or seq >= from_seq").select(*self.names(lines))

    def renumbered(self, results: DataFrame, batch_id: int) -> DataFrame:
        """Results that were numbered from 0, continued from where the batch began."""
        return results.join(self.written("cuts", batch_id), "device_id").withColumn(self.number, F.col(self.number) + F.col("from_no"))


def run_batches(lines: DataFrame, out: str, add: Callable[[DataFrame, int], None]) -> None:
    """Give ``add`` everything that the stream has available now, batch by batch.

    A later call with the same ``out`` goes on where this one stopped."""
    query = (
        lines.writeStream.foreachBatch(add)
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
