"""Distributed ranking without a single-partition window.

A global rank is computed in two passes: rows are numbered inside buckets of
the ordering key, bucket sizes are totalled in a table with one row per
bucket, and each bucket's offset is added. Ranking inside groups (labels,
classes) works the same way with a hash prefix as the bucket, so a group that
holds a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, key: str, out: str, width: int) -> DataFrame:
    """1-based rank of each row by the unique numeric column ``key``."""
    b = F.floor(F.col(key) / F.lit(width)).cast("long")
    ranked = df.withColumn("_rb", b).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_rb").orderBy(key))
    )
    offsets = (
        ranked.groupBy("_rb")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(
            "_off",
            F.coalesce(F.sum("_c").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("_rb", "_off")
    )
    return ranked.join(offsets, "_rb").withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop(
        "_rb", "_rn", "_off"
    )


def rank_within_groups(df: DataFrame, group: list[str], order: list[str], bucket: str, out: str) -> DataFrame:
    """1-based rank inside each group by ``order``, where ``bucket`` is a
    coarse leading part of the order (for example a hash prefix): rows are
    numbered per (group, bucket), then the sizes of earlier buckets of the
    group are added from a small (group, bucket) count table."""
    wb = Window.partitionBy(*group, bucket).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(wb))
    sizes = ranked.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_c"))
    wg = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(wg), F.lit(0))).drop("_c")
    return ranked.join(offsets, [*group, bucket]).withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop(
        "_rn", "_off"
    )


def prefix_sum_within_groups(
    df: DataFrame, group: list[str], bucket: str, order: list[str], value: str, out: str, inclusive: bool = False
) -> DataFrame:
    """Running sum of ``value`` inside each group by ``order``, where
    ``bucket`` is a coarse, monotone leading part of the order. Sums run per
    (group, bucket); bucket totals come from a small table."""
    return prefix_sums_within_groups(df, group, bucket, order, {out: value}, inclusive)


def prefix_sums_within_groups(
    df: DataFrame, group: list[str], bucket: str, order: list[str], sums: dict[str, str], inclusive: bool = False
) -> DataFrame:
    """Like :func:`prefix_sum_within_groups` for several columns: ``sums`` maps each result to its value."""
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    wb = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(*frame)
    local = df.withColumns({f"_ps_{out}": F.coalesce(F.sum(value).over(wb), F.lit(0)) for out, value in sums.items()})
    totals = local.groupBy(*group, bucket).agg(*[F.sum(value).alias(f"_off_{out}") for out, value in sums.items()])
    wg = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, bucket, *[F.coalesce(F.sum(f"_off_{out}").over(wg), F.lit(0)).alias(f"_off_{out}") for out in sums])
    summed = local.join(offsets, [*group, bucket]).withColumns({out: F.col(f"_off_{out}") + F.col(f"_ps_{out}") for out in sums})
    return summed.drop(*[f"{part}_{out}" for part in ("_ps", "_off") for out in sums])


def rank_by_sort(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """1-based position of each row in the order of the unique ``keys``,
    for keys without a numeric bucket (such as paths). The rows are range
    partitioned and sorted by Spark, then numbered by partition offsets
    (``zipWithIndex``), so no task ever holds more than its own range."""
    from pyspark.sql import types as T

    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType(), False)])
    numbered = df.orderBy(*keys).rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1] + 1))
    return df.sparkSession.createDataFrame(numbered, schema)
