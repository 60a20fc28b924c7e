"""Links inside groups, and the connected components that links make.

Both work on groups of any size: a large group is cut into blocks that meet in
pairs, each pair of blocks in a task of its own, and only the links of a spanning
forest leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, small_batches, small_side

#: Rows of a block; two blocks meet in a task.
BLOCK_ROWS = 1000
#: Links that leave a task in one batch; most groups have only one or two.
LINKS_AT_ONCE = 10_000


def shared_groups(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of two or more distinct ids; groups with the same ids are kept once.

    ``members`` has (``group_key`` long, ``id`` long) and is read twice. Returns
    (``group_key``, ``id``, ``size``) with new keys that stand for the set of ids.
    """
    # Most groups have one id; they go before anything is gathered by group.
    busy = members.groupBy("group_key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    busy = scratch.table(busy.select("group_key"), "busy")
    shared = scratch.table(members.join(small_side(busy), "group_key", "left_semi").distinct(), "shared")
    sizes = shared.groupBy("group_key").agg(F.count("*").alias("size"), F.expr("bit_xor(xxhash64(id))").alias("ids_hash"))
    return shared.join(sizes, "group_key").select(F.xxhash64("size", "ids_hash").alias("group_key"), "id", "size").distinct()


def paired_blocks(groups: DataFrame, payloads: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal groups out so that any two ids of a group meet in at least one (group_key, lo, hi).

    ``payloads`` has (``id``, ``payload``), what a comparison needs of each id.
    """
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    return (
        groups.withColumn("blocks", blocks)
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .filter("blocks = 1 or own != other")
        .select("group_key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "id")
        .join(payloads, "id")
        .select("group_key", "lo", "hi", "id", "payload")
    )


def runs_of_blocks(
    batches: Iterator[pa.RecordBatch], prepare: Callable[[list[bytes]], list[bytes]] | None = None
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(ids, payloads) of each (group_key, lo, hi) in batches sorted by these."""
    last, ids, payloads = None, [], []
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
        values, packed = batch.column(3).to_numpy(zero_copy_only=False), batch.column(4).to_pylist()
        if prepare:
            packed = prepare(packed)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a == b:
                continue
            key = tuple(keys[a])
            if key != last and ids:
                yield np.concatenate(ids), payloads
                ids, payloads = [], []
            last = key
            ids.append(values[a:b])
            payloads.extend(packed[a:b])
    if ids:
        yield np.concatenate(ids), payloads


def spanning_links(ids: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join exactly the ids that ``similar`` connects.

    ``similar(i, others)`` tells which positions in ``others`` position ``i`` is linked
    to. A position is compared only with those not reached yet, so a tight group costs
    little more than one comparison for each id.
    """
    links, left = [], np.arange(len(ids))
    while left.size > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and left.size:
            i = reached.pop()
            hit = similar(i, left)
            links += [(int(ids[i]), int(ids[j])) for j in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def link_groups(
    groups: DataFrame,
    payloads: DataFrame,
    comparer: Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]],
    block_rows: int = BLOCK_ROWS,
    prepare: Callable[[list[bytes]], list[bytes]] | None = None,
) -> DataFrame:
    """Links (``a``, ``b``) that connect the ids of each group as all links of ``comparer`` would.

    ``prepare`` turns shuffled payloads into what ``comparer`` takes, a whole batch at a time.
    """

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for ids, packed in runs_of_blocks(batches, prepare):
            found += spanning_links(ids, comparer(packed))
            if len(found) >= LINKS_AT_ONCE:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    small_batches(groups.sparkSession)
    keys = ["group_key", "lo", "hi"]
    dealt = paired_blocks(groups, payloads, block_rows).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a long, b long").distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(``id``, ``component``): the smallest id reachable from each id that has a link.

    Alternating large-star and small-star: a large-star step ties the larger
    neighbours of each node to its smallest neighbour, a small-star step ties the
    smaller ones to it, until the links are stars around the smallest id of each
    component. Only minima are gathered for a node, so a hub with very many links is
    summed up before the shuffle and its links stay spread out. Each round is written
    to the shared folder.
    """
    flipped = lambda df: df.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mark = lambda df: tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(a, b))", "bit_xor(xxhash64(b, a))").first())
    # Each link stands once, with the larger id first.
    now = scratch.table(links.filter("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), f"{name}-0")
    seen, step = mark(now), 0
    while True:
        step += 1
        both = now.unionByName(flipped(now))
        low = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) low")
        large = both.filter("b > a").join(low, "a").selectExpr("b a", "low b").distinct()
        # Now every link again has its larger id first: b is the smaller neighbour of a.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").selectExpr("explode(array(struct(a, low), struct(b a, low))) x").selectExpr("x.a a", "x.low b")
        after = scratch.table(small.filter("a != b").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now, before, seen = after, seen, mark(after)
        if seen == before:
            break
    roots = now.selectExpr("b id", "b component").distinct()
    return now.selectExpr("a id", "b component").unionByName(roots)
