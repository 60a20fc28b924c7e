"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a random
projection. Vectors close to a cut go to both sides, so near neighbours seldom part.
Vectors are compared within leaves. As a tight cluster lies in many leaves, each leaf gives
only the few links that join its vectors into clusters; all links are then listed by cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.linking import BLOCK_ROWS, connected_components, paired_blocks, runs_of_blocks, shared_groups, spanning_links
from gestura.llm.shared import Scratch, map_rows, small_side

#: Trees of the forest, and vectors of a leaf.
TREES, LEAF = 5, 500
#: Half-width of the strip around a cut that goes to both sides, in standard deviations
#: of the distance that projections of a just similar pair have.
SPILL = 1.5
#: Rows of a block when all links of a cluster are listed, as their number grows with the square.
CLUSTER_ROWS = 200


def directions(tree: int, levels: int, size: int) -> np.ndarray:
    """Random unit vectors, one for each level of a tree."""
    found = np.random.default_rng([tree, size]).normal(size=(levels, size))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def leaves(classes: DataFrame, scratch: Scratch, min_cosine: float, trees: int, leaf: int) -> DataFrame:
    """(``group_key``, ``id``) of the leaves that each vector of ``classes`` (id, part, payload) lies in."""
    largest = classes.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, largest) / leaf))) + 2 if largest > leaf else 0

    def make():
        known: dict[int, np.ndarray] = {}

        def project(rows):
            places, strips = [], []
            for packed in rows["payload"]:
                vector = np.frombuffer(packed)
                if len(vector) not in known:
                    known[len(vector)] = np.stack([directions(t, levels, len(vector)) for t in range(trees)])
                places.append((known[len(vector)] @ (vector / np.linalg.norm(vector))).tolist())
                strips.append(SPILL * math.sqrt((2 - 2 * min_cosine) / len(vector)))
            return {"id": rows["id"], "part": rows["part"], "places": places, "strip": strips}

        return project

    placed = map_rows(classes, make, "id long, part long, places array<array<double>>, strip double")
    now = scratch.table(
        placed.select("id", "strip", F.posexplode("places").alias("tree", "place"), "part").select(
            "id", "strip", "place", F.xxhash64("part", "tree").alias("node")
        ),
        "level-0",
    )
    for level in range(levels):
        at = F.col("place")[level]
        cuts = now.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(at, 0.5).alias("cut")).filter(F.col("n") > leaf)
        sides = F.expr(f"filter(array(if(place[{level}] <= cut + strip, 0, -1), if(place[{level}] >= cut - strip, 1, -1)), x -> x >= 0)")
        split = now.join(small_side(cuts.select("node", "cut")), "node", "left").select(
            "id", "strip", "place", F.explode(F.when(F.col("cut").isNull(), F.array(F.lit(-1))).otherwise(sides)).alias("side"), "node"
        )
        after = scratch.table(
            split.select("id", "strip", "place", F.when(F.col("side") < 0, F.col("node")).otherwise(F.xxhash64("node", "side")).alias("node")),
            f"level-{level + 1}",
        )
        scratch.drop(f"level-{level}")
        now = after
    return now.select(F.col("node").alias("group_key"), "id")


def similar(packed: list[bytes], min_cosine: float) -> np.ndarray:
    """Which of the vectors have at least this cosine, as a symmetric matrix."""
    block = np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
    norms = np.linalg.norm(block, axis=1)
    return block @ block.T / np.multiply.outer(norms, norms) >= min_cosine


def in_one_leaf(leaves_of: list[list[int]]) -> np.ndarray:
    """Which of the vectors have a leaf in common, as a symmetric matrix."""
    known, column = np.unique(np.concatenate(leaves_of), return_inverse=True)
    lies_in = np.zeros((len(leaves_of), len(known)), dtype=np.float32)
    lies_in[np.repeat(np.arange(len(leaves_of)), [len(x) for x in leaves_of]), column] = 1
    return lies_in @ lies_in.T > 0


def compare(
    groups: DataFrame, payloads: DataFrame, pairs_of: Callable[[np.ndarray, list], np.ndarray], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Links (``a``, ``b``), larger id first: what ``pairs_of`` (ids, payloads) finds in each block of a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, packed in runs_of_blocks(batches):
            pairs = np.sort(pairs_of(ids, packed), axis=1)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], names=["a", "b"])

    keys = ["group_key", "lo", "hi"]
    dealt = paired_blocks(groups, payloads, block_rows).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a long, b long")


def cluster_groups(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Groups (``group_key``, ``id``) in which any two ids of a cluster meet that share a leaf.

    ``components`` has (``id``, ``component``), ``placed`` also the ``group_key`` of each leaf.
    The ids of a tight cluster meet again in many leaves, so it becomes one group. A cluster
    drawn out over many leaves stays cut by leaf if that leaves fewer pairs to compare.
    """
    by_leaf = placed.groupBy("component", "group_key").agg(F.count("*").alias("n"))
    pairs = by_leaf.groupBy("component").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    whole = sizes.join(pairs, "component").filter("n * n <= pairs").select("component", F.lit(True).alias("whole"))
    leaf = F.when(F.col("whole").isNull(), F.col("group_key"))
    return placed.join(small_side(whole), "component", "left").select(F.xxhash64("component", leaf).alias("group_key"), "id")


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    min_cosine: float = 0.98, trees: int = TREES, leaf: int = LEAF,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row for each vector row with an id: (``vec_id``, ``n_links`` long, other
    vectors linked directly, ``component_id`` long, the smallest id that links reach,
    ``kept`` boolean, whether that is its own). No link is below the limit; a few just
    above it can be missed, as the trees are random. Vectors that are null, empty or zero
    or hold null or non-finite numbers, or have no label, link with nothing, nor do
    vectors of different length. Equal vectors are merged first and counted, whatever
    their number.
    """
    scratch = Scratch(vectors.sparkSession, "vector-forest")
    numbers = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), F.col(label_col).alias("label")).filter("id is not null")
    usable = F.expr("label is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    keyed = rows.select(
        "id", "label", "vector", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256)).alias("same")
    )
    classes = (
        keyed.filter("same is not null")
        .groupBy("same")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("vector").alias("vector"), F.any_value(F.xxhash64("label", F.size("vector"))).alias("part"))
    )

    def pack():
        return lambda rows: {k: rows[k] for k in ("id", "part", "n", "same")} | {"payload": [np.array(x, "<f8").tobytes() for x in rows["vector"]]}

    classes = scratch.table(map_rows(classes, pack, "id long, part long, n long, same string, payload binary"), "classes")
    members = scratch.table(leaves(classes.select("id", "part", "payload"), scratch, min_cosine, trees, leaf), "leaves")
    payloads = classes.select("id", "payload")

    def joining(ids: np.ndarray, packed: list[bytes]) -> np.ndarray:
        near = similar(packed, min_cosine)
        linked = np.flatnonzero(np.count_nonzero(near, axis=1) > 1)  # each vector is near itself
        linked = linked[np.argsort(ids[linked])]  # leaves that share vectors then find the same links
        pairs = spanning_links(ids[linked], lambda i, others: near[linked[i], linked[others]])
        return np.array(pairs, dtype=np.int64).reshape(-1, 2)

    def linking(ids: np.ndarray, packed: list[dict]) -> np.ndarray:
        near = similar([x["payload"] for x in packed], min_cosine) & in_one_leaf([x["leaves"] for x in packed])
        return ids[np.argwhere(np.triu(near, 1))]

    joins = scratch.table(compare(shared_groups(members, scratch), payloads, joining).distinct(), "joins")
    components = connected_components(joins, scratch, "components")
    scratch.drop("busy", "shared")
    placed = scratch.table(members.join(small_side(components), "id"), "placed")
    leaves_of = placed.groupBy("id").agg(F.collect_list("group_key").alias("leaves"))
    clustered = leaves_of.join(payloads, "id").select("id", F.struct("payload", "leaves").alias("payload"))
    found = compare(shared_groups(cluster_groups(placed, components), scratch), clustered, linking, CLUSTER_ROWS)
    # An id that stands for two similar vectors is linked to itself, also where it is in no cluster.
    links = scratch.table(found.unionByName(joins.filter("a = b")).distinct(), "links")
    sizes = classes.select("id", "n")
    both = links.unionByName(links.selectExpr("b a", "a b"))
    linked = both.join(sizes.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "id")
    labelled = (
        classes.select("id", "n", "same")
        .join(linked, "id", "left")
        .join(components, "id", "left")
        .selectExpr("same", "n - 1 + coalesce(others, 0) n_links", "coalesce(component, id) component")
    )
    return scratch.result(
        keyed.select("id", "same")
        .join(labelled, "same", "left")
        .selectExpr("id vec_id", "coalesce(n_links, 0) n_links", "coalesce(component, id) component_id", "coalesce(component, id) = id kept")
    )
