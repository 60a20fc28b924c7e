"""Compression of vectors to short codes, one codebook entry for each part of a vector.

Codebooks are refined in rounds over all vectors, in integers, so that the result does
not depend on how Spark deals the rows. Nearest entries are found with fixed pivots: the
distances of all parts to the pivots are computed once and stored. In each round they
bound, by the triangle inequality, how near an entry can be. Entries are tried in the order
of that bound, and those that cannot be nearest are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gestura.llm.shared import Scratch, small_side

#: Components are integers below this, so that a part's squared distance fits 64 bits.
LARGEST = 1 << 27


def to_integers(vectors: pa.Array, width: int, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, as (vector, part, place); short last parts end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)
    whole = np.floor(values * scale)
    if whole.size and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"a component is {LARGEST // scale} or more in size")
    padded = np.pad(whole.astype(np.int64), ((0, 0), (0, -width % parts)))
    return padded.reshape(len(vectors), parts, padded.shape[1] // parts)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Of the entries of one part, the first and then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        apart = np.square(entries[:, None] - entries[chosen]).sum(axis=2).min(axis=1)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(parts[:, None] - pivots).sum(axis=2).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(index, squared distance) of each part's nearest entry, and how many distances that took.

    Of entries equally near, the first wins. ``to_pivots`` and ``entry_pivots`` are the
    distances of parts and entries to the pivots.
    """
    apart = np.abs(to_pivots[:, None] - entry_pivots).max(axis=2)
    # Roots are rounded; a slightly lower bound keeps every entry that may be nearest.
    bound = np.square(np.maximum(apart * (1 - 1e-9) - 1e-3, 0))
    order = bound.argsort(axis=1, kind="stable")
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    rows, compared = np.arange(len(parts)), 0
    for rank in range(len(entries)):
        tried = order[rows, rank]
        near = bound[rows, tried] <= best[rows]
        rows, tried = rows[near], tried[near]
        if not rows.size:
            break
        compared += rows.size
        found = np.square(parts[rows] - entries[tried]).sum(axis=1)
        better = (found < best[rows]) | ((found == best[rows]) & (tried < index[rows]))
        best[rows[better]], index[rows[better]] = found[better], tried[better]
    return index, best, compared


class Codebooks:
    """``entries`` and ``pivots`` of each part position, as (part, entry, place)."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots

    def assign(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part of each vector, and the squared distances."""
        found = [
            nearest(parts[:, i], to_pivots[:, i], own, distances(own, pivots))[:2]
            for i, (own, pivots) in enumerate(zip(self.entries, self.pivots, strict=True))
        ]
        return np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def stored_arrays(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Parts and pivot distances of a batch of prepared vectors."""
    read = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
    (count, _, places), pivots = books.entries.shape, books.pivots.shape[1]
    parts = read("parts", np.int32).astype(np.int64).reshape(-1, count, places)
    return parts, read("to_pivots", np.float64).reshape(-1, count, pivots)


def refine(prepared: DataFrame, books: Codebooks) -> Codebooks:
    """Move each entry to the mean, rounded down, of the parts nearest to it; unused ones stay."""
    count, size, places = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task sends one row for each entry in use, however many vectors it has.
        sums, used = np.zeros((count * size, places), np.int64), np.zeros(count * size, np.int64)
        for batch in batches:
            parts, to_pivots = stored_arrays(batch, books)
            slots = (books.assign(parts, to_pivots)[0] + np.arange(count) * size).ravel()
            np.add.at(sums, slots, parts.reshape(-1, places))
            used += np.bincount(slots, minlength=count * size)
        some = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(used[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], names=["slot", "used", "sums"])

    totals = (
        prepared.select("parts", "to_pivots").mapInArrow(run, "slot int, used long, sums array<long>")
        .select("slot", "used", F.posexplode("sums").alias("place", "value"))
        .groupBy("slot", "place").agg(F.sum("used").alias("used"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    )
    entries = books.entries.reshape(-1, places).copy()
    for row in totals.collect():  # as many rows as the codebooks have components
        entries[row.slot, row.place] = int(row.total) // row.used
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, pivots: int = 4,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks on all vectors and code every vector.

    Returns the codebooks and (``vec_id``, ``label``, ``code`` array<int> with an entry for
    each part, ``error`` long: the squared distance between vector and coded vector, in
    units of 1 / ``scale``). Codebooks start as the vectors with the smallest ids; with fewer
    vectors than ``entries`` they are smaller. Left out are vectors that are null or empty,
    hold null or non-finite components, or differ in length from the one with the smallest
    id. Lengths that ``parts`` does not divide are filled up with zeros. Rows that repeat an
    id are all coded. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(1).collect()
    width = len(first[0].vector) if first else parts
    rows = rows.filter(F.size("vector") == width)
    seeds = [x.vector for x in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    start = to_integers(pa.array(seeds, pa.list_(pa.float64())), width, parts, scale).transpose(1, 0, 2)
    if not seeds:
        schema = T.StructType([T.StructField("vec_id", T.LongType()), rows.schema["label"], *T._parse_datatype_string("code array<int>, error long").fields])
        return vectors.sparkSession.createDataFrame([], schema), Codebooks(start, start)
    books = Codebooks(start, np.stack([choose_pivots(own, pivots) for own in start]))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = to_integers(batch.column(2), width, parts, scale)
            apart = np.stack([distances(whole[:, i], own) for i, own in enumerate(books.pivots)], axis=1)
            packed = [pa.array([x.tobytes() for x in a], pa.binary()) for a in (whole.astype(np.int32), apart)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *packed], names=["vec_id", "label", "parts", "to_pivots"])

    label = rows.schema["label"]
    schema = T.StructType([T.StructField("vec_id", T.LongType()), label, T.StructField("parts", T.BinaryType()), T.StructField("to_pivots", T.BinaryType())])
    prepared = scratch.table(rows.mapInArrow(prepare, schema), "prepared")
    for _ in range(rounds):
        books = refine(prepared, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, apart = books.assign(*stored_arrays(batch, books))
            codes = pa.array(list(index.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], codes, pa.array(apart.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    schema = T.StructType([T.StructField("vec_id", T.LongType()), label, *T._parse_datatype_string("code array<int>, error long").fields])
    return scratch.result(prepared.mapInArrow(code, schema)), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the summed errors of all vectors with the same label, nulls together."""
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_side(totals), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
