"""Ids that share a band of their signatures, found with little data on the move.

Each task packs the bands of many ids into arrays by hash range, and each range is
searched for repeated bands where it arrives. A band so takes twelve bytes of a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestura.llm.shared import regrouped, small_batches

#: Rows for which a band gets one more hash range.
RANGE_ROWS = 250_000
#: Bands in one packed row, and bytes of signatures that are packed together.
PACKED, PACK_BYTES = 1000, 16 << 20
#: Bands that are held before all but one of each kind are let go.
HELD = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def packed_bands(ids: np.ndarray, bands: np.ndarray, first: int, ranges: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(hash range, band hashes, ids) of ids with a row of bands each, at most ``PACKED`` at a time.

    ``first`` is the number of the first band; every band has ``ranges`` ranges of its own.
    """
    wide = np.zeros((len(ids), 8), np.uint8)
    for i in range(bands.shape[1]):
        wide[:, : bands.dtype.itemsize] = np.ascontiguousarray(bands[:, i]).view(np.uint8).reshape(len(ids), -1)
        mixed = wide.view(np.uint64).ravel() * _FACTOR
        mixed ^= mixed >> np.uint64(29)
        mixed *= _FACTOR
        place = (mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        order = np.argsort(place)
        hashes, own = (mixed ^ (mixed >> np.uint64(32))).astype(np.uint32)[order], ids[order]
        ends = np.cumsum(np.bincount(place.astype(np.int64), minlength=ranges)).tolist()
        for k, (start, end) in enumerate(zip([0, *ends], ends)):
            for a in range(start, end, PACKED):
                b = min(a + PACKED, end)
                yield (first + i) * ranges + k, hashes[a:b].tobytes(), own[a:b].tobytes()


class Repeats:
    """Finds the ids of equal hashes in arrays that come one after the other.

    Only one id of each hash is kept between two arrays, so a hash that very many ids
    have takes no more memory than others.
    """

    def __init__(self):
        self.hashes, self.ids, self.told = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, ids) of those known by now to share their hash with another id, and not told before."""
        hashes, ids = np.concatenate([self.hashes, hashes]), np.concatenate([self.ids, ids])
        told = np.concatenate([self.told, np.zeros(len(ids) - len(self.told), bool)])
        order = np.argsort(hashes)
        hashes, ids, told = hashes[order], ids[order], told[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        new = np.repeat(several, np.diff(np.append(starts, len(ids)))) & ~told
        self.hashes, self.ids, self.told = hashes[starts], ids[starts], several | np.logical_or.reduceat(told, starts)
        return hashes[new], ids[new]


def banded_groups(signed: DataFrame, bands: Callable[[np.ndarray], np.ndarray], first: int, n_rows: int) -> DataFrame:
    """(``group_key``, ``id``, ``size``) of ids that share a band with another id, groups with the same ids once.

    ``signed`` has (``id`` long, ``signature`` binary) and may repeat ids; ``n_rows`` is about
    its size. ``bands`` cuts signatures, one in a row, into bands, of which ``first`` is the
    number of the first.
    """
    ranges = -(-n_rows // RANGE_ROWS) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(batches, PACK_BYTES):
            ids, at = np.unique(batch.column(0).to_numpy(), return_index=True)
            signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            rows = list(packed_bands(ids, bands(signatures[at]), first, ranges))
            for start in range(0, len(rows), PACKED):
                places, hashes, own = zip(*rows[start : start + PACKED])
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(hashes, pa.binary()), pa.array(own, pa.binary())], ["place", "hashes", "ids"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, repeats, hashes, ids = None, Repeats(), [], []

        def found() -> pa.RecordBatch:
            keys, own = repeats.add(np.frombuffer(b"".join(hashes), np.uint32), np.frombuffer(b"".join(ids), np.int64))
            hashes.clear(), ids.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64) + (last << 32)), pa.array(own)], ["group_key", "id"])

        for batch in batches:
            for place, some, own in zip(*(x.to_pylist() for x in batch.columns)):
                if ids and (place != last or len(ids) * PACKED >= HELD):
                    yield found()
                if place != last:
                    last, repeats = place, Repeats()
                hashes.append(some)
                ids.append(own)
        if ids:
            yield found()

    small_batches(signed.sparkSession)
    packed = signed.select("id", "signature").mapInArrow(pack, "place long, hashes binary, ids binary")
    shared = packed.repartition("place").sortWithinPartitions("place").mapInArrow(search, "group_key long, id long")
    # One shuffle by group serves the removal of repeated rows and both sums.
    group = Window.partitionBy("group_key")
    sized = shared.repartition("group_key").distinct().withColumns(
        {"size": F.count("*").over(group), "ids_hash": F.expr("bit_xor(xxhash64(id))").over(group)}
    )
    return sized.select(F.xxhash64("size", "ids_hash").alias("group_key"), "id", "size").distinct()
