"""Search for shared bands, against a plain comparison of all ids."""

import numpy as np

from gestura.llm import banding, fuzzy_lines


def cut(signatures):
    return signatures.view("V2")


def test_ids_that_share_a_band_are_grouped(spark):
    rng = np.random.default_rng(8)
    signatures = rng.integers(0, 40, (600, 6), dtype=np.uint8)
    rows = [(i, bytearray(x.tobytes())) for i, x in enumerate(signatures)]
    signed = spark.createDataFrame([*rows, *rows[:50]], "id long, signature binary").repartition(5)
    # So many rows that each band has three ranges.
    got = banding.banded_groups(signed, cut, 0, 3 * banding.RANGE_ROWS).collect()
    groups = {}
    for r in got:
        groups.setdefault((r.group_key, r.size), set()).add(r.id)
    keys = cut(signatures)
    plain = {frozenset(np.flatnonzero(keys[:, k] == x).tolist()) for k in range(3) for x in keys[:, k]}
    assert {frozenset(x) for x in groups.values()} == {x for x in plain if len(x) > 1}
    assert all(size == len(ids) for (_, size), ids in groups.items())


def test_repeats_hold_one_id_of_each_hash():
    repeats, told = banding.Repeats(), set()
    for start in range(0, 3000, 100):
        hashes, ids = repeats.add(np.full(100, 7, np.uint32), np.arange(start, start + 100))
        told |= set(ids.tolist())
        assert set(hashes.tolist()) == {7} and len(repeats.ids) == 1
    assert told == set(range(3000))
    assert len(repeats.add(np.array([9, 9], np.uint32), np.array([5, 5]))[1]) == 0
    assert repeats.add(np.array([9], np.uint32), np.array([6]))[1].tolist().count(6) == 1


def test_a_band_takes_twelve_bytes():
    lines = [f"line {i} of some made-up text" for i in range(2500)]
    bands = fuzzy_lines.band_keys(lines)
    rows = list(banding.packed_bands(np.arange(len(lines)), bands, 0, 1))
    assert sum(len(hashes) + len(ids) for _, hashes, ids in rows) == 12 * bands.size
