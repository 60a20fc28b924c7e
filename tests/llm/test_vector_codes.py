"""Vector codes against codebooks refined by comparing everything, on vectors made up here."""

import numpy as np
import pytest

from gestura.llm.vector_codes import choose_pivots, compress, distances, nearest, with_label_errors


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = np.square(whole[:, :, None] - books).sum(axis=3)
        index = apart.argmin(axis=2)
        if step == rounds:
            return index, apart.min(axis=2).sum(axis=1), books
        for p, k in np.ndindex(books.shape[:2]):
            own = whole[index[:, p] == k, p]
            if len(own):
                books[p, k] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_plain_ones(spark, n):
    rng = np.random.default_rng(n)
    vectors = np.round(rng.normal(size=(n, 32)), 1)  # ties occur
    vectors[n // 2 :] = vectors[: n - n // 2]
    rows = [(i + 10, v, None if i % 3 else i % 2, 1) for i, v in enumerate(vectors.tolist())]
    odd = [(0, None, 1, 1), (1, [], 1, 1), (2, [None] * 32, 1, 1), (3, [float("nan")] * 32, 1, 1), (4, [float("inf")] * 32, 1, 1), (9999, [1.0, 2.0], 1, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, error int").repartition(5)
    coded, books = compress(frame)
    index, errors, expected = plain_codes(vectors)
    assert (books.entries == expected).all()
    got = {r.vec_id: r for r in with_label_errors(coded).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == {i + 10: (c, e) for i, (c, e) in enumerate(zip(index.tolist(), errors.tolist()))}
    labels = [r[2] for r in rows]
    assert all(got[i + 10].label_error == sum(e for e, x in zip(errors.tolist(), labels) if x == label) for i, label in enumerate(labels))


def test_lengths_that_parts_do_not_divide(spark):
    frame = spark.createDataFrame([(i, [float(i), 0.0, 1.0], "a") for i in range(4)], "vec_id long, embedding array<float>, label string")
    coded, books = compress(frame, parts=2, entries=4)
    assert books.entries.shape == (2, 4, 2) and {r.vec_id: (r.code, r.error) for r in coded.collect()} == {i: ([i, 0], 0) for i in range(4)}


def test_empty_and_too_large(spark):
    frame = spark.createDataFrame([(1, [1e30] * 8, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = compress(frame.limit(0))
    assert with_label_errors(coded).count() == 0 and books.entries.size == 0
    with pytest.raises(ValueError, match="in size"):
        compress(frame)


def test_pivots_spare_most_comparisons():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4000, 4000, (16, 4))
    parts = entries[rng.integers(0, 16, 2000)] + rng.integers(-300, 300, (2000, 4))
    pivots = choose_pivots(entries, 4)
    index, best, compared = nearest(parts, distances(parts, pivots), entries, distances(entries, pivots))
    apart = np.square(parts[:, None] - entries).sum(axis=2)
    assert (index == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all() and compared < 0.2 * apart.size
