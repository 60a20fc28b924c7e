"""Near-duplicate documents by MinHash over word shingles.

Many universal hash minima are taken of each document's shingle set and banded;
documents that share a band are compared by signature, the groups that result are
confirmed on full shingle sets, and links are joined into components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.linking import connected_components, link_groups, shared_groups
from gestura.llm.shared import Scratch, map_rows, small_side

#: Hash minima of a signature, and how many of them make a band. A pair with a
#: similarity of 0.8 shares no band once in 20 million pairs.
MINIMA, BAND_ROWS = 128, 4
#: Signatures are compared with this much slack below the similarity asked for: five
#: standard deviations of the estimate at 0.8.
SLACK = 0.18

_RANDOM = np.random.default_rng(20_240_117)
_FACTORS = _RANDOM.integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit fingerprints of a text's word shingles.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with
    fewer than ``width`` words has one shingle, the whole sequence; null, empty and
    blank texts have none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed += hashes[i : len(words) - span + 1 + i] * _PLACES[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _PLACES[-1]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a shingle set."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        hashed = np.multiply.outer(_FACTORS, shingles[start : start + 1024])
        hashed += _TERMS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low >> np.uint64(32)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the minima."""
    bands = low.reshape(-1, BAND_ROWS)
    mixed = (bands * _PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64) * _PLACES[8]
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(``id``, ``n_shingles``, ``set_key``, ``bands``, ``signature``) of every document."""

    def make():
        def sketch(rows):
            out = {"id": rows["id"], "n_shingles": [], "set_key": [], "bands": [], "signature": []}
            for text in rows["text"]:
                found = shingle_set(text, width)
                out["n_shingles"].append(len(found))
                low = minima(found) if len(found) else None
                out["set_key"].append(None if low is None else xxhash.xxh3_128_digest(found.tobytes()))
                out["bands"].append(None if low is None else band_keys(low))
                out["signature"].append(None if low is None else low.astype(np.uint8).tobytes())
            return out

        return sketch

    return map_rows(docs, make, "id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def signature_comparer(threshold: float):
    """Compares signatures of one byte for each minimum."""

    def comparer(packed: list[bytes]):
        signatures = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        least = threshold * signatures.shape[1]
        return lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= least

    return comparer


def set_comparer(percent: int):
    """Compares sets exactly: 100 * intersection >= percent * union."""

    def comparer(packed: list[bytes]):
        sizes = np.array([len(x) // 8 for x in packed])
        ends = np.cumsum(sizes)
        values, codes = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
        here = np.zeros(len(values), bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = codes[ends[i] - sizes[i] : ends[i]]
            near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            here[own] = True
            shared = np.zeros(len(others), np.int64)
            for k in np.flatnonzero(near):
                j = others[k]
                shared[k] = np.count_nonzero(here[codes[ends[j] - sizes[j] : ends[j]]])
            here[own] = False
            return near & (100 * shared >= percent * (sizes[others] + sizes[i] - shared))

        return similar

    return comparer


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike.

    ``id_col`` holds distinct whole numbers. Returns one row for each document with a
    non-null id: (``doc_id``, ``n_shingles`` long, ``component_id`` long, ``kept``
    boolean). Documents are linked if 100 * intersection >= ``percent`` * union of
    their sets of ``width``-word shingles; ``component_id`` is the smallest id that
    links reach, and ``kept`` marks that document. A document without words is in a
    component of its own. Other columns are ignored.

    Equal sets are merged first, whatever their number, so only distinct sets are
    compared. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    sketched = scratch.table(sketches(texts, width), "sketches")
    classes = scratch.table(
        sketched.filter("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id")), "classes"
    )
    distinct = sketched.join(classes.select("id"), "id")
    members = scratch.table(shared_groups(distinct.select(F.explode("bands").alias("group_key"), "id"), scratch), "banded")
    alike = link_groups(members, distinct.select("id", F.col("signature").alias("payload")), signature_comparer(percent / 100 - SLACK))
    candidates = connected_components(alike, scratch, "candidates")

    def make():
        return lambda rows: {"id": rows["id"], "payload": [shingle_set(x, width).tobytes() for x in rows["text"]]}

    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    groups = candidates.join(sizes, "component").selectExpr("component group_key", "id", "size")
    sets = map_rows(texts.join(small_side(candidates.select("id")), "id"), make, "id long, payload binary")
    confirmed = link_groups(groups, sets, set_comparer(percent))
    components = connected_components(confirmed, scratch, "components")
    labelled = classes.join(components, "id", "left").selectExpr("set_key", "coalesce(component, id) component")
    return scratch.result(
        sketched.select("id", "n_shingles", "set_key")
        .join(labelled, "set_key", "left")
        .selectExpr("id doc_id", "n_shingles", "coalesce(component, id) component_id", "coalesce(component, id) = id kept")
    )
