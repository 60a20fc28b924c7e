"""Removal of repeated and nearly repeated lines across documents.

Lines get MinHash signatures over character shingles; lines that share a band are
compared by signature and then exactly, links are joined into components, and each
component keeps its first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gestura.llm.banding import banded_groups
from gestura.llm.linking import connected_components, link_groups
from gestura.llm.minhash import set_comparer, signature_comparer
from gestura.llm.shared import Scratch, free_name, map_rows, small_side

#: Characters of a shingle. A changed character changes this many shingles, so lines of 45
#: characters or more that differ in one have a similarity of at least 0.8.
SHINGLE = 5
#: Minima of a signature and of a band. The minima are cut into bands in two orders, 42 bands in
#: all. Lines are compared if they share a band, which about 5 in 100,000 pairs with a
#: similarity of 0.8 do not.
MINIMA, BAND_ROWS = 126, 6
BANDS_AT_ONCE = 14
#: Signatures are compared with this much slack below the similarity asked for: five
#: standard deviations of the estimate at 0.8.
SLACK = 0.18
#: Characters that are hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 15
#: Documents whose lines are held at a time.
DOCS_AT_ONCE = 200

_RANDOM = np.random.default_rng(7_031_999)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**31, MINIMA // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: The minima of each band, one band in a row.
_BANDS = np.concatenate([np.arange(MINIMA), _RANDOM.permutation(MINIMA)]).reshape(-1, BAND_ROWS)


def chunks(lines: list[str], size: int = CHUNK) -> Iterator[list[str]]:
    """The lines in runs of about ``size`` characters; a longer line stands alone or ends a run."""
    start = total = 0
    for end, line in enumerate(lines, 1):
        total += len(line)
        if total >= size:
            yield lines[start:end]
            start, total = end, 0
    if start < len(lines):
        yield lines[start:]


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the shingles that start at each character of each line, and the lines' lengths.

    The end of a line is padded, so that a line shorter than a shingle has some too.
    """
    pad = SHINGLE - 1
    codes = np.frombuffer(("\0" * pad).join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    mixed = np.zeros(max(0, len(codes) - pad), np.uint64)
    for i in range(SHINGLE):
        mixed += codes[i : i + len(mixed)] * _PLACES[i]
    ends = np.cumsum(lengths + pad)[:-1]
    inside = np.ones(len(mixed), bool)
    inside[(ends[:, None] - np.arange(1, pad + 1)).ravel()] = False
    mixed = mixed[inside]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _PLACES[-1]
    return mixed ^ (mixed >> np.uint64(32)), lengths


def signatures(lines: list[str]) -> np.ndarray:
    """One row for each line: the lowest bytes of its hash minima. Lines must not be empty."""
    mixed, lengths = shingles(lines)
    low, starts = mixed.astype(np.uint32), np.cumsum(lengths) - lengths
    hashed, minima = np.empty_like(low), np.empty((MINIMA, len(lines)), np.uint8)
    for i, factor in enumerate(_FACTORS):
        np.multiply(low, factor, out=hashed)
        minima[i] = np.minimum.reduceat(hashed, starts)
        minima[i + len(_FACTORS)] = np.maximum.reduceat(hashed, starts)  # the minimum of the reversed order
    return np.ascontiguousarray(minima.T)


def bands(minima: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Some or all bands of each row of minima."""
    return np.take(minima, _BANDS[first:last].ravel(), axis=1).view(f"V{BAND_ROWS}")


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of bands for each line. Lines must not be empty."""
    return bands(signatures(lines))


def shingle_sets(packed: list[bytes]) -> list[bytes]:
    """Sorted distinct shingle fingerprints of each UTF-8 line, packed."""
    sets = []
    for lines in chunks([x.decode() for x in packed]):
        mixed, lengths = shingles(lines)
        ends = np.cumsum(lengths)
        for own in np.split(mixed, ends[:-1]):
            own.sort()
        new = np.append(True, mixed[1:] != mixed[:-1])
        new[ends[:-1]] = True
        cuts = np.cumsum(new)[ends - 1] * 8
        joined = mixed[new].tobytes()
        sets += [joined[a:b] for a, b in zip([0, *cuts], cuts)]
    return sets


def plain_lines(text: str) -> list[str]:
    """What is compared of each line: all but case and the white space around it."""
    return [line.strip(" \t\r\f\v") for line in text.lower().split("\n")]


def line_keys(lines: list[str]) -> np.ndarray:
    """A 128-bit fingerprint of each line, as a row of two numbers."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.encode()) for x in lines), np.int64).reshape(-1, 2)


def signed_lines(texts: DataFrame) -> DataFrame:
    """(``doc_id``, ``line_no``, ``line_key``, ``line_check``, ``signature``) of all lines that are not blank."""

    def make():
        def run(rows):
            places = [(i, no, line) for i, text in zip(rows["doc_id"], rows["text"]) for no, line in enumerate(plain_lines(text)) if line]
            ids, numbers, lines = map(list, zip(*places)) if places else ([], [], [])
            keys = line_keys(lines)
            signed = [x.tobytes() for part in chunks(lines) for x in signatures(part)]
            return {"doc_id": ids, "line_no": numbers, "line_key": keys[:, 0], "line_check": keys[:, 1], "signature": signed}

        return run

    types = StructType().add(texts.schema["doc_id"]).add("line_no", "integer").add("line_key", "long").add("line_check", "long").add("signature", "binary")
    return map_rows(texts, make, types, rows=DOCS_AT_ONCE)


def lines_at(texts: DataFrame) -> DataFrame:
    """(``id``, ``payload``) with the key and the UTF-8 text of the lines in ``line_nos`` of each text."""

    def make():
        def run(rows):
            found = []
            for text, numbers in zip(rows["text"], rows["line_nos"]):
                lines = plain_lines(text)
                found += [lines[i] for i in numbers if i < len(lines)]
            return {"id": line_keys(found)[:, 0], "payload": [x.encode() for x in found]}

        return run

    return map_rows(texts.select("text", "line_nos"), make, "id long, payload binary", rows=DOCS_AT_ONCE)


def similar_lines(texts: DataFrame, signed: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """(``line_key``, ``line_check``, ``component``) of lines that are like another one.

    ``texts`` has (``doc_id``, ``text``), ``signed`` what ``signed_lines`` gives for it. Bands
    are grouped a few at a time, so that shuffles stay small beside the texts.
    """
    found, n_rows = [], signed.count()
    members = signed.selectExpr("line_key id", "signature")
    for start in range(0, len(_BANDS), BANDS_AT_ONCE):
        some = banded_groups(members, partial(bands, first=start, last=start + BANDS_AT_ONCE), start, n_rows)
        found.append(scratch.table(some, f"groups-{start}"))
    # Similar lines share several bands, mostly with the same lines in them.
    groups = scratch.table(reduce(DataFrame.unionByName, found).distinct(), "groups")
    ids = scratch.table(groups.selectExpr("id line_key").distinct(), "grouped")
    one = signed.join(small_side(ids), "line_key", "left_semi").groupBy("line_key").agg(F.min(F.struct("line_check", "doc_id", "line_no", "signature")).alias("x"))
    one = scratch.table(one.select("line_key", "x.*"), "signatures")
    alike = link_groups(groups, one.selectExpr("line_key id", "signature payload"), signature_comparer(percent / 100 - SLACK))
    candidates = connected_components(alike, scratch, "candidates")
    # Each line is read again where it stands first. Documents that repeat an id add lines that no group has.
    wanted = one.join(small_side(candidates.selectExpr("id line_key")), "line_key").groupBy("doc_id")
    wanted = scratch.table(wanted.agg(F.collect_list("line_no").alias("line_nos")), "wanted")
    found = lines_at(texts.join(small_side(wanted, 200_000), "doc_id")).groupBy("id").agg(F.min("payload").alias("payload"))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    groups = candidates.join(sizes, "component").selectExpr("component group_key", "id", "size")
    links = link_groups(groups, found, set_comparer(percent), prepare=shingle_sets)
    components = connected_components(links, scratch, "lines").withColumnRenamed("id", "line_key")
    return components.join(one.select("line_key", "line_check"), "line_key")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Keep one line of each component of similar lines, over all documents.

    Lines are compared in lower case without white space around them, and linked if
    100 * intersection >= ``percent`` * union of their character shingles. Of each
    component the line with the smallest (id, position) stays; blank lines always stay.
    Returns all rows and columns of ``docs``, with ``text_col`` without the dropped lines
    and a new last column ``n_dropped`` (underscores are appended if ``docs`` has it).
    Null texts stay null; rows without an id stay as they are; rows that repeat an id
    count as one document.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines", free_shuffles=True)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null and text is not null")
    signed = scratch.table(signed_lines(texts), "signed")
    components = scratch.table(similar_lines(texts, signed, scratch, percent), "components")
    placed = signed.drop("signature").join(small_side(components), ["line_key", "line_check"], "left")
    placed = placed.selectExpr("doc_id", "line_no", "coalesce(component, line_key) component", "if(component is null, line_check, 0) line_check")
    same = ["component", "line_check"]
    first = placed.groupBy(*same).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    dropped = scratch.result(
        placed.join(small_side(scratch.table(first.drop("n"), "first")), same)
        .filter("struct(doc_id, line_no) != first")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    own_id, gone, whole, count = (free_name(docs, x) for x in ("dropped_id", "dropped_lines", "all_lines", "n_dropped"))
    joined = docs.join(small_side(dropped.toDF(own_id, gone), 200_000), F.col(id_col) == F.col(own_id), "left")
    joined = joined.withColumn(whole, F.when(F.col(gone).isNotNull(), F.split(text_col, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), F.col(gone))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(left, lambda i: F.col(whole)[i]), "\n"))
    kept = [text.alias(c) if c.lower() == text_col.lower() else F.col(c) for c in docs.columns]
    return joined.select(*kept, F.coalesce(F.size(gone), F.lit(0)).alias(count))
