"""Byte-level BPE encoding and decoding of whole texts with a rank file.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
Neighbouring chunks are stitched at a place in their overlap where both have a
pre-token boundary; from there on they agree. The pieces between stitches are encoded
on their own and their ids joined in order. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestura.llm.shared import map_rows

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of its overlap with the next one.
CHUNK, OVERLAP = 32_768, 1_024


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def read_ranks(path: str) -> bytes:
    """A rank file's content; it travels with the tasks, so only the caller needs the file."""
    with open(path, "rb") as f:
        return f.read()


def boundaries(text: str, pattern: str, low: int, high: int) -> list[int]:
    """Places in [low, high) that end a pre-token and lie between a word and a space.

    Such a place stays a boundary if the text is cut there. The last pre-token could go
    on beyond the end of the chunk, so its end doesn't count.
    """
    found = []
    for match in regex.finditer(pattern, text):
        at = match.end()
        if at >= min(high, len(text)):
            break
        if at >= low and text[at] == " " and not text[at - 1].isspace():
            found.append(at)
    return found


def _packed_ids(df: DataFrame, rank_file: bytes, pattern: str, keys: str) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids as little-endian unsigned 32-bit integers."""
    names = [x.split()[0] for x in keys.split(", ")]

    def make():
        encode = encoder(rank_file, pattern).encode_ordinary
        pack = lambda text: np.array(encode(text) if text else (), "<u4").tobytes()
        return lambda rows: {n: rows[n] for n in names} | {"ids": map(pack, rows["text"])}

    return map_rows(df.select(*names, "text"), make, f"{keys}, ids binary")


def _long_texts(texts: DataFrame, rank_file: bytes, pattern: str, chunk: int, overlap: int, decoded: bool) -> DataFrame:
    """(``text_key``, ``ids``, and ``decoded`` if asked for) of each distinct text, by overlapping chunks."""
    chunks = (
        texts.select("text_key", F.posexplode(F.expr(f"transform(sequence(0, length(text) - 1, {chunk}), x -> substring(text, x + 1, {chunk + overlap}))")))
        .toDF("text_key", "k", "text")
        .dropDuplicates(["text_key", "k"])
        .repartition("text_key", "k")
    )

    def make():
        def cut(rows):
            heads = [boundaries(x, pattern, 0, overlap) for x in rows["text"]]
            tails = [[at - chunk for at in boundaries(x, pattern, chunk, chunk + overlap)] for x in rows["text"]]
            return rows | {"head": heads, "tail": tails}

        return cut

    cut = map_rows(chunks, make, "text_key string, k int, text string, head array<int>, tail array<int>", rows=100)
    in_order = Window.partitionBy("text_key").orderBy("k")
    # A stitch counts while all before it were found; what follows a missing one stays in one piece.
    stitched = (
        cut.withColumn("start", F.expr("if(k = 0, 0, array_min(array_intersect(head, lag(tail) over (partition by text_key order by k))))"))
        .withColumn("good", F.expr("bool_and(start is not null) over (partition by text_key order by k)"))
        .withColumn("next", F.expr("lead(if(good, start, null)) over (partition by text_key order by k)"))
        .withColumn("piece", F.max(F.when(F.col("good"), F.col("k"))).over(in_order))
    )
    part = F.expr(
        f"case when not good then substring(text, 1, {chunk})"
        f" when next is not null then substring(text, start + 1, {chunk} + next - start)"
        f" else substring(text, start + 1, {chunk} - start) end"
    )
    pieces = (
        stitched.select("text_key", "piece", "k", part.alias("part"))
        .groupBy("text_key", "piece")
        .agg(F.expr("array_join(transform(array_sort(collect_list(struct(k, part))), x -> x.part), '')").alias("text"))
    )
    encoded = _packed_ids(pieces, rank_file, pattern, "text_key string, piece int")

    def join():
        tokens = encoder(rank_file, pattern)

        def run(rows):
            ids = [b"".join(x["ids"] for x in parts) for parts in rows["parts"]]
            return {"text_key": rows["text_key"], "ids": ids, "decoded": [decode_ids(tokens, x) for x in ids] if decoded else ids}

        return run

    joined = encoded.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    return map_rows(joined, join, "text_key string, ids binary" + ", decoded binary" * decoded, rows=10)


def encode(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
    pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP, decoded: bool = False,
) -> DataFrame:
    """Encode whole texts, without special tokens.

    Returns one row for each document row: (``doc_id``, ``ids`` binary), the ids as
    little-endian unsigned 32-bit integers, and with ``decoded`` also the bytes that the
    ids stand for. Null and empty texts have no ids. Ids of documents may repeat or be
    null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk

    def make():
        tokens = encoder(rank_file, pattern)

        def run(rows):
            ids = [np.array(tokens.encode_ordinary(text) if text else (), "<u4").tobytes() for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "ids": ids, "decoded": [decode_ids(tokens, x) for x in ids] if decoded else ids}

        return run

    short = map_rows(texts.filter(~long), make, "doc_id long, ids binary" + ", decoded binary" * decoded)
    keyed = texts.filter(long).withColumn("text_key", F.sha2("text", 256))
    encoded = _long_texts(keyed, rank_file, pattern, chunk, overlap, decoded)
    return short.unionByName(keyed.select("doc_id", "text_key").join(encoded, "text_key").drop("text_key"))


def decode_ids(tokens: tiktoken.Encoding, ids: bytes) -> bytes:
    """The bytes of all tokens in a row."""
    return tokens.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def decode(encoded: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens of ``ids`` stand for."""

    def make():
        tokens = encoder(rank_file, pattern)
        return lambda rows: rows | {"decoded": [decode_ids(tokens, x) for x in rows["ids"]]}

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id long, ids binary, decoded binary")
