"""Token ids in Parquet, laid out for training readers.

Documents are encoded and written in id order: token ids as a dictionary-encoded list
column, ids and counts delta-encoded, in row groups and pages of a set size. Spark's
writer adds page indexes, so a reader can fetch counts without tokens, or the tokens of
a range of documents alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gestura.llm.shared import regrouped, small_batches

#: Places before a single space between words. Byte-level pre-tokenisers always part texts
#: there, so what lies between two such places can be encoded alone.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: Two white-space characters in a row, in any script; RE2 syntax.
WIDE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]{2}"
#: Pieces that a worker remembers with their ids, about 100 MB.
REMEMBERED = 500_000
#: Characters that the tokenizer gets at a time; its result takes many times their size.
AT_ONCE = 1 << 17
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": str(1 << 20),
}


def runs_of_pieces(places: list[int], pieces: list[str], size: int = AT_ONCE) -> Iterator[list[int]]:
    """The places in runs whose pieces have about ``size`` characters; a longer piece ends a run."""
    start = total = 0
    for end, i in enumerate(places, 1):
        total += len(pieces[i])
        if total >= size or end == len(places):
            yield places[start:end]
            start, total = end, 0


class PieceEncoder:
    """Encodes pieces of texts, each distinct piece once as long as it is remembered."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # A byte-level token has one character for each byte it stands for.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def encode_alone(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, np.int32).tobytes() for x in found]

    def encode_joined(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that begin with a space before a word and end in one.

        Joined they are a text that is parted between them, which takes half the time.
        """
        groups = ["".join(pieces[i : i + 500]) for i in range(0, len(pieces), 500)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        ends = np.cumsum([len(x.encode()) for x in pieces])
        cuts = (4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        coded = list(map(self.known.get, pieces))
        new = [i for i, x in enumerate(coded) if x is None]
        spaced = [i for i in new if CUT.match(f".{pieces[i]}", 1) and not pieces[i][-1].isspace()]
        alone = sorted(set(new).difference(spaced))
        for places, encode in ((spaced, self.encode_joined), (alone, self.encode_alone)):
            for some in runs_of_pieces(places, pieces):
                for i, ids in zip(some, encode([pieces[i] for i in some])):
                    coded[i] = ids
                    if len(self.known) < REMEMBERED and len(pieces[i]) < 100:
                        self.known[pieces[i]] = ids
        return np.frombuffer(b"".join(coded), np.int32), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for the life of a worker."""
    return PieceEncoder(tokenizer_json)


def encode_texts(encode: PieceEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each has.

    A text is split at its spaces, each piece keeps the space before it, and each
    distinct piece of the batch is encoded once. Where white space follows white space the
    pre-tokeniser parts it otherwise, so texts with such places are only cut at single spaces.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    wide = np.flatnonzero(pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False))
    split = pc.split_pattern(texts, " ")
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    coded = pc.binary_join_element_wise(nothing, split.flatten(), space).dictionary_encode()
    codes, table, starts = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist(), split.offsets.to_numpy()
    # The first piece of a text has no space before it.
    first, places = np.unique(codes[starts[:-1]], return_inverse=True)
    codes[starts[:-1]] = len(table) + places
    ids, sizes = encode(table + [table[i][1:] for i in first])
    counts = sizes[codes]
    ends = np.cumsum(counts)
    at = (np.cumsum(sizes) - sizes)[codes] - ends + counts
    out = ids[np.arange(counts.sum()) + np.repeat(at, counts)]
    totals = np.add.reduceat(counts, starts[:-1]) if len(texts) else counts
    if len(wide):
        parts = np.split(out, np.cumsum(totals)[:-1])
        for row in wide:
            parts[row] = encode(CUT.split(texts[int(row)].as_py()))[0]
            totals[row] = len(parts[row])
        out = np.concatenate(parts)
    return out, totals


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write (``part`` int, ``doc_id`` long, ``n_tokens`` int, ``tokens`` array<int>).

    Rows ascend by (``part``, ``doc_id``), one part for each file. ``end_id`` closes each
    document. Null and empty texts have only that; documents without an id are left out,
    and rows that repeat an id are all written, in the order of their texts. ``path`` must not exist.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_json)
        for batch in regrouped(batches, 4 << 20):
            ids, counts = encode_texts(encode, batch.column(1))
            ends = np.cumsum(counts)
            closed = np.insert(ids, ends, end_id)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(closed))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts + 1, pa.int32()), lists], names=["doc_id", "n_tokens", "tokens"])

    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    encoded = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "doc_id long, n_tokens int, tokens array<int>")
    )
    encoded.select(F.spark_partition_id().alias("part"), "*").write.options(**LAYOUT).parquet(path)


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(``part``, ``doc_id``, ``n_tokens``, ``ids_crc32``) of a token table.

    The last is the CRC-32 of a document's ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends = lists.offsets.to_numpy()
            ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["part", "doc_id", "n_tokens", "ids_crc32"])

    return spark.read.parquet(path).mapInArrow(run, "part int, doc_id long, n_tokens int, ids_crc32 long")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``): where each document's ids begin.

    ``start`` counts the ids of all documents before it. Offsets of the files come from
    the count column alone.
    """
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    offsets = parts.selectExpr("part", "sum(total) over (order by part) - total as before")
    return document_tokens(spark, path).join(F.broadcast(offsets), "part").selectExpr(
        "doc_id",
        "before + sum(n_tokens) over (partition by part order by doc_id rows unbounded preceding) - n_tokens as start",
        "cast(n_tokens as long) n_tokens",
        "ids_crc32",
    )
