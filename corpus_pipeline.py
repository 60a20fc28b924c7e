"""From raw documents to token ids, in five stages.

Each stage gets the Parquet table that the one before it wrote. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.llm import byte_bpe, decontamination, fuzzy_lines, language, minhash
from gestura.llm.shared import Scratch, small_side
from gestura.session import work_dir


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids of ``gone``, which is computed once and written."""
    written = Scratch(docs.sparkSession, name).table(gone.select("doc_id"), "gone")
    return docs.join(small_side(written), "doc_id", "left_anti").select(*docs.columns)


def _ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, min_score: float = 0.5) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    predicted = language.predict(docs, language.fit(docs, _ranks()))
    doubtful = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < min_score)
    return _without(docs, predicted.filter(doubtful), "doubtful-languages")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of similar lines; documents with nothing left go."""
    left = fuzzy_lines.drop_repeated_lines(docs)
    dropped = F.col(left.columns[-1])
    return (
        left.filter((dropped == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(docs, minhash.near_duplicates(docs).filter("not kept"), "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, benchmark).filter("contaminated"), "contaminated")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and how many bytes they decode to.

    Returns (``doc_id``, ``n_tokens``, ``n_bytes``, ``ids`` as little-endian unsigned
    32-bit integers).
    """
    decoded = byte_bpe.encode(docs, _ranks(), decoded=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.length("decoded").cast("long").alias("n_bytes"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before wrote."""
    root = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
