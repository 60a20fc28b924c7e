"""The corpus operators over a folder of tables, each as a function of (spark, folder).

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR
names, unless a caller passes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestura.llm import (
    byte_bpe, decontamination, fill_in_middle, fuzzy_lines, language, minhash, quality_rules, secrets, surrogates, token_store, url_filter,
    vector_codes, vector_forest,
)
from gestura.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_table(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, and list where each begins, from the files written."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        tokenizer = f.read()
    path = work_dir(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer, end_id=0)
    return token_store.token_index(spark, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, by kind, and how widely their values are copied."""
    found = secrets.secrets(table(spark, folder, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*secrets.BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        "n_copied",
        "n_live",
        "n_shared",
        "most_repositories",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of every document that lies inside benchmark passages of 13 words or more."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; counts and digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    decoded = byte_bpe.encode(table(spark, folder, "documents"), ranks, decoded=True)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of all documents, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    model = language.fit(docs.filter(~language.held_out(F.col("doc_id"))), ranks)
    return language.predict(docs, model).select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"), width=4)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.98 or more to another one of the same label, in components."""
    return vector_forest.similar_vectors(table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with one line left of each group of similar lines."""
    return fuzzy_lines.drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


#: Hosts and paths that are decided by hand; the longest rule that fits holds.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or else by its lexical features."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def documents_without_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data.

    The key comes from the caller or from the session setting ``spark.gestura.surrogate.key``;
    without either it is drawn anew, and surrogates then differ between runs.
    """
    chosen = key or spark.conf.get("spark.gestura.surrogate.key", "").encode() or os.urandom(32)
    return surrogates.replace_personal_data(table(spark, folder, "documents"), chosen)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, one hexadecimal byte for each eighth of it, with its error."""
    coded, books = vector_codes.compress(table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id",
        F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training by length, symbols, stop words and repetitions."""
    return quality_rules.judge_quality(table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with a span of lines moved to the end; digests of the new and the restored text."""
    return fill_in_middle.fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256"),
    )
