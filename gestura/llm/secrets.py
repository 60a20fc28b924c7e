"""Credentials in texts, with how widely each one is copied.

Candidates are found by pattern in every text. Their hashes are counted over the whole
corpus by distinct repositories and owners: a value that many owners have is a copied
example, one that stays with its owner and looks random is likely to be live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, map_rows

#: Base kinds, in this order: pattern, group that holds the value, its least length.
BASE_KINDS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Further kinds with a form of their own.
MORE_KINDS = {
    "github": (re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"), 0, 40),
    "slack": (re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 15),
    "jwt": (re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 28),
    "pem": (re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----"), 0, 60),
}
KINDS = BASE_KINDS | MORE_KINDS
ORDER = {kind: i for i, kind in enumerate(KINDS)}

SPAN = "struct<kind:string,start:int,end:int,value_hash:string,random:boolean>"


def looks_random(value: str) -> bool:
    """Whether a value has digits and the character entropy of a generated key."""
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return any(c.isdigit() for c in value) and entropy >= 0.7 * math.log2(min(n, 16))


def find_spans(text: str | None) -> list[dict]:
    """Leftmost matches of each kind that don't overlap, by start and kind.

    The span is the whole match in code points, end exclusive. A match whose value is
    too short is dropped, and the search goes on behind it.
    """
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text or ""):
            value = match[group]
            if len(value) >= least:
                found.append({
                    "kind": kind, "start": match.start(), "end": match.end(), "random": looks_random(value),
                    "value_hash": hashlib.sha256(value.encode()).hexdigest(),
                })
    return sorted(found, key=lambda x: (x["start"], ORDER[x["kind"]]))


def secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
    owner_col: str = "source", many_owners: int = 3,
) -> DataFrame:
    """Find credentials and tell copied examples from live-looking ones.

    Returns one row for each document row: (``doc_id``, ``spans`` array of (kind, start,
    end, value_hash, random), ``n_copied``, ``n_live``, ``n_shared``, ``most_repositories``,
    all long). A value is copied if at least ``many_owners`` distinct owners have it,
    live-looking if one owner alone has it and it looks random, and shared if it has more
    than one owner but not many. ``most_repositories`` is that of the document's most
    widespread value. Values leave the text only as hashes. Null
    texts have no spans; null owners count as none. Ids should be distinct; rows that
    repeat an id share their counts.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
        F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"),
    )

    def make():
        return lambda rows: {k: rows[k] for k in ("doc_id", "repository", "owner")} | {"spans": map(find_spans, rows["text"])}

    found = scratch.table(map_rows(texts, make, f"doc_id long, repository string, owner string, spans array<{SPAN}>"), "spans")
    values = found.select("doc_id", "repository", "owner", F.explode("spans").alias("x")).selectExpr(
        "doc_id", "repository", "owner", "x.value_hash", "x.random"
    )
    # Distinct pairs first: a value that is everywhere is summed up before it is counted.
    ownership = (
        values.select("value_hash", "owner", "repository").distinct()
        .groupBy("value_hash", "owner").agg(F.count("repository").alias("repositories"))
        .groupBy("value_hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    per_doc = (
        values.select("doc_id", "value_hash", "random").distinct()
        .join(ownership, "value_hash")
        .groupBy("doc_id")
        .agg(
            F.count_if(F.col("owners") >= many_owners).alias("n_copied"),
            F.count_if((F.col("owners") <= 1) & F.col("random")).alias("n_live"),
            F.count_if((F.col("owners") > 1) & (F.col("owners") < many_owners)).alias("n_shared"),
            F.max("repositories").alias("most_repositories"),
        )
    )
    return found.select("doc_id", "spans").join(per_doc, "doc_id", "left").na.fill(0, ["n_copied", "n_live", "n_shared", "most_repositories"])
