"""Every stage of the corpus pipeline, and all of them in a row, on documents made up here."""

import os
import random

import pytest

import corpus_pipeline
from gestura.llm import byte_bpe
from gestura.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "th", "er", "ou"], "de": ["der", "sch", "ung", "ü", "ei"]}
FOOTER = "Opening hours: Monday to Friday from 9 to 17, room 204"


def prose(lang, n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="module")
def folder(spark):
    passage = prose("en", 40, 900).replace("\n", " ")
    texts = {i: (prose(lang, 60 + i, i), lang) for i, lang in enumerate(["en", "de"] * 12)}
    texts |= {
        30: (None, None), 31: ("", None), 32: (" \n\n", None), 33: ("12 !? 34", None), 34: (texts[0][0], "en"), 35: (texts[1][0] + " sch", "de"),
        36: (prose("en", 80, 36) + "\n" + passage, "en"), 37: (prose("de", 20_000, 37), "de"), 38: (texts[2][0] + f"\n{FOOTER}", "en"),
        39: (prose("en", 90, 39) + "\n" + FOOTER.replace("9", "8"), None),
    }
    path = work_dir(spark, "pipeline-test")
    rows = [(i, t, lang, None if i % 3 else "s", len(t or "")) for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b", passage), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = texts_of(docs)
    stages = dict(corpus_pipeline.STAGES)
    left = {name: stages[name](spark, docs, folder) for name in ("language", "lines", "near_duplicates", "decontamination")}
    assert all(x.schema.names == docs.schema.names for x in left.values())
    after = {name: texts_of(x) for name, x in left.items()}
    assert before.keys() - after["language"].keys() == {30, 31, 32, 33}
    assert before.keys() - after["near_duplicates"].keys() == {34, 35, 38}
    assert before.keys() - after["decontamination"].keys() == {36}
    assert 34 not in after["lines"] and after["lines"][38] == FOOTER and FOOTER.replace("9", "8") not in after["lines"][39]
    assert after["lines"][30] is None and after["lines"][5] == before[5]


def test_all_stages_in_a_row(spark, folder):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(24)) <= got.keys() and not got.keys() & {30, 31, 32, 33, 34, 36}
    before = texts_of(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = byte_bpe.encoder(ranks, byte_bpe.PATTERN)
    assert all(len(r.ids) == 4 * r.n_tokens for r in got.values())
    assert got[37].n_tokens == len(plain.encode_ordinary(before[37])) and got[37].n_bytes == len(before[37].encode())
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
