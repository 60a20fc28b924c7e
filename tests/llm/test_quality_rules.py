"""Quality measures against plain counts, on small texts made up here."""

import re
from collections import Counter

import pytest

from gestura.llm.quality_rules import RULES, judge_quality

SENTENCE = "the cat of the house is in a box and it was on the mat with"
TEXTS = [
    None, "", " \t\n", "a", "a b", "a b c", "x y z x y z", "a a a a", "one\r\none\r\n\n \n \none\r\nONE\r", "#*$% &|<> é# 日本語 𝒳𝒳",
    " x \x1cy\x0bz", " ".join(f"{SENTENCE} {i}{i % 7}" for i in range(30)), "und " * 5000, " ".join(f"the w{i} of" for i in range(60)),
    " ".join(f"the w{i}### of$$$" for i in range(60)), " ".join(f"the w{i} of" for i in range(60)),
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def docs(spark):
    # Columns of the table may be named like measures.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string, kept int").repartition(3)


def test_measures_equal_plain_counts(docs):
    assert {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs).collect()} == dict(enumerate(map(plain, TEXTS)))


def test_rules_decide_what_the_base_keeps(docs):
    got = {r.doc_id: (r.kept, r.failed) for r in judge_quality(docs).collect()}
    clean, symbols = len(TEXTS) - 1, len(TEXTS) - 2
    assert got[clean] == (True, []) and got[symbols] == (False, ["symbols_per_word"]) and not any(got[i][0] for i in range(11))
    assert {r.doc_id for r in judge_quality(docs, rules={}).filter("kept").collect()} == {i for i, t in enumerate(TEXTS) if not plain(t)[-1]}
    assert judge_quality(docs, rules=RULES | {"mean_word_chars": (5, None)}).filter(f"doc_id = {clean}").first().failed == ["mean_word_chars"]


def test_no_python_workers_and_no_shuffle(docs):
    plan = judge_quality(docs.coalesce(1))._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Python|Arrow|Aggregate |Join", plan)


def test_empty_table(docs):
    assert judge_quality(docs.limit(0)).count() == 0
