"""Texts cut at line ends, against a plain version and back again."""

import hashlib
import re

import numpy as np
import pytest

from gestura.llm import fill_in_middle as fim

TEXTS = [
    None, "", "\n", "one line", "a\nb", "a\nb\n", "\n\n\n\n", "é\r\n日本語\n𝒳", "has <P> in it\nx", "<S", "ends in <\nP>x\n>", "a\n" * 9000,
    "x" * 70_000 + "\n" + "\n" * 70_000 + "long line " * 9000 + "\nend",
]


def plain(doc_id, text, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, digest = len(units), hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    return (n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else (n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_texts_are_cut_as_plainly_and_restored(spark):
    rows = [(i + 100 * k, t, "x") for k in range(6) for i, t in enumerate(TEXTS)] + [(3, "one line", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(4)
    got = fim.fill_in_middle(docs).withColumn("restored", fim.restored_text()).collect()
    assert sorted((r.doc_id, r.n, r.form, r.prefix_chars or -1, r.output) for r in got) == sorted(
        (i, n, form, a or -1, out) for i, t, _ in rows for n, form, a, _, out in [plain(i, t)]
    )
    assert all(r.middle_chars == plain(r.doc_id, dict((i, t) for i, t, _ in rows)[r.doc_id])[3] for r in got)
    assert sorted((r.doc_id, r.restored) for r in got) == sorted((i, t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_changed_texts(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'a\nb\nc' text")
    assert 500 < fim.fill_in_middle(docs, percent=30).filter("form != 'plain'").count() < 700
    assert fim.fill_in_middle(docs, suffix_first=0).filter("form != 'psm'").count() == 0


@pytest.mark.parametrize("members, kind", [
    ([5], fim.ArrayContainer), ([0, 9, 65_535], fim.ArrayContainer), (range(3, 60_000), fim.RunContainer), (range(0, 65_536, 2), fim.BitmapContainer),
    ([*range(100), 200, 4000], fim.RunContainer),
])
def test_containers_select_their_members(members, kind):
    members = np.array(members)
    box = fim.container(members)
    assert type(box) is kind
    assert [box.select(k) for k in range(0, len(members), 7)] == members[::7].tolist()


def test_boundary_set_spans_containers():
    rng = np.random.default_rng(1)
    offsets = np.unique(np.concatenate([rng.integers(0, 400_000, 300), np.arange(70_000, 150_000), rng.integers(200_000, 262_000, 50_000)]))
    found = fim.BoundarySet(offsets)
    assert len(found) == len(offsets) and len({type(x) for x in found.containers}) == 3
    at = [0, len(offsets) - 1, *rng.integers(0, len(offsets), 500).tolist()]
    assert [found.select(k) for k in at] == offsets[at].tolist()
    assert len(fim.BoundarySet(np.empty(0, np.int64))) == 0
