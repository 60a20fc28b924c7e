"""Fill-in-the-middle training texts: a span of lines moves behind the text around it.

A text may be cut at the end of any line. The offsets of these ends are kept in a
compressed set that finds its k-th member fast: members are grouped by their upper bits
into containers, each a sorted array, a bitmap or a list of runs, whichever is smallest.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import map_rows

#: Marks before the three pieces of a text. A text that has one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER_BITS = 16


class ArrayContainer:
    """Sorted members, two bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """One bit for each possible member, with the members counted before each 64."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right"))
        left = k - int(self.before[word - 1]) if word else k
        bits = np.unpackbits(self.words[8 * word : 8 * word + 8], bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[left])


class RunContainer:
    """First members of runs without gaps, with the members counted before each run."""

    def __init__(self, members: np.ndarray, starts: np.ndarray):
        self.firsts, self.before = members[starts].astype(np.uint16), starts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.firsts[run]) + k - int(self.before[run])


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted members below 65,536."""
    starts = np.flatnonzero(np.diff(members, prepend=-2) != 1)
    sizes = {RunContainer: 4 * len(starts), ArrayContainer: 2 * len(members), BitmapContainer: 1 << CONTAINER_BITS - 3}
    kind = min(sizes, key=sizes.get)
    return RunContainer(members, starts) if kind is RunContainer else kind(members)


class BoundarySet:
    """A set of offsets that finds its k-th smallest member."""

    def __init__(self, offsets: np.ndarray):
        """``offsets`` ascend and are distinct."""
        upper = offsets >> CONTAINER_BITS
        cuts = np.flatnonzero(np.diff(upper, prepend=-1))
        self.keys = upper[cuts].tolist()
        self.containers = [container(x) for x in np.split(offsets & ((1 << CONTAINER_BITS) - 1), cuts[1:])] if len(offsets) else []
        self.before = np.append(cuts, len(offsets))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The member with ``k`` smaller ones."""
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return (self.keys[at] << CONTAINER_BITS) + self.containers[at].select(k - int(self.before[at]))


def line_ends(text: str) -> BoundarySet:
    """Offsets behind each line of a text, in code points; the last line may lack its line feed."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(codes == 10) + 1
    return BoundarySet(np.append(ends, len(codes)) if len(codes) and codes[-1] != 10 else ends)


def rearrange(text: str | None, doc_id: int | None, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, length of the prefix, length of the middle, new text) of one document."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = line_ends(text)
    n = len(ends)
    if not text or chance % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends.select(k - 1) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move a random span of lines of each text to its end.

    Returns one row for each document row: (``doc_id``, ``n`` long lines, ``form``,
    ``prefix_chars``, ``middle_chars`` long, ``output``). Of 100 texts about ``percent`` are
    changed, and ``suffix_first`` of those begin with the suffix (form ``spm``), the others
    with the prefix (``psm``). Empty texts and those that hold a mark stay ``plain``, with null
    lengths; null texts count as empty. The choice depends on ``seed`` and id alone, so rows
    that repeat an id are cut alike; a null id is a seed like any other. Other columns are
    ignored.
    """

    def make():
        def run(rows):
            done = [rearrange(*x, seed, percent, suffix_first) for x in zip(rows["text"], rows["doc_id"], strict=True)]
            names = ("n", "form", "prefix_chars", "middle_chars", "output")
            return {"doc_id": rows["doc_id"]} | {name: [x[i] for x in done] for i, name in enumerate(names)}

        return run

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(texts, make, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", rows=250)


def restored_text(output: str = "output", form: str = "form"):
    """Column expression for the text that an output was made from."""
    # The first piece is the empty one before the first mark.
    pieces = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = F.concat(pieces[1], pieces[3], pieces[2]), F.concat(pieces[2], pieces[3], pieces[1])
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)
