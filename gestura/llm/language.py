"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, by the forward algorithm, so
no single segmentation is trusted. Piece probabilities are fitted by expectation
maximisation on word counts.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, map_rows, regrouped, small_batches

#: Runs of letters.
WORD = re.compile(r"[^\W\d_]+")
#: Probability of a character that no piece covers.
UNKNOWN = 1e-7
#: Base of the polynomial hash of strings.
HASH_BASE = 0x9E3779B97F4A7C15
UNDETERMINED = "und"
#: Bytes of text whose words are scored together.
BATCH_BYTES = 2 << 20


def vocabulary(rank_file: bytes) -> set[str]:
    """Lower-case pieces of letters from a byte-level BPE rank file; a space marks a word's start."""
    pieces = set()
    for line in rank_file.splitlines():
        text = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").lower() if line.strip() else ""
        if text.strip(" ").isalpha() and " " not in text[1:]:
            pieces.add(text)
    return pieces


def spans_of(word: str, pieces, longest: int) -> list[tuple[int, int, str]]:
    """(start, end, piece) of every piece in a word; a character without one stands for itself.

    No piece has more than ``longest`` characters."""
    found = []
    for start in range(len(word)):
        ends = [end for end in range(start + 1, min(len(word), start + longest) + 1) if word[start:end] in pieces]
        if start + 1 not in ends:
            found.append((start, start + 1, ""))
        found += [(start, end, word[start:end]) for end in ends]
    return found


class WordScorer:
    """Scores many words at once: the forward algorithm goes along all of them in step."""

    def __init__(self, pieces: dict[str, tuple[float, ...]], languages: int):
        hashes = np.array([self.hash_of(x) for x in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.languages = hashes[order], languages
        self.longest = max(map(len, pieces), default=1)
        self.probability = np.array(list(pieces.values())).reshape(-1, languages)[order]
        # Most strings are no piece; the first bits of their hash tell it without a search.
        self.taken = np.zeros(1 << 20, bool)
        self.taken[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def hash_of(text: str) -> int:
        value = 0
        for char in text:
            value = (value * HASH_BASE + ord(char) + 1) % 2**64
        return value

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the rows of those pieces."""
        maybe = np.flatnonzero(self.taken[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        found = self.hashes[at] == hashes[maybe]
        return maybe[found], at[found]

    def scores(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in each language, summed over its segmentations."""
        out = np.zeros((len(words), self.languages))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):  # words of similar length go together, so little is padding
            longest = max(16, int(lengths[order[start]] * 1.25))
            end = min(np.searchsorted(lengths[order], longest, "right"), start + max(1, 60_000 // longest))
            some = order[start:end]
            out[some] = self._forward([words[i] for i in some], lengths[some])
            start = end
        return out

    def _forward(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        width = int(lengths[-1])
        codes = np.array(words, f"U{max(1, width)}").view(np.uint32).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
        total, logs = np.zeros((width + 1, len(words), self.languages)), np.zeros(len(words))
        total[0] = 1.0
        ended = np.zeros((len(words), self.languages))
        hashes: list[np.ndarray] = []  # of the strings of 1, 2, ... characters that end here
        for at in range(width):
            hashes = [codes[at], *(h * np.uint64(HASH_BASE) + codes[at] for h in hashes[: self.longest - 1])]
            total[at + 1] = total[at] * UNKNOWN
            for size, (rows, pieces) in enumerate(map(self.look_up, hashes), 1):
                reached = total[at + 1 - size, rows] * self.probability[pieces]
                total[at + 1, rows] = reached if size == 1 else total[at + 1, rows] + reached
            if at % 8 == 7:  # keep long words from vanishing
                recent = total[max(0, at + 2 - self.longest) : at + 2]
                top = recent.max(axis=(0, 2))
                recent /= top[:, None]
                logs += np.log(top)
            done = lengths == at + 1
            ended[done] = np.log(np.maximum(total[at + 1, done], 1e-300)) + logs[done, None]
        return ended


def expected_pieces(word: str, probability: dict[str, float], longest: int) -> dict[str, float]:
    """How often each piece occurs in a word on average, over its segmentations."""
    spans = spans_of(word, probability, longest)
    ahead, behind = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
    weight = [probability[piece] if piece else UNKNOWN for _, _, piece in spans]
    for (start, end, _), p in zip(spans, weight, strict=True):
        ahead[end] += ahead[start] * p
    for (start, end, _), p in zip(reversed(spans), reversed(weight), strict=True):
        behind[start] += behind[end] * p
    found: Counter = Counter()
    if ahead[-1] > 0:
        for (start, end, piece), p in zip(spans, weight, strict=True):
            if piece:
                found[piece] += ahead[start] * p * behind[end] / ahead[-1]
    return found


def words_of(text: str | None, size: int) -> Iterator[str]:
    """The words of a text, each after a space, in parts of at most ``size`` characters."""
    for word in WORD.findall(text.lower()) if text else ():
        word = " " + word
        yield from (word[i : i + size] for i in range(0, len(word), size))


def fit(
    docs: DataFrame, rank_file: bytes, text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 1_500, rounds: int = 3, part_chars: int = 40,
) -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """Learn (languages, piece probabilities by language) from labelled texts.

    Rows without a text or language are not used. Of a language with more than
    ``docs_per_language`` texts about as many are used, chosen by a hash of the text;
    words beyond ``part_chars`` characters are learned in parts. The model's size is that of the
    vocabulary, whatever the corpus.
    """
    pieces = vocabulary(rank_file)
    longest = max(map(len, pieces), default=1)
    scratch = Scratch(docs.sparkSession, "language-model")
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    sizes = known.groupBy("lang").count()
    share = F.lit(docs_per_language) / F.col("count")
    chosen = known.join(F.broadcast(sizes), "lang").filter(F.expr("pmod(xxhash64(text), 1000000)") < 1_000_000 * share)

    def split():
        def count(rows):
            found = Counter((lang, word) for lang, text in zip(rows["lang"], rows["text"], strict=True) for word in words_of(text, part_chars))
            return {"lang": [k[0] for k in found], "word": [k[1] for k in found], "n": found.values()}

        return count

    counted = map_rows(chosen.select("lang", "text"), split, "lang string, word string, n long")
    words = scratch.table(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    model = {lang: dict.fromkeys(pieces, 1 / max(1, len(pieces))) for lang in languages}
    for _ in range(rounds):

        def expect(model=model):
            def count(rows):
                found: Counter = Counter()
                for lang, word, n in zip(rows["lang"], rows["word"], rows["n"], strict=True):
                    for piece, times in expected_pieces(word, model[lang], longest).items():
                        found[lang, piece] += n * times
                return {"lang": [k[0] for k in found], "piece": [k[1] for k in found], "n": found.values()}

            return count

        expected = map_rows(words.repartition("word"), expect, "lang string, piece string, n double", rows=20_000)
        totals: dict[str, dict[str, float]] = {lang: {} for lang in languages}
        for row in expected.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():  # at most languages x vocabulary
            totals[row.lang][row.piece] = row.n
        for lang, found in totals.items():
            whole = sum(found.values()) + 0.01 * len(pieces)
            model[lang] = {piece: (found.get(piece, 0.0) + 0.01) / whole for piece in pieces}
    scratch.drop("words")
    return languages, {piece: tuple(model[lang][piece] for lang in languages) for piece in pieces}


def text_sums(scores: np.ndarray, codes: np.ndarray, starts: np.ndarray, at_once: int = 100) -> np.ndarray:
    """The scores of each text's words, summed for ``at_once`` texts at a time.

    ``codes`` has the row of ``scores`` for each word, ``starts`` where each text's words begin."""
    total = np.empty((len(starts), scores.shape[1]))
    for i in range(0, len(starts), at_once):
        own = starts[i : i + at_once]
        end = starts[i + at_once] if i + at_once < len(starts) else len(codes)
        total[i : i + at_once] = np.add.reduceat(scores[codes[own[0] : end]], own - own[0])
    return total


def predict(docs: DataFrame, model: tuple[list[str], dict[str, tuple[float, ...]]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of whole texts.

    Returns one row for each document row: (``doc_id``, ``lang_pred`` string, ``score``
    double), the most probable language and its probability among the learned ones. A
    text that is null or has no letter, or any text if no language was learned, gets
    ``und`` and 0. Of equally probable languages the first by name is taken.
    """
    languages, pieces = model

    def judged(rows: pa.RecordBatch, scorer: WordScorer) -> pa.RecordBatch:
        texts = pc.utf8_lower(pc.fill_null(rows.column(1).cast(pa.large_string()), ""))
        words = pc.split_pattern_regex(texts, r"[^\p{L}]+")
        coded = words.flatten().dictionary_encode()
        table = coded.dictionary.to_pylist()
        known = np.array([bool(x) for x in table])
        scores = scorer.scores([" " + x if x else "" for x in table])
        codes, starts = coded.indices.to_numpy(), words.offsets.to_numpy()[:-1]
        total = text_sums(scores, codes, starts)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best, lettered = odds.argmax(axis=1), np.logical_or.reduceat(known[codes], starts)
        return pa.RecordBatch.from_arrays([
            rows.column(0),
            pa.array([languages[i] if good else UNDETERMINED for i, good in zip(best, lettered, strict=True)]),
            pa.array(np.where(lettered, odds.max(axis=1) / odds.sum(axis=1), 0.0)),
        ], names=["doc_id", "lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WordScorer(pieces, len(languages))
        # The words of a batch are let go before the next one is gathered.
        yield from (judged(rows, scorer) for rows in regrouped(batches, BATCH_BYTES))

    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if not languages:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: Column) -> Column:
    """Whether a row belongs to the quarter that no model learns from."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2
