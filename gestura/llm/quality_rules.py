"""Quality rules for texts: a table of thresholds, compiled into one Spark projection.

All measures are built-in Spark functions over one row, so texts are neither shuffled nor
sent to Python workers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, for patterns and for trimming.
SPACE, SPACES = r"[\x20\x09-\x0D]+", " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with be by as this are at from "
    "der die und in den von zu das mit sich auf des für ist nicht im dem ein eine als "
    "de la le et les des en un du une que pour est qui par dans sur pas au avec "
    "el y los se del las por no con su para es al lo"
).split()

#: Least and most that a text may have of each measure; None is no limit. Words of a text
#: without spaces are long, so such languages need a table of their own.
RULES: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2, 15),
    "symbols_per_word": (None, 0.25),
    "marks_per_word": (None, 0.5),
    "stop_word_share": (0.05, 0.8),
    "repeated_line_share": (None, 0.3),
    "repeated_word_share": (None, 0.3),
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def chars_in(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words that the text has twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def marked(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted; the words decide where hashes are equal.
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), words[i].alias("a"), words[i + 1].alias("b"), words[i + 2].alias("c"), i.alias("i"))))
        same = lambda x, y: (x["h"] == y["h"]) & (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])
        again = bound(
            windows,
            lambda all_: F.filter(
                all_, lambda x, k: ((k > 0) & same(x, F.get(all_, k - 1))) | ((k < F.size(all_) - 1) & same(x, F.get(all_, k + 1)))
            ),
        )
        # Windows overlap: each adds the words behind the one before it.
        zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda sum_, i: F.struct(i.alias("last"), (sum_["n"] + F.least(F.lit(3), i - sum_["last"])).alias("n"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["i"])), zero, step, lambda sum_: sum_["n"])

    # Without equal hashes there are no equal windows, as in most texts.
    found = bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), marked(h)).otherwise(0))
    return F.when(F.size(words) > 3, found).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text that is not null: words, their characters, symbols, lines, repetitions."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return {
        "of_words": bound(words, lambda w: F.struct(
            F.size(w).alias("n"), repeated_words(w).alias("repeated"), F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop")
        )),
        "of_lines": bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": chars_in(text, SYMBOLS),
        "n_marks": chars_in(text, "!?"),
    }


def failed_rules(values: Mapping[str, Column], rules: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """Names of the rules that a text breaks, in the order of the table."""
    broken = []
    for name, (least, most) in rules.items():
        outside = F.lit(False)
        if least is not None:
            outside |= values[name] < least
        if most is not None:
            outside |= values[name] > most
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge_quality(
    docs: DataFrame, rules: Mapping[str, tuple[float | None, float | None]] = RULES, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measure whole texts and tell which are fit for training.

    Returns one row for each document row: (``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` long, ``base_failed``, ``failed``
    array<string>, ``kept``). ``n_dup_lines`` are lines equal to an earlier one,
    ``n_repeat_words`` words in three-word windows that the text has more than once. A text
    fails the base with fewer than ``min_words`` words or if more than half of them are
    repeated; ``failed`` names the ``rules`` it breaks. It is kept if it does neither. Null
    texts have no words, break no rule and fail the base. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.select("doc_id", *(value.alias(name) for name, value in measures(F.col("text")).items()))
    n_words, n_lines = F.nullif("of_words.n", F.lit(0)), F.nullif("of_lines.n", F.lit(0))
    values = {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "marks_per_word": F.col("n_marks") / n_words,
        "stop_word_share": F.col("of_words.stop") / n_words,
        "repeated_line_share": F.col("of_lines.repeated") / n_lines,
        "repeated_word_share": F.col("of_words.repeated") / n_words,
    }
    counted = found.select(
        "doc_id",
        F.col("of_words.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("of_lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("of_words.repeated").cast("long").alias("n_repeat_words"),
        failed_rules(values, rules).alias("failed"),
    )
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "failed", (~base_failed & (F.size("failed") == 0)).alias("kept"),
    )
