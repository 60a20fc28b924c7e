"""Replacement of personal data by keyed surrogates of the same type.

A value's surrogate comes from a secret key and the value alone, so the same value gets
the same surrogate in every document. Surrogates keep the format: digits stay digits,
separators stay, card numbers stay valid, names keep their script, gender and number of
words. All values of the corpus are checked for collisions, and values whose surrogate
is taken or is itself someone's real value are keyed again, at last with a longer one. Where a text names a person
again without a title or by one name only, that part of the surrogate stands there.
"""

from __future__ import annotations

import hashlib
import hmac
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestura.llm.shared import Scratch, map_rows, small_side

#: Titles before a name and the gender they tell.
TITLES = {
    "male": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "any": ["Dr", "Prof"],
}
#: Given names by script and gender.
GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Tom", "Victor", "Walter"],
    ("latin", "female"): ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Hanna", "Ida", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Sofia", "Vera"],
    ("latin", "any"): ["Alex", "Andrea", "Charlie", "Dominique", "Kim", "Noa", "Robin", "Sam"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Николай", "Павел", "Роман"],
    ("cyrillic", "female"): ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "any"): ["Женя", "Саша", "Валя", "Слава"],
}
#: Syllables of family names by script.
SYLLABLES = {
    "latin": ["ba", "der", "fen", "gar", "hol", "kam", "lin", "mor", "nel", "pra", "ros", "sten", "tal", "ven", "wil", "zan"],
    "cyrillic": ["ба", "вер", "гор", "дан", "зим", "кол", "лен", "мор", "нев", "пол", "рож", "сов", "тар", "фед", "чер", "шил"],
}

_ANY_TITLE = "|".join(sorted((t for titles in TITLES.values() for t in titles), key=len, reverse=True))
#: A word of a name, without the ending of a possessive.
_NAME = r"(?:\p{Lu}\p{L}*(?:['’-](?!s(?!\p{L}))\p{L}+)*(?<=..)|\p{Lo}[\p{Lo}\p{M}]*)"
#: Kinds of personal data in order of precedence; of overlapping matches the first kind's stays.
PATTERNS = {
    "email": regex.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    "card": regex.compile(r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]\d|\d)"),
    "phone": regex.compile(
        # The first look ahead spares most characters the rest.
        r"(?=[+(\d])(?:(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
        # National forms: area code in brackets, three groups of 3, 3 and 4 digits, a leading 0.
        r"|(?<![\w+.,/-])(?:(?:[018][ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
        r"|(?:1[ .-])?[2-9]\d\d(?P<gap>[ .-])\d{3}(?P=gap)\d{4}"
        r"|(?<!\b\d{1,3}[ ])(?!\d\d[ .-]\d\d[ .-]\d{4}(?!\d))0\d{1,4}(?:/\d{2,8}(?:[ -]?\d{2,8})*|(?P<sep>[ .-])\d{2,8}(?:(?P=sep)\d{2,8})*)"
        r"|0[1-9]\d{8,9})(?![.,/-]?\d))"
    ),
    "ip": regex.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "person": regex.compile(rf"(?<!\w)(?:(?P<title>{_ANY_TITLE})\.?[ ])++(?P<name>{_NAME}(?:[ ]{_NAME}){{0,2}})"),
}


#: Ways to write a card number, by which it is found beside other digits.
CARD_FORMS = [
    regex.compile(rf"(?<![\d.])(?:{form})(?!\.?\d)")
    for form in (r"\d{4}(?:[ -]\d{4}){3}", r"\d{13,19}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}", r"\d{4}(?:[ -]\d{3}){3}", r"\d{6}[ -]\d{13}")
]


def luhn_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = [int(c) * 2 if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits))]
    return str(-sum(x - 9 if x > 9 else x for x in doubled) % 10)


def find_cards(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of digit runs with a valid last digit; some may overlap.

    Runs in a usual form of card numbers come first, so that a security code or date
    behind a number is not taken for a part of it.
    """

    def valid(value: str) -> bool:
        digits = "".join(filter(str.isdigit, value))
        return luhn_digit(digits[:-1]) == digits[-1]

    if not PATTERNS["card"].search(text):
        return []
    matches = [m for form in CARD_FORMS for m in form.finditer(text, overlapped=True)]
    # Card numbers start with 2 to 6; a year before one may otherwise make a valid run with it.
    matches.sort(key=lambda m: not regex.match(r"2[2-7]|[3-6]", m[0]))
    return [("card", *m.span(), m[0]) for m in [*matches, *PATTERNS["card"].finditer(text)] if valid(m[0])]


def title_gender(titles: list[str]) -> str:
    """The gender that the titles before a name tell, or "any"."""
    told = {g for g in ("male", "female") for t in titles if t in TITLES[g]}
    return told.pop() if len(told) == 1 else "any"


def find_people(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, full name) of people with a title, and of all that names them again.

    A single name stands for the person who was last called by a longer name with it,
    if the titles don't tell different genders.
    """
    titled = [(title_gender(m.captures("title")), *m.span("name"), m["name"]) for m in PATTERNS["person"].finditer(text)]
    if not titled:
        return []
    owners: dict[str, list[tuple[int, str, str]]] = {}
    for gender, start, _, name in titled:
        for word in {name, *name.split(" ")} if " " in name else ():
            owners.setdefault(word, []).append((start, gender, name))

    def full_name(word: str, at: int, gender: str) -> tuple[str, str]:
        fitting = [x for x in owners.get(word, ()) if "any" in (gender, x[1]) or gender == x[1]]
        before = [x for x in fitting if x[0] <= at]
        return (before[-1] if before else fitting[0])[1:] if fitting else (gender, word)

    found = []
    for gender, start, end, name in titled:
        told, full = (gender, name) if " " in name else full_name(name, start, gender)
        found.append((f"person:{told}", start, end, full))
    known = sorted({*owners, *(x[3] for x in titled)}, key=len, reverse=True)
    again = regex.compile(r"(?<![\w@])(?:\L<known>)(?!['’]?(?!s(?!\w))\w)", known=known)
    starts = {x[1] for x in found}
    for match in again.finditer(text):
        if match.start() not in starts:
            gender, full = full_name(match[0], match.start(), "any")
            found.append((f"person:{gender}", *match.span(), full))
    return found


def find_entities(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the personal data in a text, by start, without overlaps.

    Digit runs count as cards only with a valid last digit, and as phone numbers without
    a country code only with nine digits or more. A person's kind carries the
    gender that the title tells, the span is the name without the title, and the value
    is the full name, also where the text has only a part of it.
    """
    found: list[tuple[str, int, int, str]] = []
    taken: set[int] = set()
    for kind, pattern in PATTERNS.items():
        find = {"card": find_cards, "person": find_people}.get(kind)
        matches = find(text or "") if find else [(kind, *m.span(), m[0]) for m in pattern.finditer(text or "")]
        for named, start, end, value in matches:
            if kind == "phone" and value[0] != "+" and sum(map(str.isdigit, value)) < 9:
                continue
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                found.append((named, start, end, value))
    return sorted(found, key=lambda x: x[1])


def named_part(mention: str, name: str, new: str) -> str:
    """The words of a name's surrogate that stand where ``mention`` has them in the name."""
    words = name.split(" ")
    return new if mention == name or mention not in words else new.split(" ")[words.index(mention)]


def other_letter(char: str, draw: Callable[[int], int]) -> str:
    """A letter of the same kind from the same part of the same script; other characters stay."""
    kind, start = unicodedata.category(char), ord(char) & ~63
    if kind[0] != "L":
        return char
    letters = [c for c in map(chr, range(start, start + 64)) if unicodedata.category(c) == kind]
    return letters[draw(len(letters))]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value; another one for each attempt.

    A person's gender only chooses the list of given names. From the fourth attempt on
    each is one character longer (or one syllable, or one part of an address), as the
    values of that format may all be taken.
    """
    longer = max(0, attempt - 3)
    same = value.lower() if kind == "email" else value
    seed = hmac.new(key, f"{kind.partition(':')[0]}\0{same}\0{attempt}".encode(), hashlib.sha256).digest()
    number = int.from_bytes(hashlib.shake_256(seed).digest(16 + 2 * len(value)))

    def draw(n: int) -> int:
        nonlocal number
        number, got = divmod(number, n)
        return got

    if kind.startswith("person"):
        script = next((x for x in SYLLABLES if regex.search(rf"\p{{{x}}}", value)), None)
        if not script:
            return "".join(other_letter(c, draw) for c in value + value[-1] * longer)
        parts = value.split(" ")
        names = GIVEN[script, kind.split(":")[1]]
        given = [names[draw(len(names))] for _ in parts[1:]]
        return " ".join([*given, "".join(SYLLABLES[script][draw(16)] for _ in range(5 + longer)).capitalize()])
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4 + longer))
    if kind == "email":
        local, _, host = same.partition("@")
        swap = lambda c: "abcdefghijklmnopqrstuvwxyz"[draw(26)] if c.isalpha() else str(draw(10)) if c.isdigit() else c
        return "".join(map(swap, local + "a" * longer)) + "@" + "".join(map(swap, host.rpartition(".")[0].replace(".", "-"))) + ".example"
    country = regex.match(r"\+\d{1,3}|\D*\d", value).end() if kind == "phone" else 0
    out = value[:country] + "".join(str(draw(10)) if c.isdigit() else c for c in value[country:] + "0" * longer)
    return out[:-1] + luhn_digit("".join(filter(str.isdigit, out[:-1]))) if kind == "card" else out


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace emails, cards, phone numbers, IP addresses and names in whole texts.

    People are found by a title, and then wherever the same text names them again.

    Returns one row for each document row with an id: (``doc_id``, ``text``,
    ``replaced`` array of (kind, start, end) in the new text). Equal values have equal
    surrogates everywhere, different values different ones, and no surrogate is a value
    found in the corpus. Null texts stay null; other columns are ignored. Whoever has
    ``key`` can tell which surrogate belongs to a known value; nobody else can.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")

    def find():
        def run(rows):
            found = [(i, k, v.lower() if k == "email" else v) for i, text in zip(rows["doc_id"], rows["text"], strict=True) for k, _, _, v in find_entities(text)]
            return {"doc_id": [x[0] for x in found], "kind": [x[1] for x in found], "value": [x[2] for x in found]}

        return run

    def assign():
        def run(rows):
            made = [surrogate(key, *x) for x in zip(rows["kind"], rows["value"], rows["attempt"], strict=True)]
            return rows | {"surrogate": made}

        return run

    assigned = lambda df: map_rows(df, assign, "kind string, value string, attempt int, surrogate string")
    mentions = scratch.table(map_rows(texts, find, "doc_id long, kind string, value string").distinct(), "mentions")
    # All titles that a name has in the corpus tell its gender together.
    plain_kind = F.split("kind", ":")[0].alias("plain_kind")
    told = F.when(F.col("kind") != "person:any", F.col("kind"))
    values = scratch.table(
        mentions.groupBy(plain_kind, "value").agg(F.min(told).alias("low"), F.max(told).alias("high"))
        .select(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("person:any").alias("kind"), "value"),
        "values",
    )
    now = scratch.table(assigned(values.withColumn("attempt", F.lit(0))), "assigned-0")
    step = 0
    while True:
        firsts = now.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"), F.count("*").alias("n")).filter("n > 1")
        shared = now.join(firsts.select("surrogate", "owner"), "surrogate").filter("struct(kind, value) != owner")
        real = now.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi")
        clashes = scratch.table(shared.select("kind", "value", "attempt").unionByName(real.select("kind", "value", "attempt")).distinct(), f"clashes-{step}")
        if clashes.isEmpty():
            break
        kept = now.join(clashes.select("kind", "value"), ["kind", "value"], "left_anti")
        again = assigned(clashes.withColumn("attempt", F.col("attempt") + 1))
        step += 1
        now = scratch.table(kept.select(*again.columns).unionByName(again), f"assigned-{step}")

    # Only names and values that were keyed again need to travel to their documents.
    again = now.filter("attempt > 0 or kind in ('person:male', 'person:female')").select(plain_kind, "value", "kind", "attempt")
    per_doc = scratch.result(
        mentions.select("doc_id", plain_kind, "value", F.col("kind").alias("own_kind"))
        .join(small_side(again), ["plain_kind", "value"])
        .filter("attempt > 0 or kind != own_kind")
        .groupBy("doc_id").agg(F.collect_set(F.struct("plain_kind", "value", "kind", "attempt")).alias("again"))
    )

    def replace():
        def one(text, again):
            assigned = {(x["plain_kind"], x["value"]): (x["kind"], x["attempt"]) for x in again or ()}
            parts, at, size, spans = [], 0, 0, []
            for kind, start, end, value in find_entities(text):
                same = value.lower() if kind == "email" else value
                kind, attempt = assigned.get((kind.partition(":")[0], same), (kind, 0))
                new = surrogate(key, kind, value, attempt)
                if kind.startswith("person"):
                    new = named_part(text[start:end], value, new)
                parts += [text[at:start], new]
                size += start - at + len(new)
                spans.append({"kind": kind, "start": size - len(new), "end": size})
                at = end
            return (text if text is None else "".join(parts) + text[at:]), spans

        def run(rows):
            done = [one(*x) for x in zip(rows["text"], rows["again"], strict=True)]
            return {"doc_id": rows["doc_id"], "text": [x[0] for x in done], "replaced": [x[1] for x in done]}

        return run

    joined = texts.join(small_side(per_doc, 100_000), "doc_id", "left")
    return map_rows(joined, replace, "doc_id long, text string, replaced array<struct<kind:string,start:int,end:int>>")
