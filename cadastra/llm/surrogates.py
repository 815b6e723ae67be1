"""Personal data replaced by surrogates of the same kind and form.

Detected entities get replacements drawn with a secret key: digits for digits,
letters for letters, and for names others of the same gender and script.  An
entity has one surrogate throughout the corpus, however it is written, and two
entities never share one: surrogates are drawn for all distinct entities
together, and whoever collides with another, or with an entity that exists,
draws again.  A name is known by a title or an introduction ("my name is")
before it, and is then replaced in the
same text wherever it stands as a capitalised word, so a word that is both a
name and something else may be replaced too.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles before a name, and the gender that the given name after it has (u: unknown).
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "u", "Prof": "u", "Herr": "m", "Frau": "f",
          "Monsieur": "m", "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f",
          "господин": "m", "госпожа": "f"}
# What introduces a name without a title.
INTRODUCTIONS = ["[Mm]y name is", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m['’]appelle", "[Mm]i nombre es", "[Mm]e llamo",
                 "[Мм]еня зовут"]
# Given names by script and gender.
GIVEN = {
    "latin": {"f": ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia"],
              "m": ["Adam", "David", "Erik", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Simon", "Victor"]},
    "cyrillic": {"f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
                 "m": ["Андрей", "Борис", "Иван", "Максим", "Павел", "Роман", "Юрий"]},
}
# Family names are made of syllables, more of them with every new draw.
SYLLABLES = {"latin": ["ba", "del", "far", "ga", "hol", "ka", "lin", "mer", "no", "ral", "sen", "tor", "va", "wen"],
             "cyrillic": ["ба", "вел", "гор", "ди", "кар", "ле", "мир", "но", "рад", "сов", "тар", "чен"]}

ALPHABET = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}
# Initials and particles are too few to have surrogates that no other shares.
SHARED = "^(initial|particle)_"

# Kinds of names; all names of a script share one group, in which no two have the same surrogate.
OF_NAMES = "^(given_.|family)_"

# Words between or before family names.
PARTICLES = ["af", "al", "av", "bin", "da", "das", "de", "del", "della", "dem", "den", "der", "di", "do", "dos", "du",
             "e", "el", "ibn", "la", "las", "le", "los", "ten", "ter", "van", "vom", "von", "y", "zu", "zum", "zur"]
# What may follow a name without being a part of it.
SUFFIXES = {"Jr", "II", "III", "IV"}

GAP = r"[ \xa0]+"
CAPITAL = "[^\\W\\d_" + "".join(c for c in map(chr, range(128, 0x2000)) if c.islower()) + "a-z]"
LETTER = r"[\w\u0300-\u036f]"
# A title, or an abbreviation between titles such as "med."
TITLE = rf"(?:{'|'.join(TITLES)})(?!\w)\.?"
TITLES_BEFORE = rf"{TITLE}(?:{GAP}(?:{TITLE}|(?:[a-z]{{1,6}}\. ?)+(?<! )))*"
INTRODUCTION = rf"(?:{'|'.join(INTRODUCTIONS)})"
PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)})(?:{GAP}|-)|[dl]['’])"
INITIAL = rf"{CAPITAL}(?=\.)"
NAME = rf"{CAPITAL}{LETTER}*(?:['’](?!s(?!\w)){LETTER}+)*"
# One name word with the particles before it, which isn't the title of the next person.
NAME_PART = rf"{PARTICLE}*(?!{TITLE}{GAP}{PARTICLE}*{CAPITAL})(?:{INITIAL}\.|{NAME})"
PERSON = rf"(?P<titles>(?:{INTRODUCTION}{GAP}(?:{TITLES_BEFORE}{GAP})?|{TITLES_BEFORE}{GAP})){NAME_PART}(?:(?:{GAP}|-|(?<=\.)){NAME_PART})*"
MENTION = re.compile(rf"(?<!\w){NAME}")
WORDS = re.compile(rf"(?P<initial>{INITIAL})|(?P<name>{NAME})|(?P<particle>(?:{'|'.join(PARTICLES)})(?!\w))")
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}[ .-]?\(\d{1,4}\)(?:[ .-]?\d){6,12}(?!\w)"
    r"|(?<!\w)\+\d(?:[ .-]?\d){6,14}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
    r"|(?<![\w-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])|(?<![\w.-])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    rf"|(?P<person>(?<!\w){PERSON})")
# Every text with an entity matches this, which Spark tests without Python: all numbers have three digits with at most
# one separator between neighbours, but for account numbers that are mostly letters.
FIRST_LETTERS = ["".join(sorted({t[0] for t in TITLES})), "MmIiJjМм"]  # looked at first, as few places have them
MAY_HOLD = (r"@|\p{Nd}[ .-]?\p{Nd}[ .-]?\p{Nd}|[A-Z]{2}\p{Nd}{2}"
            rf"|(?=[{FIRST_LETTERS[0]}])(?:{'|'.join(TITLES)})\.?[ \xa0]|(?=[{FIRST_LETTERS[1]}]){INTRODUCTION}[ \xa0]")


def script_of(word: str) -> str:
    return "cyrillic" if "а" <= word[:1].lower() <= "ё" else "latin"


def parts_of(kind: str, text: str, titles: str | None = None) -> list[tuple[int, int, str, str]]:
    """The parts of an entity that get surrogates: start, end, kind and normal
    form.  Ways of writing one number, address or name have one normal form."""
    if kind == "email":
        at = text.index("@")
        return [(0, at, "mailbox", text[:at].lower()), (at + 1, len(text), "domain", text[at + 1:].lower())]
    if kind != "person":
        digits = re.sub(r"\d", lambda d: str(int(d[0])), text)  # those of other scripts too
        return [(0, len(text), kind, digits if kind == "ip" else re.sub(r"[^0-9A-Z]", "", digits))]
    genders = [TITLES.get(title, "u") for title in re.findall(r"\w+", titles)]
    gender = next((g for g in genders if g != "u"), "u")
    words = list(WORDS.finditer(text, len(titles)))
    words = [w for w in words if w[0] not in SUFFIXES] or words
    # the last word, with what a hyphen joins to it, is the family name
    before_last = max(text.rfind(blank, 0, words[-1].start()) for blank in " \xa0")
    kinds = [w.lastgroup if w.lastgroup != "name" else "family" if w.start() > before_last else f"given_{gender}"
             for w in words]
    return [(w.start(), w.end(), f"{k}_{script_of(w[0])}", w[0].lower().replace("’", "'")) for k, w in zip(kinds, words)]


def entities_of(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of every part to replace in a text, in
    order.  Names found after a title are also replaced without one."""
    found = [(e.start(), e.end(), [(e.start() + start, e.start() + end, kind, normal) for start, end, kind, normal in
                                   parts_of(e.lastgroup, e[0], e["titles"])]) for e in ENTITIES.finditer(text)]
    names = {normal: kind for *_, parts in found for *_, kind, normal in parts if re.match(OF_NAMES, kind)}
    done = 0
    for start, end, parts in [*found, (len(text), len(text), [])]:
        for mention in MENTION.finditer(text, done, start) if names else ():
            normal = mention[0].lower().replace("’", "'")
            # "Webers" is of Weber, and "the Smiths" are Smith
            ending = normal not in names and normal.endswith("s")
            normal = normal[:-1] if ending else normal
            if normal in names:
                yield mention.start(), mention.end() - ending, names[normal], normal
        yield from parts
        done = end


def draw(key: str, kind: str, normal: str, attempt: int) -> str:
    """The surrogate's normal form: the same for the same key, entity and attempt."""
    random = int.from_bytes(hmac.new(key.encode(), f"{kind}:{normal}:{attempt}".encode(), hashlib.sha512).digest())

    def pick(choices):
        nonlocal random
        if random < 1 << 64:
            random = int.from_bytes(hashlib.sha512(str(random).encode()).digest())
        random, i = divmod(random, len(choices))
        return choices[i]

    if kind.startswith("initial"):
        return pick([c for c in ALPHABET[kind.split("_")[1]] if c != normal])
    if kind.startswith("particle"):
        return pick([p for p in PARTICLES if p != normal])
    if kind.startswith("given"):
        _, gender, script = kind.split("_")
        names = GIVEN[script][gender] if gender in "fm" else GIVEN[script]["f"] + GIVEN[script]["m"]
        extra = "".join(pick(SYLLABLES[script]) for _ in range(attempt // 3))  # few names: later draws lengthen them
        return pick(names).lower() + extra
    if kind.startswith("family"):
        return "".join(pick(SYLLABLES[kind.split("_")[1]]) for _ in range(3 + attempt // 2))
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "domain":
        *labels, _ = normal.split(".")
        return ".".join(["".join(pick("bcdfghklmnprstvz") if i % 2 else pick("aeiou") for i in range(
            max(4, len(x)) + attempt // 3)) for x in labels[-2:]] + ["example"])
    out = "".join(pick("0123456789") if c.isdigit() else pick("abcdefghijklmnopqrstuvwxyz") if c.islower() else
                  pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper() else c for c in normal)
    if kind == "card" and luhn(normal) == 0:
        out = out[:-1] + str(-luhn(out[:-1] + "0") % 10)
    if kind == "iban":
        out = normal[:2] + out[2:]
    return out + "x" * (attempt // 8) if kind == "mailbox" else out


def luhn(digits: str) -> int:
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10


def written_like(text: str, surrogate: str) -> str:
    """A surrogate in the form of the entity it replaces: separators of numbers and case of names."""
    if any(map(str.isdigit, text)) and re.fullmatch(r"[0-9A-Z]+", surrogate):
        characters = iter(surrogate)
        return "".join(next(characters, "") if c.isdigit() or c.isupper() else c for c in text)
    if text.isupper() and len(text) > 1:
        return surrogate.upper()
    return surrogate[:1].upper() + surrogate[1:] if text[:1].isupper() else surrogate


def group_of(kind: Column) -> Column:
    """The group of a kind, within which surrogates differ."""
    return F.regexp_replace(kind, OF_NAMES, "name_")


def settle_kinds(held: DataFrame) -> DataFrame:
    """The distinct entities of ``held`` (``kind``, ``normal``), each name with
    one kind: given or family name, and gender, as most of its rows have it.
    Titles that don't tell the gender don't count for it."""
    def n(kind: str) -> Column:
        return F.count_if(F.col("kind").startswith(kind))

    role = (F.when(n("family") > n("given"), "family").when(n("given_f") > n("given_m"), "given_f")
            .when(n("given_m") > n("given_f"), "given_m").otherwise("given_u"))
    return held.groupBy(group_of(F.col("kind")).alias("group"), "normal").agg(
        role.alias("role"), F.min("kind").alias("kind")).select("normal", F.when(
            F.col("group").startswith("name_"), F.concat("role", F.regexp_extract("group", "_.*", 0))).otherwise(
            F.col("kind")).alias("kind"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct (``kind``, ``normal``), all different
    within a ``group`` of kinds and none equal to an existing entity.  Whoever
    loses a surrogate to another draws again; each round is written to the
    checkpoint folder."""
    @F.pandas_udf("string")
    def drawn(kind: pd.Series, normal: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([draw(key, *x) for x in zip(kind, normal, attempt)], dtype=object)

    group = group_of(F.col("kind")).alias("group")
    taken = entities.select(group, F.col("normal").alias("surrogate"))
    waiting, settled, attempt = entities.select("kind", "normal"), None, 0
    while True:
        candidates = waiting.withColumn("surrogate", drawn("kind", "normal", F.lit(attempt))).checkpoint()
        # one aggregate finds who gets a surrogate, however many have drawn it
        won = (candidates.groupBy(group, "surrogate").agg(F.min(F.struct("normal", "kind")).alias("first"))
               .join(taken, ["group", "surrogate"], "left_anti").select("group", "first.*", "surrogate").checkpoint())
        settled = settled.unionByName(won) if attempt else won
        taken = taken.unionByName(won.select("group", "surrogate"))
        waiting = candidates.select("kind", "normal").join(won, ["kind", "normal"], "left_anti")
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced, and ``n_replaced`` (long).

    Null texts stay null; rows, repeated ones too, and other columns stay as
    they are, but for a column ``n_replaced``.  Texts that cannot hold an
    entity are not moved."""
    docs = docs.drop("n_replaced")
    may_hold = F.coalesce(F.col("text").rlike(MAY_HOLD), F.lit(False))
    clean = docs.filter(~may_hold).withColumn("n_replaced", F.lit(0).cast("long"))
    suspects = docs.filter(may_hold).withColumn("__text_key", F.sha2("text", 256))

    @F.pandas_udf("array<struct<kind:string,normal:string>>")
    def detect(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "normal": n} for k, n in {e[2:] for e in entities_of(t)}])

    held = (suspects.select("__text_key", F.explode(detect("text")).alias("e")).select("__text_key", "e.*")
            .distinct().checkpoint())
    entities = settle_kinds(held.filter(~F.col("kind").rlike(SHARED))).checkpoint()
    surrogates = assign_surrogates(entities, key).select("group", "normal", "surrogate")
    by_text = (held.withColumn("group", group_of(F.col("kind"))).join(surrogates, ["group", "normal"], "left")
               .groupBy("__text_key").agg(F.collect_list(F.struct("kind", "normal", "surrogate")).alias("__surrogates")))

    @F.pandas_udf("text string, n long")
    def replaced(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, known):
            pieces, done, n = [], 0, 0
            if found is not None:
                of = {(f["kind"], f["normal"]): f["surrogate"] for f in found}
                for start, end, kind, normal in entities_of(text):
                    surrogate = of[kind, normal] or draw(key, kind, normal, 0)
                    pieces += [text[done:start], written_like(text[start:end], surrogate)]
                    done, n = end, n + 1
            out.append(("".join(pieces) + text[done:], n))
        return pd.DataFrame(out, columns=["text", "n"])

    answers = suspects.join(by_text, "__text_key", "left").withColumn(
        "__new", replaced("text", "__surrogates")).drop("__text_key", "__surrogates")
    answers = answers.withColumn("text", F.col("__new.text")).withColumn("n_replaced", F.col("__new.n")).drop("__new")
    return clean.unionByName(answers)
