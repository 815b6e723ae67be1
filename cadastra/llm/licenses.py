"""Licences named or quoted in texts, by a positional index of rare words.

Templates are short notices and the openings of licence texts.  A template's
anchors are its words with the highest inverse document frequency over the
corpus.  Where a text holds anchors, their postings vote for the place at
which the template would begin; a place with enough votes is accepted when the
template's key phrases stand exactly where they belong.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence wherever their words follow each other, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Template(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]  # must stand in the text where the template has them


# Wording of public licence notices.
TEMPLATES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("public license version 3",)),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", ("public license version 2",)),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", ("permission is hereby granted", "obtaining a copy")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", ("with or without fee is hereby granted",)),
    Template("apache-2.0", "apache license version 2 0 january 2004", ("apache license version 2 0 january 2004",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", ("source and binary forms",)),
    # what the longer BSD licences add to that
    Template("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from "
                             "this software without specific prior written permission",
             ("names of its contributors may be used to endorse or promote products",)),
    Template("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the "
                             "following acknowledgement", ("all advertising materials mentioning features",)),
    Template("bsl-1.0", "boost software license version 1 0", ("boost software license version 1 0",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Template("cc-by-nd-4.0", "licensed under cc by nd 4 0", ("cc by nd 4 0",)),
    # full names of the same licences
    *(Template(f"cc-by{label}-{version}.0", f"creative commons attribution{name} {version} 0 {scope}",
               (f"creative commons attribution{name} {version} 0 {scope}",))
      for label, name in (("", ""), ("-sa", " sharealike"), ("-nc", " noncommercial"), ("-nd", " noderivatives"),
                          ("-nc-sa", " noncommercial sharealike"), ("-nc-nd", " noncommercial noderivatives"))
      for version, scope in (("4", "international"), ("3", "unported"))),
    # identifiers in the first lines of source files; "or later" and "only" follow some of them
    *(Template(label, words, (words,))
      for label in ("mit", "apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "mpl-2.0", "epl-2.0",
                    "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by-4.0",
                    "cc-by-sa-4.0")
      for words in ["spdx license identifier " + label.replace("-", " ").replace(".", " ")]),
    # the notices that the GNU licences ask for, with "or later" and without
    *(Template(f"{label}-{version}.0" if "." not in version else f"{label}-{version}",
               f"under the terms of the gnu {name} as published by the free software foundation {words}",
               (f"gnu {name} as published by the free software foundation {words}",))
      for label, name, versions in (("gpl", "general public license", "123"),
                                    ("lgpl", "lesser general public license", ("2.1", "3")),
                                    ("lgpl", "library general public license", "2"),
                                    ("agpl", "affero general public license", "3"))
      for version in versions
      for words in (f"either version {version.replace('.', ' ')}", f"version {version.replace('.', ' ')}")),
    # the openings of their texts
    *(Template(label, f"gnu {name} version {version} {date}", (f"{name} version {version} {date}",))
      for label, name, version, date in (
          ("gpl-1.0", "general public license", "1", "february 1989"),
          ("gpl-2.0", "general public license", "2", "june 1991"),
          ("gpl-3.0", "general public license", "3", "29 june 2007"),
          ("lgpl-2.0", "library general public license", "2", "june 1991"),
          ("lgpl-2.1", "lesser general public license", "2 1", "february 1999"),
          ("lgpl-3.0", "lesser general public license", "3", "29 june 2007"),
          ("agpl-3.0", "affero general public license", "3", "19 november 2007"))),
    Template("epl-2.0", "made available under the terms of the eclipse public license 2 0",
             ("eclipse public license 2 0",)),
    Template("epl-2.0", "made available under the terms of the eclipse public license v 2 0",
             ("eclipse public license v 2 0",)),
    Template("epl-2.0", "eclipse public license v 2 0 the accompanying program is provided under the terms of this "
                        "eclipse public license", ("eclipse public license v 2 0",)),
    Template("epl-1.0", "made available under the terms of the eclipse public license v1 0",
             ("eclipse public license v1 0",)),
    Template("epl-1.0", "eclipse public license v 1 0 the accompanying program is provided under the terms of this "
                        "eclipse public license", ("eclipse public license v 1 0",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
    Template("cc0-1.0", "creative commons legal code cc0 1 0 universal", ("cc0 1 0 universal",)),
    Template("cc0-1.0", "has waived all copyright and related or neighboring rights to",
             ("waived all copyright and related or neighboring rights",)),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the "
                     "authors be held liable for any damages arising from the use of this software",
             ("without any express or implied warranty", "in no event will the authors be held liable")),
]
ANCHORS = 5
# Share of the anchors' weight that must agree on a place.
LEAST_SHARE = 0.6

# Words are runs of digits, letters a to z after lower-casing, and everything beyond ASCII.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(WORD_BYTES).split()


def word_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many texts each word of the templates stands, counted over all
    of ``docs``; as many numbers as the templates have words.  The key ``b""``
    has the number of texts."""
    wanted = {w for t in TEMPLATES for w in t.text.encode().split()}

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(wanted.intersection(words_of(text)))
                seen[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"].encode(): row["n"] for row in counts.collect()}


class Index:
    """Postings of the templates' anchors: word to (template, position)."""

    def __init__(self, frequencies: dict[bytes, int]):
        n = frequencies.get(b"", 0)
        self.weight = {w: math.log((n + 2) / (frequencies.get(w, 0) + 1))
                       for t in TEMPLATES for w in t.text.encode().split()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.total, self.phrases = [], []
        for i, template in enumerate(TEMPLATES):
            words = template.text.encode().split()
            # the first place of each word, the rarest words first
            anchors = sorted(dict.fromkeys(words), key=lambda w: (-self.weight[w], words.index(w)))[:ANCHORS]
            for w in anchors:
                self.postings[w].append((i, words.index(w)))
            self.total.append(sum(map(self.weight.__getitem__, anchors)))
            phrases = [p.encode().split() for p in template.phrases]
            self.phrases.append([(next(j for j in range(len(words)) if words[j:j + len(p)] == p), p) for p in phrases])

    def templates_in(self, words: list[bytes]) -> dict[str, float]:
        """Label to the best share of votes among its places in a text."""
        votes: dict[tuple[int, int], float] = defaultdict(float)
        for place, word in enumerate(words):
            if word in self.postings:
                for template, position in self.postings[word]:
                    votes[template, place - position] += self.weight[word]
        found: dict[str, float] = {}
        for (i, start), weight in votes.items():
            share = weight / self.total[i]
            if share >= LEAST_SHARE and all(start + j >= 0 and words[start + j:start + j + len(p)] == p
                                            for j, p in self.phrases[i]):
                found[TEMPLATES[i].label] = max(found.get(TEMPLATES[i].label, 0.0), min(1.0, share))
        return found


LICENSES = "n_words long, places array<struct<label:string,word:long>>, labels array<string>, score double"


def find_licenses(text: Column, frequencies: dict[bytes, int]) -> Column:
    """A struct for a text: ``n_words``; ``places`` of the phrases in
    ``PHRASES`` (label, number of the first word); ``labels`` of phrases and
    templates, distinct and sorted; and ``score``, the best template's share of
    votes, or 0.5 where only a phrase was found.  A null text has no words."""
    phrases = defaultdict(list)
    for phrase, label in PHRASES.items():
        first, *_ = words = phrase.encode().split()
        phrases[first].append((words, label))
    index = None

    def find(texts: pa.Array) -> pa.Array:
        nonlocal index
        index = index or Index(frequencies)
        out = []
        for text in texts.to_pylist():
            words = words_of(text)
            places = [{"label": label, "word": i} for i, w in enumerate(words) if w in phrases
                      for phrase, label in phrases[w] if words[i:i + len(phrase)] == phrase]
            found = index.templates_in(words)
            labels = sorted({p["label"] for p in places} | set(found))
            out.append({"n_words": len(words), "places": places, "labels": labels,
                        "score": max([0.5 if places else 0.0, *found.values()])})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
            ("labels", pa.list_(pa.string())), ("score", pa.float64())]))

    return F.arrow_udf(find, LICENSES)(text)
