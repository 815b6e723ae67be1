"""Distances between sources against plain counting with Python's whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from cadastra.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL_LETTERS = {c: c + 32 for c in range(65, 91)}


def by_hand(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(SMALL_LETTERS))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = {t for t, n in in_docs[lang].items() if n >= least_docs}
        groups = {s: c for (group_lang, s), c in counts.items() if group_lang == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        q, p = shares(whole), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t])**2 // q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return out


ODD = [("en", "a", None), (None, None, "one two two"), (None, "b", "two ONE two"), (None, "b", "one, two;Éa éa"), ("xx", "a", "rare"),
       ("xx", "b", ""), ("yy", "c", None), ("en", "a", "same same"), ("en", "a", "same same"), ("en", "b", "same " * 5000)]


@pytest.mark.parametrize("digest_bits", [64, 9])
def test_sources_by_hand(spark, root, digest_bits):
    """With digests of 9 bits most terms share theirs with another and are told apart by text."""
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").select("lang", "source", "text").limit(250)
    rows = [tuple(r) for r in docs.collect()] + ODD
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    found = [tuple(r) for r in divergence.audit_sources(table, top_terms=20, digest_bits=digest_bits).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, 3, 20)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
