"""Phrases against plain counting with Python's whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cadastra.llm import phrases

SMALL_LETTERS = {c: c + 32 for c in range(65, 91)}


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL_LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        often = {w: c for w, c in f.items() if 2 <= len(w) <= 5 and c >= least}
        absorbed = {w[i:j] for w, c in often.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
                    if j - i < len(w) and 100 * c >= 100 * f[w[i:j]]}
        found = []
        for w, a in often.items():
            if w not in absorbed:
                score, _, left, right = min((1000 * a * n // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
                found.append((-score, -a, " ".join(w).encode(), left, right))
        out += [(lang, i + 1, w.decode(), -a, left, right, n, -score)
                for i, (score, a, w, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, block_words", [(4, 4_000_000), (100, 3000)])
def test_phrases_by_hand(spark, root, least, block_words):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").select("lang", "text").limit(300)
    rows = [tuple(r) for r in docs.collect()]
    rows += [(None, None), ("xx", ""), ("xx", "one"), ("xx", ".,;\n"), (None, "The end of The End of  the\tend. Of the end " * 60),
             ("yy", "a " * 3000), ("yy", "É é; É é É\v" * 70)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, block long").repartition(4)
    found = phrases.mine_phrases(table, least_count=least, top=300, block_words=block_words)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, 300)


def test_tiles_count_every_pair():
    random = np.random.default_rng(4)
    left, right = random.geometric(0.05, 5000) - 1, random.geometric(0.02, 5000) - 1
    found = phrases.count_pairs(left, right, tile=16, dense=40)
    assert {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, found))} == Counter(zip(left.tolist(), right.tolist()))
    assert sum(found[2]) == 5000
    assert [len(x) for x in phrases.count_pairs(left[:0], right[:0])] == [0, 0, 0]


def test_each_level_starts_from_the_places_of_the_last():
    def known(*rows: tuple) -> pa.Table:
        return pa.table(dict(zip(("block", "id", "a", "left", "right"), zip(*rows))))

    def found(block: pa.Table) -> list:
        codes, ids = phrases.unpack(block["codes"][0].as_py()), block["ids"][0].as_py()
        return [ids[c - 1] if c else None for c in codes]

    # "x y z x y w" with an end before and after; w is rare
    text = pa.table({"block": [7], "codes": [phrases.pack(np.array([0, 1, 2, 3, 1, 2, 4, 0]))], "ids": pa.array([None], pa.list_(pa.int64()))})
    words = phrases._find_places(text, known((7, 10, 5, 1, None), (7, 20, 9, 2, None), (7, 30, 5, 3, None)))
    assert found(words) == [None, 10, 20, 30, 10, 20, None, None]
    assert words["ids"][0].as_py() == [20, 10, 30]
    pairs = phrases._find_places(words, known((7, 11, 5, 10, 20), (7, 22, 5, 20, 30)))
    assert found(pairs) == [None, 11, 22, None, 11, None, None]
    counted = [b.to_pylist() for b in phrases._count_neighbours(iter(pairs.to_batches()))]
    assert counted == [[{"block": 7, "left": 11, "right": 22, "n": 1}]]
    assert phrases._find_places(pairs, known((7, 11, 5, 10, 20)).slice(0, 0)).num_rows == 0


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
