"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadastra.llm import repeats


def by_hand(rows: list[tuple], length: int) -> list[tuple]:
    def key(doc_id):
        return repeats.NO_ID if doc_id is None else doc_id
    first: dict[tuple, int] = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(first.get(window, key(doc_id)), key(doc_id))
    out = []
    for doc_id, words in split:
        covered = {j for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < key(doc_id)
                   for j in range(i, i + length)}
        out.append((doc_id, len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()))
    return sorted(out, key=str)


def found(table, length: int) -> list[tuple]:
    rows = repeats.remove_repeated_passages(table, length).select("doc_id", "n_words", "n_removed", "kept").collect()
    return sorted(map(tuple, rows), key=str)


def passages(seed: int) -> list[tuple]:
    """Texts of few words that share stretches, with copies, null texts and repeated or missing ids."""
    rng = random.Random(seed)
    words = ["a", "b", "é é", "c,", "語"]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 140))) for _ in range(6)]
    rows = [(i, f"{' '.join(rng.choices(words, k=rng.randint(0, 30)))} \n{rng.choice(shared)}\t{rng.choice(shared)}")
            for i in range(60)]
    return rows + [(i + 60, t) for i, t in rows[:9]] + [(None, rows[3][1]), (None, rows[3][1]), (None, shared[0] + " x " + shared[1]),
                                                        (5, rows[8][1]), (7, None), (200, ""), (201, "a " * 3000), (202, "a " * 2999)]


@pytest.mark.parametrize("length", [1, 7, 50, 101])
def test_passages_by_hand(spark, length):
    rows = passages(length)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("known", F.lit(1))
    assert found(table, length) == by_hand(rows, length)


def test_documents_by_hand(spark, root):
    table = spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text")
    assert found(table, 50) == by_hand([tuple(r) for r in table.collect()], 50)


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string"), 50) == []
