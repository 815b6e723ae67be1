"""Phrases of two to five words that occur more often than their parts suggest.

Text is numbered once, in blocks.  Frequent words are numbered by frequency, so
most pairs of neighbours fall into a few tiles of the table of all pairs.  Full
tiles are counted as dense arrays with one cell per pair, the others as sorted
pairs.  Frequent pairs are then numbered by frequency themselves, and two of them
that overlap by all but one word make a phrase that is one word longer.  A phrase can
only be frequent if both of these are, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.tables import write_down

# Words of one language that are numbered and counted together.
BLOCK_WORDS = 4_000_000
# Side of a tile, and the pairs in it from which it is counted as a dense array.
TILE = 1024
DENSE = TILE * TILE // 4

# A to Z become small letters, marks and line ends become line ends, tabs become blanks.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


def mine_phrases(docs: DataFrame, most_words: int = 5, least_count: int = 100, absorbed_percent: int = 100,
                 top: int = 2000, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` phrases of each ``lang``: ``lang``, ``rank``, ``phrase``, ``a``
    (its count), ``l`` and ``r`` (counts of its two parts), ``n`` (words of the
    language) and ``score``, 1000 a n / (l r) for the cut that makes it smallest.

    Phrases don't cross marks or line ends.  Those are left out that occur
    ``absorbed_percent`` of the time within a longer phrase.  A null language is
    ``und``, a null text empty; repeated rows count repeatedly.  Equal scores
    rank by count, then by phrase."""
    numbered = write_down(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
                          .mapInArrow(_numberer(block_words), "lang string, block long, codes binary, words array<string>, counts array<long>"),
                          "blocks")
    words = (numbered.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
             .select("lang", "block", (F.col("at") + 1).cast("long").alias("code"), "w.words", F.col("w.counts").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = _frequent(words, ["lang", "words"], least_count)
    known = often.select("block", "id", "a", F.col("code").alias("left"), F.lit(None).cast("long").alias("right"))
    phrases = often.select("id", "lang", F.col("words").alias("phrase"), "a").distinct().select(
        "*", F.col("phrase").alias("last_word"), F.array("a").alias("starts"), F.array("a").alias("ends"))

    blocks = numbered.select("block", "codes", F.lit(None).cast("array<long>").alias("ids"))
    levels, described = {}, {1: phrases}
    for size in range(2, most_words + 1):
        blocks = write_down(blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
            _find_places, "block long, codes binary, ids array<long>"), "places")
        pairs = blocks.mapInArrow(_count_neighbours, "block long, left long, right long, n long")
        known = _frequent(pairs, ["left", "right"], least_count)
        levels[size] = known.drop("block").distinct()
        described[size] = write_down(_describe(levels[size], described[size - 1]), "phrases")

    found = [_score(_without_absorbed(described[size], levels.get(size + 1), absorbed_percent), size, totals)
             for size in levels]
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _frequent(counts: DataFrame, key: list[str], least_count: int) -> DataFrame:
    """Rows of ``counts`` (one per block and key) whose key occurs at least
    ``least_count`` times over all blocks, with that count ``a`` and an ``id``
    that no other key has."""
    same = Window.partitionBy(*key)
    often = counts.withColumn("a", F.sum("n").over(same)).filter(F.col("a") >= least_count)
    return write_down(often.withColumn("row_no", F.monotonically_increasing_id())
                      .withColumn("id", F.min("row_no").over(same)).drop("row_no", "n"), "frequent")


def _describe(level: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text of each phrase, and the counts of its first and last words, by how many they are."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), "starts")
    right = shorter.select(F.col("id").alias("right"), "last_word", "ends")
    return level.join(left, "left").join(right, "right").select(
        "id", "lang", F.concat_ws(" ", "start", "last_word").alias("phrase"), "last_word", "a",
        F.concat("starts", F.array("a")).alias("starts"), F.concat("ends", F.array("a")).alias("ends"))


def _without_absorbed(phrases: DataFrame, longer: DataFrame | None, percent: int) -> DataFrame:
    """Phrases but for those that mostly occur within one that is a word longer.
    Still longer ones need no look: they are no more frequent than that one."""
    if longer is None:
        return phrases
    within = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer_a"))
    most = within.groupBy("id").agg(F.max("longer_a").alias("longer_a"))
    return phrases.join(most, "id", "left").filter(
        F.coalesce(100 * F.col("longer_a") < percent * F.col("a"), F.lit(True))).drop("longer_a")


def _score(phrases: DataFrame, size: int, totals: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the lowest-scoring cut.  Products pass 64 bits, so they are made of decimals."""
    def wide(x: Column) -> Column:
        return x.cast("decimal(19,0)")

    def cut(k: int) -> Column:
        left, right = F.col("starts")[k - 1], F.col("ends")[size - k - 1]
        score = F.call_function("div", wide(F.col("a")) * wide(F.col("n")) * F.lit(1000).cast("decimal(4,0)"), wide(left) * wide(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    cuts = [cut(k) for k in range(1, size)]
    return (phrases.join(totals, "lang").withColumn("cut", F.least(*cuts) if size > 2 else cuts[0])
            .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score"))


def _numberer(block_words: int):
    """Text in blocks of one language: a code per word, from 1 by frequency, 0 between pieces, and the words by code."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        blocks = count(TaskContext.get().partitionId() << 32)
        held: dict[str, tuple[dict, list[np.ndarray]]] = {}

        def block(lang: str) -> pa.RecordBatch:
            codes_of, parts = held.pop(lang)
            codes = np.concatenate(parts)
            times = np.bincount(codes, minlength=len(codes_of))[1:]  # without the ends of pieces, which were numbered 0
            order = np.argsort(-times, kind="stable")
            by_frequency = np.zeros(len(codes_of), np.int32)
            by_frequency[order + 1] = np.arange(1, len(codes_of))
            words, times = np.array(list(codes_of), object)[1:][order], times[order]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()), pa.array([next(blocks)], pa.int64()), pa.array([pack(by_frequency[codes])], pa.binary()),
                 pa.array([[w.decode() for w in words]], pa.list_(pa.string())), pa.array([times], pa.list_(pa.int64()))],
                ["lang", "block", "codes", "words", "counts"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if lang not in held:
                    codes_of = Codes()
                    held[lang] = codes_of, [np.array([codes_of[b"\n"]], np.int32)]
                codes_of, parts = held[lang]
                pieces = text.encode().translate(PIECE_BYTES).replace(b"\n", b" \n ").split(b" ")
                parts.append(np.fromiter(chain(map(codes_of.__getitem__, filter(None, pieces)), [0]), np.int32))
                codes_of.seen += len(parts[-1])
                if codes_of.seen > block_words:
                    yield block(lang)
        for lang in list(held):
            yield block(lang)
    return number


def pack(codes: np.ndarray) -> bytes:
    """Codes compressed; their high bytes, which are mostly zero, stand together."""
    import zstandard
    return zstandard.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    import zstandard
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


class Codes(dict):
    """Numbers words in the order in which they are met."""
    seen = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def count_pairs(left: np.ndarray, right: np.ndarray, tile: int = TILE, dense: int = DENSE) -> tuple[np.ndarray, ...]:
    """Distinct pairs of small numbers and how often each occurs."""
    across = int(right.max(initial=0)) // tile + 1
    place = (left // tile).astype(np.int64) * across + right // tile
    out = []
    tiles, sizes = np.unique(place, return_counts=True)
    for number in tiles[sizes >= dense]:
        here = place == number
        cells = np.bincount(left[here] % tile * tile + right[here] % tile)
        filled = np.flatnonzero(cells)
        out.append((number // across * tile + filled // tile, number % across * tile + filled % tile, cells[filled]))
    rest = np.isin(place, tiles[sizes < dense])
    span = int(right.max(initial=0)) + 1
    pairs, times = np.unique(left[rest].astype(np.int64) * span + right[rest], return_counts=True)
    return tuple(map(np.concatenate, zip(*out, (pairs // span, pairs % span, times))))


def _find_places(block: pa.Table, known: pa.Table) -> pa.Table:
    """Where the frequent phrases ``known`` start in a block.

    A block has a code for each place, and from the second level on the ``ids``
    of the phrases that codes from 1 stand for; 0 is none.  A known word is given
    by its code (``left``), a longer phrase by the two that it is made of, which
    start at neighbouring places.  New codes are given by frequency."""
    if not known.num_rows or not block.num_rows:  # nothing longer can be frequent here
        return pa.table({"block": pa.array([], pa.int64()), "codes": pa.array([], pa.binary()), "ids": pa.array([], pa.list_(pa.int64()))})
    phrases = known.to_pandas().sort_values(["a", "id"], ascending=[False, True])
    at = unpack(block["codes"][0].as_py())
    if not block["ids"][0].is_valid:
        code_of = np.zeros(at.max() + 1, np.int32)
        code_of[phrases["left"]] = np.arange(1, len(phrases) + 1)
        at = code_of[at]
    else:
        ids = pd.Index(block["ids"][0].values.to_numpy())
        pairs = ids.get_indexer(phrases["left"]) * len(ids) + ids.get_indexer(phrases["right"])
        order = np.argsort(pairs)
        here = np.where((at[:-1] > 0) & (at[1:] > 0), (at[:-1] - 1).astype(np.int64) * len(ids) + at[1:] - 1, -1)
        place = order[np.searchsorted(pairs, here, sorter=order).clip(max=len(pairs) - 1)]
        at = np.where(pairs[place] == here, place + 1, 0)
    return pa.table({"block": block["block"][:1], "codes": pa.array([pack(at)], pa.binary()),
                     "ids": pa.array([phrases["id"].to_numpy()], pa.list_(pa.int64()))})


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts in each block the pairs of phrases at neighbouring places: they overlap in all but one word."""
    for batch in batches:
        for block, codes, ids in zip(batch["block"], batch["codes"], batch["ids"]):
            at, ids = unpack(codes.as_py()), ids.values.to_numpy()
            both = (at[:-1] > 0) & (at[1:] > 0)
            left, right, times = count_pairs(at[:-1][both] - 1, at[1:][both] - 1)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(left), block.as_py()), "left": ids[left], "right": ids[right], "n": times})
