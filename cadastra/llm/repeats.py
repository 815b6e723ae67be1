"""Removal of passages that an earlier document already holds.

A passage is a window of, say, 50 words.  Windows are compared by hashes, level
by level: short ones first, and only what repeats at one length goes on to twice
that length, until the whole window is reached or nothing is left.  At a shorter
length each window is represented by the smallest hash within it.  Equal windows
share it, and neighbouring windows mostly do, so few rows are shuffled.

Every task settles repeats among its own documents and hands on each hash once,
so a passage that stands in a third of all documents gathers nowhere.  A text
that is an exact copy is compared as a whole, not window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 50
# The shortest windows to compare; shorter ones repeat by chance.
LEAST_WORDS = 25
# Characters of text that a task hashes at once.
SLICE_CHARS = 4_000_000
# Rows without an id count as one document after all others.
NO_ID = (1 << 63) - 1

MIX = np.array([[0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], [0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F]], np.uint64)


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` (long) and ``kept``: the words of
    ``text`` that no repeated window covers, joined by blanks.

    A window is repeated when a row with a smaller ``doc_id`` has the same words
    in a row.  Words are split at ASCII white space.  A null text has none.
    Rows with equal ids don't count as earlier than each other, nor do rows
    without id, which come after all others.  Other columns pass through."""
    lengths = [window_words]
    while lengths[0] >= 2 * LEAST_WORDS:
        lengths.insert(0, -(-lengths[0] // 2))
    docs = docs.drop("n_words", "n_removed", "kept")
    keyed = docs.withColumn("__doc", F.coalesce("doc_id", F.lit(NO_ID))).withColumn(
        "__part", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0))
    texts, known = keyed.select("__doc", "__part", "text"), None
    for before, length in zip([0, *lengths], lengths):
        alive = (texts.withColumn("__known", F.lit(None).cast("array<long>")) if known is None else
                 texts.join(known, ["__doc", "__part"]))
        known = _repeated(alive.mapInArrow(_hasher(before, length, window_words), HASHES))

    columns = ["n_words", "n_removed", "kept"]
    kept = F.arrow_udf(_remover(window_words), "n_words long, n_removed long, kept string")
    return (keyed.join(known, ["__doc", "__part"], "left").withColumn("__kept", kept("text", "__known"))
            .select(*docs.columns, *[f"__kept.{c}" for c in columns]))


HASHES = "doc long, part long, hash long, check long, settled long, sure boolean, anywhere boolean"


def _repeated(hashes: DataFrame) -> DataFrame:
    """Per document, the hashes in ``__known`` that an earlier document has too, or
    any other document where ``anywhere`` is set."""
    same = Window.partitionBy("hash", "check", "settled")
    seen = hashes.withColumn("first", F.min("doc").over(same)).withColumn("last", F.max("doc").over(same))
    again = F.col("sure") | (F.col("doc") > F.col("first")) | (F.col("anywhere") & (F.col("first") < F.col("last")))
    return (seen.filter(again).groupBy(F.col("doc").alias("__doc"), F.col("part").alias("__part"))
            .agg(F.collect_list("hash").alias("__known")))


def joined(left: np.ndarray, right: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hashes of windows from those of their two parts."""
    x = left * MIX[lane, 0] + right
    x ^= x >> np.uint64(32)
    x *= MIX[lane, 1]
    x ^= x >> np.uint64(29)
    return x


def windows(words: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of the window of ``length`` words at each place, by doubling."""
    hashes, size = words, 1
    for bit in bin(length)[3:]:
        hashes, size = joined(hashes[:-size], hashes[size:], lane), 2 * size
        if bit == "1":
            hashes, size = joined(hashes[:-1], words[size:], lane), size + 1
    return hashes


def smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` neighbouring values."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


class Texts:
    """Some texts as arrays: the hash of each word and the number of its text."""

    def __init__(self, texts: list[str | None], known: list[list[int] | None]):
        import xxhash
        encoded = [(text or "").encode() for text in texts]
        self.words = [text.split() for text in encoded]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, self.sizes.sum())
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.whole = np.array([(x >> 64, x & NO_ID * 2 + 1) for x in map(xxhash.xxh3_128_intdigest, encoded)],
                              np.uint64).reshape(-1, 2).T
        sizes = [len(k) if k else 0 for k in known]
        values = np.fromiter(chain.from_iterable(k or () for k in known), np.int64, sum(sizes)).view(np.uint64)
        self.known = np.unique(joined(values, np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)))

    def knows(self, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Whether each hash is a known one of its own text."""
        return np.isin(joined(hashes, owner.astype(np.uint64)), self.known)

    def represented(self, length: int, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window of ``window_words``: its place, and the smallest hash
        of ``length`` words within it, as hash and check."""
        hashes = smallest(windows(self.hashes, length), window_words - length + 1)
        within = np.flatnonzero(self.owner[:len(hashes)] == self.owner[window_words - 1:])
        # shorter windows only choose candidates, so one hash is enough for them
        check = windows(self.hashes, length, 1)[within] if length == window_words else np.zeros(len(within), np.uint64)
        return within, hashes[within], check


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // SLICE_CHARS)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ends)]):
            yield batch.slice(a, b - a)


def _hasher(before: int, length: int, window_words: int):
    """Hashes of ``length`` words of those windows whose hashes of ``before`` words are known to repeat."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = Texts(batch["text"].to_pylist(), batch["__known"].to_pylist())
            places, hashes, check = texts.represented(length, window_words)
            copies = texts.knows(texts.whole[0], np.arange(len(texts.sizes)))
            if before:
                alive = texts.knows(texts.represented(before, window_words)[1], texts.owner[places])
                alive &= ~copies[texts.owner[places]]
                places, hashes, check = places[alive], hashes[alive], check[alive]
            whole = np.flatnonzero(texts.sizes >= window_words)
            doc, part = (batch[c].to_numpy(zero_copy_only=False) for c in ("__doc", "__part"))
            anywhere = np.arange(len(places) + len(whole)) < (len(places) if length < window_words else 0)
            yield _settle(np.r_[texts.owner[places], whole], np.r_[hashes, texts.whole[0, whole]],
                          np.r_[check, texts.whole[1, whole]], anywhere, doc, part)
    return hashed


def _settle(owner: np.ndarray, hashes: np.ndarray, check: np.ndarray, anywhere: np.ndarray, doc: np.ndarray,
            part: np.ndarray) -> pa.RecordBatch:
    """One row per document and hash.  Only the first document with a hash is
    left to be compared with those of other tasks; the others are settled."""
    order = np.lexsort((part[owner], doc[owner], check, hashes))
    owner, hashes, check, anywhere = owner[order], hashes[order], check[order], anywhere[order]
    doc, part = doc[owner], part[owner]
    new_hash = np.r_[True, (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])][:len(hashes)]
    group = np.cumsum(new_hash) - 1
    first = doc[new_hash][group]
    several = np.zeros(new_hash.sum(), bool)
    several[group[doc > first]] = True
    single = new_hash | np.r_[True, (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])][:len(hashes)]
    later = doc > first
    columns = [doc, part, hashes.view(np.int64), check.view(np.int64), np.where(later, doc, -1),
               later | anywhere & several[group], anywhere]
    return pa.RecordBatch.from_arrays([pa.array(c[single]) for c in columns], [c.split()[0] for c in HASHES.split(", ")])


def _remover(window_words: int):
    def remove(texts: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for batch in _slices([pa.RecordBatch.from_arrays([texts, known], ["text", "__known"])]):
            found = Texts(batch["text"].to_pylist(), batch["__known"].to_pylist())
            places, hashes, _ = found.represented(window_words, window_words)
            places = places[found.knows(hashes, found.owner[places])]
            edges = np.bincount(places, minlength=len(found.owner) + 1) - np.bincount(
                places + window_words, minlength=len(found.owner) + 1)
            keep = (np.cumsum(edges)[:-1] == 0) & ~found.knows(found.whole[0], np.arange(len(found.sizes)))[found.owner]
            end = 0
            for words, size in zip(found.words, found.sizes):
                kept = list(compress(words, keep[end:end + size].tolist()))
                out.append({"n_words": size, "n_removed": size - len(kept), "kept": b" ".join(kept).decode()})
                end += size
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))
    return remove
