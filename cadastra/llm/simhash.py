"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority among the hashes of a text's word
shingles.  Two fingerprints link when they differ in few bits; groups are what
links connect.  Close fingerprints are found by a self-join of a binary trie:
pairs of nodes are followed down together, their differing bits add up, and a
pair is left as soon as it has more errors than its depth allows.

With at most k errors in k + 1 blocks of bits, some rotation of the blocks has
no error in its first block, at most one in the first two, and so on.  So the
trie is joined once per rotation under that schedule, and the first block,
being equal, says which task gets a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints that one trie in a task holds; larger ones are split by their next bits.
TRIE_SIZE = 1_000_000
# Node pairs followed at once.
FRONTIER = 1_000_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text as a long.  Words are split at ASCII white
    space after lower-casing A to Z; a text with fewer words than a shingle is
    one shingle, and a null text or one without words has fingerprint zero."""
    import xxhash
    hashed = partial(xxhash.xxh64_intdigest, seed=42)

    def of(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
        hashes = np.fromiter(map(hashed, shingles), "<u8", len(shingles))
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])

    return F.arrow_udf(lambda texts: pa.array(map(of, texts.to_pylist()), pa.int64()), "long")(text)


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                          trie_size: int = TRIE_SIZE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``row_key`` (a digest of id and text),
    ``fingerprint``, ``group_fingerprint`` (the same within a group) and
    ``component_id``, the smallest ``doc_id`` of the group (null if it has
    none).  Repeated rows stay repeated."""
    prints = docs.select("doc_id", row_key().alias("row_key"),
                         fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = connect(link(distinct.select("fingerprint"), max_distance, trie_size))
    grouped = (distinct.join(roots, F.col("fingerprint") == F.col("a"), "left")
               .select("fingerprint", "doc_id", F.coalesce("b", "fingerprint").alias("group_fingerprint")))
    smallest = grouped.groupBy("group_fingerprint").agg(F.min("doc_id").alias("component_id"))
    classes = grouped.join(smallest, "group_fingerprint").select("fingerprint", "group_fingerprint", "component_id")
    return prints.join(classes, "fingerprint")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    smallest ``doc_id`` (rows without an id come last)."""
    found = group_near_duplicates(docs, **options)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = found.groupBy("group_fingerprint").agg(F.min(order)["row_key"].alias("__row_key")).select("__row_key")
    return (docs.withColumn("__row_key", row_key()).join(kept, "__row_key", "left_semi")
            .dropDuplicates(["__row_key"]).drop("__row_key"))


def row_key() -> Column:
    return F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "text"), 256)


def link(prints: DataFrame, max_distance: int = MAX_DISTANCE, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within
    ``max_distance`` bits: within each task a fingerprint is tied to the
    smallest of its component, so there are few edges however dense a group."""
    if 64 % (max_distance + 1):
        raise ValueError("64 bits must divide into max_distance + 1 equal blocks")
    width = 64 // (max_distance + 1)
    turned = prints.select(F.explode(F.array(*[F.struct(
        F.lit(i).alias("turn"), _turn(F.col("fingerprint"), i * width).alias("bits"))
        for i in range(max_distance + 1)])).alias("t")).select("t.*")
    start = F.shiftrightunsigned("bits", 64 - width)
    members = _split_large(turned.withColumn("trie", F.xxhash64("turn", start)), width, width, trie_size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], np.int64))
            if sum(x.shape[1] for x in held) > trie_size:  # go on with the last trie only, which may be incomplete
                rows = np.concatenate(held, axis=1)
                last = int(np.searchsorted(rows[0], rows[0, -1]))
                if last:
                    yield edges(rows[:, :last])
                    held = [rows[:, last:]]
        if held:
            yield edges(np.concatenate(held, axis=1))

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        trie, turn, bits = rows
        values = bits.view(np.uint64)
        order = np.lexsort((values, trie))
        trie, turn, values = trie[order], (turn[order] * width).astype(np.uint64), values[order]
        root = components(len(values), *close_pairs(trie, values, max_distance, width))
        back = np.where(turn == 0, values, values >> turn | values << (64 - turn) % 64).view(np.int64)
        tied = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(back[tied]), pa.array(back[root[tied]])], ["a", "b"])

    return (members.repartition("trie").sortWithinPartitions("trie").select("trie", "turn", "bits")
            .mapInArrow(search, "a long, b long"))


def _turn(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def _split_large(members: DataFrame, depth: int, width: int, trie_size: int) -> DataFrame:
    """Deals the fingerprints of tries above ``trie_size`` to smaller ones by
    their next four bits.  A smaller trie holds two of the sixteen branches
    that may still hold a close pair, so every such pair stays together."""
    large = members.groupBy("trie").count().filter(F.col("count") > trie_size).select("trie")
    if depth >= 64 or large.isEmpty():
        return members
    digit = F.shiftrightunsigned("bits", 60 - depth).bitwiseAND(F.lit(15).cast("long"))
    masks = [m for m in range(1, 16) if m.bit_count() <= depth // width]
    branches = F.explode(F.array(*[
        F.xxhash64("trie", F.lit(m), F.least(digit, digit.bitwiseXOR(F.lit(m).cast("long")))) for m in masks]))
    dealt = members.join(large, "trie", "left_semi").select("turn", "bits", branches.alias("trie"))
    return members.join(large, "trie", "left_anti").unionByName(_split_large(dealt, depth + 4, width, trie_size))


def close_pairs(trie: np.ndarray, values: np.ndarray, max_distance: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in one trie that differ in at most ``max_distance``
    bits.  Both arrays are sorted by trie and value; a node is a range of
    positions, and ``depth // width`` errors are allowed at a depth."""
    starts = np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]]) if len(trie) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(trie)][:len(starts)]
    many = ends - starts > 1
    nodes = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    waiting, left, right = [(0, nodes)], [], []
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
            continue
        # two single values are compared at once
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0, single], nodes[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        left.append(a[near])
        right.append(b[near])
        nodes = nodes[:, ~single]
        if depth == 64 or not nodes.shape[1]:
            continue
        ones = np.r_[0, np.cumsum(values >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)]
        a0, a2, b0, b2, errors = nodes
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        other = a0 != b0  # of a node with itself, the crossing pair counts once
        below = np.concatenate([
            np.stack([a0, a1, b0, b1, errors]), np.stack([a1, a2, b1, b2, errors]),
            np.stack([a0, a1, b1, b2, errors + 1]), np.stack([a1, a2, b0, b1, errors + 1])[:, other]], axis=1)
        alive = ((below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= depth // width)
                 & ~((below[0] == below[2]) & (below[1] - below[0] == 1)))
        waiting.append((depth + 1, below[:, alive]))
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def connect(edges: DataFrame) -> DataFrame:
    """Every node ``a`` of the edges, but for the smallest of each component,
    with that smallest node as ``b``.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Each round is
    written to the checkpoint folder."""
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        smaller = moved.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        if (after := state(edges)) == before:
            break
        before = after
    return edges
