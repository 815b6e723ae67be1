"""Approximate nearest neighbours by inner product, with a permutation index.

A vector is described by its nearest pivots in order.  The vectors are dealt to
blocks, and in each block a query ranks them by the footrule distance between
their short orders and its own whole one, and computes exact products for the
best.  To make the largest product the nearest point, vectors get one coordinate
more that lifts them all to the same length, and queries a zero.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pivots are a sample of the vectors, of this size however many there are; every vector is indexed.
PIVOTS = 1024
# Pivots in a vector's order.
ORDER = 16
# Of each block, the share with the smallest footrule distance gets exact products, and so many at least.
RERANKED_SHARE = 0.1
LEAST_RERANKED = 300
# Vectors and queries that one task compares, and queries that it ranks at a time.
BLOCK_ROWS = 25_000
BLOCK_QUERIES = 10_000
BATCH = 64


def usable(vector: Column) -> Column:
    """False for null or zero vectors and those with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, reranked_share: float = RERANKED_SHARE,
            least_reranked: int = LEAST_RERANKED) -> DataFrame:
    """Per query and rank from 1: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the
    queries among its rows, and each is compared with all rows but its own.
    Equal scores go by ``vec_id``.  Vectors that are not ``usable``, or of
    another length than most, take no part."""
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).filter(usable(F.col("embedding")))
    size = rows.agg(F.mode(F.size("embedding"))).first()[0]
    rows = rows.filter(F.size("embedding") == (size or 0)).withColumn(
        "key", F.sha2(F.col("embedding").cast("string"), 256))
    # copies of a vector score alike, so only those with the smallest ids can be among the nearest
    copies = Window.partitionBy("key").orderBy("vec_id")
    indexed = (rows.withColumn("n", F.dense_rank().over(copies)).filter(F.col("n") <= k + 1)
               .dropDuplicates(["key", "vec_id"]))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    queries = rows.filter("is_query")
    asked = queries.select("key", "embedding").dropDuplicates(["key"])
    n, longest = indexed.agg(F.count("*"), F.max(squares)).first()
    blocks, parts = math.ceil(n / BLOCK_ROWS) or 1, math.ceil(asked.count() / BLOCK_QUERIES) or 1
    sample = indexed.filter("n = 1").orderBy(F.xxhash64("key")).limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r[0] for r in sample], np.float64).reshape(len(sample), size or 0)

    def dealt(column: str, among: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(among)).cast("int")

    def each(among: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    index = (indexed.select("vec_id", "embedding", _order_of(pivots, longest or 0.0)(F.col("embedding")).alias("pivots"))
             .withColumn("block", dealt("vec_id", blocks)).withColumn("part", each(parts)))
    asked = asked.withColumn("part", dealt("key", parts)).withColumn("block", each(blocks))
    found = (index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInPandas(_search(pivots, k + 1, reranked_share, least_reranked),
                            "key string, vec_ids array<long>, scores array<double>"))
    best = F.transform(F.arrays_zip("scores", "vec_ids"), lambda f: F.struct(
        (-f["scores"]).alias("below"), f["vec_ids"].alias("vec_id"), f["scores"].alias("score")))
    found = found.groupBy("key").agg(F.sort_array(F.flatten(F.collect_list(best))).alias("found"))
    # a query's own row is dropped, and what follows it moves up
    answers = queries.select("key", F.col("vec_id").alias("query_id")).join(found, "key")
    others = F.slice(F.filter(F.slice("found", 1, k + 1), lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (answers.select("query_id", F.posexplode(others).alias("i", "f"))
            .select("query_id", (F.col("i") + 1).alias("rank"), "f.vec_id", "f.score"))


def _order_of(pivots: np.ndarray, longest: float):
    """A function giving the numbers of a vector's nearest pivots, nearest first."""
    lift = np.sqrt(np.maximum(longest - (pivots ** 2).sum(1), 0))

    @F.pandas_udf("array<smallint>")
    def order(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        own = np.sqrt(np.maximum(longest - (x ** 2).sum(1), 0))
        # all lifted pivots are equally long, so the nearest has the largest product
        products = x @ pivots.T + own[:, None] * lift
        length = min(ORDER, len(pivots))
        near = np.argpartition(-products, length - 1, axis=1)[:, :length]
        ranks = np.argsort(-np.take_along_axis(products, near, 1), axis=1, kind="stable")
        return pd.Series(list(np.take_along_axis(near, ranks, 1).astype(np.int16)))
    return order


def _search(pivots: np.ndarray, k: int, reranked_share: float, least_reranked: int):
    def footrules(orders: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Per query and vector, how far the vector's pivots are from their places in the query's order."""
        places = np.empty((len(pivots), len(queries)), np.int16)
        np.put_along_axis(places, np.argsort(-(pivots @ queries.T), axis=0), np.arange(len(pivots), dtype=np.int16)[:, None], 0)
        total = np.zeros((orders.shape[1], len(queries)), np.int16)
        for place, pivot in enumerate(orders):
            total += np.abs(places - np.int16(place)).take(pivot, axis=0)
        return np.ascontiguousarray(total.T)

    def search(indexed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        near, scored = [], []
        if len(indexed) and len(asked):
            ids, vectors = indexed["vec_id"].to_numpy(), np.stack(indexed["embedding"]).astype(np.float64)
            orders = np.ascontiguousarray(np.stack(indexed["pivots"]).T.astype(np.intp))
            queries = np.stack(asked["embedding"]).astype(np.float64)
            reranked = min(len(ids), max(least_reranked, math.ceil(reranked_share * len(ids))))
            for start in range(0, len(queries), BATCH):
                batch = queries[start:start + BATCH]
                for query, footrule in zip(batch, footrules(orders, batch)):
                    farthest = np.searchsorted(np.cumsum(np.bincount(footrule)), reranked)
                    best = np.flatnonzero(footrule <= farthest)
                    scores = vectors.take(best, axis=0) @ query
                    if len(best) > k:
                        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                        best, scores = best[some], scores[some]
                    top = np.lexsort((ids[best], -scores))[:k]
                    near.append(ids[best][top])
                    scored.append(scores[top])
        return pd.DataFrame({"key": asked["key"][:len(near)], "vec_ids": near, "scores": scored})
    return search
