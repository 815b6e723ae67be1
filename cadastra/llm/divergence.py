"""How far the wording of each source differs from the rest of its language.

Per language, terms found in enough documents are counted for every source.
Shares of terms are whole numbers (billionths, smoothed by one occurrence), and
the distance of two shares p and q is ``(p - q)² / q``, so results are exact and
the same on every run.

Terms are many and long, so texts of terms hardly move: counts are shuffled by
64-bit digests.  The smallest and largest string behind each kept digest tell
whether two terms share it; then those terms are counted again by their text.
Texts are joined back only for the terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.tables import write_down

# The whole of which shares are parts.
SCALE = 1_000_000_000
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000
# Shares (terms times sources) that one comparison task holds.
COMPARED_SHARES = 1_000_000

# Letters A to Z become small ones; all other ASCII characters separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, digest_bits: int = 64) -> DataFrame:
    """Rows ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair``: for each other source of the language, the summed distance of
    this source's shares from that one's.  Part ``term``: up to ``top_terms``
    terms that this source uses more than its language does, by distance.  Nulls
    count as empty strings, each row of ``docs`` as a document; a language
    without kept terms has pairs with value 0.  Equal values rank by item."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = write_down(docs.mapInArrow(_term_counter(digest_bits),
                                       "lang string, source string, digest long, n long, docs long, term string"),
                       "term-counts")

    def kept(rows: DataFrame, *key: str) -> DataFrame:
        """Terms in enough documents, with their counts by source."""
        return (rows.repartition("lang", *key).groupBy("lang", *key, "source")
                .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", *key)
                .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
                .filter(F.col("docs") >= least_docs).drop("docs"))

    by_digest = write_down(kept(found, "digest"), "digests")
    names = write_down(found.select("lang", "digest", "term").join(by_digest, ["lang", "digest"], "left_semi")
                       .groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "names")
    shared = names.filter("term <> last").select("lang", "digest")
    alone = by_digest.join(shared, ["lang", "digest"], "left_anti").withColumn("term", F.lit(None).cast("string"))
    split = kept(found.join(shared, ["lang", "digest"], "left_semi"), "digest", "term")
    terms = write_down(alone.unionByName(split).withColumn("term_no", F.monotonically_increasing_id()), "terms")

    groups = write_down(_totals(docs, terms), "groups")
    counts = (terms.select("lang", "term_no", F.col("n").alias("all_n"), F.explode("by_source").alias("s"))
              .select("lang", "term_no", "all_n", "s.*").join(groups, ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"))))
    pairs = _compare_sources(groups, counts).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", _rank("item").alias("rank"))

    q = share(F.col("all_n"), F.col("lang_total"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ahead = (counts.withColumn("q", q).filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
             .select("lang", "source", "term_no", "value", F.rank().over(by_value).alias("place"))
             .filter(F.col("place") <= top_terms))  # ties at the last place are settled once texts are known
    texts = (terms.select("lang", "term_no", "digest", F.col("term").alias("own")).join(names, ["lang", "digest"])
             .select("term_no", F.coalesce("own", "term").alias("item")))
    ranked = ahead.join(texts, "term_no").select("lang", "source", F.lit("term").alias("part"), "item", "value",
                                                 _rank("item").alias("rank")).filter(F.col("rank") <= top_terms)
    return pairs.unionByName(ranked)


def share(n: Column, total: Column) -> Column:
    """Share of a term counted ``n`` times, in parts of ``SCALE``, at least 1.
    The product passes 64 bits, so it is made of decimals."""
    parts = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", parts, total.cast("decimal(19,0)")) + 1


def _totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language and source: divisors of shares (``total``, and ``lang_total``
    of the whole language), the share ``unused`` of a term that the source
    lacks, and the number of tasks that compare the language's sources."""
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_n"))
    by_source = (terms.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source")
                 .agg(F.sum("s.n").alias("n")))

    def or_none(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    total = F.greatest(or_none("n") + or_none("v"), F.lit(1))  # never 0, also in a language without terms
    shares = or_none("v") * F.count("*").over(Window.partitionBy("lang"))
    return (docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
            .select("lang", "source", total.alias("total"), (or_none("lang_n") + or_none("v")).alias("lang_total"),
                    share(F.lit(0), total).alias("unused"), (F.floor(shares / COMPARED_SHARES) + 1).alias("tasks")))


def _compare_sources(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ordered pair of sources of a language, the distance of their
    shares, summed over all terms of the language."""
    def compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        at = pd.Series(sources.index, sources["source"])
        numbers, row = np.unique(terms["term_no"], return_inverse=True)
        shares = np.tile(sources["unused"].to_numpy(np.int64), (len(numbers), 1))
        shares[row, at.loc[terms["source"]]] = terms["p"]
        out = []
        for i, source in enumerate(sources["source"]):
            apart = shares[:, i:i + 1] - shares
            out.append(pd.DataFrame({"source": source, "item": sources["source"],
                                     "value": (apart * apart // shares).sum(axis=0)}).drop(index=i))
        return pd.concat(out).assign(lang=sources["lang"][0])

    dealt = counts.select("lang", F.pmod("term_no", "tasks").alias("task"), "term_no", "source", "p")
    every = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), "source", "unused")
    parts = (dealt.groupBy("lang", "task").cogroup(every.groupBy("lang", "task"))
             .applyInPandas(compare, "lang string, source string, item string, value long"))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _rank(item: str) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), item))


def _term_counter(digest_bits: int):
    """Counts per language, source and term, for tasks to hand on."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                terms = list(n)
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)) >> np.uint64(64 - digest_bits)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang, pa.string()), len(terms)), pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                    pa.array(digests.view(np.int64)), pa.array(n.values(), pa.int64()),
                    pa.array(map(docs.__getitem__, terms), pa.int64()), pa.array(terms, pa.binary()).cast(pa.string())],
                    ["lang", "source", "digest", "n", "docs", "term"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, docs = held[lang, source]
                terms = text.encode().translate(TERM_BYTES).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from hand_on()
        yield from hand_on()
    return count
