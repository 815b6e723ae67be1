"""Secrets in every version of every file, each content scanned once.

A text is a blob, named by its SHA-256.  The ledger records which rules, in
which version, have seen a blob, and what they found.  A scan looks only at
blobs and rule versions that the ledger lacks; findings are then joined back
to every path and version that holds the blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    version: int
    pattern: str
    group: int = 0  # the part that must have
    least: int = 1  # so many characters

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Leftmost, non-overlapping matches per rule.  Findings at one place keep this order.
RULES = [
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("prefixed", 1, r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,})"),
]


def blob_id(text: Column) -> Column:
    """A null text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Rows to append to the ledger: ``blob_id``, ``scanned`` (names of rules
    with their versions) and ``findings`` (rule, start and end in characters,
    end exclusive), for each blob of column ``text`` that some rule version
    has not seen.  Blobs without findings are recorded too."""
    rules = rules or RULES
    names = F.array(*[F.lit(r.name) for r in rules])
    blobs = (docs.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
             .dropDuplicates(["blob_id"]))
    if ledger is None:
        todo = blobs.withColumn("scanned", names)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        todo = (blobs.join(seen, "blob_id", "left")
                .withColumn("scanned", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
                .filter(F.size("scanned") > 0).drop("seen"))

    # A finding's place follows from the lengths of the matches and of what stands between them.  The rows are
    # dealt by blob already, so neither the running sum nor the grouping moves them.
    hits = todo.select("blob_id", "scanned", F.explode_outer(F.concat(*[_hits(r) for r in rules])).alias("hit"))
    order = Window.partitionBy("blob_id", "hit.rule").orderBy("hit.n")
    end = F.sum(F.col("hit.gap") + F.col("hit.chars")).over(order).cast("int")
    finding = F.when(F.col("hit.counts"), F.struct(
        F.col("hit.rule").alias("rule"), (F.col("end") - F.col("hit.chars")).alias("start"), F.col("end")))
    return (hits.withColumn("end", end).groupBy("blob_id")
            .agg(F.first("scanned").alias("scanned"), F.collect_list(finding).alias("findings")))


def _hits(rule: Rule) -> Column:
    """The rule's matches in ``text``: number, characters since the match
    before, own characters, and whether the wanted part is long enough."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    parts = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else matches
    sized = F.zip_with(matches, parts, lambda chars, part: F.struct(
        chars.alias("chars"), (part >= rule.least).alias("counts")))
    # the text after the last match is one piece more
    placed = F.zip_with(sized, F.split(text, rule.pattern, -1), lambda m, piece: F.when(m.isNotNull(), F.struct(
        F.length(piece).alias("gap"), m["chars"].alias("chars"), m["counts"].alias("counts"))))
    hits = F.transform(F.filter(placed, F.isnotnull), lambda m, i: F.struct(
        F.lit(rule.name).alias("rule"), i.alias("n"), m["gap"].alias("gap"), m["chars"].alias("chars"),
        m["counts"].alias("counts")))
    none = F.array().cast("array<struct<rule:string,n:int,gap:int,chars:int,counts:boolean>>")
    return F.when(F.array_contains("scanned", rule.name) & text.rlike(rule.pattern), hits).otherwise(none)


def findings_by_path(docs: DataFrame, ledger: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``findings`` of the given rules (kind, start, end), by
    start and then by rule, empty for texts without any.  Repeated rows each
    get theirs."""
    rules = rules or RULES
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.kind)])
    places = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    found = (ledger.select("blob_id", F.explode("findings").alias("f")).filter(
        F.col("f.rule").isin([r.name for r in rules]))
        .groupBy("blob_id").agg(F.sort_array(F.collect_set(F.struct(
            F.col("f.start").alias("start"), places[F.col("f.rule")].alias("place"),
            kinds[F.col("f.rule")].alias("kind"), F.col("f.end").alias("end")))).alias("found")))
    findings = F.transform(F.coalesce("found", F.array().cast(
        "array<struct<start:int,place:int,kind:string,end:int>>")), lambda f: F.struct(f["kind"], f["start"], f["end"]))
    return (docs.drop("findings", "blob_id").withColumn("blob_id", blob_id(F.col("text"))).join(found, "blob_id", "left")
            .withColumn("findings", findings.cast("array<struct<kind:string,start:int,end:int>>")).drop("found", "blob_id"))
