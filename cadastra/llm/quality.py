"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule, so that any policy, a versioned set of rules, is
applied later by a bitwise AND, and the effect of leaving a rule out (an
ablation) is counted from the bits alone, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Rule name to its failure condition.  A rule's bit is its place: add new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
}

# Policy versions: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}
CURRENT_POLICY = "v1"


def mask(policy: str, without: str | None = None) -> int:
    """The bits of a policy's rules."""
    bits = {rule: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[rule] for rule in POLICIES[policy] if rule != without)


def _computed(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns, each computed once per row.

    Spark would push a later filter below a plain projection and compute the
    columns it needs again within it, for every element of an array; it pushes
    none below an inline."""
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` and ``fail_bits`` (long),
    which replace columns of those names.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line.  ``n_repeat_words``
    counts the words within any three neighbouring words that occur twice or
    more in the text.  A null text counts as an empty one, with zero words."""
    own = [c for c in docs.columns if c not in (*MEASURES, "fail_bits")]
    text = F.coalesce(F.col("text"), F.lit(""))
    inner = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = _computed(
        docs, own, __lines=lines, n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        __words=F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANK_RUN)))

    # One number per window of three words: its hash, cut to make room for the position in the low bits.
    # Sorted, equal windows are neighbours.  For 1,000 words 54 bits of hash are left.
    split = _computed(split, [*own, "__lines", "__words", "n_symbols"], __bits=F.length(F.bin(F.size("__words"))))
    words, bits = F.col("__words"), F.col("__bits")
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(
        i.cast("long")))
    numbered = _computed(split, [*own, "__lines", "__words", "__bits", "n_symbols"], __windows=F.when(
        F.size(words) > 3, F.sort_array(windows)).otherwise(F.array().cast("array<bigint>")))

    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0

    sorted_windows = F.col("__windows")
    repeated = F.filter(sorted_windows, lambda x, i: F.coalesce(same(x, F.get(sorted_windows, i + 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(sorted_windows, i - 1)), F.lit(False)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))
    # each window covers three words; those covered before count once
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, start: F.struct((start + 3).alias("end"),
                                     (seen["n"] + F.least(F.lit(3).cast("long"), start + 3 - seen["end"])).alias("n")))
    measured = _computed(
        numbered, [*own, "n_symbols"], n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"), n_lines=F.size("__lines").cast("long"),
        n_dup_lines=(F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        n_repeat_words=covered["n"])
    failed = [F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(RULES.values())]
    return measured.withColumn("fail_bits", sum(failed[1:], failed[0]))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """True when no rule of the policy failed, from ``fail_bits``."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablate(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: ``rejected`` (documents it fails) and
    ``rejected_alone`` (documents that would be kept without it).

    Documents are first counted by their pattern of bits, of which there are
    at most two to the number of rules, whatever the corpus."""
    patterns = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(policy)).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(mask(policy) - mask(policy, rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]]))
    return (patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*").groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone")))
