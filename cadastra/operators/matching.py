"""Token name matching as a join.

The registry's matcher takes a search term, lower-cases it, splits it on
every character outside a-z and 0-9 and accepts a text when each token is a
substring of the lower-cased text.  Evaluating that for every term against
every text is a Cartesian product, so candidates are found with an
equi-join on short substrings (grams) instead: a text can only hold a token
if it holds each of the token's grams.  Texts are indexed by all their
substrings of length 1 to ``GRAM``, and it is counted how many texts hold each.
A term is then joined on the one of its grams that the fewest texts hold, and
the exact test runs on these candidates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import name_tokens, tokens_match

GRAM = 4


def _text_grams(col):
    low = F.lower(col)
    n = F.length(low)
    def gram_of(k):
        return lambda i: F.substring(low, i, F.lit(k))

    grams = [F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), gram_of(k))
             for k in range(1, GRAM + 1)]
    return F.array_distinct(F.filter(F.flatten(F.array(*grams)), lambda s: F.length(s) > 0))


def _term_grams(tokens):
    """All substrings of ``GRAM`` characters of the tokens; a shorter token is one itself."""
    return F.array_distinct(F.flatten(F.transform(tokens, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t) - GRAM + 1, F.lit(1))), lambda i: F.substring(t, i, F.lit(GRAM))))))


def token_match_join(terms: DataFrame, term_col: str, texts: DataFrame, text_col: str,
                     on: list[str] | None = None) -> DataFrame:
    """All (term row, text row) pairs where the term matches the text, and the
    columns ``on`` are equal.

    Terms with no token and null texts never match.  ``on`` is for groups of a
    few texts, such as the owners of one title: those are compared as they are,
    without an index.  Output: every column of both inputs (names must not
    clash, but for ``on``)."""
    t = terms.withColumn("__tokens", name_tokens(F.col(term_col))).filter(F.size("__tokens") > 0)
    if on:
        return (t.join(texts.filter(F.col(text_col).isNotNull()), on)
                .filter(tokens_match(F.col("__tokens"), F.col(text_col))).drop("__tokens"))
    x = (texts.filter(F.col(text_col).isNotNull())
         .withColumn("__gram", F.explode(_text_grams(F.col(text_col)))))
    held = x.groupBy("__gram").agg(F.count("*").alias("__n"))
    # a gram that no text holds is not in the index, and neither is a match for its term
    rarest = (t.select("__tokens").distinct().select("__tokens", F.explode(_term_grams(F.col("__tokens"))).alias("__gram"))
              .join(held, "__gram", "left").groupBy("__tokens")
              .agg(F.min(F.struct(F.coalesce("__n", F.lit(0)), "__gram"))["__gram"].alias("__gram")))
    # Spark takes the index for as small as the texts it is made from and would send all of it to every task, so it is
    # cut to the grams asked for and then merged
    wanted = x.join(rarest.select("__gram").distinct(), "__gram", "left_semi")
    return (t.join(rarest, "__tokens").join(wanted.hint("merge"), "__gram")
            .filter(tokens_match(F.col("__tokens"), F.col(text_col)))
            .drop("__gram", "__tokens"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols``.

    Spark plans the rank filter with a partial group limit before the
    shuffle, so a popular group moves at most ``k`` rows per map task."""
    from pyspark.sql import Window
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k).drop("__rn")
