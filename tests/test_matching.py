"""How few texts the name matcher compares."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.operators import matching


def test_terms_join_on_their_rarest_part(spark, monkeypatch):
    texts = spark.range(500).select(F.concat(F.lit("Lot 1 DP "), (F.col("id") + 50_000).cast("string")).alias("text"))
    terms = texts.select(F.substring("text", 7, 20).alias("term"))
    assert matching.token_match_join(terms, "term", texts, "text").count() == 500
    monkeypatch.setattr(matching, "tokens_match", lambda tokens, text: F.lit(True))
    assert matching.token_match_join(terms, "term", texts, "text").count() < 500 * 500 / 10
    assert matching.token_match_join(terms.limit(1).withColumn("term", F.lit("dp 77777")), "term", texts, "text").isEmpty()


def test_the_index_of_texts_is_not_broadcast(spark):
    texts = spark.range(500).select(F.concat(F.lit("Lot 1 DP "), (F.col("id") + 50_000).cast("string")).alias("text"))
    pairs = matching.token_match_join(texts.select(F.substring("text", 7, 20).alias("term")), "term", texts, "text")
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "SortMergeJoin" in last_join and "__gram" in last_join
