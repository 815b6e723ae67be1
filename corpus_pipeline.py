"""From raw documents to training sequences, in stages.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import jobs, language, packing, quality, simhash, surrogates
from cadastra.session import scratch_dir, ship_package


def keep_identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents whose language cannot be told; learns from their own labels."""
    ship_package(spark)
    profiles = language.learn_profiles(docs)
    found = docs.withColumn("__found", language.identify_language(F.col("text"), profiles))
    return found.filter("__found.accepted").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that fail the current policy of quality rules."""
    return quality.measure(docs).filter(quality.passes()).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    ship_package(spark)
    return simhash.keep_one_per_group(docs).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data by surrogates; ``n_chars`` follows the new text."""
    ship_package(spark)
    replaced = surrogates.replace_personal_data(docs, key=spark.conf.get("cadastra.surrogates.key", "corpus"))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of what is left, one row per piece of a document."""
    ship_package(spark)
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies the stages to the documents under ``base``."""
    docs = jobs.read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
