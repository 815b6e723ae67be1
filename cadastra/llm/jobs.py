"""The operators of this subpackage applied to the tables of a folder.

Each job takes ``(spark, base)``, reads whole tables under ``base`` and returns
one row per document, page or result with counts and digests, which makes runs
comparable without moving the texts, ids and spans that the operators give.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import (bpe, divergence, language, licenses, neighbours, packing, phrases, quality, repeats, secrets,
                          simhash, surrogates, warc)
from cadastra.session import scratch_dir, ship_package


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: what the quality rules measured, and whether it is kept."""
    ledger = quality.measure(read_table(spark, base, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes().alias("kept"), "fail_bits")


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Per piece of a document: where it lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encode_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, base, "documents").select("doc_id", "text"),
                                   tokenizer_path("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                          digest(F.col("decoded")).alias("decoded_sha256"))


def find_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Per document: secrets by kind, and all their places.  ``ledger`` is the
    folder of an existing ledger, which is extended; by default a new one."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    known = spark.read.parquet(ledger) if ledger else None
    ledger = ledger or scratch_dir(spark, "secrets")
    secrets.scan_new_blobs(docs, known).write.mode("append").parquet(ledger)
    found = secrets.findings_by_path(docs, spark.read.parquet(ledger))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base_kinds = ["assign", "access", "hex"]
    return found.select("doc_id", *map(count, base_kinds), digest(spans(F.filter(
        "findings", lambda f: f["kind"].isin(base_kinds)))).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its language, learned from four fifths of the documents.
    The others, chosen by a checksum of the id, are held out to measure it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def replace_entities(spark: SparkSession, base: str, key: str = "corpus") -> DataFrame:
    """Per document: its text with personal data replaced, and how many parts were.
    ``key`` decides the surrogates; keep it secret where texts are published."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.group_near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Per page: what the web archive says that was written of all pages and read back."""
    archive = scratch_dir(spark, "archive")
    warc.write_archive(read_table(spark, base, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                    "refers_to")


def search_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def find_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the licences it names, where, and how sure the best match is."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = docs.select("doc_id", licenses.find_licenses(F.col("text"), licenses.word_frequencies(docs)).alias("f"))
    words = F.transform("f.places", lambda p: p["word"])
    labels = F.array_join(F.array_sort(F.array_distinct(F.transform("f.places", lambda p: p["label"]))), ",")
    return found.select("doc_id", "f.n_words", F.size("f.places").cast("long").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        labels.alias("base_labels"), F.array_join("f.labels", ",").alias("labels"), "f.score")


def audit_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per source and language: how far its wording is from that of each other source, and its most typical terms."""
    return divergence.audit_sources(read_table(spark, base, "documents"))


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many of its words stand in passages of earlier documents, and a digest of the others."""
    found = repeats.remove_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language that stand out most from the words they are made of."""
    return phrases.mine_phrases(read_table(spark, base, "documents"))
