"""Text operators against brute force, round trips and planted cases.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadastra.llm import (bpe, language, licenses, neighbours, packing, quality, secrets, simhash, surrogates, tokens,
                          warc)
from cadastra.session import scratch_dir

DOCS = "doc_id long, text string, score int, label string"
ODD = [(1, None, 1, "a"), (2, "", 2, None), (None, "no id here", 3, "b"), (4, "same row", 4, "c"),
       (4, "same row", 4, "c"), (5, "  \n\t ", 5, "d"), (6, "word " * 30_000, 6, "e")]


@pytest.fixture(scope="module")
def texts(spark, root):
    """Whole documents of the odd-rows copy and odd rows of our own."""
    found = spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text").limit(300).collect()
    return [(r[0], r[1], 0, "x") for r in found] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_quality_measures(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    rows = quality.measure(docs.withColumn("copy", F.col("text"))).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row["copy"] or ""
        words = word.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_policies_and_ablation(docs):
    ledger = quality.measure(docs).checkpoint()
    bits = [r[0] for r in ledger.select("fail_bits").collect()]
    for row in quality.ablate(ledger).collect():
        bit = quality.mask("v1") - quality.mask("v1", row["rule"])
        assert row["rejected"] == sum(b & bit > 0 for b in bits)
        assert row["rejected_alone"] == sum(b & quality.mask("v1") == bit for b in bits)
    assert ledger.filter(quality.passes("base")).count() == sum(b & quality.mask("base") == 0 for b in bits)


def test_packing_holds_every_token_once(docs, tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    tokenizer = tokens.load_tokenizer(tokens.read_definition(file))
    pieces = packing.pack_documents(docs, file, open_windows=5).collect()
    got, sequences = Counter(), {}
    for p in pieces:
        assert len(p["tokens"]) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    by_doc: dict = {}
    for p in pieces:
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], bytes(p["tokens"])))
    for (doc_id, _), parts in by_doc.items():
        got[doc_id] += sum(len(t) // 4 for _, t in parts)
    want: Counter = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        want[row["doc_id"]] += len(ids)
        own = sorted(by_doc[row["doc_id"], len(ids)])
        if sum(len(t) for _, t in own) == 4 * len(ids):  # not a repeated row
            assert b"".join(t for _, t in own) == np.array(ids, "<u4").tobytes()
    assert got == want


def test_packing_prefers_fitting_windows():
    packer = packing.Packer(window=16)
    for size in (10, 6, 9, 7):
        packer.add(packing.Piece(size, 0, b"\0" * 4 * size, size))
    packer.pour()
    assert [sum(p.size() for p in w) for w in packer.closed] == [16, 16]


def test_simhash_groups(docs):
    rows = simhash.group_near_duplicates(docs, trie_size=40).collect()
    assert len(rows) == docs.count()
    prints = sorted({r["fingerprint"] & (1 << 64) - 1 for r in rows})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                root[max(find(a), find(b))] = min(find(a), find(b))
    smallest: dict = {}
    for r in rows:
        if r["doc_id"] is not None:
            p = find(r["fingerprint"] & (1 << 64) - 1)
            smallest[p] = min(smallest.get(p, r["doc_id"]), r["doc_id"])
    for r in rows:
        assert r["component_id"] == smallest.get(find(r["fingerprint"] & (1 << 64) - 1))
    kept = simhash.keep_one_per_group(docs)
    assert kept.count() == len({find(p) for p in prints}) and kept.columns == docs.columns


def test_close_pairs_brute_force():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << a | 1 << b | 1 << c) for a, b, c in random.integers(
        0, 64, (6, 3)).tolist())]))
    found = set()
    for turn in range(4):
        by = np.uint64(16 * turn)
        turned = values << by | values >> (np.uint64(64) - by) if turn else values
        order = np.argsort(turned)
        a, b = simhash.close_pairs((turned[order] >> np.uint64(48)).astype(np.int64), turned[order], 3, 16)
        found |= {tuple(sorted((order[i], order[j]))) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if int(values[i] ^ values[j]).bit_count() <= 3}


def test_encoding_equals_the_library(spark, docs, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    tokenizer = tokens.load_tokenizer(tokens.read_definition(file))
    long = [(10, "a" * 900 + "ñé" * 700 + " \n" + "abcxyz" * 400 + "  b", 0, ""), (11, "  !!'s" * 500 + "'" * 700, 0, ""),
            (12, "x" * 800 + "<|endoftext|>" + "y" * 800 + " end", 0, ""), (13, "語" * 900 + "\n\n" + " " * 700 + "z", 0, "")]
    every = docs.unionByName(spark.createDataFrame(long + long[:1], DOCS))
    rows = bpe.encode_documents(every, file, leaf_chars=256).withColumn(
        "again", bpe.decode_ids(F.col("ids"), file)).collect()
    assert len(rows) == every.count()
    for row in rows:
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == row["again"] == (row["text"] or "")


def test_archive_rejects_records_within_payloads(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
    pages = [(1, "u", "a"), (2, "u", f"x{fake}{fake}tail"), (3, None, None), (4, "u", fake), (5, "u", "a"),
             (6, "u", "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"), (7, "é\r\n", "ünï"), (None, "u", "zz"), (8, "u", ""),
             (9, "u", fake * 2)]
    path = scratch_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    rows = {r["page_id"]: r for r in warc.read_archive(spark, path).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(payload)
        assert rows[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {1: 5, 3: 8}


def test_archives_of_other_writers(spark):
    """Both versions, ids of any form, headers in any case, types without an HTTP header, payloads that are no text."""
    def record(version, fields, block):
        return b"WARC/%s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (version, fields, len(block), block)

    http, image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n", bytes(range(256)) * 3 + b"WARC/1.0\r\n\xe2"
    every = (record(b"1.0", b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
                            b"Content-Type: application/warc-fields\r\n", b"software: made up for this test\r\n\r\nx")
             + record(b"1.0", b"WARC-Record-ID: <urn:uuid:2>\r\nwarc-type:response\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
                              b"Content-Type: application/http;msgtype=response\r\n", http + image)
             + record(b"1.1", b"WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Type: text/plain\r\n",
                      b"about WARC/1.1 files"))
    for name, data in (("a.warc", every), ("a.warc.gz", gzip.compress(every[:200]) + gzip.compress(every[200:]))):
        folder = scratch_dir(spark, "others")
        os.makedirs(folder)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)
        rows = {r["record_id"]: r for r in warc.read_archive(spark, folder).collect()}
        payloads = {"urn:uuid:1": ("warcinfo", b"software: made up for this test\r\n\r\nx"),
                    "urn:uuid:2": ("response", image), "urn:uuid:3": ("resource", b"about WARC/1.1 files")}
        assert {i: (r["record_type"], r["payload_bytes"], r["payload_digest"]) for i, r in rows.items()} == {
            i: (kind, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, (kind, p) in payloads.items()}
        assert rows["urn:uuid:2"]["date"] == "2020-02-03T04:05:06Z" and rows["urn:uuid:2"]["page_id"] is None


def test_neighbours_recall(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(1500, 16)).tolist()
    vectors[1] = vectors[40] = vectors[0]
    rows = list(enumerate(vectors)) + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                               F.col("vec_id") % 20 == 0).collect()
    matrix, hits = np.array(vectors, np.float32).astype(float), 0
    answers: dict = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        answers.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(matrix[r["query_id"]] @ matrix[r["vec_id"]])
    assert sorted(answers) == list(range(0, 1500, 20))
    for query, got in answers.items():
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(best) & set(got))
        assert len(got) == 20 and query not in got
    assert hits / (20 * len(answers)) >= 0.9


@pytest.mark.parametrize("n", [4_000, 24_000])
def test_neighbours_recall_holds_as_vectors_grow(spark, n):
    matrix = np.random.default_rng(7).normal(size=(n, 32)).astype(np.float32)
    every = n // 100
    # few exact products, so that the order of pivots decides in most files
    found = neighbours.nearest(spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<float>"),
                               F.col("vec_id") % every == 0, least_reranked=40).collect()
    queries = np.arange(0, n, every)
    scores = matrix[queries] @ matrix.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {(int(q), int(i)) for q, row in zip(queries, np.argsort(-scores, 1)[:, :20]) for i in row}
    recall = len(best & {(r["query_id"], r["vec_id"]) for r in found}) / len(best)
    print(f"recall of {n} vectors: {recall:.3f}")
    assert recall >= 0.9


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] * 2
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert {r["vec_id"] for r in found.collect()} == set(range(1, 21))


def test_orders_stay_short_however_many_pivots():
    pivots = np.random.default_rng(3).normal(size=(2000, 8))
    order = neighbours._order_of(pivots, (pivots ** 2).sum(1).max()).func(pd.Series([pivots[3]]))[0]
    assert len(order) == neighbours.ORDER == 16 and order[0] == 3


def test_secrets_are_scanned_once(spark):
    key = "AKIA" + "ABCD1234" * 2  # made up
    rows = [(1, f"é token = 'abcdef12' {key}", 0, ""), (2, "secret: token: abcdefgh", 0, ""), (3, None, 0, ""),
            (4, f"é token = 'abcdef12' {key}", 0, ""), (5, "0123456789abcdef" * 2 + " password=x api_key=longer1", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    ledger = secrets.scan_new_blobs(docs).checkpoint()
    assert ledger.count() == 4
    found = {r["doc_id"]: [tuple(f) for f in r["findings"]] for r in secrets.findings_by_path(docs, ledger).collect()}
    assert found == {1: [("assign", 2, 19), ("access", 21, 41)], 2: [], 3: [], 4: found[1],
                     5: [("hex", 0, 32), ("assign", 44, 59)]}
    assert secrets.scan_new_blobs(docs, ledger).isEmpty()
    newer = [r._replace(version=2) if r.kind == "hex" else r for r in secrets.RULES]
    again = secrets.scan_new_blobs(docs, ledger, newer).collect()
    assert {tuple(r["scanned"]) for r in again} == {("hex@2",)} and sum(len(r["findings"]) for r in again) == 1


def test_licenses(spark):
    rows = [(1, "Released under the MIT License.", 0, ""), (2, "licensed under CC BY-NC 4.0, cc by", 0, ""),
            (3, None, 0, ""), (4, "a license to apache", 0, ""), (5, "GNU General Public License " * 2, 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r[0]: r[1] for r in docs.select("doc_id", licenses.find_licenses(
        F.col("text"), licenses.word_frequencies(docs))).collect()}
    assert found[1]["labels"] == ["mit"] and found[1]["places"][0]["word"] == 3
    assert found[2]["labels"] == ["cc-by", "cc-by-nc-4.0"] and [p["word"] for p in found[2]["places"]] == [2, 7]
    assert found[3]["n_words"] == 0 and found[4]["labels"] == [] and len(found[5]["places"]) == 2


GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation, {}.")


@pytest.mark.parametrize("notice, label", [
    (GNU_NOTICE.format("General Public License", "either version 3 of the License, or (at your option) any later version"),
     "gpl-3.0"),
    (GNU_NOTICE.format("General Public License", "either version 2 of the License, or (at your option) any later version"),
     "gpl-2.0"),
    (GNU_NOTICE.format("General Public License", "version 2"), "gpl-2.0"),
    (GNU_NOTICE.format("Lesser General Public License", "either version 2.1 of the License"), "lgpl-2.1"),
    (GNU_NOTICE.format("Lesser General Public License", "either version 3 of the License"), "lgpl-3.0"),
    (GNU_NOTICE.format("Affero General Public License", "either version 3 of the License"), "agpl-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "gpl-3.0"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007", "agpl-3.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
     "which is available at https://www.eclipse.org/legal/epl-2.0/", "epl-2.0"),
    ("All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
     "Public License v1.0 which accompanies this distribution", "epl-1.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "cc0-1.0"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
     "work.", "cc0-1.0"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software.", "zlib"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0"),
    ("Boost Software License - Version 1.0 - August 17th, 2003", "bsl-1.0"),
    ("Apache License\n    Version 2.0, January 2004\n http://www.apache.org/licenses/", "apache-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa-3.0"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", "bsd-3-clause")])
def test_published_license_notices(notice, label):
    words = licenses.words_of(notice)
    # a corpus without other texts, and one of a thousand texts, where every second has the notice
    for frequencies in ({b"": 1, **dict.fromkeys(words, 1)}, {b"": 1000, **dict.fromkeys(words, 500)}):
        found = licenses.Index(frequencies).templates_in(words)
        assert list(found) == [label] and found[label] >= licenses.LEAST_SHARE


def test_languages_held_out(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.filter("doc_id % 5 <> 0"))
    held = docs.filter("doc_id % 5 = 0").withColumn("found", language.identify_language(F.col("text"), profiles))
    right, n = held.agg(F.sum((F.col("found.lang") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert right / n >= 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string").select(
        language.identify_language(F.col("text"), profiles).alias("f")).select("f.*").collect()
    assert all(tuple(r) == ("und", 0.0, False) for r in odd)
    assert language.learn_profiles(docs.limit(0)) == []


def test_rare_languages_are_known_too(spark):
    # made-up languages of forty words each; the last ones have the fewest documents
    random = np.random.default_rng(11)
    tongues = [["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(40)] for _ in range(205)]
    rows = [(1000 * n + i, " ".join(random.permutation(tongue)), f"l{i:03}") for i, tongue in enumerate(tongues)
            for n in range(2 if i < 200 else 1)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(profiles) == 205
    asked = [(i, " ".join(random.permutation(tongues[i])[:30])) for i in (0, 199, 200, 204)]
    found = spark.createDataFrame(asked, "i int, text string").select(
        "i", language.identify_language(F.col("text"), profiles).alias("f")).collect()
    assert {r["i"]: (r["f"]["lang"], r["f"]["accepted"]) for r in found} == {i: (f"l{i:03}", True) for i, _ in asked}


def test_surrogates(spark):
    # made-up people and numbers
    rows = [(1, "Mrs Anna Kovacs (anna.k@mail.example.com) met Mr KOVACS at 10.20.30.40.", 0, ""),
            (2, "Call +1 (743) 555-3824 or +17435553824, card 4111 1111 1111 1111.", 0, ""), (3, None, 0, ""),
            (4, "nothing 12 here", 0, ""), (4, "nothing 12 here", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert out[3]["text"] is None and out[4]["text"] == "nothing 12 here"
    first = re.fullmatch(r"Mrs (\w+) (\w+) \(([a-z.]+)@([a-z.]+)\) met Mr ([A-Z]+) at ([\d.]+)\.", out[1]["text"])
    assert first and first[1] in surrogates.GIVEN["latin"]["f"] and first[2].upper() == first[5] != "KOVACS"
    phone = re.fullmatch(r"Call (\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d{11}), card ((?:\d{4} ){3}\d{4})\.", out[2]["text"])
    assert phone and re.sub(r"\D", "", phone[1]) == phone[2][1:] and surrogates.luhn(phone[3].replace(" ", "")) == 0

    many = spark.range(400).select(F.lit("given_f_latin").alias("kind"), F.concat(F.lit("n"), "id").alias("normal"))
    drawn = [r["surrogate"] for r in surrogates.assign_surrogates(many, "key").collect()]
    assert len(set(drawn)) == len(drawn) == 400


def test_every_form_of_entity_is_replaced_when_alone(spark):
    # made-up people and numbers
    forms = ["a@b.example", "1.2.3.4", "(743) 555-3824", "+1 (743) 555-3824", "+45 12 34 56 78", "+33 6 12 34 56 78",
             "+44 (0)20 7946 0000", "+4 5 1 2 3 4 5 6", "743-555-3824", "123-45-6789", "GB12 ABCD EFGH IJKL",
             "4111 1111 1111 1111", "41 11-11 11-11 11-11 11", "+٤٥ ١٢ ٣٤ ٥٦ ٧٨", "020 7946 0000", "0171/555 1234", "555 123 4567", "My name is Jon Kovacs", "je m'appelle Kovacs", "меня зовут Иван",
             *(f"{t} Kovacs" for t in surrogates.TITLES)]
    docs = spark.createDataFrame([(i, f"so {form} it is", 0, "") for i, form in enumerate(forms)], DOCS)
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    for i, form in enumerate(forms):
        assert out[i]["n_replaced"] > 0 and form not in out[i]["text"], form
        assert re.fullmatch(r"so .{5,} it is", out[i]["text"])


@pytest.mark.parametrize("text, names", [
    # made-up people
    ("Mr John Michael Smith said", "John Michael Smith"), ("Señora Ana García López.", "Ana García López"),
    ("Mr. John F. Kennedy's car", "John F Kennedy"), ("Prof. Dr. Anna Schmidt", "Anna Schmidt"),
    ("Herr Dr. Schmidt ist", "Schmidt"), ("Dr. med. Eva Müller-Klein ist", "Eva Müller Klein"),
    ("Herr von der Leyen kam", "von der Leyen"), ("Señor García y Señora López", "García López"),
    ("Mr. J.R.R. Tolkien. Then", "J R R Tolkien"), ("господин Иван Петров сказал", "Иван Петров")])
def test_whole_names_are_found(text, names):
    assert [text[start:end] for start, end, *_ in surrogates.entities_of(text)] == names.split()


@pytest.mark.parametrize("unit", ["iVBORw0KGgo", "a.b-", "7", "A1", "é"])
def test_long_unbroken_text_takes_no_time(unit):
    text = unit * (1_000_000 // len(unit))
    start = time.process_time()
    assert list(surrogates.entities_of(text)) == []
    assert time.process_time() - start < 1


def test_a_name_has_one_surrogate_under_every_title(spark):
    # made-up people
    rows = [(1, "Dr Anna Weber met Mrs Anna Weber. Weber said: Anna, WEBER's and Webers, no weber.", 0, ""),
            (2, " ".join(f"{title} N{c} Kovacs," for title in ("Dr", "Mr", "Mrs") for c in "abcdefghijklmnop"), 0, "")]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, DOCS), "key").collect()}
    given, family = re.match(r"Dr (\w+) (\w+) ", out[1]).groups()
    assert given in surrogates.GIVEN["latin"]["f"] and family != "Weber"
    assert out[1] == (f"Dr {given} {family} met Mrs {given} {family}. {family} said: {given}, {family.upper()}'s and "
                      f"{family}s, no weber.")
    drawn = re.findall(r"(?:Dr|Mr|Mrs) (\w+) \w+,", out[2])
    assert len(drawn) == 48 and len(set(drawn)) == 16 and drawn[:16] == drawn[16:32] == drawn[32:]


def test_names_of_both_genders_differ(spark):
    many = spark.range(60).select(F.concat(F.lit("given_"), F.element_at(F.array(*map(F.lit, "fmu")), (
        F.col("id") % 3 + 1).cast("int")), F.lit("_latin")).alias("kind"), F.concat(F.lit("n"), "id").alias("normal"))
    drawn = [r["surrogate"] for r in surrogates.assign_surrogates(many, "key").collect()]
    assert len(set(drawn)) == len(drawn) == 60


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    assert quality.measure(none).count() == 0
    assert packing.pack_documents(none, f"{tokenizers}/word_bpe_49k.json").count() == 0
    assert simhash.group_near_duplicates(none).count() == 0
    assert bpe.encode_documents(none, f"{tokenizers}/byte_bpe_50k.json").count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == 0
    assert secrets.scan_new_blobs(none).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 20 == 0).count() == 0
    pages, path = spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir(spark, "archive")
    warc.write_archive(pages, path)
    assert warc.read_archive(spark, path).count() == 0
