"""Byte-pair encoding and decoding of whole texts with a byte-level tokenizer.

Ordinary text is split by the tokenizer at word boundaries, so its ids are
looked up word by word (see ``tokens``).  A long stretch that the tokenizer
does not split (letters without blanks, a run of digits or rules) is one unit
to byte-pair merging and would occupy one task.  Such a stretch is cut into
leaves that Spark encodes in parallel, and neighbouring encodings are then
concatenated as a tree: around each join a window of tokens is encoded again,
and grows until its first token is the left side's and its last token the
right side's.  Every pair of neighbouring tokens has then been produced
together, which makes the result the encoding of the whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tokens import BYTE_CHARS, WORD_GAP, load_tokenizer, read_definition, word_ids

# Characters of an unsplit stretch that one task encodes.
LEAF_CHARS = 16_384
ENCODED = "ids array<int>, decoded string"
LINE_GAP = re.compile(r"\n(?=\S)(?<=\S\n)")


def encode_documents(docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``docs`` with the token ids of column ``text`` in column ``ids``, and the
    text that they decode to in ``decoded``, made in the same pass.

    A null text has no ids, as an empty one.  Repeated rows stay repeated;
    other columns pass through, but for these two, which are replaced.  Strings
    of special tokens within a text become their ids, as the tokenizers
    library does by default."""
    definition = read_definition(tokenizer_file)
    docs = docs.drop("ids", "decoded")
    encode = F.arrow_udf(_encoder(definition), f"struct<{ENCODED}>").asNondeterministic()
    unsplit = F.coalesce((F.length("text") > leaf_chars) & F.exists(
        F.split("text", " "), lambda run: F.length(run) > leaf_chars), F.lit(False))
    plain = docs.filter(~unsplit).withColumn("__encoded", encode("text")).select(*docs.columns, "__encoded.*")

    key = F.sha2(F.col("text"), 256)
    long = docs.filter(unsplit).withColumn("__text_key", key)
    texts = long.select("__text_key", "text").dropDuplicates(["__text_key"])
    leaves = (texts.mapInPandas(_cutter(definition, leaf_chars),
                                "__text_key string, seq int, run int, text string")
              .repartition("__text_key", "seq")
              .withColumn("ids", encode("text")["ids"]))
    whole = (leaves.select("__text_key", "seq", "run", "ids").groupBy("__text_key")
             .applyInPandas(_joiner(definition), f"__text_key string, {ENCODED}"))
    return plain.unionByName(long.join(whole, "__text_key").drop("__text_key"))


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids, special tokens included; null ids give an empty text."""
    return F.arrow_udf(_decoder(read_definition(tokenizer_file)), "string")(ids)


def encode_text(definition: str, text: str) -> bytes:
    """A text's ids as little-endian 32-bit numbers, by way of its lines and words."""
    bare, spaced = word_ids(definition, ""), word_ids(definition, " ")
    lines = []
    for line in LINE_GAP.split(text):
        first, *rest = WORD_GAP.split(line)
        lines.append(bare[first] + b"".join(map(spaced.__getitem__, rest)))
    return bare["\n"].join(lines)


def _encoder(definition: str):
    def encode(texts: pa.Array) -> pa.Array:
        packed = [encode_text(definition, t) if t else b"" for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    decode = _decoder(definition)
    return encode


def _decoder(definition: str):
    def decode(ids: pa.Array) -> pa.Array:
        table = token_bytes(definition)
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
        return pa.array([b"".join(map(table.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip(ends, ends[1:])], pa.string())
    return decode


_BYTES: dict[int, list[bytes]] = {}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id."""
    if (key := hash(definition)) not in _BYTES:
        tokenizer = load_tokenizer(definition)
        byte_of = {chr(c): b for b, c in BYTE_CHARS.items()}
        table = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
            table[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
        for i, added in tokenizer.get_added_tokens_decoder().items():
            table[i] = added.content.encode()
        _BYTES[key] = table
    return _BYTES[key]


def cut(definition: str, text: str, leaf_chars: int) -> list[tuple[int, str]]:
    """A text as (run, piece) in order.  Pieces of run 0 are encoded on their
    own; those that share another number are leaves of one unsplit stretch."""
    tokenizer = load_tokenizer(definition)
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    out, runs = [], 0
    for part in re.split(f"({'|'.join(special)})", text) if special else [text]:
        spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        start = 0
        for a, b in spans:
            if b - a <= leaf_chars:
                continue
            # white space just before the stretch is split by what follows it, so each unit of it stands alone
            solid = len(part[start:a].rstrip()) + start
            units = [(x, y) for x, y in spans if start <= x < a and y > solid]
            if (plain := part[start:units[0][0] if units else a]):
                out.append((0, plain))
            out += [(0, part[x:y]) for x, y in units]
            runs += 1
            out += [(runs, part[i:min(i + leaf_chars, b)]) for i in range(a, b, leaf_chars)]
            start = b
        if part[start:]:
            out.append((0, part[start:]))
    return out


def _cutter(definition: str, leaf_chars: int):
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["__text_key"], batch["text"]):
                found = cut(definition, text, leaf_chars)
                yield pd.DataFrame({"__text_key": key, "seq": range(len(found)), "run": [r for r, _ in found],
                                    "text": [t for _, t in found]})
    return pieces


def concatenate(definition: str, left: list[int], right: list[int]) -> list[int]:
    """The encoding of an unsplit stretch from those of its two parts."""
    tokenizer, table, width = load_tokenizer(definition), token_bytes(definition), 4
    while True:
        a, b = max(0, len(left) - width), min(len(right), width)
        while 0 < a and table[left[a]][0] & 0xC0 == 0x80:  # a window starts and ends between characters
            a -= 1
        while b < len(right) and table[right[b]][0] & 0xC0 == 0x80:
            b += 1
        window = b"".join(table[i] for i in left[a:] + right[:b]).decode("utf-8")
        middle = tokenizer.encode(window, add_special_tokens=False).ids
        if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
            return left[:a] + middle + right[b:]
        width *= 2


def _joiner(definition: str):
    def join(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("seq")
        out: list[int] = []
        for run, group in leaves.groupby((leaves["run"].diff().ne(0) | leaves["run"].eq(0)).cumsum(), sort=True):
            parts = [list(map(int, x)) for x in group["ids"]]
            while len(parts) > 1:
                parts = [concatenate(definition, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                         for i in range(0, len(parts), 2)]
            out += parts[0]
        return pd.DataFrame({"__text_key": [key[0]], "ids": [out],
                             "decoded": _decoder(definition)(pa.array([out], pa.list_(pa.int32()))).to_pylist()})
    return join
