"""Token ids of many texts at once, with the ids of frequent words kept.

Byte-pair tokenizers never merge across a word boundary, so a text's ids are
the ids of its words in a row.  A worker keeps the ids of the short words it
has met; only new words go through the tokenizers library.
"""

from __future__ import annotations

import os
import re

import numpy as np

# Memory for the words kept per Python worker, and the longest word kept.
KEPT_BYTES = 128_000_000
KEPT_LENGTH = 48
# What a kept word takes besides its characters and ids: the heads of two objects and its place in the dictionary.
ENTRY_BYTES = 200

# A single blank between two characters that no tokenizer takes for white space.
WORD_GAP = re.compile(r" (?=\S)(?<=\S )")

_LOADED: dict[tuple, object] = {}


def load_tokenizer(definition: str):
    """The tokenizer of a definition (the text of its JSON file), without
    truncation and padding; parsed once per worker."""
    from tokenizers import Tokenizer
    key = ("tokenizer", hash(definition))
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[key] = tokenizer
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The tokenizer file's text, read on Spark's driver and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


# A byte-level vocabulary writes each byte as a printable character: the printable ones of Latin-1 stand for
# themselves, the others follow from U+0100 in order.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: b for b in SHOWN} | {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*SHOWN}))}


class WordIds(dict):
    """Word to the little-endian 32-bit ids of ``prefix + word``.  All of a
    worker's dictionaries share its memory and are emptied together."""

    every: list[WordIds] = []
    kept_bytes = 0

    def __init__(self, tokenizer, prefix: str):
        super().__init__()
        self.tokenizer = tokenizer
        self.prefix = prefix
        self.every.append(self)
        self.folds_case = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "\u0100":
            # letters of one alphabet are one unit to the tokenizer, so its merges apply at once
            unit = (self.prefix + (word.lower() if self.folds_case else word)).encode().decode("latin-1")
            found = [t.id for t in self.tokenizer.model.tokenize(unit.translate(BYTE_CHARS))]
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            return self[word[:-1]] + self.mark(word[-1])
        else:
            found = self.tokenizer.encode(self.prefix + word, add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            WordIds.kept_bytes += ENTRY_BYTES + len(word) + len(ids)
            if WordIds.kept_bytes > KEPT_BYTES:
                for kept in self.every:
                    kept.clear()
                WordIds.kept_bytes = 0
            self[word] = ids
        return ids

    def mark(self, mark: str) -> bytes:
        """Ids of a punctuation mark that follows a word without a blank."""
        if (key := ("", mark)) not in self:
            self[key] = np.array(self.tokenizer.encode(mark, add_special_tokens=False).ids, "<u4").tobytes()
        return self[key]


def word_ids(definition: str, prefix: str) -> WordIds:
    key = ("words", hash(definition), prefix)
    if key not in _LOADED:
        _LOADED[key] = WordIds(load_tokenizer(definition), prefix)
    return _LOADED[key]
