"""Packing token sequences into training windows of fixed length.

Sum-of-squares packing places documents as they come.  A level array counts
the partly filled windows by fill; each document goes where the sum of the
squared counts becomes smallest, which keeps the fills spread out so that a
fitting window is nearly always at hand.  Documents longer than a window fill
whole windows first.  Every task packs its own rows, so nothing is shuffled.
Windows still partly filled at the end, or when too many are open, are
poured together: their pieces are cut to fill whole windows, and what is left
over goes to short windows whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cadastra.llm.tokens import read_definition, word_ids

WINDOW = 4096
# Partly filled windows that a task keeps open: 2,048 of at most 16 KB each.
OPEN_WINDOWS = 2048


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    tokens: bytes  # little-endian 32-bit ids
    doc_tokens: int

    def size(self) -> int:
        return len(self.tokens) // 4

    def part(self, first: int, end: int) -> Piece:
        return self._replace(start=self.start + first, tokens=self.tokens[4 * first:4 * end])


class Packer:
    """Windows being filled.  ``closed`` gets the pieces of each full window."""

    def __init__(self, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.window = window
        self.open_windows = open_windows
        self.levels = np.zeros(window + 1, np.int64)
        self.at_level: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.closed: list[list[Piece]] = []

    def add(self, document: Piece) -> None:
        size = document.size()
        whole = size - size % self.window
        self.closed += [[document.part(i, i + self.window)] for i in range(0, whole, self.window)]
        if whole < size:
            self._place(document.part(whole, size))
            if self.levels.sum() > self.open_windows:
                self.pour()

    def _place(self, piece: Piece) -> None:
        n, size = self.levels, piece.size()
        last = self.window - size
        # a window that goes from fill h to h + size changes the sum of squares by 2 (n[h + size] - n[h]) + 2,
        # one that becomes full by 1 - 2 n[h], and a new one by 2 n[size] + 1
        change = 2 * (n[size:] - n[:last + 1]) + 2
        change[last] = 1 - 2 * n[last]
        change[n[:last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * n[size] + 1
        level = last - int(np.argmin(change[::-1]))  # the fullest among equals
        pieces = []
        if level:
            pieces = self.at_level[level].pop()
            n[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            self.closed.append(pieces)
        else:
            self.at_level[level + size].append(pieces)
            n[level + size] += 1

    def pour(self) -> None:
        """Closes every open window, cutting pieces so that no window needs padding."""
        pieces = [p for level in self.at_level for window in level for p in window]
        total = sum(p.size() for p in pieces)
        sizes = [self.window] * (total // self.window)
        sizes += [1 << bit for bit in reversed(range(self.window.bit_length())) if total % self.window >> bit & 1]
        for size in sizes:
            window, room = [], size
            while room:
                piece = pieces.pop()
                if piece.size() > room:
                    pieces.append(piece.part(room, piece.size()))
                    piece = piece.part(0, room)
                window.append(piece)
                room -= piece.size()
            self.closed.append(window)
        self.levels[:] = 0
        self.at_level = [[] for _ in range(self.window + 1)]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Training sequences of the texts, one row per piece of a document:
    ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``tokens`` (the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).

    Each document ends with ``end_id``; a null text is empty and is that id
    alone.  Repeated rows are packed each.  Sequences hold ``window`` tokens
    (a power of two) or a smaller power of two, so none needs padding.
    Columns besides ``doc_id`` and ``text`` are not used.  A sequence belongs
    to one task; its id is made of the task's partition and a running number."""
    definition = read_definition(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = word_ids(definition, ""), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, open_windows)
        sequence = TaskContext.get().partitionId() << 33

        def closed() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in packer.closed:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, p.size(), p.tokens, p.doc_tokens, sequence, offset))
                    offset += p.size()
                sequence += 1
            packer.closed = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, COLUMN_TYPES)], COLUMNS)

        for batch in batches:
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                # the tokenizer drops white space, so words can be looked up one by one
                tokens = b"".join(map(ids_of.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                packer.add(Piece(doc_id, 0, tokens, len(tokens) // 4))
                if len(packer.closed) >= 1000:
                    yield closed()
        packer.pour()
        yield closed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


COLUMNS = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
COLUMN_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
PIECE_SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, "
                "offset long")
