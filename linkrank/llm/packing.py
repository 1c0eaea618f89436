"""Packing documents into fixed-length token sequences, best fit first.

A task keeps a fixed number of open sequences, found through a bit set in which
bit ``f`` says that some open sequence has ``f`` free tokens.  A piece goes
where it leaves the least room; when no open sequence fits and the number is
reached, the fullest one closes.  Pieces arrive batch by batch, the larger ones
of a batch first, which leaves less room unused.  Texts are tokenised and placed in the task
that reads them, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkrank.llm.tokens import token_ids, tokenizer_file
from linkrank.llm.words import slices


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, length: int, most_open: int, first_id: int = 0):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free = 0
        self.open = 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> int:
        """Remove one open sequence with ``free`` tokens of room."""
        found = self.by_free[free].pop()
        self.open -= 1
        if not self.by_free[free]:
            self.free ^= 1 << free
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens and the piece's offset there."""
        fitting = self.free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.next_id
            self.next_id += 1
        left = room - size
        if left:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.length - room


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """(start, size) of the pieces of ``n`` tokens: full ones, behind a shorter first one if need be."""
    short = n % length
    return ([(0, short)] if short else []) + [(at, length) for at in range(short, n, length)]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, most_open: int = 8192, end_id: int = 2) -> DataFrame:
    """Place every document's tokens, with ``end_id`` behind them, in sequences of ``length``.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are left out.  One
    row per piece: its document, number and start there, its ids (little-endian
    unsigned 32-bit), its sequence and offset.  A null text is empty and gives
    one piece with the end id.  Repeated rows are packed as often as they occur;
    a null ``doc_id`` stays null.  An empty table gives no rows.
    """
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(path)
        sequences = OpenSequences(length, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = ([x or "" for x in part.column(1).to_pylist()] for part in slices(batch))
            encoded = [np.append(ids, end_id).astype("<u4") for some in texts for ids in tokens.encode(some)]
            pieces = [(row, piece, start, size) for row, ids in enumerate(encoded) for piece, (start, size) in enumerate(cut(len(ids), length))]
            pieces.sort(key=lambda x: -x[3])
            for first in range(0, len(pieces), 2048):  # few at a time, as ids are copied
                some = pieces[first : first + 2048]
                rows = [(piece, start, size, encoded[row][start : start + size].tobytes(), *sequences.place(size)) for row, piece, start, size in some]
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([x[0] for x in some], pa.int64())), *arrays], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
