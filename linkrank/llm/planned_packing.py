"""Packing by plan: how often to repeat each way of filling a window.

The ways to fill a window with a few pieces are enumerated by length class.  A
non-negative least-squares fit says how often to repeat each, so that together
they use the lengths that there are.  Pieces are then drawn for the plan, the
last ones of each window to fill it exactly where possible.  What is left is
packed greedily, and the emptiest windows are cut up to fill the others, so that
nothing is padded.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkrank.llm.tokens import tokenizer_file, word_ids
from linkrank.llm.words import slices

#: Classes of piece lengths, and pieces in a planned window at most.
CLASSES, DEPTH = 32, 6


class Piece(NamedTuple):
    """Some tokens of a text."""

    row: int
    start: int
    size: int


def fillings(room: int, most: int, parts: int) -> Iterator[tuple[int, ...]]:
    """Every way to fill ``room`` with at most ``parts`` classes in falling order, none above ``most``."""
    if not room:
        yield ()
    elif parts:
        for first in range(min(room, most), -(-room // parts) - 1, -1):
            for rest in fillings(room - first, first, parts - 1):
                yield first, *rest


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by active sets (Lawson and Hanson)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    least = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        pull = np.where(used, -np.inf, a.T @ (b - a @ x))
        if pull.max() <= least:
            break
        used[pull.argmax()] = True
        while True:
            z = np.zeros_like(x)
            z[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (z <= 0)
            if not low.any():
                break
            x += (x[low] / np.maximum(x[low] - z[low], 1e-300)).min() * (z - x)
            used &= x > least * 1e-3
            x[~used] = 0
        x = z
    return x


class Stock:
    """Pieces by length, with bit sets of the lengths in stock and of what each lacks to a window."""

    def __init__(self, pieces: list[Piece], length: int):
        self.length = length
        self.by_size: list[list[Piece]] = [[] for _ in range(length + 1)]
        self.sizes = self.lacking = 0
        for piece in pieces:
            self.by_size[piece.size].append(piece)
            self.sizes |= 1 << piece.size
            self.lacking |= 1 << length - piece.size

    def take(self, most: int, least: int = 1) -> list[Piece]:
        """The longest piece of ``least`` to ``most`` tokens, if any."""
        size = (self.sizes & ((1 << most + 1) - 1)).bit_length() - 1
        if size < least:
            return []
        piece = self.by_size[size].pop()
        if not self.by_size[size]:
            self.sizes ^= 1 << size
            self.lacking ^= 1 << self.length - size
        return [piece]

    def fill(self, room: int) -> list[Piece]:
        """One or two pieces of ``room`` tokens together, if any; else the longest that fits."""
        if not self.sizes >> room & 1:
            # Lengths in stock for which the rest of the room is in stock too.
            pairs = self.sizes & (self.lacking >> self.length - room) & ((1 << room) - 1)
            size = pairs.bit_length() - 1
            if size > 0 and (2 * size != room or len(self.by_size[size]) > 1):
                return self.take(size) + self.take(room - size)
        return self.take(room)


def planned_windows(stock: Stock, length: int) -> Iterator[list[Piece]]:
    """Windows of a few pieces, each way of filling one as often as the fit to the stock says."""
    unit = length // CLASSES
    sizes = np.array([len(x) for x in stock.by_size])
    classes = np.minimum((np.arange(length + 1) + unit // 2) // unit, CLASSES)
    histogram = np.bincount(classes, sizes, CLASSES + 1)[1:]
    ways = list(fillings(CLASSES, CLASSES, DEPTH))
    uses = np.stack([np.bincount(way, minlength=CLASSES + 1)[1:] for way in ways], 1).astype(float)
    repeats = np.round(non_negative_fit(uses, histogram)).astype(int)
    for way, times in zip(ways, repeats.tolist(), strict=True):
        for _ in range(times):
            window: list[Piece] = []
            for x in way[:-1]:
                room = length - sum(y.size for y in window)
                window += stock.take(min(x * unit + unit // 2, room), x * unit - unit // 2)
            if room := length - sum(x.size for x in window):
                window += stock.fill(room)
            if window:
                yield window


def pour(loose: list[Piece], room: int) -> list[Piece]:
    """Take ``room`` tokens off the end of ``loose``; the last piece taken may be cut."""
    taken = []
    while room:
        piece = loose.pop()
        if piece.size > room:
            loose.append(Piece(piece.row, piece.start + room, piece.size - room))
            piece = piece._replace(size=room)
        taken.append(piece)
        room -= piece.size
    return taken


def pack(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Windows that hold all pieces, each full or with a power of two of tokens."""
    stock = Stock(pieces, length)
    short: list[tuple[int, list[Piece]]] = []
    planned = list(planned_windows(stock, length))
    while window := planned.pop() if planned else stock.take(length):
        room = length - sum(x.size for x in window)
        while room and (fitting := stock.fill(room)):
            window += fitting
            room -= sum(x.size for x in fitting)
        if room:
            short.append((room, window))
        else:
            yield window
    # The emptiest windows are cut up to fill the others.
    windows = deque(sorted(short, key=lambda x: x[0]))
    loose: list[Piece] = []
    held = 0
    while windows:
        room, window = windows.popleft()
        while held < room and windows:
            left, emptied = windows.pop()
            loose += emptied
            held += length - left
        if held < room:
            loose += window
            held += length - room
            break
        yield window + pour(loose, room)
        held -= room
    while held:  # less than a window: a short one for each power of two in the number of tokens
        yield pour(loose, 1 << held.bit_length() - 1)
        held ^= 1 << held.bit_length() - 1


def pack_by_plan(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, pool_tokens: int = 1 << 22) -> DataFrame:
    """Place every document's tokens, with ``end_id`` behind them, in windows of ``length``.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are left out.  Texts
    of some ``pool_tokens`` tokens are planned together in the task that reads
    them, so nothing is shuffled and memory is bounded.  ``length`` must be a
    power of two, at least 64.  One row per piece: its document, start there and
    length, its ids (little-endian unsigned 32-bit), the document's tokens, its
    sequence and offset.  Sequences are full but for a few at the end of a pool,
    whose lengths are powers of two.  A null text is empty and gives one piece
    with the end id.  Repeated rows are packed as often as they occur; a null
    ``doc_id`` stays null.  An empty table gives no rows.
    """
    path = tokenizer_file(tokenizer, "word_bpe_49k.json")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def place(ids: pa.Array, encoded: list[np.ndarray], first_id: int) -> tuple[pa.RecordBatch, int]:
        pieces = [Piece(row, at, min(length, len(x) - at)) for row, x in enumerate(encoded) for at in range(0, len(x), length)]
        rows, number = [], first_id
        for number, window in enumerate(pack(pieces, length), first_id + 1):
            offset = 0
            for row, start, size in window:
                rows.append((row, start, size, encoded[row][start : start + size].astype("<u4").tobytes(), len(encoded[row]), number, offset))
                offset += size
        row, *columns = zip(*rows, strict=True)
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(x, y) for x, y in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *arrays], [x.split()[0] for x in schema.split(", ")]), number

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = word_ids(path), TaskContext.get().partitionId() << 40
        ids: list[pa.Array] = []
        encoded: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for part in slices(batch, most_bytes=pool_tokens):
                ids.append(part.column(0))
                encoded += [np.append(x, np.array(end_id, x.dtype)) for x in tokens.encode([x or "" for x in part.column(1).to_pylist()])]
                held += sum(map(len, encoded[-len(part) :]))
                if held >= pool_tokens:
                    packed, number = place(pa.concat_arrays(ids), encoded, number)
                    yield packed
                    ids, encoded, held = [], [], 0
        if encoded:
            yield place(pa.concat_arrays(ids), encoded, number)[0]

    return docs.select("doc_id", "text").mapInArrow(work, schema)
