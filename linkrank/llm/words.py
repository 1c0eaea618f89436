"""Words of many texts at once, as 64-bit hashes.

An Arrow text column is one long run of bytes.  Word bounds and hashes are
taken from that run with array arithmetic, so no Python object is made per
word and a batch of any size costs a few passes over its bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: the blank, and tab to carriage return.
BLANKS = bytes([*range(0x09, 0x0E), 0x20])

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 18


class Words(NamedTuple):
    """Per word its hash, hashes of its first bytes and its place; per text its first word and byte."""

    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray | None = None

    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, SEGMENT + 1)
INVERSES = _powers(pow(BASE, -1, 1 << 64), SEGMENT + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _symbols(blanks: bytes) -> np.ndarray:
    """Byte to symbol: 0 parts words, A-Z become a-z, and the zero byte takes the free place of A."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[0] = 0x41
    table[list(blanks)] = 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _hash_long(symbols: np.ndarray) -> int:
    """The hash of one word of more than a segment, block by block."""
    total, shift, step = 0, 1, pow(BASE, SEGMENT, 1 << 64)
    for i in range(0, len(symbols), SEGMENT):
        part = symbols[i : i + SEGMENT]
        total += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * shift
        shift = shift * step % (1 << 64)
    return total % (1 << 64)


def find_words(texts: pa.Array, blanks: bytes = BLANKS, heads: tuple[int, ...] = ()) -> Words:
    """Every word of every text, with A-Z lower-cased.

    Words are runs of bytes not in ``blanks``; no word reaches from one text
    into the next.  ``heads`` asks for hashes of each word's first so many bytes.
    """
    raw, offsets = text_bytes(texts)
    n = len(raw)
    symbols = _symbols(blanks)[raw]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = symbols != 0
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    hashes, begun = np.empty(len(starts), np.uint64), np.empty((len(heads), len(starts)), np.uint64)
    a = 0
    while a < len(starts):
        s = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, s + SEGMENT, "right")))
        if ends[b - 1] - s > SEGMENT:
            hashes[a] = _hash_long(symbols[s : ends[a]])
            begun[:, a] = [_hash_long(symbols[s : s + head]) for head in heads]
        else:
            sums = np.zeros(ends[b - 1] - s + 1, np.uint64)
            np.cumsum(symbols[s : ends[b - 1]] * POWERS[: len(sums) - 1], out=sums[1:])
            u, v = starts[a:b] - s, ends[a:b] - s
            hashes[a:b] = (sums[v] - sums[u]) * INVERSES[u]
            for out, head in zip(begun, heads, strict=True):
                out[a:b] = (sums[np.minimum(v, u + head)] - sums[u]) * INVERSES[u]
        a = b
    return Words(mixed(hashes), mixed(begun), starts, ends, np.searchsorted(starts, offsets), offsets)


def slices(batch: pa.RecordBatch, column: int = 1, most_bytes: int = 1 << 23) -> list[pa.RecordBatch]:
    """A batch in parts of about ``most_bytes`` of text, which bounds the memory of work on them."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.searchsorted(ends, np.arange(most_bytes, ends[-1] if len(ends) else 0, most_bytes)) + 1)
    bounds = [0, *cuts.tolist(), len(batch)]
    return [batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False) if b > a]
