"""Token ids of a corpus in binary files, with compact document bounds.

A file holds, one after the other: the ids of its documents in ascending
``doc_id`` order, the document ids, the Elias-Fano parts of the bounds between
documents, a JSON footer, its length (8 bytes) and the mark ``TOKIDS01``.
Readers map a file into memory and jump to any document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.elias_fano import EliasFano
from linkrank.llm.stores import new_file, open_file
from linkrank.llm.tokens import token_ids, tokenizer_file
from linkrank.llm.words import slices
from linkrank.storage import durable

MARK = b"TOKIDS01"
FILES = "file string, first_doc bigint, n_docs bigint, n_tokens bigint"


class TokenFile:
    """One written file; ``document(i)`` gives the ids of its i-th document."""

    def __init__(self, uri: str):
        self.source = open_file(uri)
        size = self.source.size()
        tail = self._read(size - 16, 16)
        if tail[8:] != MARK:
            raise ValueError(f"{uri} is no token file")
        length = int.from_bytes(tail[:8], "little")
        self.footer = json.loads(self._read(size - 16 - length, length))
        self.dtype = np.dtype(self.footer["ids"])
        at, parts = self.footer["at"], []
        for count, kind in self.footer["parts"]:
            parts.append(np.frombuffer(self._read(at, count * np.dtype(kind).itemsize), kind))
            at += parts[-1].nbytes
        self.doc_ids, *bounds = parts
        self.bounds = EliasFano(self.footer["n"] + 1, self.footer["width"], *bounds)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read_buffer(size).to_pybytes() if size < 1 << 12 else self.source.read_buffer(size)

    def spans(self, first: int, last: int) -> np.ndarray:
        """Bounds of the documents from ``first`` to ``last``, one more than documents."""
        return self.bounds[np.arange(first, last + 1)].astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        wide = self.dtype.itemsize
        return np.frombuffer(self._read(start * wide, (end - start) * wide), self.dtype)

    def document(self, i: int) -> np.ndarray:
        return self.ids(*self.spans(i, i + 1))


class _Writer:
    """Takes documents in order and writes them as one file."""

    def __init__(self, out: pa.NativeFile, dtype: np.dtype):
        self.out, self.dtype, self.docs, self.sizes = out, dtype, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(self.dtype).tobytes())
        self.docs.append(doc_id)
        self.sizes.append(len(ids))

    def close(self) -> int:
        nulls = self.docs.count(None)  # they sort first
        bounds = EliasFano.of(np.r_[0, np.cumsum(self.sizes, dtype=np.int64)])
        parts = [np.array([x or 0 for x in self.docs], "<i8"), *bounds.parts()]
        tokens = sum(self.sizes)
        footer = {"ids": self.dtype.str, "n": len(self.docs), "nulls": nulls, "width": bounds.width, "at": tokens * self.dtype.itemsize, "parts": [[len(x), x.dtype.str] for x in parts]}
        for part in parts:
            self.out.write(part.tobytes())
        text = json.dumps(footer).encode()
        self.out.write(text + len(text).to_bytes(8, "little") + MARK)
        return tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, file_tokens: int = 1 << 26) -> DataFrame:
    """Write the ids of every text, ``end_id`` behind each, and return one row per file.

    Takes ``doc_id`` (an integer) and ``text``.  Files follow each other in
    ascending ``doc_id`` order, null ids first and rows of one id by text; a
    null text is empty.  A file closes at ``file_tokens``.  ``folder`` must lie
    on storage that all executors share.  An empty table writes no file.
    """
    path = tokenizer_file(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, number = token_ids(path), TaskContext.get().partitionId(), 0
        rows = ((i, ids) for batch in batches for b in slices(batch) for i, ids in zip(b.column(0).to_pylist(), tokens.encode([x or "" for x in b.column(1).to_pylist()]), strict=True))
        row = next(rows, None)
        while row:
            uri = f"{folder}/part-{part:06d}-{number:04d}.tokens"
            with new_file(uri) as out:
                writer, size = _Writer(out, tokens.dtype), 0
                while row and size < file_tokens:
                    writer.add(row[0], np.append(row[1], end_id))
                    size += len(row[1]) + 1
                    row = next(rows, None)
                total = writer.close()
            number += 1
            yield pa.RecordBatch.from_pydict({"file": [uri], "first_doc": pa.array([writer.docs[0]], pa.int64()), "n_docs": [len(writer.docs)], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return durable(ordered.mapInArrow(write, FILES))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of written files: ``doc_id``, ``start`` in the whole corpus, ``ids`` (little-endian unsigned 32-bit)."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    spread = placed.repartition(max(files.rdd.getNumPartitions(), 1), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                found = TokenFile(uri)
                for first in range(0, found.footer["n"], 2048):
                    last = min(first + 2048, found.footer["n"])
                    spans = found.spans(first, last)
                    ids = found.ids(spans[0], spans[-1]).astype("<u4")
                    cuts = spans - spans[0]
                    doc_ids = pa.array(found.doc_ids[first:last], mask=np.arange(first, last) < found.footer["nulls"])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(base + spans[:-1]), pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())], ["doc_id", "start", "ids"])

    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
