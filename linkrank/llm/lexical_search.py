"""Ranked lexical search over bit-sliced Bloom signatures.

An index block holds some thousand documents.  Each of its slices is a bitmap
with one bit per document, and a term is present, or occurs at least 2, 4, 8 or
16 times, only where all slices that its hashes name have the bit set.  Those
bitmaps overestimate, so the weighted sum over a query's terms bounds every
document's score from above.  The documents of the highest bounds are scored
exactly; those whose bound is below the k-th best score so far are excluded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.stores import read_arrays, write_arrays
from linkrank.llm.words import find_words, mixed, slices
from linkrank.storage import durable, scratch_path

#: Terms are runs of letters and digits; of the others, only ASCII characters part them.
PARTING = bytes(x for x in range(128) if not chr(x).isalnum())
#: Slices that a term sets, slices per entry of an average document, and how often terms are told apart (1, 2, 4, 8, 16 times).
HASHES, ROOM, LEVELS = 3, 12, 5
#: Queries per file and per step.
FILE_ITEMS, STEP_ITEMS = 1024, 64
CODEC = "zstd"
INDEX = "n_docs bigint, n_terms bigint, vocabulary array<bigint>, frequency array<bigint>, doc_ids binary, sizes binary, distinct binary, terms binary, times binary, slices binary, n_slices int"


class Index(NamedTuple):
    """Blocks of documents, and over all of them the documents with a term and their terms, repeats included."""

    blocks: DataFrame
    n_docs: int
    n_terms: int


def squeezed(x: np.ndarray) -> bytes:
    """An array's bytes, compressed, behind their number."""
    return x.nbytes.to_bytes(8, "little") + pa.compress(x.tobytes(), CODEC, asbytes=True)


def unsqueezed(x: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), CODEC), dtype)


def places(terms: np.ndarray, level: int, n_slices: int) -> np.ndarray:
    """The slices that each term sets at a level, one column per hash."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(HASHES * level)
    return (mixed(terms[:, None] + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n_slices)).astype(np.int64)


def index_block(ids: pa.Array, texts: pa.Array) -> tuple | None:
    """One row of ``INDEX``: documents that have a term; None if there are none."""
    words = find_words(texts, PARTING)
    sizes = np.diff(words.first)
    if not len(words.hashes):
        return None
    held = np.flatnonzero(sizes)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    keys, times = np.unique(np.repeat(np.arange(len(held)), sizes[held]) * len(vocabulary) + term, return_counts=True)
    doc, term = keys // len(vocabulary), keys % len(vocabulary)
    entries = sum(int((times >= 1 << level).sum()) for level in range(LEVELS))
    n_slices = max(64, ROOM * entries // len(held))
    bits = np.zeros((n_slices, len(held)), bool)
    for level in range(LEVELS):
        often = times >= 1 << level
        bits[places(vocabulary[term[often]], level, n_slices), doc[often, None]] = True
    arrays = (ids.take(pa.array(held)).to_numpy(), sizes[held], np.bincount(doc), term.astype(np.uint32), times.astype(np.uint32), np.packbits(bits, axis=1))
    return len(held), int(sizes.sum()), vocabulary.view(np.int64), np.bincount(term), *map(squeezed, arrays), n_slices


def build_index(docs: DataFrame, block_rows: int = 4096, block_bytes: int = 1 << 22) -> Index:
    """Index ``doc_id`` (an integer) and ``text`` for :func:`search`.

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z
    lower-cased.  Texts that are null or have no term are left out, and so are
    rows with a null doc_id; repeated rows count as documents of their own.  A
    block has at most ``block_rows`` documents and about ``block_bytes`` of text.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=block_bytes):
                for first in range(0, len(part), block_rows):
                    row = index_block(part.column(0).slice(first, block_rows), part.column(1).slice(first, block_rows))
                    if row:
                        kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.binary()] * 6 + [pa.int32()]
                        yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], [x.split()[0] for x in INDEX.split(", ")])

    blocks = durable(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, INDEX))
    total = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("d"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("t")).first()
    return Index(blocks, total.d, total.t)


def item_terms(items: DataFrame) -> DataFrame:
    """Every distinct term of each item: (item_id, term)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column(1), PARTING)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.text_of())), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    return rows.mapInArrow(work, "item_id bigint, term bigint").distinct()


def write_queries(items: DataFrame, index: Index, folder: str) -> list[str]:
    """Files of weighted query terms, some thousand items in each, that every search task reads in turn."""
    terms = durable(item_terms(items))
    found = index.blocks.select(F.explode(F.arrays_zip("vocabulary", "frequency")).alias("x")).select(F.col("x.vocabulary").alias("term"), F.col("x.frequency").alias("n"))
    frequency = found.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("df") + 1))).cast("bigint")
    n_files = -(-terms.select("item_id").distinct().count() // FILE_ITEMS) or 1
    weighted = terms.join(frequency, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0").withColumn("file", F.pmod(F.xxhash64("item_id"), F.lit(n_files)))

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("item_id")
        ids, first = np.unique(table["item_id"].to_numpy(), return_index=True)
        uri = f"{folder}/queries-{table['file'][0].as_py():06d}"
        write_arrays(uri, {}, [ids, np.r_[first, len(table)], table["term"].to_numpy().view(np.uint64), table["weight"].to_numpy()])
        return pa.table({"uri": [uri]})

    return sorted(x.uri for x in weighted.groupBy("file").applyInArrow(write, "uri string").collect())


class Block:
    """An index block ready to be searched."""

    def __init__(self, row: dict, index_docs: int, index_terms: int):
        self.vocabulary = np.array(row["vocabulary"], np.int64).view(np.uint64)
        self.doc_ids, sizes, distinct = (unsqueezed(row[x], np.int64) for x in ("doc_ids", "sizes", "distinct"))
        terms, self.times = (unsqueezed(row[x], np.uint32) for x in ("terms", "times"))
        self.keys = np.repeat(np.arange(len(distinct)) * len(self.vocabulary), distinct) + terms
        self.slices = unsqueezed(row["slices"], np.uint8).reshape(row["n_slices"], -1)
        self.damping = 8 * (10 + 90 * sizes * index_docs // index_terms)
        most = [(2 << level) - 1 for level in range(LEVELS - 1)]
        self.gains = np.stack([10**9 * x // (1000 * x + self.damping) for x in most] + [np.full(len(sizes), 10**6)]).astype(np.float32)

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """What each term adds at most to each document's score, per unit of weight."""
        out = np.zeros((len(terms), len(self.doc_ids)), np.float32)
        present = None
        for level in range(LEVELS):
            bits = np.bitwise_and.reduce(self.slices[places(terms, level, len(self.slices))], axis=1)
            present = bits if present is None else present & bits
            t, d = np.nonzero(np.unpackbits(present, axis=1, count=len(self.doc_ids)))
            out[t, d] = self.gains[level, d]
        return out

    def exact(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some documents for terms given by their places in the vocabulary."""
        wanted = docs[:, None] * len(self.vocabulary) + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        times = np.where(self.keys[at] == wanted, self.times[at], 0).astype(np.int64)
        return (weights * (10**9 * times // (1000 * times + self.damping[docs, None]))).sum(1)

    def search(self, queries: list[np.ndarray], best: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, documents, scores) that may be among a query's k best; ``best`` holds its k best scores so far."""
        _, first, terms, weights = queries
        for a in range(0, len(first) - 1, STEP_ITEMS):
            b = min(a + STEP_ITEMS, len(first) - 1)
            used, which = np.unique(terms[first[a] : first[b]], return_inverse=True)
            at = np.minimum(np.searchsorted(self.vocabulary, used), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == used
            row = np.cumsum(known) - 1
            gains = self.bounds(used[known])
            for q in range(a, b):
                own = which[first[q] - first[a] : first[q + 1] - first[a]]
                weight, own = weights[first[q] : first[q + 1]][known[own]], own[known[own]]
                if not len(own):
                    continue
                most = weight.astype(np.float32) @ gains[row[own]] * np.float32(1 + 1e-4)  # above the sum, however it is rounded
                top = np.argpartition(-most, k - 1)[:k] if len(most) > k else np.arange(len(most))
                scores = self.exact(top, at[own], weight)
                least = max(1, np.sort(np.r_[best[q], scores])[-k])
                rest = most >= least
                rest[top] = False
                rest = np.flatnonzero(rest)
                docs, scores = np.r_[top, rest], np.r_[scores, self.exact(rest, at[own], weight)]
                best[q] = np.sort(np.r_[best[q], scores])[-k:]
                kept = scores >= max(1, best[q, 0])
                if kept.any():
                    yield q, docs[kept], scores[kept]


def search(items: DataFrame, index: Index, k: int = 10) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank (from 1), doc_id, score.

    Takes ``item_id`` (an integer) and ``text``.  A term that ``df`` of N
    documents hold weighs w = floor(1000 * ln((2N + 2) / (2df + 1))); a document
    with n terms of L in all, tf of them the same, gets for it
    w * (10**9 * tf div (1000 * tf + 8m)), with m = 10 + (90 * n * N div L).
    Each of an item's terms counts once.  Only scores above 0 are returned,
    equal ones by doc_id.  Items that are null or have no known term find
    nothing, nor do rows with a null item_id; rows that share an item_id are one
    item.
    """
    spark = index.blocks.sparkSession
    files = write_queries(items, index, scratch_path(spark, "queries"))
    n_docs, n_terms = index.n_docs, index.n_terms

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1).to_pylist()[0], n_docs, n_terms)
                for uri in files:
                    queries = read_arrays(uri)[1]
                    scores = best.setdefault(uri, np.zeros((len(queries[0]), k), np.int64))
                    found = list(block.search(queries, scores, k))
                    if found:
                        ids = np.repeat(queries[0][[q for q, _, _ in found]], [len(x) for _, x, _ in found])
                        columns = ids, block.doc_ids[np.concatenate([x for _, x, _ in found])], np.concatenate([x for _, _, x in found])
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["item_id", "doc_id", "score"])

    searched = index.blocks.drop("n_docs", "n_terms", "frequency").mapInArrow(find, "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return searched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
