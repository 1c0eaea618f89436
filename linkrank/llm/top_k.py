"""Exact top-k search by inner product: columnar branch and bound.

Candidates stand in vertical blocks, one row per dimension.  Scores grow by a
few dimensions at a time; after each step, what the remaining dimensions can
still add is bounded by the remaining masses of query and candidate, and
candidates that cannot reach the k-th best score any more are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.vectors import matrix, packed, unpacked, usual_length
from linkrank.storage import durable

#: Dimensions added per step, and candidates per vertical block.
STEP, BLOCK = 8, 4096


def remaining_mass(rows: np.ndarray) -> np.ndarray:
    """Length of each row's part behind every step's end, rounded up."""
    squares = np.add.reduceat(rows.astype(np.float64) ** 2, np.arange(0, rows.shape[1], STEP), axis=1)
    behind = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.c_[behind[:, 1:], np.zeros(len(rows))]) * (1 + 1e-9)


def search_block(query: np.ndarray, query_mass: np.ndarray, block: np.ndarray, masses: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the candidates of a vertical block that reach ``least``."""
    alive, scores = np.arange(block.shape[1]), np.zeros(block.shape[1], query.dtype)
    for step, first in enumerate(range(0, len(query), STEP)):
        part = block[first : first + STEP] if len(alive) == block.shape[1] else block[first : first + STEP, alive]
        scores = scores + query[first : first + STEP] @ part
        keep = scores + query_mass[step] * masses[alive, step] >= least
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
        if not len(alive):
            break
    return alive, scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, query_rows: int = 1024, candidate_rows: int = 1 << 14) -> DataFrame:
    """Each query's k best of all other vectors: query_id, rank (from 1), vec_id, score.

    Takes ``vec_id`` (an integer) and ``embedding``; components count as
    floor(scale * x).  ``is_query`` picks the queries.  Queries and candidates
    are dealt to blocks, and each pair of blocks is one group, so no side is
    broadcast or held whole.  Vectors that are null, of another length than most
    or hold null or non-finite components take no part, nor do rows without an id.
    Equal scores go to the smaller id; repeated rows are candidates of their own,
    but none for a query of the same id.  An empty table gives no rows.  Products beyond 2**53 are summed as 64-bit integers.
    """

    length = usual_length(vectors)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = matrix(batch.column(1), length)
            codes = packed(np.floor(rows * scale)) if len(at) else pa.array([], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), codes, batch.column(2).take(pa.array(at))], ["vec_id", "codes", "is_query"])

    source = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = durable(source.mapInArrow(clean, "vec_id bigint, codes binary, is_query boolean"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    candidate_blocks, query_blocks = -(-counts.n // candidate_rows) or 1, -(-counts.q // query_rows) or 1
    number = F.xxhash64("vec_id")
    every_candidate_block, every_query_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (candidate_blocks, query_blocks))
    queries = rows.where("is_query").withColumn("qb", F.pmod(number, F.lit(query_blocks)).cast("int")).withColumn("cb", every_candidate_block)
    candidates = rows.withColumn("cb", F.pmod(number, F.lit(candidate_blocks)).cast("int")).withColumn("qb", every_query_block)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            asked, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            q, c = unpacked(left["codes"], np.float64), unpacked(right["codes"], np.float64)
            if q.shape[1] == c.shape[1] and np.abs(q).max(initial=1) * np.abs(c).max(initial=1) * q.shape[1] >= 2**53:
                q, c = q.astype(np.int64), c.astype(np.int64)
            q_mass, c_mass = remaining_mass(q), remaining_mass(c)
            blocks = [(slice(i, i + BLOCK), np.ascontiguousarray(c[i : i + BLOCK].T)) for i in range(0, len(c), BLOCK)]
            for i, query in enumerate(q):
                scores, places, least = np.zeros(0, q.dtype), np.zeros(0, int), -np.inf
                for where, block in blocks:
                    alive, found = search_block(query, q_mass[i], block, c_mass[where], least)
                    alive = alive + where.start
                    other = ids[alive] != asked[i]
                    scores, places = np.r_[scores, found[other]], np.r_[places, alive[other]]
                    top = best(scores, ids[places], k)
                    scores, places = scores[top], places[top]
                    if len(scores) == k:
                        least = scores[-1] * (1 - 1e-12 * np.sign(scores[-1]))
                out.append((np.full(len(places), asked[i]), ids[places], scores.astype(np.int64)))
        columns = [np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out, strict=True) if out else [()] * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
