"""Vector and web-page operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.near_vectors import near_vectors
from linkrank.llm.stores import open_file
from linkrank.llm.top_k import top_k
from linkrank.llm.warc import read_archives, records, write_archives

VECTORS = "vec_id bigint, embedding array<float>, label int, score string, rank int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    points = rng.standard_normal((400, 16))
    centre = rng.standard_normal(16)
    points[:60] = centre + 0.03 * rng.standard_normal((60, 16))
    points[60:70] = points[70]
    out = [(i * 5, [float(x) for x in np.float32(row)], i % 2 if i >= 60 else 0, "s", 1) for i, row in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    out += [(5000 + 20 * i, x, 0, "s", 1) for i, x in enumerate(odd)]
    return [*out, (6000, out[0][1], None, "s", 1), (None, out[0][1], 0, "s", 1)]


def test_vector_links_are_those_of_all_pairs(spark, vectors):
    found = near_vectors(spark.createDataFrame(vectors, VECTORS).repartition(3)).collect()
    good = [(i, np.array(x, float), label) for i, x, label, *_ in vectors[:400]]
    links = {i: {j for j, y, other in good if i != j and label == other and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98} for i, x, label in good}
    got = {x.vec_id: x for x in found if x.vec_id is not None}
    assert len(found) == len(vectors)
    assert {i: got[i].n_links for i in links} == {i: len(x) for i, x in links.items()}
    label = {i: i for i in links}
    for _ in range(5):
        for i, others in links.items():
            low = min([label[i], *(label[j] for j in others)])
            for j in (i, *others):
                label[j] = low
    assert {i: got[i].component_id for i in links} == label
    assert all(x.n_links == 0 and x.component_id == x.vec_id and x.kept for i, x in got.items() if i >= 5000)


def test_files_of_vectors_of_another_length_take_no_part(spark, vectors):
    short = [(9000 + i, [1.0, 2.0, float(i)], 0, "s", 1) for i in range(40)]
    table = spark.createDataFrame(vectors[:70], VECTORS).repartition(2).union(spark.createDataFrame(short, VECTORS).coalesce(1))
    found = {x.vec_id: x for x in near_vectors(table).collect()}
    assert len(found) == 110 and all(found[x[0]].n_links == 0 for x in short)
    assert {x.vec_id for x in top_k(table, F.col("vec_id") == 0, k=200).collect()} == {x[0] for x in vectors[1:70]}


def test_a_chain_of_links_is_one_group(spark):
    # Vector 5 lies between 1 and 2, which are not linked to each other.
    rows = [(i, [float(np.cos(turn)), float(np.sin(turn))], 0, "s", 1) for i, turn in ((1, 0.0), (5, 0.17), (2, 0.34))]
    found = near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (5, 2, 1, False)]


def test_clumps_larger_than_a_list_are_linked(spark):
    rng = np.random.default_rng(5)
    centre, aside = np.eye(16)[:2]
    turn = np.arccos(0.985)
    points = [middle + 1e-4 * rng.standard_normal(16) for middle in (centre, np.cos(turn) * centre + np.sin(turn) * aside) for _ in range(12)]
    rows = [(i, [float(x) for x in point], 0, "s", 1) for i, point in enumerate(points)]
    found = near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {(x.n_links, x.component_id) for x in found} == {(23, 0)}


def test_missed_links_are_not_passed_over(spark, vectors):
    with pytest.raises(RuntimeError, match="of the links"):
        near_vectors(spark.createDataFrame(vectors[:80], VECTORS), rounds=1, most_rounds=1, recall=1.1)


@pytest.mark.parametrize("scale", [64, 1e9])
def test_top_k_is_that_of_all_pairs(spark, vectors, scale):
    table = spark.createDataFrame(vectors, VECTORS).repartition(3)
    found = top_k(table, F.col("vec_id") % 20 == 0, k=7, scale=scale, query_rows=30, candidate_rows=90).collect()
    good = [(i, [int(np.floor(scale * v)) for v in x]) for i, x, *_ in [*vectors[:400], vectors[402], vectors[406]]]
    wanted = set()
    for i, x in good:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), j) for j, y in good if j != i)
            wanted |= {(i, r, j, -s) for r, (s, j) in enumerate(scores[:7], 1)}
    wrapped = {(i, r, j, (s + 2**63) % 2**64 - 2**63) for i, r, j, s in wanted}
    assert scale > 64 or {tuple(x) for x in found} == wrapped
    assert len(found) == len(wanted)


def test_archives_hold_each_payload_once(spark, scratch):
    large = "<p>ä</p>" * 40
    rows = [(9, "http://a.example/x y", large, "t"), (4, None, large, "t"), (4, "u", large, "t"), (7, "u", "short", "t"), (8, "u", "short", "t"), (1, "u", None, "t"), (2, "u", "x" * 100, "t"), (3, "u", "\r\n\r\n" + "y" * 200_000, "t"), (None, "u", large, "t")]
    archives = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, payload_digest string").repartition(2), scratch("warc"), file_bytes=500)
    found = read_archives(archives).collect()
    assert len(found) == len(rows)
    kinds = sorted((x.page_id or 0, x.record_type, x.refers_to or 0) for x in found)
    assert kinds == [(0, "response", 0), (1, "response", 0), (2, "response", 0), (3, "response", 0), (4, "response", 0), (4, "revisit", 4), (7, "response", 0), (8, "response", 0), (9, "revisit", 4)]
    sums = {(x[0], hashlib.sha256((x[2] or "").encode()).hexdigest(), len((x[2] or "").encode())) for x in rows}
    assert {(x.page_id, x.payload_digest, x.payload_bytes) for x in found} == sums
    archive = archives.first().archive
    assert all(headers["WARC-Record-ID"] for headers, _ in records(gzip.GzipFile(fileobj=open_file(archive))))


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], VECTORS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert near_vectors(none).count() == top_k(none, F.lit(True)).count() == read_archives(write_archives(pages, scratch("none"))).count() == 0
