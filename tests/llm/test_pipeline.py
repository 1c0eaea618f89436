"""Every stage of the corpus pipeline on small, odd tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from linkrank.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words int, spans int, whole int, of int, key int, hash int, id int"
CALM = [f"calm{i}" for i in range(60)]
RUDE = ["idiot", "scum", "vermin"]  # stand-ins for insults, made up for the test


def text_of(seed: int, toxic: bool = False) -> str:
    rng = np.random.default_rng(seed)
    words = rng.choice(CALM, 40).tolist()
    for at in range(0, 40, 4) if toxic else ():
        words[at] = RUDE[at % 3]
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows = [(i, text_of(i, i % 5 == 0), "en", ["a", "b", None][i % 3]) for i in range(1, 121)]
    rows += [(200, rows[6][1], "en", "a"), (201, None, None, "a"), (202, "", "en", None), (None, text_of(500), "en", "a"), (203, text_of(501), "en", "b"), (203, text_of(502), "en", "b"), rows[7], rows[7]]
    path = scratch("corpus")
    spark.createDataFrame([(*x, len(x[1] or ""), "x", *range(7, 14)) for x in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = documents(spark, folder)
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    toxic = {i for i in range(1, 121) if i % 5 == 0}
    ids = [x.doc_id for x in left.select("doc_id").collect()]
    assert not toxic & set(ids)
    assert sorted(ids, key=str) == sorted((x.doc_id for x in docs.select("doc_id").collect() if x.doc_id not in toxic), key=str)


def test_one_of_each_group_stays_and_texts_that_share_an_id_both_do(spark, folder):
    docs = documents(spark, folder)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns
    ids = [x.doc_id for x in left.select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([*range(1, 121), 201, 202, 203, 203, None], key=str)


def test_mixing_keeps_columns_and_whole_texts(spark, folder):
    docs = documents(spark, folder)
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    known = {x.text for x in docs.collect()}
    rows = mixed.collect()
    assert all(x.n_chars == len(x.text) and x.spans == 8 for x in rows)
    assert sum(x.text in known for x in rows) > len(rows) / 2


def test_stages_run_in_turn(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.count() > 90


@pytest.mark.parametrize("stage", [x for _, x in corpus_pipeline.STAGES], ids=[x for x, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, folder, stage):
    assert stage(spark, documents(spark, folder).limit(0), folder).count() == 0


def test_hold_out_and_columns_of_the_reports(spark, folder):
    scores = queries.toxic_documents(spark, folder).collect()
    assert len(scores) == 128 and {x.predicted == (x.score >= 0.3) for x in scores} == {True}
    assert {x.doc_id for x in scores if x.held_out} == {x.doc_id for x in scores if x.doc_id is not None and zlib.crc32(str(x.doc_id).encode()) % 4 == 2}
    packed = queries.planned_sequences(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32"]
