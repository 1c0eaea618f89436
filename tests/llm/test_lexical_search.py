"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from linkrank.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted: dict[int, set] = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows", [4096, 16])
def test_search_ranks_as_scoring_every_document_does(spark, rows):
    rng = np.random.default_rng(5)
    words = [f"W{i}" for i in range(300)] + ["Émile", "naïve", "日本語", "x" * 5000]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [rng.choice([" ", ", ", "\x00", "_"]).join(rng.choice(words, rng.integers(1, 120), p=weights / weights.sum())) for _ in range(300)]
    texts += [None, "", " .,;_ ", "w1 " * 5000, texts[0], texts[0].upper().replace("É", "é"), " ".join(rng.choice(words, 30_000))]
    docs = [(i * 7 % 400, text) for i, text in enumerate(texts)] + [(None, texts[1]), (0, texts[0])]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(90)] + [(90, None), (91, "?"), (92, "unheard"), (None, "w1"), (93, "w1 w2"), (93, "w3"), (94, texts[0])]
    table = spark.createDataFrame([(*x, "x", 1) for x in docs], "doc_id int, text string, term string, score int").repartition(3)
    asked = spark.createDataFrame([(*x, 1) for x in items], "item_id int, text string, weight int")
    got = sorted(map(tuple, search(asked, build_index(table, block_rows=rows), k=7).collect()))
    assert got == ranked(docs, items, 7)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(items, build_index(docs)).count() == 0
    assert search(items.limit(0), build_index(items.withColumnRenamed("item_id", "doc_id"))).count() == 0
