"""Lost pages, regions, distances, related pages and the word index against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from linkrank.operators.search import search_index

LINKS = "src string, dst string"


def random_links(seed: int, pages: int, links: int, forward: bool = False) -> list[tuple[str, str]]:
    """Random links; ``forward`` ones mostly lead to later pages, so few loops arise."""
    rng = random.Random(seed)
    found = []
    for _ in range(links):
        a, b = rng.randrange(pages), rng.randrange(pages)
        if forward and a > b and rng.random() < 0.97:
            a, b = b, a
        found.append((f"p{a:03}", f"p{b:03}"))
    return found


def distances(links) -> dict[str, dict[str, int]]:
    """Clicks from each page to all pages it leads to, itself (0) included."""
    out = defaultdict(set)
    for a, b in links:
        out[a].add(b)
    found = {}
    for start in {x for link in links for x in link}:
        far, queue = {start: 0}, deque([start])
        while queue:
            u = queue.popleft()
            for v in out.get(u, ()):
                if v not in far:
                    far[v] = far[u] + 1
                    queue.append(v)
        found[start] = far
    return found


GRAPHS = [random_links(1, 40, 60), random_links(2, 60, 80, forward=True), random_links(3, 30, 40, forward=True), [("a", "b"), ("b", "c"), ("d", "d"), ("a", "c")], [("b", "c"), ("c", "b"), ("a", "d"), ("d", "a"), ("d", "c")]]


def regions_of(links) -> dict[str, str]:
    far = distances(links)
    sets = {frozenset(v for v in far[u] if u in far[v]) for u in far}
    core = min(sets, key=lambda x: (-len(x), min(x)))
    tied = distances(links + [(b, a) for a, b in links])[min(core)]
    one = min(core)

    def region(u: str) -> str:
        if u in core:
            return "core"
        if one in far[u]:
            return "upstream"
        return "downstream" if u in far[one] else "side" if u in tied else "island"

    return {u: region(u) for u in far}


def test_search_index(spark):
    labels = [("<a>", "en", "Old Town, old bridge"), ("<b>", "en", "TOWN-hall 2"), ("<c>", "en", "town"), ("<d>", "en", "Town"), ("<a>", "", "État"), ("<a>", "fr", " - "), ("<a>", "en", "Town")]
    ranks = [("<b>", 2.0), ("<c>", 2.0000001), ("<d>", 3.0), ("<x>", 9.0)]
    got = search_index(spark.createDataFrame(labels, "url string, lang string, label string"), spark.createDataFrame(ranks, "url string, rank double")).collect()
    rows = {(x.lang, x.word): [] for x in got}
    for x in sorted(got, key=lambda x: x.position):
        assert x.position == len(rows[x.lang, x.word]) + 1 and x.rank == dict(ranks).get(x.url)
        rows[x.lang, x.word].append(x.url)
    assert rows == {("en", "town"): ["<d>", "<b>", "<c>", "<a>"], ("en", "old"): ["<a>"], ("en", "bridge"): ["<a>"], ("en", "hall"): ["<b>"], ("en", "2"): ["<b>"], ("", "état"): ["<a>"]}
