"""The ranking recurrence on hand-computed graphs, in every layout."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from model import as_dict, close, ranks_after

from linkrank.operators import ranking as R
from linkrank.operators.links import distinct_links, out_degree
from linkrank.plans import pagerank as PR
from linkrank.plans.pagerank import pagerank, prepare_graph, rank_history, rank_until_stable, top_stability

GRAPHS = {
    "cycle": "a>b b>c c>a",
    "basic": "a>b a>c b>c c>a",
    "repeat": "a>b a>b a>c b>a c>a",
    "feeder": "s>a a>b b>a",
    "chain": "a>b b>c",
    "leak": "a>a a>z",
}

# (graph, rounds, expected ranks); pages not listed must be absent.
GOLDEN = [
    ("cycle", 10, {"a": 1.0, "b": 1.0, "c": 1.0}),
    ("basic", 1, {"a": 1.0, "b": 0.575, "c": 1.425}),
    ("basic", 2, {"a": 1.36125, "b": 0.575, "c": 1.06375}),
    ("basic", 3, {"a": 1.0541875, "b": 0.72853125, "c": 1.21728125}),
    ("repeat", 1, {"a": 1.85, "b": 0.575, "c": 0.575}),
    ("feeder", 1, {"a": 1.85, "b": 1.0}),
    ("feeder", 2, {"a": 1.0, "b": 1.7225}),
    ("chain", 0, {"a": 1.0, "b": 1.0}),
    ("chain", 2, {"c": 1.0}),
    ("chain", 3, {}),
    ("leak", 2, {"a": 0.394375, "z": 0.394375}),
]

# Every layout, and the balanced one with every source spread out.
LAYOUTS = [(None, None), (None, 1), ("url", None), (10, None), (3, None)]


def links_df(spark, graph: str):
    pairs = [tuple(e.split(">")) for e in GRAPHS[graph].split()]
    return spark.createDataFrame(pairs, "src string, dst string")


@pytest.mark.parametrize("layout,per_key", LAYOUTS)
@pytest.mark.parametrize("graph,rounds,expected", GOLDEN)
def test_golden_graphs(spark, graph, rounds, expected, layout, per_key):
    got = as_dict(pagerank(links_df(spark, graph), rounds, layout=layout, max_links_per_key=per_key))
    assert close(got, expected, rel=1e-12), got


@pytest.mark.parametrize("graph,rounds,expected", [g for g in GOLDEN if g[1] == 1])
def test_one_round_operators_on_flat_links(spark, graph, rounds, expected):
    links = distinct_links(links_df(spark, graph))
    degrees = out_degree(links)
    ranks = R.rank_round(links, degrees, R.seed_ranks(degrees))
    assert close(as_dict(ranks), expected, rel=1e-12)
    assert "collect_set" not in ranks._jdf.queryExecution().toString()


def test_negative_rounds_refused(spark):
    with pytest.raises(ValueError):
        pagerank(links_df(spark, "basic"), -1)


def test_empty_graph_gives_empty_ranks(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert pagerank(empty, 3).count() == 0


def test_history_and_stable_rounds(spark):
    links = links_df(spark, "basic")
    hist = rank_history(links, 3).collect()
    for k in range(4):
        assert close({r.url: r.rank for r in hist if r.round == k}, ranks_after(
            [tuple(e.split(">")) for e in GRAPHS["basic"].split()], k))
    stable = rank_until_stable(links_df(spark, "cycle"))
    assert {r.rounds for r in stable.collect()} == {1}


def test_only_links_between_linking_pages_are_followed_every_round(spark, monkeypatch):
    pairs = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("a", "end"), ("c", "end"), ("c", "stop")]
    followed = []
    step = PR.step
    monkeypatch.setattr(PR, "step", lambda graph, ranks: followed.append(graph.all_edges().count()) or step(graph, ranks))
    rows = PR.rank_until_stable(spark.createDataFrame(pairs, "src string, dst string"), tolerance=0.05).collect()
    rounds = rows[0].rounds
    assert rounds > 3 and followed[0] == 4 and followed.count(4) == rounds and followed.count(3) <= 4
    assert close({r.url: r.rank for r in rows}, ranks_after(pairs, rounds))


def test_spread_sources_have_bounded_keys(spark):
    pairs = [("hub", f"p{i}") for i in range(50)] + [(f"p{i}", "hub") for i in range(50)]
    links = spark.createDataFrame(pairs, "src string, dst string")
    graph = prepare_graph(links, None, max_links_per_key=10)
    assert [(r.url, r.salts) for r in graph.heavy.collect()] == [("hub", 5)]
    assert graph.heavy_edges.count() == 50 and graph.edges.count() == 50
    buckets = graph.heavy_edges.groupBy("salt").count().collect()
    assert {r.salt for r in buckets} <= set(range(5)) and max(r["count"] for r in buckets) <= 25
    assert close(as_dict(pagerank(links, 5, max_links_per_key=10)), ranks_after(pairs, 5))


edge = st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefg"))


@settings(max_examples=12, deadline=None)
@given(st.lists(edge, min_size=0, max_size=25), st.integers(min_value=0, max_value=6))
def test_random_graphs_match_model(spark, pairs, rounds):
    links = spark.createDataFrame(pairs, "src string, dst string")
    got = as_dict(pagerank(links, rounds, max_links_per_key=2))
    want = ranks_after(pairs, rounds)
    assert close(got, want)
    assert all(v >= 0.15 - 1e-12 for v in got.values()) or rounds == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(edge, min_size=1, max_size=20), st.randoms())
def test_order_and_repeats_do_not_matter(spark, pairs, rnd):
    shuffled = pairs + pairs[: len(pairs) // 2]
    rnd.shuffle(shuffled)
    a = as_dict(pagerank(spark.createDataFrame(pairs, "src string, dst string"), 4))
    b = as_dict(pagerank(spark.createDataFrame(shuffled, "src string, dst string"), 4, layout="url"))
    assert close(a, b)


def _top_stability_by_hand(pairs, rounds: int, k: int):
    def best(ranks):
        return sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0]))[:k]

    tops = [best(ranks_after(pairs, r)) for r in range(rounds + 1)]
    rows = {}
    for r in range(1, rounds + 1):
        now, before = tops[r], tops[r - 1]
        top = now[0] if now else (None, None)
        previous = before[0][0] if before else None
        kept = len({u for u, _ in now} & {u for u, _ in before})
        rows[r] = (top[0], top[1], top[0] != previous, kept)
    return rows


@pytest.mark.parametrize("graph", ["basic", "feeder", "chain", "leak"])
def test_top_stability_matches_model(spark, graph):
    pairs = [tuple(e.split(">")) for e in GRAPHS[graph].split()]
    got = {
        r["round"]: (r["top_url"], r["top_rank"], r["top_changed"], r["top_k_kept"])
        for r in top_stability(links_df(spark, graph), rounds=4, k=2).collect()
    }
    want = _top_stability_by_hand(pairs, 4, 2)
    assert got.keys() == want.keys()
    for r in want:
        g, w = got[r], want[r]
        assert (g[0], g[2], g[3]) == (w[0], w[2], w[3]), r
        assert (g[1] is None and w[1] is None) or abs(g[1] - w[1]) < 1e-12


def test_every_heavy_source_is_split(spark):
    # Three sources with 4, 6 and 12 links, all above the limit of 3.
    pairs = [("h1", f"a{i}") for i in range(4)] + [("h2", f"b{i}") for i in range(6)]
    pairs += [("h3", f"c{i}") for i in range(12)] + [(f"c{i}", "h1") for i in range(12)]
    links = spark.createDataFrame(pairs, "src string, dst string")
    graph = prepare_graph(links, None, max_links_per_key=3)
    assert sorted((r.url, r.salts) for r in graph.heavy.collect()) == [("h1", 2), ("h2", 2), ("h3", 4)]
    assert close(as_dict(pagerank(links, 4, max_links_per_key=3)), ranks_after(pairs, 4))
