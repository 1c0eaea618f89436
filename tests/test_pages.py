"""Topic rankings, sources of rank, spellings, link history and the page catalogue on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

from model import close, ranks_after
from pyspark.sql import functions as F

from linkrank.functions.spelling import page_of
from linkrank.operators.events import counted_events, merge_link_events
from linkrank.operators.history import link_history, links_at
from linkrank.plans.pagerank import link_shares, prepare_graph, round_layout
from linkrank.plans.pages import page_spellings, top_page_sources, topic_ranks


def graph_of(seed: int, pages: int, links: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(f"p{rng.randrange(pages)}", f"p{rng.randrange(pages)}") for _ in range(links)]


def ranked_for(topic: str, links: list[tuple[str, str]], rounds: int) -> dict[str, float]:
    out = defaultdict(set)
    for a, b in links:
        out[a].add(b)
    if topic not in {x for link in links for x in link}:
        return {}
    ranks = {topic: 1.0}
    for _ in range(rounds):
        new = defaultdict(float, {topic: 0.15})
        for u, rank in ranks.items():
            for v in out.get(u, ()):
                new[v] += 0.85 * rank / len(out[u])
        ranks = dict(new)
    return ranks


def test_topic_rankings_are_independent(spark):
    links = [*graph_of(1, 30, 60), ("p1", "sink"), ("p1", "p1"), ("far", "away")]
    topics = ["p1", "p2", "sink", "far", "unknown", "p1"]
    got = defaultdict(dict)
    for x in topic_ranks(spark.createDataFrame(links, "src string, dst string"), topics).collect():
        got[x.topic][x.url] = x.rank
    assert set(got) == {"p1", "p2", "sink", "far"}
    for topic, ranks in got.items():
        assert close(ranks, ranked_for(topic, links, 10))


def test_spread_sources_pass_on_every_ranking(spark):
    links = spark.createDataFrame([("hub", f"p{i}") for i in range(20)] + [("a", "hub")], "src string, dst string")
    graph = prepare_graph(links, max_links_per_key=4)
    assert graph.heavy_edges is not None and graph.all_edges().count() == 21
    ranks = spark.createDataFrame([("t", "hub", 1.0), ("u", "hub", 3.0), ("u", "a", 2.0)], "topic string, url string, rank double")
    with round_layout(graph):
        shares = link_shares(graph, ranks, "topic").groupBy("topic").agg(F.count("*"), F.sum("share")).collect()
    assert {x[0]: (x[1], round(x[2], 9)) for x in shares} == {"t": (20, 1.0), "u": (21, 5.0)}


def test_contributions_and_base_add_up_to_the_rank(spark):
    links = graph_of(2, 40, 160)
    got = top_page_sources(spark.createDataFrame(links + links[:9], "src string, dst string"), k=7, rounds=4).collect()
    before, after = ranks_after(links, 3), ranks_after(links, 4)
    best = sorted(after, key=lambda x: (-after[x], x))[:7]
    assert {(x.url, x.source) for x in got} == {(v, u) for u, v in links if v in best and u in before}
    for url in best:
        given = [x for x in got if x.url == url]
        assert math.isclose(sum(x.contribution for x in given) + 0.15, after[url])
        assert all(math.isclose(x.share, x.contribution / after[url]) for x in given)


def spelled(url: str) -> str:
    """The page of a vertex, in plain Python."""

    def decode(run: re.Match) -> str:
        try:
            return unquote_to_bytes(run[0]).decode()
        except UnicodeDecodeError:
            return run[0]

    return re.sub("(?:%[0-9A-Fa-f]{2})+", decode, re.sub(r">\.\Z", ">", url)).lower()


def test_page_of_a_vertex(spark):
    urls = [
        "<A>", "<a>.", "<a>..", "<a>.\n", "<%C3%A9>", "<É>", "<%c3%89>", "<%2541>", "<%25%34%31>", "<%41%FF>", "<%FF>%41", "<%ED%A0%80>", "<%C0%AF>", "<%F4%90%80%80>",
        "<100%>", "<%4>", "<%zz%41>", "<ΟΔΟΣ>", "<ΣΑΣ_Σ>", "<İI>", "<%F0%9F%91%8D>", "", "%", "%%41", "<a%00b>", "<A%CC%81>", "<%E3%83%86" * 500,
    ]  # made-up addresses, several of them damaged on purpose
    table = spark.createDataFrame([(x,) for x in urls], "url string").select("url", page_of(F.col("url")).alias("page"))
    locale = spark._jvm.java.util.Locale
    usual = locale.getDefault()
    try:
        for language in ("en", "tr"):  # Turkish has a small i without a dot
            locale.setDefault(locale.forLanguageTag(language))
            assert {x.url: x.page for x in table.repartition(2).collect()} == {x: spelled(x) for x in urls}
    finally:
        locale.setDefault(usual)


def test_only_shared_pages_are_reported(spark):
    links = [("<a>", "<É>"), ("<a>", "<%C3%A9>"), ("<É>", "<a>."), ("b", "B"), ("<c>", "<d>"), ("<a>", "<a>")]
    got = {x.url: (x.page, x.in_degree, x.rank is None) for x in page_spellings(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert got == {"<a>": ("<a>", 1, False), "<a>.": ("<a>", 1, False), "<É>": ("<é>", 1, False), "<%C3%A9>": ("<é>", 1, False)}


EVENTS = "event_id long, event_time timestamp, ingest_time timestamp, op string, subject string, predicate string, object string, origin string"


def edits(seed: int, n: int) -> list[tuple]:
    """Made-up link edits with ties, repeated deliveries and edits that do not count."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    rows = [
        (i, start + dt.timedelta(hours=rng.randrange(12)), start, rng.choice(["add", "remove", " ADD", "move"]), f"<{rng.choice('abc')}>", "<p>", f"<{rng.choice('abc')}> ", None)
        for i in rng.sample(range(1000), n)
    ]
    return rows + rng.sample(rows, n // 4)


def test_history_replays_every_edit(spark):
    links = [("<a>", "<b>"), ("<b>", "<c>"), ("<a>", "<b>"), ("<x>", "<y>")]
    rows = edits(4, 80)
    table, events = spark.createDataFrame(links, "src string, dst string"), spark.createDataFrame(rows, EVENTS)
    history = link_history(table, counted_events(events)).cache()
    counted = sorted({(r[1], r[0], r[3].strip().lower(), r[4], r[6].strip()) for r in rows if r[3] != "move"})
    standing, periods = {x: None for x in links}, set()
    for moment in sorted({x[0] for x in counted}):
        for _, _, op, a, b in sorted({(a, b): x for x in counted if x[0] == moment for a, b in [x[3:]]}.values()):
            if op == "add":
                standing.setdefault((a, b), moment)
            elif (a, b) in standing:
                periods.add((a, b, standing.pop((a, b)), moment))
        at = {tuple(x) for x in links_at(history, F.lit(moment)).collect()} if moment.hour % 4 == 0 else None
        assert at is None or at == set(standing)
    periods |= {(*link, since, None) for link, since in standing.items()}
    assert sorted(map(tuple, history.collect()), key=str) == sorted(periods, key=str)
    current = merge_link_events(table, events)
    assert {tuple(x) for x in current.collect()} == {(x.src, x.dst) for x in history.where("valid_to IS NULL").collect()}
