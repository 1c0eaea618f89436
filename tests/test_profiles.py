"""Graph profiles against counts made by hand in plain Python."""

from __future__ import annotations

import collections
import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.operators import profiles as P
from linkrank.operators.links import dealt_by_pair, distinct_links, extract_links

edge = st.tuples(st.sampled_from("abcdef"), st.sampled_from("abcdef"))


def _pages_by_hand(pairs):
    distinct = set(pairs)
    out_deg = collections.Counter(s for s, _ in distinct)
    in_deg = collections.Counter(d for _, d in distinct)
    rows = collections.Counter(s for s, _ in pairs)
    pages = set(out_deg) | set(in_deg)
    return {
        u: (out_deg[u], in_deg[u], int((u, u) in distinct), rows[u])
        for u in pages
    }


@settings(max_examples=15, deadline=None)
@given(st.lists(edge, min_size=0, max_size=30))
def test_page_table_matches_hand_counts(spark, pairs):
    links = spark.createDataFrame(pairs, "src string, dst string")
    got = {
        r.url: (r.out_degree, r.in_degree, r.self_loops, r.line_rows)
        for r in P.page_table(links).collect()
    }
    assert got == _pages_by_hand(pairs)


def test_profile_reports_on_repeats_and_loops(spark):
    # Made-up links: a repeated pair, a self-loop, a sink (d) and a page with
    # no inbound link (s).
    pairs = [("s", "a"), ("a", "b"), ("a", "b"), ("b", "a"), ("b", "b"), ("b", "d")]
    links = spark.createDataFrame(pairs, "src string, dst string")
    assert {tuple(r) for r in P.sink_pages(links).collect()} == {("d", 1)}
    assert {tuple(r) for r in P.unlinked_sources(links).collect()} == {("s", 1)}
    assert {tuple(r) for r in P.self_loops(links).collect()} == {("b", 3)}
    hist = {(r.direction, r.degree): r.vertices for r in P.degree_histogram(links).collect()}
    assert hist == {("out", 1): 2, ("out", 3): 1, ("in", 1): 1, ("in", 2): 2}


def test_graph_profile_of_lines_and_of_nothing(spark):
    lines = spark.createDataFrame(
        [("<a> <p> <b> .",), ("<a> <p> <b> .",), ("<b> <p> <b> .",), ("<b> <q> <c> .",)], "value string"
    )
    row = P.graph_profile(lines).first().asDict()
    assert row == {
        "line_rows": 4, "links": 3, "vertices": 3, "self_loops": 1,
        "no_inbound": 1, "sinks": 1, "max_out": 2, "max_in": 2,
    }
    empty = spark.createDataFrame([], "value string")
    assert P.graph_profile(empty).first().asDict() == dict.fromkeys(row, 0)


def _scans_of(df, column: str) -> int:
    # The plan before execution; an executed adaptive plan prints its final
    # and its initial form, which would list every scan twice.
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan \w+ \[([^\]]*)\]", plan)
    return sum(1 for cols in scans if column in [c.split("#")[0].strip() for c in cols.split(",")])


def test_profiles_read_the_dump_text_once(spark, sf):
    from linkrank.plans import graph_queries as gq

    folder = sf("sf0.001")
    for query in (gq.graph_profile, gq.sink_pages, gq.self_loops, gq.degree_histogram,
                  gq.file_line_profile, gq.predicate_counts):
        df = query(spark, folder)
        assert _scans_of(df, "value") == 1, query.__name__


def test_pairs_are_dealt_over_tasks_that_follow_their_number(spark):
    pairs = spark.range(1000).selectExpr("concat('a', id % 7) AS src", "concat('b', id % 400) AS dst")
    dealt = dealt_by_pair(pairs, rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 20
    # The session's 4 shuffle partitions could hold them, but Spark would merge those.
    assert dealt_by_pair(pairs, rows_per_task=500).rdd.getNumPartitions() == 4
    assert dealt_by_pair(pairs, rows_per_task=1000) is pairs
    # Grouping keeps to these tasks: no task gets more pairs because the session has few partitions.
    grouped = distinct_links(dealt)
    assert grouped.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, grouped.collect())) == sorted(set(map(tuple, pairs.collect())))


@pytest.mark.parametrize("report", [P.degree_histogram, P.graph_profile, P.self_loops, P.sink_pages])
def test_page_reports_bound_the_rows_of_a_task(spark, monkeypatch, report):
    monkeypatch.setattr(P, "dealt_by_pair", partial(dealt_by_pair, rows_per_task=50))
    # Made-up links: three tasks' worth, fewer than the session's shuffle partitions.
    lines = spark.range(150).selectExpr("concat('a', id % 7, ' links b', id) AS value")
    plan = report(lines if report is P.graph_profile else extract_links(lines))._jdf.queryExecution().executedPlan().toString()
    dealt = [x for x in plan.splitlines() if "REPARTITION_BY_NUM" in x]
    assert len(dealt) == 1 and ", 4)" in dealt[0], plan
