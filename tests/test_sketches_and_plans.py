"""Approximate reports within their bounds, and the shape of the round plan."""

from __future__ import annotations

import pytest
from model import close, links_of, ranks_after
from pyspark.sql import functions as F
from linkrank.operators.links import extract_links
from linkrank.plans import pagerank as PR
from linkrank.plans.jobs import rank_layout_benchmark
from linkrank.sources.tables import triple_lines
from linkrank.storage import durable


@pytest.fixture(scope="module")
def small(spark, sf):
    lines = triple_lines(spark, sf("sf0.001"))
    values = [r.value for r in lines.select("value").collect()]
    return extract_links(lines), links_of(values)


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_moves_only_shares(spark, small):
    links, _ = small
    graph = PR.prepare_graph(links, "url")
    ranks = PR.run_rounds(graph, PR.seed(graph), 1)
    with PR.round_layout(graph):
        plan = _executed(PR.step(graph, ranks))
    assert plan.count("Exchange") == 1, plan
    assert "hashpartitioning(dst" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("layout", [None, "url"])
def test_links_stay_put_when_session_partitions_differ(spark, small, layout):
    # The session asks for more shuffle partitions than the layout uses; the
    # rounds must still hash new ranks into the links' own partitions.
    links, _ = small
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        graph = PR.prepare_graph(links, layout, partitions=5)
        ranks = PR.run_rounds(graph, PR.seed(graph), 2)
        with PR.round_layout(graph):
            plan = _executed(PR.step(graph, ranks))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert plan.count("Exchange") == 1, plan
    assert "hashpartitioning(dst" in plan and ", 5)" in plan


def test_spread_sources_join_through_salted_copies(spark, small):
    links, _ = small
    graph = PR.prepare_graph(links, None, max_links_per_key=50)
    assert graph.heavy is not None
    ranks = PR.run_rounds(graph, PR.seed(graph), 1)
    with PR.round_layout(graph):
        plan = _executed(PR.step(graph, ranks))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2, plan
    assert any("hashpartitioning(dst" in line for line in exchanges)
    assert any("hashpartitioning(src" in line and "salt" in line for line in exchanges)
    assert "Broadcast" not in plan


def test_links_are_laid_out_unsorted(spark):
    # Made-up links with null and empty pages and a link that comes twice.
    rows = [("a", "b"), ("a", "b"), ("a", None), ("", "a"), (None, "a"), (None, None)]
    links = spark.createDataFrame(rows, "src string, dst string")
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    with PR.partitioned_rounds(spark, 3):
        laid_out = PR.with_out_degrees(links, degrees, 3)
        plan = _executed(laid_out)
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan, plan
    want = [("", "a", 1), ("a", "b", 3), ("a", "b", 3), ("a", None, 3)]
    assert sorted(map(tuple, laid_out.collect()), key=str) == sorted(want, key=str)


def test_plan_does_not_grow_with_rounds(spark, small):
    links, _ = small
    graph = PR.prepare_graph(links)
    three = PR.run_rounds(graph, PR.seed(graph), 3)
    nine = PR.run_rounds(graph, PR.seed(graph), 9)
    assert len(_executed(three)) == len(_executed(nine))


def test_layout_benchmark_reports_the_same_ranking_for_every_layout(spark):
    pairs = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d")]
    lines = spark.createDataFrame([(f"<{s}> <p> <{d}> .",) for s, d in pairs], "value string")
    report = rank_layout_benchmark(lines).collect()
    assert sorted((x.layout, x.rounds) for x in report) == [(x, n) for x in ("none", "ten", "url") for n in (3, 10)]
    for row in report:
        want = ranks_after([(f"<{s}>", f"<{d}>") for s, d in pairs], row.rounds)
        assert row.ranked_vertices == len(want) and row.seconds > 0
        assert row.top_rank == pytest.approx(max(want.values())) == pytest.approx(want[row.top_url])


def test_positions_run_without_python(spark):
    from linkrank.operators.reports import with_positions

    # Made-up ranking with ties, spread over several partitions.
    rows = [(f"u{i:03d}", float(i % 7)) for i in range(60)]
    ranks = spark.createDataFrame(rows, "url string, rank double").repartition(5)
    positioned = with_positions(ranks)
    plan = _executed(positioned)
    assert "Python" not in plan and "ArrowEval" not in plan
    got = sorted((r.position, r.url, r.rank) for r in positioned.collect())
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, u, x) for i, (u, x) in enumerate(want)]


def test_round_settings_are_restored(spark):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        with PR.partitioned_rounds(spark, 3):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
            assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
        assert spark.conf.get("spark.sql.adaptive.enabled") == before[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])


def test_checkpoints_keep_their_partitioning_and_scratch_paths_are_fresh(spark):
    from linkrank.storage import checkpoint_dir, scratch_path

    rows = spark.range(100).selectExpr("id % 7 as k", "id as v")
    with PR.partitioned_rounds(spark, 4):
        cut = durable(rows.repartition(4, "k"))
        plan = _executed(cut.groupBy("k").count())
    assert "Exchange" not in plan, plan
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(checkpoint_dir(spark).rstrip("/"))
