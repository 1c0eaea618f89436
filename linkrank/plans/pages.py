"""What a ranking says about single pages: topics, sources of rank, spellings, the catalogue.

All of it works on the links as :func:`linkrank.plans.pagerank.prepare_graph`
lays them out, so the dump is read and its links are deduplicated once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.spelling import page_of
from linkrank.operators.labels import trimmed_labels
from linkrank.operators.links import degrees
from linkrank.operators.numbering import numbered_links
from linkrank.operators.ranking import BASE, DAMPING
from linkrank.operators.reports import top_k
from linkrank.plans.pagerank import link_shares, prepare_graph, round_layout, run_rounds, seed
from linkrank.storage import durable


def topic_ranks(links: DataFrame, topics: Iterable[str], rounds: int = 10) -> DataFrame:
    """How closely links tie each page to each topic page: ``topic, url, rank``.

    Every topic has a ranking of its own that starts at the topic alone and
    returns there: each round damps what a page receives and gives the base
    rank to the topic only.  Pages that receive nothing are unranked.  Topics
    that are no page of the graph give no rows.

    All rankings share one layout of the links, which stays where it is; a
    round moves ranks only.
    """
    spark = links.sparkSession
    numbered = numbered_links(links)
    graph = prepare_graph(numbered.links, deduplicate=False)
    chosen = spark.createDataFrame([(x,) for x in sorted(set(topics))], "url string")
    found = durable(numbered.pages.join(chosen, "url").select(F.col("number").alias("topic")))
    home = found.select("topic", F.col("topic").alias("url"))
    with round_layout(graph):
        ranks = durable(home.withColumn("rank", F.lit(1.0)).repartition(graph.partitions, "url"))
        for _ in range(rounds):
            passed = link_shares(graph, ranks, "topic").select("topic", F.col("dst").alias("url"), (F.col("share") * DAMPING).alias("rank"))
            new = passed.unionByName(home.withColumn("rank", F.lit(BASE))).groupBy("topic", "url").agg(F.sum("rank").alias("rank"))
            ranks = durable(new.repartition(graph.partitions, "url"))
    return numbered.named(ranks.select("topic", "url", "rank"), "topic", "url")


def top_page_sources(links: DataFrame, k: int = 100, rounds: int = 10) -> DataFrame:
    """Which pages give the ``k`` best pages their rank: ``url, source, contribution, share``.

    ``contribution`` is what the source's link added in the last of ``rounds``
    rounds (at least 1); the contributions to a page and the base rank add up to
    its rank, of which ``share`` is the part.
    """
    graph = prepare_graph(links)
    before = run_rounds(graph, seed(graph), rounds - 1)
    after = run_rounds(graph, before, 1, start_round=rounds - 1)
    top = top_k(after, k).select(F.col("url").alias("dst"), F.col("rank").alias("total"))
    # k rows, so they reach every task and only links to top pages are joined with ranks.
    into = graph.all_edges().join(F.broadcast(top), "dst")
    contribution = F.col("rank") / F.col("out_degree") * DAMPING
    given = into.join(before.withColumnRenamed("url", "src"), "src").withColumn("contribution", contribution)
    return given.select(F.col("dst").alias("url"), F.col("src").alias("source"), "contribution", (F.col("contribution") / F.col("total")).alias("share"))


def page_spellings(links: DataFrame, rounds: int = 10) -> DataFrame:
    """Vertices that seem to name the same page: ``page, url, in_degree, rank``.

    Only vertices written ``<...`` count, and only pages with at least two.
    ``rank`` is each spelling's own, null when unranked after ``rounds`` rounds.
    """
    graph = prepare_graph(links)
    ranks = run_rounds(graph, seed(graph), rounds)
    vertices = degrees(graph.all_edges()).where(F.col("url").startswith("<")).select(page_of(F.col("url")).alias("page"), "url", "in_degree")
    spellings = vertices.withColumn("n", F.count("*").over(Window.partitionBy("page"))).where("n > 1")
    return spellings.join(ranks, "url", "left").select("page", "url", "in_degree", "rank")


def page_catalogue(links: DataFrame, label_lines: DataFrame, rounds: int = 10) -> DataFrame:
    """Each page of distinct ``links``: ``url, rank, in_degree, out_degree, labels``.

    ``rank`` is null when the page is unranked after ``rounds`` rounds.
    ``labels`` has one ``lang, label`` element per language, by language; of
    several labels in one language the smallest is taken, and pages without
    labels have an empty list.
    """
    graph = prepare_graph(links, deduplicate=False)
    ranks = run_rounds(graph, seed(graph), rounds)
    per_language = trimmed_labels(label_lines).groupBy("url", "lang").agg(F.min("label").alias("label"))
    labels = per_language.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("lang", "label"))).alias("labels"))
    pages = degrees(graph.all_edges()).join(ranks, "url", "left").join(labels, "url", "left")
    none = F.array().cast("array<struct<lang:string,label:string>>")
    return pages.select("url", "rank", "in_degree", "out_degree", F.coalesce("labels", none).alias("labels"))
