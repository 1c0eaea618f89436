"""From dump lines to a deduplicated directed link graph, and its degrees.

Schemas used throughout the package:

* lines: ``value STRING`` (other columns are carried along when asked)
* links: ``src STRING, dst STRING``
* adjacency: ``url STRING, neighbors ARRAY<STRING>``
* degrees: ``url STRING, out_degree BIGINT`` / ``url STRING, in_degree BIGINT``
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import checked_token

#: Link rows that one task groups by pair; their hash table takes some 200 MB.
ROWS_PER_TASK = 1_000_000


def extract_links(lines: DataFrame, *keep: str) -> DataFrame:
    """One ``(src, dst)`` row per line: token 1 and token 3 of the line.

    Repeated lines stay; the predicate and any later tokens are ignored, so a
    comment of three or more words or a literal object still yields a link,
    exactly as the ranking rule reads a dump.  A line of fewer than three
    tokens fails the job and names the line.  Extra columns named in ``keep``
    are carried through.
    """
    value = F.col("value")
    return lines.select(
        *keep,
        checked_token(value, 1).alias("src"),
        checked_token(value, 3).alias("dst"),
    )


def extract_triples(lines: DataFrame, *keep: str) -> DataFrame:
    """Like :func:`extract_links`, plus token 2 as ``predicate``."""
    value = F.col("value")
    return lines.select(
        *keep,
        checked_token(value, 1).alias("src"),
        checked_token(value, 2).alias("predicate"),
        checked_token(value, 3).alias("dst"),
    )


def dealt_by_pair(links: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows, dealt by ``src, dst`` over as many tasks as their number asks for.

    Nearly all pairs of a dump differ, so grouping them takes memory in
    proportion to the rows of a task.  Left to itself Spark groups them twice, in
    tasks that follow the compressed size of what they read, and dump lines
    compress so well that such a task may hold many millions.  Rows that one task
    can hold are left where they are; others take at least the session's shuffle
    partitions.  Counts the rows first, which for a Parquet table reads no values.
    """
    tasks = math.ceil(links.count() / rows_per_task)
    if tasks <= 1:
        return links
    return links.repartition(max(tasks, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "src", "dst")


def distinct_links(links: DataFrame) -> DataFrame:
    """The set of distinct ``(src, dst)`` pairs, whatever their predicate.

    Planned as a partial aggregate before the shuffle, so repeated lines and a
    source that owns a large share of the dump are collapsed map-side.
    """
    return links.select("src", "dst").distinct()


def out_degree(links: DataFrame) -> DataFrame:
    """Distinct destinations per source: the divisor of its rank shares."""
    return (
        distinct_links(links)
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .withColumnRenamed("src", "url")
    )


def in_degree(links: DataFrame) -> DataFrame:
    """Distinct sources per destination; a self-loop counts."""
    return (
        distinct_links(links)
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .withColumnRenamed("dst", "url")
    )


def adjacency_lists(links: DataFrame) -> DataFrame:
    """Each source with the list of its distinct destinations.

    ``collect_set`` deduplicates and groups in one aggregate that merges
    partial sets map-side.  The list of one source still ends up in one row,
    which is the shape asked for; the ranking itself never builds these lists
    and works on flat link rows instead (see :mod:`linkrank.plans.pagerank`).
    """
    return (
        links.groupBy("src")
        .agg(F.array_sort(F.collect_set("dst")).alias("neighbors"))
        .withColumnRenamed("src", "url")
    )


def degrees(links: DataFrame) -> DataFrame:
    """``url, in_degree, out_degree`` of every page of distinct ``links``; a self-loop counts in both."""
    ends = F.array(
        F.struct(F.col("src").alias("url"), F.lit(0).alias("into"), F.lit(1).alias("out")),
        F.struct(F.col("dst").alias("url"), F.lit(1).alias("into"), F.lit(0).alias("out")),
    )
    return (
        links.select(F.inline(ends))
        .groupBy("url")
        .agg(F.sum("into").alias("in_degree"), F.sum("out").alias("out_degree"))
    )
