"""Profiles of a link dump and its graph, for checking a delivery.

Every count here is exact and built from aggregates that combine partial
results map-side, so a page that owns or receives a large share of all links
never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import dealt_by_pair, extract_links, extract_triples


def page_table(links: DataFrame) -> DataFrame:
    """One row per page of the link graph, from a single pass over the links.

    ``url, out_degree, in_degree, self_loops, line_rows``: distinct
    destinations and distinct sources (over distinct pairs), 1 if the page
    links to itself, and the rows of ``links`` that have it as source.  Each
    distinct pair is sent to both of its pages and summed per page; both
    aggregates combine map-side, so a page that owns or receives a large
    share of the links never gathers its rows in one task.  Every page
    report below reads this one chain, so the dump is read and tokenised once.
    """
    pairs = dealt_by_pair(links).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))
    as_source = F.struct(
        F.col("src").alias("url"),
        F.lit(1).alias("out_degree"),
        F.lit(0).alias("in_degree"),
        (F.col("src") == F.col("dst")).cast("int").alias("self_loops"),
        F.col("lines").alias("line_rows"),
    )
    as_destination = F.struct(
        F.col("dst").alias("url"),
        F.lit(0).alias("out_degree"),
        F.lit(1).alias("in_degree"),
        F.lit(0).alias("self_loops"),
        F.lit(0).cast("long").alias("line_rows"),
    )
    ends = pairs.select(F.explode(F.array(as_source, as_destination)).alias("e")).select("e.*")
    return ends.groupBy("url").agg(
        F.sum("out_degree").alias("out_degree"),
        F.sum("in_degree").alias("in_degree"),
        F.sum("self_loops").alias("self_loops"),
        F.sum("line_rows").alias("line_rows"),
    )


def sink_pages(links: DataFrame) -> DataFrame:
    """Pages that receive links but link nowhere: ``url, in_degree``."""
    return page_table(links).where(F.col("out_degree") == 0).select("url", "in_degree")


def unlinked_sources(links: DataFrame) -> DataFrame:
    """Pages that link out but receive nothing: ``url, out_degree``."""
    return page_table(links).where(F.col("in_degree") == 0).select("url", "out_degree")


def self_loops(links: DataFrame) -> DataFrame:
    """Pages that link to themselves, with their out-degree."""
    return page_table(links).where(F.col("self_loops") > 0).select("url", "out_degree")


def degree_histogram(links: DataFrame) -> DataFrame:
    """How many pages have each out-degree and each in-degree.

    ``direction, degree, vertices``; only degrees of at least 1 appear.
    """
    degrees = page_table(links).select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.*")
    return degrees.where(F.col("degree") > 0).groupBy("direction", "degree").agg(
        F.count(F.lit(1)).alias("vertices")
    )


def graph_profile(lines: DataFrame) -> DataFrame:
    """One row: line_rows, links, vertices, self_loops, no_inbound, sinks,
    max_out, max_in."""
    pages = page_table(extract_links(lines))
    return pages.agg(
        F.coalesce(F.sum("line_rows"), F.lit(0)).cast("long").alias("line_rows"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("links"),
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("self_loops"), F.lit(0)).cast("long").alias("self_loops"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_inbound"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("sinks"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("long").alias("max_out"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("long").alias("max_in"),
    )


def repeated_links(lines: DataFrame) -> DataFrame:
    """Link pairs found on two or more lines, with line and predicate counts."""
    triples = dealt_by_pair(extract_triples(lines))
    return (
        triples.groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("predicate").alias("predicates"),
        )
        .where(F.col("lines") >= 2)
    )


def predicate_counts(lines: DataFrame) -> DataFrame:
    """Per predicate (token 2): lines carrying it and distinct pairs among them.

    One aggregate per ``(predicate, src, dst)`` - fine-grained and balanced,
    combined map-side - is summed per predicate, so each line is tokenised
    once and the few predicate keys only ever see partial counts.
    """
    per_pair = dealt_by_pair(extract_triples(lines)).groupBy("predicate", "src", "dst").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per_pair.groupBy("predicate").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("pairs")
    )


def file_line_profile(lines: DataFrame) -> DataFrame:
    """Per dump file: rows, distinct line numbers, comments, subjects, links.

    The text of each line is read and tokenised once, in a chain of
    aggregates: per ``(file, src, dst)`` (rows and comments), then per
    ``(file, src)`` (adding its links), then per file (adding its subjects).
    Distinct line numbers need only the small ``line_no`` column.  Every
    aggregate is combined map-side, so a page owning a tenth of a file and
    the few file keys only ever see partial counts.
    """
    triples = extract_links(lines, "source_file", "value")
    per_pair = triples.groupBy("source_file", "src", "dst").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").startswith("#"), 1)).alias("comments"),
    )
    per_source = per_pair.groupBy("source_file", "src").agg(
        F.sum("rows").alias("rows"),
        F.sum("comments").alias("comments"),
        F.count(F.lit(1)).alias("links"),
    )
    per_file = per_source.groupBy("source_file").agg(
        F.sum("rows").alias("rows"),
        F.sum("comments").alias("comments"),
        F.count(F.lit(1)).alias("subjects"),
        F.sum("links").alias("links"),
    )
    numbered = (
        lines.select("source_file", "line_no").distinct().groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    return per_file.join(numbered, "source_file").select(
        "source_file", "rows", "distinct_lines", "comments", "subjects", "links"
    )
