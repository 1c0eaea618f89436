"""One round of the ranking recurrence, step by step.

The recurrence, with ``E`` the distinct links and ``deg(u)`` the out-degree
of ``u`` in ``E``::

    round 0:    every source of E has rank 1.0
    round k+1:  v is ranked iff some (u, v) in E has u ranked in round k, and
                rank(v) = DAMPING * sum(rank(u) / deg(u)) + BASE

Pages that receive nothing in a round drop out, rank that reaches a page with
no outgoing link is lost, and ranks are never normalised.  These functions
spell out one round on flat link rows; the iterative job in
:mod:`linkrank.plans.pagerank` runs the same arithmetic on links laid out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a page's rank that is passed on along its links.
DAMPING = 0.85
# Rank every reached page receives on its own.  Kept as its own literal:
# 1 - 0.85 is not the same double as 0.15.
BASE = 0.15


def seed_ranks(sources: DataFrame) -> DataFrame:
    """Rank 1.0 for every page that links somewhere (``url, rank``), from one row per source."""
    return sources.select("url", F.lit(1.0).alias("rank"))


def join_links_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Pair each ranked source with its neighbour list.

    An inner join: a ranked page without outgoing links (a sink) and a source
    that is no longer ranked both drop out here.
    """
    return adjacency.join(ranks, "url", "inner").select("url", "neighbors", "rank")


def spread_contributions(links: DataFrame, degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """One ``(url, contrib)`` row per link: an equal share of the source's rank.

    ``links`` are distinct and ``degrees`` their out-degrees.  Shares are worked
    out once per source, so a source's links are never gathered in one row, and
    links stream past a hash table of the shares instead of being sorted.
    """
    shares = degrees.join(ranks, "url").select(F.col("url").alias("src"), (F.col("rank") / F.col("out_degree")).alias("contrib"))
    return links.join(shares.hint("shuffle_hash"), "src").select(F.col("dst").alias("url"), "contrib")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Total share received per page; partial sums are combined map-side."""
    return contributions.groupBy("url").agg(F.sum("contrib").alias("contrib"))


def damp_ranks(summed: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """New ranks from summed shares: ``contrib * damping + base``."""
    return summed.select("url", (F.col("contrib") * damping + base).alias("rank"))


def rank_round(links: DataFrame, degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """One full round on distinct links: spread, sum and damp."""
    return damp_ranks(sum_contributions(spread_contributions(links, degrees, ranks)))
