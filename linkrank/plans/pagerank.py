"""The iterative ranking job, laid out to scale.

The links are the large, unchanging input of every round; the ranks are the
small state that changes.  So the links are laid out once, hash-partitioned
on the source page and written to the checkpoint folder, and each round only
moves summed shares:

* ``links ⋈ ranks`` on the source page needs no exchange: the links sit in
  their layout, and the ranks arrive hash-partitioned on ``url`` by the
  previous round's aggregate, with the same partition count;
* the shares are summed per destination with a partial aggregate before the
  shuffle, so a page that receives a fifth of all links costs one row per
  map task, not one row per link;
* the new ranks are checkpointed each round, which bounds the plan and keeps
  a lost executor from replaying earlier rounds.

Out-degree skew: a page that owns a large share of all links would put all of
them into one join partition.  In the default, balanced layout a source with
more than ``max_links_per_key`` links is *heavy*: its links are salted into
``ceil(out_degree / max_links_per_key)`` buckets by a hash of the
destination and laid out on ``(src, salt)``, so no bucket holds more than
about ``max_links_per_key`` links.  Each round sends one copy of a heavy
page's rank to each of its buckets.  The copies number at most
``links / max_links_per_key + heavy pages`` (by default about twice the
partition count) and travel through an ordinary shuffle: nothing is
collected on the driver or broadcast per round.  Links of heavy pages are split
off once, by an adaptive join that divides large keys.

Layouts (``layout`` argument):

``None``, ``"none"`` or ``"balanced"``
    The default: links on ``src``, heavy sources spread out as above, over
    one partition per ``LINKS_PER_PARTITION`` links and at least the
    cluster's default parallelism, so the partition count follows the size
    of the dump rather than a fixed setting.
``"url"``
    Links hash-partitioned on the source url, default partition count, laid
    out once and reused by every round.  Nothing is spread out.
an ``int`` n
    Links and ranks both hash-partitioned into ``n`` partitions by url.

Adaptive query execution is paused while the layout is written and the
rounds run: a checkpoint written by an adaptive plan forgets its hash
partitioning, which would cost a shuffle of all links in every round.  For
the same reason the rounds run with ``spark.sql.shuffle.partitions`` set to
the layout's partition count: each round's aggregate then hashes the new
ranks into exactly the partitions the links sit in, whatever the session's
own setting.  The layout's join of links with their out-degrees needs no
adaptive skew handling, because heavy sources are split off before it.
Only the final layout is written to shared storage; the deduplicated links
it is built from are cached for the duration of the preparation.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.links import distinct_links
from linkrank.operators.numbering import numbered_links
from linkrank.operators.ranking import BASE, DAMPING
from linkrank.storage import durable

Layout = str | int | None

# Links per partition the balanced layout aims at (about 200 MB of rows).
LINKS_PER_PARTITION = 2_000_000
# A balanced layout lets one source hold at most this fraction of an average
# partition's links before its links are spread out.
_KEY_SHARE_OF_PARTITION = 0.5
# Sources with at most half a target partition of links are never spread
# out: their rows are a small task on their own, and spreading only pays for
# sources that would otherwise dominate one.
_MIN_LINKS_PER_KEY = LINKS_PER_PARTITION // 2


@dataclass(frozen=True)
class RankGraph:
    """Distinct links laid out for repeated rounds.

    ``edges`` (``src, dst, out_degree``) holds the links of ordinary sources,
    hash-partitioned on ``src``.  ``heavy_edges`` (``src, salt, dst,
    out_degree``) holds the links of heavy sources, hash-partitioned on
    ``(src, salt)``, and ``heavy`` (``url, out_degree, salts``) lists those
    sources, hash-partitioned on ``url``; both are ``None`` when there are
    none.  ``degrees`` has one ``src, out_degree`` row per source and
    ``links`` counts all links.
    """

    edges: DataFrame
    heavy_edges: DataFrame | None
    heavy: DataFrame | None
    degrees: DataFrame
    partitions: int
    layout: str
    links: int

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    def all_edges(self) -> DataFrame:
        """Every distinct link once: ``src, dst, out_degree``."""
        if self.heavy_edges is None:
            return self.edges
        return self.edges.unionByName(self.heavy_edges.drop("salt"))


def _layout_name(layout: Layout) -> str:
    if layout is None or layout in ("none", "balanced"):
        return "balanced"
    if layout == "url":
        return "url"
    if isinstance(layout, int) and not isinstance(layout, bool) and layout > 0:
        return "fixed"
    raise ValueError(f"unknown layout {layout!r}: use None, 'url' or a partition count")


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Context in which the session has ``settings``."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def partitioned_rounds(spark: SparkSession, partitions: int):
    """Context with fixed partitioning and ``partitions`` shuffle partitions.

    Aggregates and joins planned inside it hash into exactly ``partitions``
    partitions, and checkpoints written inside it keep that partitioning.
    """
    return session_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    )


def round_layout(graph: RankGraph):
    """Context for ranks of ``graph``: fixed partitioning, the layout's count.

    Ranks aggregated or repartitioned inside it land in ``graph.partitions``
    hash partitions on ``url``, the layout of the links, so joining them with
    the links moves no link.
    """
    return partitioned_rounds(graph.spark, graph.partitions)


def partitions_for(spark: SparkSession, links: int) -> int:
    """Partitions for ``links`` links: one per ``LINKS_PER_PARTITION``, at
    least the cluster's default parallelism."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(links / LINKS_PER_PARTITION))


def with_out_degrees(links: DataFrame, degrees: DataFrame, partitions: int) -> DataFrame:
    """``src, dst, out_degree`` in ``partitions`` partitions hashed on ``src``; null sources drop out.

    Each partition builds a hash table of its sources' degrees, no larger than
    that of the first round's ranks, and streams its links through it unsorted.
    """
    counted = degrees.repartition(partitions, "src").hint("shuffle_hash")
    return links.repartition(partitions, "src").join(counted, "src").select("src", "dst", "out_degree")


def prepare_graph(
    links: DataFrame,
    layout: Layout = None,
    max_links_per_key: int | None = None,
    partitions: int | None = None,
    deduplicate: bool = True,
) -> RankGraph:
    """Deduplicate ``links`` (``src, dst``) and lay them out for ranking.

    Pass ``deduplicate=False`` only for links known to be distinct, such as
    a table written by :func:`linkrank.plans.jobs.write_links_table`; that
    saves a shuffle of every link.
    """
    spark = links.sparkSession
    kind = _layout_name(layout)
    # Deduplicated once and reused; only the final layout is written out.
    pairs = distinct_links(links) if deduplicate else links.select("src", "dst")
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    degrees = durable(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")))
    total = degrees.agg(F.sum("out_degree")).first()[0] or 0

    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if kind == "fixed" and isinstance(layout, int):
        partitions = layout
    elif partitions is None and kind == "url":
        partitions = configured
    elif partitions is None:
        partitions = partitions_for(spark, total)

    heavy = None
    if kind == "balanced":
        if max_links_per_key is None:
            fair = math.ceil(total * _KEY_SHARE_OF_PARTITION / partitions) if total else 0
            max_links_per_key = max(_MIN_LINKS_PER_KEY, fair)
        if max_links_per_key < 1:
            raise ValueError("max_links_per_key must be at least 1")
        over = F.col("out_degree") > max_links_per_key
        if not degrees.where(over).isEmpty():
            salts = F.ceil(F.col("out_degree") / F.lit(max_links_per_key)).cast("int")
            heavy = durable(degrees.where(over).select(F.col("src").alias("url"), "out_degree", salts.alias("salts")))
            # Written while adaptive execution is on, so that a hot source's links are divided.
            marked = durable(pairs.join(heavy, pairs["src"] == heavy["url"], "left").select("src", "dst", "out_degree", "salts"))

    with partitioned_rounds(spark, partitions):
        heavy_edges = None
        ordinary = pairs
        if heavy is not None:
            ordinary = marked.where("salts IS NULL").select("src", "dst")
            salt = F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int")
            spread = marked.where("salts IS NOT NULL").select("src", salt.alias("salt"), "dst", "out_degree")
            heavy_edges = durable(spread.repartition(partitions, "src", "salt"))
            heavy = durable(heavy.repartition(partitions, "url"))
        # Every remaining source holds at most max_links_per_key links (or
        # the layout asked for no spreading), so this join is not skewed;
        # both sides share the final partitioning and the result is the layout.
        edges = durable(with_out_degrees(ordinary, degrees, partitions))
    pairs.unpersist()
    return RankGraph(edges, heavy_edges, heavy, degrees, partitions, kind, total)


def seed(graph: RankGraph) -> DataFrame:
    """Round 0: rank 1.0 for each source, partitioned like the links."""
    with round_layout(graph):
        seeds = graph.degrees.select(F.col("src").alias("url"), F.lit(1.0).alias("rank"))
        return durable(seeds.repartition(graph.partitions, "url"))


def _shares(edges: DataFrame, ranks: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    # Build a hash table of the ranks in each partition and stream the links
    # through it: no per-round sort of either side.
    return edges.join(ranks.hint("shuffle_hash"), edges["src"] == ranks["url"]).select(
        *keys, "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )


def link_shares(graph: RankGraph, ranks: DataFrame, *keys: str) -> DataFrame:
    """What every link of a ranked source passes on: ``dst, share``.

    ``ranks`` may hold several rankings told apart by the columns ``keys``,
    which are carried along.  Call it inside :func:`round_layout`, with ranks
    partitioned on ``url``; then no link moves.
    """
    shares = _shares(graph.edges, ranks, keys)
    if graph.heavy is not None and graph.heavy_edges is not None:
        # Heavy pages and ranks share a partitioning, so this join moves
        # nothing; each ranked heavy page then sends one copy of its rank to
        # each of its salt buckets, and only those copies are shuffled.
        heavy_ranks = ranks.join(graph.heavy.hint("shuffle_hash"), "url")
        copies = heavy_ranks.select(
            *keys,
            F.col("url").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
            "rank",
        )
        heavy_shares = graph.heavy_edges.join(copies.hint("shuffle_hash"), ["src", "salt"]).select(
            *keys, "dst", (F.col("rank") / F.col("out_degree")).alias("share")
        )
        shares = shares.unionByName(heavy_shares)
    return shares


def step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One round: spread each ranked source's share over its links, sum, damp."""
    if graph.layout == "fixed":
        ranks = ranks.repartition(graph.partitions, "url")
    summed = link_shares(graph, ranks).groupBy("dst").agg(F.sum("share").alias("contrib"))
    return summed.select(
        F.col("dst").alias("url"), (F.col("contrib") * damping + base).alias("rank")
    )


def run_rounds(
    graph: RankGraph,
    ranks: DataFrame,
    rounds: int,
    start_round: int = 0,
    on_round: Callable[[int, DataFrame], DataFrame | None] | None = None,
) -> DataFrame:
    """Run ``rounds`` rounds from ``ranks``; each round's ranks are checkpointed.

    ``on_round(k, ranks)`` is called after round ``k`` (counted from
    ``start_round``) is materialised; it may return a replacement frame, for
    instance the same ranks read back from where it saved them.
    """
    if rounds < 0:
        raise ValueError("the number of rounds cannot be negative")
    with round_layout(graph):
        for k in range(start_round + 1, start_round + rounds + 1):
            ranks = durable(step(graph, ranks))
            if on_round is not None:
                replaced = on_round(k, ranks)
                if replaced is not None:
                    ranks = replaced
    return ranks


def pagerank(
    links: DataFrame,
    rounds: int = 10,
    layout: Layout = None,
    max_links_per_key: int | None = None,
    partitions: int | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Ranks (``url, rank``) after ``rounds`` rounds over ``src, dst`` links.

    Zero rounds give the seeds; a negative count is refused; a graph that
    empties gives an empty frame.  ``deduplicate`` is as for
    :func:`prepare_graph`.
    """
    if rounds < 0:
        raise ValueError("the number of rounds cannot be negative")
    graph = prepare_graph(links, layout, max_links_per_key, partitions, deduplicate)
    return run_rounds(graph, seed(graph), rounds)


def rank_history(
    links: DataFrame,
    rounds: int = 10,
    layout: Layout = None,
    max_links_per_key: int | None = None,
) -> DataFrame:
    """Ranks after every round from 0 to ``rounds``: ``round, url, rank``."""
    graph = prepare_graph(links, layout, max_links_per_key)
    ranks = seed(graph)
    frames = [ranks.select(F.lit(0).alias("round"), "url", "rank")]

    def keep(k: int, r: DataFrame) -> None:
        frames.append(r.select(F.lit(k).alias("round"), "url", "rank"))

    run_rounds(graph, ranks, rounds, on_round=keep)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def live_set(links: DataFrame, rounds: int = 10) -> DataFrame:
    """Per round from 0: ``round, ranked, total_rank, sink_rank``.

    ``ranked`` counts the ranked pages and ``sink_rank`` is what those without
    links hold.  Rounds in which nothing is ranked any more have a row of zeros.
    """
    graph = prepare_graph(links)
    sources = graph.degrees.select(F.col("src").alias("url"), F.lit(True).alias("links_out"))
    per_round = []

    def keep(k: int, ranks: DataFrame) -> None:
        # One row per round leaves each round, in that round's partitioning.
        sink = F.when(F.col("links_out").isNull(), F.col("rank"))
        per_round.append(
            ranks.join(sources, "url", "left").agg(
                F.lit(k).alias("round"),
                F.count("url").alias("ranked"),
                F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
                F.coalesce(F.sum(sink), F.lit(0.0)).alias("sink_rank"),
            )
        )

    ranks = seed(graph)
    keep(0, ranks)
    run_rounds(graph, ranks, rounds, on_round=keep)
    out = per_round[0]
    for frame in per_round[1:]:
        out = out.unionByName(frame)
    return out


def _settled(before: DataFrame, after: DataFrame, tolerance: float) -> bool:
    """Whether both rank the same pages and no rank differs by more than ``tolerance``."""
    moved = (
        before.alias("a")
        .join(after.alias("b"), "url", "full_outer")
        .agg(
            F.count(F.when(F.col("a.rank").isNull() | F.col("b.rank").isNull(), 1)).alias("changed"),
            F.max(F.abs(F.col("a.rank") - F.col("b.rank"))).alias("delta"),
        )
        .first()
    )
    return moved["changed"] == 0 and (moved["delta"] is None or moved["delta"] <= tolerance)


def _split_at_sinks(graph: RankGraph) -> tuple[RankGraph, RankGraph]:
    """``graph`` with only its links to numbers from 0 up, and with only the others."""
    inner = F.coalesce(F.col("dst") >= 0, F.lit(False))
    return tuple(
        replace(graph, edges=durable(graph.edges.where(part)), heavy_edges=None if graph.heavy_edges is None else durable(graph.heavy_edges.where(part)))
        for part in (inner, ~inner)
    )


def rank_until_stable(
    links: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
    layout: Layout = None,
) -> DataFrame:
    """Run rounds until the ranked set and every rank stop moving.

    Stops at the first round ``k >= 1`` whose ranked pages are those of round
    ``k - 1`` and whose ranks all moved by at most ``tolerance``; otherwise
    after ``max_rounds``.  Returns ``url, rank, rounds``.  The test per round
    is one full outer join of two rank tables reduced to two numbers.

    Sinks pass nothing on, so a round ranks them only once all other pages have
    stopped moving, and after the last one.  They have negative numbers here.
    """
    numbered = numbered_links(links)
    sources = numbered.links.select(F.col("src").alias("dst"), F.lit(True).alias("links_out")).distinct()
    dst = F.when(F.col("links_out"), F.col("dst")).otherwise(-1 - F.col("dst"))
    graph = prepare_graph(numbered.links.join(sources, "dst", "left").select("src", dst.alias("dst")), layout, deduplicate=False)
    ranks = seed(graph)
    # The sinks as the round before ranked them, when that is known; round 0 ranks none.
    before, sinks = None, ranks.limit(0)
    done = 0
    with round_layout(graph):
        inner, outer = _split_at_sinks(graph)
        for done in range(1, max_rounds + 1):
            new = durable(step(inner, ranks))
            still = _settled(ranks, new, tolerance)
            if still or done == max_rounds:
                if sinks is None:
                    sinks = durable(step(outer, before))
                last, sinks = sinks, durable(step(outer, ranks))
                still = still and _settled(last, sinks, tolerance)
            else:
                sinks = None
            before, ranks = ranks, new
            if still:
                break
    url = F.when(F.col("url") < 0, -1 - F.col("url")).otherwise(F.col("url"))
    return numbered.named(ranks.unionByName(sinks).select(url.alias("url"), "rank", F.lit(done).alias("rounds")), "url")


def top_stability(links: DataFrame, rounds: int = 20, k: int = 100) -> DataFrame:
    """How the top of the ranking settles, round by round, to pick a round count.

    One row per round ``1..rounds``: ``round``, the top page ``top_url`` and
    its ``top_rank`` (null when nothing is ranked), ``top_changed`` (the top
    page differs from the previous round's) and ``top_k_kept`` (how many of
    the round's ``k`` best pages were among the previous round's ``k`` best).
    Only ``k`` rows per round leave each round's take-ordered step.
    """
    from linkrank.operators.reports import top_k

    spark = links.sparkSession
    graph = prepare_graph(links)
    ranks = seed(graph)
    tops = [top_k(ranks, k).select(F.lit(0).alias("round"), "position", "url", "rank")]

    def keep(r: int, ranked: DataFrame) -> None:
        tops.append(top_k(ranked, k).select(F.lit(r).alias("round"), "position", "url", "rank"))

    run_rounds(graph, ranks, rounds, on_round=keep)
    best = tops[0]
    for frame in tops[1:]:
        best = best.unionByName(frame)
    best = durable(best)
    before = best.select((F.col("round") + 1).alias("round"), "url")
    kept = best.join(before, ["round", "url"], "left_semi").groupBy("round").agg(
        F.count(F.lit(1)).alias("top_k_kept")
    )
    first = best.where(F.col("position") == 1).select(
        "round", F.col("url").alias("top_url"), F.col("rank").alias("top_rank")
    )
    first_before = first.select((F.col("round") + 1).alias("round"), F.col("top_url").alias("previous"))
    spine = spark.range(1, rounds + 1).select(F.col("id").cast("int").alias("round"))
    return (
        spine.join(first, "round", "left")
        .join(first_before, "round", "left")
        .join(kept, "round", "left")
        .select(
            "round",
            "top_url",
            "top_rank",
            (~F.col("top_url").eqNullSafe(F.col("previous"))).alias("top_changed"),
            F.coalesce("top_k_kept", F.lit(0)).alias("top_k_kept"),
        )
    )
