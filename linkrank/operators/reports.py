"""Orderings and summaries of a ranking (``url, rank``).

Order is always rank descending, then url ascending in binary (code point)
order, so equal ranks break the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.storage import durable



def rank_order() -> tuple:
    """Rank descending, then url ascending: the order of every report."""
    return (F.col("rank").desc(), F.col("url").asc())


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """The whole ranking, highest first (a range-partitioned global sort)."""
    return ranks.orderBy(*rank_order())


def top_ranked(ranks: DataFrame) -> DataFrame:
    """The first row of the descending ranking; no row for an empty ranking.

    Planned as a take-ordered: each partition keeps its best row, so nothing
    but one row per partition is ever moved.
    """
    return sort_ranks(ranks).limit(1).select("url", "rank")


def max_rank_entity(ranks: DataFrame) -> DataFrame:
    """The highest-ranked page by a single reduction, without any sort.

    The minimum of ``(-rank, url)`` is the highest rank with the smallest url;
    the aggregate combines partial minima map-side.  An empty ranking gives
    no row.
    """
    best = ranks.agg(F.min(F.struct((-F.col("rank")).alias("neg"), F.col("url"))).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.url").alias("url"), (-F.col("best.neg")).alias("rank")
    )


def top_k(ranks: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-ranked pages with their positions 1..k.

    Only ``k`` rows per partition leave the take-ordered step, so numbering
    them in one window is bounded by ``k``.
    """
    best = sort_ranks(ranks).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("position"),
        "url",
        "rank",
    )


def numbered(rows: DataFrame, *order, name: str = "position") -> DataFrame:
    """``rows`` with their 1-based place in the given order as column ``name``.

    A global sort range-partitions the rows and is checkpointed, so its
    partitions and their order are fixed.  Each partition's row count gives
    its offset (one small row per partition, a bound that holds for any
    data); a row's position is its partition's offset plus its index within
    the partition, which ``monotonically_increasing_id`` carries in its low
    33 bits.  No step holds more than one partition of rows, and everything
    stays in built-in expressions.
    """
    ordered = durable(rows.orderBy(*order))
    tagged = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row_id"))
    counts = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    index = F.col("row_id") - F.shiftleft(F.col("part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "part").select(*rows.columns, (F.col("offset") + index + 1).alias(name))


def with_positions(ranks: DataFrame) -> DataFrame:
    """Every page with its 1-based position in the descending ranking."""
    return numbered(ranks.select("url", "rank"), *rank_order())


def rank_deciles(ranks: DataFrame) -> DataFrame:
    """Ten equal-count bands of the descending ranking, summarised.

    With ``N`` ranked pages the page at position ``p`` falls in decile
    ``floor((p - 1) * 10 / N) + 1``.
    """
    positioned = with_positions(ranks)
    n = positioned.count()
    banded = positioned.select(
        "rank",
        (F.floor((F.col("position") - 1) * 10 / F.lit(max(n, 1))) + 1).cast("int").alias("decile"),
    )
    return banded.groupBy("decile").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.max("rank").alias("max_rank"),
        F.min("rank").alias("min_rank"),
        F.sum("rank").alias("total_rank"),
    )


def format_rank_lines(ranks: DataFrame) -> DataFrame:
    """Each page as the text line ``<url> has rank: <rank>`` (``url, value``).

    The rank is written as the shortest decimal that reads back as the same
    double, switching to scientific notation (``1.0E7``) from 1e7 up.
    """
    return ranks.select(
        "url",
        F.concat(F.col("url"), F.lit(" has rank: "), F.col("rank").cast("string")).alias("value"),
    )
