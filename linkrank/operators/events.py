"""Link edits made after the dump: cleaning, deduplication and merging.

An edit counts when its operation, trimmed and lower-cased, is ``add`` or
``remove``, its subject, predicate and object are present, and the trimmed
subject and object are written ``<...>``.  Copies of one ``event_id`` count
once.  For every (subject, object) pair the counted edit with the latest
``event_time`` wins, ties going to the larger ``event_id``: ``add`` keeps or
puts the link in, ``remove`` takes it out.  Predicates and arrival order
play no part, so applying the same edits twice, or in any batches, gives the
same links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ntriples import trim_ws
from linkrank.operators.links import distinct_links

OPERATIONS = ("add", "remove")


def _is_iri(text: Column) -> Column:
    return text.startswith("<") & text.endswith(">")


def classify_events(events: DataFrame) -> DataFrame:
    """Normalise each edit and say why it cannot be applied, if so.

    Adds ``op_norm``, ``src``, ``dst`` (trimmed subject and object) and
    ``reason``: ``op``, ``missing``, ``form`` or null for a counted edit.
    """
    op = F.lower(trim_ws(F.col("op")))
    src = trim_ws(F.col("subject"))
    dst = trim_ws(F.col("object"))
    reason = (
        F.when(op.isNull() | ~op.isin(*OPERATIONS), "op")
        .when(F.col("subject").isNull() | F.col("predicate").isNull() | F.col("object").isNull(), "missing")
        .when(~(_is_iri(src) & _is_iri(dst)), "form")
    )
    return events.select(
        "*", op.alias("op_norm"), src.alias("src"), dst.alias("dst"), reason.alias("reason")
    )


def classified_events(events: DataFrame) -> DataFrame:
    """Every edit once per ``event_id``, normalised, with ``counted`` and ``reason``.

    ``event_id, event_time, ingest_time, op, src, dst, predicate, reason,
    counted``: ``op`` is the trimmed, lower-cased operation and ``counted``
    is true exactly when ``reason`` is null.  Copies of an id are identical,
    so one deduplication serves both the counted and the set-aside edits.
    """
    return (
        classify_events(events)
        .dropDuplicates(["event_id"])
        .select(
            "event_id",
            "event_time",
            "ingest_time",
            F.col("op_norm").alias("op"),
            "src",
            "dst",
            "predicate",
            "reason",
            F.col("reason").isNull().alias("counted"),
        )
    )


def counted_events(events: DataFrame) -> DataFrame:
    """Counted edits, one per ``event_id``: the clean events table."""
    return (
        classify_events(events)
        .where(F.col("reason").isNull())
        .dropDuplicates(["event_id"])
        .select(
            "event_id", "event_time", "ingest_time", F.col("op_norm").alias("op"), "src", "dst", "predicate"
        )
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Edits that cannot be applied, one per ``event_id``: ``event_id, reason``."""
    return (
        classify_events(events)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["event_id"])
        .select("event_id", "reason")
    )


def latest_edits(counted: DataFrame) -> DataFrame:
    """Per (src, dst) pair the winning edit: ``src, dst, event_time, event_id, op``.

    A max over ``(event_time, event_id, op)`` structs, combined map-side; it
    is idempotent and order-free, so partial results of several batches can
    be merged by the same max.
    """
    best = counted.groupBy("src", "dst").agg(
        F.max(F.struct("event_time", "event_id", "op")).alias("last")
    )
    return best.select("src", "dst", "last.event_time", "last.event_id", "last.op")


def apply_edits(links: DataFrame, latest: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The current links: the dump's links with each pair's winning edit applied.

    The result holds each pair once (both sides have one row per pair), so it
    can be ranked without deduplicating it again.  One outer join reads each
    side once.  Pass ``deduplicate=False`` only for links known to be distinct,
    such as an earlier result of this function.
    """
    pairs = distinct_links(links) if deduplicate else links.select("src", "dst")
    edited = pairs.join(latest.select("src", "dst", "op"), ["src", "dst"], "full_outer")
    return edited.where(F.coalesce("op", F.lit("add")) == "add").select("src", "dst")


def merge_link_events(links: DataFrame, events: DataFrame) -> DataFrame:
    """The links as they stand after every counted edit (``src, dst``)."""
    return apply_edits(links, latest_edits(counted_events(events)))


def inlink_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per destination whose in-degree changed: ``url, before, after, change``."""
    b = distinct_links(before).groupBy("dst").agg(F.count(F.lit(1)).alias("before"))
    a = distinct_links(after).groupBy("dst").agg(F.count(F.lit(1)).alias("after"))
    joined = b.join(a, "dst", "full_outer").select(
        F.col("dst").alias("url"),
        F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("after", F.lit(0)).alias("after"),
    )
    return joined.withColumn("change", F.col("after") - F.col("before")).where(F.col("change") != 0)
