"""When each link stood: the dump's links and the edits as periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.links import distinct_links


def link_history(links: DataFrame, counted: DataFrame) -> DataFrame:
    """Periods in which links stood: ``src, dst, valid_from, valid_to``.

    The dump's ``links`` stand from the start (``valid_from`` null).  Of a
    link's edits at one instant the largest ``event_id`` applies; adding a
    standing link or removing an absent one changes nothing.  ``valid_to`` is
    null while the link stands.

    After its first edit a link's state no longer depends on the dump, so the
    edits are ordered among themselves and only each link's first one meets the
    dump, in one join.
    """
    link = ["src", "dst"]
    moments = counted.groupBy(*link, "event_time").agg(F.max_by("op", "event_id").alias("op"))
    by_time = Window.partitionBy(*link).orderBy("event_time")
    changes = moments.withColumn("was", F.lag("op").over(by_time)).where("was IS NULL OR op != was")
    changes = changes.withColumn("until", F.lead("event_time").over(by_time))
    later = changes.where("was IS NOT NULL AND op = 'add'").select(*link, F.col("event_time").alias("valid_from"), F.col("until").alias("valid_to"))
    first = changes.where("was IS NULL").drop("was")
    met = distinct_links(links).withColumn("stood", F.lit(True)).join(first, link, "full_outer")
    begun = F.when(F.col("stood").isNull(), F.col("event_time"))
    ended = F.when(F.col("op") == "remove", F.col("event_time")).otherwise(F.col("until"))
    opening = met.where("stood OR op = 'add'").select(*link, begun.alias("valid_from"), ended.alias("valid_to"))
    return opening.unionByName(later)


def links_at(history: DataFrame, moment: Column) -> DataFrame:
    """The links that stood at ``moment`` (``src, dst``), edits of that instant included."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("src", "dst")
