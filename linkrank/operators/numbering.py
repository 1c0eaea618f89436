"""Pages as numbers, for jobs that pass over the links many times.

A round then moves and compares 8 bytes for a page instead of its url; urls are
looked up once, for the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import dealt_by_pair, distinct_links
from linkrank.storage import durable


@dataclass(frozen=True)
class NumberedLinks:
    """Distinct ``links`` (``src, dst``) between numbers, and their ``pages`` (``number, url``)."""

    links: DataFrame
    pages: DataFrame

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``rows`` with urls in place of the numbers in ``columns``."""
        for column in columns:
            names = self.pages.select(F.col("number").alias(column), F.col("url").alias("name"))
            found = rows.join(names, column, "left")
            rows = found.select(*(F.col("name").alias(c) if c == column else F.col(c) for c in rows.columns))
        return rows


def page_number(url: Column, salt: int) -> Column:
    """A number of 63 bits, never negative; null for a null url."""
    return F.when(url.isNotNull(), F.shiftrightunsigned(F.xxhash64(F.lit(salt), url), 1))


def numbered_links(links: DataFrame) -> NumberedLinks:
    """Number the pages of ``links`` by a hash, so that links need no join to get their numbers.

    Should two pages get one number, all are numbered anew with another salt.
    """
    pairs = links.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    urls = durable(pairs.select(F.explode(F.array("src", "dst")).alias("url")).where("url IS NOT NULL").distinct())
    for salt in count():
        pages = urls.select(page_number(F.col("url"), salt).alias("number"), "url")
        if pages.groupBy("number").count().where("count > 1").isEmpty():
            break
    numbers = (page_number(F.col(end), salt).alias(end) for end in ("src", "dst"))
    numbered = durable(distinct_links(dealt_by_pair(pairs.select(*numbers))))
    pairs.unpersist()
    return NumberedLinks(numbered, pages)


def in_url_order(graph: NumberedLinks) -> NumberedLinks:
    """The same links with numbers that are in the order of the urls."""
    # The sorted pages are written first, so that their order is fixed when they are numbered.
    ordered = durable(graph.pages.orderBy("url"))
    pages = durable(ordered.withColumn("place", F.monotonically_increasing_id()))
    places = pages.select("number", "place")
    links = graph.links.join(places.toDF("src", "from"), "src").join(places.toDF("dst", "to"), "dst")
    return NumberedLinks(durable(links.select(F.col("from").alias("src"), F.col("to").alias("dst"))), pages.select(F.col("place").alias("number"), "url"))
