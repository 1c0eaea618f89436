"""Groups of linked rows: their smallest ids, and cells in which to compare their members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.storage import durable


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable.

    Every id takes the smallest label among its neighbours', then the label of
    that label, until nothing changes; distances halve each time.  Frequent ids
    are summed before they are shuffled and split by adaptive joins.
    """
    ordered = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    # Linking all smaller neighbours of an id to the smallest of them leaves far fewer links.
    lowest = ordered.groupBy("b").agg(F.min("a").alias("m"))
    fewer = ordered.join(lowest, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).where("a != b").unionAll(lowest.select(F.col("m").alias("a"), "b")).distinct()
    fewer = durable(fewer)
    both = fewer.unionAll(fewer.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = durable(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("far"))
        moved = durable(lower.join(jump, lower["next"] == jump["at"]).select("id", F.least("next", "far").alias("component"), "old"))
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix reaches, itself included."""
    n = len(linked)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], n).min(1, initial=n))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def comparison_cells(members: DataFrame, cell_rows: int = 256) -> DataFrame:
    """Deal (id, component) rows to cells so that all members of a component meet.

    Small components share a cell; one of more than ``cell_rows`` members is cut
    into blocks and gets a cell for each pair of blocks, so its members are
    copied once per block and no cell outgrows a task.  Adds ``cell``, ``block``
    and ``across``: true where only members of different blocks are to be compared.
    """
    members = durable(members)
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "component")
    blocks = F.ceil(F.col("size") / cell_rows)
    block = F.pmod(F.xxhash64("id"), blocks)
    cells = max(1, members.count() // cell_rows)
    other = sized.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    own = F.when(F.col("size") <= cell_rows, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
    return other.select("id", "component", own.alias("cell"), "block", (F.col("block") != F.col("other")).alias("across"))


def sized(members: DataFrame, cell_rows: int, cell_weight: int) -> DataFrame:
    """Add ``blocks``: into how many blocks of limited rows and weight a component is cut."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("weight").alias("total"))
    blocks = F.greatest(F.ceil(F.col("size") / cell_rows), F.ceil(F.col("total") / cell_weight))
    return members.join(sizes.select("component", "size", blocks.alias("blocks")), "component")


def blocks_with_lowest(members: DataFrame, cell_rows: int = 256, cell_weight: int = 1 << 22) -> DataFrame:
    """Cells (id, component, cell) that hold every member once, and each component's smallest id in all its blocks.

    Takes id, component and weight.  Components of one block share cells.
    """
    cells = max(1, members.count() // cell_rows)
    cut = sized(members, cell_rows, cell_weight)
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = cut.withColumn("block", F.explode(F.when(F.col("id") == F.col("component"), everywhere).otherwise(own)))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(F.xxhash64("component", "block"))
    return placed.select("id", "component", cell.alias("cell"))


def loose_cells(members: DataFrame, found: DataFrame, cell_rows: int = 256, cell_weight: int = 1 << 22) -> DataFrame:
    """Cells in which members that are not yet joined to their component's smallest id meet all its members.

    ``found`` (id, component) has what is joined already.  Only components of
    several blocks appear; a joined member is copied once per block of loose ones.
    """
    joined = found.select("id", F.col("component").alias("within"))
    cut = sized(members, cell_rows, cell_weight).where("blocks > 1").join(joined, "id", "left")
    loose = ~F.coalesce(F.col("within") == F.col("component"), F.col("id") == F.col("component"))
    cut = cut.withColumn("loose", loose)
    counts = cut.groupBy("component").agg(F.count_if("loose").alias("n")).where("n > 0")
    cut = cut.join(counts, "component").withColumn("loose_blocks", F.ceil(F.col("n") * F.col("blocks") / F.col("size")))
    block = F.when(F.col("loose"), F.pmod(F.xxhash64("id"), F.col("loose_blocks"))).otherwise(F.col("loose_blocks") + F.pmod(F.xxhash64("id"), F.col("blocks")))
    last = F.when(F.col("loose"), F.col("loose_blocks") + F.col("blocks")).otherwise(F.col("loose_blocks")) - 1
    met = cut.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return met.select("id", "component", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
