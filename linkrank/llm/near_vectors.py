"""Near-duplicate vectors by a neighbour graph that improves itself (NN-descent).

Every vector keeps a short list of its closest known others.  Neighbours of the
same vector are likely to be neighbours of each other, so each round lets the
members of every neighbourhood meet and keeps what is closer.  Lists that are
full of links are enlarged to their whole group, and groups with such lists meet
each other until none join.  The links that a few vectors have among all others
show whether more rounds are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.groups import comparison_cells, components, lowest_reachable
from linkrank.llm.vectors import matrix, packed, unpacked, usual_length
from linkrank.storage import durable

#: First lists come from runs of so many vectors that random planes sort together, so many times over.
RUN, SORTS, PLANES = 64, 8, 12
#: Vectors that stand for a group on one side of all planes, at most.
SPEAKERS = 8
EDGES = "a bigint, b bigint, near double"


def unit_rows(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) of vectors with a direction and a label; the others link with nothing."""
    length = usual_length(vectors)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = matrix(batch.column(2), length)
            largest = np.abs(rows).max(1, initial=0)
            at, rows = at[largest > 0], rows[largest > 0] / largest[largest > 0, None]
            unit = packed(rows / np.sqrt((rows**2).sum(1, keepdims=True))) if len(at) else pa.array([], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), unit], ["vec_id", "label", "unit"])

    kind = vectors.schema["label"].dataType.simpleString()
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(F.col("vec_id").cast("bigint"), "label", "embedding")
    return rows.mapInArrow(work, f"vec_id bigint, label {kind}, unit binary")


def closest(ids: np.ndarray, units: np.ndarray, keep: int, groups: np.ndarray | None = None) -> np.ndarray:
    """(a, b, near) of the ``keep`` closest others of each row, outside its group if ``groups`` are given."""
    near = units @ units.T
    own = ids if groups is None else groups
    near[own[:, None] == own[None, :]] = -2
    k = min(keep, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
    a = np.repeat(np.arange(len(ids)), best.shape[1])
    b = best.ravel()
    real = near[a, b] > -2
    return np.stack([ids[a], ids[b], near[a, b]])[:, real]


def edge_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
    a, b, near = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0))
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), pa.array(near)], ["a", "b", "near"])


def dealt(nodes: DataFrame, seed: int) -> DataFrame:
    """Every vector's place in each sorting: its side of some random planes, and how far along another."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = unpacked(batch.column(3), np.float64)
            for sort in range(SORTS):
                planes = np.random.default_rng([seed, sort]).standard_normal((units.shape[1], PLANES + 1))
                sides = units @ planes
                side = (sides[:, :PLANES] > 0) @ (1 << np.arange(PLANES))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), sort, np.int32)), pa.array(side.astype(np.int32)), pa.array(sides[:, PLANES]), *batch.columns], ["sort", "side", "along", "id", "component", "label", "unit"])

    kind = nodes.schema["label"].dataType.simpleString()
    return nodes.select("id", "component", "label", "unit").mapInArrow(keys, f"sort int, side int, along double, id bigint, component bigint, label {kind}, unit binary")


def met_in_runs(places: DataFrame, keep: int) -> DataFrame:
    """Edges between vectors of different components that fall into the same run of some sorting."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i in range(0, len(batch), RUN // 2):  # runs overlap by half
                run = batch.slice(i, RUN)
                same = run.column(2).to_numpy(zero_copy_only=False)
                for label in np.unique(same):
                    at = pa.array(np.flatnonzero(same == label))
                    if len(at) > 1:
                        ids, groups = (run.column(j).take(at).to_numpy() for j in (0, 1))
                        parts.append(closest(ids, unpacked(run.column(3).take(at), np.float64), keep, groups))
            yield edge_batch(parts)

    order = ["sort", "label", "side", "along", "id"]
    return places.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "component", "label", "unit").mapInArrow(runs, EDGES)


def first_lists(nodes: DataFrame, keep: int, seed: int) -> DataFrame:
    """Edges between vectors that fall into the same run of some sorting by random planes."""
    return met_in_runs(dealt(nodes.withColumn("component", F.col("id")), seed), keep)


def shortest_lists(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` closest distinct neighbours of every vector."""
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    return edges.distinct().withColumn("r", F.row_number().over(order)).where(F.col("r") <= keep).drop("r")


def refine(lists: DataFrame, nodes: DataFrame, keep: int) -> DataFrame:
    """One round: the neighbours of every vector, and those it is a neighbour of, meet."""
    back = Window.partitionBy("b").orderBy(F.xxhash64("a", "b"))
    reverse = lists.withColumn("r", F.row_number().over(back)).where(F.col("r") <= keep).select(F.col("b").alias("at"), F.col("a").alias("id"))
    members = lists.select(F.col("a").alias("at"), F.col("b").alias("id")).unionAll(reverse).unionAll(nodes.select(F.col("id").alias("at"), "id")).distinct()
    full = members.join(nodes.select("id", "unit"), "id").select("at", "id", "unit").repartition("at").sortWithinPartitions("at")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            units = unpacked(batch.column(2), np.float64) if len(batch) else np.zeros((0, 0))
            cuts = [0, *(np.flatnonzero(np.diff(at)) + 1), len(at)]
            yield edge_batch([closest(ids[a:b], units[a:b], 3) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1])

    return shortest_lists(lists.unionAll(full.mapInArrow(meet, EDGES)), keep)


def joined_groups(lists: DataFrame, nodes: DataFrame, least: float, keep: int, seed: int) -> DataFrame:
    """(id, component) of vectors that links join, those beyond the end of a full list included.

    A list that holds nothing but links may leave out others, as when a clump of
    almost equal vectors has a second one near.  A few such vectors of each group
    therefore meet those of other groups, sorted by new planes each time, until no
    groups join.
    """
    # Groups reach a little further than links do, so that a missed link's ends still meet.
    near = lists.where(F.col("near") >= least - 0.02).select("a", "b")
    groups = components(near)
    ends = lists.groupBy("a").agg(F.count("*").alias("n"), F.min("near").alias("last")).where((F.col("n") >= keep) & (F.col("last") >= least))
    full = durable(ends.select(F.col("a").alias("id")).join(nodes.select("id", "label", "unit"), "id"))
    while not full.isEmpty():
        seed += 1
        places = dealt(full.join(groups, "id"), seed).drop("unit")
        speaker = F.pmod(F.xxhash64("id", "sort"), F.lit(SPEAKERS))
        chosen = places.groupBy("sort", "label", "side", "component", speaker.alias("speaker")).agg(F.min_by("along", "id").alias("along"), F.min("id").alias("id"))
        met = met_in_runs(chosen.join(nodes.select("id", "unit"), "id"), keep)
        more = durable(met.where(F.col("near") >= least - 0.02).select("a", "b").distinct())
        if more.isEmpty():
            break
        near = near.unionAll(more)
        groups = components(near)
    return groups


def audit(nodes: DataFrame, lists: DataFrame, groups: DataFrame, least: float, asked: int) -> tuple[int, int]:
    """How many links some vectors have among all others, and how many of them lie inside groups.

    ``asked`` vectors are drawn from all, and as many from those with a known
    link, so that links are seen in a table that has few.
    """
    linked = lists.where(F.col("near") >= least).select(F.col("a").alias("id")).distinct()
    drawn = [x.orderBy(F.xxhash64("id")).limit(asked).select("id") for x in (nodes, linked)]
    rows = nodes.join(drawn[0].unionAll(drawn[1]).distinct(), "id").select("id", "label", "unit").toArrow()
    if not len(rows):
        return 0, 0
    ids, labels, units = rows["id"].to_numpy(), rows["label"].to_pylist(), unpacked(rows["unit"], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = unpacked(batch.column(2), np.float64) @ units.T
                same = np.equal.outer(np.array(batch.column(1).to_pylist(), object), np.array(labels, object)).astype(bool)
                i, j = np.nonzero((near >= least) & same & (batch.column(0).to_numpy()[:, None] != ids[None, :]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(i)), pa.array(ids[j])], ["a", "b"])

    links = nodes.select("id", "label", "unit").mapInArrow(compare, "a bigint, b bigint")
    of_a, of_b = (groups.select(F.col("id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    found = links.join(of_a, "a", "left").join(of_b, "b", "left").agg(F.count("*").alias("n"), F.count_if(F.col("of_a") == F.col("of_b")).alias("met")).first()
    return found.n, found.met


def near_vectors(vectors: DataFrame, least: float = 0.98, keep: int = 10, rounds: int = 2, most_rounds: int = 8, recall: float = 0.99, asked: int = 256, seed: int = 0) -> DataFrame:
    """Link vectors of equal label with a cosine of ``least`` or more.

    Takes ``vec_id`` (an integer), ``label`` and ``embedding``.  Returns per row
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable) and kept (whether that is its own).  Vectors without a
    label, direction or finite components, or of an odd length, link with
    nothing; so do rows with a null vec_id, which stay.  Equal vectors are one
    node of the graph and count as links of each other.  Cosines are taken in
    double precision.  Raises RuntimeError if, after ``most_rounds``, groups hold
    less than ``recall`` of the links that ``asked`` vectors of all, and as many
    with a known link, have among all others.
    """
    rows = durable(unit_rows(vectors))
    same = rows.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = durable(same)
    lists = durable(shortest_lists(first_lists(nodes, keep, seed), keep))
    for done in range(1, max(rounds, most_rounds) + 1):
        lists = durable(refine(lists, nodes, keep))
        if done < rounds:
            continue
        groups = joined_groups(lists, nodes, least, keep, seed + done * 1000)
        seen, met = audit(nodes, lists, groups, least, asked)
        if met >= recall * seen:
            break
        lists = durable(shortest_lists(lists.unionAll(first_lists(nodes, keep, seed + done)), keep))
    else:
        raise RuntimeError(f"groups hold {met} of the links of audited vectors, {seen} in all, after {done} rounds, not {recall:.0%}: allow more rounds or longer lists")

    def confirm(table: pa.Table) -> pa.Table:
        """Per vector of a cell: links to others there, and the smallest id it reaches over them."""
        order = np.lexsort((table["id"].to_numpy(), table["component"].to_numpy()))
        table = table.take(pa.array(order))
        ids, group, block, copies = (table[x].to_numpy() for x in ("id", "component", "block", "copies"))
        across, units = table["across"].to_numpy(), unpacked(table["unit"], np.float64)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(ids)]
        counts, smallest = np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(cuts, cuts[1:], strict=False):
            linked = units[a:b] @ units[a:b].T >= least
            np.fill_diagonal(linked, False)
            if across[a]:
                linked &= block[a:b, None] != block[None, a:b]
            counts[a:b] = linked @ copies[a:b]
            smallest[a:b] = ids[a:b][lowest_reachable(linked)]
        return pa.table({"a": ids, "b": smallest, "n": counts})

    cells = comparison_cells(groups).join(nodes.select("id", "unit", "copies"), "id")
    links = durable(cells.groupBy("cell").applyInArrow(confirm, "a bigint, b bigint, n bigint"))
    n_links = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = components(links.select("a", "b"))
    named = nodes.join(n_links, "id", "left").join(found, "id", "left").select(F.col("label").alias("of_label"), F.col("unit").alias("of_unit"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = rows.join(named, (rows["label"] == named["of_label"]) & (rows["unit"] == named["of_unit"])).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = vectors.select(F.col("vec_id").cast("bigint")).exceptAll(rows.select("vec_id")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
