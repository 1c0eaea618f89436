"""Near-duplicate documents by SetSketch registers, confirmed on whole shingle sets.

A document's set of word shingles is summed up in registers: each holds the
smallest of its shingles' hashes on an exponential scale, cut to an integer.
Registers of two sets merge by taking the larger, and agree the more often the
more the sets share.  Documents that agree in a whole band of registers meet its
leaders; the registers that are larger, smaller and equal then give the most
likely similarity of both, and groups of documents that may be close enough are
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.groups import blocks_with_lowest, components, loose_cells
from linkrank.llm.words import find_words, mixed, slices
from linkrank.storage import durable

#: 30 bands of 5 registers: a pair at 0.8 agrees in no band once in 150,000 times.
BANDS, ROWS = 30, 5
#: Register value 1 - log(x) to this base, for the smallest exponential hash x.
STEP = 1.001
#: Least estimated similarity of documents that are compared: two documents
#: linked to a third at 0.8 may be 0.6 alike, and the estimate strays by 0.04.
PLAUSIBLE = 0.5
#: From this estimate on, a band's leader speaks for a member: whatever is linked to
#: the member at 0.8 is then plausibly like the leader too.
SETTLED = 0.75
MULTIPLIERS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and the texts' bounds.

    A text of fewer than ``width`` words has its whole sequence as one shingle.
    """
    words = find_words(texts)
    sizes = np.diff(words.first)
    count = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    bounds = np.r_[0, np.cumsum(count)]
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], count)
    length = np.repeat(np.minimum(sizes, width), count)
    sums = length.astype(np.uint64)
    padded = np.r_[words.hashes, np.zeros(width, np.uint64)]
    for j in range(width):
        sums = np.where(j < length, (sums ^ padded[at + j]) * np.uint64(0x2545F4914F6CDD1D) + (sums >> np.uint64(29)), sums)
    sums = mixed(sums)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        sums[a:b].sort()
    owner = np.repeat(np.arange(len(count)), count)
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (owner[1:] != owner[:-1])
    return sums[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(count)))]


def registers(values: np.ndarray, bounds: np.ndarray, chunk: int = 1 << 15) -> np.ndarray:
    """SetSketch registers of non-empty sets that lie side by side in ``values``."""
    smallest = np.empty((len(bounds) - 1, len(MULTIPLIERS)), np.uint32)
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    i = 0
    while i < len(smallest):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + chunk, "right")) - 1)
        part, rest, first = low[bounds[i] : bounds[j]], high[bounds[i] : bounds[j]], bounds[i:j] - bounds[i]
        work = np.empty_like(part)
        for r, multiplier in enumerate(MULTIPLIERS):
            np.multiply(part, multiplier, out=work)
            np.bitwise_xor(work, rest, out=work)
            smallest[i:j, r] = np.minimum.reduceat(work, first)
        i = j
    exponential = -np.log1p(-(smallest + 0.5) / 2**32)
    return np.clip(np.floor(4000 - np.log(exponential) / np.log(STEP)), 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the registers of both sets likeliest, given their sizes."""
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - larger - smaller
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        rises = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rises, low + third, low), np.where(rises, high, high - third)
    return (low + high) / 2


def plausible_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likely similarity, or 0 where so few registers agree that it is far below ``PLAUSIBLE``."""
    out = np.zeros(len(b))
    near = np.flatnonzero(np.count_nonzero(a == b, axis=1) >= (PLAUSIBLE - 0.2) * b.shape[1])  # five times the spread below
    out[near] = likely_similarity(np.broadcast_to(a, b.shape)[near], b[near], np.broadcast_to(size_a, len(b))[near], size_b[near])
    return out


def links_within(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The smallest member that each of some sets is linked to, over links between them.

    Sets are linked when 100 * intersection >= percent * union.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    sorted_, owner = values[order], owner[order]
    new = np.r_[True, sorted_[1:] != sorted_[:-1]] if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else new
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    common = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((n, min(4096, int(column[-1]) + 1 - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    linked &= (sizes > 0)[:, None] & (sizes > 0)[None, :]
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label[None, :], n).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, an id shared by equal sets only, and its registers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, bounds = shingle_sets(part.column(1), width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                packed: list[bytes | None] = [None] * len(part)
                ids = np.zeros(len(part), np.uint64)
                if len(full):
                    starts = np.r_[bounds[:-1][full], bounds[-1]]
                    ids[full] = np.add.reduceat(mixed(values + np.uint64(1)), starts[:-1])
                    for i, row in zip(full, registers(values, starts), strict=True):
                        packed[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(ids.view(np.int64)), pa.array(packed, pa.binary())], ["doc_id", "n_shingles", "set_id", "registers"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(work, "doc_id bigint, n_shingles bigint, set_id bigint, registers binary")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for r in range(ROWS):
                keys = mixed(keys * np.uint64(65537) + rows[:, :, r] + np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["band", "id"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(len(batch), -1) for i in (2, 3))
            likely = plausible_similarity(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(6), pa.array(likely)], ["a", "b", "bands", "likely"])


class Band:
    """The leaders of one band, found batch by batch, and which of them are joined."""

    def __init__(self, width: int):
        self.ids, self.sizes, self.joined = (np.zeros(0, np.int64) for _ in range(3))
        self.rows = np.zeros((0, width), np.uint16)

    def add(self, ids: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Plausible pairs that join more members; those no leader speaks for become leaders in turn."""
        known = len(self.ids)
        ids, sizes, rows = np.r_[self.ids, ids], np.r_[self.sizes, sizes], np.r_[self.rows, rows]
        joined = np.r_[self.joined, ids[known:]]
        leaders, rest, turn = list(range(known)), np.arange(known, len(ids)), 0
        while len(rest):
            if turn == len(leaders):
                leaders.append(int(rest[0]))
                rest = rest[1:]
            leader, turn = leaders[turn], turn + 1
            likely = plausible_similarity(rows[leader : leader + 1], rows[rest], sizes[leader], sizes[rest])
            near = rest[likely >= PLAUSIBLE]
            groups, first = np.unique(joined[near], return_index=True)
            new = groups != joined[leader]
            yield from ((int(ids[leader]), int(ids[x])) for x in near[first[new]])
            if new.any():
                joined[np.isin(joined, groups[new])] = joined[leader]
            rest = rest[likely < SETTLED]
        self.ids, self.sizes, self.rows, self.joined = (x[leaders] for x in (ids, sizes, rows, joined))


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that join plausible members within bands, from rows (band, id, registers, size) in the order of bands."""
    current, band = None, None
    for batch in batches:
        if not len(batch):
            continue
        bands, ids, sizes = (batch.column(i).to_numpy() for i in (0, 1, 3))
        rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(len(batch), -1)
        cuts = [0, *(np.flatnonzero(np.diff(bands)) + 1).tolist(), len(bands)]
        found: list[tuple[int, int]] = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if band is None or bands[a] != current:
                current, band = bands[a], Band(rows.shape[1])
            found += band.add(ids[a:b], rows[a:b], sizes[a:b])
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def plausible_pairs(sets: DataFrame) -> DataFrame:
    """(a, b) pairs that join all sets which share a band and may be linked.

    Takes id, n_shingles and registers.  The members of a band meet its smallest
    id, then those that it does not speak for meet the smallest of them.  That
    settles large groups by joins that move two numbers per member and band.
    The few that are left find further leaders one band at a time.
    """
    left = sets.select("id", "registers").mapInArrow(_bands, "band bigint, id bigint")
    found = []
    for _ in range(2):
        smallest = left.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
        met = left.withColumnRenamed("id", "b").join(smallest, "band").where("a < b").groupBy("a", "b").agg(F.collect_list("band").alias("bands"))
        a, b = (sets.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}")) for x in "ab")
        pairs = met.join(a, "a").join(b, "b").select("a", "b", "ra", "rb", "na", "nb", "bands")
        judged = durable(pairs.mapInArrow(_estimate, "a bigint, b bigint, bands array<bigint>, likely double"))
        found.append(judged.where(F.col("likely") >= PLAUSIBLE).select("a", "b"))
        left = judged.where(F.col("likely") < SETTLED).select(F.explode("bands").alias("band"), F.col("b").alias("id"))
    several = left.join(left.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band")
    # Small rows that take long: more tasks than their bytes ask for.
    tasks = 8 * sets.sparkSession.sparkContext.defaultParallelism
    rest = several.join(sets, "id").select("band", "id", "registers", "n_shingles").repartition(tasks, "band").sortWithinPartitions("band", "id")
    return found[0].unionAll(found[1]).unionAll(durable(rest.mapInArrow(_lead, "a bigint, b bigint")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    Takes ``doc_id`` (an integer) and ``text``.  Returns per row doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is its own).  Texts that are null or have no words are linked
    to nothing; so are rows with a null doc_id, which stay.  Rows that share a
    doc_id count as one document.  Equal sets are represented by their smallest
    doc_id, so copies cost nothing more.
    """
    sketches = durable(sketch(docs, width))
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = durable(filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers")))
    groups = durable(components(plausible_pairs(sets)).join(sets.select("id", F.col("n_shingles").alias("weight")), "id"))
    # Texts of groups' members alone, so that later joins do not move all texts again.
    texts = durable(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(groups.select("id"), "id"))

    def confirm(table: pa.Table) -> pa.Table:
        ids, members = table["id"].to_numpy(), table["component"].to_numpy()
        values, bounds = shingle_sets(table["text"].combine_chunks(), width)
        found: list[np.ndarray] = []
        order = np.argsort(members, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(members[order])) + 1):
            group = group[np.argsort(ids[group], kind="stable")]
            parts = [values[bounds[i] : bounds[i + 1]] for i in group]
            label = links_within(np.concatenate(parts), np.r_[0, np.cumsum([len(x) for x in parts])], percent)
            found.append(np.stack([ids[group], ids[group][label]], 1)[label != np.arange(len(group))])
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    def confirmed(cells: DataFrame) -> DataFrame:
        met = cells.distinct().join(texts, "id").select("cell", "component", "id", "text")
        return durable(met.groupBy("cell").applyInArrow(confirm, "a bigint, b bigint"))

    # Most members of a large group are linked to its smallest or over the others of
    # their block; only what is still apart is compared with all blocks.
    links = confirmed(blocks_with_lowest(groups))
    found = components(links)
    apart = durable(loose_cells(groups, found))
    if not apart.isEmpty():
        found = components(links.unionAll(confirmed(apart)))
    named = sets.join(found, "id", "left").select(F.col("set_id").alias("of_set"), F.col("n_shingles").alias("of_size"), F.coalesce("component", "id").alias("component"))
    is_set = (F.col("set_id") == F.col("of_set")) & (F.col("n_shingles") == F.col("of_size")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.coalesce("component", "doc_id")
    return sketches.join(named, is_set, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
