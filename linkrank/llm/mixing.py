"""Mixing sources to target weights, in blocks of words.

The texts of a source, end to end, are one long run of words, cut into blocks of
fixed length.  Output shards draw how many blocks they take from each source;
a pseudorandom permutation of the source's block numbers says which ones, and
the blocks are joined by number.  A second pass over a source starts only when
the first has used every block, so no word is taken more than twice where
targets stop at twice the source's size.

Everything is built from DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.storage import durable

WORD = "[^\\x20\\x09-\\x0D]+"
#: Slots that one row expands to at most, and tasks that draw them at most.
RUN, TASKS = 1 << 14, 10_000


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code-point order, null last, have ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until none is above.  That
    ends at a level L with target = min(most * size, weight * L), found by
    walking the sources by the level at which each is full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") * F.lit(float(share)) - F.coalesce(F.sum("full").over(fuller), F.lit(0.0))) / F.sum("weight").over(rest)
    walked = (
        per_source.withColumn("weight", weight).withColumn("full", full).withColumn("total", F.sum("source_size").over(everywhere)).withColumn("level", level)
    )
    # The first source that is not full at its own level sets the level of all behind it.
    settled = F.min(F.when(F.col("full") > F.col("weight") * F.col("level"), F.struct(F.col("full") / F.col("weight"), F.col("level").alias("level")))).over(everywhere)["level"]
    target = F.least(F.col("full"), F.coalesce(F.col("weight") * settled, F.col("full")))
    return walked.select("source", "source_size", target.alias("target"))


def permuted(index: Column, n: Column, key: Column, rounds: int = 24) -> Column:
    """Where ``index`` goes in a pseudorandom permutation of 0 to n - 1.

    Each round pairs every number x with k - x (mod n) and swaps the pair or
    not by a hash of the pair, so every round is one-to-one for any n.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def place_texts(docs: DataFrame, rows_per_run: int = 512) -> DataFrame:
    """Add ``size`` and ``start``, the words of the text's source before it.

    Rows of a source are spread over runs by a hash and summed in two steps, so
    a large source is never sorted in one task.  Joins here are shuffled: tables
    of runs, blocks and spans grow with the corpus, whatever their estimated size.
    """
    sized = docs.withColumn("run", F.pmod(F.xxhash64("doc_id", "size"), F.lit(max(1, math.ceil(docs.count() / rows_per_run)))))
    runs = sized.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("run_source"), F.col("run").alias("run_number"), F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("source", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = inside.join(runs.hint("merge"), inside["source"].eqNullSafe(runs["run_source"]) & (inside["run"] == runs["run_number"]))
    return joined.withColumn("start", F.col("run_start") + F.col("inside")).drop("run", "inside", "run_source", "run_number", "run_start")


def draw_blocks(targets: DataFrame, block: int, shard_blocks: int = RUN, seed: int = 0) -> DataFrame:
    """The mix: one row per taken block (source, shard, pass_no, block_no, length).

    A source fills ``target / block`` slots, the last one in part.  The slots
    fall on the output shards at random, which draws each shard's counts from a
    multinomial; slot numbers then run through the source shard by shard.
    """
    t = targets.where("source_size > 0 and target > 0").withColumn("quota", F.round("target").cast("bigint"))
    t = t.withColumn("n_blocks", F.ceil(F.col("source_size") / block)).withColumn("passes", F.floor(F.col("quota") / F.col("source_size")))
    t = t.withColumn("rest", F.col("quota") - F.col("passes") * F.col("source_size"))
    t = t.withColumn("slots", F.col("passes") * F.col("n_blocks") + F.ceil(F.col("rest") / block))
    # Few rows expand to many, which adaptive execution cannot foresee.
    tasks = min(TASKS, math.ceil((t.agg(F.sum("slots").alias("n")).first().n or 1) * 4 / RUN))
    t = t.where("slots > 0").withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / shard_blocks))
    chunks = t.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / RUN)))).repartition(tasks, "source", "chunk")
    own = F.least(F.lit(RUN), F.col("slots") - F.col("chunk") * RUN)
    thrown = chunks.withColumn("i", F.explode(F.sequence(F.lit(1).cast("bigint"), own))).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source", "chunk", "i"), F.col("shards")))
    plan = ["source", "source_size", "n_blocks", "passes", "rest"]
    counts = thrown.groupBy("shard", *plan).agg(F.count("*").alias("drawn"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))).repartition(tasks, "source", "shard")
    slots = counts.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("drawn") - 1)))
    slots = slots.withColumn("pass_no", F.floor(F.col("slot") / F.col("n_blocks"))).withColumn("turn", F.col("slot") % F.col("n_blocks"))
    # The last, shorter block keeps its place, so that all turns before it are full blocks.
    moved = F.when(F.col("turn") < F.col("n_blocks") - 1, permuted(F.col("turn"), F.col("n_blocks") - 1, F.xxhash64(F.lit(seed), "source", "pass_no"))).otherwise(F.col("turn"))
    left = F.when(F.col("pass_no") < F.col("passes"), F.lit(block)).otherwise(F.least(F.lit(block), F.col("rest") - F.col("turn") * block))
    return slots.select("source", "shard", "pass_no", moved.alias("block_no"), F.least(left, F.col("source_size") - F.col("block_no") * block).alias("length"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = 2048, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix whole sources to their targets.

    Takes ``doc_id``, ``text`` and ``source``.  Returns three tables: the texts
    with their ``size`` and ``start`` in their source; the targets; and the
    spans taken from each text (doc_id, source, start, shard, pass_no, word,
    length), with ``word`` counted in the text.  A null source is a source of
    its own; texts without words are never taken; repeated rows count as often
    as they occur.  The same rows and seed give the same mix.
    """
    placed = durable(place_texts(durable(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))))
    targets = durable(source_targets(placed, weights, share, most))
    blocks = draw_blocks(targets, block, seed=seed)
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = placed.where("size > 0").withColumn("block_no", F.explode(F.sequence(F.floor(F.col("start") / block), last)))
    b = blocks.select(F.col("source").alias("from"), F.col("block_no").alias("number"), "shard", "pass_no", "length")
    met = pieces.join(b.hint("merge"), pieces["source"].eqNullSafe(b["from"]) & (pieces["block_no"] == b["number"]))
    at = F.greatest(F.col("start"), F.col("block_no") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block_no") * block + F.col("length"))
    spans = met.select("doc_id", "source", "start", "size", "shard", "pass_no", (at - F.col("start")).alias("word"), (end - at).alias("length")).where("length > 0")
    return placed, targets, spans


def words_taken(placed: DataFrame, targets: DataFrame, spans: DataFrame) -> DataFrame:
    """Per text: its size, its source's size and target, and the words that the mix takes from it."""
    key = ["doc_id", "source", "start", "size"]
    taken = spans.groupBy(*key).agg(F.sum("length").alias("n")).select(*(F.col(x).alias(f"_{x}") for x in key), "n")
    same = reduce(Column.__and__, (placed[x].eqNullSafe(taken[f"_{x}"]) for x in key))
    counted = placed.join(taken.hint("merge"), same & (placed["size"] > 0), "left")
    per_source = targets.withColumnRenamed("source", "of")
    return counted.join(per_source, counted["source"].eqNullSafe(per_source["of"])).select("doc_id", "source", "size", "source_size", "target", F.coalesce("n", F.lit(0)).cast("bigint").alias("taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document that a pass takes whole comes unchanged, once per pass; of one
    taken in part, the taken words stay, with the white space before them.
    ``n_chars`` is counted anew.  Needs ``doc_id``, ``text``, ``source`` and
    ``n_chars``; further columns may have any names.  Rows that are equal in the
    first three are told apart by number.  Null texts and texts without words are
    never taken, and an empty table gives no rows.
    """
    row = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    _, _, spans = mix_sources(docs.select(row.alias("doc_id"), "source", "text"), **options)
    taken = spans.groupBy("doc_id", "start", "size", "pass_no").agg(F.sort_array(F.collect_list(F.struct("word", "length"))).alias("spans"), F.sum("length").alias("taken"))
    numbered = taken.withColumn("number", F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start")))
    named = numbered.select(F.struct("doc_id", "number").alias("of"), "spans", (F.col("taken") == F.col("size")).alias("whole"))
    same = Window.partitionBy("row").orderBy(F.lit(0))
    texts = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).withColumn("row", F.struct(F.col("row").alias("doc_id"), F.row_number().over(same).alias("number")))
    words = F.regexp_extract_all("doc.text", F.lit("[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+"), F.lit(0))
    part = F.array_join(F.flatten(F.transform("spans", lambda s: F.slice("words", (s["word"] + 1).cast("int"), s["length"].cast("int")))), "")
    joined = texts.join(named.hint("merge"), texts["row"] == named["of"]).withColumn("words", F.when(~F.col("whole"), words))
    out = joined.withColumn("text", F.when(F.col("whole"), F.col("doc.text")).otherwise(part))
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return out.select(*(anew.get(x, F.col("doc")[x]).alias(x) for x in docs.columns))
