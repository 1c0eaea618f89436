"""Repair of conversations: the cheapest edits after which the speakers take turns.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn.  Rows may be kept, given to another speaker or deleted, and
empty turns inserted.  Every repair of a conversation's last rows is an item: a
number of rows and what the repaired rest begins with.  A deduction adds one
edit in front of an item.  Items leave the agenda lightest first, so the first
one that covers the whole conversation is its best repair (Knuth's
generalisation of Dijkstra's algorithm).

Texts stay out of this: only a few bytes per row are brought together by
conversation, and the texts that remain are joined to the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.storage import durable

#: White space: a blank, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: The edits, in the order that settles ties.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
#: What a repaired rest begins with: nothing, an assistant, a user or a system turn.
END, ASSISTANT, USER, SYSTEM = range(4)
#: What each kind of turn makes of the rest that it is put before.
BEFORE = {"a": {END: ASSISTANT, USER: ASSISTANT}, "u": {ASSISTANT: USER}, "s": {USER: SYSTEM}}
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}

PLAN = "conv_id {0}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, at bigint, role string, said string"


def cheapest_repair(initials: str, faults: str) -> tuple[int, list[tuple[int, int]]]:
    """Cost and edits of the best repair; ties go to the least string of edit letters.

    ``initials`` has the first letter of each row's role, ``faults`` a ``b`` or
    ``d`` for rows that must go (blank, duplicate) and a ``t`` for truncated
    ones.  An edit is its code and what the conversation begins with from there on.

    An agenda entry is one number: cost, rows covered, edit, the place at which
    the item behind it was settled, and the item's start.  Equal costs and rows
    mean that entries with the same edit differ only behind it, and there the
    order of settling decides; so no strings are compared.
    """
    n = len(initials)
    width = (4 * n + 8).bit_length()

    def entry(cost: int, rows: int, edit: int, behind: int, start: int) -> int:
        return ((((cost << width | rows) << 2 | edit) << width | behind) << 2) | start

    settled = bytearray(4 * (n + 1))
    items: list[tuple[int, int, int]] = []  # edit, place of the item behind it, start
    agenda = [entry(0, 0, DELETE, 0, END)]
    mask = (1 << width) - 1
    while True:
        top = heappop(agenda)
        start, behind, edit, rows, cost = top & 3, top >> 2 & mask, top >> 2 + width & 3, top >> 4 + width & mask, top >> 4 + 2 * width
        if settled[4 * rows + start]:
            continue
        settled[4 * rows + start] = 1
        place = len(items)
        items.append((edit, behind, start))
        if rows == n and start != ASSISTANT:
            edits = []
            while place:
                edit, place, start = items[place]
                edits.append((edit, start))
            return cost, edits
        for speaker in "ua":
            if start in BEFORE[speaker]:
                heappush(agenda, entry(cost + 2, rows, INSERT, place, BEFORE[speaker][start]))
        if rows == n:
            continue
        own, fault = initials[n - 1 - rows], faults[n - 1 - rows]
        heappush(agenda, entry(cost + 3, rows + 1, DELETE, place, start))
        if fault not in "bd":
            cost += fault == "t"
            for speaker, before in BEFORE.items():
                if start in before and speaker == own:
                    heappush(agenda, entry(cost, rows + 1, KEEP, place, before[start]))
                elif start in before and speaker != "s":
                    heappush(agenda, entry(cost + 2, rows + 1, REROLE, place, before[start]))


def said(conversation: Column, role: Column, text: Column) -> Column:
    """One value for what one speaker of one conversation says."""
    parts = [F.coalesce(x.cast("string"), F.lit("")) for x in (conversation, role, text)]
    return F.md5(F.concat(parts[0], F.lit(" "), F.octet_length(parts[1]), F.lit(" "), parts[1], parts[2]).cast("binary"))


def row_facts(rows: DataFrame) -> DataFrame:
    """Every row without its text: place, speaker and fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    facts = rows.select("conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"), said(F.col("conv_id"), role, text).alias("said"), end.alias("end"))
    first = Window.partitionBy("said").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("end") == "", "b").when(F.col("nth") > 1, "d").when(~F.col("end").isin(*".!?"), "t").otherwise(" ")
    return facts.withColumn("nth", F.row_number().over(first)).withColumn("fault", fault)


class Conversation:
    """The rows of one conversation, gathered batch by batch."""

    def __init__(self) -> None:
        self.initials, self.faults = "", ""
        self.parts: list[pa.RecordBatch] = []
        self.turns, self.last, self.bounds = 0, None, []

    def add(self, rows: pa.RecordBatch) -> None:
        """Take more rows (turn, role, said, fault), in order."""
        self.parts.append(rows.select(["role", "said"]))
        self.initials += "".join(x[:1] if x[:1] in ("s", "u", "a") else "?" for x in rows.column("role").to_pylist())
        self.faults += "".join(rows.column("fault").to_pylist())
        turns = rows.column("turn").drop_null().to_numpy(zero_copy_only=False)
        if len(turns):
            self.turns += int((np.diff(turns) != 0).sum()) + (self.last != turns[0])
            self.last = turns[-1]
            self.bounds = [self.bounds[0] if self.bounds else int(turns[0]), int(turns[-1])]

    def plan(self, conv_id: object) -> Iterator[tuple]:
        """The conversation's report, then its repaired turns, as rows of ``PLAN``."""
        cost, edits = cheapest_repair(self.initials, self.faults)
        gaps = self.bounds[1] - self.bounds[0] + 1 - self.turns if self.bounds else 0
        illegal = sum(a + b not in FOLLOWS for a, b in zip(self.initials, self.initials[1:], strict=False))
        yield conv_id, gaps, *map(self.faults.count, "bdt"), illegal, cost, "".join(LETTERS[x] for x, _ in edits), None, None, None
        rows = (row for part in self.parts for row in zip(*(x.to_pylist() for x in part.columns), strict=True))
        at = 0
        for edit, start in edits:
            role, key = (None, None) if edit == INSERT else next(rows)
            if edit != DELETE:
                spoken = role if edit == KEEP else ROLES["u" if start == USER else "a"]
                yield conv_id, *[None] * 7, at, spoken, key
                at += 1


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation at the least cost; returns reports and turns.

    Takes ``conv_id``, ``turn`` (an integer), ``role`` and ``text``; other
    columns are left out.  Keeping a row costs 0, giving it to the user or the
    assistant 2, deleting it 3 and inserting an empty turn 2; a truncated row
    (one that does not end in ``.``, ``!`` or ``?``) adds 1 unless deleted.
    Blank rows and those whose role and text occurred before are deleted.

    Reports have one row per conversation: conv_id, gaps (turn numbers missing
    between the least and the greatest), blank, duplicate, truncated (rows by
    their first fault), illegal (neighbours out of order), cost and audit (the
    edits' initials).  Turns have conv_id, at (from 0), role and text.

    Rows are taken by turn, null turns first; rows of one turn by role and text,
    so repeated rows stand side by side and all but the first are duplicates.  A
    null role or text is empty.  Rows with a null conv_id are one conversation.
    An empty table gives no rows.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "head", "said", "nth"]
    facts = row_facts(rows).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", F.col("turn").cast("bigint"), "role", "said", "fault")
    schema = PLAN.format(rows.schema["conv_id"].dataType.simpleString())
    names = [x.split()[0] for x in schema.split(", ")]

    def table(planned: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(zip(*planned, strict=True), kinds, strict=True)], names)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, planned, kind = None, None, [], None
        for batch in batches:
            ids, kind = batch.column(0).to_pylist(), batch.column(0).type
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if conversation is None or ids[a] != current:
                    for row in conversation.plan(current) if conversation else ():
                        planned.append(row)
                        if len(planned) == 10_000:
                            yield table(planned, kind)
                            planned = []
                    current, conversation = ids[a], Conversation()
                conversation.add(batch.slice(a, b - a))
        if conversation:
            planned.extend(conversation.plan(current))
            yield table(planned, kind)

    planned = durable(facts.mapInArrow(repair, schema))
    reports = planned.where("at IS NULL").select(*names[:8])
    # Whatever is said twice has been deleted once, so each text is joined to one turn at most.
    texts = rows.select(said(F.col("conv_id"), F.col("role"), F.col("text")).alias("said"), "text").dropDuplicates(["said"])
    turns = planned.where("at IS NOT NULL")
    spoken = turns.join(texts, "said").select("conv_id", "at", "role", F.coalesce("text", F.lit("")).alias("text"))
    return reports, spoken.unionAll(turns.where("said IS NULL").select("conv_id", "at", "role", F.lit("")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, for comparing two versions of a corpus.

    Takes ``conv_id``, ``at``, ``role`` and ``text``, none of them null but
    conv_id.  Texts pass by one at a time and are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, kind = None, None, pa.null()

        def done(pairs: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in pairs], kind), pa.array([x[1] for x in pairs], pa.string())], ["conv_id", "sha256"])

        for batch in batches:
            found, kind = [], batch.column(0).type
            for conv_id, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if running is None or conv_id != current:
                    if running:
                        found.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield done(found)
        if running:
            yield done([(current, running.hexdigest())])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
