"""Conversation repair against trying every repair."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np

from linkrank.llm.conversations import ASSISTANT, INSERT, LETTERS, USER, cheapest_repair, conversation_digests, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def every_repair(initials: str, faults: str) -> tuple[int, str, str]:
    """Least (cost, audit) over all repairs with at most ``len + 2`` inserted turns, and its roles."""
    best = (10**9, "", "")

    def extend(i: int, cost: int, audit: str, roles: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0] or re.search("aa|uu|.s|sa|^a", roles):
            return
        if i == len(initials) and SOUND.fullmatch(roles):
            best = min(best, (cost, audit, roles))
        if inserted < len(initials) + 2:
            for role in "ua":
                extend(i, cost + 2, audit + "I", roles + role, inserted + 1)
        if i < len(initials):
            extend(i + 1, cost + 3, audit + "D", roles, inserted)
            if faults[i] not in "bd":
                more = cost + (faults[i] == "t")
                for role in "ua":
                    extend(i + 1, more + 2, audit + "R", roles + role, inserted)
                if initials[i] in "sua":
                    extend(i + 1, more, audit + "K", roles + initials[i], inserted)

    extend(0, 0, "", "", 0)
    return best


def test_repair_is_the_cheapest_with_the_least_audit():
    short = ["".join(x) for n in range(4) for x in itertools.product("sua?", repeat=n)]
    rng = np.random.default_rng(0)
    cases = [(x, " " * len(x)) for x in short] + [("".join(rng.choice(list("ssuuaa?"), n)), "".join(rng.choice(list("   bdt"), n))) for n in (2, 3, 4, 5) for _ in range(25)]
    for initials, faults in cases:
        cost, edits = cheapest_repair(initials, faults)
        want = every_repair(initials, faults)
        assert (cost, "".join(LETTERS[x] for x, _ in edits)) == want[:2], (initials, faults)
        assert all(start in (USER, ASSISTANT) for edit, start in edits if edit == INSERT)


def test_long_conversation_is_repaired_in_time():
    cost, edits = cheapest_repair("s" + "uua" * 20_000, " " * 60_001)
    assert cost == 2 * 20_000
    assert len(edits) >= 60_001


def model(rows: list[tuple]) -> dict:
    """Reports and repaired lines per conversation, in plain Python."""
    out = {}
    for conv in {r[0] for r in rows}:
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        seen, faults = set(), ""
        for _, _, role, text in mine:
            kept = text.strip(" \t\n\v\f\r")
            faults += "b" if not kept else "d" if (role, text) in seen else "t" if kept[-1] not in ".!?" else " "
            seen.add((role, text))
        turns = {t for some, t, _, _ in mine if some}
        initials = "".join(r[:1] if r[:1] in ("s", "u", "a") else "?" for _, _, r, _ in mine)
        cost, audit, roles = every_repair(initials, faults)
        rest, places, lines = iter(mine), iter(roles), []
        for edit in audit:
            row = None if edit == "I" else next(rest)
            if edit != "D":
                place = next(places)
                lines.append(f"{row[2] if edit == 'K' else NAMES[place]}:{row[3] if row else ''}")
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out[conv] = (gaps, *map(faults.count, "bdt"), illegal, cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return out


def test_conversations_with_odd_rows(spark):
    # Made-up chat turns, damaged on purpose.
    rng = np.random.default_rng(3)
    says = ["Yes.", "no", "", " \t", "Why?", "É!  \n", None, "Well. ", "same."]
    rows = [(int(c), None if rng.random() < 0.1 else int(rng.integers(9)), rng.choice(["system", "user", "assistant", "tool", "", None]), says[rng.integers(len(says))]) for c in range(60) for _ in range(rng.integers(1, 6))]
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), rows[0], rows[0]]
    clashing = [(*x, "x", 1, 2) for x in rows]
    table = spark.createDataFrame(clashing, "conv_id int, turn long, role string, text string, said string, at int, cost int").repartition(3)
    reports, turns = repair_conversations(table)
    digests = dict(map(tuple, conversation_digests(turns).collect()))
    got = {r[0]: (tuple(r)[1:], digests.get(r[0])) for r in reports.collect()}
    assert got == model(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    reports, turns = repair_conversations(table)
    assert reports.count() == turns.count() == conversation_digests(turns).count() == 0
