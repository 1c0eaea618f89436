"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton over each text's words finds every notice phrase and
the identifier tag.  The expression behind a tag is read by a shunting-yard
parser with ``with`` binding tightest, then ``and``, then ``or``.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases whose places are counted, with their labels.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, which add labels only.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: Licence identifiers, lower case and without a suffix, and their labels.
FAMILIES = {
    r"mit(-0)?": "mit",
    r"apache-\d[\d.]*": "apache",
    r"gpl-\d[\d.]*": "gpl",
    r"lgpl-\d[\d.]*": "lgpl",
    r"agpl-\d[\d.]*": "agpl",
    r"0bsd|bsd-\d-clause(-[a-z-]+)?": "bsd",
    r"isc": "isc",
    r"mpl-\d[\d.]*": "mpl",
    r"epl-\d[\d.]*": "epl",
    r"cc-by(-[a-z]+)*-\d[\d.]*": "cc-by",
    r"cc0-\d[\d.]*|unlicense": "public-domain",
}
#: What may follow an identifier, and other identifiers, which label themselves: a name with a version, or one of the text's own.
SUFFIX = r"(\+|-only|-or-later)?"
OTHERS = re.compile(rf"[a-z][a-z0-9]*(-[a-z]+)*-\d+(\.\d+)*{SUFFIX}|licenseref-[a-z0-9.-]+")
PERMISSIVE = {"mit", "apache", "bsd", "isc", "public-domain", "cc-by"}
#: How sure one find of each kind makes us that the text carries a licence.
SURE = {"tag": 0.95, "named": 0.8, "notice": 0.6}

BINDING = {"or": 1, "and": 2, "with": 3}
TAG_LINE = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)
PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: Digits, a-z and all bytes above ASCII stay; A-Z are lowered; the rest part words.
WORD_BYTES = bytes(b if b > 0x7F or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

FOUND = "n_words bigint, n_named bigint, first_word bigint, last_word bigint, named_labels array<string>, labels array<string>, expressions array<string>, permissive boolean, score double"


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier; None for other words."""
    found = identifier.lower().rstrip(".:")
    known = (label for family, label in FAMILIES.items() if re.fullmatch(f"({family}){SUFFIX}", found))
    return next(known, found if OTHERS.fullmatch(found) else None)


def postfix(expression: str) -> list[str]:
    """Identifiers and operators of a licence expression, operators behind what they join.

    Reading stops where the text no longer is an expression, as in a comment's end.
    """
    out, waiting, operand = [], [], False
    for part in PART.findall(expression):
        name = part.lower()
        if name in BINDING and operand:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[name]:
                out.append(waiting.pop())
            waiting.append(name)
            operand = False
        elif name == "(" and not operand:
            waiting.append(name)
        elif name == ")" and operand and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif name not in BINDING and name not in "()" and not operand:
            out.append(part)
            operand = True
        else:
            break
    if not operand and waiting:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], bool]:
    """Labels of an expression, and whether it allows use under permissive licences alone."""
    stack: list[tuple[set[str], bool]] = []
    for part in postfix(expression):
        if part in BINDING and len(stack) > 1:
            (b, free_b), (a, free_a) = stack.pop(), stack.pop()
            stack.append((a, free_a) if part == "with" else (a | b, free_a or free_b if part == "or" else free_a and free_b))
        elif part not in BINDING:
            label = label_of(part)  # none for words that are no licence
            stack.append(({label} if label else set(), label in PERMISSIVE))
    return stack[-1] if stack else (set(), False)


@functools.cache
def phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, table in (("notice", NOTICES), ("named", NAMED), ("tag", {TAG: ""})):
        for phrase, label in table.items():
            automaton.add_word(f" {phrase} ", (kind, phrase.count(" "), label))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> tuple:
    """One row of ``FOUND`` for a text."""
    words = text.encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    places, named, labels, kinds, at, word = [], set(), set(), set(), 0, -1
    for end, (kind, before_last, label) in phrases().iter(joined):
        word, at = word + joined.count(" ", at, end), end  # the phrase's last word
        kinds.add(kind)
        if kind == "named":
            places.append(word - before_last)
            named.add(label)
        elif kind == "notice":
            labels.add(label)
    expressions, allowed = [], None
    if "tag" in kinds:
        for expression in TAG_LINE.findall(text):
            found, permissive = evaluate(expression)
            if found:
                expressions.append(expression.strip())
                labels |= found
                allowed = permissive if allowed is None else allowed and permissive
        if not expressions:
            kinds.discard("tag")
    doubt = 1.0
    for kind in kinds:
        doubt *= 1 - SURE[kind]
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(named), sorted(named | labels), expressions, allowed, 1 - doubt


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licences in every ``text``; one row per document with ``doc_id`` and the columns of ``FOUND``.

    ``n_named`` counts all places of the phrases in ``NAMED``; first_word and
    last_word are their smallest and largest starts, null without any.
    ``labels`` also has those of other notices and of tag expressions.
    ``permissive`` says whether every tag expression can be met by permissive
    licences, null without tags.  A null text is empty; repeated rows are reported
    as often as they occur; other columns are left out.
    """
    names = [x.split()[0] for x in FOUND.split(", ")]
    strings = pa.list_(pa.string())
    kinds = (*[pa.int64()] * 4, strings, strings, strings, pa.bool_(), pa.float64())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(x or "") for x in batch.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")
