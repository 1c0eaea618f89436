"""Label parsing, line checks and their brute-force models."""

from __future__ import annotations

import re

import pytest
from duck_tables import duck_for

from linkrank.operators import labels as LB
from linkrank.operators import quality as Q
from linkrank.plans import delivery_queries as dq
from linkrank.plans import jobs
from linkrank.sources.tables import label_lines

LABEL = "<http://kb.example/ontology/label>"

# Made-up label lines for the test: escapes, blanks, tags, other predicates.
LABEL_CASES = [
    (f'<p1> {LABEL} "Caf\\u00E9 \\"x\\""@en .', "good", ("<p1>", "en", 'Café "x"')),
    (f'<p2> {LABEL} "  Padded  "@EN .', "good", ("<p2>", "en", "  Padded  ")),
    (f'<p3> {LABEL} "back\\\\slash"@en-gb .', "good", ("<p3>", "en-gb", "back\\slash")),
    (f'<p4> {LABEL} "untagged" .', "no_lang", ("<p4>", "", "untagged")),
    (f'<p5> {LABEL} ""@fr .', "empty", ("<p5>", "fr", "")),
    (f'<p6> {LABEL} "   "@fr .', "empty", ("<p6>", "fr", "   ")),
    ('<p7> <http://kb.example/ontology/name> "Name"@de .', "predicate", None),
    ("# started 2026-01-04", "comment", None),
    (f'<p8>  {LABEL} "two spaces"@en .', "shape", None),
    (f'<p9> {LABEL} "pair \\uD83D\\uDE00"@ja .', "good", ("<p9>", "ja", "pair \U0001F600")),
    (f'<p10> {LABEL} "keeps \\n"@ru .', "good", ("<p10>", "ru", "keeps \\n")),
]


@pytest.fixture
def label_df(spark):
    rows = [("f.nt", i, line) for i, (line, _, _) in enumerate(LABEL_CASES)]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def test_label_line_reasons(label_df):
    got = {r.line_no: r.reason for r in Q.label_line_checks(label_df).collect()}
    want = {i: (None if reason == "good" else reason) for i, (_, reason, _) in enumerate(LABEL_CASES)}
    assert got == want


def test_label_rows_decode_escapes(label_df):
    got = sorted(tuple(r) for r in LB.parse_label_lines(label_df).collect())
    want = sorted(parsed for _, reason, parsed in LABEL_CASES if parsed is not None)
    assert got == want


def test_conflicts_and_english_labels(spark):
    rows = [
        (f'<a> {LABEL} "One"@en .',), (f'<a> {LABEL} " One "@en .',), (f'<a> {LABEL} "Two"@EN .',),
        (f'<b> {LABEL} "Solo"@en .',), (f'<b> {LABEL} "Solo"@fr .',), (f'<c> {LABEL} ""@en .',),
    ]
    lines = spark.createDataFrame(rows, "value string")
    assert [tuple(r) for r in LB.conflicting_labels(lines).collect()] == [("<a>", "en", 2)]
    ranks = spark.createDataFrame([("<a>", 3.0), ("<b>", 2.0), ("<c>", 1.0), ("<d>", 0.5)], "url string, rank double")
    top = [tuple(r) for r in LB.top_pages_with_labels(ranks, lines, 3).orderBy("position").collect()]
    assert top == [(1, "<a>", 3.0, "One"), (2, "<b>", 2.0, "Solo"), (3, "<c>", 1.0, None)]
    unl = [tuple(r) for r in LB.unlabelled_top_pages(ranks, lines, 4).collect()]
    assert sorted(unl) == [(3, "<c>", 1.0), (4, "<d>", 0.5)]
    cov = {r.lang: (r.ranked, r.labelled, r.share) for r in LB.label_coverage(ranks, lines).collect()}
    assert cov["en"] == (4, 2, 0.5) and cov["fr"] == (4, 1, 0.25) and cov["ja"] == (4, 0, 0.0)


_LABEL_RE = re.compile(r'^(<[^<>\s]*>) (<[^<>\s]*>) "((?:[^"\\]|\\.)*)"(?:@([A-Za-z0-9-]+))? \.$', re.S)


def _decode(body: str) -> str:
    def repl(m):
        t = m.group(0)
        if t.startswith("\\u"):
            return bytes.fromhex(t.replace("\\u", "")).decode("utf-16-be", "replace")
        return {'\\"': '"', "\\\\": "\\"}.get(t, t)

    return re.sub(r"(?:\\u[0-9A-Fa-f]{4})+|\\.|[^\\]+", repl, body, flags=re.S)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parsed_labels_match_python_model(spark, sf, folder):
    lines = label_lines(spark, sf(folder))
    want = set()
    for (value,) in lines.select("value").collect():
        m = _LABEL_RE.match(value) if not value.endswith("\n") else None
        if m and m.group(2) == LABEL:
            want.add((m.group(1), (m.group(4) or "").lower(), _decode(m.group(3))))
    got = {tuple(r) for r in LB.parse_label_lines(lines).collect()}
    assert got == want


def test_triple_line_reasons(spark, scratch):
    cases = [
        ("<a> <p> <b> .", None), ("<a> <p> _:b1 .", None), ("<a> <p> <b> .\r", None),
        ("# comment", "comment"), ('<a> <p> "lit"@en .', "literal"), ("<a>\t<p> <b> .", "spacing"),
        (" <a> <p> <b> . ", "spacing"), ("<a> <p> <b>.", "shape"), ("<a> <p> ", "shape"),
        ("<a b> <p> <c> .", "shape"), ("<a> <p> <b> .\r\r", "spacing"),
    ]
    df = spark.createDataFrame([("f", i, v) for i, (v, _) in enumerate(cases)], "source_file string, line_no long, value string")
    got = {r.line_no: r.reason for r in Q.triple_line_checks(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}

    checked, links = scratch("checked"), scratch("links")
    result = jobs.write_checked_lines(Q.triple_line_checks(df), checked, links)
    assert {r.line_no: r.reason for r in result.collect()} == got
    quarantined = spark.read.parquet(checked + "/good=false")
    assert {r.line_no: r.reason for r in quarantined.collect()} == {i: x for i, x in got.items() if x is not None}
    assert {tuple(r) for r in spark.read.parquet(links).collect()} == {("<a>", "<b>"), ("<a>", "_:b1")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_checks_match_reference_sql(spark, sf, folder):
    got = sorted((r.source_file, r.line_no, r.good, r.reason) for r in dq.validate_triple_lines(spark, sf(folder)).collect())
    want = sorted(duck_for(sf(folder)).execute(dq.VALIDATE_TRIPLE_LINES_SQL).fetchall())
    assert got == want


def test_labels_per_language_against_a_count_by_hand(spark, label_df):
    # Made-up graph: p1, p2 and p9 occur in it; p3..p6 and p10 do not.
    links = spark.createDataFrame(
        [("<p1>", "<p2>"), ("<p2>", "<p9>"), ("<p9>", "<p9>"), ("<p0>", "<p1>")], "src string, dst string"
    )
    got = {r.lang: tuple(r)[1:] for r in LB.labels_per_language(links, label_df).collect()}
    pages = 4
    # Non-empty trimmed labels per language: en p1, p2; en-gb p3; '' p4; ja p9; ru p10.
    want = {
        "en": (pages, 2, 2 / pages, 0),
        "en-gb": (pages, 0, 0.0, 1),
        "": (pages, 0, 0.0, 1),
        "ja": (pages, 1, 1 / pages, 0),
        "ru": (pages, 0, 0.0, 1),
    }
    assert got == want


def test_labels_per_language_of_an_empty_graph(spark, label_df):
    links = spark.createDataFrame([], "src string, dst string")
    rows = LB.labels_per_language(links, label_df).collect()
    assert rows and all(r.pages == 0 and r.labelled == 0 and r.share is None for r in rows)
