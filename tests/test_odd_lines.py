"""Lines that strain the readers: long labels, broken escapes, inner carriage returns, short lines."""

from __future__ import annotations

import bz2

import pytest

from linkrank.functions.ntriples import label_fields
from linkrank.operators.links import extract_links
from linkrank.sources.text import scan_text_lines


def labels_of(spark, literals):
    rows = [(f'<a> <p> "{x}"@en .',) for x in literals]
    table = spark.createDataFrame(rows, "value string")
    return [r.label for r in table.select(label_fields(table["value"])["label"].alias("label")).collect()]


def test_long_labels_and_lone_surrogates(spark):
    # Deliberately broken escapes, made up for the test.
    given = ["x" * 100_000, r"\uD83D", r"a\uDE00b", r"\uD83D\uDE00", r"\uD83D\uD83D\uDE00\uDE00"]
    assert labels_of(spark, given) == ["x" * 100_000, "\ufffd", "a\ufffdb", "\U0001f600", "\ufffd\U0001f600\ufffd"]


def test_inner_carriage_returns_stay(spark, tmp_path):
    text = b"a\rb\r\nc\n"
    (tmp_path / "x.nt").write_bytes(text)
    (tmp_path / "y.nt.bz2").write_bytes(bz2.compress(text))
    for name in ("x.nt", "y.nt.bz2"):
        assert [r.value for r in scan_text_lines(spark, str(tmp_path / name)).collect()] == ["a\rb", "c"]


def test_short_lines_fail_whatever_is_read(spark):
    lines = spark.createDataFrame([("<a> <p>",)], "value string")
    with pytest.raises(Exception, match="fewer than three tokens: <a> <p>"):
        extract_links(lines).select("src").distinct().collect()
