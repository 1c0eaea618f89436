"""Cutting dump lines into links, exactly as the ranking rule reads them."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from model import tokens as py_tokens
from pyspark.sql import functions as F

from linkrank.functions.tokens import tokens
from linkrank.operators.links import extract_links

CASES = [
    ("<a> <p> <b> .", "<a>", "<b>"),
    ("<a>\t<p>   <c> .", "<a>", "<c>"),
    ("<a>\xa0<p> <b> .", "<a>", "<b>"),
    (" <a> <p> <b> .", "", "<p>"),
    ("# started 2020", "#", "2020"),
    ('<a> <p> "two words"@en .', "<a>", '"two'),
    ("<a> <p> <b>.", "<a>", "<b>."),
    ("<a> <p> ", "<a>", ""),
    ("<a> <p>　<b>\x1c.\r", "<a>", "<b>"),
    ("<A> <p> <a> .", "<A>", "<a>"),
]


def test_token_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "value string")
    got = [tuple(r) for r in extract_links(df).collect()]
    assert got == [(src, dst) for _, src, dst in CASES]


@pytest.mark.parametrize("line", ["<a> <p>", "", "   "])
def test_short_line_fails_naming_it(spark, line):
    df = spark.createDataFrame([("<x> <p> <y> .",), (line,)], "value string")
    with pytest.raises(Exception, match="fewer than three tokens"):
        extract_links(df).collect()


WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet=st.sampled_from(WHITESPACE), min_size=1, max_size=3),
            st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=4),
        ),
        min_size=0,
        max_size=8,
    )
)
def test_split_matches_python_whitespace(spark, pieces):
    line = "".join(pieces)
    got = spark.createDataFrame([(line,)], "value string").select(tokens(F.col("value"))).first()[0]
    assert got == py_tokens(line)


def test_whitespace_set_is_the_twenty_nine_characters():
    assert len(WHITESPACE) == 29
