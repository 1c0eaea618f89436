"""N-Triples shapes as column expressions: strict line checks and label literals.

All of it is regular expressions and higher-order array functions evaluated
in the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.tokens import WHITESPACE_CHARS, WHITESPACE_RUN

# Characters that may not appear inside <...>: whitespace, '<' and '>'.
_NOT_IN_IRI = "[^<>" + WHITESPACE_CHARS + "]"
IRI = "<" + _NOT_IN_IRI + "*>"
BLANK_NODE = "_:" + _NOT_IN_IRI + "+"
_NODE = "(?:" + IRI + "|" + BLANK_NODE + ")"

# A well-formed link line: <S> <P> <O> . with single spaces (\z: true end).
GOOD_TRIPLE = "(?U)^" + _NODE + " " + IRI + " " + _NODE + r" \.\z"

# The predicate of label lines.
LABEL_PREDICATE = "<http://kb.example/ontology/label>"

# A label-shaped line: <S> <P> "L"@tag . or <S> <P> "L" . with single spaces.
# Groups: 1 subject, 2 predicate, 3 literal body (still escaped), 4 tag.
LABEL_LINE = "(?U)^(" + IRI + ") (" + IRI + r') "([^"\\]*+(?:\\(?s:.)[^"\\]*+)*+)"(?:@([A-Za-z0-9-]+))? \.\z'

# Tokens of an escaped literal body: a run of \uXXXX escapes, any other
# backslash escape, or a stretch of plain text.
_LITERAL_TOKEN = r"(?:\\u[0-9A-Fa-f]{4})+|\\(?s:.)|[^\\]+"

# A surrogate escape without its other half.
_HIGH, _LOW = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}", r"\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
_LONE_SURROGATE = f"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def trim_ws(text: Column) -> Column:
    """``text`` without leading and trailing whitespace (the tokeniser's set)."""
    run = "[" + WHITESPACE_CHARS + "]+"
    return F.regexp_replace(text, "(?U)^" + run + "|" + run + r"\z", "")


def collapse_ws(text: Column) -> Column:
    """Whitespace runs as single spaces, ends trimmed."""
    return trim_ws(F.regexp_replace(text, WHITESPACE_RUN, " "))


def decode_literal(body: Column) -> Column:
    """Decode ``\\"``, ``\\\\`` and ``\\uXXXX`` escapes of a literal body.

    Runs of ``\\uXXXX`` are decoded together as UTF-16, so surrogate pairs
    become one character and a lone half becomes U+FFFD; other escapes are
    kept as written.
    """
    parts = F.regexp_extract_all(body, F.lit(_LITERAL_TOKEN), 0)

    def decode(t: Column) -> Column:
        return (
            F.when(t.startswith("\\u"), F.decode(F.unhex(F.regexp_replace(F.regexp_replace(t, _LONE_SURROGATE, r"\\uFFFD"), r"\\u", "")), "UTF-16BE"))
            .when(t == F.lit('\\"'), F.lit('"'))
            .when(t == F.lit("\\\\"), F.lit("\\"))
            .otherwise(t)
        )

    return F.array_join(F.transform(parts, decode), "")


def label_fields(value: Column) -> Column:
    """A struct of a label-shaped line's parts, or null when not label-shaped.

    Fields: ``url``, ``predicate``, ``label`` (decoded, untrimmed), ``tag``
    (as written, null when absent) and ``lang`` (tag lower-cased, '' if none).
    """
    shaped = value.rlike(LABEL_LINE)
    tag = F.regexp_extract(value, LABEL_LINE, 4)
    return F.when(
        shaped,
        F.struct(
            F.regexp_extract(value, LABEL_LINE, 1).alias("url"),
            F.regexp_extract(value, LABEL_LINE, 2).alias("predicate"),
            decode_literal(F.regexp_extract(value, LABEL_LINE, 3)).alias("label"),
            F.when(tag != "", tag).alias("tag"),
            F.lower(tag).alias("lang"),
        ),
    )
