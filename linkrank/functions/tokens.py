"""Column expressions that cut a dump line into whitespace-separated tokens.

A line is split on runs of whitespace without trimming it first, so a leading
blank yields an empty first token and a trailing blank an empty last one.
Token 1 is the link source, token 2 the predicate and token 3 the destination;
anything after that is ignored.  Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters a line is split on: the Unicode White_Space set
# plus the four information separators U+001C..U+001F, i.e. exactly the
# characters for which Python's str.isspace() is true (29 in all):
#   U+0009..U+000D  tab, line feed, vertical tab, form feed, carriage return
#   U+001C..U+001F  file, group, record and unit separators
#   U+0020          space
#   U+0085          next line
#   U+00A0          no-break space
#   U+1680          ogham space mark
#   U+2000..U+200A  en quad .. hair space
#   U+2028, U+2029  line and paragraph separators
#   U+202F          narrow no-break space
#   U+205F          medium mathematical space
#   U+3000          ideographic space
# In Java's Unicode mode ``\s`` is the White_Space property; the class below
# adds the four separators.  Use it inside a character class of a pattern
# that starts with ``(?U)``.
WHITESPACE_CHARS = r"\s\x1C-\x1F"
# One or more of them, as a Java regular expression.
WHITESPACE_RUN = "(?U)[" + WHITESPACE_CHARS + "]+"

# The same characters for RE2-based engines (DuckDB), used by reference SQL.
WHITESPACE_CHARS_RE2 = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE_RUN_RE2 = "[" + WHITESPACE_CHARS_RE2 + "]+"


def tokens(value: Column | str = "value") -> Column:
    """All tokens of a line, keeping leading and trailing empty tokens."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, WHITESPACE_RUN, -1)


def token(toks: Column, position: int) -> Column:
    """The token at a 1-based position, or null when the line is shorter."""
    return F.get(toks, position - 1)


def checked_token(value: Column, position: int) -> Column:
    """A token of a dump line, failing the job with the line when it has fewer than three.

    Such a line cannot name a link; rather than dropping it silently the job
    stops and names it, whichever of its tokens is read.  The check sits in the
    token's position, so that all tokens of a line come from one split.
    """
    toks = tokens(value)
    short = F.raise_error(F.concat(F.lit("dump line has fewer than three tokens: "), value))
    return F.get(toks, F.when(F.size(toks) >= 3, F.lit(position - 1)).otherwise(short.cast("int")))
