"""One form for the several ways in which a page's name is written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of %XX escapes, or the text up to the next one.
_ESCAPES_OR_TEXT = "(?:%[0-9A-Fa-f]{2})+|%|[^%]+"


def lower_unicode(text: Column) -> Column:
    """``text`` in lower case by Unicode's rules, whatever the session's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def decode_escapes(text: Column) -> Column:
    """``text`` with each unbroken run of %XX escapes decoded as UTF-8, once.

    A run whose bytes are not valid UTF-8 stays as it is written.
    """

    def decode(part: Column) -> Column:
        plain = F.unhex(F.translate(part, "%", "")).cast("string")
        return F.when(part.startswith("%") & (F.length(part) > 2) & F.is_valid_utf8(plain), plain).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(_ESCAPES_OR_TEXT), F.lit(0))
    return F.when(text.contains("%"), F.array_join(F.transform(parts, decode), "")).otherwise(text)


def page_of(url: Column) -> Column:
    """The page that a vertex seems to name: no dot behind ``>``, escapes decoded, lower case."""
    return lower_unicode(decode_escapes(F.regexp_replace(url, r">\.\z", ">")))
