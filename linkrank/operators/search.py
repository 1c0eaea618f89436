"""The word index behind a search box: which pages carry a word in their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.spelling import lower_unicode
from linkrank.operators.reports import numbered

# Letters, marks and numbers.
_WORD = r"[\p{L}\p{M}\p{N}]+"


def label_words(labels: DataFrame) -> DataFrame:
    """Distinct ``lang, word, url`` of ``labels`` (``url, lang, label``), words in lower case."""
    words = labels.select("lang", "url", F.explode(F.regexp_extract_all("label", F.lit(_WORD), F.lit(0))).alias("word"))
    return words.select("lang", lower_unicode(F.col("word")).alias("word"), "url").distinct()


def search_index(labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """For each word the pages that carry it, best first: ``lang, word, url, rank, position``.

    Ranks that agree to six decimals count as equal and go by url; unranked
    pages come last.  One sort numbers all rows, and a word's positions count
    from its first row, so that no task has to hold all pages of a frequent word.
    """
    rows = label_words(labels).join(ranks.select("url", "rank"), "url", "left")
    place = numbered(rows, "lang", "word", F.round("rank", 6).desc_nulls_last(), "url", name="place")
    first = place.groupBy("lang", "word").agg(F.min("place").alias("first"))
    return place.join(first, ["lang", "word"]).select("lang", "word", "url", "rank", (F.col("place") - F.col("first") + 1).alias("position"))
