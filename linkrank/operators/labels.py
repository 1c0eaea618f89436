"""Page labels from the labels dump, and how they cover a ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ntriples import LABEL_PREDICATE, label_fields, trim_ws
from linkrank.operators.reports import top_k

LANGUAGES = ("en", "fr", "de", "ja", "ru")


def label_rows(lines: DataFrame) -> DataFrame:
    """Every label line as ``url, lang, label`` (decoded, untrimmed).

    A label line is label-shaped and carries the label predicate; other lines
    are skipped.  Repeats are kept.
    """
    f = label_fields(F.col("value"))
    parsed = lines.select(f.alias("f")).where(F.col("f").isNotNull())
    return parsed.where(F.col("f.predicate") == LABEL_PREDICATE).select(
        F.col("f.url").alias("url"), F.col("f.lang").alias("lang"), F.col("f.label").alias("label")
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``url, lang, label`` over all label lines."""
    return label_rows(lines).distinct()


def skipped_label_lines(lines: DataFrame) -> DataFrame:
    """One row, ``skipped_lines``: lines that are not label lines, counted in one pass."""
    f = label_fields(F.col("value"))
    is_label = f.isNotNull() & (f["predicate"] == LABEL_PREDICATE)
    return lines.agg(F.count(F.when(~F.coalesce(is_label, F.lit(False)), 1)).alias("skipped_lines"))


def trimmed_labels(lines: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Distinct non-empty labels after trimming: ``url, lang, label``.

    With ``pages`` (a small ``url`` frame of a known, bounded size, such as a
    top-k list) only those pages' labels are kept, filtered before anything
    is shuffled.
    """
    rows = label_rows(lines)
    if pages is not None:
        rows = rows.join(F.broadcast(pages.select("url")), "url", "left_semi")
    rows = rows.select("url", "lang", trim_ws(F.col("label")).alias("label"))
    return rows.where(F.col("label") != "").distinct()


def conflicting_labels(lines: DataFrame) -> DataFrame:
    """Pages with two or more different trimmed labels in one language."""
    return (
        trimmed_labels(lines)
        .groupBy("url", "lang")
        .agg(F.count(F.lit(1)).alias("labels"))
        .where(F.col("labels") >= 2)
    )


def label_coverage(ranks: DataFrame, lines: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Per language: ranked pages, how many have a label, and the share."""
    ranked = ranks.select("url").distinct()
    total = ranked.count()
    labelled_pages = (
        trimmed_labels(lines).where(F.col("lang").isin(list(languages))).select("url", "lang").distinct()
    )
    labelled = (
        labelled_pages.join(ranked, "url", "left_semi").groupBy("lang").agg(F.count(F.lit(1)).alias("labelled"))
    )
    langs = lines.sparkSession.createDataFrame([(x,) for x in languages], "lang string")
    out = langs.join(labelled, "lang", "left").select("lang", F.coalesce("labelled", F.lit(0)).alias("labelled"))
    return out.select(
        "lang",
        F.lit(total).cast("long").alias("ranked"),
        "labelled",
        (F.col("labelled") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"),
    )


def labels_per_language(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Per language tag of the labels dump, how the link graph's pages are labelled.

    ``lang, pages, labelled, share, label_only``: ``pages`` counts every page
    of the link graph (a source or a destination of ``links``), ``labelled``
    those with a non-empty trimmed label in ``lang``, ``share`` is
    ``labelled / pages`` (null for an empty graph) and ``label_only`` counts
    pages labelled in ``lang`` that never occur in the link graph.  Every tag
    found is reported, untagged labels under ``''``, so odd tags show up too.
    """
    pages = links.select(F.explode(F.array("src", "dst")).alias("url")).distinct()
    total = pages.count()
    labelled = trimmed_labels(lines).select("url", "lang").distinct()
    flagged = labelled.join(pages.withColumn("in_graph", F.lit(1)), "url", "left")
    per_lang = flagged.groupBy("lang").agg(
        F.count("in_graph").alias("labelled"),
        F.count(F.when(F.col("in_graph").isNull(), 1)).alias("label_only"),
    )
    return per_lang.select(
        "lang",
        F.lit(total).cast("long").alias("pages"),
        "labelled",
        (F.col("labelled") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"),
        "label_only",
    )


def unlabelled_top_pages(ranks: DataFrame, lines: DataFrame, k: int = 1000) -> DataFrame:
    """Among the ``k`` best-ranked pages, those with no non-empty label at all.

    Only the ``k`` pages' labels are read past the scan: the label lines are
    filtered against a broadcast of the ``k`` urls first.
    """
    top = top_k(ranks, k)
    labelled = trimmed_labels(lines, top).select("url")
    return top.join(labelled, "url", "left_anti").select("position", "url", "rank")


def top_pages_with_labels(ranks: DataFrame, lines: DataFrame, k: int = 100, lang: str = "en") -> DataFrame:
    """The ``k`` best-ranked pages with their label in ``lang`` (or null).

    Several labels give the smallest in binary order.
    """
    top = top_k(ranks, k)
    labels = (
        trimmed_labels(lines, top)
        .where(F.col("lang") == lang)
        .groupBy("url")
        .agg(F.min("label").alias("label"))
    )
    return top.join(labels, "url", "left").select("position", "url", "rank", "label")
