"""Checks of the raw dumps: malformed lines with a reason, and the manifest.

Each check is one projection per line (no shuffle), so it runs at the speed
of the scan; the manifest reconciliation aggregates per file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ntriples import (
    GOOD_TRIPLE,
    LABEL_PREDICATE,
    collapse_ws,
    label_fields,
    strip_one_cr,
    trim_ws,
)


def triple_line_checks(lines: DataFrame) -> DataFrame:
    """Per line: ``source_file, line_no, value, good, reason``.

    A line is good when, without one trailing carriage return, it reads
    exactly ``<S> <P> <O> .`` with single spaces (S and O an IRI or blank
    node, P an IRI, no whitespace or angle bracket inside an IRI).  Otherwise
    the reason is the first that applies: ``comment`` (starts with ``#``),
    ``literal`` (the object starts with a quote), ``spacing`` (good once
    whitespace runs are collapsed and the ends trimmed) or ``shape``.
    """
    v = strip_one_cr(F.col("value"))
    collapsed = collapse_ws(v)
    obj = F.get(F.split(collapsed, " ", -1), 2)
    good = v.rlike(GOOD_TRIPLE)
    reason = (
        F.when(good, F.lit(None).cast("string"))
        .when(F.col("value").startswith("#"), "comment")
        .when(F.coalesce(obj.startswith('"'), F.lit(False)), "literal")
        .when(collapsed.rlike(GOOD_TRIPLE), "spacing")
        .otherwise("shape")
    )
    return lines.select("source_file", "line_no", "value", good.alias("good"), reason.alias("reason"))


def label_line_checks(lines: DataFrame) -> DataFrame:
    """Per labels-dump line: ``source_file, line_no, value, good, reason``.

    A good line is label-shaped with the label predicate, a tag and a label
    that is not empty once decoded and trimmed.  Otherwise the reason is the
    first that applies: ``comment``, ``predicate`` (label-shaped, other
    predicate), ``empty``, ``no_lang`` or ``shape``.
    """
    f = label_fields(F.col("value"))
    shaped = f.isNotNull()
    reason = (
        F.when(F.col("value").startswith("#"), "comment")
        .when(shaped & (f["predicate"] != LABEL_PREDICATE), "predicate")
        .when(shaped & (trim_ws(f["label"]) == ""), "empty")
        .when(shaped & f["tag"].isNull(), "no_lang")
        .when(~shaped, "shape")
    )
    return lines.select(
        "source_file", "line_no", "value", reason.isNull().alias("good"), reason.alias("reason")
    )


def manifest_reconciliation(manifest: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Match published file names with the files whose lines arrived.

    ``file_name, listed, line_rows, status``: ``ok`` when listed and
    delivered, ``missing`` when listed without lines, ``unlisted`` when lines
    arrived for a file the manifest does not name.
    """
    listed = manifest.groupBy("file_name").agg(F.count(F.lit(1)).alias("listed"))
    arrived = None
    for table in line_tables:
        names = table.select(F.col("source_file").alias("file_name"))
        arrived = names if arrived is None else arrived.unionByName(names)
    rows = arrived.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_rows"))
    joined = listed.join(rows, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("listed", F.lit(0)).alias("listed"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
    )
    status = (
        F.when((F.col("listed") >= 1) & (F.col("line_rows") >= 1), "ok")
        .when(F.col("listed") >= 1, "missing")
        .otherwise("unlisted")
    )
    return joined.select("file_name", "listed", "line_rows", status.alias("status"))
