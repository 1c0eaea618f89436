"""Plain and compressed N-Triples text in and out.

Reading relies on Spark's text source: one row per line, the codec chosen by
the file suffix (``.bz2`` is read as bzip2 and, being a splittable codec,
still gives several tasks per large file).  A ``\\r`` before a line feed is
part of the line break.  Writing produces the two reports of a ranking run: the
full ranking as one ordered text file and a two-line summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ntriples import strip_one_cr
from linkrank.operators.reports import format_rank_lines, sort_ranks
from linkrank.storage import durable

RANK_LINE = r"^(.*) has rank: (\S+)$"
SUMMARY_TOP_LINE = r"^Max PageRank entity is : \('(.*)', (\S+)\)$"


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of every file under ``path`` as ``value STRING``.

    Lines end at a line feed, with one carriage return before it dropped; a
    carriage return inside a line stays.
    """
    return spark.read.text(path, lineSep="\n").select(strip_one_cr(F.col("value")).alias("value"))


def write_ranking_text(
    ranks: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = True
) -> None:
    """Write ``<url> has rank: <rank>`` lines, highest rank first.

    The ranking is sorted by a distributed range sort and checkpointed first,
    so the single writing task only concatenates already sorted partitions in
    order.  ``mode`` is Spark's save mode: the default refuses an existing
    path, ``"overwrite"`` replaces it and leaves no part of the earlier
    output behind.  ``single_file=False`` keeps one ordered part per range
    partition instead, for rankings too large for one file.
    """
    lines = durable(format_rank_lines(sort_ranks(ranks)).select("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def read_ranking_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written ranking back into ``url, rank``."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", RANK_LINE, 1).alias("url"),
        F.regexp_extract("value", RANK_LINE, 2).cast("double").alias("rank"),
    )


def summary_lines(ranks: DataFrame, seconds: float) -> DataFrame:
    """The two-line report as one text value.

    Line 1 names the top page, ``Max PageRank entity is : ('<url>', <rank>)``,
    with the url in single quotes as is; line 2 is ``Execution Time : <s>
    seconds``.  When nothing is ranked only the time line is written.  The
    top page comes from one global reduction, which yields exactly one row
    even for an empty ranking.
    """
    best = ranks.agg(F.min(F.struct((-F.col("rank")).alias("neg"), F.col("url"))).alias("best"))
    entity_line = F.when(
        F.col("best").isNotNull(),
        F.concat(
            F.lit("Max PageRank entity is : ('"),
            F.col("best.url"),
            F.lit("', "),
            (-F.col("best.neg")).cast("string"),
            F.lit(")"),
        ),
    )
    time_line = F.lit(f"Execution Time : {float(seconds)} seconds")
    return best.select(F.concat_ws("\n", entity_line, time_line).alias("value"))


def write_top_summary(ranks: DataFrame, seconds: float, path: str, mode: str = "errorifexists") -> None:
    """Write the two-line summary of a ranking run as a single text file.

    ``mode`` is Spark's save mode; the default refuses an existing path.
    """
    summary_lines(ranks, seconds).coalesce(1).write.mode(mode).text(path)


def read_top_summary(spark: SparkSession, path: str) -> DataFrame:
    """The page named on a written summary's first line: ``url, rank``."""
    lines = spark.read.text(path).where(F.col("value").rlike(SUMMARY_TOP_LINE))
    return lines.select(
        F.regexp_extract("value", SUMMARY_TOP_LINE, 1).alias("url"),
        F.regexp_extract("value", SUMMARY_TOP_LINE, 2).cast("double").alias("rank"),
    )
