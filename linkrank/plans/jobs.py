"""Whole jobs, from a page-links dump to reports.

``rank_link_dump``
    Read every dump line as text, extract and deduplicate the links, rank the
    pages for a fixed number of rounds, write the full ranking as one ordered
    text file and report the top page.
``rank_link_dump_summary``
    The same ranking, reported only as a two-line summary: the top page and
    the elapsed seconds.
``rank_link_dump_resumable``
    A ranking run that saves every finished round and, when started again on
    the same state folder, continues from the last finished round.
``rank_layout_benchmark``
    Times the ranking in several partition layouts and round counts.
``write_links_table``
    Writes the distinct links once, as a table later runs can read.
``write_checked_lines``
    Checks every line of a dump once and writes the lines by check result, the
    malformed ones being the quarantine table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators.links import dealt_by_pair, distinct_links, extract_links
from linkrank.operators.numbering import NumberedLinks, numbered_links
from linkrank.operators.reports import max_rank_entity
from linkrank.plans.pagerank import Layout, prepare_graph, round_layout, run_rounds, seed, session_conf
from linkrank.sources.text import scan_text_lines, write_ranking_text, write_top_summary


def layout_from_flag(flag: str | bool | None) -> Layout:
    """The partition flag of the command line: ``true`` in any case means url."""
    if isinstance(flag, bool):
        return "url" if flag else None
    return "url" if flag is not None and str(flag).strip().lower() == "true" else None


@dataclass(frozen=True)
class RankRun:
    """What a ranking job produced: the ranks, its top page and its duration."""

    ranks: DataFrame
    top: Row | None
    seconds: float


def rank_lines(lines: DataFrame, rounds: int, layout: Layout = None) -> DataFrame:
    """Rank the pages of dump lines (``value``) for ``rounds`` rounds."""
    graph = prepare_graph(extract_links(lines), layout)
    return run_rounds(graph, seed(graph), rounds)


def rank_link_dump(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    rounds: int = 3,
    layout: Layout = None,
    mode: str = "overwrite",
    single_file: bool = True,
) -> RankRun:
    """Dump text in, ordered ranking text out, top page reported.

    The ranking replaces earlier output at ``output_path``, as a rerun of
    the job should; pass ``mode="errorifexists"`` to refuse instead.  It is
    one text file by default; ``single_file=False`` writes one ordered part
    per range of ranks instead, so a ranking of billions of pages is not
    written by a single task.
    """
    start = time.monotonic()
    ranks = rank_lines(scan_text_lines(spark, input_path), rounds, layout)
    write_ranking_text(ranks, output_path, mode=mode, single_file=single_file)
    top = max_rank_entity(ranks).first()
    return RankRun(ranks, top, time.monotonic() - start)


def rank_link_dump_summary(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    rounds: int = 3,
    layout: Layout = None,
    mode: str = "overwrite",
) -> RankRun:
    """Dump text in, two-line summary of the top page and the time out.

    Like :func:`rank_link_dump`, the summary replaces earlier output at
    ``output_path`` unless another save ``mode`` is given.
    """
    start = time.monotonic()
    ranks = rank_lines(scan_text_lines(spark, input_path), rounds, layout)
    top = max_rank_entity(ranks).first()
    seconds = time.monotonic() - start
    write_top_summary(ranks, seconds, output_path, mode=mode)
    return RankRun(ranks, top, seconds)


def write_links_table(lines: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the distinct links of ``lines`` as Parquet, replacing earlier output.

    A rerun on the same dump replaces the table with identical rows; pass
    ``mode="errorifexists"`` to refuse an existing table instead.  Returns
    the table as read back from ``path``.
    """
    distinct_links(dealt_by_pair(extract_links(lines))).write.mode(mode).parquet(path)
    return lines.sparkSession.read.parquet(path)


CHECKED_LINES_SCHEMA = "source_file STRING, line_no BIGINT, value STRING, reason STRING, good BOOLEAN"


def write_checked_lines(
    checks: DataFrame, checked_path: str, links_path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write checked dump lines once, partitioned by check result; optionally their links.

    ``checks`` holds ``source_file, line_no, value, good, reason`` per line
    (see :mod:`linkrank.operators.quality`), so the checks run once.  Under
    ``checked_path`` the folder ``good=false`` is the quarantine table of
    malformed lines with their reason and ``good=true`` holds the good lines;
    with ``links_path`` the distinct links of the good lines are written
    there, read from the good part only.  Returns ``source_file, line_no,
    good, reason`` read back, which reads no line text.
    """
    spark = checks.sparkSession
    rows = checks.select("source_file", "line_no", "value", "reason", "good")
    # A file for each check result stays open, so that tasks need not sort their lines.
    with session_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        rows.write.mode(mode).partitionBy("good").parquet(checked_path)
    checked = spark.read.schema(CHECKED_LINES_SCHEMA).parquet(checked_path)
    if links_path is not None:
        good_lines = checked.where(F.col("good")).select("value")
        distinct_links(dealt_by_pair(extract_links(good_lines))).write.mode(mode).parquet(links_path)
    return checked.select("source_file", "line_no", "good", "reason")


CLASSIFIED_EVENTS_SCHEMA = (
    "event_id BIGINT, event_time TIMESTAMP, ingest_time TIMESTAMP, op STRING, src STRING, dst STRING, "
    "predicate STRING, reason STRING, counted BOOLEAN"
)


def write_classified_events(classified: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write classified link edits once, partitioned by whether they count.

    ``classified`` is :func:`linkrank.operators.events.classified_events`.
    Under ``path`` the folder ``counted=true`` is the clean events table and
    ``counted=false`` the quarantine of edits that cannot be applied, with
    their reason.  Returns the written table read back.
    """
    classified.write.mode(mode).partitionBy("counted").parquet(path)
    return classified.sparkSession.read.schema(CLASSIFIED_EVENTS_SCHEMA).parquet(path)


# -- resumable runs ---------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _round_path(state_dir: str, k: int) -> str:
    return f"{state_dir.rstrip('/')}/ranks/round={k:05d}"


def _numbered_round_path(state_dir: str, k: int) -> str:
    return f"{state_dir.rstrip('/')}/numbered_ranks/round={k:05d}"


def finished_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    """Rounds whose ranks :func:`rank_link_dump_resumable` completely saved under ``state_dir``."""
    fs, hpath = _fs(spark, f"{state_dir.rstrip('/')}/numbered_ranks")
    if not fs.exists(hpath):
        return []
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("round=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


class StoppedAfterRound(RuntimeError):
    """Raised when a run is told to stop after a given round."""


def _saved_links(lines: DataFrame, state_dir: str) -> NumberedLinks:
    """The numbered links of ``lines``, written under ``state_dir`` unless an earlier run did."""
    spark = lines.sparkSession
    links_path, pages_path = (f"{state_dir.rstrip('/')}/{name}" for name in ("numbered_links", "pages"))
    # The links are written last, so that they never stand beside pages numbered otherwise.
    if not _exists(spark, f"{links_path}/_SUCCESS"):
        numbered = numbered_links(extract_links(lines))
        numbered.pages.write.mode("overwrite").parquet(pages_path)
        numbered.links.write.mode("overwrite").parquet(links_path)
    return NumberedLinks(spark.read.parquet(links_path), spark.read.parquet(pages_path))


def rank_link_dump_resumable(
    lines: DataFrame,
    state_dir: str,
    rounds: int = 10,
    layout: Layout = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Rank with every finished round saved; restart where the last one ended.

    ``state_dir`` holds the distinct links and their pages (written once), the
    ranks of each finished round by page number and the final ranking as Parquet,
    each marked complete by Spark's success file.  A run started on the same
    folder reads the newest complete round and runs only the rounds left, so an
    interrupted run and an uninterrupted one give the same rows.  ``stop_after``
    ends a run after that round, to exercise a restart.
    """
    spark = lines.sparkSession
    numbered = _saved_links(lines, state_dir)
    graph = prepare_graph(numbered.links, layout, deduplicate=False)

    done = [k for k in finished_rounds(spark, state_dir) if k <= rounds]
    if done:
        last = done[-1]
        with round_layout(graph):
            ranks = spark.read.parquet(_numbered_round_path(state_dir, last)).repartition(
                graph.partitions, "url"
            )
    else:
        last = 0
        ranks = seed(graph)
        ranks.write.mode("overwrite").parquet(_numbered_round_path(state_dir, 0))
    if stop_after is not None and last >= stop_after:
        raise StoppedAfterRound(f"stopped after round {last}")

    def save(k: int, r: DataFrame) -> None:
        r.write.mode("overwrite").parquet(_numbered_round_path(state_dir, k))
        if stop_after is not None and k >= stop_after and k < rounds:
            raise StoppedAfterRound(f"stopped after round {k}")

    run_rounds(graph, ranks, rounds - last, start_round=last, on_round=save)
    final = f"{state_dir.rstrip('/')}/ranking/rounds={rounds}"
    ranks = spark.read.parquet(_numbered_round_path(state_dir, rounds))
    numbered.named(ranks, "url").write.mode("overwrite").parquet(final)
    return spark.read.parquet(final)


def continue_ranking(
    links: DataFrame,
    saved_ranks: DataFrame,
    rounds: int,
    state_dir: str | None = None,
    first_round: int = 1,
    layout: Layout = None,
) -> DataFrame:
    """Run ``rounds`` more rounds starting from saved ranks (``url, rank``).

    With ``state_dir`` every new round's ranks are saved there as Parquet,
    numbered from ``first_round``.
    """
    graph = prepare_graph(links, layout)
    with round_layout(graph):
        start = saved_ranks.select("url", "rank").repartition(graph.partitions, "url")

    def save(k: int, r: DataFrame) -> None:
        if state_dir is not None:
            r.write.mode("overwrite").parquet(_round_path(state_dir, k))

    return run_rounds(graph, start, rounds, start_round=first_round - 1, on_round=save)


# -- layout benchmark --------------------------------------------------------

LAYOUTS: dict[str, Layout] = {"none": None, "url": "url", "ten": 10}

BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("layout", T.StringType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("ranked_vertices", T.LongType()),
        T.StructField("top_url", T.StringType()),
        T.StructField("top_rank", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def rank_layout_benchmark(
    lines: DataFrame,
    layouts: dict[str, Layout] | None = None,
    round_counts: tuple[int, ...] = (3, 10),
) -> DataFrame:
    """Rank in each layout and round count; report size, top page and time.

    Each run starts from the lines, so its time covers parsing, layout and
    rounds.  The report has one small row per run.
    """
    spark = lines.sparkSession
    rows = []
    for name, layout in (layouts or LAYOUTS).items():
        for rounds in round_counts:
            start = time.monotonic()
            ranks = rank_lines(lines, rounds, layout)
            top = max_rank_entity(ranks).first()
            size = ranks.count()
            seconds = time.monotonic() - start
            rows.append(
                (
                    name,
                    rounds,
                    size,
                    top["url"] if top else None,
                    top["rank"] if top else None,
                    seconds,
                )
            )
    return spark.createDataFrame(rows, BENCHMARK_SCHEMA)
