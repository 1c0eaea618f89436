"""Reading dumps as text and writing the ranking and summary files."""

from __future__ import annotations

import bz2
import glob
import os

import pytest
from model import as_dict, close, links_of, ranks_after

from linkrank.plans import jobs
from linkrank.sources.text import (
    read_ranking_text,
    read_top_summary,
    scan_text_lines,
    write_ranking_text,
    write_top_summary,
)

# Made-up dump lines for the test, with a comment, a literal and a repeat.
LINES = [
    "# started 2026-01-04T00:00:11Z",
    "<a> <p> <b> .",
    "<a> <p> <c> .\r",
    "<b> <p> <c> .",
    "<c>\t<p>  <a> .",
    '<c> <p2> "Two words"@en .',
    "<a> <p> <b> .",
    "# completed 2026-01-04T01:00:00Z",
]


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture
def dump_folder(scratch):
    plain = local(scratch("plain"))
    packed = local(scratch("bz2"))
    os.makedirs(plain)
    os.makedirs(packed)
    text = "\n".join(LINES) + "\n"
    with open(os.path.join(plain, "kb-00000.nt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    with bz2.open(os.path.join(packed, "kb-00000.nt.bz2"), "wt", encoding="utf-8") as fh:
        fh.write(text)
    return plain, packed


def test_plain_and_bzip2_scans_agree(spark, dump_folder):
    plain, packed = dump_folder
    a = sorted(r.value for r in scan_text_lines(spark, plain).collect())
    b = sorted(r.value for r in scan_text_lines(spark, packed).collect())
    assert a == b == sorted(v.rstrip("\r") for v in LINES)


def test_ranking_file_is_one_ordered_part(spark, scratch):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    ranks = jobs.rank_lines(spark.createDataFrame([(f"{s} p {d} .",) for s, d in pairs], "value string"), 3)
    out = scratch("ranking")
    write_ranking_text(ranks, out)
    parts = glob.glob(os.path.join(local(out), "part-*"))
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    parsed = [(ln.split(" has rank: ")[0], float(ln.split(" has rank: ")[1])) for ln in lines]
    assert parsed == sorted(parsed, key=lambda p: (-p[1], p[0]))
    assert close(dict(parsed), ranks_after(pairs, 3))
    assert close(as_dict(read_ranking_text(spark, out)), ranks_after(pairs, 3))


def test_ranking_in_parts_reads_in_order_by_part_name(spark, scratch):
    # Made-up ranking with many distinct ranks and ties, spread over parts.
    rows = [(f"u{i:03d}", float((i * 37) % 50)) for i in range(200)]
    ranks = spark.createDataFrame(rows, "url string, rank double").repartition(7)
    out = scratch("ranking-parts")
    # Keep the sort's ranges apart: merged into one, they would make one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_ranking_text(ranks, out, single_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(os.path.join(local(out), "part-*")))
    assert len(parts) > 1
    lines = [ln for part in parts for ln in open(part, encoding="utf-8").read().splitlines()]
    parsed = [(ln.split(" has rank: ")[0], float(ln.split(" has rank: ")[1])) for ln in lines]
    assert parsed == sorted(rows, key=lambda p: (-p[1], p[0]))


def test_existing_output_refused_unless_overwrite(spark, scratch):
    ranks = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "url string, rank double")
    out = scratch("ranking")
    write_ranking_text(ranks, out, single_file=False)
    with pytest.raises(Exception):
        write_ranking_text(ranks, out)
    write_ranking_text(ranks.where("url = 'a'"), out, mode="overwrite")
    assert len(glob.glob(os.path.join(local(out), "part-*"))) == 1
    assert as_dict(read_ranking_text(spark, out)) == {"a": 1.0}


def test_summary_names_top_page_and_time(spark, scratch):
    ranks = spark.createDataFrame([("<b'>", 2.5), ("<a>", 2.5), ("<c>", 1.0)], "url string, rank double")
    out = scratch("summary")
    write_top_summary(ranks, 1.25, out)
    text = open(glob.glob(os.path.join(local(out), "part-*"))[0], encoding="utf-8").read().splitlines()
    assert text == ["Max PageRank entity is : ('<a>', 2.5)", "Execution Time : 1.25 seconds"]
    assert [tuple(r) for r in read_top_summary(spark, out).collect()] == [("<a>", 2.5)]


def test_summary_of_empty_ranking_has_only_time(spark, scratch):
    out = scratch("summary")
    write_top_summary(spark.createDataFrame([], "url string, rank double"), 3.0, out)
    assert read_top_summary(spark, out).count() == 0


def test_whole_job_from_bzip2_dump(spark, dump_folder, scratch):
    _, packed = dump_folder
    out = scratch("ranking")
    run = jobs.rank_link_dump(spark, packed, out, rounds=3, layout=jobs.layout_from_flag("True"))
    expected = ranks_after(links_of([v.rstrip("\r") for v in LINES]), 3)
    assert close(as_dict(run.ranks), expected)
    assert close(as_dict(read_ranking_text(spark, out)), expected)
    best = max(expected.items(), key=lambda kv: (kv[1], [-ord(c) for c in kv[0]]))
    assert run.top["url"] == best[0]


def test_partition_flag():
    assert jobs.layout_from_flag("TRUE") == "url"
    assert jobs.layout_from_flag("true") == "url"
    assert jobs.layout_from_flag("false") is None
    assert jobs.layout_from_flag("yes") is None


def test_resumed_run_equals_uninterrupted(spark, scratch):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "d")]
    lines = spark.createDataFrame([(f"{s} p {d} .",) for s, d in pairs], "value string")
    state = scratch("resume")
    for stop in (2, 5):
        with pytest.raises(jobs.StoppedAfterRound):
            jobs.rank_link_dump_resumable(lines, state, rounds=8, stop_after=stop)
    assert jobs.finished_rounds(spark, state) == list(range(0, 6))
    assert close(as_dict(jobs.rank_link_dump_resumable(lines, state, rounds=8)), ranks_after(pairs, 8))
    # Rounds are saved by page number; only the final ranking spells the urls out.
    assert dict(spark.read.parquet(f"{state}/numbered_ranks/round=00008").dtypes) == {"url": "bigint", "rank": "double"}


def test_command_line_writes_ranking_and_summary(spark, dump_folder, scratch, capsys):
    from linkrank.__main__ import main

    plain, _ = dump_folder
    ranking, summary = scratch("cli-ranking"), scratch("cli-summary")
    assert main([plain, "2", "false", ranking]) == 0
    assert main([plain, "2", "TRUE", summary, "--summary"]) == 0
    assert main([plain, "2", "false", ranking, "--layout", "3", "--parts"]) == 0
    want = ranks_after(links_of(LINES), 2)
    assert close(as_dict(read_ranking_text(spark, ranking)), want)
    top = read_top_summary(spark, summary).collect()
    best = min(want.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [r.url for r in top] == [best[0]] and abs(top[0].rank - best[1]) < 1e-12
    assert "Top page: " + best[0] in capsys.readouterr().out
    assert not spark.sparkContext._jsc.sc().isStopped()
