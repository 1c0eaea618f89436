"""Command line: rank the pages of a page-links dump.

    spark-submit --py-files linkrank.zip -m linkrank \\
        <input> <iterations> <with_partition> <output> [--summary] [--layout L]

``input`` is a file, folder or glob of N-Triples text, plain or ``.bz2``;
``with_partition`` is ``true`` (any letter case) to hash-partition the links
on url before the rounds.  By default the full ranking is written to
``output`` as one text file, highest rank first, replacing earlier output,
and the top page is printed.  ``--summary`` writes only the two-line report
(top page and elapsed seconds) instead.  ``--layout`` overrides the flag with
``none``, ``url`` or a partition count.  ``--parts`` writes the ranking as
one ordered part per range of ranks (read the parts in name order) instead of
one file, for rankings too large for a single writer.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.plans import jobs


def _layout(text: str | None, flag: str):
    if text is None:
        return jobs.layout_from_flag(flag)
    if text == "none":
        return None
    if text == "url":
        return "url"
    return int(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.split("\n\n")[0])
    parser.add_argument("input", help="file, folder or glob of N-Triples text, plain or .bz2")
    parser.add_argument("iterations", type=int, help="number of ranking rounds (0 gives the seeds)")
    parser.add_argument("with_partition", help="'true' in any letter case hash-partitions the links on url")
    parser.add_argument("output", help="folder for the ranking (or the summary); replaced if present")
    parser.add_argument("--summary", action="store_true", help="write only the top page and the elapsed time")
    parser.add_argument("--layout", help="none, url or a partition count; overrides with_partition")
    parser.add_argument("--parts", action="store_true", help="write one ordered part per range of ranks")
    args = parser.parse_args(argv)

    # Reuse a session the caller already runs, and stop only one made here.
    existing = SparkSession.getActiveSession()
    # Checkpoints of past rounds go as soon as nothing refers to them.
    builder = SparkSession.builder.appName("linkrank").config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    spark = existing or builder.getOrCreate()
    layout = _layout(args.layout, args.with_partition)
    if args.summary:
        run = jobs.rank_link_dump_summary(spark, args.input, args.output, args.iterations, layout)
    else:
        run = jobs.rank_link_dump(
            spark, args.input, args.output, args.iterations, layout, single_file=not args.parts
        )
    print(f"Execution time: {run.seconds:.3f} seconds")
    if run.top is not None:
        print(f"Top page: {run.top['url']} with rank {run.top['rank']}")
    else:
        print("No page is ranked after the last round.")
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
