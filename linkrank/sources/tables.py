"""The Parquet tables a knowledge-base delivery arrives as.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder:

* ``triple_lines`` (``source_file, line_no, value``): the page-links dump,
  line by line as received;
* ``label_lines`` (``source_file, line_no, value``): the labels dump;
* ``link_events`` (``event_id, event_time, ingest_time, op, subject,
  predicate, object, origin``): link edits made after the dump;
* ``dump_files``: the manifest of published dump files.

Reads select only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def triple_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "triple_lines")


def label_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_lines")


def link_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_events")


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_files")
