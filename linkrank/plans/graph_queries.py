"""Link-graph and ranking reports over a delivery folder.

Each function takes a Spark session and the folder holding the delivery's
Parquet tables (see :mod:`linkrank.sources.tables`) and returns a DataFrame.
Where a report can be stated in plain SQL, the statement sits beside it as a
``*_SQL`` constant over tables of the same names; the test suite runs those
statements in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import WHITESPACE_RUN_RE2
from linkrank.operators import links as L
from linkrank.operators import profiles as P
from linkrank.operators import ranking as R
from linkrank.operators import reports as REP
from linkrank.plans import jobs
from linkrank.plans import pagerank as PR
from linkrank.plans.pagerank import pagerank, prepare_graph, run_rounds, seed
from linkrank.sources import text as TXT
from linkrank.sources.tables import triple_lines
from linkrank.storage import durable, scratch_path

# ---------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB dialect).

# Lines split into tokens, the raw (src, predicate, dst) triples and the
# distinct links.
TOKEN_CTES_SQL = (
    "tok AS (SELECT regexp_split_to_array(value, '"
    + WHITESPACE_RUN_RE2
    + """') AS t FROM triple_lines),
raw AS (SELECT t[1] AS src, t[2] AS predicate, t[3] AS dst FROM tok),
links AS (SELECT DISTINCT src, dst FROM raw)"""
)
# Out-degrees and links with their source's out-degree, over `links`.
GRAPH_CTES_SQL = """
deg AS (SELECT src, count(*) AS out_degree FROM links GROUP BY src),
e AS (SELECT links.src, links.dst, deg.out_degree FROM links JOIN deg USING (src))
"""
LINK_CTES_SQL = TOKEN_CTES_SQL + "," + GRAPH_CTES_SQL
# Ranks after every round up to {rounds}: r(i, url, rank), from deg and e.
RECURSION_SQL = """,
r(i, url, rank) AS (
  SELECT 0, src, CAST(1.0 AS DOUBLE) FROM deg
  UNION ALL
  SELECT r.i + 1, e.dst, sum(r.rank / e.out_degree) * 0.85 + 0.15
  FROM r JOIN e ON e.src = r.url WHERE r.i < {rounds} GROUP BY r.i, e.dst
)
"""
RANK_ROUNDS_SQL = "WITH RECURSIVE " + LINK_CTES_SQL + RECURSION_SQL

EXTRACT_LINKS_SQL = "WITH " + LINK_CTES_SQL + "SELECT src, dst FROM raw"
DISTINCT_LINKS_SQL = "WITH " + LINK_CTES_SQL + "SELECT src, dst FROM links"
ADJACENCY_LISTS_SQL = (
    "WITH " + LINK_CTES_SQL + "SELECT src AS url, list_sort(list(dst)) AS neighbors FROM links GROUP BY src"
)
OUT_DEGREE_SQL = "WITH " + LINK_CTES_SQL + "SELECT src AS url, out_degree FROM deg"
IN_DEGREE_SQL = "WITH " + LINK_CTES_SQL + "SELECT dst AS url, count(*) AS in_degree FROM links GROUP BY dst"
SEED_RANKS_SQL = "WITH " + LINK_CTES_SQL + "SELECT src AS url, CAST(1.0 AS DOUBLE) AS rank FROM deg"
SPREAD_CONTRIBUTIONS_SQL = (
    "WITH " + LINK_CTES_SQL + "SELECT dst AS url, CAST(1 AS DOUBLE) / out_degree AS contrib FROM e"
)
SUM_CONTRIBUTIONS_SQL = (
    "WITH " + LINK_CTES_SQL + "SELECT dst AS url, sum(CAST(1 AS DOUBLE) / out_degree) AS contrib FROM e GROUP BY dst"
)
RANK_PAGES_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + "SELECT url, rank FROM r WHERE i = 10"
DAMP_RANKS_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "1") + "SELECT url, rank FROM r WHERE i = 1"
RANK_LINK_DUMP_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "3") + "SELECT url, rank FROM r WHERE i = 3"
JOIN_LINKS_RANKS_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "1") + """
SELECT a.url, a.neighbors, r.rank
FROM (SELECT src AS url, list_sort(list(dst)) AS neighbors FROM links GROUP BY src) a
JOIN r ON r.url = a.url AND r.i = 1
"""
TOP_RANKED_SQL = (
    RANK_ROUNDS_SQL.replace("{rounds}", "10")
    + "SELECT url, rank FROM r WHERE i = 10 ORDER BY rank DESC, url LIMIT 1"
)
TOP_3_ROUNDS_SQL = (
    RANK_ROUNDS_SQL.replace("{rounds}", "3")
    + "SELECT url, rank FROM r WHERE i = 3 ORDER BY rank DESC, url LIMIT 1"
)
SORT_RANKS_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + """
SELECT url, rank, row_number() OVER (ORDER BY rank DESC, url) AS position FROM r WHERE i = 10
"""
TOP_K_RANKED_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + """
SELECT CAST(position AS INTEGER) AS position, url, rank FROM (
  SELECT url, rank, row_number() OVER (ORDER BY rank DESC, url) AS position FROM r WHERE i = 10
) WHERE position <= 100
"""
RANK_DECILES_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + """,
p AS (SELECT rank, row_number() OVER (ORDER BY rank DESC, url) AS position,
             count(*) OVER () AS n FROM r WHERE i = 10)
SELECT CAST(floor((position - 1) * 10 / n) + 1 AS INTEGER) AS decile, count(*) AS vertices,
       max(rank) AS max_rank, min(rank) AS min_rank, sum(rank) AS total_rank
FROM p GROUP BY 1
"""
RANK_HISTORY_SQL = (
    RANK_ROUNDS_SQL.replace("{rounds}", "10") + "SELECT CAST(i AS INTEGER) AS round, url, rank FROM r"
)
LIVE_SET_PER_ROUND_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + """
SELECT CAST(k AS INTEGER) AS round, count(r.url) AS ranked, coalesce(sum(rank), 0.0) AS total_rank,
       coalesce(sum(rank) FILTER (WHERE deg.src IS NULL), 0.0) AS sink_rank
FROM range(11) t(k) LEFT JOIN r ON r.i = k LEFT JOIN deg ON deg.src = r.url GROUP BY k
"""
RANK_CHANGE_LAST_ROUND_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "10") + """
SELECT coalesce(a.url, b.url) AS url, a.rank AS before, b.rank AS after, b.rank - a.rank AS change
FROM (SELECT url, rank FROM r WHERE i = 9) a FULL OUTER JOIN (SELECT url, rank FROM r WHERE i = 10) b
ON a.url = b.url
"""
RANK_TOP_STABILITY_SQL = RANK_ROUNDS_SQL.replace("{rounds}", "20") + """,
t AS (SELECT i, url, rank, row_number() OVER (PARTITION BY i ORDER BY rank DESC, url) AS position FROM r),
top AS (SELECT * FROM t WHERE position <= 100),
rounds AS (SELECT CAST(range AS INTEGER) AS i FROM range(1, 21)),
kept AS (SELECT x.i, count(*) AS n FROM top x JOIN top y ON y.i = x.i - 1 AND y.url = x.url GROUP BY x.i)
SELECT rounds.i AS round, a.url AS top_url, a.rank AS top_rank, a.url IS DISTINCT FROM b.url AS top_changed,
       coalesce(kept.n, 0) AS top_k_kept
FROM rounds
LEFT JOIN top a ON a.i = rounds.i AND a.position = 1
LEFT JOIN top b ON b.i = rounds.i - 1 AND b.position = 1
LEFT JOIN kept ON kept.i = rounds.i
"""
SINK_PAGES_SQL = "WITH " + LINK_CTES_SQL + """
SELECT dst AS url, count(*) AS in_degree FROM links
WHERE dst NOT IN (SELECT src FROM deg) GROUP BY dst
"""
UNLINKED_SOURCES_SQL = "WITH " + LINK_CTES_SQL + """
SELECT src AS url, out_degree FROM deg WHERE src NOT IN (SELECT dst FROM links)
"""
SELF_LOOPS_SQL = "WITH " + LINK_CTES_SQL + """
SELECT l.src AS url, deg.out_degree FROM links l JOIN deg USING (src) WHERE l.src = l.dst
"""
DEGREE_HISTOGRAM_SQL = "WITH " + LINK_CTES_SQL + """
SELECT 'out' AS direction, out_degree AS degree, count(*) AS vertices FROM deg GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*) FROM (SELECT dst, count(*) AS in_degree FROM links GROUP BY dst)
GROUP BY in_degree
"""
REPEATED_LINKS_SQL = "WITH " + LINK_CTES_SQL + """
SELECT src, dst, count(*) AS lines, count(DISTINCT predicate) AS predicates
FROM raw GROUP BY src, dst HAVING count(*) >= 2
"""
PREDICATE_COUNTS_SQL = "WITH " + LINK_CTES_SQL + """
SELECT predicate, count(*) AS lines, count(DISTINCT (src, dst)) AS pairs FROM raw GROUP BY predicate
"""
GRAPH_PROFILE_SQL = "WITH " + LINK_CTES_SQL + """,
ind AS (SELECT dst, count(*) AS in_degree FROM links GROUP BY dst),
v AS (SELECT deg.src, ind.dst, deg.out_degree, ind.in_degree FROM deg FULL OUTER JOIN ind ON deg.src = ind.dst)
SELECT (SELECT count(*) FROM triple_lines) AS line_rows,
       (SELECT count(*) FROM links) AS links,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM links WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM v WHERE dst IS NULL) AS no_inbound,
       (SELECT count(*) FROM v WHERE src IS NULL) AS sinks,
       (SELECT coalesce(max(out_degree), 0) FROM v) AS max_out,
       (SELECT coalesce(max(in_degree), 0) FROM v) AS max_in
"""
FILE_LINE_PROFILE_SQL = f"""
WITH tok AS (
  SELECT source_file, line_no, value,
         regexp_split_to_array(value, '{WHITESPACE_RUN_RE2}') AS t FROM triple_lines)
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE starts_with(value, '#')) AS comments,
       count(DISTINCT t[1]) AS subjects, count(DISTINCT (t[1], t[3])) AS links
FROM tok GROUP BY source_file
"""


# ---------------------------------------------------------------------------
# Queries.


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return L.extract_links(triple_lines(spark, folder))


def _ranks(spark: SparkSession, folder: str, rounds: int) -> DataFrame:
    return pagerank(_links(spark, folder), rounds)


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line as a ``(src, dst)`` pair, repeats kept."""
    return _links(spark, folder)


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct links of the dump, whatever their predicate."""
    return L.distinct_links(L.dealt_by_pair(_links(spark, folder)))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each source page with its distinct destinations."""
    return L.adjacency_lists(_links(spark, folder))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destinations per source page."""
    return L.out_degree(_links(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources per destination page."""
    return L.in_degree(_links(spark, folder))


def seed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank 1.0 for every page that links somewhere."""
    return R.seed_ranks(L.out_degree(_links(spark, folder)))


def _first_round(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct links, saved once so that the dump is read once, with out-degrees and starting ranks."""
    links = durable(L.distinct_links(L.dealt_by_pair(_links(spark, folder))))
    degrees = links.groupBy(F.col("src").alias("url")).agg(F.count(F.lit(1)).alias("out_degree"))
    degrees = durable(degrees)
    return links, degrees, R.seed_ranks(degrees)


def spread_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each link's share of its source's starting rank, sent to the destination."""
    return R.spread_contributions(*_first_round(spark, folder))


def sum_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Total starting-rank share each destination receives."""
    return R.sum_contributions(R.spread_contributions(*_first_round(spark, folder)))


def damp_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after one round: damped sums of the starting shares."""
    return R.rank_round(*_first_round(spark, folder))


def join_links_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour lists of sources still ranked after round 1, with that rank."""
    links = _links(spark, folder)
    return R.join_links_ranks(L.adjacency_lists(links), pagerank(links, 1))


def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking after 10 rounds."""
    return _ranks(spark, folder, 10)


def partition_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-round ranking with the links hash-partitioned on url once."""
    return pagerank(_links(spark, folder), 10, layout="url")


def partition_fixed_count(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-round ranking with links and ranks in 10 partitions by url."""
    return pagerank(_links(spark, folder), 10, layout=10)


def max_rank_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The top page after 10 rounds, found by one reduction."""
    return REP.max_rank_entity(_ranks(spark, folder, 10))


def top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of the descending 10-round ranking."""
    return REP.top_ranked(_ranks(spark, folder, 10))


def sort_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The whole 10-round ranking with positions, highest first."""
    return REP.with_positions(_ranks(spark, folder, 10))


def top_k_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest-ranked pages after 10 rounds, in order."""
    return REP.top_k(_ranks(spark, folder, 10), 100)


def rank_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count bands of the 10-round ranking."""
    return REP.rank_deciles(_ranks(spark, folder, 10))


def format_rank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each page of the 10-round ranking as ``<url> has rank: <rank>``."""
    return REP.format_rank_lines(_ranks(spark, folder, 10))


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after every round from 0 to 10."""
    return PR.rank_history(_links(spark, folder), 10)


def live_set_per_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per round: pages ranked, their total rank and the rank held by sinks."""
    return PR.live_set(_links(spark, folder), 10)


def rank_change_last_round(spark: SparkSession, folder: str) -> DataFrame:
    """How each page's rank moved between rounds 9 and 10."""
    graph = prepare_graph(_links(spark, folder))
    before = run_rounds(graph, seed(graph), 9)
    after = run_rounds(graph, before, 1, start_round=9)
    b = before.select("url", F.col("rank").alias("before"))
    a = after.select("url", F.col("rank").alias("after"))
    return b.join(a, "url", "full_outer").select(
        "url", "before", "after", (F.col("after") - F.col("before")).alias("change")
    )


def rank_top_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per round up to 20: the top page, whether it changed, and the top 100 kept."""
    return PR.top_stability(_links(spark, folder), rounds=20, k=100)


def rank_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds until no rank moves by more than 1e-6, at most 100."""
    return PR.rank_until_stable(_links(spark, folder), tolerance=1e-6, max_rounds=100)


def sink_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that receive links but link nowhere."""
    return P.sink_pages(_links(spark, folder))


def unlinked_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link out but receive no link."""
    return P.unlinked_sources(_links(spark, folder))


def self_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link to themselves."""
    return P.self_loops(_links(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of out- and in-degrees."""
    return P.degree_histogram(_links(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the dump and its link graph."""
    return P.graph_profile(triple_lines(spark, folder))


def repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link pairs on two or more lines."""
    return P.repeated_links(triple_lines(spark, folder))


def predicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct pairs per predicate."""
    return P.predicate_counts(triple_lines(spark, folder))


def file_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: rows, line numbers, comments, subjects and links."""
    return P.file_line_profile(triple_lines(spark, folder))


def write_ranking_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 3-round ranking as one ordered text file and read it back."""
    out = scratch_path(spark, "ranking")
    TXT.write_ranking_text(_ranks(spark, folder, 3), out)
    return TXT.read_ranking_text(spark, out)


def write_top_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the two-line summary of the 3-round ranking and read the page back."""
    out = scratch_path(spark, "summary")
    ranks = _ranks(spark, folder, 3)
    TXT.write_top_summary(ranks, 0.0, out)
    return TXT.read_top_summary(spark, out)


def write_links_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct links as a reusable Parquet table and read it back."""
    return jobs.write_links_table(triple_lines(spark, folder), scratch_path(spark, "links"))


def rank_links_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-round ranking read from a links table instead of the dump.

    The dump is tokenised and deduplicated once into a Parquet table of
    distinct links; the ranking reads only that table, as every later run
    over the same dump can, and skips deduplicating it again.
    """
    table = jobs.write_links_table(triple_lines(spark, folder), scratch_path(spark, "links"))
    return pagerank(table, 10, deduplicate=False)


def rank_link_dump_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-round ranking run with every finished round saved for restarts."""
    return jobs.rank_link_dump_resumable(triple_lines(spark, folder), scratch_path(spark, "resume"))


def rank_layout_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each layout at 3 and 10 rounds: ranked pages, top page and seconds."""
    return jobs.rank_layout_benchmark(triple_lines(spark, folder))
