"""Delivery checks, labels, sketches and link edits over a delivery folder.

Each function takes a Spark session and the folder holding the delivery's
Parquet tables and returns a DataFrame; reference SQL sits beside the ones
plain SQL can state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import WHITESPACE_CHARS_RE2, WHITESPACE_RUN_RE2
from linkrank.operators import events as EV
from linkrank.operators import labels as LB
from linkrank.operators import quality as Q
from linkrank.operators import sketches as SK
from linkrank.operators.links import distinct_links, extract_links
from linkrank.plans import jobs
from linkrank.plans.graph_queries import GRAPH_CTES_SQL, LINK_CTES_SQL, RECURSION_SQL, TOKEN_CTES_SQL
from linkrank.plans.montecarlo import estimate_error
from linkrank.plans.montecarlo import monte_carlo_rank as _monte_carlo
from linkrank.plans.pagerank import pagerank
from linkrank.sources.tables import dump_files, label_lines, link_events, triple_lines
from linkrank.storage import durable, scratch_path

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_WS = WHITESPACE_RUN_RE2

_RE2_IRI = "<[^<>" + WHITESPACE_CHARS_RE2 + "]*>"
_RE2_NODE = "(?:" + _RE2_IRI + "|_:[^<>" + WHITESPACE_CHARS_RE2 + "]+)"
_RE2_GOOD_TRIPLE = _RE2_NODE + " " + _RE2_IRI + " " + _RE2_NODE + r" \."

VALIDATE_TRIPLE_LINES_SQL = (
    """
WITH v AS (
  SELECT source_file, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v FROM triple_lines),
c AS (
  SELECT *, regexp_replace(regexp_replace(v, '"""
    + _WS
    + """', ' ', 'g'), '^ +| +$', '', 'g') AS collapsed FROM v),
k AS (
  SELECT *, regexp_full_match(v, '"""
    + _RE2_GOOD_TRIPLE
    + """') AS good_v, regexp_full_match(collapsed, '"""
    + _RE2_GOOD_TRIPLE
    + """') AS good_c FROM c)
SELECT source_file, line_no, good_v AS good,
  CASE WHEN good_v THEN NULL
       WHEN starts_with(value, '#') THEN 'comment'
       WHEN starts_with(coalesce(string_split(collapsed, ' ')[3], ''), '"') THEN 'literal'
       WHEN good_c THEN 'spacing'
       ELSE 'shape' END AS reason
FROM k
"""
)

MANIFEST_RECONCILIATION_SQL = """
WITH listed AS (SELECT file_name, count(*) AS listed FROM dump_files GROUP BY file_name),
rows AS (SELECT source_file AS file_name, count(*) AS line_rows FROM (
  SELECT source_file FROM triple_lines UNION ALL SELECT source_file FROM label_lines) GROUP BY 1)
SELECT coalesce(l.file_name, r.file_name) AS file_name, coalesce(listed, 0) AS listed,
       coalesce(line_rows, 0) AS line_rows,
       CASE WHEN coalesce(listed, 0) >= 1 AND coalesce(line_rows, 0) >= 1 THEN 'ok'
            WHEN coalesce(listed, 0) >= 1 THEN 'missing' ELSE 'unlisted' END AS status
FROM listed l FULL OUTER JOIN rows r ON l.file_name = r.file_name
"""

# Link edits: normalised, classified, and one row per event_id.
EVENT_CTES_SQL = (
    """
ev AS (
  SELECT *, lower(regexp_replace(op, '^"""
    + _WS
    + "|"
    + _WS
    + """$', '', 'g')) AS op_norm,
         regexp_replace(subject, '^"""
    + _WS
    + "|"
    + _WS
    + """$', '', 'g') AS s,
         regexp_replace(object, '^"""
    + _WS
    + "|"
    + _WS
    + """$', '', 'g') AS o
  FROM link_events),
cls AS (
  SELECT *, CASE
    WHEN op_norm IS NULL OR op_norm NOT IN ('add', 'remove') THEN 'op'
    WHEN subject IS NULL OR predicate IS NULL OR object IS NULL THEN 'missing'
    WHEN NOT (s LIKE '<%>' AND o LIKE '<%>') THEN 'form' END AS reason
  FROM ev),
counted AS (SELECT DISTINCT ON (event_id) event_id, event_time, ingest_time, op_norm AS op, s AS src,
                   o AS dst, predicate FROM cls WHERE reason IS NULL),
latest AS (SELECT src, dst, arg_max(op, (event_time, event_id)) AS op FROM counted GROUP BY src, dst)
"""
)

# The dump's links (as `dump`) with every winning edit applied (as `links`).
MERGED_LINKS_CTES_SQL = (
    TOKEN_CTES_SQL.replace("links AS (SELECT DISTINCT", "dump AS (SELECT DISTINCT")
    + ","
    + EVENT_CTES_SQL
    + """,
links AS (
  SELECT src, dst FROM dump WHERE (src, dst) NOT IN (SELECT (src, dst) FROM latest)
  UNION ALL SELECT src, dst FROM latest WHERE op = 'add')
"""
)

MERGE_LINK_EVENTS_SQL = "WITH " + MERGED_LINKS_CTES_SQL + "SELECT src, dst FROM links"
RANK_CURRENT_LINKS_SQL = (
    "WITH RECURSIVE "
    + MERGED_LINKS_CTES_SQL
    + ","
    + GRAPH_CTES_SQL
    + RECURSION_SQL.replace("{rounds}", "10")
    + "SELECT url, rank FROM r WHERE i = 10"
)

INGEST_LINK_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT event_id, event_time, ingest_time, op, src, dst, predicate FROM counted
"""
QUARANTINE_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT DISTINCT ON (event_id) event_id, reason FROM cls WHERE reason IS NOT NULL
"""
HOURLY_LINK_EDITS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, op, count(*) AS edits FROM counted GROUP BY 1, 2
"""
LATE_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT event_id, event_time, ingest_time,
       CAST(floor(epoch_us(ingest_time - event_time) / 1000000) AS BIGINT) AS lateness_seconds
FROM counted WHERE ingest_time - event_time > INTERVAL 1 HOUR
"""
DAILY_TOP_EDITED_PAGES_SQL = "WITH " + EVENT_CTES_SQL + """,
d AS (SELECT CAST(event_time AS DATE) AS day, src AS url, count(*) AS edits FROM counted GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY edits DESC, url) AS position FROM d)
SELECT day, CAST(position AS INTEGER) AS position, url, edits FROM p WHERE position <= 10
"""
NET_INLINK_CHANGE_SQL = "WITH " + MERGED_LINKS_CTES_SQL + """,
b AS (SELECT dst, count(*) AS n FROM dump GROUP BY dst),
a AS (SELECT dst, count(*) AS n FROM links GROUP BY dst)
SELECT coalesce(b.dst, a.dst) AS url, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM b FULL OUTER JOIN a ON a.dst = b.dst WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""


# Label lines: shape, parts, decoded literal and trimmed label.
_RE2_LABEL_LINE = (
    "^(" + _RE2_IRI + ") (" + _RE2_IRI + r') "((?:[^"\\]|\\[\s\S])*)"(?:@([A-Za-z0-9-]+))? \.$'
)
LABEL_CTES_SQL = (
    """
lab AS (
  SELECT source_file, line_no, value, regexp_full_match(value, '"""
    + _RE2_LABEL_LINE
    + """') AS shaped,
         regexp_extract(value, '"""
    + _RE2_LABEL_LINE
    + """', ['s', 'p', 'body', 'tag']) AS m
  FROM label_lines),
dec AS (
  SELECT *, m.s AS url, m.p AS predicate, nullif(m.tag, '') AS tag, lower(m.tag) AS lang,
    coalesce(list_aggregate(list_transform(
      regexp_extract_all(m.body, '(?:\\\\u[0-9A-Fa-f]{4})+|\\\\[\\s\\S]|[^\\\\]+'),
      lambda t: CASE
        WHEN starts_with(t, '\\u') THEN list_aggregate(list_transform(
          regexp_extract_all(t, '[0-9A-Fa-f]{4}'), lambda h: chr(('0x' || h)::INTEGER)), 'string_agg', '')
        WHEN t = '\\"' THEN '"' WHEN t = '\\\\' THEN '\\' ELSE t END), 'string_agg', ''), '') AS label
  FROM lab),
labels AS (
  SELECT url, lang, label, regexp_replace(label, '^"""
    + _WS
    + "|"
    + _WS
    + """$', '', 'g') AS trimmed
  FROM dec WHERE shaped AND predicate = '<http://kb.example/ontology/label>'),
named AS (SELECT DISTINCT url, lang, trimmed AS label FROM labels WHERE trimmed <> '')
"""
)

PARSE_LABEL_LINES_SQL = (
    "WITH " + LABEL_CTES_SQL + "SELECT DISTINCT url, coalesce(lang, '') AS lang, label FROM labels"
)
CONFLICTING_LABELS_SQL = "WITH " + LABEL_CTES_SQL + """
SELECT url, coalesce(lang, '') AS lang, count(*) AS labels FROM named GROUP BY url, lang HAVING count(*) >= 2
"""
VALIDATE_LABEL_LINES_SQL = "WITH " + LABEL_CTES_SQL + """
SELECT source_file, line_no, reason IS NULL AS good, reason FROM (
  SELECT source_file, line_no, CASE
    WHEN starts_with(value, '#') THEN 'comment'
    WHEN shaped AND predicate <> '<http://kb.example/ontology/label>' THEN 'predicate'
    WHEN shaped AND regexp_replace(label, '^""" + _WS + "|" + _WS + """$', '', 'g') = '' THEN 'empty'
    WHEN shaped AND tag IS NULL THEN 'no_lang'
    WHEN NOT shaped THEN 'shape' END AS reason
  FROM dec)
"""
_RANKS10_SQL = "WITH RECURSIVE " + LINK_CTES_SQL + RECURSION_SQL.replace("{rounds}", "10") + """,
ranks AS (SELECT url, rank FROM r WHERE i = 10),
top AS (SELECT row_number() OVER (ORDER BY rank DESC, url) AS position, url, rank FROM ranks),"""
LABEL_COVERAGE_SQL = _RANKS10_SQL + LABEL_CTES_SQL + """,
langs AS (SELECT unnest(['en', 'fr', 'de', 'ja', 'ru']) AS lang),
n AS (SELECT count(*) AS ranked FROM ranks),
hit AS (SELECT lang, count(DISTINCT url) AS labelled FROM named WHERE url IN (SELECT url FROM ranks) GROUP BY lang)
SELECT langs.lang, n.ranked, coalesce(hit.labelled, 0) AS labelled,
       CASE WHEN n.ranked > 0 THEN coalesce(hit.labelled, 0) / n.ranked END AS share
FROM langs CROSS JOIN n LEFT JOIN hit ON hit.lang = langs.lang
"""
UNLABELLED_TOP_PAGES_SQL = _RANKS10_SQL + LABEL_CTES_SQL + """
SELECT CAST(position AS INTEGER) AS position, url, rank FROM top
WHERE position <= 1000 AND url NOT IN (SELECT url FROM named)
"""
TOP_PAGES_WITH_LABELS_SQL = _RANKS10_SQL + LABEL_CTES_SQL + """
SELECT CAST(position AS INTEGER) AS position, top.url, rank,
       (SELECT min(label) FROM named WHERE named.url = top.url AND named.lang = 'en') AS label
FROM top WHERE position <= 100
"""
LABEL_LINES_BY_LANGUAGE_SQL = "WITH " + LINK_CTES_SQL + "," + LABEL_CTES_SQL + """,
v AS (SELECT src AS url FROM links UNION SELECT dst FROM links),
lp AS (SELECT DISTINCT url, coalesce(lang, '') AS lang FROM named)
SELECT lp.lang, (SELECT count(*) FROM v) AS pages, count(v.url) AS labelled,
       CASE WHEN (SELECT count(*) FROM v) > 0 THEN count(v.url) / (SELECT count(*) FROM v) END AS share,
       count(*) FILTER (WHERE v.url IS NULL) AS label_only
FROM lp LEFT JOIN v ON v.url = lp.url GROUP BY lp.lang
"""
APPROX_TOP_IN_DEGREE_SQL = "WITH " + LINK_CTES_SQL + """
SELECT dst AS url, count(*) AS in_degree_estimate FROM links GROUP BY dst ORDER BY 2 DESC, 1 LIMIT 20
"""
SCANNED_LINES_SQL = """
SELECT CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS value FROM triple_lines
"""
RANK_UNTIL_STABLE_SQL = "WITH RECURSIVE " + LINK_CTES_SQL + RECURSION_SQL.replace("{rounds}", "100") + """,
cmp AS (
  SELECT coalesce(b.i, a.i + 1) AS k,
         count(*) FILTER (WHERE a.url IS NULL OR b.url IS NULL) AS changed,
         max(abs(a.rank - b.rank)) AS delta
  FROM r a FULL OUTER JOIN r b ON b.i = a.i + 1 AND a.url = b.url
  WHERE coalesce(b.i, a.i + 1) BETWEEN 1 AND 100
  GROUP BY 1),
kk AS (SELECT coalesce(min(k), 100) AS k FROM cmp WHERE changed = 0 AND coalesce(delta, 0) <= 1e-6)
SELECT url, rank, CAST(kk.k AS INTEGER) AS rounds FROM r JOIN kk ON r.i = kk.k
"""


# ---------------------------------------------------------------------------
# Queries.


def validate_triple_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each dump line checked against the N-Triples shape, with a reason.

    The checks run once: every line is written with its check result, the
    malformed ones (with their reason) forming the quarantine table, and the
    distinct links of the good lines are written as the links table.
    """
    checks = Q.triple_line_checks(triple_lines(spark, folder))
    return jobs.write_checked_lines(
        checks, scratch_path(spark, "checked-lines"), scratch_path(spark, "checked-links")
    )


def validate_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each labels-dump line checked once; bad ones set aside with a reason."""
    checks = Q.label_line_checks(label_lines(spark, folder))
    return jobs.write_checked_lines(checks, scratch_path(spark, "checked-labels"))


def parse_label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (page, language, label) rows of the labels dump.

    Also writes them as the labels table; the number of skipped lines is
    logged with it as a one-row table.
    """
    lines = label_lines(spark, folder)
    out = scratch_path(spark, "labels")
    LB.parse_label_lines(lines).write.parquet(out)
    LB.skipped_label_lines(lines).write.parquet(out + "-skipped")
    return spark.read.parquet(out)


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with more than one different label in one language."""
    return LB.conflicting_labels(label_lines(spark, folder))


def _ranks10(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank(extract_links(triple_lines(spark, folder)), 10)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 10-round-ranked pages with a label, per language."""
    return LB.label_coverage(_ranks10(spark, folder), label_lines(spark, folder))


def label_lines_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language tag: link-graph pages labelled in it, and labels for pages outside the graph."""
    return LB.labels_per_language(extract_links(triple_lines(spark, folder)), label_lines(spark, folder))


def unlabelled_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The best 1,000 pages after 10 rounds that have no label at all."""
    return LB.unlabelled_top_pages(_ranks10(spark, folder), label_lines(spark, folder), 1000)


def top_pages_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The best 100 pages after 10 rounds with their English labels."""
    return LB.top_pages_with_labels(_ranks10(spark, folder), label_lines(spark, folder), 100, "en")


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest matched against the files whose lines arrived."""
    return Q.manifest_reconciliation(
        dump_files(spark, folder), triple_lines(spark, folder), label_lines(spark, folder)
    )


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct pages in the link graph."""
    return SK.approx_distinct_vertices(extract_links(triple_lines(spark, folder)))


def approx_distinct_subjects_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source pages per dump file."""
    return SK.approx_distinct_subjects_per_file(extract_links(triple_lines(spark, folder), "source_file"))


def approx_top_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pages with the most distinct inbound links."""
    return SK.approx_top_in_degree(extract_links(triple_lines(spark, folder)), 20)


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank values at the 0.5, 0.9, 0.99 and 0.999 quantiles after 10 rounds."""
    return SK.approx_rank_quantiles(_ranks10(spark, folder))


def monte_carlo_rank(spark: SparkSession, folder: str) -> DataFrame:
    """10-round ranks estimated with 64 random walkers per unit of a heavy source's rank."""
    return _monte_carlo(extract_links(triple_lines(spark, folder)), rounds=10, walkers=64)


def monte_carlo_rank_error(
    spark: SparkSession, folder: str, walkers: tuple[int, ...] = (8, 64)
) -> DataFrame:
    """Error of the random-walk ranks against the exact 10-round ranking.

    One row per walker count: pages ranked and missed, mean and largest
    relative error and total rank of both, to choose a walker count for a
    dump too large for exact rounds.
    """
    # Read and deduplicated once for all rankings.
    links = durable(distinct_links(extract_links(triple_lines(spark, folder))))
    exact = pagerank(links, 10, deduplicate=False)
    out = None
    for w in walkers:
        row = estimate_error(_monte_carlo(links, rounds=10, walkers=w, deduplicate=False), exact).select(
            F.lit(w).alias("walkers"), "*"
        )
        out = row if out is None else out.unionByName(row)
    return out


def merge_link_events(spark: SparkSession, folder: str) -> DataFrame:
    """The links after every counted edit, written as the current links table.

    The feed is classified and deduplicated once and written by outcome: the
    counted edits form the events table and the rest, with their reason, the
    quarantine.  The counted part is merged into the dump's links and the
    merged links are read back.
    """
    classified = EV.classified_events(link_events(spark, folder))
    written = jobs.write_classified_events(classified, scratch_path(spark, "events"))
    counted = written.where(F.col("counted"))
    out = scratch_path(spark, "current-links")
    EV.apply_edits(extract_links(triple_lines(spark, folder)), EV.latest_edits(counted)).write.parquet(out)
    return spark.read.parquet(out)


def rank_current_links(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-round ranking of the links after every counted edit."""
    current = EV.merge_link_events(extract_links(triple_lines(spark, folder)), link_events(spark, folder))
    return pagerank(current, 10, deduplicate=False)
