"""Link edits: cleaning, merging and the streaming jobs, against batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from duck_tables import duck_for
from model import close

from linkrank.operators import events as EV
from linkrank.plans import delivery_queries as dq

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def ev(i, minutes, op, s, o, late_minutes=0, p="<p>"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (i, t, t + dt.timedelta(minutes=late_minutes), op, s, p, o, "bot")


# Made-up edits for the test: repeats, odd operations, ties and bad ids.
EVENTS = [
    ev(1, 0, "add", "<a>", "<x>"),
    ev(2, 5, "remove", "<a>", "<x>"),
    ev(3, 5, " ADD ", "<a>", "<x>"),          # same time as 2, larger id wins
    ev(4, 1, "remove", "<a>", "<b>", 90),     # late, removes a dump link
    ev(5, 2, "remove", "<q>", "<r>"),         # removes a link that never existed
    ev(6, 3, "move", "<a>", "<c>"),           # not an operation
    ev(7, 3, "add", "<a>", "c"),              # not an IRI
    ev(8, 4, None, "<a>", "<c>"),
    ev(9, 4, "add", None, "<c>"),
    ev(10, 6, "add", "<b> ", "<a>", 3000),    # trailing blank; very late
    ev(10, 6, "add", "<b> ", "<a>", 3000),    # re-delivered copy
    ev(11, 7, "Remove", "<b>", "<c>", p="<other>"),
]
SCHEMA = (
    "event_id long, event_time timestamp, ingest_time timestamp, op string, subject string, "
    "predicate string, object string, origin string"
)
DUMP = [("<a>", "<b>"), ("<b>", "<c>"), ("<c>", "<a>"), ("<a>", "<c>")]


@pytest.fixture
def frames(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    dump = spark.createDataFrame(DUMP, "src string, dst string")
    return events, dump


CURRENT = {("<a>", "<c>"), ("<c>", "<a>"), ("<a>", "<x>"), ("<b>", "<a>")}


def test_merge_applies_latest_edit(frames):
    events, dump = frames
    assert {tuple(r) for r in EV.merge_link_events(dump, events).collect()} == CURRENT
    twice = events.unionByName(events)
    assert {tuple(r) for r in EV.merge_link_events(dump, twice).collect()} == CURRENT


def test_quarantine_reasons(frames):
    events, _ = frames
    got = {tuple(r) for r in EV.quarantined_events(events).collect()}
    assert got == {(6, "op"), (7, "form"), (8, "op"), (9, "missing")}
    assert EV.counted_events(events).count() == 7


def test_inlink_change(frames):
    events, dump = frames
    got = {tuple(r) for r in EV.inlink_change(dump, EV.merge_link_events(dump, events)).collect()}
    assert got == {("<b>", 1, 0, -1), ("<c>", 2, 1, -1), ("<x>", 0, 1, 1), ("<a>", 1, 2, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_name,fn", [
    ("INGEST_LINK_EVENTS_SQL", lambda e: EV.counted_events(e)),
    ("QUARANTINE_EVENTS_SQL", lambda e: EV.quarantined_events(e)),
])
def test_event_tables_match_reference_sql(spark, sf, folder, sql_name, fn):
    from linkrank.sources.tables import link_events

    got = sorted((tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None and not isinstance(x, (int, str)) else x for x in r)
                  for r in fn(link_events(spark, sf(folder))).collect()), key=str)
    want = sorted((tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None and not isinstance(x, (int, str)) else x for x in r)
                   for r in duck_for(sf(folder)).execute(getattr(dq, sql_name)).fetchall()), key=str)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classified_events_split_into_events_and_quarantine(spark, sf, scratch, folder):
    from linkrank.plans import jobs
    from linkrank.sources.tables import link_events

    path = scratch("events")
    written = jobs.write_classified_events(EV.classified_events(link_events(spark, sf(folder))), path)
    con = duck_for(sf(folder))
    counted = {r.event_id for r in spark.read.parquet(path + "/counted=true").collect()}
    assert counted == {r[0] for r in con.execute(dq.INGEST_LINK_EVENTS_SQL).fetchall()}
    set_aside = {(r.event_id, r.reason) for r in written.where("NOT counted").collect()}
    assert set_aside == set(con.execute(dq.QUARANTINE_EVENTS_SQL).fetchall())


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
