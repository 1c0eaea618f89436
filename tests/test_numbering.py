"""Numbered pages: every page has one number, and numbers lead back to urls."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.operators import numbering as N

# Links made up for the test.
PAIRS = [("b", "a"), ("b", "a"), ("a", "c"), ("c", "c"), ("é", "b"), ("", "b")]


def _links(spark):
    return spark.createDataFrame(PAIRS, "src string, dst string")


def _pairs(graph):
    return sorted(tuple(x) for x in graph.named(graph.links, "src", "dst").collect())


def test_numbers_lead_back_to_the_distinct_links(spark):
    graph = N.numbered_links(_links(spark))
    assert dict(graph.links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert _pairs(graph) == sorted(set(PAIRS))


def test_pages_that_share_a_number_are_numbered_anew(spark, monkeypatch):
    hashed = N.page_number
    monkeypatch.setattr(N, "page_number", lambda url, salt: hashed(url, salt) if salt else F.length(url).cast("bigint"))
    assert _pairs(N.numbered_links(_links(spark))) == sorted(set(PAIRS))


def test_numbers_in_the_order_of_urls(spark):
    graph = N.in_url_order(N.numbered_links(_links(spark)))
    urls = [x.url for x in graph.pages.orderBy("number").collect()]
    assert urls == sorted({x for pair in PAIRS for x in pair})
    assert _pairs(graph) == sorted(set(PAIRS))
