"""Resolving links, and pages still to be fetched (addresses and pages are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.functions.urls import resolve_url
from caseflow.operators.html import crawl_frontier
from caseflow.sources.tables import PAGES

# The examples of RFC 3986, section 5.4, without fragments.
BASE = "http://a/b/c/d;p?q"
RESOLVED = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", ";x": "http://a/b/c/;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g", "./g/.": "http://a/b/c/g/", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x",
}


def test_references_resolve_as_the_standard_says(spark):
    more = {" \n/G ": "http://a/G", "HTTPS://Me:X@Host.Org:8/P": "https://Me:X@host.org:8/P", "g?": "http://a/b/c/g?", "mailto:x@Y": "mailto:x@Y"}
    rows = spark.createDataFrame(list((RESOLVED | more).items()), "ref string, wanted string")
    found = rows.select("ref", "wanted", resolve_url(F.lit(BASE), F.col("ref")).alias("found")).collect()
    assert [r for r in found if r.found != r.wanted] == []
    root = rows.limit(1).select(resolve_url(F.lit("http://a"), F.lit("g")), resolve_url(F.lit("http://a"), F.lit("?x"))).first()
    assert tuple(root) == ("http://a/g", "http://a?x")


def test_frontier_holds_what_was_never_fetched(spark):
    day = [dt.datetime(2020, 3, d) for d in range(1, 5)]
    pages = [
        (1, "http://News.example/a/", '<a href="b">1</a><a href="b#x">2</a><a href="/C">3</a><a>4</a><a href="ftp://x/y">5</a>', day[2]),
        (2, "http://news.example/a/z#top", '<a href="b">1</a><a href="http://NEWS.example/a/">2</a><a href="/c">3</a><link href="/no">', day[1]),
        (3, "http://news.example/C", None, day[0]),
    ]
    found = {tuple(r) for r in crawl_frontier(spark.createDataFrame(pages, PAGES)).collect()}
    assert found == {("http://news.example/a/b", 2, day[1]), ("http://news.example/c", 1, day[1])}
    assert crawl_frontier(spark.createDataFrame([], PAGES)).count() == 0
