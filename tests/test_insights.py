"""Reports on rows written by hand, with ties and missing values."""

import datetime as dt

from clickgraph.operators import insights
from tests.helpers import edges

CLICKS = "prev_title string, curr_title string, timestamp timestamp"


def moment(hour, second=0, day=7):
    return dt.datetime(2017, 2, day, hour, 0, second)


def test_rank_movers(spark):
    days = [dt.date(2017, 2, day) for day in (1, 4, 5)]
    ranks = [{"a": 1.0, "b": 1.0, "c": 1.0, "d": 5.0}, {"a": 2.0, "b": 2.0, "c": 0.5, "e": 9.0}, {"a": 2.0000000001, "b": 1.0}]
    rows = [(day, topic, rank) for day, pages in zip(days, ranks, strict=True) for topic, rank in pages.items()]
    found = insights.rank_movers(spark.createDataFrame(rows, "date date, topic string, rank double"), 1).collect()
    got = {(r.date.day, r.previous_date.day, r.direction, r.position, r.topic, r.change) for r in found}
    assert got == {(4, 1, "rose", 1, "a", 1.0), (4, 1, "fell", 1, "c", -0.5), (5, 4, "fell", 1, "b", -1.0)}


def test_referrer_reach(spark):
    rows = [("g", "a", 7), ("g", "a", 7), ("g", "b", 7), ("g", None, 7), ("g", "a", 8), (None, "a", 7), ("h", None, 7)]
    clicks = spark.createDataFrame([(source, page, moment(1, day=day)) for source, page, day in rows], CLICKS)
    got = {(r.source, r.date.day, r.pages, r.approx_pages) for r in insights.referrer_reach(clicks).collect()}
    assert got == {("g", 7, 2, 2), ("g", 8, 1, 1), (None, 7, 1, 1), ("h", 7, 0, 0)}


def test_trending_pages(spark):
    rows = [("a", moment(1))] * 30 + [("a", moment(2)), ("b", moment(2)), ("c", moment(2)), ("a", moment(2, day=8)), (None, moment(2))]
    clicks = spark.createDataFrame([("g", page, at) for page, at in rows], CLICKS)
    got = {(r.hour, *tuple(r)[1:]) for r in insights.trending_pages(clicks, 1).collect()}
    assert got == {(moment(1), 1, "a", 30, 0, 720), (moment(2), 1, "b", 1, 0, 24), (moment(2, day=8), 1, "a", 1, 1, 23)}


def test_peak_load(spark):
    base = moment(5)
    busy = [base + dt.timedelta(seconds=s) for s in range(1801) for _ in range(3 if s in (40, 90) else 1)]
    clicks = spark.createDataFrame([(None, None, at) for at in [*busy, moment(9, 7)]], CLICKS)
    got = {tuple(row) for row in insights.peak_load(clicks).collect()}
    assert got == {(base, 1805, 3, base + dt.timedelta(seconds=40), 1, 1), (moment(9), 1, 1, moment(9, 7), 0, 0)}


def test_missing_pages(spark):
    rows = [
        (1, None, 5, "p", "new", "redlink"), (2, None, 3, "o", "new", "redlink"), (2, None, 2, "o", "new", "redlink"),
        (1, None, 9, "p", "old", "redlink"), (7, 1, 0, "old", "p", "link"), (1, None, None, "p", "none", "redlink"),
        (1, None, 4, "p", "", "redlink"), (1, None, 4, None, "x", "redlink"),
    ]
    dump = spark.createDataFrame(rows, "prev_id long, curr_id long, n long, prev_title string, curr_title string, type string")
    assert {tuple(row) for row in insights.missing_pages(dump).collect()} == {("new", 10, 2, "o"), ("", 4, 1, "p")}


def test_page_depth(spark):
    links = edges(spark, [("g", "a", 1), ("a", "b", 1), ("b", "a", 1), ("b", "c", 1), ("g", "c", 1), ("c", "g", 1), ("x", "y", 1), ("y", "x", 1), ("b", "d", 1)])
    outside = spark.createDataFrame([("g",), ("unused",)], "source string")
    got = dict(map(tuple, insights.page_depth(links, outside).collect()))
    assert got == {"a": 1, "c": 1, "b": 2, "d": 3, "x": None, "y": None}
