"""Dumps, suggestions, bursts, circles and ranks on rows written by hand, and against plain Python."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickgraph.operators import circles, graph, insights, pagerank, serving, traffic
from clickgraph.plans import insights as plans
from clickgraph.plans.common import clicks
from clickgraph.schemas import DUMP_SCHEMA
from clickgraph.sources import dump
from clickgraph.sources.tables import stream_messages
from clickgraph.streaming import bursts
from clickgraph.streaming.runner import drain
from tests.helpers import edges, messages, payload

CLICK = "prev_title string, curr_title string, type string, timestamp timestamp"
T0 = dt.datetime(2017, 2, 7, 10)


def later(**span):
    return T0 + dt.timedelta(**span)


def test_titles_survive_the_dump_and_a_month_replaces_itself(spark, tmp_path):
    # Titles made up for the test, with everything that could break a line.
    odd = ["", " ", "a\tb", "a\nb", "a\r\nb\r", '"', 'say "hi"', "\\", "\\\\", "\\n", "\\\\n\n", "\\N", "a\0b", "# x", "Ωμέγα", " both ends ", "\\\t\\"]
    rows = [(None, i, i + 1, title, odd[-1 - i], "link") for i, title in enumerate(odd)]
    path = str(tmp_path / "dumps")
    assert dump.read_monthly_dump(spark, path, "2017-02").count() == 0
    dump.write_monthly_dump(spark.createDataFrame(rows[:3], DUMP_SCHEMA), path, "2017-02")
    dump.write_monthly_dump(spark.createDataFrame([], DUMP_SCHEMA), path, "2017-03")
    dump.write_monthly_dump(spark.createDataFrame([*rows, (1, 2, 3, None, "x", None)], DUMP_SCHEMA), path, "2017-02")
    back = {tuple(r) for r in dump.read_monthly_dump(spark, path, "2017-02").collect()}
    assert back == {*rows, (1, 2, 3, None, "x", None)}
    assert dump.read_monthly_dump(spark, path, "2017-03").count() == 0


def test_the_dump_takes_little_room(spark, tmp_path):
    rows = spark.range(2000).selectExpr("1L prev_id", "2L curr_id", "id n", "'other-google' prev_title", "'Main_Page' curr_title", "'link' type").coalesce(1)
    dump.write_monthly_dump(rows, str(tmp_path), "2017-02")
    assert dump.read_monthly_dump(spark, str(tmp_path), "2017-02").count() == 2000
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 2000 * 10


def test_monthly_pairs_take_ids_from_either_side(spark):
    known = spark.createDataFrame(
        [(7, 8, 1, "A", "B", "link"), (5, None, 1, "B", "A", "link"), (None, 9, 1, "other-x", "C ", "other"), (None, None, None, None, None, "link")], DUMP_SCHEMA
    )
    last, next_month = dt.datetime(2017, 2, 28, 23, 59, 59), dt.datetime(2017, 3, 1)
    clicks = [("A", "B", "link", T0), ("A", "B", "link", last), ("A", "B", "redlink", T0), ("other-x", "C", "other", T0), ("other-x", "C ", "other", T0)]
    clicks += [("A", "B", "link", next_month), (None, "B", "link", T0), ("A", None, "link", T0), ("A", "B", None, T0)]
    rows = traffic.monthly_pairs(spark.createDataFrame(clicks, CLICK), known, "2017-02").collect()
    assert {tuple(r) for r in rows} == {
        (7, 5, 2, "A", "B", "link"), (7, None, 1, "A", "B", "redlink"), (None, None, 1, "other-x", "C", "other"), (None, 9, 1, "other-x", "C ", "other")
    }


def test_suggestions_ignore_case_underscores_and_outer_spaces(spark):
    counts = spark.createDataFrame(
        [("other-google", "Ωμέγα_Ä", 3), ("other-google", "ωμέγα_ä", 3), ("other-google", "Café", 9), ("A_b", "a B", 1), (None, None, 5), ("a b", None, 1)],
        "source string, topic string, count bigint",
    )
    referrers = spark.createDataFrame([("other-google", "google", True), ("other-x", "x", False)], "source string, short_name string, on_dashboard boolean")
    asked = [("topic", " ΩΜΈΓΑ ä"), ("topic", "cafe"), ("topic", "Café"), ("source", "Google_"), ("source", "google"), ("source", "A B"), ("topic", "A_B"), ("source", None), ("date", "A B"), ("source", "x")]
    requests = spark.createDataFrame([(i, kind, key) for i, (kind, key) in enumerate(asked)], "request_id bigint, kind string, typed_key string")
    found = {r.request_id: (r.suggestion, r["count"]) for r in serving.suggest_names(requests, referrers, counts).collect()}
    assert found == {0: ("Ωμέγα_Ä", 3), 1: (None, None), 3: ("other-google", 15), 5: ("A_b", 1), 6: ("a B", 1), 9: (None, None)}


def bursts_by_hand(rows, gap, delay):
    """Bursts from (arrival, source, click time) in order, one click at a time."""
    mark, newest, second, kept = None, None, None, {}
    for arrival, source, time in sorted(rows, key=lambda r: r[0]):
        if arrival != second:
            second, mark = arrival, None if newest is None else newest - delay
        if mark is None or time > mark:
            kept.setdefault(source, []).append(time)
        newest = time if newest is None else max(newest, time)
    out = []
    for source, times in kept.items():
        times.sort()
        cuts = [0, *[i for i in range(1, len(times)) if times[i] - times[i - 1] >= gap], len(times)]
        out += [(source, times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    return sorted(out, key=str)


def test_bursts_do_not_depend_on_the_cut_or_on_restarts(spark, tmp_path):
    draw = random.Random(5)
    rows = []
    for i in range(300):
        arrival = later(seconds=i * 23 // 2 * 2)
        behind = draw.choice([0, 0, 1, 200, 299, 300, 599, 600, 601, 2000])
        rows.append((arrival, draw.choice(["other-google", "A", None, ""]), arrival - dt.timedelta(seconds=behind)))
    want = bursts_by_hand(rows, dt.timedelta(seconds=300), dt.timedelta(seconds=600))
    sent = messages(spark, [(a, payload(s, "X", str(t))) for a, s, t in rows])
    for name, cuts in (("whole", [0, 300]), ("cut", [0, 1, 120, 121, 300])):
        topic, base = str(tmp_path / name), str(tmp_path / f"{name}-out")
        for a, b in zip(cuts, cuts[1:]):
            # The job stops after each part and starts again when the next has arrived.
            sent.where(f"message_id > {a} AND message_id <= {b}").coalesce(1).write.parquet(f"{topic}/click_messages_{b}.parquet")
            drain(bursts.start_bursts(stream_messages(spark, topic, 1), base, f"{base}/c", every=None))
        assert sorted((tuple(r) for r in bursts.read_bursts(spark, base).collect()), key=str) == want


@pytest.mark.parametrize("seed", range(3))
def test_circles_match_reachability(spark, seed):
    draw = random.Random(seed)
    names = ["", "b", "B", "é", *[f"p{i}" for i in range(16)]]
    pairs = {(draw.choice(names), draw.choice(names)) for _ in range(26)} | {("ring0", "ring1"), ("ring1", "ring2"), ("ring2", "ring0"), ("ring2", "p1"), ("alone", "alone")}
    titles = {t for pair in pairs for t in pair}
    reach = {t: {t} for t in titles}
    for _ in titles:
        for a, b in pairs:
            reach[a] |= reach[b]
    want = {}
    for t in titles:
        circle = sorted((u for u in reach[t] if t in reach[u]), key=lambda x: x.encode())
        want[t] = (circle[0], len(circle))
    for rows, name in ((pairs, "forward"), ({(b, a) for a, b in pairs}, "reversed")):
        got = circles.page_circles(edges(spark, [(a, b, 1) for a, b in rows])).collect()
        assert len(got) == len(titles) and {r.topic: (r.circle, r.size) for r in got} == want, name


def test_circles_of_no_edges(spark):
    assert circles.page_circles(edges(spark, [])).count() == 0


def test_refreshed_ranks_solve_the_equation(spark):
    draw = random.Random(1)
    rows = {(f"p{draw.randrange(12)}", f"p{draw.randrange(16)}"): draw.randrange(1, 9) for _ in range(40)}
    before = dict(list(rows.items())[:25])
    known = None
    for part in (before, rows, rows):
        closed = graph.closed_graph(edges(spark, [(a, b, n) for (a, b), n in part.items()]))
        weights = graph.transition_weights(closed)
        known = pagerank.settle_ranks(weights, known, rel_tol=1e-4)
        got = {r.topic: r["rank"] for r in known.collect()}
        at = {t: i for i, t in enumerate(sorted(got))}
        matrix = np.eye(len(at))
        for r in weights.collect():
            matrix[at[r.curr_title], at[r.prev_title]] -= 0.85 * r.weight
        exact = np.linalg.solve(matrix, np.full(len(at), 0.15))
        assert all(abs(got[t] - exact[i]) <= 1e-4 * exact[i] for t, i in at.items())


def test_settling_over_short_keys_keeps_titles(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_PIECE", 1)
    links = edges(spark, [("x", "x", 3), ("x", "é", 1), ("é", "", 2), ("new", "x", 1), ("", "é", 5)])
    settled = {r.topic: r["rank"] for r in pagerank.settle_click_ranks(links.where("prev_title != 'new'")).collect()}
    known = spark.createDataFrame(list(settled.items()), "topic string, rank double")
    got = {r.topic: r["rank"] for r in pagerank.settle_click_ranks(links, known, rel_tol=1e-7).collect()}
    want = {r.topic: r["rank"] for r in pagerank.pagerank_until_stable(graph.transition_weights(graph.closed_graph(links))).collect()}
    assert set(settled) == {"x", "é", ""} and got == pytest.approx(want, rel=1e-6)


def test_a_click_takes_the_last_rank_from_before_its_day(spark):
    days = [dt.date(2017, 2, d) for d in (5, 6, 7)]
    history = spark.createDataFrame([("A", 1.0, days[0]), ("B", 2.0, days[0]), ("A", 3.0, days[1]), ("A", 9.0, days[2])], "topic string, rank double, date date")
    clicks = [(1, "x", "A", "link", T0), (2, "x", "B", "link", T0), (3, "x", None, "link", T0), (4, "x", "C", "link", T0), (5, "x", "A", "link", later(days=-2)), (6, "x", "A", "link", later(days=9)), (7, "x", "A", "link", T0)]
    rows = insights.click_ranks(spark.createDataFrame(clicks, f"message_id bigint, {CLICK}"), history).collect()
    assert {(r.message_id, r.topic, r.rank_date, r["rank"]) for r in rows} == {
        (1, "A", days[1], 3.0), (2, "B", days[0], 2.0), (3, None, None, None), (4, "C", None, None), (5, "A", None, None), (6, "A", days[2], 9.0), (7, "A", days[1], 3.0)
    } and len(rows) == 7


def test_shifts_try_every_hour(spark):
    hours = {"A": [0, 0, 0, 1, 7], "B": [1, 2, 3, 4, 5, 6, 8, 8], None: [4]}
    clicks = [(source, "x", "link", later(hours=h)) for source, when in hours.items() for h in when]
    everything = [h for when in hours.values() for h in when]
    want = {}
    for source, when in hours.items():
        n, x = len(everything), len(when)
        tried = []
        for h in sorted(set(everything))[1:]:
            b, all_b = sum(i < h for i in when), sum(i < h for i in everything)
            tried.append((-abs(n * b - x * all_b), h, b / all_b, (x - b) / (n - all_b)))
        least = min(tried)
        want[source] = (later(hours=least[1]), least[2], least[3], pytest.approx(-least[0] / (n * x * (n - x)) ** 0.5))
    got = {r.source: tuple(r)[1:] for r in insights.traffic_shifts(spark.createDataFrame(clicks, CLICK)).collect()}
    assert got == want
    one_source = spark.createDataFrame([("A", "x", "link", T0), ("A", "x", "link", later(hours=1))], CLICK)
    one_hour = spark.createDataFrame([("A", "x", "link", T0), ("B", "x", "link", T0)], CLICK)
    assert insights.traffic_shifts(one_source).count() == insights.traffic_shifts(one_hour).count() == 0


def test_reach_over_days_counts_each_page_once(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["A", "B", None]), draw.choice([None, *map(str, range(60))]), "link", later(hours=draw.choice([0, 1, 5, 30, 31, 200, 400]))) for _ in range(500)]
    found = insights.trailing_reach(insights.reach_sketches(spark.createDataFrame(rows, CLICK)), days=7).collect()
    days = {(source, time.date()) for source, _, _, time in rows}
    # Sketches of few pages are exact.
    want = {
        (source, day, len({p for s, p, _, t in rows if s == source and p is not None and 0 <= (day - t.date()).days < 7})) for source, day in days
    }
    assert {tuple(r) for r in found} == want
    assert insights.trailing_reach(insights.reach_sketches(spark.createDataFrame([], CLICK))).count() == 0


def test_forecast_follows_the_shares_of_pages_and_the_hours_of_the_site(spark):
    cutoff = dt.datetime(2017, 2, 8)
    yesterday = lambda hour: cutoff - dt.timedelta(hours=24 - hour, seconds=-5)
    rows = [("x", "A", "link", yesterday(0))] * 6 + [("x", "B", "link", yesterday(1))] * 2 + [("x", None, "link", yesterday(1))]
    later_clicks = [("x", "C", "link", cutoff), ("x", "A", "link", cutoff + dt.timedelta(hours=1))]
    found = insights.page_forecast(spark.createDataFrame(rows + later_clicks, CLICK), cutoff, hours=3).collect()
    hour = lambda n: cutoff + dt.timedelta(hours=n)
    assert {(r.topic, r.hour): r.expected for r in found} == {
        ("A", hour(0)): 4.5, ("A", hour(1)): 1.5, ("A", hour(2)): 0, ("B", hour(0)): 1.5, ("B", hour(1)): 0.5, ("B", hour(2)): 0
    }


def test_forecast_beats_the_day_before(spark, data_root):
    cutoff = dt.datetime(2017, 2, 8)
    folder = os.path.join(data_root, "sf0.01")
    counts = clicks(spark, folder).groupBy("curr_title", F.date_trunc("hour", "timestamp").alias("hour")).count().collect()
    real = {(r.curr_title, r.hour): r["count"] for r in counts}
    rows = plans.page_forecast(spark, folder, cutoff).collect()
    error = sum((r.expected - real.get((r.topic, r.hour), 0)) ** 2 for r in rows)
    naive = sum((real.get((r.topic, r.hour - dt.timedelta(days=1)), 0) - real.get((r.topic, r.hour), 0)) ** 2 for r in rows)
    assert len(rows) == 12 * len({page for page, hour in real if page is not None and hour < cutoff})
    assert error <= 0.7 * naive


def test_origins_of_readers_by_hand(spark):
    referrers = spark.createDataFrame([("g",), ("h",), ("h",)], "source string")
    rows = [("g", "A", 3), ("B", "A", 1), ("A", "B", 1), ("h", "B", 1), ("A", "g", 5), ("g", "h", 1), ("lost", "C", 2), ("C", "C", 2)]
    found = {(r.topic, r.source): r.share for r in insights.reader_origins(edges(spark, rows), referrers, steps=2).collect()}
    assert found == {("A", "g"): 0.75, ("A", "h"): 0.125, ("B", "g"): 0.375, ("B", "h"): 0.5, ("C", "g"): 0, ("C", "h"): 0}


def test_traffic_report_counts_each_page_once_for_a_busy_referrer(spark):
    noon = dt.datetime(2017, 2, 7, 12)
    rows = [(noon + dt.timedelta(hours=i % 3), kind, source, page)
            for i in range(12) for kind in ("link", None) for source in ("A", None) for page in (f"P{i % 5}", None)]
    clicks = spark.createDataFrame(rows, "timestamp timestamp, type string, prev_title string, curr_title string")
    report = traffic.traffic_report(clicks, clicks_per_piece=5)
    found = {(r.period, r.start, r.type, r.source): (r["count"], r.pages) for r in report.where("by_type AND by_source").collect()}
    every = {(r.period, r.start): (r["count"], r.pages) for r in report.where("NOT by_type AND NOT by_source").collect()}
    assert found[("all", None, "link", "A")] == found[("all", None, None, None)] == (24, 5)
    assert found[("hour", noon, None, "A")] == (8, 4)
    assert every[("all", None)] == every[("day", dt.datetime(2017, 2, 7))] == (96, 5)
    assert report.count() == len({tuple(r)[:6] for r in report.collect()}) == 5 * (4 + 2 + 2 + 1)


def test_origins_of_more_referrers_than_are_traced_at_once(spark):
    names = [f"g{i}" for i in range(insights.REFERRERS_AT_ONCE + 2)]
    rows = [(name, "A", 1) for name in names] + [("A", "B", 1), ("B", "A", len(names))]
    referrers = spark.createDataFrame([(name,) for name in [*names, "unused"]], "source string")
    found = {(r.topic, r.source): r.share for r in insights.reader_origins(edges(spark, rows), referrers, steps=3).collect()}
    # A's readers come from outside or, as often, back from B.
    part = 1 / (2 * len(names))
    expected = {("A", name): part * 1.5 for name in names} | {("B", name): part for name in names}
    assert found == pytest.approx(expected | {("A", "unused"): 0, ("B", "unused"): 0})
