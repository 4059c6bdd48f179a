"""Streaming jobs on staged micro-batches: counts, watermarks and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickgraph.operators import serving
from clickgraph.operators.clicks import decode_clicks
from clickgraph.operators.traffic import source_activity
from clickgraph.sources.tables import stream_messages
from clickgraph.streaming import archive, epochs, live, totals, windowed
from clickgraph.streaming.runner import drain
from tests.helpers import at, messages, payload, stage_batches

G, B = "other-google", "other-bing"


def batch(spark, arrival_second, clicks, first_id):
    arrival = dt.datetime(2017, 2, 7, 16, 35, arrival_second)
    return messages(spark, [(arrival, payload(src, "A", at(sec).strftime("%Y-%m-%d %H:%M:%S"), "other")) for src, sec in clicks], first_id)


def three_batches(spark):
    return [
        batch(spark, 0, [(G, 48), (G, 48), (B, 48)], 1),
        batch(spark, 1, [(G, 48), (G, 48), (B, 49)], 4),
        batch(spark, 2, [(G, 49), (G, 50), (B, 40)], 7),
    ]


@pytest.fixture()
def staged(spark, tmp_path):
    folder = str(tmp_path / "topic")
    stage_batches(spark, folder, three_batches(spark))
    return folder


@pytest.fixture()
def staged_once(spark, tmp_path):
    folder = str(tmp_path / "topic_once")
    batches = three_batches(spark)
    stage_batches(spark, folder, [batches[0].unionByName(batches[1]).unionByName(batches[2])])
    return folder


def run_live(spark, folder, base):
    q = live.start_live_counts(stream_messages(spark, folder, 1), f"{base}/t", f"{base}/q", f"{base}/c", every=None)
    drain(q)
    return live.read_live_counts(spark, f"{base}/t")


def test_live_counts_per_batch(spark, staged, tmp_path):
    rows = run_live(spark, staged, str(tmp_path / "live"))
    got = sorted((r.source, r["count"], r.timestamp.second) for r in rows.collect())
    assert got == sorted([(G, 2, 48), (B, 1, 48), (G, 2, 48), (B, 1, 49), (G, 2, 50), (B, 1, 40)])
    latest = {r.source: (r["count"], r.timestamp.second) for r in serving.latest_activity(rows).collect()}
    assert latest == {G: (2, 50), B: (1, 49)}


def test_live_counts_do_not_depend_on_the_cut(spark, staged, staged_once, tmp_path):
    a = run_live(spark, staged, str(tmp_path / "a")).collect()
    b = run_live(spark, staged_once, str(tmp_path / "b")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_restart_processes_nothing_new(spark, staged, tmp_path):
    base = str(tmp_path / "live")
    first = sorted(map(tuple, run_live(spark, staged, base).collect()))
    q = live.start_live_counts(stream_messages(spark, staged, 1), f"{base}/t", f"{base}/q", f"{base}/c", every=None)
    drain(q)
    assert q.lastProgress is None or q.lastProgress["numInputRows"] == 0
    assert sorted(map(tuple, live.read_live_counts(spark, f"{base}/t").collect())) == first


def run_windowed(spark, folder, base, width=1, delay=5):
    q = windowed.start_windowed_counts(stream_messages(spark, folder, 1), base, f"{base}/c", width, delay, every=None)
    drain(q)
    return base


@pytest.mark.parametrize("which", ["staged", "staged_once"])
def test_windowed_counts(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    base = run_windowed(spark, folder, str(tmp_path / "w"))
    counts = windowed.read_window_counts(spark, windowed.WindowedTables(base).counts)
    got = sorted((r.source, r.window_start.second, r["count"]) for r in counts.collect())
    assert got == sorted([(G, 48, 4), (G, 49, 1), (G, 50, 1), (B, 48, 1), (B, 49, 1)])
    late = windowed.read_late_clicks(spark, base).collect()
    assert [(r.source, r.timestamp.second, r.watermark.second) for r in late] == [(B, 40, 44)]
    assert windowed.read_closed_windows(spark, base).count() == 0


def test_closed_windows_are_emitted_once(spark, tmp_path):
    folder = str(tmp_path / "topic")
    batches = three_batches(spark) + [batch(spark, 3, [(G, 59)], 10), batch(spark, 4, [(B, 59)], 11)]
    stage_batches(spark, folder, batches)
    base = run_windowed(spark, folder, str(tmp_path / "w"))
    closed = sorted((r.source, r.window_start.second, r["count"]) for r in windowed.read_closed_windows(spark, base).collect())
    assert closed == sorted([(G, 48, 4), (G, 49, 1), (G, 50, 1), (B, 48, 1), (B, 49, 1)])


def test_batch_form_matches_stream(spark, staged, tmp_path):
    msgs = spark.read.parquet(f"{staged}/click_messages*.parquet")
    clicks = decode_clicks(msgs, keep=["arrival_ts"])
    direct = sorted(map(tuple, windowed.windowed_counts(clicks, 1, 5).collect()))
    base = run_windowed(spark, staged, str(tmp_path / "w"))
    streamed = sorted(map(tuple, windowed.read_window_counts(spark, windowed.WindowedTables(base).counts).collect()))
    assert direct == streamed


def test_running_totals_survive_restart(spark, tmp_path):
    folder = str(tmp_path / "topic")
    batches = three_batches(spark)
    base = str(tmp_path / "totals")
    stage_batches(spark, folder, batches[:2])
    drain(totals.start_running_totals(stream_messages(spark, folder, 1), f"{base}/t", f"{base}/c", every=None))
    # The third batch lands in the same folder after the restart point.
    batches[2].coalesce(1).write.parquet(f"{folder}/click_messages_9999.parquet")
    drain(totals.start_running_totals(stream_messages(spark, folder, 1), f"{base}/t", f"{base}/c", every=None))
    got = {r.source: (r["count"], r.timestamp.second) for r in totals.read_running_totals(spark, f"{base}/t").collect()}
    all_msgs = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = {r.source: (r["count"], r.timestamp.second) for r in source_activity(decode_clicks(all_msgs)).collect()}
    assert got == want == {G: (6, 50), B: (3, 49)}


def test_archive_keeps_every_line_once_across_restarts(spark, tmp_path):
    folder = str(tmp_path / "topic")
    batches = three_batches(spark)
    bad = messages(spark, [(dt.datetime(2017, 2, 7, 17, 0, 0), "not json"), (dt.datetime(2017, 2, 7, 17, 0, 1), None)], 50)
    stage_batches(spark, folder, batches[:2])
    out, cp = str(tmp_path / "archive"), str(tmp_path / "archive_cp")
    drain(archive.start_archive(stream_messages(spark, folder, 1), out, cp, every=None))
    batches[2].unionByName(bad).coalesce(1).write.parquet(f"{folder}/click_messages_9999.parquet")
    drain(archive.start_archive(stream_messages(spark, folder, 1), out, cp, every=None))
    drain(archive.start_archive(stream_messages(spark, folder, 1), out, cp, every=None))
    got = sorted((r.value, r.hour) for r in archive.read_archive(spark, out).collect())
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2]).unionByName(bad)
    want = sorted((r.value, r.arrival_ts.strftime("%Y%m%d%H")) for r in everything.where(F.col("value").isNotNull()).collect())
    assert got == want
    scanned = archive.scan_archive(spark, archive.archive_pattern(out)).count()
    assert scanned == 9


def test_rolled_files_hold_whole_thousands(spark):
    assert archive.lines_per_file(150.0) == 134_000
    assert archive.lines_per_file(25_000.0) == 1_000
    assert archive.lines_per_file(20_000.0) == 2_000
    assert archive.lines_per_file(0.0) == 1_000
    n = archive.lines_per_file(150.0)
    assert n * 150.0 > 20_000_000 and (n - 1000) * 150.0 <= 20_000_000


def test_processing_batches_count_every_click(spark, staged, tmp_path):
    base = str(tmp_path / "pb")
    q = live.start_processing_batches(stream_messages(spark, staged, 1), f"{base}/t", f"{base}/c", every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = live.read_processing_batches(spark, f"{base}/t").collect()
    assert sum(r["count"] for r in rows) == 9
    assert {r.source for r in rows} == {G, B}


def test_previous_epoch_state(spark, tmp_path):
    path = str(tmp_path / "state")
    schema = T.StructType([T.StructField("max_click", T.TimestampType())])
    epochs.create_table(spark, path, schema)
    for epoch, second in [(0, 10), (2, 20)]:
        epochs.write_epoch(spark.createDataFrame([(at(second),)], schema), path, epoch)
    assert epochs.previous_epoch(spark, path, schema, 0) is None
    assert epochs.previous_epoch(spark, path, schema, 1).first()["max_click"] == at(10)
    assert epochs.previous_epoch(spark, path, schema, 3).first()["max_click"] == at(20)
    assert epochs.previous_epoch(spark, path, schema, 5).first()["max_click"] == at(20)


def test_window_count_compaction(spark, staged, tmp_path):
    base = run_windowed(spark, staged, str(tmp_path / "w"))
    table = windowed.WindowedTables(base).counts
    target = str(tmp_path / "by_day")
    for running in (True, False, False):
        windowed.compact_window_counts(spark, table, target, running)
    back = windowed.read_window_days(spark, target).select("source", "window_start", "count", "day").collect()
    want = windowed.read_window_counts(spark, table).collect()
    assert sorted((r.source, r.window_start, r["count"]) for r in back) == sorted(map(tuple, want))
    assert {r.day for r in back} == {dt.date(2017, 2, 7)}


def test_quarantine_compaction(spark, tmp_path):
    folder = str(tmp_path / "topic")
    # Broken payloads made up for the test.
    bad = messages(spark, [(dt.datetime(2017, 2, 7, 17, 0, 0), "not json"), (dt.datetime(2017, 2, 8, 1, 0, 0), "[]")], 50)
    stage_batches(spark, folder, three_batches(spark) + [bad])
    base = str(tmp_path / "live")
    run_live(spark, folder, base)
    target = str(tmp_path / "q_by_day")
    for _ in range(2):
        live.compact_quarantine(spark, f"{base}/q", target, running=False)
    rows = live.read_quarantine_days(spark, target).collect()
    assert sorted((r.message_id, str(r.day)) for r in rows) == [(50, "2017-02-07"), (51, "2017-02-08")]


def test_a_micro_batch_may_end_inside_an_arrival_second(spark, tmp_path):
    # Both clicks arrive in one second, so neither counts as earlier than the other.
    halves = [batch(spark, 5, [(G, 58)], 1), batch(spark, 5, [(B, 48)], 2), batch(spark, 9, [(G, 59)], 3)]
    found = []
    for name, cut in (("cut", halves), ("whole", [halves[0].unionByName(halves[1]), halves[2]])):
        stage_batches(spark, str(tmp_path / name), cut)
        base = run_windowed(spark, str(tmp_path / name), str(tmp_path / f"{name}-out"))
        counts = windowed.read_window_counts(spark, windowed.WindowedTables(base).counts).collect()
        closed = windowed.read_closed_windows(spark, base, ended=(1, 5)).collect()
        assert windowed.read_late_clicks(spark, base).count() == 0
        found.append((sorted(map(tuple, counts)), sorted(map(tuple, closed))))
    assert found[0] == found[1]
    assert [row[0] for row in found[0][0]] == [B, G, G]
    assert [row[0] for row in found[0][1]] == [B]


def test_archive_keeps_line_breaks_and_forgets_a_failed_micro_batch(spark, tmp_path):
    good = payload(G, "A", "2017-02-07 16:34:48")
    # Payloads with odd breaks and marks, made up for the test.
    values = [good.replace(", ", ",\r\n"), good.replace(", ", ",\r"), good, good, "\n", "", "\x1en \x1er \x1e\n", "a\\nb"]
    folder, out = str(tmp_path / "topic"), str(tmp_path / "archive")
    arrival = dt.datetime(2017, 2, 7, 16, 35)
    stage_batches(spark, folder, [messages(spark, [(arrival, value) for value in values])])
    # The same micro-batch runs again when its checkpoint was lost after the write.
    for checkpoint in ("first", "again"):
        drain(archive.start_archive(stream_messages(spark, folder, 1), out, str(tmp_path / checkpoint), every=None))
    assert sorted(row.value for row in archive.read_archive(spark, out).collect()) == sorted(values)
    assert archive.scan_archive(spark, archive.archive_pattern(out)).count() == 4


def test_archived_text_takes_little_room(spark, tmp_path):
    folder, out = str(tmp_path / "topic"), tmp_path / "archive"
    value = payload(G, "A", "2017-02-07 16:34:48")
    stage_batches(spark, folder, [messages(spark, [(dt.datetime(2017, 2, 7, 16, 35), value)] * 500)])
    drain(archive.start_archive(stream_messages(spark, folder, 1), str(out), str(tmp_path / "checkpoint"), every=None))
    assert archive.read_archive(spark, str(out)).count() == 500
    assert sum(file.stat().st_size for file in out.rglob("part-*")) < 500 * len(value) / 5


def test_compacted_days_change_in_one_step(spark, staged, tmp_path):
    base = str(tmp_path / "live")
    series = sorted(map(tuple, run_live(spark, staged, base).select("batch_time", "source", "count").collect()))
    for _ in range(2):
        live.compact_live_counts(spark, f"{base}/t", f"{base}/days", running=False)
    # A version that is written but not listed, as a crash leaves it.
    spark.read.parquet(f"{base}/days/days/version=2").write.partitionBy("day").parquet(f"{base}/days/days/version=3")
    assert sorted(map(tuple, live.read_live_days(spark, f"{base}/days").select("batch_time", "source", "count").collect())) == series


def test_readers_open_folded_days_and_only_newer_micro_batches(spark, tmp_path):
    # Micro-batches 8 to 12: two referrers, one of them cut inside an arrival second, over two days.
    table, folded = str(tmp_path / "t"), str(tmp_path / "folded")
    day1, day2 = dt.datetime(2017, 2, 7, 23, 59, 59), dt.datetime(2017, 2, 8)
    parts = {8: [(day1, G, 1, day1)], 9: [(day1, G, 2, day2), (day1, B, 1, day1)], 10: [], 11: [(day2, G, 5, day2)], 12: [(day2, G, 7, day1), (day2, None, 1, day2)]}
    epochs.create_table(spark, table, live.LIVE_SCHEMA)
    for number, rows in parts.items():
        epochs.write_epoch(spark.createDataFrame(rows, live.LIVE_SCHEMA), table, number)
        live.compact_live_counts(spark, table, folded)
        whole, cheap = live.read_live_counts(spark, table), live.read_live_counts(spark, table, folded)
        assert sorted(map(str, whole.collect())) == sorted(map(str, cheap.collect()))
    opened = {name.split("epoch=")[1].split("/")[0] for name in cheap.inputFiles() if "epoch=" in name}
    assert opened == {"11", "12"}
    live.compact_live_counts(spark, table, folded, running=False)
    assert {(str(r.day), r.source, r["count"]) for r in live.read_live_days(spark, folded).collect()} == {
        ("2017-02-07", G, 3), ("2017-02-07", B, 1), ("2017-02-08", G, 12), ("2017-02-08", None, 1)
    }


def test_running_totals_are_folded(spark, tmp_path):
    table, folded = str(tmp_path / "t"), str(tmp_path / "folded")
    epochs.create_table(spark, table, totals.TOTALS_SCHEMA)
    for number, rows in enumerate([[(G, 1, at(5)), (None, 1, at(1))], [(G, 3, at(5))], [(B, 2, at(7)), (G, 4, at(9))]]):
        epochs.write_epoch(spark.createDataFrame(rows, totals.TOTALS_SCHEMA), table, number)
        totals.compact_running_totals(spark, table, folded)
    want = {(G, 4, 9), (B, 2, 7), (None, 1, 1)}
    for where in (None, folded):
        assert {(r.source, r["count"], r.timestamp.second) for r in totals.read_running_totals(spark, table, where).collect()} == want


def test_only_rejected_messages_keep_their_text(spark):
    # The second payload is broken on purpose.
    rows = [(at(1), payload("A", "B", "2017-02-07 16:34:00")), (at(2), "not json")]
    judged = live.judge_payloads(messages(spark, rows)).orderBy("arrival_ts").collect()
    assert [(r.prev_title, r.message_id, r.value, r.reason) for r in judged] == [("A", None, None, None), (None, 2, "not json", "not_object")]


def test_archive_keeps_no_messages_in_memory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda *a: pytest.fail("the lines were cached"))
    topic, out = str(tmp_path / "topic"), str(tmp_path / "archive")
    stage_batches(spark, topic, [messages(spark, [(at(1), payload("A", "B", "2017-02-07 16:34:00"))])])
    drain(archive.start_rolling_archive(stream_messages(spark, topic), out, str(tmp_path / "cp"), every=None))
    assert archive.read_archive(spark, out).count() == 1
