"""Decoding, quarantine and the archive on hand-made payloads."""

import json

from pyspark.sql import functions as F

from clickgraph.functions.payload import parse_payload
from clickgraph.functions.payload import encode_payload
from clickgraph.operators.clicks import decode_clicks, rejected_payloads, split_payloads
from tests.helpers import at, messages

# Payloads made up for the test, good and deliberately broken.
LINES = [
    '{"prev_title":"other-google","curr_title":"A","type":"view","timestamp":"2017-02-07 16:34:48"}',
    '{"curr_title":"A","type":"view","timestamp":"2017-02-07 16:34:49"}',
    '{"prev_title":"A","curr_title":"Caf\\u00e9","type":"view","timestamp":"2017-02-07 16:34:50","extra":1}',
    '{"prev_title":"A","curr_title":"B","type":"view","timestamp":"soon"}',
    "not json",
]

ODD = [
    None,
    "",
    "[]",
    "null",
    '{"prev_title": "A", "timestamp": "2017-02-07 16:3',
    "{'prev_title': 'A', 'timestamp': '2017-02-07 16:34:48'}",
    '{"prev_title": "A", "timestamp": 1486485288}',
    '{"prev_title": "A", "timestamp": "2017-02-31 25:61:00"}',
    '{"prev_title": "A", "timestamp": "2017-02-07T16:34:48Z"}',
    '{"prev_title": "A", "timestamp": null}',
    '{"prev_title": "A"}',
    '{"prev_title": null, "curr_title": "Other-Google ", "timestamp": "2017-02-07 16:34:48"}',
]


def test_fixture_lines(spark):
    msgs = messages(spark, [(at(48), v) for v in LINES])
    good = decode_clicks(msgs).orderBy("message_id").collect()
    assert [r.message_id for r in good] == [1, 2, 3]
    assert good[1].prev_title is None
    assert good[2].curr_title == "Café"
    bad = {r.message_id: r.reason for r in rejected_payloads(msgs).collect()}
    assert bad == {4: "bad_timestamp", 5: "not_object"}


def test_reasons_and_exact_split(spark):
    msgs = messages(spark, [(at(48), v) for v in ODD])
    good, bad = split_payloads(msgs)
    reasons = {r.message_id: r.reason for r in bad.collect()}
    assert reasons == {
        1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object",
        7: "bad_timestamp", 8: "bad_timestamp", 9: "bad_timestamp", 10: "bad_timestamp", 11: "bad_timestamp",
    }
    kept = good.collect()
    assert [r.message_id for r in kept] == [12]
    assert kept[0].prev_title is None and kept[0].curr_title == "Other-Google "
    assert good.count() + bad.count() == msgs.count()


def test_other_topics_are_ignored(spark):
    msgs = messages(spark, [(at(48), LINES[0])]).withColumn("topic", F.lit("wiki"))
    assert decode_clicks(msgs).count() == 0
    assert rejected_payloads(msgs).count() == 0


def test_encode_then_decode_gives_rows_back(spark):
    rows = [("other-google", 'Say_"Hi",_Café', "other"), (None, "Ωμέγα_(x)", "link"), ("", "O'Brien ", None)]
    df = spark.createDataFrame(rows, "prev_title string, curr_title string, type string")
    enc = df.select(encode_payload(F.col("prev_title"), F.col("curr_title"), F.col("type"), F.lit("2017-02-07 16:34:48")).alias("value"))
    values = [r.value for r in enc.collect()]
    for value, row in zip(values, rows):
        obj = json.loads(value)
        assert set(obj) == {"prev_title", "curr_title", "type", "timestamp"}
        assert (obj["prev_title"], obj["curr_title"], obj["type"]) == row
        assert obj["timestamp"] == "2017-02-07 16:34:48"
    msgs = messages(spark, [(at(48), v) for v in values])
    back = [(r.prev_title, r.curr_title, r.type) for r in decode_clicks(msgs).orderBy("message_id").collect()]
    assert back == rows


def test_only_one_strict_object_is_accepted(spark):
    good = '{"prev_title": "A", "curr_title": "B", "type": "link", "timestamp": "2017-02-07 16:34:48"}'
    # Deliberately broken payloads, made up for the test.
    broken = [
        good + " xyz",
        good + good,
        good + "," + good,
        good + ",",
        good + ",{}]",
        good + ',{"x":1}] junk',
        good + ',{"timestamp":"#end"}] junk',
        good + ',{"timestamp":"2017-02-07 16:34:48"}]',
        good + "]",
        good + "] junk",
        good + ',{"x":[1',
        good + ',{"x":"',
        "{}," + good,
        good[:-1] + ', "n": NaN}',
        good[:-1] + ', "n": -Infinity}',
        "[" + good + "]",
        good[:-1],
        "",
        "null",
        "7",
    ]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([good, f"  {good}\r\n", *broken])], "i int, value string")
    found = rows.select("i", parse_payload(F.col("value")).alias("p")).where("p IS NOT NULL").collect()
    assert [r.i for r in found] == [0, 1]
    assert found[0].p.curr_title == "B"
