"""Ties and lookups on the small graph expanded to single clicks."""

from pyspark.sql import functions as F

from clickgraph.operators import serving, traffic
from tests.helpers import SMALL_GRAPH, single_clicks


def counts(spark):
    clicks = spark.createDataFrame(single_clicks(SMALL_GRAPH), "prev_title string, curr_title string")
    return traffic.pair_counts(clicks)


def referrers(spark):
    names = ["google", "wikipedia", "bing", "yahoo", "twitter", "facebook"]
    rows = [(f"other-{n}", n, True) for n in names] + [("other-other", "other", False)]
    return spark.createDataFrame(rows, "source string, short_name string, on_dashboard boolean")


def key(spark, text):
    return spark.createDataFrame([(text,)], "key string")


def test_top_pairs_breaks_ties_by_source(spark):
    got = [(r.source, r.topic, r["count"]) for r in traffic.top_pairs(counts(spark), k=3).orderBy("position").collect()]
    assert got == [("B", "C", 3), ("other-google", "A", 3), ("other-bing", "A", 2)]


def test_top_topics_for_a_referrer(spark):
    typed = spark.createDataFrame([("google",)], "typed_key string")
    k = serving.referrer_key(typed, referrers(spark)).select(F.col("lookup_key").alias("key"))
    got = [(r.source, r.topic, r["count"]) for r in serving.top_topics(counts(spark), k).orderBy("position").collect()]
    assert got == [("other-google", "A", 3), ("other-google", "B", 1)]


def test_a_page_can_be_looked_up_as_a_source(spark):
    typed = spark.createDataFrame([("A",)], "typed_key string")
    k = serving.referrer_key(typed, referrers(spark)).select(F.col("lookup_key").alias("key"))
    got = [(r.source, r.topic, r["count"]) for r in serving.top_topics(counts(spark), k).orderBy("position").collect()]
    assert got == [("A", "B", 1), ("A", "C", 1)]


def test_top_sources_for_a_page(spark):
    got = [(r.source, r.topic, r["count"]) for r in serving.top_sources(counts(spark), key(spark, "A")).orderBy("position").collect()]
    assert got == [("other-google", "A", 3), ("other-bing", "A", 2), ("B", "A", 1)]


def test_topic_keys_are_case_sensitive(spark):
    assert serving.top_sources(counts(spark), key(spark, "a")).count() == 0


def test_reference_store_collapses_ties(spark):
    rows = serving.reference_pair_store(counts(spark)).collect()
    assert len(rows) == 6
    a_rows = [r for r in rows if r.source == "A"]
    assert len(a_rows) == 1 and a_rows[0].topic in {"B", "C"}


def test_referrer_key_rule(spark):
    typed = spark.createDataFrame([(1, "google"), (2, "Google"), (3, " google"), (4, None), (5, "other"), (6, "A")],
                                  "request_id long, typed_key string")
    got = {r.request_id: r.lookup_key for r in serving.referrer_key(typed, referrers(spark)).collect()}
    assert got == {1: "other-google", 2: "Google", 3: " google", 4: None, 5: "other", 6: "A"}


def test_per_key_answers_equal_single_lookups(spark):
    c = counts(spark)
    per_source = serving.top_topics_per_source(c, k=10)
    for source in ["A", "B", "other-google", "other-bing"]:
        one = serving.top_topics(c, key(spark, source)).select("position", "topic", "count").collect()
        many = per_source.where(F.col("source") == source).select("position", "topic", "count").orderBy("position").collect()
        assert [tuple(r) for r in one] == [tuple(r) for r in many]


def test_rank_lookups_read_dates_strictly(spark):
    history = spark.createDataFrame(
        [("A", 2.0, "2017-02-08"), ("B", 1.0, "2017-02-08"), ("C", 0.15, "2017-02-08"), ("D", 0.15, "2017-02-08")],
        "topic string, rank double, date string",
    ).withColumn("date", F.to_date("date"))
    got = [(r.topic, r.position) for r in serving.top_ranked(history, "2017-02-08", k=3).collect()]
    assert sorted(got, key=lambda x: x[1]) == [("A", 1), ("B", 2), ("C", 3)]
    for bad in ["2017-2-8", "08/02/2017", "today", "2017-02-30", " 2017-02-08", ""]:
        assert serving.top_ranked(history, bad).count() == 0
    collapsed = serving.reference_rank_store(history).collect()
    assert len(collapsed) == 3
