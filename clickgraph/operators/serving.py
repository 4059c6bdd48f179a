"""Lookups the dashboard serves, answered for one key or for every key at once.

Per-key answers use :func:`clickgraph.operators.topk.top_k_per_key`, so the
hot referrer is cut to k rows on the map side before any shuffle. Logged
lookups join to those answers; the join key is the typed key after the page's
own rule, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.functions.keys import prefixed, strict_date
from clickgraph.functions.timefmt import epoch_ms, http_date
from clickgraph.operators.topk import top_k, top_k_per_key
from clickgraph.sources.tables import stored

# Orders of the stored layouts: by source, count descending then topic; by
# topic, count descending then source; ranks by 6-decimal rank then topic;
# live points newest first, larger count first. Functions, because a Column
# needs a running session.
def by_source_order():
    return [F.col("count").desc(), F.col("topic").asc_nulls_last()]


def by_topic_order():
    return [F.col("count").desc(), F.col("source").asc_nulls_last()]


def rank_order():
    return [F.round("rank", 6).desc(), F.col("topic").asc_nulls_last()]


def newest_first():
    return [F.col("timestamp").desc(), F.col("count").desc(), F.col("batch_time").desc()]


def oldest_first():
    return [F.col("timestamp").asc(), F.col("count").asc(), F.col("batch_time").asc()]


# ---- referrer names -------------------------------------------------------

def referrer_key(requests: DataFrame, referrers: DataFrame, key_col: str = "typed_key") -> DataFrame:
    """Add ``lookup_key``: ``other-`` + the typed key when it is exactly one of
    the dashboard's short names; any other key passes through, null stays null.

    ``referrers`` is the small referrer dimension; the planner broadcasts it by
    its measured size.
    """
    names = referrers.where(F.col("on_dashboard")).select(F.col("short_name").alias("_name")).distinct()
    joined = requests.join(names, requests[key_col] == names["_name"], "left")
    return joined.withColumn(
        "lookup_key", F.when(F.col("_name").isNotNull(), prefixed(F.col(key_col))).otherwise(F.col(key_col))
    ).drop("_name")


# ---- pair stores ------------------------------------------------------------

def top_topics(counts: DataFrame, source_key: DataFrame, k: int = 10) -> DataFrame:
    """Pages one referrer sends most clicks to. ``source_key`` holds one ``key`` row."""
    rows = counts.join(F.broadcast(source_key), counts["source"] == source_key["key"]).drop("key")
    return top_k(rows, by_source_order(), k).select("position", "source", "count", "topic")


def top_sources(counts: DataFrame, topic_key: DataFrame, k: int = 10) -> DataFrame:
    """Referrers that send one page most clicks. ``topic_key`` holds one ``key`` row."""
    rows = counts.join(F.broadcast(topic_key), counts["topic"] == topic_key["key"]).drop("key")
    return top_k(rows, by_topic_order(), k).select("position", "source", "count", "topic")


def busiest_topic(counts: DataFrame) -> DataFrame:
    """One row: the topic with the most clicks in total (ties: smallest title)."""
    totals = counts.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.sum("count").alias("_total"))
    return totals.orderBy(F.col("_total").desc(), F.col("topic").asc()).limit(1).select(F.col("topic").alias("key"))


def top_topics_per_source(counts: DataFrame, k: int = 10) -> DataFrame:
    rows = counts.where(F.col("source").isNotNull())
    return top_k_per_key(rows, ["source"], by_source_order(), k).select("source", "position", "topic", "count")


def top_sources_per_topic(counts: DataFrame, k: int = 10) -> DataFrame:
    rows = counts.where(F.col("topic").isNotNull())
    return top_k_per_key(rows, ["topic"], by_topic_order(), k).select("topic", "position", "source", "count")


def reference_pair_store(counts: DataFrame) -> DataFrame:
    """The by-source store as a store keyed by (source, count) keeps it: pairs
    with equal counts under one source overwrite each other, one topic survives."""
    rows = counts.where(F.col("source").isNotNull())
    return rows.groupBy("source", "count").agg(F.min("topic").alias("topic"))


# ---- rank history ---------------------------------------------------------

def top_ranked(history: DataFrame, date_text, k: int = 10) -> DataFrame:
    """A day's k highest ranks; text that is not a real yyyy-MM-dd date gives no rows."""
    day = strict_date(F.lit(date_text))
    rows = history.where(F.col("date") == day)
    return top_k(rows, rank_order(), k).select("position", "date", "rank", "topic")


def top_ranked_per_date(history: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_key(history, ["date"], rank_order(), k).select("date", "position", "rank", "topic")


def reference_rank_store(history: DataFrame) -> DataFrame:
    """The rank store keyed by (date, rank): equal 6-decimal ranks on a date collapse."""
    rounded = history.withColumn("rank", F.round("rank", 6))
    return rounded.groupBy("date", "rank").agg(F.min("topic").alias("topic"))


# ---- live series ------------------------------------------------------------

def latest_activity(series: DataFrame) -> DataFrame:
    """Each referrer's newest point; at equal times the larger count wins."""
    rows = series.where(F.col("source").isNotNull())
    newest = rows.groupBy("source").agg(F.max(F.struct("timestamp", "count")).alias("_p"))
    return newest.select("source", F.col("_p.count").alias("count"), F.col("_p.timestamp").alias("timestamp"))


def recent_activity(series: DataFrame, key: str, k: int = 100) -> DataFrame:
    """One referrer's newest k points, newest first."""
    rows = series.where(F.col("source") == F.lit(key))
    return top_k(rows, newest_first(), k).select("position", "source", "count", "timestamp")


def recent_per_source(series: DataFrame, k: int = 100) -> DataFrame:
    rows = series.where(F.col("source").isNotNull())
    return top_k_per_key(rows, ["source"], newest_first(), k)


def trailing_range(series: DataFrame, span_seconds: int | None = 20 * 60) -> DataFrame:
    """Each referrer's points at or after its own newest point minus ``span_seconds``
    (None keeps everything). The newest point comes from an aggregate joined
    back, so a busy referrer is not gathered into one window partition."""
    rows = series.where(F.col("source").isNotNull())
    if span_seconds is None:
        return rows.select("batch_time", "source", "count", "timestamp")
    newest = rows.groupBy("source").agg(F.max("timestamp").alias("_newest"))
    start = F.col("_newest") - F.expr(f"INTERVAL '{int(span_seconds)}' SECOND")
    return rows.join(newest, "source").where(F.col("timestamp") >= start).select(
        "batch_time", "source", "count", "timestamp"
    )


def dashboard_sources(referrers: DataFrame) -> DataFrame:
    return referrers.where(F.col("on_dashboard")).select("source").distinct()


def series_points(series: DataFrame, sources: DataFrame, k: int = 100) -> DataFrame:
    """Chart points: each source's newest k points, oldest first, in epoch ms."""
    recent = recent_per_source(series.join(sources, "source", "left_semi"), k)
    ordered = top_k_per_key(recent.drop("position"), ["source"], oldest_first(), k)
    return ordered.select("source", "position", epoch_ms(F.col("timestamp")).alias("epoch_ms"), "count")


def _point(prefix_cols: list) -> list:
    return prefix_cols + [
        F.col("source"),
        F.col("count"),
        http_date(F.col("timestamp")).alias("time"),
    ]


def series_json(series: DataFrame, sources: DataFrame, k: int = 100) -> DataFrame:
    """One JSON document per source: {"records": [{source, count, time}, ...]} newest first."""
    recent = recent_per_source(series.join(sources, "source", "left_semi"), k)
    points = recent.select("source", F.struct(*_point([F.col("position")])).alias("_p"))
    grouped = points.groupBy("source").agg(F.sort_array(F.collect_list("_p")).alias("_ps"))
    records = F.transform("_ps", lambda p: F.struct(p["source"].alias("source"), p["count"].alias("count"), p["time"].alias("time")))
    return grouped.select("source", F.to_json(F.struct(records.alias("records"))).alias("json"))


def latest_json(series: DataFrame, sources: DataFrame) -> DataFrame:
    """One JSON document per source: {"record": [{source, count, time}]} of its newest point."""
    latest = latest_activity(series.join(sources, "source", "left_semi"))
    record = F.array(F.struct(*_point([])))
    return latest.select("source", F.to_json(F.struct(record.alias("record"))).alias("json"))


def reference_live_store(series: DataFrame) -> DataFrame:
    """The live store keyed by (source, time, count): equal points collapse."""
    return series.where(F.col("source").isNotNull()).select("source", "timestamp", "count").distinct()


# ---- logged lookups ---------------------------------------------------------
# Many requests ask for the same few keys. Answers are worked out once per asked
# key and stored, so that Spark can split the join with the requests for a key.

def _asked(rows: DataFrame, column: str, requests: DataFrame, key: str) -> DataFrame:
    """Rows whose key somebody asked for."""
    return rows.join(requests.select(F.col(key).alias(column)).distinct(), column, "left_semi")


def answer_source_lookups(requests: DataFrame, referrers: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    keyed = referrer_key(requests.where(F.col("kind") == "source"), referrers)
    answers = stored(top_topics_per_source(_asked(counts, "source", keyed, "lookup_key"), k), "answers")
    joined = keyed.join(answers, keyed["lookup_key"] == answers["source"])
    return joined.select("request_id", "position", "source", "topic", "count")


def answer_topic_lookups(requests: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    asked = requests.where(F.col("kind") == "topic")
    answers = stored(top_sources_per_topic(_asked(counts, "topic", asked, "typed_key"), k), "answers")
    joined = asked.join(answers, asked["typed_key"] == answers["topic"])
    return joined.select("request_id", "position", "source", "topic", "count")


def answer_date_lookups(requests: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    asked = requests.where(F.col("kind") == "date").withColumn("_day", strict_date(F.col("typed_key")))
    answers = stored(top_ranked_per_date(history, k), "answers")
    joined = asked.join(answers, asked["_day"] == answers["date"])
    return joined.select("request_id", "position", "date", "rank", "topic")


def answer_history_lookups(requests: DataFrame, series: DataFrame, k: int = 100) -> DataFrame:
    asked = requests.where(F.col("kind") == "history").withColumn("_key", prefixed(F.col("typed_key")))
    answers = stored(recent_per_source(_asked(series, "source", asked, "_key"), k), "answers")
    joined = asked.join(answers, asked["_key"] == answers["source"])
    return joined.select("request_id", "position", "source", "count", "timestamp")


def answer_latest_lookups(requests: DataFrame, series: DataFrame) -> DataFrame:
    asked = requests.where(F.col("kind") == "latest").withColumn("_key", prefixed(F.col("typed_key")))
    answers = stored(latest_activity(_asked(series, "source", asked, "_key")), "answers")
    joined = asked.join(answers, asked["_key"] == answers["source"])
    return joined.select("request_id", "source", "count", "timestamp")


# ---- suggestions for lookups without an answer ----------------------------

def _plain(text):
    """Text as a reader would call it the same: no case, underscores or outer spaces."""
    return F.lower(F.trim(F.translate(text, "_", " ")))


def suggest_names(requests: DataFrame, referrers: DataFrame, counts: DataFrame) -> DataFrame:
    """For each source or topic lookup that finds nothing, the stored name most likely meant.

    That is the most-clicked name that differs only in case, underscores and outer
    spaces, equal ones by the first name; a referrer also goes by its short name.
    """
    def totals(kind: str) -> DataFrame:
        named = counts.where(F.col(kind).isNotNull()).groupBy(F.col(kind).alias("name"))
        return named.agg(F.sum("count").cast("long").alias("clicks")).withColumn("kind", F.lit(kind))

    names = stored(totals("source").union(totals("topic")), "names")
    asked = referrer_key(requests.where("kind IN ('source', 'topic') AND typed_key IS NOT NULL"), referrers)
    asked = asked.withColumn("name", F.when(F.col("kind") == "source", F.col("lookup_key")).otherwise(F.col("typed_key")))
    unanswered = asked.join(names, ["kind", "name"], "left_anti")
    short = referrers.where("short_name IS NOT NULL").select(F.lit("source").alias("kind"), F.col("source").alias("name"), "short_name")
    called = names.select("*", _plain(F.col("name")).alias("plain"))
    called = called.union(names.join(short, ["kind", "name"]).select("name", "clicks", "kind", _plain(F.col("short_name"))))
    first = F.min_by(F.struct("name", "clicks"), F.struct(-F.col("clicks"), F.col("name"))).alias("meant")
    best = stored(called.groupBy("kind", "plain").agg(first), "suggestions")
    rows = unanswered.withColumn("plain", _plain(F.col("typed_key"))).join(best, ["kind", "plain"], "left")
    return rows.select("request_id", "kind", "typed_key", F.col("meant.name").alias("suggestion"), F.col("meant.clicks").alias("count"))
