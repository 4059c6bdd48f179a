"""Traffic between referrers and pages: counts, activity and heavy pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickgraph.operators.topk import top_k
from clickgraph.sources.tables import stored

CLICKS_PER_PIECE = 100_000
CLICKS_PER_PARTITION = 500_000


def pair_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (referrer, page): source, topic, count. A null title is its own group."""
    return clicks.groupBy(
        F.col("prev_title").alias("source"), F.col("curr_title").alias("topic")
    ).agg(F.count(F.lit(1)).alias("count"))


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most-clicked pairs: count descending, then source and topic ascending."""
    order = [
        F.col("count").desc(),
        F.col("source").asc_nulls_last(),
        F.col("topic").asc_nulls_last(),
    ]
    return top_k(counts, order, k).select("position", "source", "topic", "count")


def source_activity(clicks: DataFrame) -> DataFrame:
    """Click count and latest click time per referrer (null is a referrer of its own)."""
    return clicks.groupBy(F.col("prev_title").alias("source")).agg(
        F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("timestamp")
    )


def click_edges(clicks: DataFrame) -> DataFrame:
    """Weighted edges from clicks, each click weighing one; null-ended clicks are dropped."""
    return (
        clicks.where(F.col("prev_title").isNotNull() & F.col("curr_title").isNotNull())
        .groupBy("prev_title", "curr_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def heaviest_pairs(pairs: DataFrame, k: int = 1000) -> DataFrame:
    """The k dump rows with the largest n, rows not merged; ties broken by the text columns."""
    order = [
        F.col("n").desc_nulls_last(),
        F.col("prev_title").asc_nulls_last(),
        F.col("curr_title").asc_nulls_last(),
        F.col("type").asc_nulls_last(),
    ]
    return top_k(pairs, order, k).select("position", "prev_title", "curr_title", "n", "type")


def monthly_pairs(clicks: DataFrame, known: DataFrame, month: str) -> DataFrame:
    """The pair dump of a month (``yyyy-MM``): clicks per referrer, page and type.

    Clicks without a referrer, page or type are left out. Page ids come from ``known``,
    an earlier dump, by exact title; a page behind a red link has none.
    """
    # A stored table, so that Spark can split the joins for a frequent title.
    sides = known.select(F.col("prev_title").alias("title"), F.col("prev_id").alias("id"))
    sides = sides.union(known.select("curr_title", "curr_id")).where("title IS NOT NULL AND id IS NOT NULL")
    ids = stored(sides.groupBy("title").agg(F.min("id").alias("id")), "page-ids")
    counted = clicks.where(
        (F.date_format("timestamp", "yyyy-MM") == F.lit(month))
        & F.col("prev_title").isNotNull() & F.col("curr_title").isNotNull() & F.col("type").isNotNull()
    ).groupBy("prev_title", "curr_title", "type").agg(F.count("*").alias("n"))
    rows = counted.join(ids.toDF("prev_title", "prev_id"), "prev_title", "left").join(ids.toDF("curr_title", "_id"), "curr_title", "left")
    return rows.select("prev_id", F.when(F.col("type") != "redlink", F.col("_id")).alias("curr_id"), "n", "prev_title", "curr_title", "type")


def _by_period(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks and distinct pages of each hour, each day and in all, with and without the type, within ``keys``.

    ``counted`` holds clicks per hour, type and page, and all rows of a page within
    ``keys`` are in one partition, so that only the sums are shuffled.
    """
    periods = [("hour", F.col("hour")), ("day", F.date_trunc("day", "hour")), ("all", F.lit(None).cast("timestamp"))]
    levels = [
        F.struct(F.lit(name).alias("period"), F.lit(by_type).alias("by_type"), start.alias("start"), kind.alias("type"))
        for name, start in periods
        for by_type, kind in ((True, F.col("type")), (False, F.lit(None).cast("string")))
    ]
    rows = counted.select(*keys, "curr_title", "n", F.inline(F.array(*levels)))
    group = [*keys, "period", "by_type", "start", "type"]
    pages = rows.groupBy(*group, "curr_title").agg(F.sum("n").alias("n"))
    return pages.groupBy(*group).agg(F.sum("n").alias("count"), F.count("curr_title").alias("pages"))


def traffic_report(clicks: DataFrame, clicks_per_piece: int = CLICKS_PER_PIECE) -> DataFrame:
    """Clicks and distinct pages per hour, per day and in all, each also by type and by referrer.

    A referrer's clicks are counted in one partition for all its levels. One with more than
    ``clicks_per_piece`` clicks has several, each with pages of its own, whose
    counts add up. A missing type or referrer is a group of its own.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    clicks = stored(clicks.select(hour, "type", F.col("prev_title").alias("source"), "curr_title"), "hourly-clicks")
    parts = max(clicks.sparkSession.sparkContext.defaultParallelism, -(-clicks.count() // CLICKS_PER_PARTITION))

    # Few referrers have that many clicks.
    busy = clicks.groupBy(F.col("source").alias("_busy")).agg(F.ceil(F.count("*") / clicks_per_piece).alias("_pieces")).where("_pieces > 1")
    piece = F.pmod(F.xxhash64("curr_title"), F.coalesce("_pieces", F.lit(1))).alias("piece")
    dealt = clicks.join(F.broadcast(busy), F.col("source").eqNullSafe(F.col("_busy")), "left").select("source", piece, "hour", "type", "curr_title")
    dealt = dealt.repartition(parts, "source", "piece").groupBy("source", "piece", "hour", "type", "curr_title").agg(F.count("*").alias("n"))
    by_source = _by_period(dealt, ["source", "piece"]).withColumn("by_source", F.lit(True))

    hourly = clicks.groupBy("hour", "type", "curr_title").agg(F.count("*").alias("n")).repartition(parts, "curr_title")
    overall = _by_period(hourly, []).select(F.lit(None).cast("string").alias("source"), "*", F.lit(False).alias("by_source"))

    key = ["period", "by_type", "by_source", "start", "type", "source"]
    rows = by_source.drop("piece").unionByName(overall).groupBy(*key)
    return rows.agg(F.sum("count").alias("count"), F.sum("pages").alias("pages"))


def approx_top_pairs(clicks: DataFrame, k: int = 10, eps: float = 1e-4) -> DataFrame:
    """The k heaviest pairs with approximate counts, in one pass with bounded memory.

    Uses Spark's frequent-items sketch (``approx_top_k``): every task folds its
    clicks into a sketch of fixed size and the sketches merge, so no task holds
    more than the sketch whatever the skew. The sketch tracks enough items for
    an error of at most ``eps`` times the number of clicks with room to spare
    (the sketch bounds its error by 3.5 clicks in every ``tracked``). A pair is keyed by
    its two titles as a JSON array, which keeps a null title apart from text.
    """
    tracked = 1
    while tracked * eps < 8.0:
        tracked *= 2
    key = F.to_json(F.array(F.col("prev_title"), F.col("curr_title")))
    top = clicks.select(key.alias("pair")).agg(
        F.expr(f"approx_top_k(pair, {int(k)}, {tracked})").alias("items")
    )
    items = top.select(F.explode("items").alias("item")).select(
        F.from_json(F.col("item.item"), T.ArrayType(T.StringType())).alias("pair"),
        F.col("item.count").cast("long").alias("est_count"),
    )
    return items.select(
        F.col("pair")[0].alias("source"), F.col("pair")[1].alias("topic"), "est_count"
    )


def hourly_referrer_share(clicks: DataFrame) -> DataFrame:
    """Per hour of click time (UTC) and referrer: clicks and their share of the
    hour's clicks. Hour totals are summed from the stored counts and joined back, not
    windowed, so a busy hour is not gathered into one task."""
    hour = F.date_trunc("hour", F.col("timestamp")).alias("hour")
    per_source = clicks.groupBy(hour, F.col("prev_title").alias("source")).agg(F.count("*").alias("clicks"))
    per_source = stored(per_source, "hourly-clicks")
    totals = per_source.groupBy("hour").agg(F.sum("clicks").alias("_total"))
    return per_source.join(totals, "hour").select(
        "hour", "source", "clicks", (F.col("clicks") / F.col("_total")).alias("share")
    )
