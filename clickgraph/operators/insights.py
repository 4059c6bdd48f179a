"""Questions an editor or operator of the site asks of its clicks and ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.functions.keys import distinct_keys
from clickgraph.operators.pagerank import EDGES_PER_PIECE, PIECE, PIECES, dealt_edges, each_piece
from clickgraph.operators.topk import top_k_per_key
from clickgraph.sources.tables import stored

HOUR_SECONDS = 3600
#: Referrers whose shares are traced together; each adds a column to the pages.
REFERRERS_AT_ONCE = 16


def rank_movers(history: DataFrame, k: int = 10) -> DataFrame:
    """The k pages that rose most and the k that fell most since the date before.

    Each date of the rank history is compared with the nearest earlier one in it.
    Pages kept on one of the two dates only have no known change and are left out,
    as are changes that round to 0 at six decimals.
    """
    # One row per date.
    dates = history.select("date").distinct()
    dates = dates.withColumn("previous_date", F.lag("date").over(Window.orderBy("date")))
    before = history.select(F.col("date").alias("previous_date"), "topic", F.col("rank").alias("previous_rank"))
    both = history.select("date", "topic", "rank").join(F.broadcast(dates), "date").join(before, ["previous_date", "topic"])
    change = both.withColumn("change", F.col("rank") - F.col("previous_rank")).withColumn("_size", F.round(F.abs("change"), 6))
    moved = change.where("_size > 0").withColumn("direction", F.when(F.col("change") > 0, "rose").otherwise("fell"))
    top = top_k_per_key(moved, ["date", "direction"], [F.col("_size").desc(), F.col("topic").asc()], k)
    return top.select("date", "previous_date", "direction", "position", "topic", "previous_rank", "rank", "change")


def referrer_reach(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct pages each referrer sends clicks to per UTC day, exact and estimated.

    The estimate comes from a sketch that grows with its pages to at most 2 to the power of
    ``precision`` cells, a standard error of 0.8%, as most referrers reach few pages. A missing
    referrer is one of its own; a missing page is not counted.
    """
    key = ["source", "date"]
    sent = clicks.select(F.col("prev_title").alias("source"), F.to_date("timestamp").alias("date"), "curr_title")
    pairs = stored(sent.distinct(), "daily-pairs")
    exact = pairs.groupBy(*key).agg(F.count("curr_title").alias("pages"), F.lit(None).cast("long").alias("approx_pages"))
    estimate = pairs.groupBy(*key).agg(F.lit(None).cast("long").alias("pages"), F.hll_sketch_estimate(F.hll_sketch_agg("curr_title", precision)).alias("approx_pages"))
    # Grouping, unlike a join, also matches the missing referrer with itself.
    return exact.union(estimate).groupBy(*key).agg(F.max("pages").alias("pages"), F.max("approx_pages").alias("approx_pages"))


def reach_sketches(clicks: DataFrame, precision: int = 12) -> DataFrame:
    """The distinct pages each referrer sends clicks to per UTC hour, as sketches: source, hour, pages.

    A sketch has a fixed size, 2 to the power of ``precision`` small cells, however many
    pages it saw. So hours can be stored once and merged for any range of time.
    A missing referrer is one of its own; a missing page is not counted.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    return clicks.groupBy(F.col("prev_title").alias("source"), hour).agg(F.hll_sketch_agg("curr_title", precision).alias("pages"))


def trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Distinct pages each referrer reached in the last ``days`` days, up to each day with clicks.

    ``sketches`` come from :func:`reach_sketches`. They are merged per day first, so at
    most ``days`` of them meet for each row: source, date, approx_pages.
    """
    daily = sketches.groupBy("source", F.to_date("hour").alias("day")).agg(F.hll_union_agg("pages").alias("pages"))
    daily = stored(daily, "daily-reach")
    # Each day's sketch counts for that day and the following ones.
    counted = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("date")
    spread = daily.select("source", counted, "pages", "day").groupBy("source", "date")
    merged = spread.agg(F.hll_union_agg("pages").alias("pages"), F.max("day").alias("_last")).where("date = _last")
    return merged.select("source", "date", F.hll_sketch_estimate("pages").alias("approx_pages"))


def page_forecast(clicks: DataFrame, cutoff: dt.datetime, hours: int = 12) -> DataFrame:
    """Clicks expected on each page in each of the ``hours`` hours from ``cutoff`` (UTC) on.

    A page is expected to keep its share of the site's clicks, in which a day counts
    half as much as the next one, and the site to be as busy as at the same time a day
    before. One page's clicks in one hour are mostly chance, so they aren't used alone.
    Only clicks before ``cutoff`` count; those without a page are left out.
    """
    start = F.lit(cutoff.replace(tzinfo=dt.timezone.utc).timestamp()).cast("long")
    # Whole hours before the cutoff, from 0.
    age = F.floor((start - F.unix_timestamp("timestamp") - 1) / HOUR_SECONDS).alias("age")
    known = clicks.where(F.col("curr_title").isNotNull() & (F.unix_timestamp("timestamp") < start))
    counts = stored(known.groupBy(F.col("curr_title").alias("topic"), age).agg(F.count("*").alias("n")), "hourly-clicks")
    weighted = F.sum(F.col("n") * F.pow(F.lit(0.5), F.floor(F.col("age") / 24)))
    # One row per hour: small, whatever the traffic.
    site = counts.groupBy("age").agg(F.sum("n").alias("busy"), weighted.alias("part"))
    site = site.select("age", "busy", F.sum("part").over(Window.partitionBy()).alias("all"))
    pages = counts.groupBy("topic").agg(weighted.alias("own"))
    ahead = pages.select("topic", "own", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead"))
    # An hour ahead resembles the hour a whole number of days before it, the latest that is known.
    like = (F.ceil((F.col("ahead") + 1) / 24) * 24 - 1 - F.col("ahead")).alias("age")
    found = ahead.select("topic", "own", "ahead", like).join(F.broadcast(site), "age", "left")
    expected = F.coalesce(F.col("own") * F.col("busy") / F.col("all"), F.lit(0.0))
    return found.select("topic", F.timestamp_seconds(start + F.col("ahead") * HOUR_SECONDS).alias("hour"), expected.alias("expected"))


def reader_origins(edges: DataFrame, referrers: DataFrame, steps: int = 10) -> DataFrame:
    """The share of each page's readers that each outside referrer first brought to the site.

    Readers are followed back over up to ``steps`` clicks, in proportion to the clicks on
    each link; those who came from elsewhere or by longer ways are of unknown origin. There is
    a row for every page and referrer, also where the share is 0.

    As every step sends something over each link, links hold short keys instead of titles,
    and one row carries a page's shares of several referrers.
    """
    outside = stored(referrers.select("source").distinct(), "outside-referrers")
    edges = stored(edges.select("prev_title", "curr_title", "n").where("curr_title IS NOT NULL"), "links")
    titles = edges.select(F.col("prev_title").alias("topic")).union(edges.select("curr_title")).union(outside)
    titles = stored(titles.distinct(), "titles")
    key = distinct_keys(titles, "topic")
    links = stored(edges.select(key("prev_title").alias("prev"), key("curr_title").alias("curr"), "n"), "short-links")

    ends = links.select(F.col("prev").alias("key"), F.lit(1).alias("links"), F.lit(0).alias("n")).union(links.select("curr", F.lit(0), "n"))
    pieces = F.greatest(F.lit(1), F.ceil(F.sum("links") / EDGES_PER_PIECE)).cast("int").alias(PIECES)
    pages = ends.groupBy("key").agg(pieces, F.sum("n").alias("arrivals"))
    known = F.broadcast(outside.where("source IS NOT NULL").select(key("source").alias("key"), "source"))
    pages = stored(pages.join(known, "key", "left"), "pages")
    links = dealt_edges(links, pages.select(F.col("key").alias("prev"), PIECES), "prev", "curr")

    # The report has a row for each page and each of the few listed referrers.
    names = [row["source"] for row in outside.collect()]
    found = edges.sparkSession.createDataFrame([], "topic string, source string, share double")
    for first in range(0, len(names), REFERRERS_AT_ONCE):
        some = {f"share_{i}": F.lit(name).cast("string") for i, name in enumerate(names[first : first + REFERRERS_AT_ONCE])}
        # A referrer's own clicks all come from itself, whatever leads to it.
        own = {share: F.when(F.col("source").isNotNull(), F.coalesce(F.col("source") == name, F.lit(False)).cast("double")) for share, name in some.items()}
        state = pages.select("key", PIECES, "arrivals", "source", *[F.coalesce(part, F.lit(0.0)).alias(share) for share, part in own.items()])
        for _ in range(steps):
            sent = state.where(F.array_max(F.array(*some)) > 0).select(F.col("key").alias("prev"), each_piece(), *some)
            passed = links.join(sent.hint("shuffle_hash"), ["prev", PIECE]).groupBy(F.col("curr").alias("key"))
            got = passed.agg(*[F.sum(F.col("n") * F.col(share)).alias(share) for share in some])
            shares = [F.coalesce(part, F.try_divide(share, "arrivals"), F.lit(0.0)).alias(share) for share, part in own.items()]
            state = stored(pages.join(got, "key", "left").select("key", PIECES, "arrivals", "source", *shares), "origins")
        inside = titles.withColumn("key", key("topic")).join(state.where("source IS NULL AND arrivals > 0"), "key")
        rows = [F.struct(name.alias("source"), F.col(share).alias("share")) for share, name in some.items()]
        found = found.union(inside.select("topic", F.inline(F.array(*rows))))
    links.unpersist()
    return found


def trending_pages(clicks: DataFrame, k: int = 10) -> DataFrame:
    """For each hour, the k pages furthest above their hourly average of the 24 hours before."""
    hourly = clicks.where("curr_title IS NOT NULL").groupBy(F.col("curr_title").alias("topic"), F.date_trunc("hour", "timestamp").alias("hour"))
    counts = hourly.agg(F.count("*").alias("count"))
    day_before = Window.partitionBy("topic").orderBy(F.unix_timestamp("hour")).rangeBetween(-24 * HOUR_SECONDS, -1)
    surge = counts.withColumn("previous_24h", F.coalesce(F.sum("count").over(day_before), F.lit(0)))
    surge = surge.withColumn("surge", 24 * F.col("count") - F.col("previous_24h")).where("surge > 0")
    top = top_k_per_key(surge, ["hour"], [F.col("surge").desc(), F.col("topic").asc()], k)
    return top.select("hour", "position", "topic", "count", "previous_24h", "surge")


def peak_load(clicks: DataFrame) -> DataFrame:
    """Clicks per second in each hour: the most, the median and the 99th percentile.

    Seconds without clicks count as 0 in the percentiles.
    """
    seconds = clicks.groupBy(F.date_trunc("second", "timestamp").alias("second")).agg(F.count("*").alias("n"))
    hours = seconds.groupBy(F.date_trunc("hour", "second").alias("hour")).agg(
        F.sum("n").alias("count"),
        F.max("n").alias("peak"),
        F.max_by("second", F.struct("n", -F.unix_timestamp("second"))).alias("peak_at"),
        # At most 3,600 numbers.
        F.array_sort(F.collect_list("n")).alias("_busy"),
    )

    def percentile(percent: int):
        idle = HOUR_SECONDS - F.size("_busy")
        at = F.lit(HOUR_SECONDS * percent // 100 - 1) - idle
        return F.coalesce(F.when(at >= 0, F.get("_busy", at)), F.lit(0).cast("long"))

    return hours.select("hour", "count", "peak", "peak_at", percentile(50).alias("p50"), percentile(99).alias("p99"))


def missing_pages(dump: DataFrame) -> DataFrame:
    """Pages that readers try to open but that have no page id anywhere in the dump.

    For each: the clicks on red links to it, how many pages have one, and the page
    whose link is clicked most.
    """
    red = dump.where("type = 'redlink' AND prev_title IS NOT NULL AND curr_title IS NOT NULL AND n > 0")
    known = dump.where("prev_id IS NOT NULL").select(F.col("prev_title").alias("curr_title"))
    known = known.union(dump.where("curr_id IS NOT NULL").select("curr_title")).distinct()
    links = red.groupBy("curr_title", "prev_title").agg(F.sum("n").cast("long").alias("n")).join(known, "curr_title", "left_anti")
    most = links.groupBy("curr_title").agg(F.sum("n").alias("count"), F.count("*").alias("sources"), F.max("n").alias("_most"))
    most = stored(most, "missing-pages")
    top = links.join(most.select("curr_title", "_most"), "curr_title").where("n = _most")
    top = top.groupBy("curr_title").agg(F.min("prev_title").alias("top_source"))
    return most.join(top, "curr_title").select(F.col("curr_title").alias("topic"), "count", "sources", "top_source")


def page_depth(edges: DataFrame, referrers: DataFrame) -> DataFrame:
    """Fewest clicks from any outside referrer to each page; null where no path leads.

    Each round follows the links of the pages found last and stores those that are
    new, so a lost executor costs one round at most.
    """
    edges = stored(edges.select("prev_title", "curr_title"), "links")
    outside = referrers.select(F.col("source").alias("topic")).distinct()
    found = newest = stored(outside.withColumn("depth", F.lit(0)), "depths")
    depth = 0
    while newest.head(1):
        depth += 1
        reached = edges.join(newest, edges["prev_title"] == newest["topic"], "left_semi").select(F.col("curr_title").alias("topic")).distinct()
        newest = stored(reached.join(found, "topic", "left_anti").withColumn("depth", F.lit(depth)), "depths")
        found = found.union(newest)
        if depth % 8 == 0:
            # One table again, so that long chains of pages don't reread ever more of them.
            found = stored(found, "depths")
    titles = edges.select(F.col("prev_title").alias("topic")).union(edges.select("curr_title")).distinct()
    return titles.join(outside, "topic", "left_anti").join(found, "topic", "left").select("topic", "depth")


def click_ranks(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Each click with the rank that its page last had on a date before the click's day.

    Dates that don't list the page are passed over. Ranks are looked up once per page
    and day, so a busy page's clicks never meet in one task.
    """
    clicks = stored(clicks.select("message_id", F.col("curr_title").alias("topic"), "timestamp"), "clicks")
    days = clicks.select("topic", F.to_date("timestamp").alias("day")).where("topic IS NOT NULL").distinct()
    ranked = history.select("topic", F.col("date").alias("day"), F.struct("date", "rank").alias("known"))
    events = days.withColumn("known", F.lit(None).cast(ranked.schema["known"].dataType)).union(ranked)
    earlier = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    last = events.select("topic", "day", F.col("known").isNull().alias("asked"), F.last("known", ignorenulls=True).over(earlier).alias("known"))
    last = stored(last.where("asked AND known IS NOT NULL").drop("asked"), "last-ranks")
    found = clicks.withColumn("day", F.to_date("timestamp")).join(last, ["topic", "day"], "left")
    return found.select("message_id", "topic", "timestamp", F.col("known.date").alias("rank_date"), F.col("known.rank").alias("rank"))


def traffic_shifts(clicks: DataFrame) -> DataFrame:
    """For each referrer, the hour from which its share of all clicks differs most from before.

    ``strength`` measures how far the clicks before that hour are from an even
    share, in units of what chance would give; equal ones go to the earliest hour. While a
    referrer is silent, the measure only moves one way. So the change lies at an hour
    in which it sent clicks or at the next one, and no other hour has to be tried.
    """
    hour = F.date_trunc("hour", "timestamp")
    sent = stored(clicks.groupBy(F.col("prev_title").alias("source"), hour.alias("hour")).agg(F.count("*").alias("n")), "hourly-clicks")
    # One row per hour: small, whatever the traffic.
    in_order = Window.orderBy("hour")
    hours = sent.groupBy("hour").agg(F.sum("n").alias("all"))
    hours = hours.select(
        "hour",
        F.lead("hour").over(in_order).alias("next_hour"),
        (F.sum("all").over(in_order) - F.col("all")).alias("before"),
        F.sum("all").over(in_order).alias("through"),
        F.sum("all").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("source").orderBy("hour")
    rows = sent.join(F.broadcast(hours), "hour").select(
        "*", F.sum("n").over(own).alias("own_through"), F.sum("n").over(Window.partitionBy("source")).alias("own")
    )
    at_start = F.struct(F.col("hour"), (F.col("own_through") - F.col("n")).alias("b"), F.col("before").alias("all_b"))
    at_next = F.struct(F.col("next_hour").alias("hour"), F.col("own_through").alias("b"), F.col("through").alias("all_b"))
    tried = rows.select("source", "own", "total", F.inline(F.array(at_start, at_next))).where("hour IS NOT NULL AND all_b > 0 AND own < total")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    tried = tried.withColumn("distance", F.abs(exact("total") * exact("b") - exact("own") * exact("all_b")))
    best = tried.groupBy("source", "own", "total").agg(
        F.max_by(F.struct("hour", "b", "all_b", "distance"), F.struct("distance", -F.unix_timestamp("hour"))).alias("best")
    )
    total, own = F.col("total").cast("double"), F.col("own").cast("double")
    return best.select(
        "source",
        "best.hour",
        (F.col("best.b") / F.col("best.all_b")).alias("share_before"),
        ((F.col("own") - F.col("best.b")) / (F.col("total") - F.col("best.all_b"))).alias("share_after"),
        (F.col("best.distance").cast("double") / F.sqrt(total * own * (total - own))).alias("strength"),
    )
