"""The site's editorial and load reports over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickgraph.operators import circles, insights
from clickgraph.operators.traffic import click_edges
from clickgraph.plans.common import CLICKS_SQL, DUMP_EDGES_SQL, clicks, dump_edges
from clickgraph.plans.jobs import rank_history
from clickgraph.sources.tables import read_table, stored


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that rose or fell most between consecutive dates of the replayed rank history."""
    return insights.rank_movers(rank_history(spark, data_dir))


def referrer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages each referrer sends clicks to per day."""
    return insights.referrer_reach(clicks(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages that draw the most extra clicks in each hour."""
    return insights.trending_pages(clicks(spark, data_dir))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per second in each hour, typical and at the peak."""
    return insights.peak_load(clicks(spark, data_dir))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without an id that readers try to open."""
    return insights.missing_pages(read_table(spark, data_dir, "pair_dump"))


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest clicks from any outside referrer to each page of the dump."""
    return insights.page_depth(dump_edges(spark, data_dir), read_table(spark, data_dir, "referrers"))


def click_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the rank its page last held before that day."""
    return insights.click_ranks(clicks(spark, data_dir), rank_history(spark, data_dir))


def traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour in which each referrer's share of the traffic changed most."""
    return insights.traffic_shifts(clicks(spark, data_dir))


def page_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages between which readers can go back and forth."""
    return circles.page_circles(dump_edges(spark, data_dir))


def weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages each referrer reached in the seven days up to each day, from stored hourly sketches."""
    sketches = stored(insights.reach_sketches(clicks(spark, data_dir)), "hourly-reach")
    return insights.trailing_reach(sketches, days=7)


def page_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2017, 2, 8)) -> DataFrame:
    """Each page's expected clicks in the twelve hours from the cutoff on, to prepare servers and caches."""
    return insights.page_forecast(clicks(spark, data_dir), cutoff, hours=12)


def reader_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outside referrers that first brought each page's readers to the site, over ten clicks."""
    return insights.reader_origins(click_edges(clicks(spark, data_dir)), read_table(spark, data_dir, "referrers"), steps=10)


READER_ORIGINS_SQL = CLICKS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, links AS (
  SELECT prev_title, curr_title AS topic, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY curr_title) AS weight
  FROM clicks WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL GROUP BY 1, 2
), inside AS (SELECT * FROM links WHERE topic NOT IN (SELECT source FROM referrers))
, parts(i, topic, source, part) AS (
  SELECT 1, topic, prev_title, weight FROM inside WHERE prev_title IN (SELECT source FROM referrers)
  UNION ALL
  SELECT i + 1, l.topic, p.source, sum(l.weight * p.part)
  FROM parts p JOIN inside l ON l.prev_title = p.topic WHERE i < 10 GROUP BY i, l.topic, p.source
), shares AS (SELECT topic, source, sum(part) AS share FROM parts GROUP BY 1, 2)
SELECT topic, source, coalesce(share, 0) AS share
FROM (SELECT DISTINCT topic FROM inside) CROSS JOIN (SELECT DISTINCT source FROM referrers) LEFT JOIN shares USING (topic, source)
"""

TRAFFIC_SHIFTS_SQL = CLICKS_SQL + """
, hourly AS (SELECT prev_title AS source, date_trunc('hour', timestamp) AS hour, count(*) AS n FROM clicks GROUP BY ALL)
, hours AS (SELECT hour, sum(sum(n)) OVER (ORDER BY hour) - sum(n) AS all_before FROM hourly GROUP BY hour)
, sources AS (SELECT source, sum(n) AS own, (SELECT sum(n) FROM hourly) AS total FROM hourly GROUP BY source)
, tried AS (
  SELECT s.source, s.own, s.total, h.hour, h.all_before,
         (SELECT coalesce(sum(n), 0) FROM hourly o WHERE o.source IS NOT DISTINCT FROM s.source AND o.hour < h.hour) AS own_before
  FROM sources s CROSS JOIN hours h WHERE all_before > 0 AND own < total
), best AS (
  SELECT *, abs(total * own_before - own * all_before) AS distance,
         row_number() OVER (PARTITION BY source ORDER BY abs(total * own_before - own * all_before) DESC, hour) AS place
  FROM tried
)
SELECT source, hour, own_before::DOUBLE / all_before::DOUBLE AS share_before,
       (own - own_before)::DOUBLE / (total - all_before)::DOUBLE AS share_after,
       distance::DOUBLE / sqrt(total::DOUBLE * own::DOUBLE * (total - own)::DOUBLE) AS strength
FROM best WHERE place = 1
"""

PAGE_CIRCLES_SQL = DUMP_EDGES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, paths AS (
  SELECT prev_title AS a, curr_title AS b FROM edges UNION SELECT p.a, e.curr_title FROM paths p JOIN edges e ON e.prev_title = p.b
), titles AS (SELECT prev_title AS topic FROM edges UNION SELECT curr_title FROM edges)
, circles AS (
  SELECT topic, least(topic, coalesce(min(p.b), topic)) AS circle FROM titles
  LEFT JOIN (SELECT p.a, p.b FROM paths p JOIN paths q ON p.a = q.b AND p.b = q.a) p ON p.a = topic GROUP BY topic
)
SELECT topic, circle, count(*) OVER (PARTITION BY circle) AS size FROM circles
"""
