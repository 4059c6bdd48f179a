"""Pages between which readers can go back and forth: strongly connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.sources.tables import stored


def _settled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Pass labels along the links until every page has the smallest that reaches it.

    ``labels`` has topic and label, null for pages that start without one. Only
    pages whose label has just changed pass it on.
    """
    labels = stored(labels.withColumn("changed", F.col("label").isNotNull()), "labels")
    while labels.where("changed").head(1):
        sent = links.join(labels.where("changed"), F.col("u") == F.col("topic"))
        offers = sent.groupBy(F.col("v").alias("topic")).agg(F.min("label").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("label"), F.col("offer").isNotNull())
        labels = labels.drop("changed").join(offers, "topic", "left")
        labels = stored(labels.select("topic", F.least("label", "offer").alias("label"), better.alias("changed")), "labels")
    return labels.drop("changed")


def _without_ends(links: DataFrame) -> DataFrame:
    """Links that can lie on a circle: their page can be reached, and their target can be left."""
    size = links.count()
    while True:
        sources, targets = links.select(F.col("u").alias("v")).distinct(), links.select(F.col("v").alias("u")).distinct()
        links = stored(links.join(targets, "u", "left_semi").join(sources, "v", "left_semi").select("u", "v"), "links")
        before, size = size, links.count()
        if size == before:
            return links


def page_circles(edges: DataFrame) -> DataFrame:
    """Each title with the first title of its circle and the number of titles in it.

    Two titles share a circle when paths of links lead from each to the other; a title
    with no way back is a circle of its own. Every title takes the smallest title that
    leads to it. Those that lead back to that one, within the titles that took it, are
    its circle. They are set aside, and the rest, without the links between different
    labels, goes through the same again. Every step is stored, so a lost executor costs
    one step. The number of steps grows with the longest of the shortest paths.
    """
    links = stored(edges.select(F.col("prev_title").alias("u"), F.col("curr_title").alias("v")).where("u != v"), "links")
    titles = edges.select(F.col("prev_title").alias("topic")).union(edges.select("curr_title")).distinct()
    found = None
    links = _without_ends(links)
    while links.head(1):
        # On what is left, every title is the source of a link.
        labels = _settled(links, links.select(F.col("u").alias("topic")).union(links.select("v")).distinct().withColumn("label", F.col("topic")))
        sources, targets = labels.toDF("u", "label"), labels.toDF("v", "label")
        links = stored(links.join(sources, "u").join(targets, ["v", "label"]).select("u", "v"), "links")
        start = labels.select("topic", F.when(F.col("topic") == F.col("label"), F.col("label")).alias("label"))
        circles = _settled(links.select(F.col("v").alias("u"), F.col("u").alias("v")), start).where("label IS NOT NULL")
        found = circles if found is None else found.union(circles)
        rest = links.join(circles.select(F.col("topic").alias("u")), "u", "left_anti")
        links = _without_ends(stored(rest.join(circles.select(F.col("topic").alias("v")), "v", "left_anti").select("u", "v"), "links"))
    if found is None:
        return titles.select("topic", F.col("topic").alias("circle"), F.lit(1).cast("long").alias("size"))
    circles = titles.join(found, "topic", "left").select("topic", F.coalesce("label", "topic").alias("circle"))
    circles = stored(circles, "circles")
    sizes = stored(circles.groupBy("circle").agg(F.count("*").alias("size")), "circle-sizes")
    return circles.join(sizes, "circle").select("topic", "circle", "size")
