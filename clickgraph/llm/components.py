"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.sources.tables import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked vertex with the smallest vertex it can reach: id, component.

    ``edges`` has two columns of one ordered type; direction, repeats and nulls
    don't matter, and a loop only adds its vertex. Vertices are moved to the smallest
    neighbour in alternating star steps, which need about as many rounds as the
    logarithm of the vertices. Every round is stored, so lost executors cost no
    more than the round they worked on.
    """
    u, v = edges.columns
    current = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where(f"`{u}` IS NOT NULL AND `{v}` IS NOT NULL").distinct()
    current = stored(current, "links")
    before = None
    while True:
        # Every vertex hands its larger neighbours to its smallest one.
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        current = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        current = stored(current, "links")
        # Every vertex hands its smaller neighbours, and itself, to the smallest.
        least = current.groupBy("u").agg(F.min("v").alias("m"))
        joined = current.join(least, "u")
        current = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", "m")).distinct()
        current = stored(current, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
        before = state
