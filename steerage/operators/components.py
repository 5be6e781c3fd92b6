"""Groups of values that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.sources.staging import stage


def linked_groups(links: DataFrame) -> DataFrame:
    """Give every value in ``links`` (a, b) the smallest value that links lead to.

    Returns (value, first).  In each pass every value points at the smallest value that it or its
    neighbours point at, and then at what that one points at, so that chains halve.  Written tables cut
    the lineage.
    """
    both = links.where("a != b").select("a", "b")
    both = stage(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links", cache=False)
    points = stage(both.groupBy(F.col("a").alias("value")).agg(F.least(F.first("a"), F.min("b")).alias("first")), "groups", cache=False)
    while True:
        near = both.join(points.withColumnRenamed("value", "b"), "b").select(F.col("a").alias("value"), "first")
        # What a value points at also learns of the smaller one that was found.
        known = points.select("value", F.col("first").alias("old"))
        lower = near.join(known, "value").where("first < old")
        best = points.unionByName(near).unionByName(lower.select(F.col("old").alias("value"), "first")).groupBy("value").agg(F.min("first").alias("first"))
        ahead = best.select(F.col("value").alias("first"), F.col("first").alias("next"))
        new = stage(best.join(ahead, "first").select("value", F.col("next").alias("first")), "groups", cache=False)
        changed = new.join(known, "value").where("first != old").limit(1).count()
        points = new
        if not changed:
            return points
