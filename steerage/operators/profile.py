"""Overviews of many columns from one scan: counts by level, and shifts between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steerage.sources.staging import stage


def outcome_by_level(df: DataFrame, factors: dict[str, Column], labelled: Column, outcome: str = "survived") -> DataFrame:
    """Labelled rows, positive outcomes and other rows for every level of every factor; null is ``(none)``."""
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), F.coalesce(c.cast("string"), F.lit("(none)")).alias("level")) for n, c in factors.items()]))
    rows = df.select(labelled.alias("labelled"), F.col(outcome).alias("outcome"), levels.alias("at")).groupBy("at.factor", "at.level")
    counts = rows.agg(F.count_if("labelled").alias("n_labelled"), F.count_if(F.col("labelled") & (F.col("outcome") == 1)).alias("n_survived"),
                      F.count_if(~F.col("labelled")).alias("n_unlabelled"))
    return counts.select("factor", "level", "n_labelled", "n_survived", F.try_divide("n_survived", "n_labelled").alias("survival_rate"), "n_unlabelled")


def feature_shift(df: DataFrame, features: Sequence[str], labelled: Column) -> DataFrame:
    """Nulls, means and the largest gap between the two distributions of every feature.

    Rows are first counted by feature and value.  These counts are dealt out in ranges of values; each
    range is summed up from its own start and raised by the counts of the ranges before it, so that no
    task orders all values of a feature.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    counts = df.select(labelled.alias("labelled"), values.alias("at")).groupBy("at.feature", "at.value") \
        .agg(F.count_if("labelled").alias("a"), F.count_if(~F.col("labelled")).alias("b"))
    counts = stage(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts", cache=False)
    known = counts.where("value is not null")
    ranges = known.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    every, earlier = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = ranges.select("feature", "part", *[F.sum(x).over(every).alias(f"all_{x}") for x in "ab"],
                          *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"start_{x}") for x in "ab"])
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {x: F.try_divide(F.col(f"start_{x}") + F.col(f"sum_{x}"), F.col(f"all_{x}")) for x in "ab"}
    gaps = known.select("feature", "part", *[F.sum(x).over(upto).alias(f"sum_{x}") for x in "ab"]).join(start, ["feature", "part"]) \
        .groupBy("feature").agg(F.max(F.abs(share["a"] - share["b"])).alias("max_gap"))
    mean = {x: F.try_divide(F.sum(F.col("value") * F.col(x)), F.sum(F.when(F.col("value").isNotNull(), F.col(x)))) for x in "ab"}
    missing = {x: F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(x))), F.lit(0)) for x in "ab"}
    return counts.groupBy("feature").agg(
        missing["a"].alias("missing_labelled"), missing["b"].alias("missing_unlabelled"), mean["a"].alias("mean_labelled"), mean["b"].alias("mean_unlabelled")) \
        .join(gaps, "feature", "left")
