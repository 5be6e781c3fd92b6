"""Median imputation, global and per group.

``exact_median`` never gathers a group's values in one task.  A first
aggregate brackets the middle ranks with ``percentile_approx`` (a mergeable
quantile sketch with a guaranteed rank error), and a second counts rows below
the bracket and the distinct values inside it.  Only the values inside the
bracket, a vanishing share of the rows, are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: percentile_approx has rank error at most n / accuracy.
SKETCH_ACCURACY = 100_000
# The bracket reaches this many rank errors past the middle on both sides.
_MARGIN = 8.0 / SKETCH_ACCURACY


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def exact_median(df: DataFrame, value: str, by: str | Sequence[str] | None = None,
                 out: str = "median", count_out: str | None = None,
                 few_groups: bool = False) -> DataFrame:
    """Exact median of ``value`` per group of ``by`` (one row when ``by`` is None).

    The median is the middle value, or the mean of the two middle values when
    the count is even; NULLs are skipped.  Groups whose values are all NULL
    get a NULL median (and a zero count when ``count_out`` is set).  Set
    ``few_groups`` when the number of groups is small and bounded (title
    classes): the per-group summary is then broadcast instead of shuffled, so
    a group holding half the rows never lands in one task.
    """
    keys = _keys(by)
    v = F.col(value)
    p_lo, p_hi = max(0.0, 0.5 - _MARGIN), min(1.0, 0.5 + _MARGIN)

    summary = df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [p_lo, p_hi], SKETCH_ACCURACY).alias("_br"),
    ).select(*keys, "_n", F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))

    known = df.where(v.isNotNull()).select(*keys, v.cast("double").alias("_v"))
    if keys:
        side = F.broadcast(summary) if few_groups else summary
        tagged = known.join(side, keys, "inner")
    else:
        row = summary.first()
        tagged = known.select("_v", F.lit(row["_n"]).alias("_n"),
                              F.lit(row["_lo"]).cast("double").alias("_lo"),
                              F.lit(row["_hi"]).cast("double").alias("_hi"))

    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    # One aggregate: each distinct value inside the bracket with its count and,
    # under a NULL value key, the number of rows below the bracket.
    counted = tagged.groupBy(*keys, "_n", F.when(inside, F.col("_v")).alias("_bv")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
    )
    # Only bracket values and one outside row per group reach these windows.
    group_w = Window.partitionBy(*keys)
    run_w = group_w.orderBy("_bv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted
              .withColumn("_base", F.sum(F.when(F.col("_bv").isNull(), F.col("_below"))
                                         .otherwise(F.lit(0))).over(group_w))
              .where(F.col("_bv").isNotNull())
              .withColumn("_cum", F.col("_base") + F.sum("_c").over(run_w)))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    med = ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= k1, F.col("_bv")))
          + F.min(F.when(F.col("_cum") >= k2, F.col("_bv")))) / 2).alias(out))

    extra = [F.col("_n").cast("long").alias(count_out)] if count_out else []
    if keys:
        side = F.broadcast(med) if few_groups else med
        return summary.join(side, keys, "left").select(*keys, F.col(out), *extra)
    m = med.first()
    cols = [F.lit(m[out] if m is not None else None).cast("double").alias(out)]
    if count_out:
        cols.append(F.lit(row["_n"]).cast("long").alias(count_out))
    return df.sparkSession.range(1).select(*cols)


def median_value(df: DataFrame, value: str) -> float | None:
    """Exact median of a column as a Python number (one row of statistics)."""
    return exact_median(df, value).first()["median"]


def impute_median(df: DataFrame, col: str, ref: DataFrame | None = None,
                  out: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of ``ref`` (default: ``df``)."""
    m = median_value(ref if ref is not None else df, col)
    return df.withColumn(out or col, F.coalesce(F.col(col), F.lit(m).cast("double")))


def group_median(ref: DataFrame, key: str, col: str, out: str = "median",
                 count_out: str | None = None, few_groups: bool = True) -> DataFrame:
    """Exact median of ``col`` per ``key`` over ``ref``."""
    return exact_median(ref, col, by=key, out=out, count_out=count_out, few_groups=few_groups)


def impute_from_groups(df: DataFrame, medians: DataFrame, key: str, col: str,
                       median_col: str = "median", out: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` from a per-``key`` statistics table.

    The statistics have one row per key and few keys (title classes), so they
    are broadcast: a shuffle join on a five-valued key would put half the rows
    in one task.  A key without statistics leaves the value NULL.
    """
    stats = F.broadcast(medians.select(F.col(key).alias("_k"), F.col(median_col).alias("_m")))
    joined = df.join(stats, df[key].eqNullSafe(stats["_k"]), "left")
    return joined.withColumn(out or col, F.coalesce(F.col(col), F.col("_m"))).drop("_k", "_m")


def approx_median(df: DataFrame, value: str, by: str | Sequence[str] | None = None,
                  accuracy: int = 10_000, out: str = "median",
                  count_out: str | None = None) -> DataFrame:
    """Median within a rank error of ``count / accuracy``, from a mergeable sketch.

    The result is always one of the known values.  One aggregate, no second
    pass: the choice when the exact bracket pass is not worth its cost.
    """
    keys = _keys(by)
    aggs = [F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias(out)]
    if count_out:
        aggs.append(F.count(F.col(value)).alias(count_out))
    return df.groupBy(*keys).agg(*aggs)
