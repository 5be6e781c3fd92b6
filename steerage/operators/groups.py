"""Group statistics and the women-and-children group rule.

Group keys are skewed (one block ticket holds a tenth of all rows), so no
statistic is a window partitioned by the key: each is an aggregate, which
combines map-side before the shuffle, joined back to the rows.  The join back
is a left join whose skewed side adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_size(df: DataFrame, key: str, out: str = "group_size") -> DataFrame:
    """Rows sharing each row's ``key`` (NULL for a NULL key)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, key, "left")


def share_per_member(amount: str, size: str):
    """``amount`` split evenly over ``size`` members; NULL when ``size`` is NULL or 0."""
    return F.try_divide(F.col(amount), F.col(size))


def group_label_stats(df: DataFrame, key: str = "group_id", label: str = "survived",
                      flag: str = "wc", rate: str = "survival_rate", count: str = "members"
                      ) -> DataFrame:
    """Mean label and count per group over labelled rows where ``flag`` holds.

    ``df`` must be roster-shaped: ``is_train`` tells labelled rows apart and a
    NULL label does not count.
    """
    rows = df.where(F.col("is_train") & F.col(label).isNotNull() & F.col(flag)
                    & F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.avg(F.col(label)).cast("double").alias(rate),
                                 F.count(F.lit(1)).alias(count))


def group_override(pred: DataFrame, stats: DataFrame, key: str = "group_id", flag: str = "wc",
                   before: str = "before", after: str = "after", rate: str = "survival_rate",
                   threshold: float = 0.5, matched: str | None = None) -> DataFrame:
    """Give flagged rows their group's majority outcome when the group has statistics.

    A flagged row whose group has a statistics row gets 1 when the rate is above
    ``threshold`` (a tie gives 0); every other row keeps ``before``.
    """
    s = stats.select(F.col(key).alias("_gk"), F.col(rate).alias("_rate"))
    j = pred.join(s, pred[key] == s["_gk"], "left")
    hit = F.col(flag) & F.col("_rate").isNotNull()
    j = j.withColumn(after, F.when(hit, (F.col("_rate") > F.lit(threshold)).cast("int"))
                     .otherwise(F.col(before)))
    if matched:
        j = j.withColumn(matched, hit)
    return j.drop("_gk", "_rate")


def leave_one_out_override(df: DataFrame, key: str = "group_id", label: str = "survived",
                           flag: str = "wc", before: str = "before", after: str = "after",
                           min_size: int = 2) -> DataFrame:
    """The group rule on labelled rows, using only the *other* members' labels.

    For a flagged row in a group with at least ``min_size`` flagged labelled rows,
    the others' mean is ``(s - y) / (n - 1)``, so it is above one half exactly
    when ``2 * (s - y) > n - 1``.  A row's own label never decides its result.
    ``df`` holds labelled rows only.
    """
    flagged = df.where(F.col(flag) & F.col(key).isNotNull() & F.col(label).isNotNull())
    stats = flagged.groupBy(key).agg(F.sum(F.col(label)).alias("_s"),
                                     F.count(F.lit(1)).alias("_n"))
    s = stats.select(F.col(key).alias("_gk"), "_s", "_n")
    j = df.join(s, df[key] == s["_gk"], "left")
    hit = F.col(flag) & F.col(label).isNotNull() & (F.coalesce(F.col("_n"), F.lit(0)) >= min_size)
    others_win = (2 * (F.col("_s") - F.col(label)) > F.col("_n") - 1).cast("int")
    return j.withColumn(after, F.when(hit, others_win).otherwise(F.col(before))) \
            .drop("_gk", "_s", "_n")
