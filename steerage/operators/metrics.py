"""Accuracy, score summaries and prediction counts as one-row DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correct(label: str, pred: str) -> Column:
    """1 when the prediction equals the label (a NULL on either side counts as wrong)."""
    return F.col(pred).eqNullSafe(F.col(label)).cast("int")


def accuracy(df: DataFrame, label: str = "survived", pred: str = "prediction",
             by: str | Sequence[str] | None = None, count: str = "n_rows",
             out: str = "accuracy") -> DataFrame:
    """Share of rows predicted correctly, overall or per group of ``by``."""
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count),
                                 F.avg(correct(label, pred)).cast("double").alias(out))


def score_summary(scores: DataFrame, score: str = "accuracy",
                  by: str | Sequence[str] | None = None, mean: str = "mean_accuracy",
                  std: str = "std_accuracy") -> DataFrame:
    """Unweighted mean and population standard deviation of scores."""
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    return scores.groupBy(*keys).agg(F.avg(score).cast("double").alias(mean),
                                     F.stddev_pop(score).cast("double").alias(std))


def accuracy_delta(df: DataFrame, label: str = "survived", before: str = "before",
                   after: str = "after") -> DataFrame:
    """Accuracy before and after a rule, pooled over rows, and the signed difference."""
    return df.agg(F.avg(correct(label, before)).cast("double").alias("accuracy_before"),
                  F.avg(correct(label, after)).cast("double").alias("accuracy_after")) \
             .withColumn("delta", F.col("accuracy_after") - F.col("accuracy_before"))


def prediction_summary(df: DataFrame, pred: str = "after") -> DataFrame:
    """Row count and number of predicted positives."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col(pred) == 1).alias("n_positive"))


def override_count(df: DataFrame, before: str = "before", after: str = "after",
                   matched: str = "matched") -> DataFrame:
    """Rows whose prediction the rule changed, and rows the rule applied to."""
    return df.agg(F.count_if(~F.col(after).eqNullSafe(F.col(before))).alias("n_changed"),
                  F.count_if(F.col(matched)).alias("n_matched"))


def select_best(scores: DataFrame, priority: Sequence[str], name: str = "candidate",
                score: str = "score") -> DataFrame:
    """The highest score; ties go to the name earliest in ``priority``."""
    rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col(name))
    return scores.orderBy(F.col(score).desc(), rank.asc()).limit(1).select(name, score)


def soft_vote(df: DataFrame, members: Sequence[str], out: str = "p1",
              pred: str = "survived") -> DataFrame:
    """Equal-weight mean of member probabilities; exactly one half gives class 0."""
    mean = sum((F.col(m) for m in members), F.lit(0.0)) / F.lit(float(len(members)))
    return df.withColumn(out, mean.cast("double")) \
             .withColumn(pred, (F.col(out) > F.lit(0.5)).cast("int"))
