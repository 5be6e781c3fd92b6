"""The roster: current labelled and unlabelled passengers stacked together.

Every feature statistic (medians, ticket counts, vocabularies) is computed
over the roster, so labelled and unlabelled rows are encoded alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions import nan_to_null
from steerage.schema import ROSTER_COLUMNS
from steerage.sources.passengers import current_labelled, current_unlabelled


def union_tables(train: DataFrame, test: DataFrame, flag: str = "is_train") -> DataFrame:
    """UNION ALL by column name; columns absent on one side become NULL."""
    return (train.withColumn(flag, F.lit(True))
                 .unionByName(test.withColumn(flag, F.lit(False)), allowMissingColumns=True))


def combined_roster(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stack current passengers, tag their origin and turn NaN into NULL."""
    both = union_tables(labelled, unlabelled)
    return both.select(
        *[nan_to_null(c).alias(c) if c in ("age", "fare") else F.col(c) for c in ROSTER_COLUMNS]
    )


def split_tables(roster: DataFrame, flag: str = "is_train") -> tuple[DataFrame, DataFrame]:
    """Undo :func:`union_tables`: (labelled side, unlabelled side)."""
    return roster.where(F.col(flag)), roster.where(~F.col(flag))


def labelled_rows(roster: DataFrame) -> DataFrame:
    """Rows with a known outcome: from the labelled table and ``survived`` set."""
    return roster.where(F.col("is_train") & F.col("survived").isNotNull())


def unlabelled_rows(roster: DataFrame) -> DataFrame:
    """Rows to be scored."""
    return roster.where(~F.col("is_train"))


def load_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster of the passenger tables under ``root``."""
    return combined_roster(current_labelled(spark, root), current_unlabelled(spark, root))
