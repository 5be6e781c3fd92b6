"""Passenger tables: typed reads and the current version of each passenger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage import schema as S
from steerage.session import table_path


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled deliveries (with ``survived``), read with an explicit schema."""
    return spark.read.schema(S.LABELLED).parquet(table_path(root, "labelled_passengers"))


def read_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled deliveries, read with an explicit schema."""
    return spark.read.schema(S.UNLABELLED).parquet(table_path(root, "unlabelled_passengers"))


def read_title_map(spark: SparkSession, root: str) -> DataFrame:
    """Lookup from raw title to title class."""
    return spark.read.schema(S.TITLE_MAP).parquet(table_path(root, "title_map"))


def latest_version(df: DataFrame, key: str | Sequence[str] = "passenger_id",
                   order: str = "recorded_at") -> DataFrame:
    """One row per key: the version with the greatest ``order`` value.

    Rows equal in key and ``order`` are copies, so which of them survives does
    not matter.  ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so redelivered copies are dropped map-side and only
    one row per key and partition crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def current_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Current row of every labelled passenger, all columns as delivered."""
    return latest_version(read_labelled(spark, root))


def current_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Current row of every unlabelled passenger, all columns as delivered."""
    return latest_version(read_unlabelled(spark, root))
