"""Title classes through a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_title(df: DataFrame, title_col: str, title_map: DataFrame,
                    out: str = "title_class", default: str = "Rare") -> DataFrame:
    """Add ``out``: the title's class from ``title_map``, ``default`` otherwise.

    The look-up is exact and case-sensitive.  A raw title listed with several classes has the
    first of them in alphabetical order.
    """
    lookup = title_map.groupBy(F.col("raw_title").alias("_rt")).agg(F.min("title_class").alias("_tc"))
    joined = df.join(lookup, df[title_col] == lookup["_rt"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_tc"), F.lit(default))).drop("_rt", "_tc")
