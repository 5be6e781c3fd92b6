"""Passenger CSV files with a header, read with explicit types.

Fields are read as text first (doubled quotes undone, quoted commas kept) so
that both an empty field and ``NA`` can mean missing, then typed by header
name.  A value that does not read as its type becomes NULL instead of
failing the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.sources.manifest_csv import MISSING_MARKERS, PASSENGER_FIELDS


def read_csv_table(spark: SparkSession, path: str, fields=PASSENGER_FIELDS) -> DataFrame:
    """Read CSV files under ``path``; header names map to typed, renamed columns.

    Columns the files lack come back as NULL, so labelled and unlabelled files
    share one layout.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", False).option("inferSchema", False)
           .option("nullValue", None).option("emptyValue", "").csv(path))
    have = set(raw.columns)
    cols = []
    for header, out, kind in fields:
        if header in have:
            v = F.col(f"`{header}`")
            v = F.when(v.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(v)
            cols.append((v if kind == "string" else v.try_cast(kind)).alias(out))
        else:
            cols.append(F.lit(None).cast(kind).alias(out))
    return raw.select(*cols)
