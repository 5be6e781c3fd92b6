"""Jobs over raw CSV deliveries: parse, quarantine, and write both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steerage import schema as S
from steerage.session import scratch_path, table_path
from steerage.sources.manifest_csv import classify_lines, parse_lines, quarantine_lines


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered CSV lines, one row per physical line."""
    return spark.read.schema(S.CSV_LINES).parquet(table_path(root, "manifest_csv_lines"))


def ingest_csv_lines(lines: DataFrame, parsed_path: str, quarantine_path: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Classify every line once, write readable rows and quarantined lines apart.

    The classification is checkpointed through its own written tables: both
    outputs come from one pass over the lines.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines)
    staged = scratch_path(spark, "csv-classified")
    classified.write.mode("errorifexists").parquet(staged)
    staged_df = spark.read.parquet(staged)
    parse_lines(staged_df).write.mode("errorifexists").parquet(parsed_path)
    quarantine_lines(staged_df).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(parsed_path), spark.read.parquet(quarantine_path)


def _ingest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return ingest_csv_lines(read_csv_lines(spark, root), scratch_path(spark, "csv-parsed"),
                            scratch_path(spark, "csv-quarantine"))


def manifest_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed passenger rows, one per readable data line."""
    return _ingest(spark, root)[0]


def manifest_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable data lines with their reason."""
    return _ingest(spark, root)[1]
