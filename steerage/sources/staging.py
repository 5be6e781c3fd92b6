"""Materialising intermediate tables under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from steerage.session import ensure_checkpoint_dir, scratch_path


def stage(df: DataFrame, purpose: str, cache: bool = True) -> DataFrame:
    """Write ``df`` under the checkpoint folder and return it read back.

    The written copy cuts the lineage: later jobs scan it instead of
    recomputing shuffles, and it survives the loss of executors.  ``cache``
    also keeps the read-back copy in memory, for inputs read by many fits.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    return back.cache() if cache else back
