"""Stratified, shuffled fold assignment.

Rows are put in one global sequence: by label, then by a seeded hash of the
id (ties by id), and fold = position mod k.  Each label holds a contiguous
run of positions, so fold sizes differ by at most one per label and overall.
The global position is computed without a single-partition window: rows are
counted per (label, hash bucket), the few counts become offsets, and rows
are ranked inside their bucket only.  The result depends on the seed and the
ids alone, not on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per label: ranking happens inside one bucket at a time.
BUCKETS = 4096


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, seed: int = 42,
                     out: str = "fold", buckets: int = BUCKETS) -> DataFrame:
    """Add ``out`` in 0..k-1 to every row, balanced per ``label`` value."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most (labels x buckets) rows: small enough for one ordered window.
    run = Window.orderBy(F.col(label), F.col("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(run), F.lit(0))) \
                    .select(label, "_b", "_off")
    joined = tagged.join(F.broadcast(offsets), [label, "_b"], "inner")
    inner = Window.partitionBy(label, "_b").orderBy("_h", id_col)
    pos = F.col("_off") + F.row_number().over(inner) - 1
    return joined.withColumn(out, F.pmod(pos, F.lit(k)).cast("int")).drop("_h", "_b", "_off")
