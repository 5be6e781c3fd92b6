"""Right-closed binning into labelled intervals.

Spark's ``Bucketizer`` is left-closed, so bins are a chain of ``when``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Family-size bins: edges 0, 1, 4, 20 and their labels.
FAMILY_BINS = ((0, 1, 4, 20), ("alone", "small", "large"))
# Age bins: edges 0, 12, 18, 35, 60, 200 and their labels.
AGE_BINS = ((0, 12, 18, 35, 60, 200), ("child", "teen", "adult", "mid", "senior"))


def bin_labels(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval (lo, hi] holding the value; NULL outside all of them."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
