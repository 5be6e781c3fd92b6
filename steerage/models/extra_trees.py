"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006), grown on Spark.

Every tree sees every fitting row (no bootstrap).  At each node a random
subset of features is drawn and, for each, one threshold uniformly between
the node's minimum and maximum of that feature; the candidate with the lowest
weighted Gini impurity wins, subject to a minimum leaf size.

Trees grow level by level for a batch of trees at once.  Each row carries the
node it has reached in every tree of the batch.  Per level, two passes run
over the rows: the first gathers, per (tree, node), the row count, the
positives and each feature's range; the second counts rows and positives left
of every candidate threshold.  Tasks summarise their partition with NumPy and
Spark merges the summaries by (tree, node), so only per-node statistics,
bounded by trees x 2^depth and independent of the row count, reach the
driver, which draws thresholds and picks splits.  Row states are
checkpointed every level to cut lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.models.base import TREE_MISSING, label_double, with_prediction
from steerage.session import ensure_checkpoint_dir

_BATCH = 100


def _range_stats(n_feat: int):
    schema = T.StructType([T.StructField("tree", T.IntegerType()),
                           T.StructField("node", T.LongType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("pos", T.DoubleType()),
                           T.StructField("lo", T.ArrayType(T.DoubleType())),
                           T.StructField("hi", T.ArrayType(T.DoubleType()))])

    def run(it):
        for pdf in it:
            if pdf.empty:
                continue
            x, nodes = np.stack(pdf["x"].to_numpy()), np.stack(pdf["nodes"].to_numpy())
            y = pdf["y"].to_numpy()
            for t in range(nodes.shape[1]):
                nd = nodes[:, t]
                live = nd > 0
                if not live.any():
                    continue
                g = pd.DataFrame(x[live], columns=range(n_feat))
                g["node"], g["y"] = nd[live], y[live]
                agg = g.groupby("node")
                lo, hi = agg[list(range(n_feat))].min(), agg[list(range(n_feat))].max()
                cnt, pos = agg["y"].size(), agg["y"].sum()
                yield pd.DataFrame({"tree": t, "node": lo.index.astype("int64"),
                                    "n": cnt.to_numpy(), "pos": pos.to_numpy(dtype=float),
                                    "lo": list(lo.to_numpy()), "hi": list(hi.to_numpy())})
    return run, schema


def _left_counts(cands: dict):
    schema = T.StructType([T.StructField("tree", T.IntegerType()),
                           T.StructField("node", T.LongType()),
                           T.StructField("cand", T.IntegerType()),
                           T.StructField("n_left", T.LongType()),
                           T.StructField("pos_left", T.DoubleType())])

    def run(it):
        for pdf in it:
            if pdf.empty:
                continue
            x, nodes = np.stack(pdf["x"].to_numpy()), np.stack(pdf["nodes"].to_numpy())
            y = pdf["y"].to_numpy()
            out = []
            for (t, node), (feats, thrs) in cands.items():
                rows = nodes[:, t] == node
                if not rows.any():
                    continue
                xs, ys = x[rows], y[rows]
                for c, (f, thr) in enumerate(zip(feats, thrs)):
                    left = xs[:, f] <= thr
                    out.append((t, node, c, int(left.sum()), float(ys[left].sum())))
            if out:
                yield pd.DataFrame(out, columns=["tree", "node", "cand", "n_left", "pos_left"])
    return run, schema


def _advance(feature: np.ndarray, threshold: np.ndarray):
    """Move every row one level down each tree of the batch; leaves and dead rows give 0."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def step(x: pd.Series, nodes: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m, nd = np.stack(x.to_numpy()), np.stack(nodes.to_numpy())
        trees = np.arange(nd.shape[1])[None, :]
        at = np.where(nd > 0, nd, 0)
        f = feature[trees, at]
        split = (nd > 0) & (f >= 0)
        fx = np.take_along_axis(m, np.where(split, f, 0), axis=1)
        go = (fx > threshold[trees, at]).astype(np.int64)
        return pd.Series(list(np.where(split, 2 * nd + go, 0)))
    return step


def _gini(n: float, pos: float) -> float:
    if n <= 0:
        return 0.0
    p = pos / n
    return 1.0 - p * p - (1 - p) * (1 - p)


@dataclass(frozen=True)
class FittedExtraTrees:
    """Trees as heap-indexed arrays: feature (-1 for a leaf), threshold, leaf value."""

    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        feat, thr, val = self.feature, self.threshold, self.value
        depth = int(np.log2(feat.shape[1]))

        @F.pandas_udf(T.DoubleType())
        def vote(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=float)
            m = np.stack(x.to_numpy())
            n_tree = feat.shape[0]
            node = np.ones((len(m), n_tree), dtype=np.int64)
            trees = np.arange(n_tree)[None, :]
            for _ in range(depth):
                f = feat[trees, node]
                inner = f >= 0
                fx = np.take_along_axis(m, np.where(inner, f, 0), axis=1)
                go = (fx > thr[trees, node]).astype(np.int64)
                node = np.where(inner, 2 * node + go, node)
            return pd.Series(val[trees, node].mean(axis=1))

        vals = [F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)) for c in self.features]
        return with_prediction(df, vote(F.array(*vals)))


@dataclass(frozen=True)
class ExtraTrees:
    trees: int = 400
    max_depth: int = 7
    min_leaf: int = 3
    max_features: str | int = "sqrt"
    seed: int = 42

    def fit(self, df: DataFrame, features: Sequence[str], label: str = "survived",
            id_col: str = "passenger_id") -> FittedExtraTrees:
        spark = df.sparkSession
        ensure_checkpoint_dir(spark)
        n_feat = len(features)
        k = max(1, int(np.sqrt(n_feat))) if self.max_features == "sqrt" else int(self.max_features)
        vals = [F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)) for c in features]
        rows = df.select(F.array(*vals).alias("x"), label_double(label).alias("y")).checkpoint()
        size = 2 ** (self.max_depth + 1)
        feature = np.full((self.trees, size), -1, dtype=np.int64)
        threshold = np.zeros((self.trees, size))
        value = np.zeros((self.trees, size))
        for start in range(0, self.trees, _BATCH):
            count = min(_BATCH, self.trees - start)
            self._grow(rows, n_feat, k, start, count, feature, threshold, value)
        return FittedExtraTrees(tuple(features), feature, threshold, value)

    def _grow(self, rows: DataFrame, n_feat: int, k: int, start: int, count: int,
              feature: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> None:
        state = rows.withColumn("nodes", F.array_repeat(F.lit(1).cast("long"), count))
        for level in range(self.max_depth + 1):
            run, schema = _range_stats(n_feat)
            stats = (state.mapInPandas(run, schema)
                     .groupBy("tree", "node")
                     .agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"),
                          F.array_agg("lo").alias("lo"), F.array_agg("hi").alias("hi"))
                     .collect())
            cands = {}
            node_info = {}
            for s in stats:
                t, node, n, pos = int(s["tree"]), int(s["node"]), int(s["n"]), float(s["pos"])
                value[start + t, node] = pos / n if n else 0.0
                node_info[(t, node)] = (n, pos)
                if level == self.max_depth or n < 2 * self.min_leaf or pos in (0.0, float(n)):
                    continue
                lo = np.min(np.array(s["lo"]), axis=0)
                hi = np.max(np.array(s["hi"]), axis=0)
                rng = np.random.default_rng([self.seed, start + t, node])
                usable = [f for f in rng.permutation(n_feat) if hi[f] > lo[f]][:k]
                if not usable:
                    continue
                thr = [float(rng.uniform(lo[f], hi[f])) for f in usable]
                cands[(t, node)] = (usable, thr)
            if not cands:
                break
            run, schema = _left_counts(cands)
            lefts = (state.mapInPandas(run, schema)
                     .groupBy("tree", "node", "cand")
                     .agg(F.sum("n_left").alias("n_left"), F.sum("pos_left").alias("pos_left"))
                     .collect())
            best: dict = {}
            for r in lefts:
                t, node, c = int(r["tree"]), int(r["node"]), int(r["cand"])
                n, pos = node_info[(t, node)]
                nl, pl = int(r["n_left"]), float(r["pos_left"])
                nr, pr = n - nl, pos - pl
                if nl < self.min_leaf or nr < self.min_leaf:
                    continue
                imp = (nl * _gini(nl, pl) + nr * _gini(nr, pr)) / n
                key = (t, node)
                if key not in best or (imp, c) < best[key][:2]:
                    best[key] = (imp, c)
            for (t, node), (_, c) in best.items():
                feature[start + t, node] = cands[(t, node)][0][c]
                threshold[start + t, node] = cands[(t, node)][1][c]
            if not best:
                break
            step = _advance(feature[start:start + count].copy(),
                            threshold[start:start + count].copy())
            state = state.withColumn("nodes", step(F.col("x"), F.col("nodes"))).checkpoint()
