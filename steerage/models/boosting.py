"""Gradient-boosted trees under log loss, grown from histograms.

Boosting starts from the prior log-odds.  Every round fits one regression tree to the gradients and adds
it to the score.  A tree grows best-first, the leaf with the largest gain next, up to a number of leaves,
a depth, or both.  Splits are searched on histograms: sums of gradients per tree node, feature and bin.

Rows whose features fall in the same bins take the same way through every tree.  Such rows make up a
cell, which has one score and one gradient, weighed by its rows.  Rows are only looked at one by one to
draw samples of them.

Many models are trained at once, one for each setting and left-out fold.  Where the training rows fit in
a task (``TASK_ROWS``, ``TASK_CELLS``), every task takes some of the models, or some trees of a forest, and
all rows.  Beyond that, every task takes some of the rows and all models, and their histograms are added
up.  Both ways give the same trees to the last bit: gradients are whole numbers, so sums don't depend on order.

Features with few bins are counted together: one pass over the cells fills a histogram of their
combinations, from which the histogram of each feature follows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.models.base import TREE_MISSING, label_double, with_prediction
from steerage.sources.staging import stage

TASK_ROWS = 1 << 24  # a row takes 10 bytes in a task
TASK_CELLS = 1 << 21  # a cell takes some 60 bytes in a task and one for each feature
BLOCK_ROWS = 1 << 17
KEEP_EVERY = 4  # rounds after which the scores of all rows are kept, when rows are spread over tasks
TREES_AT_ONCE = 16  # trees of a forest that grow in the same passes, or in the same task
JOINT_BINS = 1 << 12  # combinations of bins that are counted together
_UNIT = float(1 << 24)  # gradients are rounded to this fraction

TREE_COLUMNS = "model int, tree int, node int, feature int, cut int, below int, above int, value double"


@dataclass(frozen=True)
class BoostedTrees:
    """Settings of one model, and its estimator.

    ``by_rows`` weighs the two sides of a split by their rows, as in classic gradient boosting; otherwise
    they are weighed by curvature.  ``column_sample`` draws features for each tree.

    With ``average`` the trees are a forest instead: each learns the labels themselves, and ``p1`` is their
    mean.  ``node_features`` draws so many features for each node, among those that vary there;
    ``bootstrap`` draws rows with replacement, and ``random_cuts`` draws one cut for each feature, by rank.
    """

    rounds: int = 200
    max_depth: int | None = 3
    leaves: int | None = None
    learning_rate: float = 0.05
    row_subsample: float = 1.0
    column_sample: float = 1.0
    min_leaf: int = 1
    min_weight: float = 1e-3
    l2: float = 0.0
    by_rows: bool = False
    max_bins: int = 64
    average: bool = False
    node_features: int | None = None
    bootstrap: bool = False
    random_cuts: bool = False
    seed: int = 42

    def fit(self, df: DataFrame, features: Sequence[str], label: str = "survived", id_col: str = "passenger_id") -> "FittedBoosting":
        """A model of all rows of ``df`` that have a label."""
        return fit_models([self], df.withColumn("_fold", F.lit(-1)), features, label, "_fold", id_col)[0]


@dataclass
class _Model:
    """A model in training: its settings, the fold that it must not see, and where it starts."""

    number: int
    spec: BoostedTrees
    left_out: int
    start: float = 0.0
    trees: list["Tree"] = field(default_factory=list)


@dataclass(frozen=True)
class Bins:
    """Upper ends of every feature's bins; the last bin has none."""

    edges: tuple[tuple[float, ...], ...]

    @staticmethod
    def fit(df: DataFrame, features: Sequence[str], most: int) -> "Bins":
        """Ends at quantiles of the values, at most ``most`` bins a feature."""
        shares = [i / (most - 1) for i in range(most)]
        found = df.agg(*[F.percentile_approx(_value(c), shares, 10_000).alias(f"q{i}") for i, c in enumerate(features)]).first()
        return Bins(tuple(tuple(sorted(set(q or ()))[:-1]) for q in found))

    @property
    def counts(self) -> np.ndarray:
        return np.array([len(e) + 1 for e in self.edges])

    def of(self, values: np.ndarray) -> np.ndarray:
        """Bin of every value, features as rows."""
        return np.stack([np.searchsorted(np.array(e), values[:, i], "left") for i, e in enumerate(self.edges)]).astype(np.uint8)


def _value(name: str):
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")), F.lit(TREE_MISSING))


class Tree:
    """A tree as lists of nodes; node 0 is the root, and a leaf leads to itself."""

    def __init__(self, spec: BoostedTrees):
        self.spec, self.waiting, self.asked, self.sums = spec, [0], [0], {}
        self.feature, self.cut, self.next, self.depth = [0], [255], [[0, 0]], [0]
        self.gain, self.found, self.parent, self.value = [0.0], [(0, 0, 0)], [0], None

    def bare(self) -> "Tree":
        """The tree without its histograms, to send to tasks."""
        out = copy(self)
        out.sums, out.gain, out.found, out.parent = {}, [], [], []
        return out

    def accept(self, measured: np.ndarray, counts: np.ndarray, turn: int) -> None:
        """Take in the histograms of the nodes in ``asked``, and split further.

        Only the lighter child of a node is measured; the other one has the rest of the node's sums.
        """
        new = dict(zip(self.asked, np.moveaxis(measured, 1, 0)))
        for node, pair in ((n, self.next[n]) for n in {self.parent[n] for n in self.asked if n}):
            whole = self.sums.pop(node)
            new |= {child: whole - new[pair[1 - i]] for i, child in enumerate(pair) if child not in new}
        self.sums |= new
        found = best_splits(np.stack([self.sums[n] for n in self.waiting], 1), counts, self.spec, turn, self.waiting)
        for node, gain, *split in zip(self.waiting, *(x.tolist() for x in found)):
            self.gain[node], self.found[node] = gain, split
        self.waiting, self.asked = [], []
        while not self.waiting:
            chosen, fresh = self._best_first()
            for node in fresh:
                a = len(self.feature)
                self.feature[node], self.cut[node], lighter = self.found[node]
                self.next[node] = [a, a + 1]
                for child in (a, a + 1):
                    self.feature.append(0), self.cut.append(255), self.next.append([child, child]), self.parent.append(node)
                    self.depth.append(self.depth[node] + 1), self.gain.append(0.0), self.found.append((0, 0, 0))
                if self.spec.max_depth is None or self.depth[a] < self.spec.max_depth:
                    self.waiting += [a, a + 1]
                    self.asked.append(a + lighter)
            if not fresh:
                return self._prune(chosen)

    def _best_first(self) -> tuple[list[int], list[int]]:
        """Nodes to split by what is known, and those of them that have no children yet.

        Splits are known for more nodes after each pass; the last choice is the exact one.
        """
        chosen, fresh, queue = [], [], [(-self.gain[0], 0)]
        while queue and (self.spec.leaves is None or len(chosen) + 1 < self.spec.leaves):
            gain, node = heapq.heappop(queue)
            if gain >= -1e-9:
                break
            chosen.append(node)
            if self.next[node][0] == node:
                fresh.append(node)
            else:
                for child in self.next[node]:
                    heapq.heappush(queue, (-self.gain[child], child))
        return chosen, fresh

    def _prune(self, chosen: list[int]) -> None:
        """Keep the chosen splits only; ``leaf`` tells where the nodes below them now belong."""
        keep, self.leaf = set(chosen), list(range(len(self.feature)))
        for node in range(len(self.feature)):
            if node not in keep:
                for child in self.next[node]:
                    self.leaf[child] = self.leaf[node]
                self.feature[node], self.cut[node], self.next[node] = 0, 255, [node, node]

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Give every leaf its value, and drop nodes that no row reaches; returns the values by old node."""
        pull, bend = sums / _UNIT
        size = bend + self.spec.l2
        rate = 1 / self.spec.rounds if self.spec.average else self.spec.learning_rate
        value = np.where(size > 1e-12, rate * pull / np.maximum(size, 1e-12), 0.0)
        old = [0]
        for node in old:
            old += [child for child in self.next[node] if child != node]
        new = {node: i for i, node in enumerate(old)}
        self.next = [[new[a], new[b]] for a, b in (self.next[node] for node in old)]
        self.feature, self.cut, self.depth = ([x[node] for node in old] for x in (self.feature, self.cut, self.depth))
        self.value = np.where([a == i for i, (a, _) in enumerate(self.next)], value[old], 0.0)
        self.sums, self.gain, self.found, self.parent, self.leaf = {}, [], [], [], []
        return value

    def step(self, bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The nodes one level farther down for rows at the nodes ``at``."""
        n = bins.shape[1]
        goes = bins.reshape(-1)[(np.array(self.feature) * n)[at] + np.arange(n)] > np.array(self.cut, np.uint8)[at]
        return np.array(self.next).reshape(-1)[2 * at + goes]

    def place(self, bins: np.ndarray) -> np.ndarray:
        """The node that every row ends in."""
        at = np.zeros(bins.shape[1], np.int64)
        for _ in range(max(self.depth)):
            at = self.step(bins, at)
        return at


def _chance(keys: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A number from 0 to 1 for every row in a round; it depends on the row's key alone."""
    x = keys ^ np.uint64((seed * 1_000_003 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(11)) / float(1 << 53)


_COPIES = np.cumsum([np.exp(-1) / np.prod(range(1, i + 1)) for i in range(9)])  # chance of up to i copies in a bootstrap sample


def _copies(luck: np.ndarray) -> np.ndarray:
    """How often a bootstrap sample holds each row."""
    out = np.zeros(len(luck), np.uint8)
    for chance in _COPIES:
        out += luck > chance
    return out


class _Joint:
    """Features whose bins are counted together, in groups of at most ``JOINT_BINS`` combinations.

    With ``bins`` of all cells, only combinations that occur there are told apart.
    """

    def __init__(self, counts: np.ndarray, bins: np.ndarray | None = None):
        self.groups, self.ends, size = [], np.cumsum(counts), JOINT_BINS
        code = None
        for feature in np.argsort(counts, kind="stable").tolist():
            wide = size * int(counts[feature])
            if self.groups and bins is None and wide <= JOINT_BINS:
                size = wide
                self.groups[-1].append((feature, None))
                continue
            if self.groups and bins is not None:
                joined = code * counts[feature] + bins[feature]
                held = np.zeros(wide, bool)
                held[joined] = True
                if np.count_nonzero(held) <= JOINT_BINS:
                    number = np.cumsum(held) - 1
                    code, size = number[joined], int(number[-1]) + 1
                    self.groups[-1].append((feature, np.where(held, number, -1)))
                    continue
            size, code = int(counts[feature]), None if bins is None else bins[feature].astype(np.int64)
            self.groups.append([(feature, None)])
        self.counts, self.columns = counts, [np.concatenate([np.arange(self.ends[f] - counts[f], self.ends[f]) for f, _ in group]) for group in self.groups]
        self.holds = [self._held(group) for group in self.groups]
        self.sizes = [len(h) for h in self.holds]

    def _held(self, group: list) -> np.ndarray:
        """Which bins of its features each combination of a group stands for."""
        holds = np.zeros((1, 0))
        for feature, number in group:
            n = self.counts[feature]
            holds = np.hstack([np.repeat(holds, n, axis=0), np.tile(np.eye(n), (len(holds), 1))])
            if number is not None:
                holds = holds[number >= 0]
        return holds

    def codes(self, bins: np.ndarray) -> list[np.ndarray]:
        """The combination that every cell has in each group."""
        out = []
        for group in self.groups:
            code = np.zeros(bins.shape[1], np.int64)
            for feature, number in group:
                code = code * self.counts[feature] + bins[feature]
                code = code if number is None else number[code]
            out.append(code.astype(np.uint16))
        return out

    def by_feature(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums per bin of every feature, from sums per combination of every group."""
        out = np.empty((*sums[0].shape[:2], self.ends[-1]))
        for found, holds, columns in zip(sums, self.holds, self.columns):
            out[:, :, columns] = found @ holds
        return out


def _per_cell(values: np.ndarray, ends: np.ndarray | None) -> np.ndarray:
    """Sums over the rows of every cell, as floats; without ``ends`` every row is a cell."""
    return np.diff(np.cumsum(values, dtype=np.int64)[ends - 1], prepend=0).astype(np.float64) if ends is not None else values.astype(np.float64)


def _drawn(model: _Model, turn: int, label: np.ndarray, fold: np.ndarray, keys: np.ndarray, ends: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """What a tree learns from in every cell: different rows, rows with their copies, and positives among those."""
    used = fold != model.left_out if model.left_out >= 0 else np.ones(len(fold), bool)
    if model.spec.row_subsample < 1:
        used &= _chance(keys, model.spec.seed, turn) < model.spec.row_subsample
    if model.spec.bootstrap:
        copies = _copies(_chance(keys, model.spec.seed, turn)) * used
        return _per_cell(copies > 0, ends), _per_cell(copies, ends), _per_cell(copies * label, ends)
    both = used.astype(np.int64) * (1 + ((label > 0).astype(np.int64) << 32))  # rows and positives, added up at once
    if ends is not None:
        both = np.diff(np.cumsum(both)[ends - 1], prepend=0)
    size = (both & 0xFFFFFFFF).astype(np.float64)
    return size, size, (both >> 32).astype(np.float64)


class _Sample:
    """The cells that one tree learns from, with their gradients and curvatures, sorted by the node that they are in.

    ``bins`` and ``score`` are those of cells; ``label``, ``fold`` and ``keys`` those of rows, which lie
    cell by cell up to each of ``ends``.  Only ``drawn`` needs the rows.
    """

    def __init__(self, model: _Model, turn: int, bins: np.ndarray, label: np.ndarray | None, fold: np.ndarray | None, keys: np.ndarray | None,
                 score: np.ndarray, codes: list[np.ndarray] | None = None, ends: np.ndarray | None = None, drawn: tuple[np.ndarray, ...] | None = None):
        self.size, mass, ones = drawn or _drawn(model, turn, label, fold, keys, ends)
        self.bins, self.spec, self.codes = bins, model.spec, codes
        if model.spec.average:
            self.pull, self.bend = ones * _UNIT, mass * _UNIT
        else:
            p = 1 / (1 + np.exp(-score))
            self.pull = ones * np.rint((1 - p) * _UNIT) - (mass - ones) * np.rint(p * _UNIT)
            self.bend = mass * np.rint(p * (1 - p) * _UNIT)
        self.cells = {0: slice(None)}

    def descend(self, tree: Tree) -> None:
        """Hand the cells of every split node on to its children."""
        nodes = list(self.cells)
        for node in nodes:
            below, above = tree.next[node]
            if below != node:
                mine = self.cells.pop(node)
                high = self.bins[tree.feature[node]][mine] > tree.cut[node]
                for child, chosen in ((below, ~high), (above, high)):
                    self.cells[child] = np.flatnonzero(chosen) if isinstance(mine, slice) else mine[chosen]
                nodes += [below, above]

    def counted(self, tree: Tree, joint: _Joint) -> list[np.ndarray]:
        """Sums per asked node and combination of bins: gradient, weight, and rows where leaves have a least size."""
        if self.codes is None:
            self.codes = joint.codes(self.bins)
        self.descend(tree)
        weights = [self.pull, self.size if self.spec.by_rows else self.bend, *([self.size] if self.spec.min_leaf > 1 and not self.spec.by_rows else [])]
        out = [np.empty((len(weights), len(tree.asked), size)) for size in joint.sizes]
        for i, node in enumerate(tree.asked):
            mine = self.cells[node]
            held = [w[mine] for w in weights]
            for sums, code in zip(out, self.codes):
                place = code[mine].astype(np.intp)
                for k, weight in enumerate(held):
                    sums[k, i] = np.bincount(place, weight, sums.shape[2])
        return out if self.spec.min_leaf <= 1 or len(weights) == 3 else [o[[0, 1, 1]] for o in out]

    def histograms(self, tree: Tree, counts: np.ndarray, joint: _Joint | None = None) -> np.ndarray:
        """The sums of ``counted`` per asked node and bin."""
        joint = joint or _Joint(counts)
        return joint.by_feature(self.counted(tree, joint))

    def leaf_sums(self, tree: Tree) -> np.ndarray:
        """Gradient and curvature of every leaf."""
        self.descend(tree)
        self.leaves = [(tree.leaf[node], mine) for node, mine in self.cells.items()]
        out = np.zeros((2, len(tree.leaf)))
        for leaf, mine in self.leaves:
            out[:, leaf] += self.pull[mine].sum(), self.bend[mine].sum()
        return out

    def add_to(self, score: np.ndarray, value: np.ndarray) -> None:
        """Add every leaf's value to the scores of its cells."""
        for leaf, mine in self.leaves:
            score[mine] += value[leaf]


def best_splits(sums: np.ndarray, counts: np.ndarray, spec: BoostedTrees, turn: int, nodes: Sequence[int]) -> tuple[np.ndarray, ...]:
    """Largest gain of every node, its feature, the last bin that goes left, and which side is lighter."""
    feature, ends = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
    before = np.pad(np.cumsum(sums, axis=2), ((0, 0), (0, 0), (1, 0)))
    left = before[:, :, 1:] - before[:, :, (ends - counts)[feature]]
    whole = before[:, :, ends[0], None]
    unit = np.array([_UNIT, 1.0 if spec.by_rows else _UNIT, 1.0][:len(sums)])[:, None, None]
    left, right = left / unit, (whole - left) / unit
    usable = np.ones(len(feature), bool)
    usable[ends - 1] = False
    if spec.column_sample < 1:
        drawn = np.random.default_rng([spec.seed, turn]).permutation(len(counts))[:max(1, int(spec.column_sample * len(counts)))]
        usable &= np.isin(feature, drawn)
    good = usable & (left[1] >= spec.min_weight) & (right[1] >= spec.min_weight)
    if spec.min_leaf > 1:
        good &= (left[2] >= spec.min_leaf) & (right[2] >= spec.min_leaf)

    if spec.node_features:
        good &= _drawn_cuts(sums[1] > 0, counts, spec, turn, nodes)

    def worth(side: np.ndarray) -> np.ndarray:
        return side[0] ** 2 / np.maximum(side[1] + spec.l2, 1e-12)

    gain = np.where(good, worth(left) + worth(right) - worth(whole / unit), -1.0)
    best, node = gain.argmax(1), np.arange(len(gain))
    return gain[node, best], feature[best], best - (ends - counts)[feature[best]], (right[1] < left[1])[node, best].astype(np.int64)


def _drawn_cuts(held: np.ndarray, counts: np.ndarray, spec: BoostedTrees, turn: int, nodes: Sequence[int]) -> np.ndarray:
    """Which cuts every node may choose from; ``held`` tells which bins have rows there."""
    starts, place = np.cumsum(counts) - counts, np.arange(held.shape[1])
    low = np.minimum.reduceat(np.where(held, place, len(place)), starts, axis=1)
    high = np.maximum.reduceat(np.where(held, place, -1), starts, axis=1)
    luck = np.random.default_rng([spec.seed, turn]).random((2, 2 << spec.max_depth, len(counts)))[:, list(nodes)]
    order = np.where(low < high, luck[0], 2.0).argsort(axis=1).argsort(axis=1)
    drawn = np.repeat((order < spec.node_features) & (low < high), counts, axis=1)
    if spec.random_cuts:
        drawn &= place == np.repeat(low + (luck[1] * (high - low)).astype(np.int64), counts, axis=1)
    return drawn


def _tree_rows(model: _Model, first: int = 0) -> pa.RecordBatch:
    """The trees as rows of ``TREE_COLUMNS``, numbered from ``first``."""
    parts = [np.column_stack([np.full(len(t.feature), i), np.arange(len(t.feature)), t.feature, t.cut, t.next]) for i, t in enumerate(model.trees, first)]
    whole = np.concatenate(parts or [np.empty((0, 6), np.int64)]).astype(np.int32)
    columns = [np.full(len(whole), model.number, np.int32), *whole.T, np.concatenate([t.value for t in model.trees] or [np.empty(0)])]
    return pa.record_batch([pa.array(c) for c in columns], [c.split()[0] for c in TREE_COLUMNS.split(", ")])


SCORE_COLUMNS = "model int, rounds int, correct long, n_rows long"


def _held_out(model: _Model, label: np.ndarray, fold: np.ndarray, ends: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Rows of the left-out fold that are predicted right, and all of them."""
    mine = fold == model.left_out
    rows, ones = _per_cell(mine, ends), _per_cell(mine & (label > 0), ends)
    return np.array([np.where(score > 0, ones, rows - ones).sum(), rows.sum()])


def _score_rows(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCORE_COLUMNS.split(", ")]
    return pa.record_batch([pa.array(np.array([r[i] for r in rows], np.int32 if i < 2 else np.int64)) for i in range(4)], names)


class _Blocks:
    """Rows in blocks, cell by cell: bins of the cells as bytes, labels, folds and keys of their rows, written to the shared folder."""

    def __init__(self, df: DataFrame, features: Sequence[str], label: str, fold: str, id_col: str, most_bins: int):
        df = df.where(F.col(label).isNotNull())
        self.bins = bins = Bins.fit(df, features, most_bins)
        width = len(features)
        rows = df.select(label_double(label).alias("_label"), F.col(fold).cast("int").alias("_fold"), F.xxhash64(id_col).alias("_key"),
                         *[_value(c).alias(f"f{i}") for i, c in enumerate(features)])

        def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                found = np.ascontiguousarray(bins.of(np.column_stack([part[f"f{i}"].to_numpy() for i in range(width)])).T)
                cells = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(found), [None, pa.py_buffer(found)]).cast(pa.binary())
                yield pa.record_batch({"bins": cells, "label": part["_label"].cast(pa.int8(), safe=False), "fold": part["_fold"].cast(pa.int8()), "key": part["_key"]})

        def packed(rows: pa.Table) -> pa.RecordBatch:
            found = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(-1, width)
            ends = np.append(np.flatnonzero((found[1:] != found[:-1]).any(1)) + 1, len(found)).astype(np.int32)
            return pa.record_batch({
                "n": pa.array([len(found)], pa.int64()), "cells": pa.array([len(ends)], pa.int64()), "bins": [found[ends - 1].T.tobytes()], "ends": [ends.tobytes()],
                **{c: [rows[c].to_numpy().tobytes()] for c in ("label", "fold", "key")}, "scores": pa.array([None], pa.binary())})

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in batches:
                held, n = [*held, batch], n + batch.num_rows
                if n >= BLOCK_ROWS:
                    yield packed(pa.Table.from_batches(held))
                    held, n = [], 0
            if n:
                yield packed(pa.Table.from_batches(held))

        self.columns = "n long, cells long, bins binary, ends binary, label binary, fold binary, key binary, scores binary"
        rows = rows.mapInArrow(binned, "bins binary, label byte, fold byte, key long").hint("rebalance", "bins").sortWithinPartitions("bins")
        self.table = stage(rows.mapInArrow(pack, self.columns), "boosting-blocks", cache=False)
        self.rows, self.cells = (x or 0 for x in self.table.agg(F.sum("n"), F.sum("cells")).first())

    def label_counts(self) -> pd.DataFrame:
        """Rows and positives of every fold."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, label, fold, *_ in _unpacked(batch):
                    names = np.unique(fold)
                    yield pa.record_batch({"fold": names.astype(np.int32), "n": pa.array([int((fold == f).sum()) for f in names], pa.int64()),
                                           "ones": pa.array([int(label[fold == f].sum()) for f in names], pa.int64())})
        return self.table.mapInArrow(count, "fold int, n long, ones long").groupBy("fold").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).toPandas()


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row in batch.to_pylist():
        kinds = (("label", np.uint8), ("fold", np.int8), ("key", np.uint64), ("ends", np.int32))
        scores = None if row["scores"] is None else np.frombuffer(row["scores"]).reshape(-1, row["cells"])
        yield np.frombuffer(row["bins"], np.uint8).reshape(-1, row["cells"]), *(np.frombuffer(row[c], t) for c, t in kinds), scores


def _train_in_tasks(models: list[_Model], blocks: _Blocks, stops: Sequence[int]) -> DataFrame:
    """Each task trains one model, or some trees of a forest, on all rows; their number is bounded.

    Returns the held-out scores after each number of rounds in ``stops``, or the trees without any.
    """
    spark, counts = blocks.table.sparkSession, blocks.bins.counts
    parts = [p[:5] for b in blocks.table.toArrow().to_batches() for p in _unpacked(b)]
    bins = np.concatenate([np.empty((len(counts), 0), np.uint8), *[p[0] for p in parts]], axis=1)
    data = spark.sparkContext.broadcast((bins, [p[1:] for p in parts]))
    jobs = []
    for model in models:
        step = TREES_AT_ONCE if model.spec.average and not stops else max(model.spec.rounds, 1)
        jobs += [(model.number, a, min(a + step, model.spec.rounds)) for a in range(0, max(model.spec.rounds, 1), step)]
    jobs.sort(key=lambda j: -(j[2] - j[1]) * (models[j[0]].spec.max_depth or models[j[0]].spec.leaves))  # the longest first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, rows = data.value
        joint = _Joint(counts, bins)
        codes = joint.codes(bins)

        def drawn(model: _Model, turn: int) -> tuple[np.ndarray, ...]:
            found = [_drawn(model, turn, *r) for r in rows]
            return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0),) * 3

        for number, begin, end in (jobs[i] for b in batches for i in b["id"].to_pylist()):
            model, found = models[number], []
            score = np.full(bins.shape[1], model.start)
            always = None if model.spec.row_subsample < 1 or model.spec.bootstrap else drawn(model, 0)
            for turn in range(begin, end):
                sample, tree = _Sample(model, turn, bins, None, None, None, score, codes, drawn=always or drawn(model, turn)), Tree(model.spec)
                while tree.waiting:
                    tree.accept(sample.histograms(tree, counts, joint), counts, turn)
                value = tree.finish(sample.leaf_sums(tree))
                if stops or not model.spec.average:
                    sample.add_to(score, value)
                if turn + 1 in stops:
                    at = np.cumsum([0] + [len(r[3]) for r in rows])
                    right = sum(_held_out(model, *r[:2], r[3], score[a:b]) for r, a, b in zip(rows, at, at[1:]))
                    found.append((number, turn + 1, *map(int, right)))
                if not stops:
                    model.trees.append(tree)
            yield _score_rows(found) if stops else _tree_rows(model, begin)
            model.trees.clear()

    return spark.range(0, len(jobs), 1, len(jobs)).mapInArrow(run, SCORE_COLUMNS if stops else TREE_COLUMNS)


def _train_over_rows(models: list[_Model], blocks: _Blocks, stops: Sequence[int]) -> DataFrame:
    """Each task takes some blocks of rows and all models; what they find is added up.

    The driver gets sums per model, node and bin, whose number does not depend on the rows.
    """
    spark, counts = blocks.table.sparkSession, blocks.bins.counts
    table = kept = blocks.table.coalesce(spark.sparkContext.defaultParallelism).persist()
    joint, found, fresh = _Joint(counts), [], {m.number: [] for m in models}

    def scorer():
        """Scores of a block by the trees grown so far: those kept with the rows, and the trees since then."""
        starts, recent = [m.start for m in models], {n: list(t) for n, t in fresh.items()}

        def scores(bins: np.ndarray, written: np.ndarray | None, number: int) -> np.ndarray:
            score = np.full(bins.shape[1], starts[number]) if written is None else written[number].copy()
            for tree in recent[number]:
                score += tree.value[tree.place(bins)]
            return score
        return scores

    def summed(measure, wanted: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
        """``measure(model, turn, *block)`` of all blocks, added up for each of the ``wanted`` models and turns."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {}
            for batch in batches:
                for block in _unpacked(batch):
                    codes = joint.codes(block[0])
                    for key in wanted:
                        total[key] = measure(*key, codes, *block) + total.get(key, 0)
            for (number, turn), sums in total.items():
                yield pa.record_batch({"model": np.array([number], np.int32), "turn": np.array([turn], np.int32), "sums": [sums.tobytes()]})
        out = {}
        for row in table.mapInArrow(run, "model int, turn int, sums binary").toArrow().to_pylist():
            key = row["model"], row["turn"]
            out[key] = np.frombuffer(row["sums"]) + out.get(key, 0)
        return out

    bare = [replace(m, trees=[]) for m in models]
    step = 0
    while any(len(m.trees) < m.spec.rounds for m in models):
        trees = {}
        for m in models:
            done = len(m.trees)
            for turn in range(done, min(done + (TREES_AT_ONCE if m.spec.average else 1), m.spec.rounds)):
                trees[m.number, turn] = Tree(m.spec)
        scores = scorer()

        def sample(number: int, turn: int, codes, bins, label, fold, keys, ends, written) -> _Sample:
            score = None if bare[number].spec.average else scores(bins, written, number)
            return _Sample(bare[number], turn, bins, label, fold, keys, score, codes, ends)

        while any(t.waiting for t in trees.values()):
            growing = {k: t.bare() for k, t in trees.items() if t.waiting}
            sums = summed(lambda n, turn, *b: sample(n, turn, *b).histograms(growing[n, turn], counts, joint), list(growing))
            for key in growing:
                tree = trees[key]
                tree.accept(sums[key].reshape(2 + (tree.spec.min_leaf > 1), len(tree.asked), -1), counts, key[1])
        grown = {k: t.bare() for k, t in trees.items()}
        sums = summed(lambda n, turn, *b: sample(n, turn, *b).leaf_sums(grown[n, turn]), list(grown))
        for (n, turn), tree in trees.items():
            tree.finish(sums[n, turn].reshape(2, -1))
            models[n].trees.append(tree)
            fresh[n].append(tree)
        ended = [(n, len(models[n].trees)) for n in {n for n, _ in trees} if len(models[n].trees) in stops]
        if ended:
            scores = scorer()
            right = summed(lambda n, turn, _, bins, label, fold, keys, ends, written: _held_out(
                bare[n], label, fold, ends, scores(bins, written, n)), ended)
            found += [(*key, *map(int, right[key])) for key in ended]
        step += 1
        if step % KEEP_EVERY == 0:
            scores = scorer()

            def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for i, (bins, *_, written) in enumerate(_unpacked(batch)):
                        row = batch.slice(i, 1)
                        new = np.stack([scores(bins, written, m.number) for m in bare]).tobytes()
                        yield row.set_column(row.schema.get_field_index("scores"), "scores", pa.array([new]))
            table = table.mapInArrow(keep, blocks.columns).persist()
            table.count()
            kept.unpersist()
            kept, fresh = table, {m.number: [] for m in models}
    kept.unpersist()
    if stops:
        return spark.createDataFrame(found, SCORE_COLUMNS)
    return spark.createDataFrame(pa.Table.from_batches([_tree_rows(m) for m in models])).to(spark.createDataFrame([], TREE_COLUMNS).schema)


def _trained(specs: Sequence[BoostedTrees], folds: Sequence[int], blocks: _Blocks, stops: Sequence[int] = ()) -> DataFrame:
    known = blocks.label_counts()
    models = []
    for i, (spec, left_out) in enumerate(zip(specs, folds)):
        seen = known[known["fold"] != left_out] if left_out >= 0 else known
        n, ones = int(seen["n"].sum()), int(seen["ones"].sum())
        start = -0.5 if spec.average else float(np.log((ones + 1e-9) / (n - ones + 1e-9))) if n else 0.0
        models.append(_Model(i, spec, left_out, start))
    train = _train_in_tasks if blocks.rows <= TASK_ROWS and blocks.cells <= TASK_CELLS else _train_over_rows
    return train(models, blocks, stops), models


def fit_models(specs: Sequence[BoostedTrees], df: DataFrame, features: Sequence[str], label: str, fold: str, id_col: str,
               left_out: Sequence[int] | None = None) -> list["FittedBoosting"]:
    """One model for each of ``specs``, trained together; ``left_out`` names the fold that each must not see."""
    blocks = _Blocks(df, features, label, fold, id_col, max(s.max_bins for s in specs))
    trees, models = _trained(specs, left_out or [-1] * len(specs), blocks)
    trees = trees.toPandas()
    return [FittedBoosting(tuple(features), blocks.bins, m.start, trees[trees["model"] == m.number].drop(columns="model"), m.spec.average) for m in models]


def fold_accuracies(specs: Sequence[BoostedTrees], df: DataFrame, features: Sequence[str], label: str, fold: str, id_col: str, k: int) -> list[list[float]]:
    """Accuracy of every setting on each of ``k`` folds, by a model of the other folds.

    Settings that differ only in their rounds share one model, which is scored after each number of rounds.
    """
    blocks = _Blocks(df, features, label, fold, id_col, max(s.max_bins for s in specs))
    groups = {}

    def kind(spec: BoostedTrees) -> BoostedTrees:
        return spec if spec.average else replace(spec, rounds=0)

    for spec in specs:
        groups.setdefault(kind(spec), set()).add(spec.rounds)
    alike = [replace(s, rounds=max(r)) for s, r in groups.items()]
    scores, _ = _trained([s for s in alike for _ in range(k)], list(range(k)) * len(alike), blocks, sorted({s.rounds for s in specs}))
    found = {(r["model"], r["rounds"]): r["correct"] / r["n_rows"] if r["n_rows"] else 0.0 for r in scores.collect()}
    place = {kind(s): i * k for i, s in enumerate(alike)}
    return [[found[place[kind(s)] + i, s.rounds] for i in range(k)] for s in specs]


@dataclass(frozen=True)
class FittedBoosting:
    """Trees with bins as cuts; ``trees`` has the columns of ``TREE_COLUMNS`` without the model."""

    features: tuple[str, ...]
    bins: Bins
    start: float
    trees: pd.DataFrame
    average: bool = False

    def _score(self):
        """A function from a frame of feature values to log-odds."""
        nodes = self.trees.sort_values(["tree", "node"])
        first = np.flatnonzero(np.diff(nodes["tree"].to_numpy(), prepend=-1))
        base = np.repeat(first, np.diff([*first, len(nodes)]))
        feature, value = nodes["feature"].to_numpy(np.int64), nodes["value"].to_numpy()
        cut, bins, start = nodes["cut"].to_numpy(np.uint8), self.bins, self.start
        nexts = np.column_stack([nodes["below"].to_numpy() + base, nodes["above"].to_numpy() + base]).astype(np.int64).reshape(-1)

        def score(values: np.ndarray) -> np.ndarray:
            n = len(values)
            binned, out, rows = bins.of(values).reshape(-1), np.full(n, start), np.arange(n)
            begins = feature * n
            for root in first:
                at = np.full(n, root)
                while True:
                    goes = binned.take(begins.take(at) + rows) > cut.take(at)
                    below = nexts.take(2 * at + goes)
                    if (below == at).all():
                        break
                    at = below
                out += value.take(at)
            return out
        return score

    def transform(self, df: DataFrame) -> DataFrame:
        score, average = self._score(), self.average

        @F.pandas_udf("double")
        def chance(rows: pd.DataFrame) -> pd.Series:
            found = score(rows.to_numpy(np.float64))
            return pd.Series(np.clip(found + 0.5, 0, 1) if average else 1 / (1 + np.exp(-found)))

        return with_prediction(df, chance(F.struct(*[_value(c).alias(f"f{i}") for i, c in enumerate(self.features)])))
