"""Nearest neighbours by cosine, found through a few random projections.

Unit vectors are projected with normal random numbers.  The squared distance of two projections, over
the squared distance of the vectors, then follows a chi-square distribution whatever the data.  A
kd-tree gives the projections next to a query first, and their vectors are compared in full.  The
search stops when the next projection lies so far away that, by that distribution, a vector nearer than
those found would hardly ever be there.

The tree's upper part, fitted to a sample, deals the vectors out to cells; each cell has a tree of its
own.  A query visits the cell that it lies in, and then the other cells that the test does not rule out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.rows import staged
from steerage.session import table_path

_PROJECTIONS = 10  # even, see ``chi_square``
_LEAF = 256  # vectors in a leaf of a cell's tree
_SAMPLE = 1 << 16  # projections that the cells are fitted to
_CELL, _FULL, _CELLS = 1 << 12, 1 << 18, 1 << 12  # vectors in a cell: usual least, most; most cells before they are split
_QUERIES = 256


def chi_square(x: float, degrees: int) -> float:
    """Share of a chi-square distribution below x, for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def _reach(certainty: float) -> float:
    """How much farther apart projections may be than vectors, both squared, before the test holds."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (low, middle) if chi_square(middle, _PROJECTIONS) >= certainty else (middle, high)
    return high


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if not len(sizes) or (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1) if len(sizes) else np.empty((0, 0))
    out = np.zeros((len(sizes), sizes.max()), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _doubles(m: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled by powers of two so that their squares stay in range."""
    m = m.astype(np.float64)
    return np.ldexp(m, -np.frexp(np.abs(m).max(1, keepdims=True))[1])


def _widened(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1])))


def _lists(m: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), pa.array(m.ravel()))


class KdTree:
    """A complete binary tree that halves points at the median of their widest coordinate."""

    def __init__(self, at: np.ndarray, depth: int):
        self.depth, self.axis, self.cut = depth, np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        todo = [(1, at)]
        while todo:
            node, mine = todo.pop()
            if node < 1 << depth and len(mine):
                self.axis[node] = axis = int(np.argmax(np.ptp(mine, axis=0)))
                self.cut[node] = cut = np.median(mine[:, axis])
                right = mine[:, axis] > cut
                todo += [(2 * node, mine[~right]), (2 * node + 1, mine[right])]

    def leaf(self, at: np.ndarray) -> np.ndarray:
        node = np.ones(len(at), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (at[np.arange(len(at)), self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)


def _apart(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    out = np.zeros((len(at), len(low)))
    for k in range(at.shape[1]):
        x = at[:, k, None]
        out += np.maximum(0, np.maximum(low[:, k] - x, x - high[:, k])) ** 2
    return out


class _Cell:
    """The vectors of one cell, sorted by the leaves of a kd-tree over their projections."""

    def __init__(self, vectors: np.ndarray, at: np.ndarray, ids: list[list[int]]):
        leaf = KdTree(at, max(0, (len(at) // _LEAF).bit_length())).leaf(at)
        order = np.argsort(leaf, kind="stable")
        self.starts = np.append(np.unique(leaf[order], return_index=True)[1], len(leaf))
        self.vectors, at = _doubles(vectors[order]), at[order]
        self.ids = [ids[i] for i in order]
        self.least = np.array([i[0] for i in self.ids])
        self.length = np.sqrt((self.vectors ** 2).sum(1))
        self.low, self.high = (f.reduceat(at, self.starts[:-1], axis=0) for f in (np.minimum, np.maximum))

    def nearest(self, vectors: np.ndarray, at: np.ndarray, within: np.ndarray, count: int, reach: float) -> Iterator[tuple[int, float, int]]:
        """Up to ``count`` (query, cosine, id) for each query, nearest first, ties to smaller ids.

        ``within`` is the squared distance that a neighbour must not exceed.
        """
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, mine = _widened(_doubles(vectors), width), _widened(self.vectors, width)
        length = np.sqrt((vectors ** 2).sum(1))
        apart = _apart(at, self.low, self.high)
        order = np.argsort(apart, axis=1)
        apart = np.take_along_axis(apart, order, axis=1)
        within, first, step = within.copy(), 0, 1
        who, score, what = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        while first < len(self.low):
            query, k = np.nonzero(apart[:, first:first + step] <= reach * within[:, None] + 1e-6)
            if not len(query):
                break
            leaf, pairs = order[query, first + k], []
            by_leaf = np.argsort(leaf, kind="stable")
            for some in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                a, b = self.starts[leaf[some[0]]:leaf[some[0]] + 2]
                asking = query[some]
                cosine = (vectors[asking] / length[asking, None]) @ (mine[a:b] / self.length[a:b, None]).T
                i, j = np.nonzero(2 - 2 * cosine <= within[asking, None] + 1e-9)
                pairs.append((asking[i], a + j))
            new_who, new_what = map(np.concatenate, zip(*pairs))
            # One order of summation for all pairs, so that equal vectors get equal scores.
            new_score = np.concatenate([(vectors[new_who[i:i + 65536]] * mine[new_what[i:i + 65536]]).sum(1) for i in range(0, max(1, len(new_who)), 65536)])
            new_score /= length[new_who] * self.length[new_what]
            who, score, what = np.append(who, new_who), np.append(score, new_score), np.append(what, new_what)
            best = np.lexsort((self.least[what], -score, who))
            who, score, what = who[best], score[best], what[best]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            last = rank == count - 1
            within[who[last]] = np.minimum(within[who[last]], 2 - 2 * score[last])
            who, score, what = (x[rank < count] for x in (who, score, what))
            first, step = first + step, step * 2
        for i, s, w in zip(who.tolist(), score.tolist(), what.tolist()):
            for found in self.ids[w]:
                yield i, s, found


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors with a key of their content and their projections."""
    for batch in batches:
        column = batch["vector"]
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        whole = np.bincount(row[np.flatnonzero(values)], minlength=len(sizes)) > 0
        whole[row[~np.isfinite(values)]] = False  # nulls have become NaN
        if whole.any():
            batch = batch.filter(pa.array(whole))
            vectors = _matrix(batch["vector"]) + 0.0  # no negative zeros
            normal = np.random.default_rng(0).standard_normal((vectors.shape[1], _PROJECTIONS))
            scaled = _doubles(vectors)
            at = scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True)) @ normal
            keys = [hashlib.blake2b((v if v[-1] else np.trim_zeros(v, "b")).tobytes(), digest_size=16).digest() for v in vectors]
            yield pa.record_batch({"id": batch["id"], "key": pa.array(keys), "vector": batch["vector"], "at": _lists(at)})


def _answer(count: int, reach: float):
    """Rows come sorted by cell, its vectors before its queries, so that queries only stream past."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, cell = None, [], None
        for batch in batches:
            marks = np.column_stack([batch[c].to_numpy() for c in ("cell", "part", "query")])
            bounds = [0, *(np.flatnonzero((np.diff(marks, axis=0) != 0).any(1)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for a, b in zip(bounds[:-1], bounds[1:]):
                rows, here = batch.slice(a, b - a), tuple(marks[a, :2])
                if here != place:
                    place, parts, cell = here, [], None
                if not marks[a, 2]:
                    parts.append(rows)
                    continue
                if cell is None and parts:
                    table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    cell = _Cell(_matrix(table["vector"]), _matrix(table["at"]), table["ids"].to_pylist())
                for i in range(0, len(rows) if cell else 0, _QUERIES):
                    some = rows.slice(i, _QUERIES)
                    found = list(cell.nearest(_matrix(some["vector"]), _matrix(some["at"]), some["within"].to_numpy(), count, reach))
                    if found:
                        who, score, ids = zip(*found)
                        yield pa.record_batch({"key": some["key"].take(pa.array(who)), "score": pa.array(score, pa.float64()), "id": pa.array(ids, pa.int64())})
    return run


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       certainty: float = 0.97) -> DataFrame:
    """The ``k`` rows nearest by cosine to every row for which ``asks`` holds, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores go to smaller ids.  A
    neighbour is missed with a chance of 1 - ``certainty`` at most.  Rows without an id, and vectors that
    are null, empty, zero or hold a null or a number that is not finite, take no part.  A vector shorter
    than another counts as if zeros followed.  Equal vectors are compared once.  Rows that repeat an id
    and vector count as one.  An empty table gives an empty result; other columns are ignored.
    """
    kind = vectors.schema[vector_col].dataType.simpleString()
    reach, many = _reach(certainty), k + 1  # a query finds itself too
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), asks.alias("asks"))

    def projected(rows: DataFrame) -> DataFrame:
        return rows.select("id", "vector").mapInArrow(_project, f"id long, key binary, vector {kind}, at array<double>")

    asking = staged(projected(rows.where("asks")).dropDuplicates(["key", "id"]), "queries")
    nth = F.dense_rank().over(Window.partitionBy("key").orderBy("id"))
    points = projected(rows).withColumn("nth", nth).where(F.col("nth") <= many)
    points = staged(points.groupBy("key").agg(F.first("vector").alias("vector"), F.first("at").alias("at"), F.array_sort(F.collect_set("id")).alias("ids")), "vectors")

    size = max(1, points.count())
    sample = points.where(F.crc32("key") < int(2 ** 32 * min(1.0, _SAMPLE / size))).select("at").toArrow()["at"]
    depth = math.ceil(math.log2(min(_CELLS, max(1, min(64, size / _CELL), size / _FULL))))
    tree = KdTree(np.concatenate([_matrix(c).reshape(-1, _PROJECTIONS) for c in sample.chunks] or [np.empty((0, _PROJECTIONS))]), depth)
    parts = math.ceil(size / (_FULL << depth))

    def in_cells(rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("cell", pa.array(tree.leaf(_matrix(batch["at"]).reshape(-1, _PROJECTIONS))))
        return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("cell", T.LongType())]))

    points = in_cells(points).withColumn("part", F.pmod(F.crc32("key"), F.lit(parts)))

    def ask(queries: DataFrame) -> DataFrame:
        """The nearest of each cell to the queries that visit it."""
        shared = ["cell", "part", "key", "vector", "at"]
        held = points.select(*shared, "ids", F.lit(0).alias("query"), F.lit(4.0).alias("within"))
        queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        queries = queries.select(*shared, F.lit(None).cast("array<long>").alias("ids"), F.lit(1).alias("query"), "within")
        return held.unionByName(queries).repartition("cell", "part").sortWithinPartitions("cell", "part", "query") \
            .mapInArrow(_answer(many, reach), "key binary, score double, id long")

    def best(found: DataFrame) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
        return found.withColumn("nth", nth).where(F.col("nth") <= many).drop("nth")

    queries = staged(in_cells(asking.dropDuplicates(["key"])).withColumn("within", F.lit(4.0)), "query-vectors")
    near = staged(best(ask(queries)), "own-cell")
    found = near.groupBy("key").agg(F.when(F.count("*") == many, 2 - 2 * F.min("score")).otherwise(4.0).alias("within"))

    ends = [f(F.col("at")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(_PROJECTIONS)]
    boxes = points.groupBy("cell").agg(*ends).toArrow()  # one row per cell
    names, box = boxes["cell"].to_numpy(), np.column_stack([boxes[c].to_numpy() for c in boxes.column_names[1:]])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(_matrix(batch["at"]).reshape(-1, _PROJECTIONS), box[:, :_PROJECTIONS], box[:, _PROJECTIONS:])
            open_ = (apart <= reach * batch["within"].to_numpy()[:, None] + 1e-6) & (names != batch["cell"].to_numpy()[:, None])
            yield batch.append_column("cells", pa.array([names[o] for o in open_], pa.list_(pa.int64())))

    queries = queries.drop("within").join(found, "key", "left").fillna(4.0, ["within"])
    queries = queries.mapInArrow(other_cells, T.StructType([*queries.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))]))
    found = best(near.unionByName(ask(queries.withColumn("cell", F.explode("cells")))))
    found = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    found = asking.select(F.col("id").alias("query_id"), "key").join(found, "key").select("query_id", F.posexplode(others).alias("rank", "found"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), "found.id", "found.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
