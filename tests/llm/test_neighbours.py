"""Nearest neighbours against all cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from steerage.llm import neighbours
from tests.conftest import sf_dir


def usable(vector) -> bool:
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all()) and any(vector)


def all_cosines(rows: list[tuple], k: int = 5) -> dict[int, list[tuple[int, float]]]:
    rows = sorted({i: v for i, v in rows if usable(v)}.items())
    ids, width = np.array([i for i, _ in rows]), max(len(v) for _, v in rows)
    vectors = np.array([np.pad(np.array(v, float), (0, width - len(v))) for _, v in rows])
    length = np.sqrt((vectors ** 2).sum(1))
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round((vectors * vectors[i]).sum(1) / (length * length[i]), 12)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def recall(found: list, want: dict) -> float:
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.id, r.score, r["rank"]))
    assert got.keys() == want.keys()
    for query, rows in got.items():
        assert [r for _, _, r in rows] == list(range(1, len(want[query]) + 1))
        assert [s for _, s, _ in rows] == sorted((s for _, s, _ in rows), reverse=True)
    hits = sum(len({i for i, _, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    return hits / sum(map(len, want.values()))


def test_embeddings(spark):
    for sf in ("odd", "sf0.1"):
        vectors = spark.read.parquet(f"{sf_dir(sf)}/embeddings.parquet")
        found = neighbours.embedding_neighbours(spark, sf_dir(sf)).withColumnRenamed("vec_id", "id").collect()
        assert recall(found, all_cosines(vectors.select("vec_id", "embedding").collect())) >= 0.95


def test_copies_and_unusable_vectors(spark):
    r = np.random.default_rng(1)
    centres, rows = r.normal(size=(30, 12)), []
    for i in range(5000):
        v = (centres[0] if i % 3 == 0 else centres[r.integers(30)] + r.normal(size=12) / 10).tolist()
        v = None if i % 97 == 0 else [] if i % 99 == 0 else [0.0] * 12 if i % 101 == 0 else v
        if v:
            v = v[:-1] + [float("nan")] if i % 103 == 0 else v[:-1] + [None] if i % 107 == 0 else v[:5] if i % 109 == 0 else [x * 2.0 ** 600 for x in v] if i % 7 == 1 else v
        rows.append((i, v, "x"))
    table = spark.createDataFrame([*rows, *rows[:100], (None, [1.0], "x")], "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    small = [(i, v and [None if x is None else x / 2.0 ** 600 if abs(x) > 1e100 else x for x in v]) for i, v, _ in rows]
    want = all_cosines(small)
    assert recall(found, want) >= 0.95
    # Queries that are one of the many copies have only copies beside them, the smallest ids first.
    copies = [i for i, v in small if v == centres[0].tolist()]
    for query in (q for q in want if q in copies):
        assert [x.id for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == query] == [i for i in copies if i != query][:5]


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0)
    assert [(r["rank"], r.id, r.score) for r in found.orderBy("rank").collect()] == [(1, 1, 0.0), (2, 2, -1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_chi_square():
    assert abs(neighbours.chi_square(18.307, 10) - 0.95) < 1e-4 and abs(neighbours.chi_square(5.991, 2) - 0.95) < 1e-4
