"""Nearest neighbours and permuted columns against plain versions."""

from __future__ import annotations

import numpy as np

from tests.conftest import sf_dir
from steerage import presets as P
from steerage.plans import model_jobs as M


def test_neighbours_cast_the_vote(spark):
    root = sf_dir("sf0.001")
    votes = {x["passenger_id"]: x["p1"] for x in M.knn_survival(spark, root).collect()}
    listed: dict[int, list] = {}
    for x in M.knn_neighbours(spark, root).orderBy("passenger_id", "neighbour_rank").collect():
        listed.setdefault(x["passenger_id"], []).append(x)
    assert listed.keys() == votes.keys()
    for i, rows in listed.items():
        assert [x["neighbour_rank"] for x in rows] == list(range(1, P.KNN_K + 1))
        assert len({x["neighbour_id"] for x in rows}) == P.KNN_K
        order = [(x["distance"], x["neighbour_id"]) for x in rows]
        assert order == sorted(order)
        assert abs(sum(x["neighbour_survived"] for x in rows) / P.KNN_K - votes[i]) < 1e-9
