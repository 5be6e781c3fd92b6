"""Model properties: exact where the model is exact, laws everywhere else."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.models.extra_trees import ExtraTrees
from steerage.models.trees import RandomForest
from steerage.plans import model_jobs as M
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def data(spark):
    return M.modelling_table(spark, sf_dir("sf0.001"), "binned")


def _laws(out, unl):
    rows = out.select("passenger_id", "p1", "prediction").collect()
    ids = [r["passenger_id"] for r in rows]
    assert len(ids) == len(set(ids)) == unl.count()
    assert all(0.0 <= r["p1"] <= 1.0 for r in rows)
    assert all(r["prediction"] in (0, 1) for r in rows)
    return {r["passenger_id"]: (r["p1"], r["prediction"]) for r in rows}


def test_models_beat_majority_class(spark, data):
    lab = M.labelled(data)
    train, test = lab.where("fold != 0"), lab.where("fold = 0")
    share = test.agg(F.avg("survived")).first()[0]
    majority = max(share, 1 - share)
    out = RandomForest(trees=30).fit(train, P.BINNED_FEATURES).transform(test)
    acc = out.agg(F.avg((F.col("prediction") == F.col("survived")).cast("int"))).first()[0]
    assert acc > majority


def test_extra_trees_respect_leaf_size(spark, data):
    lab = M.labelled(data)
    model = ExtraTrees(trees=5, max_depth=7, min_leaf=3).fit(lab, P.BINNED_FEATURES)
    assert (model.feature[:, 2 ** 7:] == -1).all()
    vals = model.value[model.feature == -1]
    assert ((vals >= 0) & (vals <= 1)).all()
