"""Boosted trees: their start, their size, and equal trees from both ways of training."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from steerage import presets as P
from steerage.models import boosting
from steerage.models.boosting import BoostedTrees
from steerage.models.trees import GradientBoosting, bagged_forest, leaf_budget_boosting, random_cut_forest
from steerage.plans import model_jobs as M
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def rows(spark):
    return M.labelled(M.modelling_table(spark, sf_dir("sf0.001"), "ticket"))


def leaves(model) -> np.ndarray:
    return model.trees[model.trees["below"] == model.trees["node"]].groupby("tree").size().to_numpy()


def test_starts_from_the_prior(rows):
    share = rows.agg({"survived": "avg"}).first()[0]
    chances = GradientBoosting(rounds=0).fit(rows, P.TICKET_FEATURES).transform(rows).select("p1").distinct().collect()
    assert len(chances) == 1 and math.isclose(chances[0].p1, share, rel_tol=1e-6)


def test_first_tree_is_scaled_by_the_learning_rate(rows):
    whole, part = (BoostedTrees(rounds=1, learning_rate=r).fit(rows, P.TICKET_FEATURES).trees["value"].to_numpy() for r in (1.0, 0.1))
    assert np.allclose(whole * 0.1, part) and abs(whole).max() > 0


def test_trees_keep_their_budget(rows):
    for budget in (7, 15, 31):
        model = leaf_budget_boosting(rounds=5, leaves=budget, min_leaf=5).fit(rows, P.TICKET_FEATURES)
        assert (leaves(model) == budget).all()
    assert leaves(BoostedTrees(rounds=5, max_depth=2).fit(rows, P.TICKET_FEATURES)).max() <= 4


def test_best_first_takes_the_largest_gains():
    """A node that is searched ahead of its turn must not push out a better split elsewhere."""
    rng = np.random.default_rng(3)
    bins, counts = rng.integers(0, 12, (4, 4000)).astype(np.uint8), np.full(4, 12)
    score = np.zeros(4000)
    label = (rng.random(4000) < 1 / (1 + np.exp((bins[0] > 5) * (5.0 - bins[1]) - (bins[2] > 9)))).astype(np.uint8)
    model = boosting._Model(0, BoostedTrees(max_depth=None, leaves=9, min_leaf=20), -1)

    def grown(spec, one_by_one: bool):
        model.spec = spec
        sample, tree = boosting._Sample(model, 0, bins, label, np.zeros(4000, np.int8), np.arange(4000, dtype=np.uint64), score), boosting.Tree(spec)
        if one_by_one:
            choose = tree._best_first
            tree._best_first = lambda: (lambda chosen, fresh: (chosen, fresh[:1]))(*choose())
        while tree.waiting:
            tree.accept(sample.histograms(tree, counts), counts, 0)
        tree.finish(sample.leaf_sums(tree))
        return sorted(tree.value[tree.place(bins)].tolist())

    assert grown(model.spec, False) == grown(model.spec, True)


def test_cells_are_looked_up_by_node():
    """A level costs no more than its cells: each is in one node, and only the lighter child of a node is counted."""
    rng = np.random.default_rng(4)
    bins, counts = rng.integers(0, 12, (3, 5000)).astype(np.uint8), np.full(3, 12)
    label = (bins[0] + bins[1] > 9).astype(np.uint8)
    model = boosting._Model(0, BoostedTrees(max_depth=4), -1)
    sample = boosting._Sample(model, 0, bins, label, np.zeros(5000, np.int8), np.arange(5000, dtype=np.uint64), np.zeros(5000))
    tree = boosting.Tree(model.spec)
    while tree.waiting:
        asked, sums = list(tree.asked), sample.histograms(tree, counts)
        held = [np.arange(5000)[mine] for mine in sample.cells.values()]
        assert np.sort(np.concatenate(held)).tolist() == list(range(5000))
        assert asked == [0] or sum(len(sample.cells[n]) for n in asked) <= 2500 + len(asked)
        tree.accept(sums, counts, 0)
    value, score = tree.finish(sample.leaf_sums(tree)), np.zeros(5000)
    sample.add_to(score, value)
    assert score.tolist() == tree.value[tree.place(bins)].tolist()


def test_rows_spread_over_tasks_give_the_same_trees(rows, monkeypatch):
    specs = [GradientBoosting(rounds=3), bagged_forest(trees=3), random_cut_forest(trees=3), leaf_budget_boosting(rounds=2, leaves=6), BoostedTrees(rounds=3, max_depth=3, row_subsample=0.8, column_sample=0.5, l2=1.0)]

    def results():
        models = boosting.fit_models(specs, rows, P.TICKET_FEATURES, "survived", "fold", "passenger_id", [-1, 1, 3, 2, 0])
        return [m.trees.reset_index(drop=True) for m in models], boosting.fold_accuracies(specs[:1], rows, P.TICKET_FEATURES, "survived", "fold", "passenger_id", 2)

    monkeypatch.setattr(boosting, "KEEP_EVERY", 2)
    trees, scores = results()
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    spread, spread_scores = results()
    assert all(a.equals(b) for a, b in zip(trees, spread)) and scores == spread_scores


def test_equal_rows_are_counted_once(spark):
    """Trees take work for different rows: a table that holds every row many times has no more cells, and learns the same."""
    once = spark.range(300).selectExpr("id passenger_id", "id % 7 a", "id % 11 b", "int(id % 7 + id % 11 > 8) survived", "0 fold")
    many = once.selectExpr("explode(sequence(0, 19)) copy", "*").drop("copy")
    sizes = [(b.rows, b.cells) for b in (boosting._Blocks(t, ["a", "b"], "survived", "fold", "passenger_id", 64) for t in (once, many))]
    assert sizes == [(300, 77), (6000, 77)]
    trees = [BoostedTrees(rounds=4).fit(t, ["a", "b"]).trees for t in (once, many)]
    assert trees[0].drop(columns="value").equals(trees[1].drop(columns="value")) and np.allclose(trees[0]["value"], trees[1]["value"])


@pytest.mark.parametrize("known", [False, True])
def test_features_counted_together_have_their_own_histograms(known):
    rng = np.random.default_rng(5)
    counts = np.array([3, 2, 40, 50, 12, 2])
    bins = np.stack([rng.integers(n // 2, n, 3000) for n in counts]).astype(np.uint8)
    joint = boosting._Joint(counts, bins if known else None)
    sums = [np.bincount(c, minlength=n).reshape(1, 1, -1) for c, n in zip(joint.codes(bins), joint.sizes)]
    assert joint.by_feature(sums)[0, 0].tolist() == np.concatenate([np.bincount(b, minlength=n) for b, n in zip(bins, counts)]).tolist()


def test_trees_of_a_forest_grow_in_the_same_passes(spark, rows, monkeypatch):
    """Over spread rows, a forest takes passes for its depth, not for its number of trees."""
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)

    def jobs(trees: int) -> int:
        spark.sparkContext.setJobGroup(f"forest-{trees}", "")
        bagged_forest(trees=trees, max_depth=3).fit(rows, P.TICKET_FEATURES)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{trees}"))

    assert jobs(12) <= jobs(1) + 2


@pytest.mark.parametrize("make", [bagged_forest, random_cut_forest])
def test_forests_average_labels_and_beat_the_majority(rows, make):
    train, test = rows.where("fold != 0"), rows.where("fold = 0")
    model = make(trees=40).fit(train, P.TICKET_FEATURES)
    assert leaves(model).max() <= 128 and model.trees.groupby("tree").size().shape == (40,) and model.trees["value"].between(0, 1 / 40 + 1e-9).all()
    right, share, low, high = model.transform(test).selectExpr("avg(int(prediction = survived))", "avg(survived)", "min(p1)", "max(p1)").first()
    assert right > max(share, 1 - share) and 0 <= low < high <= 1
