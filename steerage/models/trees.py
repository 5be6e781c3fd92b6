"""Forests on Spark ML, and the three kinds of boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from steerage.models.base import (
    drop_ml_columns,
    label_double,
    probability_of_one,
    tree_input,
    with_prediction,
)
from steerage.models.boosting import BoostedTrees


@dataclass(frozen=True)
class FittedTrees:
    model: object
    features: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(tree_input(df, self.features))
        return drop_ml_columns(with_prediction(scored, probability_of_one()))


@dataclass(frozen=True)
class GradientBoosting(BoostedTrees):
    """Stochastic gradient boosting: splits are weighed by their rows."""

    row_subsample: float = 0.9
    min_weight: float = 1.0
    by_rows: bool = True


def column_sampled_boosting(rounds: int = 200, max_depth: int = 4, learning_rate: float = 0.05,
                            row_subsample: float = 0.8, column_sample: float = 1.0,
                            seed: int = 42) -> BoostedTrees:
    """Boosting that draws rows and columns for each tree and holds leaves back by an L2 penalty of 1."""
    return BoostedTrees(rounds=rounds, max_depth=max_depth, learning_rate=learning_rate,
                        row_subsample=row_subsample, column_sample=column_sample, min_weight=1.0,
                        l2=1.0, seed=seed)


def leaf_budget_boosting(rounds: int = 100, leaves: int = 31, learning_rate: float = 0.1,
                         min_leaf: int = 20, row_subsample: float = 1.0,
                         column_sample: float = 1.0, seed: int = 42) -> BoostedTrees:
    """Boosting whose trees hold at most ``leaves`` leaves of ``min_leaf`` rows or more, at any depth.

    Row subsampling stays off: the leaf-budget learner only bags rows when a
    bagging frequency is set, and none is.
    """
    return BoostedTrees(rounds=rounds, max_depth=None, leaves=leaves, learning_rate=learning_rate,
                        column_sample=column_sample, min_leaf=min_leaf, max_bins=255, seed=seed)


def bagged_forest(trees: int = 400, max_depth: int = 6, min_leaf: int = 3, node_features: int = 5, seed: int = 42) -> BoostedTrees:
    """A random forest that is trained together with other models: bootstrapped rows, best cuts."""
    return BoostedTrees(rounds=trees, max_depth=max_depth, min_leaf=min_leaf, average=True, bootstrap=True,
                        node_features=node_features, seed=seed)


def random_cut_forest(trees: int = 400, max_depth: int = 7, min_leaf: int = 3, node_features: int = 5, seed: int = 42) -> BoostedTrees:
    """Extremely randomized trees: all rows, one random cut for each drawn feature."""
    return BoostedTrees(rounds=trees, max_depth=max_depth, min_leaf=min_leaf, average=True, random_cuts=True,
                        node_features=node_features, seed=seed)


@dataclass(frozen=True)
class RandomForest:
    """Bootstrapped Gini trees with square-root feature sampling."""

    trees: int = 400
    max_depth: int = 6
    min_leaf: int = 3
    seed: int = 42

    def fit(self, df: DataFrame, features: Sequence[str], label: str = "survived",
            id_col: str = "passenger_id") -> FittedTrees:
        est = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, seed=self.seed,
            cacheNodeIds=True, predictionCol="_mlpred")
        data = tree_input(df.withColumn("label", label_double(label)), features)
        return FittedTrees(est.fit(data), tuple(features))

