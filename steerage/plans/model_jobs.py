"""Model, validation and tuning jobs: each takes ``(spark, root)``.

Labelled rows (``is_train`` with a known outcome) are the fitting rows and
unlabelled rows are scored.  The feature table and the folds are staged once
per job, so every fit reads a short lineage.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.models.boosting import BoostedTrees
from steerage.models.ensemble import SoftVote
from steerage.models.knn import ApproxNearest, KNearest
from steerage.models.linear import KernelSVM, LogisticL2
from steerage.models.trees import (
    GradientBoosting,
    bagged_forest,
    column_sampled_boosting,
    leaf_budget_boosting,
    random_cut_forest,
)
from steerage.operators.folds import stratified_folds as assign_folds
from steerage.operators.groups import leave_one_out_override
from steerage.operators.metrics import accuracy_delta
from steerage.operators.roster import load_roster
from steerage.plans import features as FX
from steerage.plans import validation as V
from steerage.sources.passengers import read_title_map
from steerage.schema import EMBEDDINGS
from steerage.session import table_path

log = logging.getLogger("steerage")


# Model factories with the settings of each job.
def gradient_boosting(**kw) -> GradientBoosting:
    return GradientBoosting(**{**P.GRADIENT_BOOSTING, **kw}, seed=P.SEED)


def column_sampled(**kw) -> BoostedTrees:
    return column_sampled_boosting(**{**P.COLUMN_SAMPLED_BOOSTING, **kw}, seed=P.SEED)


def leaf_budget(**kw) -> BoostedTrees:
    return leaf_budget_boosting(**{**P.LEAF_BUDGET_BOOSTING, **kw}, seed=P.SEED)


def random_forest() -> BoostedTrees:
    return bagged_forest(**P.RANDOM_FOREST, seed=P.SEED)


def extra_trees() -> BoostedTrees:
    return random_cut_forest(**P.EXTRA_TREES, seed=P.SEED)


def logistic() -> LogisticL2:
    return LogisticL2(C=P.LOGISTIC_C)


def kernel_svm() -> KernelSVM:
    return KernelSVM(C=P.SVM_C, seed=P.SEED)


def knn() -> KNearest:
    return KNearest(k=P.KNN_K, seed=P.SEED)


def boosted_ensemble(tuned_column: BoostedTrees | None = None,
                     tuned_leaf: BoostedTrees | None = None) -> SoftVote:
    """Column-sampled and leaf-budget boosting, plain boosting and the forest."""
    return SoftVote.of([("column_sampled", tuned_column or column_sampled()),
                        ("leaf_budget", tuned_leaf or leaf_budget()),
                        ("gradient_boosting", gradient_boosting()),
                        ("random_forest", random_forest())])


def modelling_table(spark: SparkSession, root: str, feature_set: str) -> DataFrame:
    """Features of every roster row, with folds on labelled rows, staged once."""
    build, _ = FX.FEATURE_SETS[feature_set]
    feats = build(load_roster(spark, root), read_title_map(spark, root))
    lab = feats.where(F.col("is_train") & F.col("survived").isNotNull())
    folded = assign_folds(lab, "survived", "passenger_id", P.FOLDS, P.SEED)
    rest = feats.where(~(F.col("is_train") & F.col("survived").isNotNull())) \
                .withColumn("fold", F.lit(None).cast("int"))
    return V.stage(folded.unionByName(rest), f"model-input-{feature_set}")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("fold").isNotNull())


def unlabelled(df: DataFrame) -> DataFrame:
    """Rows to score, spread evenly: they lie in few files, and a score costs much more than its row."""
    return df.where(~F.col("is_train")).repartition(4 * df.sparkSession.sparkContext.defaultParallelism)


def _score(spark: SparkSession, root: str, feature_set: str, model) -> DataFrame:
    data = modelling_table(spark, root, feature_set)
    fitted = model.fit(labelled(data), FX.FEATURE_SETS[feature_set][1], "survived")
    out = fitted.transform(unlabelled(data))
    return out.select("passenger_id", "p1", F.col("prediction").alias("survived"))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    roster = load_roster(spark, root)
    lab = roster.where(F.col("is_train") & F.col("survived").isNotNull())
    return assign_folds(lab, "survived", "passenger_id", P.FOLDS, P.SEED) \
        .select("passenger_id", "survived", "fold")


def logistic_regression_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "binned", logistic())


def kernel_svm_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "binned", kernel_svm())


def knn_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "binned", knn())


def knn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The labelled passengers whose vote decides each unlabelled passenger in ``knn_survival``."""
    data = modelling_table(spark, root, "binned")
    model = knn()
    found = model.fit(labelled(data), FX.FEATURE_SETS["binned"][1], "survived").neighbours(unlabelled(data))
    return found.select(
        F.col("_qid").alias("passenger_id"), F.col("_r").alias("neighbour_rank"), F.col("_rid").alias("neighbour_id"),
        F.round("_d", model.decimals).alias("distance"), F.col("_y").cast("int").alias("neighbour_survived"))


def approx_knn_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "binned", ApproxNearest(k=P.KNN_K, seed=P.SEED))


def random_forest_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "ticket", random_forest())


def extra_trees_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "binned", extra_trees())


def gradient_boosting_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "ticket", gradient_boosting())


def column_sampled_boosting_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "ticket", column_sampled())


def leaf_budget_boosting_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "ticket", leaf_budget())


def soft_vote_ensemble_survival(spark: SparkSession, root: str) -> DataFrame:
    return _score(spark, root, "ticket", boosted_ensemble())


def cross_val_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold accuracy of the baseline boosted trees on the basic features."""
    data = modelling_table(spark, root, "basic")
    scores = V.cross_val_score(gradient_boosting(), labelled(data), P.BASIC_FEATURES).cache()
    mean, std = V.summarise([r["accuracy"] for r in scores.collect()])
    log.info("cross-validated accuracy %.4f +/- %.4f", mean, std)
    return scores


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy that the baseline boosted trees lose on unseen passengers when a feature is shuffled.

    The indicators of the port, and those of the title, count as one feature each.
    """
    moved: dict[str, list[str]] = {}
    for c in P.BASIC_FEATURES:
        group = next((g for g in ("embarked", "title") if c.startswith(f"{g}_")), c)
        moved.setdefault(group, []).append(c)
    data = modelling_table(spark, root, "basic")
    return V.permutation_losses(gradient_boosting(), labelled(data), P.BASIC_FEATURES, moved, seed=P.SEED)


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    data = modelling_table(spark, root, "ticket")
    oof = V.cross_val_predict(column_sampled(), labelled(data), P.TICKET_FEATURES)
    return oof.select("passenger_id", "fold", "survived", "prediction")


def group_rule_validation(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold accuracy of fixed boosting before and after the leave-one-out rule."""
    data = modelling_table(spark, root, "ticket")
    oof = V.cross_val_predict(column_sampled(), labelled(data), P.TICKET_FEATURES)
    keys = FX.enriched(load_roster(spark, root), read_title_map(spark, root)) \
        .select("passenger_id", "group_id", "wc")
    rows = oof.join(keys, "passenger_id").withColumnRenamed("prediction", "before")
    ruled = leave_one_out_override(rows)
    return accuracy_delta(ruled)


def binned_models() -> list[tuple[str, object]]:
    """Models compared by accuracy, which needs no calibrated probabilities."""
    return [("logistic_regression", logistic()), ("kernel_svm", replace(kernel_svm(), calibration_folds=0)),
            ("knn", knn()), ("random_forest", random_forest()),
            ("extra_trees", extra_trees()), ("gradient_boosting", gradient_boosting())]


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    data = modelling_table(spark, root, "binned")
    return V.compare_models(binned_models(), labelled(data), P.BINNED_FEATURES)


def _grid(spark: SparkSession, root: str, feature_set: str, make, grid: dict,
          types: dict) -> V.GridResult:
    data = modelling_table(spark, root, feature_set)
    res = V.grid_search(make, grid, labelled(data), FX.FEATURE_SETS[feature_set][1],
                        types=types)
    log.info("best %s: %.4f with %s", feature_set, res.best_score, res.best_params)
    return res


def grid_search_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root, "binned", gradient_boosting, P.GRADIENT_BOOSTING_GRID,
                 {"max_depth": int, "rounds": int}).table


def grid_search_column_sampled_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root, "ticket", column_sampled, P.COLUMN_SAMPLED_GRID,
                 {"max_depth": int, "rounds": int}).table


def grid_search_leaf_budget_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root, "ticket", leaf_budget, P.LEAF_BUDGET_GRID,
                 {"leaves": int, "rounds": int}).table


# Embedding rows: vectors with a binary target, to run the model layer on
# features that have nothing to do with passengers.
def usable_embeddings(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Rows with a label and a complete vector of the most common length (ties: shorter)."""
    emb = spark.read.schema(EMBEDDINGS).parquet(table_path(root, "embeddings"))
    ok = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                   & ~F.exists("embedding", lambda v: v.isNull()))
    common = ok.groupBy(F.size("embedding").alias("n")).count() \
               .orderBy(F.col("count").desc(), F.col("n").asc()).first()
    if common is None:
        return ok.select("vec_id", F.lit(0).alias("target"), "embedding").limit(0)
    dim = int(common["n"])
    ok = ok.where(F.size("embedding") == dim)
    cols = [F.col("embedding")[i].cast("double").alias(f"e{i}") for i in range(dim)]
    return ok.select("vec_id", (F.col("label") >= threshold).cast("int").alias("target"), *cols)


def embeddings_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    rows = usable_embeddings(spark, root)
    return assign_folds(rows, "target", "vec_id", P.FOLDS, P.SEED).select("vec_id", "target",
                                                                          "fold")


def embeddings_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    rows = usable_embeddings(spark, root)
    feats = [c for c in rows.columns if c.startswith("e")]
    data = V.stage(assign_folds(rows, "target", "vec_id", P.FOLDS, P.SEED), "embedding-input")
    models = [("logistic_regression", logistic()), ("knn", knn()),
              ("random_forest", random_forest()), ("gradient_boosting", gradient_boosting())]
    return V.compare_models(models, data, feats, label="target", id_col="vec_id")
