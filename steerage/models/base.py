"""Shared model plumbing: feature preparation and the fitted-model interface.

A classifier's ``fit(df, features, label)`` learns from the rows of ``df``
(label 0/1) and returns a model whose ``transform(df)`` adds ``p1``, the
probability of class 1, and ``prediction``, the predicted class.  All work
is distributed: Spark ML estimators or DataFrame aggregates; only fitted
parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.operators.standardize import StandardizerModel, fit_standardizer

# Trees see a NULL feature as this value, below every real (non-negative) one,
# so missingness gets a branch of its own.
TREE_MISSING = -1.0


def label_double(label: str) -> Column:
    return F.col(label).cast("double")


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ML vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="keep").transform(df)


def tree_input(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """``df`` plus its raw features, NULL as ``TREE_MISSING``, packed into ``out``."""
    vals = [F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)) for c in features]
    return df.withColumn(out, array_to_vector(F.array(*vals)))


@dataclass(frozen=True)
class ScaledInput:
    """Standardized features (statistics of the fitting rows), NULL as 0."""

    scaler: StandardizerModel

    @staticmethod
    def fit(df: DataFrame, features: Sequence[str]) -> "ScaledInput":
        return ScaledInput(fit_standardizer(df, features))

    def columns(self, df: DataFrame) -> DataFrame:
        """The feature columns replaced by their standardized values."""
        return self.scaler.transform(df, keep=[c for c in df.columns
                                               if c not in self.scaler.columns],
                                     null_as_zero=True)

    def vector(self, df: DataFrame, out: str = "features") -> DataFrame:
        """``df`` unchanged plus the standardized features as an ML vector."""
        return df.withColumn(out, array_to_vector(F.array(*self.scaler.expressions(True))))

    def array(self, df: DataFrame, out: str = "x") -> DataFrame:
        """``df`` unchanged plus the standardized features as a double array."""
        return df.withColumn(out, F.array(*self.scaler.expressions(True)))


def probability_of_one(prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


def with_prediction(df: DataFrame, p1: Column, threshold: float = 0.5) -> DataFrame:
    """Add ``p1`` and ``prediction`` = 1 exactly when p1 > threshold."""
    return df.withColumn("p1", p1.cast("double")) \
             .withColumn("prediction", (F.col("p1") > F.lit(threshold)).cast("int"))


def drop_ml_columns(df: DataFrame) -> DataFrame:
    return df.drop("features", "rawPrediction", "probability", "_mlpred")
