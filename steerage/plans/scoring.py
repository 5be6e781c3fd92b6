"""Keep a fitted model with all that its features need, and score new deliveries with it alone."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.functions import nan_to_null
from steerage.models.boosting import Bins, FittedBoosting
from steerage.operators.encode import one_hot_columns
from steerage.operators.impute import impute_from_groups, median_value
from steerage.operators.roster import labelled_rows, load_roster
from steerage.plans import features as FX
from steerage.plans import model_jobs as M
from steerage.plans.csv_jobs import read_csv_lines
from steerage.session import scratch_path
from steerage.sources.manifest_csv import classify_lines, quarantine_lines
from steerage.sources.passengers import read_title_map
from steerage.sources.staging import stage
from steerage.sources.upsert import latest_per_key


@dataclass(frozen=True)
class SurvivalScorer:
    """Boosted trees on the basic features, and the statistics that those features take from the roster."""

    model: FittedBoosting
    fare_median: float | None
    age_medians: DataFrame
    title_map: DataFrame

    @staticmethod
    def fit(roster: DataFrame, title_map: DataFrame) -> "SurvivalScorer":
        """Statistics come from the whole roster, the trees from its labelled rows."""
        derived = stage(FX.derive_columns(roster, title_map), "roster-derived", cache=False)
        bare = SurvivalScorer(None, median_value(derived, "fare"), stage(FX.title_age_medians(derived), "age-medians", cache=False), title_map)
        return SurvivalScorer(M.gradient_boosting().fit(labelled_rows(bare.features(roster)), P.BASIC_FEATURES), bare.fare_median, bare.age_medians, title_map)

    def features(self, passengers: DataFrame) -> DataFrame:
        """``passenger_id``, ``is_train``, ``survived`` and the basic features, each from its own row alone."""
        df = impute_from_groups(FX.derive_columns(passengers, self.title_map), self.age_medians, "title_class", "age", median_col="median_age", out="age_imp")
        df = df.withColumn("fare_imp", F.coalesce(F.col("fare"), F.lit(self.fare_median).cast("double")))
        df = df.select("*", *one_hot_columns("embarked_filled", "embarked", P.PORT_LEVELS), *one_hot_columns("title_class", "title", P.TITLE_LEVELS))
        return FX.layout(df, P.BASIC_FEATURES)

    def score(self, passengers: DataFrame) -> DataFrame:
        return self.model.transform(self.features(passengers)).select("passenger_id", "p1", F.col("prediction").alias("survived"))

    def save(self, path: str) -> None:
        """Write the model as tables under a new folder; an existing one is an error."""
        spark = self.title_map.sparkSession
        settings = {"features": self.model.features, "edges": self.model.bins.edges, "start": self.model.start, "fare_median": self.fare_median}
        tables = {"trees": spark.createDataFrame(self.model.trees), "age_medians": self.age_medians, "title_map": self.title_map,
                  "settings": spark.createDataFrame([(json.dumps(settings),)], "settings string")}
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SurvivalScorer":
        """A saved model, ready to score without the tables that it was fitted on."""
        read = {name: spark.read.parquet(f"{path}/{name}") for name in ("trees", "age_medians", "title_map", "settings")}
        kept = json.loads(read["settings"].first()["settings"])
        model = FittedBoosting(tuple(kept["features"]), Bins(tuple(map(tuple, kept["edges"]))), kept["start"], read["trees"].toPandas())
        return SurvivalScorer(model, kept["fare_median"], read["age_medians"], read["title_map"])


def unlabelled_csv_passengers(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """The newest row of every passenger in files without outcomes; unreadable lines go to ``quarantine_path``."""
    lines = stage(classify_lines(lines), "csv-classified", cache=False)
    quarantine_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    rows = latest_per_key(lines.where("reason is null and not labelled_file"), ["passenger_id"], ["line_id"])
    return rows.withColumns({"age": nan_to_null("age"), "fare": nan_to_null("fare"), "is_train": F.lit(False), "survived": F.lit(None).cast("int")})


def saved_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the baseline model, load it, and score the passengers of new CSV deliveries."""
    path = scratch_path(spark, "saved-model")
    SurvivalScorer.fit(load_roster(spark, root), read_title_map(spark, root)).save(path)
    passengers = unlabelled_csv_passengers(read_csv_lines(spark, root), scratch_path(spark, "csv-quarantine"))
    return SurvivalScorer.load(spark, path).score(passengers)
