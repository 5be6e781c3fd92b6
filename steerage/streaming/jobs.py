"""Structured Streaming jobs that keep keyed tables current as deliveries land.

Every job reads its feed with ``readStream`` and processes each micro-batch
with ``foreachBatch`` into :class:`~steerage.sources.upsert.UpsertTable`
tables.  The stream's checkpoint records which batches are done; the upsert
merges are idempotent, so a batch replayed after a stop or an executor loss
leaves the same tables.  No watermark is set: corrected versions may arrive
weeks late and must still replace earlier ones, so every job keeps the
current row per key instead of windowed state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steerage import presets as P
from steerage import schema as S
from steerage.operators.groups import group_label_stats, group_override
from steerage.operators.roster import combined_roster, load_roster
from steerage.plans import features as FX
from steerage.plans import model_jobs as M
from steerage.plans import validation as V
from steerage.session import scratch_path, table_path
from steerage.sources.manifest_csv import (
    classify_lines,
    clean_line,
    parse_lines,
    quarantine_lines,
    split_fields,
)
from steerage.sources.passengers import current_unlabelled, latest_version, read_title_map
from steerage.sources.upsert import UpsertTable, latest_per_key


def feed(spark: SparkSession, root: str, table: str, schema, files_per_batch: int | None = None
         ) -> DataFrame:
    """A parquet table under ``root``, one file or a folder of them, read as a stream of its files."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern the path may name a file; a plain one must name a folder.
    return r.parquet(table_path(root, table).removesuffix("t") + "[t]")


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        until_done: bool = True) -> StreamingQuery:
    """Start ``handler`` per micro-batch; with ``until_done``, drain the feed and stop."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if until_done else w
    q = w.start()
    if until_done:
        q.awaitTermination()
    return q


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- current passenger versions -------------------------------------------

def latest_version_handler(table: UpsertTable) -> Callable[[DataFrame, int], None]:
    """Upsert each batch's latest version per passenger into ``table``."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        table.upsert(latest_version(batch))
    return handle


def passengers_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, "passenger_id", "recorded_at")


# --- raw CSV lines ---------------------------------------------------------

class CsvIngest:
    """Parsed rows and quarantined lines kept current from a stream of raw lines.

    A file's header may arrive after its data lines: such lines wait in a
    pending table until the header is known, then are classified like any
    other.  Parsed and quarantined lines are keyed by ``line_id``, so a
    resent line replaces its earlier version and replays change nothing.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.headers = UpsertTable(spark, f"{base}/headers", "_hf", "_hid")
        self.pending = UpsertTable(spark, f"{base}/pending", "line_id", "line_id")
        self.parsed = UpsertTable(spark, f"{base}/parsed", "line_id", "line_id")
        self.quarantine = UpsertTable(spark, f"{base}/quarantine", "line_id", "line_id")

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        text = clean_line(F.col("line"), F.col("line_no"))
        heads = batch.where(F.col("line_no") == 1).select(
            F.col("file_name").alias("_hf"), split_fields(text).alias("_cols"),
            F.col("line_id").alias("_hid"))
        self.headers.upsert(heads)
        data = batch.where((F.col("line_no") > 1) & (text != "")).select(*S.CSV_LINES.names)
        waiting = self.pending.read()
        lines = data if waiting is None else waiting.unionByName(data)
        lines = latest_per_key(lines, ["line_id"], ["line_id"])
        known = self.headers.read().select("_hf", "_cols")
        classified = V.stage(classify_lines(lines, known), "csv-batch")
        self.parsed.upsert(parse_lines(classified))
        self.quarantine.upsert(quarantine_lines(classified))
        still = lines.join(known, lines["file_name"] == known["_hf"], "left_anti")
        self.pending.replace(still)


# --- group rates and the group rule ----------------------------------------

def roster_of(labelled: DataFrame | None, unlabelled: DataFrame | None,
              spark: SparkSession) -> DataFrame:
    lab = labelled if labelled is not None else _empty(spark, S.LABELLED)
    unl = unlabelled if unlabelled is not None else _empty(spark, S.UNLABELLED)
    return combined_roster(lab, unl)


class GroupRates:
    """Survival rate and size of each travel group's labelled women and children.

    Each batch updates the current labelled rows; the rates are then
    recomputed from the current roster, because a corrected row can move
    title-class age medians and with them every imputed age and cohort flag.
    """

    def __init__(self, spark: SparkSession, base: str, unlabelled: DataFrame,
                 title_map: DataFrame):
        self.passengers = passengers_table(spark, f"{base}/labelled")
        self.rates = UpsertTable(spark, f"{base}/rates", "group_id", "group_id")
        self.unlabelled = unlabelled
        self.title_map = title_map

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        self.passengers.upsert(latest_version(batch))
        roster = roster_of(self.passengers.read(), self.unlabelled, spark)
        stats = group_label_stats(FX.enriched(roster, self.title_map))
        self.rates.replace(stats)


class GroupOverride:
    """The women-and-children rule over both passenger feeds, kept current.

    ``predict`` adds a ``before`` column (the model's class) to the roster's
    unlabelled feature rows.  Each batch upserts whichever table its rows
    belong to and re-derives every unlabelled prediction, since one labelled
    row can change its group's rate.
    """

    def __init__(self, spark: SparkSession, base: str, title_map: DataFrame,
                 predict: Callable[[DataFrame], DataFrame]):
        self.labelled = passengers_table(spark, f"{base}/labelled")
        self.unlabelled = passengers_table(spark, f"{base}/unlabelled")
        self.out = UpsertTable(spark, f"{base}/predictions", "passenger_id", "passenger_id")
        self.title_map = title_map
        self.predict = predict

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        lab = batch.where(F.col("_feed") == "labelled").drop("_feed")
        unl = batch.where(F.col("_feed") == "unlabelled").drop("_feed", "survived")
        self.labelled.upsert(latest_version(lab))
        self.unlabelled.upsert(latest_version(unl))
        feats = FX.enriched(roster_of(self.labelled.read(), self.unlabelled.read(), spark),
                            self.title_map)
        stats = group_label_stats(feats)
        pred = self.predict(feats.where(~F.col("is_train")))
        self.out.replace(group_override(pred, stats).select("passenger_id", "before", "after"))


def both_feeds(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """One stream of both passenger feeds, tagged by ``_feed``."""
    return labelled.withColumn("_feed", F.lit("labelled")).unionByName(
        unlabelled.withColumn("_feed", F.lit("unlabelled")), allowMissingColumns=True)


# --- scoring with a model fitted beforehand --------------------------------

class Scoring:
    """Score arriving unlabelled rows with a model and statistics fixed at start."""

    def __init__(self, spark: SparkSession, base: str, model, stats: FX.FeatureStats,
                 title_map: DataFrame, features: list[str]):
        self.out = UpsertTable(spark, f"{base}/predictions", "passenger_id", "recorded_at")
        self.model, self.stats, self.title_map, self.features = model, stats, title_map, features

    def handle(self, batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        current = latest_version(batch)
        rows = roster_of(None, current, spark)
        feats = FX.one_hot_all(FX.apply_feature_stats(FX.derive_columns(rows, self.title_map),
                                                      self.stats))
        table = FX.layout(feats, self.features).join(
            current.select("passenger_id", "recorded_at"), "passenger_id")
        scored = self.model.transform(table).select(
            "passenger_id", F.col("prediction").alias("survived"), "p1", "recorded_at")
        self.out.upsert(scored)


def fit_scoring_model(spark: SparkSession, root: str):
    """Column-sampled boosting on the labelled roster, with its feature statistics staged."""
    title_map = read_title_map(spark, root)
    derived = FX.derive_columns(load_roster(spark, root), title_map)
    raw = FX.fit_feature_stats(derived)
    stats = FX.FeatureStats(raw.fare_median, V.stage(raw.age_medians, "fixed-age-medians"),
                            V.stage(raw.ticket_counts, "fixed-ticket-counts"))
    feats = FX.layout(FX.one_hot_all(FX.apply_feature_stats(derived, stats)), P.TICKET_FEATURES)
    lab = V.stage(feats.where(F.col("is_train") & F.col("survived").isNotNull()), "scoring-fit")
    return M.column_sampled().fit(lab, P.TICKET_FEATURES), stats, title_map


# --- jobs of (spark, root) ---------------------------------------------------

def streaming_passenger_latest_version(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-latest")
    table = passengers_table(spark, f"{base}/table")
    run(feed(spark, root, "labelled_passengers", S.LABELLED), latest_version_handler(table),
        f"{base}/checkpoint")
    return table.read()


def streaming_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-csv")
    job = CsvIngest(spark, base)
    run(feed(spark, root, "manifest_csv_lines", S.CSV_LINES), job.handle, f"{base}/checkpoint")
    return job.parsed.read()


def streaming_group_rates(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-rates")
    job = GroupRates(spark, base, current_unlabelled(spark, root), read_title_map(spark, root))
    run(feed(spark, root, "labelled_passengers", S.LABELLED), job.handle, f"{base}/checkpoint")
    return job.rates.read()


def streaming_unlabelled_scoring(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-scoring")
    model, stats, title_map = fit_scoring_model(spark, root)
    job = Scoring(spark, base, model, stats, title_map, P.TICKET_FEATURES)
    run(feed(spark, root, "unlabelled_passengers", S.UNLABELLED), job.handle,
        f"{base}/checkpoint")
    return job.out.read().select("passenger_id", "survived", "p1")


def group_override_stream(spark: SparkSession, root: str,
                          predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the group rule over both feeds of ``root`` with ``predict`` as the model."""
    base = scratch_path(spark, "stream-override")
    job = GroupOverride(spark, base, read_title_map(spark, root), predict)
    stream = both_feeds(feed(spark, root, "labelled_passengers", S.LABELLED),
                        feed(spark, root, "unlabelled_passengers", S.UNLABELLED))
    run(stream, job.handle, f"{base}/checkpoint")
    return job.out.read()
