"""Roster-level jobs: each takes ``(spark, root)`` and returns one table.

``root`` is a folder holding the passenger tables as parquet.  Expected-result SQL
for every job here is in ``steerage.plans.roster_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.functions import surname
from steerage.operators import groups as G
from steerage.operators.encode import align_columns, fit_vocabulary, one_hot_columns
from steerage.operators.impute import approx_median
from steerage.operators.parties import travel_parties as find_parties
from steerage.operators.profile import feature_shift, outcome_by_level
from steerage.operators.roster import labelled_rows, load_roster, unlabelled_rows
from steerage.operators.standardize import fit_standardizer
from steerage.plans import features as FX
from steerage.session import scratch_path
from steerage.sources.passengers import read_labelled, read_title_map
from steerage.sources.upsert import UpsertTable


def _derived(spark: SparkSession, root: str) -> DataFrame:
    return FX.derive_columns(load_roster(spark, root), read_title_map(spark, root))


def _enriched(spark: SparkSession, root: str, age_ref: str = "roster") -> DataFrame:
    return FX.enriched(load_roster(spark, root), read_title_map(spark, root), age_ref)


def combined_roster(spark: SparkSession, root: str) -> DataFrame:
    """Current labelled and unlabelled passengers stacked, tagged by ``is_train``."""
    return load_roster(spark, root)


def passenger_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Current labelled passengers, maintained as an upserted table and read back.

    The deliveries are upserted in two halves of arrival time and then the
    first half again, the way a rerun after a stop would replay it; the table
    keeps one row per passenger, its latest version.
    """
    raw = read_labelled(spark, root)
    cut = raw.agg(F.percentile_approx("recorded_at", 0.5)).first()[0]
    table = UpsertTable(spark, scratch_path(spark, "passenger-latest"), "passenger_id",
                        "recorded_at")
    early = raw.where(F.col("recorded_at") <= F.lit(cut))
    table.upsert(early)
    table.upsert(raw.where(F.col("recorded_at") > F.lit(cut)))
    table.upsert(early)
    return table.read()


def title_extract(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "title")


def title_normalize(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "title_class")


def surname_extract(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "surname")


def cabin_deck(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "deck")


def ticket_prefix(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "ticket_prefix")


def ticket_stem(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "stem")


def family_group_key(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "group_id")


def sex_flag(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "sex_male")


def cabin_presence_flag(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "has_cabin")


def embarked_fill(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", F.col("embarked_filled").alias("embarked"))


def family_size(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "family_size")


def is_alone_flag(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id", "is_alone")


def family_size_bins(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("passenger_id", "family_bin")


def age_bins(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("passenger_id", "age_bin")


def women_children_flag(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("passenger_id", "wc")


def women_children_filter(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).where(F.col("wc")).select("passenger_id", "is_train", "group_id")


def ticket_group_size(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("passenger_id", "ticket_group")


def fare_per_member(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("passenger_id", "fare_per")


def fare_median_impute(spark: SparkSession, root: str) -> DataFrame:
    df = FX.impute_fare(load_roster(spark, root))
    return df.select("passenger_id", F.col("fare_imp").alias("fare"))


def title_age_medians(spark: SparkSession, root: str) -> DataFrame:
    return FX.title_age_medians(_derived(spark, root))


def title_age_impute(spark: SparkSession, root: str) -> DataFrame:
    return FX.impute_age(_derived(spark, root)).select("passenger_id",
                                                       F.col("age_imp").alias("age"))


def age_impute_from_reference(spark: SparkSession, root: str) -> DataFrame:
    df = _derived(spark, root)
    ref = labelled_rows(df)
    return FX.impute_age(df, ref).select("passenger_id", F.col("age_imp").alias("age"))


def approx_fare_median(spark: SparkSession, root: str) -> DataFrame:
    """Median fare within 0.01% rank error (sketch accuracy 10,000)."""
    return approx_median(load_roster(spark, root), "fare", accuracy=10_000,
                         out="fare_median", count_out="known_fares") \
        .select("known_fares", "fare_median")


def approx_title_age_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median age per title class within 0.1% rank error (sketch accuracy 1,000)."""
    return approx_median(_derived(spark, root), "age", by="title_class", accuracy=1_000,
                         out="median_age", count_out="known_ages") \
        .select("title_class", "known_ages", "median_age")


def one_hot_embarked_title(spark: SparkSession, root: str) -> DataFrame:
    df = _derived(spark, root)
    return df.select("passenger_id",
                     *one_hot_columns("embarked_filled", "embarked", P.PORT_LEVELS),
                     *one_hot_columns("title_class", "title", P.TITLE_LEVELS))


def one_hot_deck(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root).select("passenger_id",
                                        *one_hot_columns("deck", "deck", P.DECK_LEVELS))


def one_hot_bins(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select(
        "passenger_id",
        *one_hot_columns("family_bin", "family_bin", P.FAMILY_BIN_LEVELS),
        *one_hot_columns("age_bin", "age_bin", P.AGE_BIN_LEVELS))


def align_scoring_columns(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled rows encoded with their own port/title vocabulary, then forced
    into the layout learned from the labelled rows (absent columns 0, extras dropped)."""
    df = _derived(spark, root)
    cats = ["embarked_filled", "title_class"]
    prefixes = {"embarked_filled": "embarked", "title_class": "title"}
    train_vocab = fit_vocabulary(labelled_rows(df), cats)
    score = unlabelled_rows(df)
    score_vocab = fit_vocabulary(score, cats)
    encoded = score.select("passenger_id", *[c for spec in score_vocab.specs(prefixes)
                                             for c in one_hot_columns(*spec, drop_first=False)])
    return align_columns(encoded, train_vocab.columns(prefixes), keep=["passenger_id"])


def features_basic(spark: SparkSession, root: str) -> DataFrame:
    return FX.features_basic(load_roster(spark, root), read_title_map(spark, root))


def features_ticket(spark: SparkSession, root: str) -> DataFrame:
    return FX.features_ticket(load_roster(spark, root), read_title_map(spark, root))


def features_binned(spark: SparkSession, root: str) -> DataFrame:
    return FX.features_binned(load_roster(spark, root), read_title_map(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Ticket features scaled by the labelled rows' mean and population deviation."""
    feats = features_ticket(spark, root)
    model = fit_standardizer(labelled_rows(feats), P.TICKET_FEATURES)
    return model.transform(feats, keep=["passenger_id", "is_train"])


def group_label_stats(spark: SparkSession, root: str) -> DataFrame:
    return G.group_label_stats(_enriched(spark, root))


# Checks of passenger_quarantine, in report order.
QUARANTINE_REASONS = ("missing_title", "unknown_title", "bad_sex", "bad_class", "bad_port",
                      "missing_label", "bad_label")


def with_known_title(df: DataFrame, title_map: DataFrame, out: str = "_known") -> DataFrame:
    """Add ``out``: whether the extracted title is a raw title of the lookup table."""
    keys = title_map.select(F.col("raw_title").alias("_rt")).distinct() \
                    .withColumn(out, F.lit(True))
    j = df.join(keys, df["title"] == keys["_rt"], "left")
    return j.withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop("_rt")


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """One row per passenger and failed check; nothing leaves the roster itself.

    ``df`` carries the extracted ``title`` and ``_known`` from :func:`with_known_title`.
    """
    checks = {
        "missing_title": F.col("title").isNull(),
        "unknown_title": F.col("title").isNotNull() & ~F.col("_known"),
        "bad_sex": ~F.coalesce(F.col("sex").isin("male", "female"), F.lit(False)),
        "bad_class": ~F.coalesce(F.col("pclass").isin(1, 2, 3), F.lit(False)),
        "bad_port": F.col("embarked").isNotNull() & ~F.col("embarked").isin("S", "C", "Q"),
        "missing_label": F.col("is_train") & F.col("survived").isNull(),
        "bad_label": F.col("survived").isNotNull() & ~F.col("survived").isin(0, 1),
    }
    failed = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]),
                      lambda x: x.isNotNull())
    return df.select("passenger_id", "is_train", F.explode(failed).alias("reason"))


def passenger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Roster passengers failing a check, written as a table and read back."""
    df = with_known_title(_derived(spark, root), read_title_map(spark, root))
    report = quarantine_reasons(df)
    path = scratch_path(spark, "passenger-quarantine")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def travel_parties(spark: SparkSession, root: str) -> DataFrame:
    """Party of every passenger by shared and consecutive tickets."""
    return find_parties(load_roster(spark, root), surname("name"))


def survival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Survival by sex, class, title, deck, port, family size and age group."""
    factors = {"sex": "sex", "pclass": "pclass", "title_class": "title_class", "deck": "deck", "embarked": "embarked_filled",
               "family_bin": "family_bin", "age_bin": "age_bin"}
    rows = _enriched(spark, root).where("survived is not null or not is_train")
    return outcome_by_level(rows, {name: F.col(c) for name, c in factors.items()}, F.col("is_train"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Shift of every ticket feature between labelled and unlabelled passengers."""
    rows = features_ticket(spark, root).where("survived is not null or not is_train")
    return feature_shift(rows, P.TICKET_FEATURES, F.col("is_train"))
