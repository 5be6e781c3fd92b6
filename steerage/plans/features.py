"""Feature sets: every derived column, then the basic, ticket and binned layouts.

All statistics (fare median, title-class age medians, ticket counts) come from
the whole roster, so labelled and unlabelled rows share them.  The plan is one
scan of each passenger table, one shuffle by passenger for the current
versions, one by ticket for the counts, and small aggregates broadcast back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.functions import (
    AGE_BINS,
    FAMILY_BINS,
    bin_labels,
    cabin_deck,
    cohort_flag,
    equals_flag,
    family_size,
    fill_constant,
    group_key,
    is_alone,
    presence_flag,
    surname,
    ticket_prefix,
    ticket_stem,
    title_extract,
)
from steerage.operators.encode import one_hot_columns
from steerage.operators.groups import group_size, share_per_member
from steerage.operators.impute import group_median, impute_from_groups, median_value
from steerage.operators.titles import normalize_title
from steerage.sources.staging import stage


def derive_columns(roster: DataFrame, title_map: DataFrame) -> DataFrame:
    """Row-local features: title, class of title, surname, ticket parts, flags."""
    df = roster.withColumn("title", title_extract("name"))
    df = normalize_title(df, "title", title_map, out="title_class", default=P.DEFAULT_TITLE_CLASS)
    df = df.withColumns({
        "surname": surname("name"),
        "stem": ticket_stem("ticket"),
        "ticket_prefix": ticket_prefix("ticket"),
        "deck": cabin_deck("cabin", P.UNKNOWN_DECK),
        "sex_male": equals_flag("sex", "male"),
        "has_cabin": presence_flag("cabin"),
        "family_size": family_size("sibsp", "parch"),
        "embarked_filled": fill_constant("embarked", P.DEFAULT_PORT),
    })
    return df.withColumns({
        "is_alone": is_alone("family_size"),
        "group_id": group_key("surname", "pclass", "stem"),
    })


def title_age_medians(df: DataFrame, ref: DataFrame | None = None) -> DataFrame:
    """Exact median known age and known-age count per title class of ``ref``."""
    src = ref if ref is not None else df
    return group_median(src, "title_class", "age", out="median_age", count_out="known_ages")


def impute_age(df: DataFrame, ref: DataFrame | None = None, out: str = "age_imp") -> DataFrame:
    """Missing ages from the title-class medians of ``ref`` (default: ``df`` itself)."""
    medians = title_age_medians(df, ref)
    return impute_from_groups(df, medians, "title_class", "age", median_col="median_age", out=out)


def impute_fare(df: DataFrame, ref: DataFrame | None = None, out: str = "fare_imp") -> DataFrame:
    """Missing fares from the exact median fare of ``ref`` (default: ``df`` itself)."""
    m = median_value(ref if ref is not None else df, "fare")
    return df.withColumn(out, F.coalesce(F.col("fare"), F.lit(m).cast("double")))


def add_ticket_features(df: DataFrame) -> DataFrame:
    """Ticket group size and the imputed fare split over the ticket's holders."""
    df = group_size(df, "ticket", out="ticket_group")
    return df.withColumn("fare_per", share_per_member("fare_imp", "ticket_group"))


@dataclass(frozen=True)
class FeatureStats:
    """Statistics the imputed and ticket features depend on, fixed once fitted."""

    fare_median: float | None
    age_medians: DataFrame      # title_class, median_age, known_ages
    ticket_counts: DataFrame    # ticket, ticket_group


def fit_feature_stats(derived: DataFrame, age_ref: DataFrame | None = None) -> FeatureStats:
    """Fare median and ticket counts of ``derived``; age medians of ``age_ref`` (or ``derived``)."""
    tickets = derived.where(F.col("ticket").isNotNull()).groupBy("ticket") \
                     .agg(F.count(F.lit(1)).alias("ticket_group"))
    return FeatureStats(median_value(derived, "fare"), title_age_medians(derived, age_ref),
                        tickets)


def apply_feature_stats(derived: DataFrame, stats: FeatureStats) -> DataFrame:
    """Imputed age and fare, ticket group, fare per member, cohort flag and bins."""
    df = impute_from_groups(derived, stats.age_medians, "title_class", "age",
                            median_col="median_age", out="age_imp")
    df = df.withColumn("fare_imp", F.coalesce(F.col("fare"),
                                              F.lit(stats.fare_median).cast("double")))
    df = df.join(stats.ticket_counts, "ticket", "left")
    df = df.withColumn("fare_per", share_per_member("fare_imp", "ticket_group"))
    return df.withColumns({
        "wc": cohort_flag("sex", "age_imp", P.CHILD_AGE_LIMIT),
        "family_bin": bin_labels("family_size", *FAMILY_BINS),
        "age_bin": bin_labels("age_imp", *AGE_BINS),
    })


def enriched(roster: DataFrame, title_map: DataFrame, age_ref: str = "roster") -> DataFrame:
    """The roster with every derived, imputed and binned column.

    The derived roster is written once under the checkpoint folder, so the
    statistics and the final projection scan it instead of repeating the
    current-version shuffle.  ``age_ref='labelled'`` takes the title-class age medians from labelled rows
    only, so scoring rows never shape them.
    """
    df = stage(derive_columns(roster, title_map), "roster-derived", cache=False)
    ref = None
    if age_ref == "labelled":
        ref = df.where(F.col("is_train") & F.col("survived").isNotNull())
    return apply_feature_stats(df, fit_feature_stats(df, ref))


def one_hot_all(df: DataFrame) -> DataFrame:
    """Add the port, title, deck and bin one-hot columns against fixed levels."""
    cols = (one_hot_columns("embarked_filled", "embarked", P.PORT_LEVELS)
            + one_hot_columns("title_class", "title", P.TITLE_LEVELS)
            + one_hot_columns("deck", "deck", P.DECK_LEVELS)
            + one_hot_columns("family_bin", "family_bin", P.FAMILY_BIN_LEVELS)
            + one_hot_columns("age_bin", "age_bin", P.AGE_BIN_LEVELS))
    return df.select("*", *cols)


def layout(df: DataFrame, features: list[str]) -> DataFrame:
    """``passenger_id``, ``is_train``, ``survived`` and the named feature columns."""
    return _layout(df, features)


def _layout(df: DataFrame, features: list[str]) -> DataFrame:
    rename = {"age": F.col("age_imp").alias("age"), "fare": F.col("fare_imp").alias("fare")}
    return df.select("passenger_id", "is_train", "survived",
                     *[rename.get(c, F.col(c)) for c in features])


def features_basic(roster: DataFrame, title_map: DataFrame) -> DataFrame:
    """The 13-column basic set, after ``passenger_id``, ``is_train`` and ``survived``."""
    return _layout(one_hot_all(enriched(roster, title_map)), P.BASIC_FEATURES)


def features_ticket(roster: DataFrame, title_map: DataFrame) -> DataFrame:
    """The 21-column ticket set."""
    return _layout(one_hot_all(enriched(roster, title_map)), P.TICKET_FEATURES)


def features_binned(roster: DataFrame, title_map: DataFrame) -> DataFrame:
    """The 27-column binned set."""
    return _layout(one_hot_all(enriched(roster, title_map)), P.BINNED_FEATURES)


FEATURE_SETS = {
    "basic": (features_basic, P.BASIC_FEATURES),
    "ticket": (features_ticket, P.TICKET_FEATURES),
    "binned": (features_binned, P.BINNED_FEATURES),
}
