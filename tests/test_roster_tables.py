"""Every roster job against its expected-result SQL, on a clean and a dirty table set."""

from __future__ import annotations

import pytest

from steerage.plans import roster_sql as Q
from steerage.plans import roster_tables as J
from tests.conftest import duck, frames_equal, sf_dir

CASES = {
    "combined_roster": Q.COMBINED_ROSTER_SQL,
    "passenger_latest_version": Q.PASSENGER_LATEST_VERSION_SQL,
    "title_extract": Q.TITLE_EXTRACT_SQL,
    "title_normalize": Q.TITLE_NORMALIZE_SQL,
    "surname_extract": Q.SURNAME_EXTRACT_SQL,
    "cabin_deck": Q.CABIN_DECK_SQL,
    "ticket_prefix": Q.TICKET_PREFIX_SQL,
    "ticket_stem": Q.TICKET_STEM_SQL,
    "family_group_key": Q.FAMILY_GROUP_KEY_SQL,
    "sex_flag": Q.SEX_FLAG_SQL,
    "cabin_presence_flag": Q.CABIN_PRESENCE_FLAG_SQL,
    "embarked_fill": Q.EMBARKED_FILL_SQL,
    "family_size": Q.FAMILY_SIZE_SQL,
    "is_alone_flag": Q.IS_ALONE_FLAG_SQL,
    "family_size_bins": Q.FAMILY_SIZE_BINS_SQL,
    "age_bins": Q.AGE_BINS_SQL,
    "women_children_flag": Q.WOMEN_CHILDREN_FLAG_SQL,
    "women_children_filter": Q.WOMEN_CHILDREN_FILTER_SQL,
    "ticket_group_size": Q.TICKET_GROUP_SIZE_SQL,
    "fare_per_member": Q.FARE_PER_MEMBER_SQL,
    "fare_median_impute": Q.FARE_MEDIAN_IMPUTE_SQL,
    "title_age_medians": Q.TITLE_AGE_MEDIANS_SQL,
    "title_age_impute": Q.TITLE_AGE_IMPUTE_SQL,
    "age_impute_from_reference": Q.AGE_IMPUTE_FROM_REFERENCE_SQL,
    "one_hot_embarked_title": Q.ONE_HOT_EMBARKED_TITLE_SQL,
    "one_hot_deck": Q.ONE_HOT_DECK_SQL,
    "one_hot_bins": Q.ONE_HOT_BINS_SQL,
    "features_basic": Q.FEATURES_BASIC_SQL,
    "features_ticket": Q.FEATURES_TICKET_SQL,
    "features_binned": Q.FEATURES_BINNED_SQL,
    "group_label_stats": Q.GROUP_LABEL_STATS_SQL,
    "passenger_quarantine": Q.PASSENGER_QUARANTINE_SQL,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf, name):
    root = sf_dir(sf)
    got = getattr(J, name)(spark, root).toPandas()
    want = duck(root).execute(CASES[name]).fetchdf()
    frames_equal(got, want)
