"""Parties, profiles, drift and saved models against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage import presets as P
from steerage.functions import surname
from steerage.operators.parties import next_number, travel_parties
from steerage.operators.profile import feature_shift, outcome_by_level
from steerage.operators.roster import load_roster
from steerage.plans import features as FX
from steerage.plans import roster_tables as RT
from steerage.plans.scoring import SurvivalScorer, unlabelled_csv_passengers
from steerage.plans.csv_jobs import read_csv_lines
from steerage.session import scratch_path
from steerage.sources.passengers import read_title_map
from tests.conftest import sf_dir


def plain_parties(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Union-find over (id, class, surname, ticket)."""
    up = {r[0]: r[0] for r in rows}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    on_ticket, numbered = defaultdict(list), defaultdict(list)
    for i, pclass, name, ticket in rows:
        digits = re.search("[0-9]*$", ticket or "")[0]
        if digits:
            on_ticket[ticket].append(i)
            numbered[pclass, name, ticket[:-len(digits)], int(digits)].append(i)
    links = [(a, g[0]) for g in on_ticket.values() for a in g]
    for (*key, n), group in numbered.items():
        links += [(a, b) for a in group for b in numbered.get((*key, n + 1), [])]
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    size = Counter(top(i) for i in up)
    return {i: (top(i), size[top(i)]) for i in up}


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_travel_parties(spark, sf):
    people = load_roster(spark, sf_dir(sf)).select("passenger_id", "pclass", surname("name"), "ticket").collect()
    assert {r.passenger_id: (r.party_id, r.party_size) for r in RT.travel_parties(spark, sf_dir(sf)).collect()} == plain_parties([tuple(r) for r in people])


def test_long_chains_and_numbers(spark):
    big = 10 ** 45 - 3
    rows = [(100 + i, 3, "Aa", f"X {big + i}") for i in range(40)] + [(1, 3, "Aa", f"X {big + 41}"), (2, 1, "Aa", "1240"), (3, 1, "Aa", "01241"), (4, 1, "Bb", "1240"),
                                                                   (5, 1, "Aa", "AGENT"), (6, 1, "Aa", "AGENT"), (7, 2, "Aa", "1241"), (8, 1, "Aa", "1239")]
    people = spark.createDataFrame(rows, "passenger_id long, pclass int, name string, ticket string")
    assert {r.passenger_id: (r.party_id, r.party_size) for r in travel_parties(people, F.col("name")).collect()} == plain_parties(rows)
    numbers = [0, 8, 9, 19, 99, 10 ** 50 - 1]
    got = spark.createDataFrame([(str(n),) for n in numbers], "n string").select(next_number(F.col("n"))).collect()
    assert [r[0] for r in got] == [str(n + 1) for n in numbers]


def test_survival_profile(spark):
    root = sf_dir("odd")
    rows = [r for r in FX.enriched(load_roster(spark, root), read_title_map(spark, root)).collect() if r.survived is not None or not r.is_train]
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        for factor, value in (("sex", r.sex), ("pclass", r.pclass), ("title_class", r.title_class), ("deck", r.deck), ("embarked", r.embarked_filled),
                              ("family_bin", r.family_bin), ("age_bin", r.age_bin)):
            count = want[factor, "(none)" if value is None else str(value)]
            count[0] += r.is_train
            count[1] += r.is_train and r.survived == 1
            count[2] += not r.is_train
    got = RT.survival_profile(spark, root).collect()
    assert {(r.factor, r.level): [r.n_labelled, r.n_survived, r.n_unlabelled] for r in got} == want
    assert all(r.survival_rate == (r.n_survived / r.n_labelled if r.n_labelled else None) for r in got)
    empty = outcome_by_level(spark.createDataFrame([], "survived int, x int"), {"x": F.col("x")}, F.lit(True))
    assert empty.count() == 0


def test_feature_shift(spark):
    rng = np.random.default_rng(5)
    rows = [(bool(i % 3), float(rng.normal() + i % 3) if rng.random() < 0.9 else None, [1.0, 2.0, 2.0, 4.0, 2.0, 4.0][i] if i < 6 else None, None) for i in range(3000)]
    rows[:6] = [(i < 4, rows[i][1], rows[i][2], None) for i in range(6)]
    table = spark.createDataFrame(rows, "labelled boolean, x double, y double, z double").repartition(9)
    got = {r.feature: r for r in feature_shift(table, ["x", "y", "z"], F.col("labelled")).collect()}
    a, b = (np.array([r[1] for r in rows if r[0] == side and r[1] is not None]) for side in (True, False))
    points = np.concatenate((a, b))
    gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in points)
    assert abs(got["x"].max_gap - gap) < 1e-12 and abs(got["x"].mean_labelled - a.mean()) < 1e-9
    assert got["x"].missing_labelled == sum(r[0] and r[1] is None for r in rows)
    assert got["y"].max_gap == 0.25 and got["z"].max_gap is None and got["z"].mean_labelled is None


def test_a_loaded_model_scores_like_the_fitted_one(spark, monkeypatch):
    monkeypatch.setattr(P, "GRADIENT_BOOSTING", dict(rounds=5, max_depth=3, learning_rate=0.3, row_subsample=0.9))
    root, path = sf_dir("sf0.001"), scratch_path(spark, "t-saved-model")
    fitted = SurvivalScorer.fit(load_roster(spark, root), read_title_map(spark, root))
    fitted.save(path)
    people = unlabelled_csv_passengers(read_csv_lines(spark, root), scratch_path(spark, "t-quarantine"))
    loaded = SurvivalScorer.load(spark, path)
    want, got = ({r.passenger_id: (r.p1, r.survived) for r in m.score(people).collect()} for m in (fitted, loaded))
    assert got == want and len(got) == people.select("passenger_id").distinct().count() and len({p for p, _ in got.values()}) > 5
    some = people.where(F.col("passenger_id") % 5 == 0)
    assert all(got[r.passenger_id][0] == r.p1 for r in loaded.score(some).collect())
