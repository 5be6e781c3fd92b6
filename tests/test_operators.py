"""Medians, folds, metrics and upsert tables against direct computations."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from steerage.operators.folds import stratified_folds
from steerage.operators.impute import approx_median, exact_median
from steerage.operators.metrics import score_summary, select_best, soft_vote


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_median(df, "v").first()["median"] == 2.5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_median_matches_statistics(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        n = rnd.choice([0, 1, 2, 7, 200, 5000])
        for _ in range(n):
            rows.append((g, rnd.choice([None, float(rnd.randint(0, 80)), rnd.random() * 50])))
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r["g"]: (r["median"], r["n"]) for r in
           exact_median(df, "v", by="g", count_out="n").collect()}
    for g in range(6):
        vals = [v for k, v in rows if k == g and v is not None]
        want = statistics.median(vals) if vals else None
        assert got[g][1] == len(vals)
        assert (got[g][0] is None and want is None) or abs(got[g][0] - want) < 1e-12


def test_approx_median_rank_error(spark):
    rnd = random.Random(7)
    vals = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    m = approx_median(df, "v", accuracy=10000).first()["median"]
    below = sum(v < m for v in vals)
    above = sum(v > m for v in vals)
    assert below <= 0.501 * len(vals) and above <= 0.501 * len(vals)


def test_folds_are_balanced_and_stable(spark):
    rows = [(i, int(i % 7 < 3)) for i in range(1, 2003)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = {r["id"]: r["fold"] for r in stratified_folds(df, "y", "id").collect()}
    b = {r["id"]: r["fold"] for r in
         stratified_folds(df.orderBy(F.rand(3)).repartition(5), "y", "id").collect()}
    assert a == b
    for label in (0, 1):
        sizes = [sum(1 for i, y in rows if y == label and a[i] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    overall = [sum(1 for i, _ in rows if a[i] == f) for f in range(5)]
    assert max(overall) - min(overall) <= 1
    assert a != {i: (i - 1) % 5 for i, _ in rows}


def test_score_summary_is_population(spark):
    df = spark.createDataFrame([(0.8,), (0.9,)], "accuracy double")
    r = score_summary(df).first()
    assert abs(r["mean_accuracy"] - 0.85) < 1e-12 and abs(r["std_accuracy"] - 0.05) < 1e-12


def test_select_best_breaks_ties_by_priority(spark):
    df = spark.createDataFrame([("ensemble", 0.8), ("tuned", 0.8), ("other", 0.7)],
                               "candidate string, score double")
    assert select_best(df, ["tuned", "ensemble"]).first()["candidate"] == "tuned"


def test_soft_vote_half_is_zero(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.6, 0.5)], "a double, b double")
    assert [r["survived"] for r in soft_vote(df, ["a", "b"]).collect()] == [0, 1]


def test_leave_one_out_ignores_own_label(spark):
    from steerage.operators.groups import leave_one_out_override
    rnd = random.Random(4)
    base = [(i, f"g{rnd.randint(0, 5)}", rnd.random() < 0.8, rnd.randint(0, 1))
            for i in range(40)]
    rows = [(s * 1000 + i, f"{g}@{s}", wc, 1 - y if i == s else y, 0, True)
            for s in range(40) for i, g, wc, y in base]
    rows += [(-1 - i, f"{g}@orig", wc, y, 0, True) for i, g, wc, y in base]
    df = spark.createDataFrame(rows, "passenger_id long, group_id string, wc boolean, "
                                     "survived int, before int, is_train boolean")
    after = {r["passenger_id"]: r["after"] for r in leave_one_out_override(df).collect()}
    for i in range(40):
        assert after[i * 1000 + i] == after[-1 - i]


def test_group_override_cases(spark):
    from steerage.operators.groups import group_label_stats, group_override
    # made-up roster rows: groups a (1), b (1, 0), c (no labelled member), d (all survived)
    rows = [(1, True, 1, "a", True, None), (2, True, 1, "b", True, None),
            (3, True, 0, "b", True, None), (4, True, 1, "d", True, None),
            (10, False, None, "a", True, 0), (11, False, None, "b", True, 1),
            (12, False, None, "c", True, 1), (13, False, None, "d", False, 0)]
    df = spark.createDataFrame(rows, "passenger_id long, is_train boolean, survived int, "
                                     "group_id string, wc boolean, before int")
    out = group_override(df.where("not is_train"), group_label_stats(df), matched="matched")
    got = {r["passenger_id"]: (r["after"], r["matched"]) for r in out.collect()}
    assert got == {10: (1, True), 11: (0, True), 12: (1, False), 13: (0, False)}


def test_fare_split_over_ticket_holders(spark):
    from steerage.operators.groups import group_size, share_per_member
    df = spark.createDataFrame([(1, "T1", 30.0), (2, "T1", 30.0), (3, "T1", 30.0),
                                (4, "T2", 0.0), (5, None, 8.0)], "id int, ticket string, fare double")
    out = group_size(df, "ticket", "n").withColumn("per", share_per_member("fare", "n"))
    got = {r["id"]: r["per"] for r in out.collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 10.0, 4: 0.0, 5: None}
