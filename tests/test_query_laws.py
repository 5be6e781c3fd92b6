"""Laws of the jobs whose exact output is open: rank bounds, balance, row rules."""

from __future__ import annotations

from collections import Counter

import pytest

from steerage.plans import model_jobs as M
from steerage.plans import roster_tables as RT
from tests.conftest import duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_fare_median_rank_error(spark, sf):
    root = sf_dir(sf)
    row = RT.approx_fare_median(spark, root).first()
    fares = [r[0] for r in RT.combined_roster(spark, root).select("fare").collect()
             if r[0] is not None]
    assert row["known_fares"] == len(fares)
    m = row["fare_median"]
    assert m in set(fares)
    assert sum(f < m for f in fares) <= 0.501 * len(fares)
    assert sum(f > m for f in fares) <= 0.501 * len(fares)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_title_age_medians_rank_error(spark, sf):
    root = sf_dir(sf)
    ages = {}
    for r in RT.title_normalize(spark, root).join(
            RT.combined_roster(spark, root).select("passenger_id", "age"), "passenger_id") \
            .collect():
        ages.setdefault(r["title_class"], [])
        if r["age"] is not None:
            ages[r["title_class"]].append(r["age"])
    got = {r["title_class"]: r for r in RT.approx_title_age_medians(spark, root).collect()}
    assert set(got) == set(ages)
    for c, vals in ages.items():
        assert got[c]["known_ages"] == len(vals)
        if not vals:
            assert got[c]["median_age"] is None
            continue
        m = got[c]["median_age"]
        assert sum(v < m for v in vals) <= 0.51 * len(vals)
        assert sum(v > m for v in vals) <= 0.51 * len(vals)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stratified_folds_laws(spark, sf):
    root = sf_dir(sf)
    rows = M.stratified_folds(spark, root).collect()
    want = duck(root).execute(
        "SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id "
        "ORDER BY recorded_at DESC) rn FROM labelled_passengers) WHERE rn = 1 "
        "AND survived IS NOT NULL").fetchone()[0]
    assert len(rows) == want == len({r["passenger_id"] for r in rows})
    for label in {r["survived"] for r in rows}:
        sizes = Counter(r["fold"] for r in rows if r["survived"] == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    overall = Counter(r["fold"] for r in rows)
    assert set(overall) == set(range(5)) and max(overall.values()) - min(overall.values()) <= 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_embedding_rows_follow_the_usable_rule(spark, sf):
    root = sf_dir(sf)
    got = {r["vec_id"]: (r["target"], r["fold"]) for r in
           M.embeddings_stratified_folds(spark, root).collect()}
    con = duck(root)
    want = dict(con.execute("""
        WITH ok AS (
          SELECT vec_id, label, len(embedding) AS n FROM embeddings
          WHERE label IS NOT NULL AND embedding IS NOT NULL
            AND list_count(embedding) = len(embedding)
        ), common AS (
          SELECT n FROM ok GROUP BY n ORDER BY count(*) DESC, n ASC LIMIT 1
        )
        SELECT vec_id, CAST(label >= 5 AS INTEGER) FROM ok WHERE n = (SELECT n FROM common)
    """).fetchall())
    assert {k: v[0] for k, v in got.items()} == want
    for label in (0, 1):
        sizes = Counter(f for t, f in got.values() if t == label)
        if sizes:
            assert max(sizes.values()) - min(sizes.values()) <= 1
