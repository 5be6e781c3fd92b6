"""CSV line parsing against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import math

import pytest

from steerage.plans.csv_jobs import ingest_csv_lines, read_csv_lines
from steerage.session import scratch_path
from steerage.sources.manifest_csv import classify_lines, parse_lines, quarantine_lines
from tests import csv_rules
from tests.conftest import sf_dir


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_line_rules(spark, sf):
    lines = read_csv_lines(spark, sf_dir(sf))
    raw = [tuple(r) for r in lines.collect()]
    want_rows, want_bad = csv_rules.read(raw)
    parsed, quarantined = ingest_csv_lines(lines, scratch_path(spark, "t-parsed"),
                                           scratch_path(spark, "t-quar"))
    got_bad = {r["line_id"]: r["reason"] for r in quarantined.collect()}
    assert got_bad == want_bad
    got = {r["line_id"]: r.asDict() for r in parsed.collect()}
    assert set(got) == set(want_rows)
    for lid, (f, rec) in want_rows.items():
        g = got[lid]
        assert g["file_name"] == f
        for k, v in rec.items():
            assert _same(g[k], v), (lid, k, g[k], v)


def test_every_data_line_lands_once(spark):
    lines = read_csv_lines(spark, sf_dir("sf0.01"))
    c = classify_lines(lines)
    n_data = lines.where("line_no > 1").count()
    n_blank = lines.where("line_no > 1 and regexp_replace(line, '\\r$', '') = ''").count()
    assert parse_lines(c).count() + quarantine_lines(c).count() == n_data - n_blank


def test_hand_written_lines(spark):
    # made-up delivery lines for the test: quotes, a byte-order mark, NA, and bad lines
    rows = [
        (1, "f.csv", 1, "﻿PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r"),
        (2, "f.csv", 2, '7,3,"Aa, Mrs. B (C"")""",female,NA,0,0,A/5 1,7.25,,S\r'),
        (3, "f.csv", 3, "\r"),
        (4, "f.csv", 4, '8,3,"Aa, Mr. B,male,1,0,0,X,1,,S'),
        (5, "f.csv", 5, "9,3,Bb,male,unknown,0,0,X,1,,S"),
        (6, "f.csv", 6, ",3,Bb,male,1,0,0,X,1,,S"),
        (7, "f.csv", 7, "10,3,Bb,male,1,0,0,X,1,S"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    c = classify_lines(df)
    reasons = {r["line_id"]: r["reason"] for r in c.collect()}
    assert reasons == {2: None, 4: "unclosed_quote", 5: "bad_number", 6: "missing_required",
                       7: "field_count"}
    good = parse_lines(c).collect()[0]
    assert good["name"] == 'Aa, Mrs. B (C")"'
    assert good["age"] is None and good["survived"] is None and good["cabin"] is None


def test_long_and_multiline_names(spark, tmp_path):
    # Made-up lines: a very long quoted name, and line separators inside quotes.
    from steerage.plans.csv_jobs import manifest_csv_parse

    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    names = ["Long, Mr. " + "x" * 100_000, "Sep, Mrs. A B", "Next, Miss. A\u0085B", "Turn, Mr. A\rB", 'Quote, Mr. ""Q""']
    lines = [header] + [f'{i},1,3,"{n}",male,20,0,0,A 1,7.5,,S' for i, n in enumerate(names, 1)]
    spark.createDataFrame([(i, "incoming/labelled-1.csv", i + 1, x) for i, x in enumerate(lines)],
                          "line_id long, file_name string, line_no int, line string") \
        .write.parquet(str(tmp_path / "manifest_csv_lines.parquet"))
    got = {r["passenger_id"]: r["name"] for r in manifest_csv_parse(spark, str(tmp_path)).collect()}
    assert got == {i: n.replace('""', '"') for i, n in enumerate(names, 1)}
