"""Hand-written edge cases of the Column expressions and small operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from steerage import functions as fx
from steerage import presets as P
from steerage.operators.encode import align_columns, fit_vocabulary, one_hot_columns
from steerage.operators.titles import normalize_title


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_title_extract(spark):
    names = ["Aa, the Countess. of B", "Aa, mr. B", "Aa,\tMrs.  B", "Aa, B", "No title here",
             "Aa, B, Mr. C", "Aa,. B, Dr. C", "Aa,  . B", "Aa, Mlle. B"]
    got = _one(spark, fx.title_extract("v"), names)
    assert got == ["the Countess", "mr", "Mrs", None, None, "B, Mr", "Dr", None, "Mlle"]


def test_surname_and_ticket_parts(spark):
    assert _one(spark, fx.surname("v"), ["van Aa-Bb, Mr. C", "  Aa, Mr. B ", "Aa Bb"]) == \
        ["van Aa-Bb", "Aa", "Aa Bb"]
    tickets = ["A/5. 1234", "1234", "AGENT-BLOCK", "PX/3 10000456", None, "PP 2", "12 "]
    assert _one(spark, fx.ticket_prefix("v"), tickets) == \
        ["A/.", "", "AGENT-BLOCK", "PX/", None, "PP", ""]
    assert _one(spark, fx.ticket_stem("v"), tickets) == ["123", "123", "", "1000045", "", "", ""]


def test_deck_and_group_key(spark):
    assert _one(spark, fx.cabin_deck("v"), ["B57 B59", "F G63", None, "", "D"]) == \
        ["B", "F", "U", "U", "D"]
    df = spark.createDataFrame([("Aa", 3, "1230"), ("Aa", 3, "1239"), ("Aa", 3, "1240"),
                                ("Aa", None, "1")], "s string, c int, t string")
    got = [r[0] for r in df.select(fx.group_key("s", "c", fx.ticket_stem("t"))).collect()]
    assert got == ["Aa-3-123", "Aa-3-123", "Aa-3-124", None]


def test_flags(spark):
    assert _one(spark, fx.equals_flag("v", "male"), ["male", "Male", "male ", None, "female"]) \
        == [1, 0, 0, 0, 0]
    assert _one(spark, fx.presence_flag("v"), ["C1", "", None]) == [1, 1, 0]
    assert _one(spark, fx.fill_constant("v", "S"), ["C", None, "s"]) == ["C", "S", "s"]
    df = spark.createDataFrame([("male", 15.9), ("male", 16.0), ("female", 70.0),
                                ("FEMALE", None), (None, 3.0)], "s string, a double")
    assert [r[0] for r in df.select(fx.cohort_flag("s", "a")).collect()] == \
        [True, False, True, False, True]


def test_bins(spark):
    ages = [0.0, 12.0, 12.5, 18.0, 35.0, 60.0, 201.0, None]
    assert _one(spark, fx.bin_labels("v", *fx.AGE_BINS), ages, "v double") == \
        [None, "child", "teen", "teen", "adult", "mid", None, None]
    assert _one(spark, fx.bin_labels("v", *fx.FAMILY_BINS), [1, 4, 5, 21], "v int") == \
        ["alone", "small", "large", None]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("S",), ("C",), ("Q",), (None,), ("s",)], "e string")
    rows = df.select(*one_hot_columns("e", "embarked", P.PORT_LEVELS)).collect()
    assert [tuple(r) for r in rows] == [(0, 1), (0, 0), (1, 0), (0, 0), (0, 0)]
    assert df.select(*one_hot_columns("e", "embarked", P.PORT_LEVELS)).columns == \
        ["embarked_q", "embarked_s"]


def test_align_columns(spark):
    df = spark.createDataFrame([(1, 5)], "b int, c int")
    out = align_columns(df, ["a", "b"])
    assert out.columns == ["a", "b"] and tuple(out.first()) == (0, 1)


def test_fitted_vocabulary_is_sorted(spark):
    df = spark.createDataFrame([("Mr",), ("Master",), ("Miss",), (None,)], "t string")
    assert fit_vocabulary(df, ["t"]).levels == {"t": ("Master", "Miss", "Mr")}


def test_title_lookup_is_case_sensitive(spark):
    pairs = [("Mlle", "Miss"), ("Mme", "Mrs"), ("Countess", "Rare"), ("Mr", "Mr"), ("Mme", "Mrs"), (None, "Mr"), ("Dr", "Rare"), ("Dr", "Mr")]
    titles = spark.createDataFrame([(t,) for t in ("Mlle", "Mme", "the Countess", "mr", None, "Prof", "Dr")], "v string")
    found = normalize_title(titles, "v", spark.createDataFrame(pairs, "raw_title string, title_class string"))
    want = {"Mlle": "Miss", "Mme": "Mrs", "the Countess": "Rare", "mr": "Rare", None: "Rare", "Prof": "Rare", "Dr": "Mr"}
    assert found.count() == 7 and {r["v"]: r["title_class"] for r in found.collect()} == want


def test_select_features_keeps_frame_order(spark):
    from steerage.operators.encode import select_features
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "title_mr int, pclass int, embarked_s int, "
                                                 "x int, embarked_q int")
    out = select_features(df, ["pclass"], ["embarked_", "title_"], keep=["x"])
    assert out.columns == ["x", "pclass", "title_mr", "embarked_s", "embarked_q"]
