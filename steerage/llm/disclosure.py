"""Personal data, and the terms around it that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.  A term that stands
next to one of these values again and again, and hardly anywhere else in the corpus, reveals the
value even after the value itself is masked.  How strongly it does is its pointwise mutual
information with the value, as a share of the value's own information content (1: the term
determines the value).  Terms at or above a threshold are sanitised too: replaced by a broader
term where one is given, else removed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.rows import staged
from steerage.session import table_path

# Possessive quantifiers keep the matches of the plain patterns, without backtracking in long runs.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
_WORD = r"[\p{L}\p{N}]+"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    reverse = F.reverse(digits)
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substr(reverse, i, F.lit(1)).cast("int") + 1)
    ).otherwise(F.substr(reverse, i, F.lit(1)).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda x, y: x + y) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.rlike(value, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str, rank: int, valid) -> Column:
    """All leftmost matches of ``pattern`` with their code-point offsets, without the invalid ones."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    located = F.aggregate(
        F.zip_with(gaps, values, lambda g, v: F.struct(F.length(g).alias("gap"), v.alias("value"))),
        F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), _TYPE).alias("found")),
        lambda s, x: F.when(x["value"].isNull(), s).otherwise(F.struct(
            (s["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.when(valid(x["value"]), F.concat(s["found"], F.array(F.struct(
                (s["at"] + x["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (s["at"] + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value")))))
            .otherwise(s["found"]).alias("found"))),
        lambda s: s["found"])
    return F.when(F.rlike(text, F.lit(pattern)), located).otherwise(F.from_json(F.lit("[]"), _TYPE))


def personal_data(text: Column) -> Column:
    """Spans of all kinds in order of their start, then of ``PATTERNS``."""
    return F.array_sort(F.concat(*[matches(text, k, p, i, lambda v, k=k: _valid(k, v)) for i, (k, p) in enumerate(PATTERNS.items())]))


def _once(texts: DataFrame) -> DataFrame:
    """One row of every text, with its hash as ``_key_text``.

    While the list of texts with copies is small enough to broadcast, only those are shuffled.
    """
    keyed = texts.select("text", F.xxhash64("text").alias("_key_text"))
    copied = staged(keyed.groupBy("_key_text").agg(F.count("*").alias("rows")).where("rows > 1").select("_key_text"), "copied-texts")
    single = keyed.join(copied, "_key_text", "left_anti")
    return single.unionByName(keyed.join(copied, "_key_text", "left_semi").dropDuplicates(["_key_text"]))


def _around(text: Column, start: Column, end: Column, reach: int) -> Column:
    """The whole words within ``reach`` characters of a span.  One character more on either side
    tells whether the outermost word is cut."""
    before = F.substr(text, F.greatest(F.lit(1), start - reach), F.least(start, F.lit(reach + 1)))
    after = F.substr(text, end + 1, F.lit(reach + 1))
    return F.concat(F.when(start > reach, F.regexp_replace(before, f"^{_WORD}", "")).otherwise(before), F.lit(" \n "),
                    F.when(F.length(after) > reach, F.regexp_replace(after, f"{_WORD}$", "")).otherwise(after))


def _triples(around: Column) -> Column:
    """Hashes of all runs of three words."""
    words = F.regexp_extract_all(F.lower(around), F.lit(_WORD), F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - 2)), lambda i: F.xxhash64(F.slice(words, i, 3)))


def revealing_terms(texts: DataFrame, reach: int = 250, near: int = 40, least: int = 3, disclosure: float = 0.9) -> DataFrame:
    """Terms that disclose a protected value: (term, value, share).

    ``texts`` has all texts of the corpus as ``text``.  A term counts for a value when it stands
    within ``reach`` characters of it, enough for a signature of several lines, in at least ``least``
    different surroundings.  Copies of one passage are the same surroundings, also with a few words
    changed; within ``near`` characters of the value, any change makes them different.  ``share`` is PMI(term, value) over the information content
    of the value.  All its counts are numbers of different texts, so copies of a text change nothing.
    """
    texts = _once(texts)
    found = texts.withColumn("spans", personal_data(F.col("text"))).where(F.size("spans") > 0)
    spans = found.select("_key_text", "text", F.explode("spans").alias("s"))
    wide, close = (_around(F.col("text"), F.col("s.start"), F.col("s.end"), n) for n in (reach, near))
    around = staged(spans.select("_key_text", F.col("s.value").alias("value"), wide.alias("wide"), close.alias("close")).withColumn("triples", _triples(F.col("wide"))), "surroundings")
    # Passages that differ in a few words mostly have the same lowest and highest triple, others hardly ever.
    said = lambda c: F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(_WORD), F.lit(0)))
    terms = around.select("_key_text", "value", F.array_min("triples").alias("low"), F.array_max("triples").alias("high"), F.xxhash64("close").alias("close"), said("close").alias("next_to"), F.explode(said("wide")).alias("term"))
    terms = terms.withColumn("close", F.when(F.array_contains("next_to", F.col("term")), F.col("close")))
    together = terms.groupBy("value", "term").agg(F.count_distinct("_key_text").alias("together"), F.greatest(
        F.count_distinct("close"), F.least(F.count_distinct("low"), F.count_distinct("high"))).alias("places"))
    with_value = around.groupBy("value").agg(F.count_distinct("_key_text").alias("with_value"))
    together = staged(together.where(F.col("places") >= least).join(with_value, "value"), "terms")

    wanted = together.select("term").distinct()
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term"))
    often = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    total = F.lit(float(texts.count()))
    # A word cut by the end of a value can stand in fewer texts as a whole word than next to the value.
    pmi = F.log(F.col("together") * total / (F.greatest("with_term", "together") * F.col("with_value")))
    share = F.try_divide(pmi, F.log(total / F.col("with_value")))  # null for a value that is in every text
    return together.join(often, "term").select("term", "value", share.alias("share")).where(F.col("share") >= disclosure)


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Every document with its protected spans: (``id_col``, ``text``, ``spans``).

    Spans are structs (start, rank, kind, end, value) in code points, end exclusive; kind ``term``
    marks terms that disclose a value of the same document.  ``settings`` are those of
    ``revealing_terms``.  Null text counts as empty and has no span.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.withColumn("spans", personal_data(F.col("text")))
    terms = staged(revealing_terms(texts, **settings), "revealing")
    by_value = terms.groupBy("value").agg(F.collect_set("term").alias("terms"))
    some = found.where(F.size("spans") > 0).select(F.xxhash64("text").alias("key"), F.explode("spans.value").alias("value"))
    extra = some.join(by_value, "value").select("key", F.explode("terms").alias("term")).groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    extra = staged(extra, "document-terms")
    out = found.withColumn("key", F.xxhash64("text")).join(extra, "key", "left")
    words = matches(F.col("text"), "term", _WORD, len(PATTERNS), lambda v: F.array_contains("terms", F.lower(v)))
    free = F.filter(words, lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", free)))
    return out.select(id_col, "text", spans.alias("spans"))


def sanitised(text: Column, spans: Column, broader: dict[str, str] | None = None) -> Column:
    """``text`` with protected values as ``<kind>``, and revealing terms as broader ones or removed."""
    general = F.from_json(F.lit(json.dumps({k.lower(): v for k, v in (broader or {}).items()})), "map<string,string>")
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"), F.concat(
                s["out"], F.substr(text, s["at"] + 1, F.greatest(F.lit(0), x["start"] - s["at"])),
                F.when(x["kind"] == "term", F.coalesce(F.element_at(general, F.lower(x["value"])), F.lit("")))
                .otherwise(F.concat(F.lit("<"), x["kind"], F.lit(">")))).alias("out"))))
    return F.concat(state["out"], F.substr(text, state["at"] + 1, F.length(text)))


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of these spans, and all spans."""
    found = find_disclosures(spark.read.parquet(table_path(root, "documents")))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(said(base), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"))
