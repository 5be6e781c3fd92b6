"""Fill-in-the-middle samples against a plain version over regular-expression matches."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from steerage.llm import fill_middle
from tests.conftest import sf_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(key: int, text: str | None) -> tuple:
    text = text or ""
    units, digest = UNIT.findall(text), sha(f"42:{key}")
    first, second, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    if not text or any(m in text for m in fill_middle.MARKS) or whether % 100 >= 50:
        return key, len(units), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return key, len(units), form, len(prefix), len(middle), sha(out), sha(text)


def test_documents_match_the_plain_version(spark):
    for sf in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{sf_dir(sf)}/documents.parquet").select("doc_id", "text").collect()
        got = [tuple(r) for r in fill_middle.document_samples(spark, sf_dir(sf)).collect()]
        assert sorted(got) == sorted(plain_version(*r) for r in docs)


def test_odd_texts_come_back_whole(spark):
    texts = [None, "", " ", "\t\n", "word", " two words ", "é　ü 😀😀 x", "a <S> b", "<P", "< S> <", "x\x00y z", "w " * 300_000, "x" * 400_000]
    rows = [(i, t, "n", 1) for i in range(40) for t in texts] + [(None, "no id at all", "n", 1)] * 2
    docs = spark.createDataFrame(rows, "id long, body string, form string, units int")
    got = fill_middle.fill_in_middle(docs, "id", "body", rate=100)
    assert got.select("row.*").columns == docs.columns
    back = got.select("row.id", "form", fill_middle.restore_text(F.col("row.body"), F.col("form")).alias("text")).collect()
    assert sorted((r.id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t, _, _ in rows)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0), "id", "body").count() == 0


def test_lanes_find_every_unit():
    text = " ".join("aé" * (i % 5 + 1) for i in range(3000)).encode() + b"  "
    widths = fill_middle.unit_widths(text)
    places, before = fill_middle.SkipList(widths), np.vstack(([0, 0, 0], np.cumsum(widths, axis=0)))
    assert len(places.lanes) > 3 and before[-1, 2] == len(text)
    assert [places.widths_before(i) for i in range(len(widths) + 1)] == [tuple(b) for b in before.tolist()]
