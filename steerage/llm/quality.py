"""Document quality by hierarchical empirical Bayes.

Labelled documents teach which words and which shapes of text go with unwanted documents.  That
gives each document its own evidence.  Sites add theirs: the share of unwanted documents on a host
is shrunk toward the corpus, and the share on a path toward its host, the more the fewer documents
there are.  A document is rejected when its evidence and its path together speak against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.rows import row_key, staged, take_away
from steerage.llm.words import distinct, mix, per_text_words
from steerage.session import table_path

_LEVELS = 8
_SHARES = np.array([0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5])  # bounds between levels of a share
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?@/+")
_CAPITALS = bytes(range(65, 91))
_FEATURES = ("unwanted words", "symbols", "capitals", "repeated words")


def _features(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Level of every feature for every text: how many marked words it has, and three shares."""
    few = np.zeros(1 << 16, bool)
    few[(marked >> np.uint64(48)).astype(np.int64)] = True
    for part, words in per_text_words(batches):
        texts = part["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        out = np.zeros((len(words), len(_FEATURES)), np.int64)
        for i, (text, w) in enumerate(zip(texts, words)):
            maybe = w[few[(w >> np.uint64(48)).astype(np.int64)]]
            size = max(1, len(text))
            shares = ((size - len(text.translate(None, _SYMBOLS))) / size, (size - len(text.translate(None, _CAPITALS))) / size,
                      np.count_nonzero(w[1:] == w[:-1]) / max(1, len(w))) if text else (0, 0, 0)
            out[i] = min(_LEVELS - 1, len(distinct(maybe[np.isin(maybe, marked)]))), *np.searchsorted(_SHARES, shares)
        yield part, out


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with the hash of the next word and the label of its document."""
    for part, words in per_text_words(batches):
        bad = part["bad"].to_numpy(zero_copy_only=False)
        for label in (False, True):
            mine = [w for w, b in zip(words, bad) if b == label and len(w)]
            if mine:
                word = np.concatenate(mine)
                after = mix(np.concatenate([np.append(w[1:], w[:1]) for w in mine]) ^ np.uint64(5)) & np.uint64(0xFFFF)
                yield pa.record_batch({"word": word.view(np.int64), "after": after.astype(np.int32), "bad": np.full(len(word), label)})


class QualityModel:
    """Words that mark unwanted documents, and log-likelihood ratios of all feature levels."""

    def __init__(self, marked: np.ndarray, ratios: np.ndarray, prior: float):
        self.marked, self.ratios, self.prior = marked, ratios, prior


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and a boolean ``bad``; rows with a null are ignored.  A word counts once
    for each different word that follows it, so that copies of one document don't add up.  With no
    labels, no document has any evidence against it.
    """
    sample = staged(labels.dropna(subset=["doc_id", "bad"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labels")
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "bad")  # at most ``most`` rows
    pairs = known.mapInArrow(_contexts, "word long, after int, bad boolean").distinct()
    count = lambda bad: F.count(F.when(F.col("bad") == F.lit(bad), 1))
    words = staged(pairs.groupBy("word").agg(count(True).alias("b"), count(False).alias("g")), "word-contexts")
    total = words.agg(F.sum("b").alias("b"), F.sum("g").alias("g")).first()
    if not total["b"] or not total["g"]:
        return QualityModel(np.empty(0, np.uint64), np.zeros((len(_FEATURES), _LEVELS)), -3.0)
    ratio = F.log((F.col("b") + 0.5) / (F.col("g") + 0.5)) - F.lit(float(np.log(total["b"] / total["g"])))
    error = F.sqrt(1 / (F.col("b") + 0.5) + 1 / (F.col("g") + 0.5))
    marked = np.sort(words.where(ratio - 3 * error > 1.0).select("word").toArrow()["word"].to_numpy().view(np.uint64))

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _features(batches, marked):
            yield pa.record_batch({"bad": part["bad"], "levels": pa.array(list(found), pa.list_(pa.int64()))})

    rows = known.mapInArrow(levels, "bad boolean, levels array<long>")
    counts = np.ones((2, len(_FEATURES), _LEVELS)) / 2
    for r in rows.select("bad", F.posexplode("levels").alias("feature", "level")).groupBy("bad", "feature", "level").count().collect():
        counts[int(r["bad"]), r["feature"], r["level"]] += r["count"]
    shares = counts / counts.sum(2, keepdims=True)
    size = counts[:, 0].sum(1)
    return QualityModel(marked, np.log(shares[1] / shares[0]), float(np.log(size[1] / size[0])))


def _shrunk(sites: DataFrame, by: list[str], toward: Column) -> DataFrame:
    """``share`` of every row of ``sites`` (n, s) shrunk to ``toward``.

    The weight of ``toward``, in documents, follows from how much the shares differ beyond chance.
    """
    rate = F.col("s") / F.col("n")
    spread = sites.agg(
        F.sum(F.col("n") * F.pow(rate - toward, 2)).alias("between"), F.sum(toward * (1 - toward)).alias("chance"),
        F.sum(F.col("n") * toward * (1 - toward)).alias("within"), F.sum("n").alias("n")).first()
    beyond = max(0.0, (spread["between"] or 0) - (spread["chance"] or 0))
    weight = float(np.clip((spread["within"] or 0) / beyond if beyond else 1e6, 5, 1e6))
    return sites.select(*by, ((F.col("s") + weight * toward) / (F.col("n") + weight)).alias("share"))


def judge_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, text_col: str = "text",
                  carry: list[Column] | None = None) -> DataFrame:
    """``docs`` (or the columns ``carry`` of it) as a struct ``row``, with ``evidence``, ``site_share``, ``p_bad`` and ``kept``.

    ``evidence`` is the document's own log-likelihood ratio, ``site_share`` the expected share of
    unwanted documents on its path.  Null hosts and paths count as one site each; null and empty
    texts have the evidence of a text without words.  Every row gets its own result.
    """
    rows = docs.select(F.struct(*carry or "*").alias("row"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
                       F.col(text_col).alias("text"))
    marked, ratios = model.marked, model.ratios

    def score(keep: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, levels in _features(batches, marked):
                evidence = ratios[np.arange(len(_FEATURES)), levels].sum(1)
                yield pa.record_batch({**{c: part[c] for c in keep}, "evidence": evidence})
        return run

    def scored(*keep: str) -> DataFrame:
        kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
        return rows.select(*keep, "text").mapInArrow(score(list(keep)), f"{kinds}, evidence double")

    odds = lambda logit: 1 / (1 + F.exp(-logit))
    paths = scored("host", "path").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(odds(F.col("evidence") + F.lit(model.prior))).alias("s"))
    paths = staged(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    overall = hosts.agg((F.sum("s") / F.sum("n")).alias("share")).first()["share"]
    hosts = _shrunk(hosts, ["host"], F.lit(float(np.clip(overall or 0.05, 1e-4, 1 - 1e-4))))
    paths = _shrunk(staged(paths.join(hosts.withColumnRenamed("share", "host_share"), "host"), "sites"), ["host", "path"], F.col("host_share"))
    found = scored("row", "host", "path").join(staged(paths, "site-shares"), ["host", "path"])
    p_bad = odds(F.col("evidence") + F.log(F.col("share") / (1 - F.col("share"))))
    return found.select("row", "evidence", F.col("share").alias("site_share"), p_bad.alias("p_bad"), (p_bad < 0.5).alias("kept"))


def judge_documents(docs: DataFrame, labels: DataFrame, carry: list[Column] | None = None) -> DataFrame:
    """``judge_quality`` for tables of documents and labels (quality, toxic).

    The host is the part of ``source`` before a slash, and the path its next part.  In a source
    without a path the language stands in, as sites keep their languages on different paths.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    model = fit_quality(docs, labels.select("doc_id", bad.alias("bad")))
    path = F.coalesce(F.nullif(F.regexp_extract("source", "^[^/]*/([^/]+)", 1), F.lit("")), F.col("lang"))
    return judge_quality(docs, model, F.regexp_extract("source", "^[^/]*", 0), path, carry=carry)


def without_unwanted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the quality model rejects.

    Verdicts are worked out and joined without the texts.  Of rows that repeat an id and text on several
    sites, all stay if one is kept.
    """
    found = judge_documents(docs, labels, row_key("doc_id", "text")).groupBy("row._key_id", "row._key_text").agg(F.bool_or("kept").alias("kept"))
    return take_away(docs, found.where("not kept").withColumn("_once", F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Evidence, site share and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source", "lang")
    found = judge_documents(docs, spark.read.parquet(table_path(root, "labels")))
    return found.select("row.doc_id", "evidence", "site_share", "p_bad", "kept")
