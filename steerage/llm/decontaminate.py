"""Training documents that contain benchmark items, also edited or paraphrased ones.

Documents that share enough pairs of neighbouring words with an item are aligned with it word by
word (Smith-Waterman), and the score tells how much of the item they hold.  How many pairs are enough follows
from the score, so no document that reaches it is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.rows import row_key, take_away
from steerage.llm.words import distinct, ngram_hashes, per_text_words
from steerage.session import table_path

_GAP = 1
_SHORT = 8  # items of fewer words count only in full: parts of them are everyday phrases
_SLICE = 32 << 20  # characters of the benchmark that tasks hold at a time


class _Items(NamedTuple):
    """Benchmark items, and where their n-grams occur."""

    ids: pa.Array
    words: list[np.ndarray]
    sizes: list[int]  # lengths of the n-grams
    tokens: np.ndarray  # n-grams of all items, sorted
    owners: np.ndarray  # the item of each
    scores: list[int]  # the score that a document needs for each item
    least: np.ndarray  # n-grams that a document with the wanted score shares with each item

    @classmethod
    def of(cls, table: pa.Table, share: float) -> _Items:
        """An alignment with ``m`` equal words and ``e`` differences scores ``m - e``.  The differences
        cut the equal words into at most ``e + 1`` runs, which hold at least ``m - e - 1`` pairs of
        neighbours: one less than the score.  Where a score of 1 will do, single words count.
        """
        words = [w for _, found in per_text_words(table.to_batches()) for w in found]
        scores = [math.ceil(share * len(w)) if len(w) >= _SHORT else len(w) for w in words]
        sizes = [2 if score > 1 else 1 for score in scores]
        grams = [ngram_hashes(w, n) for w, n in zip(words, sizes)]
        tokens = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(tokens, kind="stable")
        owners = np.repeat(np.arange(len(words)), [len(g) for g in grams])
        return cls(table["item_id"].combine_chunks(), words, sorted(set(sizes)), tokens[order], owners[order], scores,
                   np.array([max(1, score - 1) for score in scores], np.int64))

    def near(self, text: np.ndarray) -> np.ndarray:
        """Items that share enough n-grams with a text to reach the score."""
        grams = np.concatenate([np.empty(0, np.uint64), *(ngram_hashes(text, n) for n in self.sizes)])
        first = np.searchsorted(self.tokens, grams)
        known = first < len(self.tokens)
        known[known] = self.tokens[first[known]] == grams[known]
        grams = distinct(grams[known])
        first, end = (np.searchsorted(self.tokens, grams, side) for side in ("left", "right"))
        size = end - first
        places = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
        items, shared = np.unique(self.owners[places], return_counts=True)
        return items[shared >= self.least[items]]


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two sequences of word hashes: its score and its end in ``text``.

    A shared word counts 1; a word that differs, is left out or is put in counts -1.
    """
    step = np.arange(len(text) + 1) * _GAP
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - _GAP)
        new = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + step) - step, 0)
        row = new
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``_key_id``, ``_key_text``, ``item_id``, ``score`` (aligned score over the item's words, from
    ``share`` to 1) and the words of the document where the alignment starts and ends.  Every pair
    with such a score is found; items of fewer than ``_SHORT`` words must be there in full.  Null and blank texts on either side are in no pair; rows and
    items that repeat give the same pair once.  The documents are read once for every
    ``_SLICE`` characters of the benchmark and never shuffled.
    """
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = texts.schema["_key_id"].dataType.simpleString()
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    item_type = items.schema["item_id"].dataType.simpleString()

    def aligned(some: pa.Table) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(_Items.of(some, share))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = held.value
            for part, words in per_text_words(batches):
                found = []
                for i, text in enumerate(words):
                    for k in known.near(text):
                        item = known.words[k]
                        score, end = align(text, item)
                        if score and score >= known.scores[k]:
                            size = align(text[:end][::-1], item[::-1])[1]
                            found.append((i, k, score / len(item), end - size, end))
                rows, which, scores, starts, ends = zip(*found) if found else ((),) * 5
                at = pa.array(rows, pa.int64())
                yield pa.record_batch({
                    **{c: part[c].take(at) for c in ("_key_id", "_key_text")}, "item_id": known.ids.take(pa.array(which, pa.int64())),
                    "score": pa.array(scores, pa.float64()), "start_word": pa.array(starts, pa.int64()), "end_word": pa.array(ends, pa.int64())})

        return texts.mapInArrow(run, f"_key_id {id_type}, _key_text long, item_id {item_type}, score double, start_word long, end_word long")

    slices = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / _SLICE)
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    return reduce(DataFrame.unionByName, (aligned(items.where(turn == i).toArrow()) for i in range(slices))).distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = contaminated(docs, benchmark).select("_key_id", "_key_text", F.lit(False).alias("_once")).distinct()
    return take_away(docs, found)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    found = contaminated(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
    return found.select(F.col("_key_id").alias("doc_id"), "item_id", "score", "start_word", "end_word")
