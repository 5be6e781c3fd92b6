"""Shared steps of the corpus operators: staging, fixed-size counters, and taking rows away."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.sources.staging import stage


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Its size is then known, so that Spark broadcasts it only below its own threshold.
    """
    return stage(df, purpose, cache=False)


def counters(df: DataFrame, slot: str, amount: str, size: int) -> np.ndarray:
    """Sums of ``amount`` by ``slot``, as an array of ``size`` numbers whatever the rows of ``df``."""
    sums = df.groupBy(slot).agg(F.sum(amount).alias("amount")).toArrow()
    out = np.zeros(size, np.int64)
    out[sums[slot].to_numpy()] = sums["amount"].to_numpy()
    return out


_BITS = 22


def mark_listed(df: DataFrame, keys: DataFrame) -> DataFrame:
    """``df`` with ``_listed``: true if its ``_key_text`` is among those of ``keys``, else mostly false.

    The test is a filter of fixed size: it spares most rows a shuffle while ``keys`` has up to some
    millions of rows, and lets more pass beyond that.  An exact join follows it.
    """
    slots = keys.select(F.shiftrightunsigned("_key_text", 64 - _BITS).cast("int").alias("slot")).distinct().toArrow()
    held = np.zeros(1 << _BITS, bool)
    held[slots["slot"].to_numpy()] = True
    held = df.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["_key_text"].to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.append_column("_listed", pa.array(held.value[(keys >> np.uint64(64 - _BITS)).astype(np.int64)]))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("_listed", T.BooleanType())]))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart: the identifier (or null) and the text's hash."""
    return [F.col(id_col).alias("_key_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_key_text")]


def take_away(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` after the decisions in ``keys``: rows of ``row_key`` columns and a flag ``_once``.

    Rows whose key has ``_once`` false go; of rows whose key has it true, one stays.  Keys that
    are not listed stay as they are.  Only what is listed takes part in joins, so that texts are
    not shuffled while that list is small.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), *row_key(id_col, text_col))
    keys = staged(keys.select("_key_id", "_key_text", "_once"), "decisions")

    def same(k: DataFrame) -> Column:
        return keyed["_key_id"].eqNullSafe(k["_key_id"]) & (keyed["_key_text"] == k["_key_text"])

    marked = mark_listed(keyed, keys)
    clear, keyed = marked.where("not _listed"), marked.where("_listed")
    once = keys.where("_once")
    rest = keyed.join(keys, same(keys), "left_anti")
    single = keyed.join(once, same(once), "left_semi").dropDuplicates(["_key_id", "_key_text"])
    return clear.unionByName(rest).unionByName(single).select("_row.*")
