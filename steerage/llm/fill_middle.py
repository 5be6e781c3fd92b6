"""Fill-in-the-middle samples: part of a text moves to its end, so that a model learns to fill gaps.

A text is a run of units, each a word with the white space before it.  Two cuts, drawn from the
document's identifier, part it into prefix, middle and suffix.  The cuts are given as ranks of units;
an indexable skip list turns them into code points and bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.llm.words import is_space, mix, texts_with
from steerage.session import table_path

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_EXPRESS = np.uint64(8)  # about one link in so many goes on to the next lane


def unit_widths(text: bytes) -> np.ndarray:
    """Width of every unit of a UTF-8 text, as rows of (units, code points, bytes).

    A unit is a word with the white space before it; white space at the end is one of its own.
    """
    if not text:
        return np.empty((0, 3), np.int64)
    data = np.frombuffer(text, np.uint8)
    space = is_space(data)
    ends = np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(data))
    starts = np.append(0, ends[:-1])
    points = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
    return np.column_stack((np.ones(len(ends), np.int64), points, ends - starts))


class SkipList:
    """Finds where a unit starts by walking express lanes.

    The lowest lane links each unit to the next.  A higher lane keeps some of the places below it, and
    each of its links carries the summed widths of the links that it passes over.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes, self.below = [widths.tolist()], [[]]
        while len(widths) > _EXPRESS:
            keep = np.flatnonzero(mix(np.arange(len(widths), dtype=np.uint64) + np.uint64(len(self.lanes) << 40)) % _EXPRESS == 0)
            keep = np.union1d(keep, [0])
            self.below.append([*keep.tolist(), len(widths)])
            widths = np.add.reduceat(widths, keep, axis=0)
            self.lanes.append(widths.tolist())

    def widths_before(self, rank: int) -> tuple[int, int, int]:
        """Units, code points and bytes before the unit of this rank, or of the whole text beyond its end."""
        units = points = size = at = 0
        for lane, below in zip(reversed(self.lanes), reversed(self.below)):
            while at < len(lane) and units + lane[at][0] <= rank:
                units, points, size, at = units + lane[at][0], points + lane[at][1], size + lane[at][2], at + 1
            at = below[at] if below else at
        return units, points, size


def _samples(row: T.StructType, id_col: str, text_col: str, seed: int, rate: int, suffix_first: int):
    before_prefix, before_suffix, before_middle = marks = [m.encode() for m in MARKS]

    def sample(key: object, text: bytes) -> tuple[bytes, int, str, int | None, int | None]:
        widths = unit_widths(text)
        digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
        first, second, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or whether % 100 >= rate or any(m in text for m in marks):
            return text, len(widths), "plain", None, None
        places = SkipList(widths)
        (_, p1, b1), (_, p2, b2) = map(places.widths_before, sorted((first % (len(widths) + 1), second % (len(widths) + 1))))
        prefix, middle, suffix = text[:b1], text[b1:b2], text[b2:]
        if order % 100 < suffix_first:
            return b"".join((before_suffix, suffix, before_prefix, prefix, before_middle, middle)), len(widths), "spm", p1, p2 - p1
        return b"".join((before_prefix, prefix, before_suffix, suffix, before_middle, middle)), len(widths), "psm", p1, p2 - p1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = dict(zip(row.names, batch["row"].flatten()))
            for part, texts in texts_with(pa.record_batch(list(fields.values()), row.names), text_col):
                new, units, forms, prefix, middle = zip(*map(sample, part[id_col].to_pylist(), texts))
                kind = part[text_col].type
                new = pa.array(new, pa.large_binary() if kind == pa.large_string() else pa.binary()).cast(kind)
                columns = [new if c == text_col else part[c] for c in row.names]
                yield pa.record_batch({"row": pa.StructArray.from_arrays(columns, row.names), "units": pa.array(units, pa.int64()), "form": pa.array(forms),
                                       "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64())})
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` per cent of the texts, of which ``suffix_first`` per cent with the suffix first.

    Returns one row per row of ``docs``: ``row`` (its columns, ``text_col`` being the new text),
    ``units`` (length in units), ``form`` and the lengths of prefix and middle in code points.  ``form``
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: texts that stay as they
    are, such as empty ones and those that hold one of ``MARKS``.  A null text counts as empty and comes
    out empty; a null id draws its cuts like an empty one, and rows that repeat an id and text get equal
    results.  Texts of any length are cut as a whole.  Other columns can have any name.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = T.StructType([*rows.schema.fields, *[T.StructField(c, t) for c, t in (
        ("units", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()))]])
    return rows.mapInArrow(_samples(rows.schema["row"].dataType, id_col, text_col, seed, rate, suffix_first), schema)


def restore_text(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``."""
    before_prefix, before_suffix, before_middle = MARKS

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, end, 1), start, -1)

    middle = F.substring_index(text, before_middle, -1)
    return F.when(form == "psm", F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle))) \
        .when(form == "spm", F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix))).otherwise(text)


def document_samples(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and hashes of every document's sample, and the hash of the text restored from it."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    text = F.col("row.text")
    return fill_in_middle(docs).select(
        "row.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2(text.cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore_text(text, F.col("form")).cast("binary"), 256).alias("restored_sha256"))
