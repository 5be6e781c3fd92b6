"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Each task first merges the copies that it reads in a trie of its own, so a text with many copies
is shuffled at most once per task.  Texts then go to an owner chosen by length and content hash.
The owner's trie holds full byte strings; the node where a text ends keeps the smallest identifier
and the number of rows.  A trie that outgrows its memory writes subtrees to a temporary file of
the task and finishes them one by one.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.rows import row_key, take_away
from steerage.session import table_path

_MEMORY = 48 << 20
_NODE = 500  # bytes that a node takes besides its label
_SALTS = 16


class Copies(NamedTuple):
    """What is known of the rows with one text."""

    digest: bytes
    least: int | None  # smallest identifier; null only if no row has one
    rows: int
    ties: int  # rows with the smallest identifier

    def merge(self, other: Copies) -> Copies:
        a, b = sorted((self, other), key=lambda x: (x.least is None, x.least or 0))
        return Copies(a.digest, a.least, a.rows + b.rows, a.ties + (b.ties if b.least == a.least else 0))


class _Node:
    __slots__ = ("label", "below", "copies")

    def __init__(self, label: bytes, copies: Copies | None = None):
        self.label, self.below, self.copies = label, {}, copies


class _Spilled:
    """A subtree on disk: its texts in order of arrival."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()

    def add(self, text: bytes, copies: Copies) -> None:
        pickle.dump((text, tuple(copies)), self.file)

    def texts(self) -> Iterator[tuple[bytes, Copies]]:
        self.file.seek(0)
        while True:
            try:
                text, copies = pickle.load(self.file)
            except EOFError:
                self.file.close()
                return
            yield text, Copies(*copies)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class RadixTrie:
    """Texts with their ``Copies``; equal texts share a node."""

    def __init__(self, memory: int = _MEMORY):
        self.memory, self.used, self.root = memory, 0, _Node(b"")

    def add(self, text: bytes, copies: Copies) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = _Node(text[at:], copies)
                self.used += len(text) - at + _NODE
                return
            if isinstance(child, _Spilled):
                child.add(text, copies)
                return
            if not text.startswith(child.label, at):
                same = _common(child.label, text[at:at + len(child.label)])
                fork = _Node(child.label[:same])
                child.label = child.label[same:]
                fork.below[child.label[0]] = child
                node.below[text[at]] = child = fork
                self.used += _NODE
            node, at = child, at + len(child.label)
        node.copies = node.copies.merge(copies) if node.copies else copies

    @property
    def full(self) -> bool:
        return self.used > self.memory

    def _walk(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, Copies]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if isinstance(node, _Spilled):
                inner = RadixTrie(self.memory)
                for text, copies in node.texts():
                    inner.add(text, copies)
                    if inner.full:
                        inner.spill()
                yield from inner
                continue
            prefix += node.label
            if node.copies:
                yield prefix, node.copies
            stack.extend((child, prefix) for child in node.below.values())

    def __iter__(self) -> Iterator[tuple[bytes, Copies]]:
        """Every distinct text once."""
        return self._walk(self.root, b"")

    def spill(self) -> None:
        """Move the subtrees under the first fork to disk.

        A single text stays, however long: on disk it would fill the next trie in the same way.
        """
        node, prefix = self.root, b""
        while len(node.below) == 1 and isinstance(child := next(iter(node.below.values())), _Node) and child.below:
            node = child
            prefix += node.label
        if len(node.below) == 1 and not node.copies and isinstance(child, _Node):
            return
        for byte, child in node.below.items():
            if isinstance(child, _Node):
                spilled = _Spilled()
                for text, copies in self._walk(child, prefix):
                    spilled.add(text, copies)
                node.below[byte] = spilled
        self.used = 0


def _batches(texts: Iterator[tuple[bytes, Copies]], ids: pa.DataType, whole: bool) -> Iterator[pa.RecordBatch]:
    """Rows of a few MB at a time; ``whole`` keeps the texts."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        values = list(zip(*((*c, t if whole else None, len(t)) for t, c in rows)))
        columns = dict(zip(("digest", "least", "rows", "ties", "text", "bytes"), values))
        types = {"digest": pa.binary(), "least": ids, "rows": pa.int64(), "ties": pa.int64(), "text": pa.binary(), "bytes": pa.int64()}
        return pa.record_batch({c: pa.array(v, types[c]) for c, v in columns.items()})

    for row in texts:
        rows.append(row)
        size += len(row[0]) + 100
        if size > 4 << 20:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _insert(whole: bool):
    """Merge equal texts of a partition.  With ``whole`` a full trie is passed on and begun anew,
    as the owner merges again; without it, it spills, and every text comes out once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = RadixTrie(), pa.int64()
        for batch in batches:
            ids = batch["least"].type
            for text, *copies in zip(*(batch[c] for c in ("text", "digest", "least", "rows", "ties"))):
                trie.add(text.as_py(), Copies(*(x.as_py() for x in copies)))
                if trie.full:
                    if whole:
                        yield from _batches(iter(trie), ids, whole)
                        trie = RadixTrie()
                    else:
                        trie.spill()
        yield from _batches(iter(trie), ids, whole)
    return run


def normalised(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts: (digest, least, rows, ties, bytes), one row per distinct text.

    Texts are equal when they are identical after ``normalised``.  ``least`` is the smallest
    identifier in the group, null if no row has one.
    """
    ids = docs.schema[id_col].dataType.simpleString()
    schema = f"digest binary, least {ids}, rows long, ties long, text binary, bytes long"
    rows = docs.select(F.col(id_col).alias("least"), normalised(text_col).alias("text")).select(
        F.unhex(F.sha2("text", 256)).alias("digest"), "least", F.lit(1).cast("long").alias("rows"),
        F.lit(1).cast("long").alias("ties"), F.col("text").cast("binary").alias("text"))
    merged = rows.mapInArrow(_insert(True), schema)
    return merged.repartition("bytes", "digest").mapInArrow(_insert(False), schema).drop("text")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and whether it is the one to keep.

    Returns ``_key_id`` (the id), ``_key_text``, ``text_sha256``, ``keep_id``, ``group_size`` and
    ``kept``.  Of each group exactly one row is kept: the one with the smallest id; among rows that
    repeat that id, the one whose unchanged text hashes lowest.  Rows without an id count as the
    largest.  Null texts count as empty.
    """
    rows = docs.select(*row_key(id_col, text_col), F.sha2(normalised(text_col), 256).alias("text_sha256"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("_key_id", F.lit(1)), F.lit(_SALTS)).cast("int"))
    # Only texts with copies are looked up; a group with very many rows is spread over the salts.
    groups = exact_groups(docs, id_col, text_col).where("rows > 1").select(
        F.lower(F.hex("digest")).alias("text_sha256"), "least", "rows",
        F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    found = rows.join(groups, ["text_sha256", "salt"], "left")
    turn = F.row_number().over(Window.partitionBy("text_sha256", "salt", "_key_id").orderBy("_key_text"))
    least = F.when(F.col("rows").isNull(), F.col("_key_id")).otherwise(F.col("least"))
    return found.withColumn("turn", turn).select(
        "_key_id", "_key_text", "text_sha256", least.alias("keep_id"), F.coalesce("rows", F.lit(1).cast("long")).alias("group_size"),
        (F.col("_key_id").eqNullSafe(least) & (F.col("turn") == 1)).alias("kept"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay."""
    found = exact_duplicates(docs).where("group_size > 1")
    decided = found.groupBy("_key_id", "_key_text").agg(F.max("kept").alias("_once"), F.count("*").alias("rows"))
    return take_away(docs, decided.where("not _once or rows > 1"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among equal texts and whether it stays."""
    found = exact_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select(F.col("_key_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
