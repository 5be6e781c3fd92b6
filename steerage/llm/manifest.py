"""A Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

Every row is a leaf.  The leaves of a group, in the order of their ids, form a binary tree; the roots
of all groups form one more tree, whose root stands for the dataset.  Whoever knows that root can check
a single row with its proof, the hashes beside the row's path.

Leaves are put in their places without a sort.  The ids of a group are a bitmap, kept as the 64-bit
words that are in use, with running counts of bits over words and over ranges of words.  The place of
an id is the count before its word plus the bits below its own.  Leaves then go to arrays of slots, and
each array becomes one node of the array above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.rows import staged
from steerage.session import table_path

_RANGE = 20  # words are counted in ranges of 2**20, and these in ranges of as many again
_SLOTS = 10  # an array holds 2**10 nodes, ten levels of a tree
_NO_ID = -(1 << 58)  # the word of rows without an id: below every other


def row_hash(*values: Column) -> Column:
    """SHA-256 of values, each written with its length so that no two rows look the same."""
    def one(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(one, values)).cast("binary"), 256)


def _before(amount: str, *within: str, by: list[str]) -> Column:
    """Sum of ``amount`` over the rows before this one."""
    window = Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def _directory(leaves: DataFrame) -> DataFrame:
    """Bitmap words of every group, with the number of leaves before each and in the whole group."""
    words = leaves.groupBy("group", "word").agg(F.bit_or(F.expr("shiftleft(1L, low)")).alias("bits"), F.count("*").alias("leaves"))
    words = staged(words.withColumn("range", F.shiftright("word", _RANGE)).withColumn("region", F.shiftright("word", 2 * _RANGE)), "id-words")
    ranges = words.groupBy("group", "region", "range").agg(F.sum("leaves").alias("leaves"))
    regions = ranges.groupBy("group", "region").agg(F.sum("leaves").alias("leaves"))
    total = F.sum("leaves").over(Window.partitionBy("group"))
    regions = regions.select("group", "region", total.alias("total"), _before("leaves", "group", by=["region"]).alias("before_region"))
    ranges = ranges.withColumn("before_range", _before("leaves", "group", "region", by=["range"])).drop("leaves").join(regions, ["group", "region"])
    before = F.col("before_region") + F.col("before_range") + _before("leaves", "group", "range", by=["word"])
    return words.join(ranges.drop("region"), ["group", "range"]).select("group", "word", "bits", "leaves", "total", before.alias("before"))


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``total``, the leaves of the group, and ``place``, counted from 0."""
    found = leaves.join(staged(_directory(leaves), "id-directory"), ["group", "word"])
    alone = F.col("leaves") == F.bit_count("bits")
    clear = found.where(alone & (F.col("word") != _NO_ID))
    clear = clear.withColumn("place", F.col("before") + F.bit_count(F.expr("shiftleft(shiftleft(bits, 63 - low), 1)")))
    # Where an id repeats or is missing, leaves follow the order of their hashes: first by its start,
    # then by the whole hash.  Equal leaves are numbered within each part of the input.
    again = found.where(~alone | (F.col("word") == _NO_ID)).withColumn("start", F.substring("leaf", 1, 4))
    some = ["group", "word", "low", "start"]
    starts = again.groupBy(*some).agg(F.count("*").alias("n")).withColumn("a", _before("n", "group", "word", by=["low", "start"])).drop("n")
    equal = again.groupBy(*some, "leaf", "part").agg(F.count("*").alias("n")).withColumn("b", _before("n", *some, by=["leaf", "part"])).drop("n")
    number = F.row_number().over(Window.partitionBy(*some, "leaf", "part").orderBy("leaf")) - 1
    again = again.withColumn("c", number).join(equal, [*some, "leaf", "part"]).join(starts, some)
    again = again.withColumn("place", F.expr("before + a + b + c"))
    return clear.select("group", "total", "place", "leaf", "rest").unionByName(again.select("group", "total", "place", "leaf", "rest"))


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes and all levels above them, as far as this array reaches."""
    levels = [nodes]
    for _ in range(min(_SLOTS, (total - 1).bit_length())):
        nodes = [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _raise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of every array."""
    for batch in batches:
        totals = batch["total"].to_pylist()
        tops = [_levels(nodes, total)[-1][0] for nodes, total in zip(batch["nodes"].to_pylist(), totals)]
        totals = [(t - 1 >> _SLOTS) + 1 for t in totals]
        yield pa.record_batch({"group": batch["group"], "total": pa.array(totals, pa.int64()), "place": batch["array"], "leaf": pa.array(tops, pa.string())})


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the arrays with its proof: the steps inside the array, then those above it."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            nodes, total, above, array = (row[c][0].as_py() for c in ("nodes", "total", "proof", "array"))
            levels, proofs = _levels(nodes, total)[:-1], []
            for slot in range(len(nodes)):
                steps = []
                for depth, level in enumerate(levels):
                    other = (slot >> depth) ^ 1
                    steps.append(("R" if other & 1 else "L") + level[other] if other < len(level) else "")
                proofs.append(steps + above)
            out = {"group": pa.repeat(row["group"][0], len(nodes)), "subroot": pa.repeat(row["subroot"][0], len(nodes)),
                   "place": pa.array(range(array << _SLOTS, (array << _SLOTS) + len(nodes)), pa.int64()), "leaf": row["nodes"].flatten(),
                   "proof": pa.array(proofs, pa.list_(pa.string()))}
            yield pa.record_batch(out | ({"rest": row["rest"].flatten()} if "rest" in row.schema.names else {}))


def _arrays(nodes: DataFrame) -> DataFrame:
    """Nodes in arrays of slots."""
    kept = [c for c in ("leaf", "rest") if c in nodes.columns]
    slots = F.array_sort(F.collect_list(F.struct("place", *kept)))
    rows = nodes.groupBy("group", F.shiftright("place", _SLOTS).alias("array")).agg(F.first("total").alias("total"), slots.alias("slots"))
    return staged(rows.select("group", "array", "total", F.col("slots.leaf").alias("nodes"), *[f"slots.{c}" for c in kept[1:]]), "slot-arrays")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Arrays of all levels, lowest first, and the root of every group."""
    levels = []
    while True:
        levels.append(_arrays(nodes))
        nodes = levels[-1].select("group", "array", "total", "nodes").mapInArrow(_raise, "group string, total long, place long, leaf string")
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= 1 << _SLOTS:
            return levels, staged(nodes, "group-roots")


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the lowest nodes, from those of the groups' roots (group, place, subroot, proof)."""
    for arrays in reversed(levels):
        rest = f", rest {arrays.schema['rest'].dataType.elementType.simpleString()}" if "rest" in arrays.columns else ""
        above = arrays.join(above.select("group", F.col("place").alias("array"), "subroot", "proof"), ["group", "array"]) \
            .mapInArrow(_unfold, f"group string, subroot string, place long, leaf string, proof array<string>{rest}")
    return above


def prove_leaves(leaves: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """A proof for every leaf of a dataset.

    ``leaves`` has an integer ``key``, a text ``group`` and the row's hash ``leaf``.  Returns one row per
    row: ``row`` (all columns of ``leaves``), ``subroot`` (root of the group), ``root`` and ``proof``.
    A proof has a step for each level: ``L`` or ``R`` and the hash on that side, or an empty step where a
    node is alone.  A null group is a group, the first one.  Leaves without a key come first in their
    group; those, and leaves that repeat a key, follow the order of their hashes.  An empty table gives an
    empty result.  Groups can have any size; there should be no more than some millions of them.
    """
    keyed = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("group"), F.coalesce(F.shiftright(key, 6), F.lit(_NO_ID)).alias("word"),
        F.coalesce(F.col(key).bitwiseAND(F.lit(63)).cast("int"), F.lit(0)).alias("low"), F.col(leaf).alias("leaf"), F.spark_partition_id().alias("part"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("rest"))
    levels, tops = _climb(_places(staged(keyed, "leaves")))
    # One row per group from here on, until proofs go back down.
    everything = Window.partitionBy(F.lit(0))
    groups = tops.select(F.lit("").alias("group"), F.count("*").over(everything).alias("total"), "leaf", F.struct(F.col("group"), F.col("leaf")).alias("rest"),
                         (F.row_number().over(everything.orderBy("group")) - 1).cast("long").alias("place"))
    upper, root = _climb(groups)
    root = root.select("leaf").first()
    start = tops.sparkSession.createDataFrame([("", 0, None, [])], "group string, place long, subroot string, proof array<string>")
    above = _descend(upper, start).select("rest.group", F.lit(0).cast("long").alias("place"), F.col("rest.leaf").alias("subroot"), "proof")
    return _descend(levels, above).select(F.col("rest").alias("row"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to.  It is the dataset's if the row is unchanged."""
    def step(node: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(F.substring(beside, 1, 1) == "L", F.concat(other, node)).otherwise(F.concat(node, other)).cast("binary"), 256)
    return F.aggregate(proof, leaf, step)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof hash of every document, and whether a copy of it passes the check.

    About every seventh copy has a changed length, which the check must notice.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("leaf"),
                         F.when(~changed.eqNullSafe(F.col("n_chars")), row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), changed, F.col("text"))).alias("copy"))
    found = prove_leaves(leaves, "doc_id", "lang", "leaf")
    beside = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    folded = fold_proof(F.coalesce("row.copy", "row.leaf"), F.col("proof"))
    return found.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
