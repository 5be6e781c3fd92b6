"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Every document is a set of distinct n-grams.  Sets are ordered rarest n-gram first; two sets as
similar as asked must then share an n-gram within a short prefix, so only prefixes are joined.
Length, position and suffix filters drop most pairs, and each remaining pair is verified once on
the full sets.

Groups of thousands of near copies would give millions of pairs.  Instead, the sets that share a
prefix n-gram are first compared with one of them, the one with the fewest rare n-grams of its own.
That joins almost all copies to one component.  Then every pair that passes the filters and still
lies in different components is compared, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.components import connected_components
from steerage.llm.rows import counters, mark_listed, row_key, staged, take_away
from steerage.llm.words import distinct, mix, ngram_hashes, per_text_words
from steerage.session import table_path

_SLOTS = 1 << 18  # counters of n-gram frequency: rough for rare n-grams, sharp for common ones
_HOT = 1 << 20  # sets with one n-gram that a task takes; more are split


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(46)).astype(np.int64)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """An identifier that depends on the members of a set alone."""
    return np.array([mix(np.array([mix(s + np.uint64(7)).sum() + np.uint64(len(s))], np.uint64))[0] if len(s) else 0
                     for s in sets], np.uint64).view(np.int64)


def _parities(members: np.ndarray) -> np.ndarray:
    """Whether the number of members is odd in each part of the hash range, as bits.

    Two sets differ in at least as many members as these bits do.  There are about as many parts as
    members: a power of two, so that halves can be folded together to compare sets of other sizes.
    """
    parts = max(64, 1 << len(members).bit_length())
    odd = np.bincount((members & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _differing(a: Column, b: Column) -> Column:
    """Differing bits of two results of ``_parities``, the longer one folded once; 0 if it is longer still."""
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda x: F.zip_with(F.slice(x, 1, F.shiftright(F.size(x), 1)), F.slice(x, F.shiftright(F.size(x), 1) + 1, F.shiftright(F.size(x), 1)), xor)
    x, y = F.when(F.size(a) > F.size(b), half(a)).otherwise(a), F.when(F.size(b) > F.size(a), half(b)).otherwise(b)
    bits = F.aggregate(F.zip_with(x, y, xor), F.lit(0), lambda n, z: n + F.bit_count(z))
    return F.when(F.size(x) == F.size(y), bits).otherwise(0)


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_SLOTS, np.int64)
        nothing = None
        for part, words in per_text_words(batches):
            sets = [distinct(ngram_hashes(w, n)) for w in words]
            if sets:
                seen += np.bincount(_slots(np.concatenate(sets)), minlength=_SLOTS)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch({
                "_key_id": part["_key_id"], "_key_text": part["_key_text"], "size": sizes,
                "set_id": pa.array(_set_ids(sets), mask=sizes == 0),
                "odd": pa.array([_parities(s) for s in sets], pa.list_(pa.int64())),
                "slot": pa.nulls(len(sets), pa.int32()), "amount": pa.nulls(len(sets), pa.int64())})
            nothing = part
        if nothing is not None:
            used = np.flatnonzero(seen)
            for at in range(0, len(used), 1 << 16):
                some = used[at:at + (1 << 16)]
                empty = {c: pa.nulls(len(some), t) for c, t in (
                    ("_key_id", nothing["_key_id"].type), ("_key_text", pa.int64()), ("size", pa.int64()),
                    ("set_id", pa.int64()), ("odd", pa.list_(pa.int64())))}
                yield pa.record_batch({**empty, "slot": some.astype(np.int32), "amount": seen[some]})
    return run


def _rarest(s: np.ndarray, often: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` rarest members in order; equally frequent ones keep their order by hash."""
    bits = len(s).bit_length()
    order = (often[_slots(s)].astype(np.uint64) << np.uint64(bits)) + np.arange(len(s), dtype=np.uint64)
    first = np.sort(np.partition(order, keep - 1)[:keep])
    return s[(first & np.uint64((1 << bits) - 1)).astype(np.int64)]


def _prefixes(n: int, percent: int, frequency):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, done = frequency.value, set()
        usual = 2 * int(np.median(often))
        for _, words in per_text_words(batches):
            sets = [distinct(ngram_hashes(w, n)) for w in words]
            out = []
            for s, i in zip(sets, _set_ids(sets).tolist()):
                if not len(s) or i in done:
                    continue
                done.add(i)
                keep = len(s) - (percent * len(s) + 99) // 100 + 1
                first = _rarest(s, often, keep)
                out.append((first.view(np.int64), np.full(keep, i), np.full(keep, len(s), np.int32),
                            np.arange(len(s), len(s) - keep, -1, dtype=np.int32),
                            (1 + np.maximum(0, often[_slots(first)] - usual) // _HOT).astype(np.int32)))
            if out:
                yield pa.record_batch(dict(zip(("token", "set_id", "size", "left", "salts"), map(np.concatenate, zip(*out)))))
    return run


def _members(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in per_text_words(batches):
            sets = [distinct(ngram_hashes(w, n)) for w in words]
            yield pa.record_batch({"set_id": _set_ids(sets), "members": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def _alike(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``common`` shared members of sets of sizes a and b reach the similarity."""
    return (100 + percent) * common >= percent * (a.cast("long") + b)


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a similarity of ``percent`` per cent or more.

    ``docs`` has an integer ``id_col`` and ``text_col``; other columns are ignored.  Returns one row
    per document: ``_key_id`` (its id), ``_key_text`` (its text's hash), ``size`` (distinct n-grams)
    and ``component`` (the smallest id that links lead to).  A text of fewer than ``n`` words is one
    n-gram; a null, empty or blank text has none, and its component is its own id.  Rows without an id
    take part; their component is null if no row that they reach has an id.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = texts.schema["_key_id"].dataType.simpleString()
    described = staged(texts.mapInArrow(
        _describe(n), f"_key_id {id_type}, _key_text long, size long, set_id long, odd array<long>, slot int, amount long"), "sets")
    rows = described.where("slot is null")
    frequency = spark.sparkContext.broadcast(counters(described.where("slot is not null"), "slot", "amount", _SLOTS))

    # N-grams go to tasks once.  Most occur in one set and end there.  Of the sets that share one, the
    # set with the fewest n-grams rarer than it is the centre.
    entries = texts.select("text").mapInArrow(_prefixes(n, percent, frequency), "token long, set_id long, size int, left int, salts int")
    together = Window.partitionBy("token", F.pmod("set_id", "salts"))
    entries = entries.withColumns({"lo": F.min("set_id").over(together), "hi": F.max("set_id").over(together)})
    entries = staged(entries.where("lo != hi or salts > 1").select("token", "set_id", "size", "left"), "prefixes")
    own = F.shiftleft((F.col("size") - F.col("left")).cast("long"), 32) + F.col("size")
    shared = entries.groupBy("token").agg(
        F.min(own).alias("own"), F.min_by("set_id", own).alias("c_id"), F.min("set_id").alias("lo"), F.max("set_id").alias("hi"))
    c_size = F.col("own").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    shared = shared.where("lo != hi").select("token", "c_id", c_size.alias("c_size"), (c_size - F.shiftright("own", 32).cast("int")).alias("c_left"))
    shared = staged(entries.join(shared, "token"), "shared-prefixes")

    def may_link(a: DataFrame) -> Column:
        return _alike(F.least("left", "c_left"), F.col("size"), F.col("c_size"), percent)

    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("_key_id").isNull().alias("without"), "_key_id", "_key_text")).alias("row"),
        F.first("odd").alias("odd"), F.first("size").alias("size"), F.count("*").alias("copies"))
    sets = staged(sets, "set-rows")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough; each pair is looked at once."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        side = lambda x: sets.select(F.col("set_id").alias(x), F.col("odd").alias(f"odd_{x}"), F.col("size").alias(f"size_{x}"))
        pairs = pairs.join(side("a"), "a").join(side("b"), "b")
        most = F.shiftright(F.col("size_a") + F.col("size_b") - _differing(F.col("odd_a"), F.col("odd_b")), 1)
        pairs = staged(pairs.where(_alike(most, F.col("size_a"), F.col("size_b"), percent)).select("a", "b", "size_a", "size_b"), "pairs")
        needed = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
        needed = staged(needed.join(sets, "set_id").select("row._key_id", "row._key_text"), "needed")
        some = mark_listed(texts, needed).where("_listed")
        match = some["_key_id"].eqNullSafe(needed["_key_id"]) & (some["_key_text"] == needed["_key_text"])
        members = some.join(needed, match, "left_semi").select("text").mapInArrow(_members(n), "set_id long, members array<long>")
        members = staged(members.dropDuplicates(["set_id"]), "members")
        both = pairs.join(members.select(F.col("set_id").alias("b"), F.col("members").alias("in_b")), "b") \
            .join(members.select(F.col("set_id").alias("a"), F.col("members").alias("in_a")), "a")
        return both.where(_alike(F.size(F.array_intersect("in_a", "in_b")), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")

    links = staged(verified(shared.where("set_id != c_id").where(may_link(shared)).select(F.col("set_id").alias("a"), F.col("c_id").alias("b"))), "links")
    first = staged(connected_components(links), "components")

    placed = shared.select("token", "set_id", "size", "left").join(first.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    split = placed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("token")
    placed = staged(placed.join(split, "token", "left_semi"), "split-prefixes")
    # Sizes and positions that may link are paired up first: their number does not grow with the rows.
    kinds = placed.groupBy("token", "size", "left").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    other = kinds.select("token", *[F.col(c).alias(f"c_{c}") for c in ("size", "left", "lo", "hi")])
    fits = kinds.join(other, "token").where("struct(size, left) <= struct(c_size, c_left)").where(may_link(kinds))
    fits = fits.where("least(lo, c_lo) != greatest(hi, c_hi)").select("token", "size", "left", "c_size", "c_left")
    fits = staged(fits, "fitting-places")
    place = ["token", "size", "left", "c_size", "c_left"]
    one = placed.join(fits, place[:3]).select(*place, "component", F.col("set_id").alias("a"))
    two = placed.select("token", F.col("size").alias("c_size"), F.col("left").alias("c_left"), F.col("component").alias("c_component"), F.col("set_id").alias("b"))
    two = two.join(fits, ["token", "c_size", "c_left"]).select(*place, "c_component", "b")
    meets = one.select(*place, "component").distinct().join(two.select(*place, "c_component").distinct(), place).where("component != c_component")
    across = meets.join(one, [*place, "component"]).join(two, [*place, "c_component"]).select("a", "b")
    last = staged(connected_components(links.unionByName(verified(across))), "components")

    # Only sets with several rows or with links need a look-up; other rows are their own class.
    of_set = sets.join(last.withColumnRenamed("node", "set_id"), "set_id", "left").where("copies > 1 or component is not null") \
        .withColumn("component", F.coalesce("component", "set_id")).select("set_id", "component", "row._key_id")
    least = of_set.groupBy("component").agg(F.min("_key_id").alias("least"))
    of_set = staged(of_set.join(least, "component").select("set_id", "least", F.lit(True).alias("found")), "classes")
    return rows.join(of_set, "set_id", "left").select(
        "_key_id", "_key_text", "size", F.when(F.col("found"), F.col("least")).otherwise(F.col("_key_id")).alias("component"))


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest id.

    All columns stay.  Of rows that repeat an id and text, one stays if the class is larger than
    that row; blank texts always stay.
    """
    found = similarity_classes(docs, n=n, percent=percent)
    rows = found.where("size > 0").groupBy("_key_id", "_key_text").agg(F.count("*").alias("rows"), F.first("component").alias("component"))
    # Rows of one id with different texts may share a class; the smallest text hash stands for the id.
    least = rows.where("_key_id <=> component").groupBy("component").agg(F.min("_key_text").alias("stays"), F.count("*").alias("texts"))
    rows = rows.join(staged(least.where("texts > 1"), "repeated-ids"), "component", "left")
    stays = F.col("_key_id").eqNullSafe(F.col("component")) & F.coalesce(F.col("_key_text") == F.col("stays"), F.lit(True))
    return take_away(docs, rows.withColumn("_once", stays).where("not _once or rows > 1"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document under four-word n-grams and a similarity of 85 per cent."""
    found = similarity_classes(spark.read.parquet(table_path(root, "documents")), n=4, percent=85)
    return found.select(F.col("_key_id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
