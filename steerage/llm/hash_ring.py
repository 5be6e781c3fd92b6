"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Every shard owns the cells before each of its virtual
nodes.  A shard takes keys of its own cells up to its capacity; keys beyond it go on clockwise to
the next virtual node whose shard has room.  Only counts per cell are planned, so the plan has the
same size for any number of rows, and each row finds its shard and slot from its rank in its cell.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.session import table_path

_CELLS = 1 << 13


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Virtual nodes as (cell, shard) in clockwise order; a node that meets a taken cell moves on."""
    taken: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            cell = zlib.crc32(f"{shard}/{node}".encode()) % _CELLS
            while cell in taken:
                cell = (cell + 1) % _CELLS
            taken[cell] = shard
    return sorted(taken.items())


def assign_shards(docs: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    A shard holds at most its share of the rows times 1 + ``slack``, rounded up; with no slack, the
    counts of any two shards differ by one at most.  Rows that repeat a key get slots next to each
    other.  Rows whose key is null share a cell.  Columns named ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    """
    if shards * virtual_nodes > _CELLS:
        raise ValueError(f"at most {_CELLS} virtual nodes in all")
    nodes = ring(shards, virtual_nodes)
    owner, at = [], 0
    for cell in range(_CELLS):
        at += at < len(nodes) and nodes[at][0] < cell
        owner.append(at % len(nodes))
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - 13).cast("int")
    long = lambda c: F.col(c).cast("long")

    cells = docs.groupBy(place.alias("cell")).agg(F.count("*").alias("n"))
    literal = lambda values: F.from_json(F.lit(json.dumps(values)), "array<int>")
    cells = cells.withColumn("node", F.element_at(literal(owner), F.col("cell") + 1)) \
        .withColumn("shard", F.element_at(literal([s for _, s in nodes]), F.col("node") + 1))
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(everything)
    even = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    cells = cells.withColumn("capacity", F.greatest(even, F.ceil(total * F.lit(1.0 + slack) / shards)) if slack else even)
    in_shard = Window.partitionBy("shard").orderBy("node", "cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("first", F.sum("n").over(in_shard) - F.col("n")) \
        .withColumn("own", F.greatest(F.lit(0), F.least(F.col("n"), F.col("capacity") - F.col("first")))) \
        .withColumn("over", F.col("n") - F.col("own"))
    clockwise = Window.partitionBy(F.lit(0)).orderBy("node", "cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("over_first", F.sum("over").over(clockwise) - F.col("over"))

    # Room per shard, and overflow per virtual node; nodes and shards that own no rows have none.
    rows = F.collect_list(F.struct("node", "shard", long("own").alias("own"), long("over").alias("over")))
    plan = cells.groupBy().agg(rows.alias("cells"), F.sum("n").alias("total"))
    sums = lambda test, of: F.aggregate(F.filter("cells", test), F.lit(0).cast("long"), lambda x, c: x + c[of])
    all_shards, all_nodes = F.sequence(F.lit(0), F.lit(shards - 1)), F.sequence(F.lit(0), F.lit(len(nodes) - 1))
    share = lambda s: F.floor(F.col("total") / shards) + F.when(s < F.col("total") % shards, 1).otherwise(0)
    size = (lambda s: F.greatest(share(s), F.ceil(F.col("total") * F.lit(1.0 + slack) / shards))) if slack else share
    plan = plan.select(
        F.transform(all_shards, lambda s: size(s).cast("long")).alias("capacity"),
        F.transform(all_shards, lambda s: sums(lambda c: c["shard"] == s, "own")).alias("filled"),
        F.transform(all_nodes, lambda v: sums(lambda c: c["node"] == v, "over")).alias("over"))

    # Two laps: the queue of overflowing rows meets every node after all of them have joined it.
    step = F.struct(F.col("filled").alias("filled"), F.lit(0).cast("long").alias("joined"), F.lit(0).cast("long").alias("placed"),
                    F.from_json(F.lit("[]"), "array<struct<shard:int,first:long,last:long,slot:long>>").alias("moves"))

    def visit(state, turn):
        node = turn % len(nodes)
        shard = F.element_at(literal([s for _, s in nodes]), node + 1)
        joined = state["joined"] + F.when(turn < len(nodes), F.element_at("over", node + 1)).otherwise(0)
        held = F.element_at(state["filled"], shard + 1)
        last = state["placed"] + F.least(joined - state["placed"], F.element_at("capacity", shard + 1) - held)
        move = F.struct(shard.alias("shard"), state["placed"].alias("first"), last.alias("last"), held.alias("slot"))
        return F.struct(
            F.transform(state["filled"], lambda f, s: F.when(s == shard, f + last - state["placed"]).otherwise(f)).alias("filled"),
            joined.alias("joined"), last.alias("placed"),
            F.when(last > state["placed"], F.concat(state["moves"], F.array(move))).otherwise(state["moves"]).alias("moves"))

    laps = F.sequence(F.lit(0), F.lit(2 * len(nodes) - 1))
    moves = plan.select(F.inline(F.aggregate(laps, step, visit, lambda state: state["moves"])))
    moves = moves.select(F.col("shard").alias("to"), F.col("first").alias("from"), "last", "slot")

    reached = (F.col("from") < F.col("over_first") + F.col("over")) & (F.col("last") > F.col("over_first"))
    cells = cells.select("cell", "shard", "first", "own", "over", "over_first").join(F.broadcast(moves), reached, "left")
    cells = cells.groupBy("cell", "shard", "first", "own", "over_first").agg(
        F.collect_list(F.when(F.col("to").isNotNull(), F.struct("to", "from", "last", "slot"))).alias("moves"))

    names = [c for c in docs.columns if c not in ("shard", "slot")]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), place.alias("cell"), F.xxhash64(key).alias("place"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", F.xxhash64("_row"))) - 1
    row = row.withColumn("rank", rank).join(F.broadcast(cells), "cell")  # the ring's cells, however many rows there are
    beyond = F.col("over_first") + F.col("rank") - F.col("own")
    move = F.get(F.filter("moves", lambda m: (m["from"] <= beyond) & (beyond < m["last"])), 0)
    stays = F.col("rank") < F.col("own")
    return row.withColumn("_move", F.when(~stays, move)).select(
        "_row.*", F.when(stays, F.col("shard")).otherwise(F.col("_move.to")).alias("shard"),
        F.when(stays, F.col("first") + F.col("rank")).otherwise(F.col("_move.slot") + beyond - F.col("_move.from")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
