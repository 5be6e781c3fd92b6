"""Who travels together, by shared and consecutive tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.operators.components import linked_groups


def next_number(digits: Column) -> Column:
    """A whole number of any length plus one, as text without leading zeros."""
    nines = F.length(digits) - F.length(F.rtrim(digits, F.lit("9")))
    head = F.rtrim(digits, F.lit("9"))
    last = F.substring(head, -1, 1).try_cast("int") + 1
    raised = F.concat(F.substring(head, F.lit(1), F.length(head) - 1), last.cast("string"))
    return F.concat(F.when(head == "", "1").otherwise(raised), F.repeat(F.lit("0"), nines))


def travel_parties(passengers: DataFrame, surname: Column) -> DataFrame:
    """Party of every passenger: its smallest ``passenger_id`` and its size.

    People on one ticket belong together, and so do people of one surname and class whose ticket
    numbers follow each other.  A ticket's number is the run of digits at its end; tickets without one
    link nobody.
    """
    digits = F.regexp_extract("ticket", r"([0-9]*)$", 1)
    rows = passengers.select("passenger_id", "pclass", surname.alias("surname"), F.when(digits != "", F.col("ticket")).alias("ticket"), digits.alias("digits"))
    plain = F.ltrim("digits", F.lit("0"))
    held = rows.where("ticket is not null").select(
        "surname", "pclass", "ticket", F.expr("left(ticket, length(ticket) - length(digits))").alias("lead"),
        F.when(plain == "", "0").otherwise(plain).alias("number")).distinct()
    # One ticket stands for all of a family that share a number, so that links stay as few as tickets.
    key = ["surname", "pclass", "lead"]
    first = held.groupBy(*key, "number").agg(F.min("ticket").alias("b"))
    after = held.withColumn("number", next_number(F.col("number"))).join(first, [*key, "number"])
    before = held.join(first.withColumn("number", next_number(F.col("number"))), [*key, "number"])
    groups = linked_groups(after.unionByName(before).select(F.col("ticket").alias("a"), "b"))
    placed = rows.join(groups.withColumnRenamed("value", "ticket"), "ticket", "left").select("passenger_id", F.coalesce("first", "ticket").alias("party"))
    sizes = placed.where("party is not null").groupBy("party").agg(F.min("passenger_id").alias("party_id"), F.count("*").alias("party_size"))
    return placed.join(sizes, "party", "left").select(
        "passenger_id", F.coalesce("party_id", "passenger_id").alias("party_id"), F.coalesce("party_size", F.lit(1)).cast("long").alias("party_size"))
