"""Sequences of items that many actors go through in the same order.

Patterns grow by one item at a time. For each actor that follows a pattern only the
earliest moment of completing it is kept, as any way to continue the pattern can start
from there. Patterns that too few follow are dropped before they grow further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.grouping import not_null
from ridelens.operators.parts import is_frequent
from ridelens.session import stored

#: About as many events as one task follows.
PART_EVENTS = 250_000


def _grown(events: DataFrame, ends: DataFrame, befores: DataFrame) -> DataFrame:
    """The earliest moment at which each actor completes each of their patterns with one more item.

    ``befores`` has every actor's different ``ends`` in one row. Of the events between two
    of them only the first with each item counts, so an actor with very many events
    brings few rows to the join with their patterns.
    """
    since = F.array_max(F.filter("ends", lambda end: end < F.col("at")))
    nexts = (
        events.join(befores, "actor").select("actor", "item", "at", since.alias("since")).where("since is not null")
        .groupBy("actor", "item", "since").agg(F.min("at").alias("at"))
    )
    return ends.join(nexts, "actor").where("since >= end").groupBy("actor", "items", "item").agg(F.min("at").alias("end"))


def frequent_sequences(events: DataFrame, actor: str, item: str, at: str, least: int = 5, least_pct: int = 1) -> DataFrame:
    """Ordered lists of two or more items that enough actors go through, with their numbers.

    An actor follows a pattern if its items occur among their events in this order, each
    strictly later than the one before; other events may lie between. Returns ``items``,
    ``actors`` (followers, at least ``least`` and ``least_pct`` percent of all) and
    ``share_pct``. Events without actor, item or time don't count, and repeats change nothing.

    Actors are dealt out in parts of about ``PART_EVENTS`` events, so the memory of a task
    stays the same when the table grows. The events of an actor with a large share of the
    table are summed up where they are read.
    """
    named = events.select(F.col(actor).alias("actor"), F.col(item).alias("item"), F.col(at).alias("at"))
    events = stored(named.where(not_null("actor", "item", "at")), "sequence-events")
    number = events.count() // PART_EVENTS + 1
    busy = is_frequent(events, F.col("actor"))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.where(~busy).repartition(number, "actor")

    firsts = [rows.groupBy("actor", "item").agg(F.min("at").alias("end")) for rows in (dealt(events), events.where(busy))]
    ends = stored(firsts[0].unionByName(firsts[1]).select("actor", F.array("item").alias("items"), "end"), "sequence-ends")
    actors = sum(rows.select("actor").distinct().count() for rows in (dealt(ends), ends.where(busy)))
    enough = F.col("actors") >= max(least, -(-actors * least_pct // 100))
    found = []
    while True:
        counts = stored(ends.groupBy("items").agg(F.count("*").alias("actors")).where(enough), "sequence-counts")
        found.append(counts)
        if counts.isEmpty():
            break
        # Without its first item, a longer pattern is one of these too, so it ends like one of them.
        going_on = events.join(counts.select(F.element_at("items", -1).alias("item")), "item", "left_semi")
        ends = ends.join(counts, "items", "left_semi")
        few, many = ends.where(busy), dealt(ends)
        few_ends, many_ends = (rows.groupBy("actor").agg(F.collect_set("end").alias("ends")) for rows in (few, many))
        grown = _grown(dealt(going_on), many, many_ends).unionByName(_grown(going_on.where(busy), few, F.broadcast(few_ends)))
        ends = stored(grown.select("actor", F.concat("items", F.array("item")).alias("items"), "end"), "sequence-ends")
    return (
        reduce(DataFrame.unionByName, found).where(F.size("items") > 1)
        .withColumn("share_pct", F.col("actors") * F.lit(100.0) / F.lit(actors))
    )
