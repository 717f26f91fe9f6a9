"""Importance of the nodes of a weighted graph: where a long random walk along its edges spends its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_dir, stored

FOLLOWED = 0.85
#: Steps between two looks at how much the importances still move.
STEPS = 5


def importance(edges: DataFrame, error: float = 1e-7) -> DataFrame:
    """Every node's share of the time of a walk that follows an edge with chance ``FOLLOWED``, else starts anywhere.

    ``edges`` has columns ``start``, ``end`` and ``weight``, each edge once. From a node
    without edges the walk starts anywhere too. Returns ``node`` and ``importance``, all
    together within ``error`` of the exact solution; they add up to 1. Each step joins
    the edges with one row per node, and every few steps are checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out = edges.groupBy("start").agg(F.sum("weight").alias("total"))
    shares = stored(edges.join(out, "start").select("start", "end", (F.col("weight") / F.col("total")).alias("share")), "edge-shares")
    nodes = shares.select(F.explode(F.array("start", "end")).alias("node")).distinct()
    nodes = stored(nodes.join(out.select(F.col("start").alias("node"), F.lit(1).alias("leads_on")), "node", "left"), "nodes")
    n = nodes.count()
    now = nodes.select("node", "leads_on", F.lit(1 / max(n, 1)).alias("importance"))
    moved = 1.0 if n else 0.0
    # A step shrinks the distance to the solution to FOLLOWED at least, so the last step's length bounds what is left.
    while moved * FOLLOWED / (1 - FOLLOWED) > error:
        for _ in range(STEPS):
            before = now
            lost = before.agg(F.coalesce(F.sum(F.when(F.col("leads_on").isNull(), F.col("importance"))), F.lit(0.0)).alias("lost"))
            arriving = shares.join(before.select(F.col("node").alias("start"), "importance"), "start").groupBy(F.col("end").alias("node")).agg(F.sum(F.col("share") * F.col("importance")).alias("arriving"))
            level = (1 - FOLLOWED) / n + FOLLOWED * (F.coalesce("arriving", F.lit(0.0)) + lost.scalar() / n)
            now = nodes.join(arriving, "node", "left").select("node", "leads_on", level.alias("importance"))
        now = now.join(before.select("node", F.col("importance").alias("before")), "node").checkpoint()
        moved = now.agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0]
        now = now.drop("before")
    return now.select("node", "importance")
