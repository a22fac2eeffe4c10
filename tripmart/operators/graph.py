"""Stationary visit shares of a random walk with restarts (PageRank) over a
weighted directed graph held as an edge DataFrame.

Each iteration is one join of the transition table with the current scores
(one row per node) and one aggregation by target
node. Every node also carries a zero-weight self row, so the same pass sees
each node's own score and can sum the mass of nodes without out-edges. The
score table is read once per iteration, so the plan grows linearly, and a
reliable checkpoint cuts it every few iterations.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger("tripmart")

def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """(node, score) with scores summing to 1.

    s(v) = (1-d)/N + d * (sum over u with out-edges of s(u) w(u,v)/W(u)
                          + sum over u without out-edges of s(u)/N)
    Iterates until the L1 change between checkpoints is below tol; raises when
    max_iter iterations don't get there. No edges give no nodes.
    """
    e = edges.groupBy(src, dst).agg(F.sum(weight).alias("__w"))
    out_w = e.groupBy(src).agg(F.sum("__w").alias("__wout"))
    flows = e.join(out_w, src).select(
        F.col(src).alias("__u"), F.col(dst).alias("__v"),
        (F.col("__w") / F.col("__wout")).alias("__p"), F.lit(False).alias("__self"),
    )
    nodes = e.select(F.col(src).alias("node")).union(e.select(F.col(dst).alias("node"))).distinct()
    selfs = nodes.select(
        F.col("node").alias("__u"), F.col("node").alias("__v"), F.lit(0.0).alias("__p"), F.lit(True).alias("__self")
    )
    trans = flows.unionByName(selfs).checkpoint(eager=True)
    has_out = nodes.join(out_w.select(F.col(src).alias("node"), F.lit(True).alias("__o")), "node", "left").select(
        "node", F.coalesce("__o", F.lit(False)).alias("has_out")
    )
    n = has_out.count()
    if not n:
        return has_out.select("node", F.lit(0.0).alias("score"))
    # Start from the teleport share plus the share of all trip weight flowing
    # into each node: usually close to the fixed point, so fewer iterations.
    inflow = e.groupBy(F.col(dst).alias("node")).agg(F.sum("__w").alias("__in"))
    start = has_out.join(inflow, "node", "left").select(
        "node",
        "has_out",
        (
            F.lit((1 - damping) / n)
            + F.lit(damping) * F.coalesce(F.col("__in"), F.lit(0.0)) / F.sum("__in").over(Window.partitionBy())
        ).alias("score"),
    )
    scores = start.checkpoint(eager=True)
    everyone = Window.partitionBy()

    for i in range(1, max_iter + 1):
        # A shuffle join: a broadcast would re-run the uncheckpointed chain of
        # earlier iterations as a separate job each time.
        side = scores.select(F.col("node").alias("__u"), "has_out", "score")
        joined = trans.join(side, "__u")
        per_node = joined.groupBy(F.col("__v").alias("node")).agg(
            F.sum(F.col("score") * F.col("__p")).alias("__in"),
            F.max(F.when(F.col("__self"), F.col("has_out"))).alias("has_out"),
            F.sum(F.when(F.col("__self") & ~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("__dang"),
            F.max(F.when(F.col("__self"), F.col("score"))).alias("__old"),
        )
        dangling_mass = F.sum("__dang").over(everyone)
        new = per_node.select(
            "node", "has_out", "__old",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("__in") + dangling_mass / F.lit(n))).alias("score"),
        )
        if i % checkpoint_every == 0 or i == max_iter:
            new = new.checkpoint(eager=True)
            # Change of the last step, a bound on the distance to the fixed point.
            delta = new.agg(F.sum(F.abs(F.col("score") - F.col("__old")))).first()[0]
            scores = new.drop("__old")
            if delta < tol:
                log.info("pagerank converged after %d iterations (L1 change %.3g)", i, delta)
                return scores.select("node", "score")
        else:
            scores = new.drop("__old")
    raise RuntimeError(f"scores did not settle in {max_iter} iterations")
