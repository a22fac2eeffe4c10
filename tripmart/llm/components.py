"""Connected components of an edge table, and the shared-folder staging they use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.tables import shared_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the session's shared folder and read it back.

    Later steps see the same rows even when an executor is lost, and the plan
    that made them is not run again.
    """
    path = f"{shared_root(df.sparkSession)}/tripmart-staging/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A node with more edges than this, and than one in 100,000 of all, gets its centre by broadcast.
HOT_EDGES = 10_000


def with_centre(edges: DataFrame, centres: DataFrame, hot: int) -> DataFrame:
    """(v, m): every edge (u, v) with the centre m of its node u, from `centres` (u, m, n edges).

    The few nodes of more than `hot` edges are broadcast, so that their edges stay
    where they are; all others meet their centre in a shuffle.
    """
    large = F.broadcast(centres.where(F.col("n") > hot).select("u", "m"))
    near = edges.join(large, "u", "left")
    rest = near.where("m is null").drop("m").join(centres.where(F.col("n") <= hot).select("u", "m"), "u")
    return near.where("m is not null").select("v", "m").union(rest.select("v", "m"))


def connected_components(edges: DataFrame, max_rounds: int = 100, hot_edges: int = HOT_EDGES) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b: bigint).

    The component is its smallest node. Alternates two steps until the edges
    stop changing: large-star links every node's larger neighbours to the
    smallest node around it, small-star does so for its smaller neighbours.
    Edges of one node never all meet in one task, however many it has; at most
    100,000 nodes are broadcast. Edges with a null end or two equal ends are
    ignored; an empty table gives an empty result.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stage(pairs.distinct(), "edges")
    seen = None
    for _ in range(max_rounds):
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
        seen = now
        hot = max(hot_edges, 2 * now[0] // 100_000)
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"), F.count("*").alias("n"))
        large = stage(with_centre(both.where("v > u"), least, hot).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = with_centre(large, least, hot).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stage(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
