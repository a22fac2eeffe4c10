"""Exact search for the largest inner products.

Vectors are sorted by descending length, so a query can stop where no shorter
vector can still beat what it has found. Both sides are rotated onto the singular
vectors of the data, which gathers most of a product in its first terms. The
rest of a product is at most the product of the remaining lengths (Cauchy-Schwarz);
a pair whose sum and rest stay below the query's k-th best is dropped early.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage
from tripmart.llm.vectors import arrays, best_rows, matrix, whole_vectors
from tripmart.operators.numbering import assign_gap_free_id

# Queries and candidates compared at once: bounds the memory of a task.
TILE = 2048
NONE = -np.inf


class Side(NamedTuple):
    """Vectors with their rotated form and the length left after each step of it."""

    ids: np.ndarray
    whole: np.ndarray
    turned: np.ndarray
    rest: np.ndarray

    def rows(self, which) -> Side:
        return Side(*(part[which] for part in self))


def steps(width: int) -> list[int]:
    """Ends of the runs of rotated components that are added between two checks."""
    return sorted({0, *(-(-width * i // 4) for i in range(1, 5))})


def side(ids: np.ndarray, whole: np.ndarray, rotation: np.ndarray) -> Side:
    whole = whole.astype(np.float64)
    turned = whole @ rotation
    rest = np.stack([np.linalg.norm(turned[:, s:], axis=1) for s in steps(whole.shape[1])], axis=1)
    return Side(ids, whole, turned, rest)


def promising(queries: Side, others: Side, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both sides that may hold a product of at least the query's floor."""
    a, b = np.arange(len(queries.ids)), np.arange(len(others.ids))
    ends = steps(queries.whole.shape[1])
    sums = np.zeros((len(a), len(b)))
    for i, (start, stop) in enumerate(itertools.pairwise(ends), 1):
        sums += queries.turned[a, start:stop] @ others.turned[b, start:stop].T
        # The last term covers rounding in the rotated sums.
        most = sums + np.outer(queries.rest[a, i], others.rest[b, i]) + 1e-12 * np.outer(queries.rest[a, 0], others.rest[b, 0])
        left = most >= floor[a, None]
        keep_a, keep_b = left.any(axis=1), left.any(axis=0)
        a, b, sums = a[keep_a], b[keep_b], sums[np.ix_(keep_a, keep_b)]
    return a, b


def largest(queries: Side, others: Side, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, other id, product) of each query's k best, none below its floor.

    `others` are sorted by descending length. Products are sums of whole numbers,
    exact in doubles. Vectors with the query's own id are passed over.
    """
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(others.ids), TILE):
        some = others.rows(slice(at, at + TILE))
        open_ = np.flatnonzero(queries.rest[:, 0] * some.rest[0, 0] * (1 + 1e-12) >= floor)
        if not len(open_):
            break
        a, b = promising(queries.rows(open_), some, floor[open_])
        if not len(a):
            continue
        a = open_[a]
        scores = queries.whole[a] @ some.whole[b].T
        scores[queries.ids[a][:, None] == some.ids[b]] = NONE
        if len(b) > k:
            floor[a] = np.maximum(floor[a], np.partition(scores, -k, axis=1)[:, -k])
        i, j = np.nonzero((scores >= floor[a, None]) & (scores > NONE))
        row, ids, score = (np.concatenate(p) for p in zip(best, (a[i], some.ids[b[j]], scores[i, j]), strict=True))
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        floor[row[place == k - 1]] = score[place == k - 1]
        best = tuple(part[place < k] for part in (row, ids, score))
    return best


def top_products(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: int = 64,
    head: int = 4096,
    block: int = 50_000,
) -> DataFrame:
    """query_id, rank, id, score: the k largest inner products of each query.

    Queries are the vectors for which the SQL condition `is_query` on column id
    holds; all other vectors are candidates, and so are other queries. Components
    are scaled and rounded down to integers, and scores are exact; equal scores go
    to the smaller id. Vectors that whole_vectors leaves out take no part. Vectors
    of different lengths have no product; each length is searched by itself.

    The `head` longest vectors give every query a first floor. Queries and
    candidates then meet in blocks of at most `block` each; a query skips the
    blocks of vectors too short to reach its floor.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    widths = [r.width for r in rows.select(F.size("vector").alias("width")).distinct().collect()]
    found = [_top_of_width(rows.where(F.size("vector") == w), w, is_query, k, head, block) for w in widths]
    if not found:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return best_rows(whole, "query_id", "score", "id", k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _top_of_width(rows: DataFrame, width: int, is_query: str, k: int, head: int, block: int) -> DataFrame:
    """Best products of every query with each block of candidates, for vectors of one length."""
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, v: total + v.cast("long") * v)
    ranked = assign_gap_free_id(rows.withColumn("shortness", -square), ["shortness", "id"], id_col="place", tie_breakers=[])
    count = ranked.count()
    size = max(min(block, -(-count // rows.sparkSession.sparkContext.defaultParallelism)), 1)
    ranked = ranked.withColumn("block", F.floor((F.col("place") - 1) / size).cast("int"))
    longest = np.sqrt([-r.s for r in ranked.groupBy("block").agg(F.min("shortness").alias("s")).orderBy("block").collect()])

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(np.float64)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(width, dtype=np.int32)), arrays(total)], ["row", "sums"])

    sums = ranked.select("vector").mapInArrow(products, "row int, sums array<double>").groupBy("row").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    rotation = np.linalg.svd(np.array([r.sums for r in sums.orderBy("row").collect()]))[0]
    first = ranked.where(F.col("place") <= head).orderBy("place").select("id", "vector").toArrow()
    front = side(first.column("id").to_numpy(), matrix(first.column("vector"), width), rotation)

    def first_floor(batches):
        """The k-th best product with the longest vectors, and how many blocks may hold a better one."""
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                part = batch.slice(at, TILE)
                queries = side(part.column("id").to_numpy(), matrix(part.column("vector"), width), rotation)
                floor = np.full(part.num_rows, NONE)
                largest(queries, front, floor, k)
                shortest = floor / np.maximum(queries.rest[:, 0] * (1 + 1e-12), 1e-300)
                blocks = len(longest) - np.searchsorted(longest[::-1], shortest)
                yield pa.record_batch([part.column("id"), part.column("vector"), pa.array(floor), pa.array(np.maximum(blocks, 1).astype(np.int32))], ["id", "vector", "floor", "blocks"])

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("place")
        theirs = side(others.column("id").to_numpy(), matrix(others.column("vector"), width), rotation)
        parts = []
        for at in range(0, queries.num_rows, TILE):
            some = queries.slice(at, TILE)
            ours = side(some.column("id").to_numpy(), matrix(some.column("vector"), width), rotation)
            row, ids, score = largest(ours, theirs, some.column("floor").to_numpy().copy(), k)
            parts.append(pa.table({"query_id": ours.ids[row], "id": ids, "score": score.astype(np.int64)}))
        return pa.concat_tables(parts) if parts else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})

    queries = stage(ranked.where(is_query).select("id", "vector").mapInArrow(first_floor, "id long, vector array<int>, floor double, blocks int"), "queries")
    groups = -(-queries.count() // block)
    if not groups:
        return rows.sparkSession.createDataFrame([], "query_id long, id long, score long")
    asked = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    offered = ranked.select("id", "vector", "place", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    pairs = asked.groupBy("group", "block").cogroup(offered.groupBy("group", "block"))
    return pairs.applyInArrow(compare, "query_id long, id long, score long")
