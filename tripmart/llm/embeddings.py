"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half and each half has its own codebook, so that the two
nearest codewords of a vector name its cell in a product grid. A vector visits
the cells nearest to it, in order of their distance over both halves, up to a
distance that finds the wanted share of pairs. Vectors that meet in a cell are
then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components, stage
from tripmart.llm.minhash import spanning_links


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1, as a matrix; the largest component first becomes 1, so that no square is lost."""
    x = np.array(vectors.tolist(), np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codebook(x: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """k-means centres, started from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, size).astype(int)]
    for _ in range(rounds):
        near = distances(x, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=size)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every centre."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def reach(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from each row to each codeword's region, at least."""
    to = distances(x, centres)
    near = to.argmin(axis=1)
    apart = np.sqrt(distances(centres, centres))[near]
    return ((to - to.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-12)) ** 2


class MultiIndex:
    """Codebooks of both halves and the distance up to which cells are visited."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        self.width = sample.shape[1]
        self.books = [codebook(half, size) for half in self.halves(sample)]
        rng = np.random.default_rng(3)
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1)[:, None] * sample
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        partner = cosine * sample + np.sqrt(1 - cosine**2) * aside / np.maximum(length, 1e-12)
        i, j = np.divmod(self.cells(partner), size)
        rows = np.arange(len(sample))
        a, b = (reach(h, book) for h, book in zip(self.halves(sample), self.books, strict=True))
        self.stop = float(np.quantile(a[rows, i] + b[rows, j], recall))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.width // 2], x[:, self.width // 2 :]

    def cells(self, x: np.ndarray) -> np.ndarray:
        i, j = (distances(h, book).argmin(axis=1) for h, book in zip(self.halves(x), self.books, strict=True))
        return i * len(self.books[0]) + j

    def visits(self, x: np.ndarray) -> list[np.ndarray]:
        """Cells that each row visits, nearest first.

        Both halves' codewords are sorted by distance. Going outwards in the
        first, ever fewer of the second stay within the stop distance.
        """
        a, b = (reach(h, book) for h, book in zip(self.halves(x), self.books, strict=True))
        out = []
        for row_a, row_b in zip(a, b, strict=True):
            first, second = np.argsort(row_a), np.argsort(row_b)
            depth = np.searchsorted(row_b[second], self.stop - row_a[first], "right")
            i = np.repeat(first, depth)
            j = second[np.arange(len(i)) - np.repeat(np.cumsum(depth) - depth, depth)]
            out.append((i * len(row_a) + j)[np.argsort(row_a[i] + row_b[j], kind="stable")])
        return out


def meetings(classes: DataFrame, index: MultiIndex | None, block: int) -> DataFrame:
    """Every class as a member of its cell and as a visitor of the cells near it.

    A cell with more than `block` members or visitors is split: each part of its
    members meets each part of its visitors.
    """

    def place(batches):
        for rows in batches:
            x = rows["vector"]
            fits = x.map(len).to_numpy() == index.width
            cell, near = np.zeros(len(rows), np.int64), [np.zeros(1, np.int64)] * len(rows)
            if fits.any():
                some = unit(x[fits])
                cell[fits] = index.cells(some)
                for i, v in zip(np.flatnonzero(fits), index.visits(some), strict=True):
                    near[i] = v
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "width": x.map(len), "home": cell, "near": near})

    placed = stage(classes.select("id", "label", "vector").mapInPandas(place, "id long, label string, width int, home long, near array<long>"), "cells")
    members = placed.select("id", "label", "width", F.col("home").alias("cell"), F.lit(False).alias("visits"))
    both = members.union(placed.select("id", "label", "width", F.explode("near"), F.lit(True)))
    place_of = ["label", "width", "cell"]
    sizes = both.groupBy(*place_of).agg(*(F.ceil(F.greatest(F.count_if(c), F.lit(1)) / block).alias(n) for n, c in (("parts", ~F.col("visits")), ("groups", F.col("visits")))))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = both.join(sizes, place_of)
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("visits"), every("parts")).otherwise(own("parts"))))
    return dealt.withColumn("group", F.explode(F.when(F.col("visits"), own("groups")).otherwise(every("groups"))))


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
    recall: float = 0.999,
    sample: int = 10_000,
    block: int = 1000,
) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine is at least
    `cosine`, in double precision. The codebooks are fitted on at most `sample`
    vectors; all are indexed. `recall` is the expected share found of pairs right
    at the threshold; closer pairs are found more often, and equal vectors always.

    A vector that is null, empty, zero or holds a null, NaN or infinite value
    links with nothing, as does one with a null label or id. Vectors of unequal
    length never link. component_id is the smallest id reachable over links; it
    is the row's own id when it has none, and kept marks that row.
    """
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), x.alias("vector"))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    same = ["label", "key1", "key2"]
    keyed = good.select("*", F.xxhash64("vector").alias("key1"), F.hash("vector").alias("key2"))
    classes = stage(keyed.groupBy(*same).agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.first("vector").alias("vector")), "vectors")
    some = classes.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    index = None
    if len(some):
        width = some.map(len).mode()[0]
        size = int(np.clip((classes.count() / 2000) ** 0.5, 2, max(2, len(some) ** 0.7)))
        index = MultiIndex(unit(some[some.map(len) == width]), size, cosine, recall)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one = group.groupby("id", as_index=False).agg(vector=("vector", "first"), copies=("copies", "first"), visits=("visits", "any"), stays=("visits", lambda v: not v.all()))
        ids, x = one["id"].to_numpy(), unit(one["vector"])
        met = one["visits"].to_numpy()[:, None] & one["stays"].to_numpy() & (ids[:, None] < ids) & (x @ x.T >= cosine)
        met |= met.T
        links = pd.DataFrame([(ids[i], ids[j], 0) for i, j in spanning_links(len(ids), lambda i, left: met[i, left])], columns=["a", "b", "links"])
        counts = met @ one["copies"].to_numpy()
        return pd.concat([links, pd.DataFrame({"a": ids, "b": ids, "links": counts})[counts > 0]]).astype("int64")

    met = meetings(classes, index, block).join(classes.select("id", "vector", "copies"), "id")
    found = stage(met.groupBy("label", "width", "cell", "part", "group").applyInPandas(compare, "a long, b long, links long"), "links")
    counts = found.where("links > 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others"))
    alike = stage(keyed.join(classes.select(*same, F.col("id").alias("first"), "copies"), same).select("id", "first", "copies"), "copies")
    linked = connected_components(found.select("a", "b").union(alike.select("id", "first")))
    n_links = alike.join(counts, "first", "left").groupBy("id").agg(F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"))
        .join(n_links, "id", "left")
        .join(linked.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
