"""Near-duplicate documents by MinHash.

1. Every whole text becomes its set of word shingles and a signature of many
   universal hash minima. Texts with equal sets form one class from here on.
2. Classes that agree on all minima of a band meet in that band's bucket. There
   signatures are compared, and classes that are probably similar are linked.
3. Connected components of those links are clusters of candidates. The texts of
   a cluster meet once, and every link is confirmed on the full shingle sets.
4. Connected components of the confirmed links are the result.

Buckets and clusters above `block` members are dealt out as pairs of blocks, so
a task never holds more than two blocks. Tasks return spanning links, at most
one fewer than their members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components, stage
from tripmart.llm.words import hash_runs, hash_words, mix, small_batches

SIGNATURE = "id long, n_shingles long, key1 long, key2 long, minima binary"


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-word shingles (A-Z folded).

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = hash_words(texts, lower=True)
    runs = hash_runs(words.hashes, n) if len(words.hashes) >= n else words.hashes[:0]
    for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        else:
            yield hash_runs(words.hashes[a:b], int(b - a)) if b > a else runs[:0]


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, hashes: int) -> DataFrame:
    """Set size, 128-bit set key and `hashes` 32-bit minima for every document."""
    a, b = np.random.default_rng(7).integers(0, 2**64, (2, hashes), dtype=np.uint64)
    a |= np.uint64(1)

    def sign(batches):
        for batch in small_batches(batches, "text"):
            rows = []
            for s in shingle_sets(batch.column("text"), n):
                least = np.full(hashes, 2**64 - 1, np.uint64)
                for i in range(0, len(s), 2048):
                    np.minimum(least, (s[i : i + 2048, None] * a + b).min(axis=0), out=least)
                rows.append((len(s), mix(s).sum(dtype=np.uint64), mix(s ^ a[0]).sum(dtype=np.uint64), (least >> np.uint64(32)).astype("<u4").tobytes()))
            size, key1, key2, minima = zip(*rows, strict=True)
            keys = (pa.array(np.array(k, np.uint64).view(np.int64)) for k in (key1, key2))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), *keys, pa.array(minima, pa.binary())], names=["id", "n_shingles", "key1", "key2", "minima"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(sign, SIGNATURE)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that span the components of n items.

    linked(i, others) tells which of the others item i links with. Every item is
    compared only with those that nothing has reached yet.
    """
    left = np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            yield from ((i, j) for j in left[hit])
            queue.extend(left[hit])
            left = left[~hit]


def in_blocks(members: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Add the task that each member of a group goes to.

    Small groups are packed together by hash. A group above `block` members is
    split at random, and each pair of its parts is a task.
    """
    total = members.count()
    parts = F.ceil(F.col(size) / block).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    own = F.array(F.struct(F.pmod(F.xxhash64(group), F.lit(total // block + 1)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.col(group).alias("task"), F.least(part, k).alias("i"), F.greatest(part, k).alias("j")))
    return members.withColumn("t", F.explode(F.when(F.col(size) > block, pairs).otherwise(own))).select("*", "t.*").drop("t")


def candidate_links(classes: DataFrame, hashes: int, rows: int, least: float, block: int) -> DataFrame:
    """Spanning links between classes that share a bucket and have similar signatures."""
    width = 4 * rows
    keys = [F.xxhash64(F.lit(k), F.substring("minima", k * width + 1, width)) for k in range(hashes // rows)]
    banded = classes.select("id", F.explode(F.array(*keys)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(banded.join(shared, "bucket"), "buckets")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, one in group.groupby("bucket", sort=False):
            if len(one) > 1:
                minima = np.frombuffer(b"".join(one["minima"]), "<u4").reshape(len(one), -1)
                ids = one["id"].to_numpy()
                found += [(ids[i], ids[j]) for i, j in spanning_links(len(one), lambda i, left, m=minima: (m[left] == m[i]).mean(axis=1) >= least)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    signed = in_blocks(members, "bucket", "members", block).join(classes.select("id", "minima"), "id")
    return signed.groupBy("task", "i", "j").applyInPandas(compare, "a long, b long")


def confirmed_links(texts: DataFrame, n: int, percent: int, block: int) -> DataFrame:
    """Spanning links of the texts of each cluster whose shingle sets are similar enough."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, one in group.groupby("cluster", sort=False):
            ids = one["id"].to_numpy()
            sets = list(shingle_sets(pa.array(one["text"], pa.large_string()), n))
            sizes = np.array([len(s) for s in sets])
            ends = np.cumsum(sizes)
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            flags = np.zeros(len(codes), bool)

            def linked(i, left, sizes=sizes, ends=ends, codes=codes, flags=flags):
                mine = codes[ends[i] - sizes[i] : ends[i]]
                flags[mine] = True
                own = sizes[left]
                firsts = np.cumsum(own) - own
                both = np.add.reduceat(flags[codes[np.repeat(ends[left] - own - firsts, own) + np.arange(own.sum())]], firsts, dtype=np.int64)
                flags[mine] = False
                return 100 * both >= percent * (own + sizes[i] - both)

            found += [(ids[i], ids[j]) for i, j in spanning_links(len(one), linked)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return texts.groupBy("task", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    hashes: int = 128,
    band_rows: int = 4,
    margin: float = 0.2,
    block: int = 1000,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents link when their shingle sets overlap by at least `percent` of
    their union. component_id is the smallest id reachable over links, and kept
    marks that document. Signatures below the threshold by more than `margin`
    (five standard errors of the estimate at 128 hashes) are not compared in
    full, which loses a pair at 75 % once in 2 million; with 32 bands of 4, such
    a pair misses every bucket once in 190,000. Together that is once in 177,000.

    Texts that are null or have no word have an empty set and link with nothing.
    Rows that share an id are one node. A row without an id has a null
    component and is kept. Other columns of `docs` are not read.
    """
    signed = stage(signatures(docs, id_col, text_col, shingle_words, hashes), "signatures")
    same = ["n_shingles", "key1", "key2"]
    some = signed.where("n_shingles > 0 and id is not null")
    classes = stage(some.groupBy(*same).agg(F.min("id").alias("id"), F.min("minima").alias("minima")), "classes")
    maybe = connected_components(candidate_links(classes, hashes, band_rows, percent / 100 - margin, block))
    sizes = maybe.groupBy("component").agg(F.count("*").alias("members"))
    clusters = stage(maybe.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster"), "members"), "clusters")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    links = confirmed_links(in_blocks(clusters, "cluster", "members", block).join(texts, "id"), shingle_words, percent, block)
    alike = some.select("id", *same).join(classes.select(*same, F.col("id").alias("first")), same)
    linked = connected_components(links.union(alike.where("id <> first").select("id", "first")))
    return (
        signed.select("id", "n_shingles")
        .join(linked.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
