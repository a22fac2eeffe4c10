"""Ranked word search by sorted reads without random access (NRA).

Documents stay where they are read: each task counts the searched terms in its
documents and sorts every term's postings by impact, best first. A search reads
its terms' lists in step. A document's lower score is what was read of it so far;
its upper score adds, for every term not yet seen in it, the impact last read
from that term's list. Reading goes on until the best documents, their ties and
their final scores are settled. Tasks then merge only their k best documents.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage
from tripmart.llm.vectors import best_rows
from tripmart.llm.words import hash_words, small_batches, text_bytes

# A term is a run of characters other than ASCII controls, spaces and punctuation.
_TERM_BYTE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_PLAIN = np.where(_TERM_BYTE, np.arange(256), ord(" ")).astype(np.uint8)

# Constants of the score: term frequency saturates at 1.2 times the length factor,
# a quarter of which follows the document's length.
SATURATION, LENGTH_SHARE, UNIT = 12, 25, 1_000_000_000


class Query(NamedTuple):
    """An item's terms, as rows of the vocabulary, and how often each occurs in it."""

    terms: np.ndarray
    repeats: np.ndarray


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of each text, A-Z lower-cased, and row offsets."""
    data, offsets = text_bytes(texts)
    plain = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_PLAIN[data])])
    words = hash_words(plain, lower=True)
    return words.hashes, words.rows


def count_terms(docs: DataFrame, id_col: str, text_col: str, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts): a document's number of terms, and those of the vocabulary it holds."""

    def count(batches):
        for batch in small_batches(batches, "text"):
            hashes, rows = term_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
            row = np.searchsorted(rows, known, "right") - 1
            pairs, counts = np.unique(row * max(len(vocabulary), 1) + at[known], return_counts=True)
            row, term = np.divmod(pairs, max(len(vocabulary), 1))
            edges = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (term, counts))
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(rows)), *lists], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


class Postings:
    """Impact-sorted postings of some documents: one list per term."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.ids, self.row, self.impact = ids, row[order], impact[order]
        self.edges = np.searchsorted(term[order], np.arange(n_terms + 1))

    def search(self, query: Query, k: int, floor: int, first_read: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best documents with a score of at least `floor`, ties to the smaller id."""
        starts, ends = self.edges[query.terms], self.edges[query.terms + 1]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(starts), len(self.ids)), bool)
        last = np.zeros(len(starts), np.int64)
        left, read, depth = None, 0, first_read
        while True:
            for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
                if start + read < end:
                    part = slice(start + read, min(start + depth, end))
                    lower[self.row[part]] += self.impact[part] * query.repeats[i]
                    seen[i, self.row[part]] = True
                last[i] = self.impact[start + depth - 1] * query.repeats[i] if start + depth < end else 0
            best = lower if left is None else lower[left]
            if len(best) >= k:
                floor = max(floor, int(np.partition(best, -k)[-k]))
            unseen = last.sum()
            if left is None and unseen < floor:
                left = np.flatnonzero(lower + unseen >= floor)
            elif left is None and not unseen:
                left = np.flatnonzero(lower)
            if left is not None:
                upper = lower[left] + last @ ~seen[:, left]
                left, upper = left[upper >= floor], upper[upper >= floor]
                if (upper == lower[left]).all():
                    order = np.lexsort((self.ids[left], -lower[left]))[:k]
                    return self.ids[left[order]], lower[left[order]]
            read, depth = depth, depth * 2


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    k: int = 20,
    postings: int = 4_000_000,
    item_bytes: int = 8 << 20,
) -> DataFrame:
    """item, rank, id, score: the k documents that fit each item's text best.

    Terms are weighted by how rare they are and count less the longer a document
    is and the more often they recur in it. Scores are whole numbers; equal scores
    go to the smaller id, and documents without a term of the item are not listed.
    Statistics cover all documents with at least one term.

    Null and empty texts have no terms. Documents or items without an id take no
    part; repeated rows each count. Terms are compared by 64-bit hashes. Items are
    searched in groups of about `item_bytes` of text, and a task sorts about
    `postings` postings at a time, so both fit in memory at any size of input.
    """
    rows = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    groups = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes)
    found = None
    for group in range(groups):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).toArrow()
        some = _search_group(docs, part, id_col, text_col, k, postings)
        found = some if found is None else found.union(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    return best_rows(found, "item", "score", "id", k).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_group(docs: DataFrame, items: pa.Table, id_col: str, text_col: str, k: int, postings: int) -> DataFrame:
    """Each task's k best documents for every item."""
    hashes, at = term_hashes(items.column("text"))
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    queries = []
    for start, end in zip(at[:-1], at[1:], strict=True):
        counts = Counter(terms[start:end].tolist())
        queries.append(Query(np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)))
    names = items.column("item").to_numpy()

    counted = stage(count_terms(docs, id_col, text_col, vocabulary), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def search(batches):
        floor = np.ones(len(queries), np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for part in portions(batches, postings):
            counts = part.column("counts").combine_chunks()
            row = np.repeat(np.arange(part.num_rows), np.diff(counts.offsets.to_numpy()))
            term, times = part.column("terms").combine_chunks().flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column("n").to_numpy() * n_docs // n_terms
            impact = weight[term] * (UNIT * times // (1000 * times + SATURATION * length[row]))
            lists = Postings(part.column("id").to_numpy(), row, term, impact, len(vocabulary))
            for i, query in enumerate(queries):
                ids, scores = (np.concatenate(p) for p in zip(best[i], lists.search(query, k, floor[i]), strict=True))
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
                if len(order) == k:
                    floor[i] = scores[order[-1]]
        for name, (ids, scores) in zip(names, best, strict=True):
            yield pa.record_batch([pa.array(np.full(len(ids), name, np.int64)), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return stage(counted.where("size(terms) > 0").mapInArrow(search, "item long, id long, score long"), "found")


def portions(batches, postings: int):
    """Join column batches into tables of about `postings` postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= postings:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
