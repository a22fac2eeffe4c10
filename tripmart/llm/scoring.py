"""Stupid-backoff language-model scores of documents.

The n-gram counts are a table dealt by hash into segments. Documents are dealt
into chunks; a chunk's distinct n-grams are rows of packed, sorted hashes. One
join adds the chunks' counts up to the table, a second brings each chunk the
counts of its own n-grams, and there they are summed per document. A chunk names
an n-gram once however often it has it, so frequent words stay small everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.substrings import pack, unpack
from tripmart.llm.words import Words, hash_runs, hash_words, whole_runs

_COUNTS = "chunk int, size int, segment int, n int, grams binary, counts binary"


def _rows(rows: list[tuple]) -> pa.Table:
    types = [pa.int32()] * 4 + [pa.binary()] * 2
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["chunk", "size", "segment", "n", "grams", "counts"])


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    backoff: float = 0.4,
    least_count: int = 2,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """One row per document: id, n_words, log_score, mean_log_score, n_backoffs.

    A word scores count(n-gram) / count(its context) for the longest n-gram, up
    to `order` words, that occurs at least `least_count` times in all documents;
    each shorter step costs a factor `backoff`. A word by itself scores its share
    of all words. log_score sums the natural logarithms, n_backoffs counts words
    scored below the longest n-gram that their place in the text allows.

    Words are as written, A-Z folded. A null text or one without words has no
    words, log_score 0 and a null mean. Rows with equal ids are scored each on
    its own.

    Word runs travel as hashes with 20 bits more than it takes to number them all,
    so about one in a million shares its count with another.
    """
    text = F.col(text_col).cast("string")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = total // chunk_bytes + 1
    segments = int(total * max(order - 1, 1) // (3 * chunk_bytes) + 1)
    deal = F.pmod(F.xxhash64(F.when(F.col(id_col).isNull(), text).otherwise(F.col(id_col).cast("string"))), F.lit(chunks)).cast("int")
    grouped = docs.select(deal.alias("chunk"), F.col(id_col).cast("long").alias("id"), text.alias("text")).groupBy("chunk")
    all_words = docs.agg(F.sum(F.regexp_count(text, F.lit(r"[^ \t-\r]+")))).first()[0] or 1
    bits = min(int(all_words * order).bit_length() + 20, 64)
    edges = np.array([(s << bits) // segments for s in range(segments)], np.uint64)

    def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
        at = whole_runs(words.rows, n)
        return at, hash_runs(words.hashes, n)[at] >> np.uint64(64 - bits) if len(at) else words.hashes[:0]

    def count(key: tuple, chunk: pa.Table) -> pa.Table:
        words, rows = hash_words(chunk.column("text"), lower=True), []
        for n in range(1, order + 1):
            found, counts = np.unique(grams(words, n)[1], return_counts=True)
            cuts = np.append(np.searchsorted(found, edges), len(found))
            for s in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[s], cuts[s + 1]
                rows.append((key[0].as_py(), n, s, b - a, pack(found[a:b]), pack(counts[a:b])))
        return _rows(rows)

    def add_up(segment: pa.Table) -> pa.Table:
        """Join the counts of one segment with all chunks' rows of it."""
        parts = segment.to_pylist()
        found = np.concatenate([unpack(p["grams"], p["n"]) for p in parts])
        counts = np.concatenate([unpack(p["counts"], p["n"], np.int64) for p in parts])
        _, place = np.unique(found, return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)[place]
        ends = np.cumsum([p["n"] for p in parts])
        return _rows([(p["chunk"], p["size"], p["segment"], p["n"], b"", pack(sums[e - p["n"] : e])) for p, e in zip(parts, ends, strict=True)])

    def score(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        words = hash_words(chunk.column("text"), lower=True)
        totals = totals.sort_by([("size", "ascending"), ("segment", "ascending")]).to_pylist()
        size = len(words.hashes)
        best, level, before = np.zeros(size), np.zeros(size, np.int64), None
        for n in range(1, order + 1):
            at, found = grams(words, n)
            if not len(at):
                break
            told = np.concatenate([unpack(t["counts"], t["n"], np.int64) for t in totals if t["size"] == n])
            counts = np.zeros(size)
            counts[at] = told[np.unique(found, return_inverse=True)[1]]
            last = at + n - 1
            seen = np.ones(len(at), bool) if n == 1 else counts[at] >= least_count
            share = counts[at] / (all_words if n == 1 else before[at])
            best[last[seen]], level[last[seen]] = share[seen], n
            before = counts
        place = np.arange(size) - np.repeat(words.rows[:-1], np.diff(words.rows))
        short = np.minimum(place + 1, order) - level
        logs = np.log(np.maximum(best, 1e-300)) + short * np.log(backoff)
        row = np.repeat(np.arange(chunk.num_rows), np.diff(words.rows))
        n_words = np.diff(words.rows)
        sums = np.bincount(row, logs, chunk.num_rows).astype(np.float64)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([chunk.column("id"), pa.array(n_words, pa.int64()), pa.array(sums), mean, pa.array(np.bincount(row, short > 0, chunk.num_rows).astype(np.int64))], names=["id", "n_words", "log_score", "mean_log_score", "n_backoffs"])

    totals = grouped.applyInArrow(count, _COUNTS).groupBy("segment").applyInArrow(add_up, _COUNTS)
    scored = grouped.cogroup(totals.groupBy("chunk")).applyInArrow(score, "id long, n_words long, log_score double, mean_log_score double, n_backoffs long")
    return scored.withColumnRenamed("id", id_col)
