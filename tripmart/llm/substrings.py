"""Removal of passages that repeat earlier text, found as windows of words.

Documents are dealt into chunks of a few megabytes by a hash of their id. Every
chunk makes a count-min sketch of its windows. Sketches are wide and almost
empty, so they travel as sorted cell numbers, cut into segments; merging a
segment adds the cells' counts. A merged count can only be too high, so windows
counted once are done with. The rest, estimated repeated, are then grouped
exactly by hash, and each chunk learns which of its windows start earlier in
another document.

Chunks send a window at most twice, however often it occurs in them, so a
passage that most documents share stays small in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.words import Words, hash_runs, hash_words, whole_runs

_ROW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PARTS = "chunk int, segment int, n int, keys binary, docs binary"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values; sorted ones take little more than their entropy."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(data: bytes, n: int, dtype: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def _parts(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["chunk", "segment", "n", "keys", "docs"])


def _ordered(chunk: pa.Table, id_col: str, text_col: str) -> tuple[pa.Table, Words, np.ndarray]:
    """A chunk's rows by id (null last), then text; their words; and their ids."""
    chunk = chunk.sort_by([(id_col, "ascending"), (text_col, "ascending")])
    ids = pc.fill_null(chunk.column(id_col).cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()
    return chunk, hash_words(chunk.column(text_col)), ids


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, respace: bool = True, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """`docs` without the words of repeated windows, plus n_words and n_removed.

    A word goes when it lies in a window of `window` consecutive words that also
    starts earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the texts as given. The words kept are joined by one
    space; with `respace` off, texts that lose nothing stay exactly as they are.
    Windows are told apart by 64-bit hashes.

    A null text counts as empty and returns as ''. Texts shorter than a window
    lose nothing. Rows without an id count as last, rows with equal ids as
    ordered by their text. Columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text_col)), F.sum(F.regexp_count(text_col, F.lit(r"[ \t-\r]+")) + 1)).first()
    chunks = (total[0] or 0) // chunk_bytes + 1
    bits = max(int(4 * (total[1] or 0)).bit_length(), 24)
    segment_bits = bits - 23
    by_id = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    dealt = docs.withColumn("__chunk", F.pmod(by_id, F.lit(chunks)).cast("int"))
    grouped = dealt.groupBy("__chunk")

    def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = whole_runs(words.rows, window)
        return at, hash_runs(words.hashes, window)[at] if len(at) else words.hashes[:0]

    def cells(hashes: np.ndarray, row: int) -> tuple[np.ndarray, ...]:
        return np.unique((hashes * _ROW_FACTORS[row]) >> np.uint64(64 - bits), return_inverse=True, return_counts=True)

    def segments(sorted_cells: np.ndarray, width: int) -> np.ndarray:
        return np.searchsorted(sorted_cells >> np.uint64(width - segment_bits), np.arange((1 << segment_bits) + 1, dtype=np.uint64))

    def sketch(key: tuple, chunk: pa.Table) -> pa.Table:
        hashes, rows = runs(_ordered(chunk, id_col, text_col)[1])[1], []
        for row in range(2):
            found, _, counts = cells(hashes, row)
            cuts = segments(found, bits)
            for s in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[s], cuts[s + 1]
                twice = np.packbits(counts[a:b] > 1).tobytes()
                rows.append((key[0].as_py(), (row << segment_bits) + s, b - a, pack(found[a:b]), twice))
        return _parts(rows)

    def merge(segment: pa.Table) -> pa.Table:
        """Add up one segment of all sketches; tell each chunk which of its cells exceed one."""
        parts = segment.to_pylist()
        own = [(unpack(p["keys"], p["n"]) & np.uint64((1 << 23) - 1)).astype(np.int64) for p in parts]
        counts = np.zeros(1 << 23, np.uint8)
        for part, found in zip(parts, own, strict=True):
            twice = np.unpackbits(np.frombuffer(part["docs"], np.uint8), count=part["n"])
            counts[found] = np.minimum(counts[found] + 1 + twice, 2)
        return _parts([(p["chunk"], p["segment"], p["n"], np.packbits(counts[f] > 1).tobytes(), b"") for p, f in zip(parts, own, strict=True)])

    def candidates(key: tuple, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        if not replies.num_rows:
            return _parts([])
        _, words, ids = _ordered(chunk, id_col, text_col)
        at, hashes = runs(words)
        replies = replies.sort_by("segment").to_pylist()
        maybe = np.ones(len(hashes), bool)
        for row in range(2):
            flags = [np.unpackbits(np.frombuffer(r["keys"], np.uint8), count=r["n"]) for r in replies if r["segment"] >> segment_bits == row]
            maybe &= np.concatenate(flags).astype(bool)[cells(hashes, row)[1]]
        found, first, counts = np.unique(hashes[maybe], return_index=True, return_counts=True)
        docs_of = ids[np.searchsorted(words.rows, at[maybe][first], "right") - 1]
        cuts, rows = segments(found, 64), []
        for s in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[s], cuts[s + 1]
            twice = np.packbits(counts[a:b] > 1).tobytes()
            rows.append((key[0].as_py(), s, b - a, pack(found[a:b]), twice + pack(docs_of[a:b])))
        return _parts(rows)

    def settle(segment: pa.Table) -> pa.Table:
        """Group equal windows; tell each chunk which of its windows start earlier elsewhere, and which only in itself."""
        parts = segment.sort_by("chunk").to_pylist()
        sizes = [p["n"] for p in parts]
        head = [-(-n // 8) for n in sizes]
        keys = np.concatenate([unpack(p["keys"], p["n"]) for p in parts])
        first = np.concatenate([unpack(p["docs"][h:], p["n"], np.int64) for p, h in zip(parts, head, strict=True)])
        twice = np.concatenate([np.unpackbits(np.frombuffer(p["docs"][:h], np.uint8), count=p["n"]) for p, h in zip(parts, head, strict=True)]).astype(bool)
        order = np.lexsort((first, keys))
        leads = np.ones(len(keys), bool)
        leads[order[1:]] = keys[order[1:]] != keys[order[:-1]]
        ends, rows = np.cumsum(sizes), []
        for p, n, end in zip(parts, sizes, ends, strict=True):
            k, lead, again = (x[end - n : end] for x in (keys, leads, twice))
            for kind, some in ((0, k[~lead]), (1, k[lead & again])):
                if len(some):
                    rows.append((p["chunk"], kind, len(some), pack(some), b""))
        return _parts(rows)

    def cut(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, words, _ = _ordered(chunk, id_col, text_col)
        at, hashes = runs(words)
        replies = replies.to_pylist()
        gone = np.zeros(len(words.hashes) + 1, np.int32)
        for kind in range(2):
            told = [unpack(r["keys"], r["n"]) for r in replies if r["segment"] == kind]
            if told:
                told = np.sort(np.concatenate(told))
                place = np.minimum(np.searchsorted(told, hashes), len(told) - 1)
                hit = np.flatnonzero(told[place] == hashes)
                if kind == 1:
                    hit = np.delete(hit, np.unique(hashes[hit], return_index=True)[1])
                np.add.at(gone, at[hit], 1)
                np.add.at(gone, at[hit] + window, -1)
        kept = np.cumsum(gone[:-1]) == 0
        return _without(chunk, words, kept, text_col, respace)

    schema = T.StructType(
        [*(T.StructField(f.name, T.StringType() if f.name == text_col else f.dataType) for f in docs.schema), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    told = grouped.applyInArrow(sketch, _PARTS).groupBy("segment").applyInArrow(merge, _PARTS)
    repeated = grouped.cogroup(told.groupBy("chunk")).applyInArrow(candidates, _PARTS)
    later = repeated.groupBy("segment").applyInArrow(settle, _PARTS)
    return grouped.cogroup(later.groupBy("chunk")).applyInArrow(cut, schema)


def _without(chunk: pa.Table, words: Words, kept: np.ndarray, text_col: str, respace: bool) -> pa.Table:
    """The chunk with only the kept words in its texts, one space between them."""
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    stay = np.flatnonzero(kept)
    spaced = stay[:-1][row[stay[:-1]] == row[stay[1:]]]
    data = words.data.copy()
    data[words.ends[spaced]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[stay]] += 1
    stops = words.ends[stay].copy()
    stops[np.searchsorted(stay, spaced)] += 1
    np.add.at(edges, stops, -1)
    data = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    lengths = np.bincount(row[stay], stops - words.starts[stay], len(words.rows) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
    total = np.diff(words.rows)
    removed = total - np.bincount(row[stay], minlength=len(total))
    if not respace:
        texts = pc.if_else(pa.array(removed == 0), pc.fill_null(chunk.column(text_col), ""), texts)
    chunk = chunk.drop_columns("__chunk")
    chunk = chunk.set_column(chunk.column_names.index(text_col), text_col, texts)
    return chunk.append_column("n_words", pa.array(total, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))
