"""Words of whole texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those separators are single bytes in UTF-8, so texts
are split and hashed as bytes, a column batch at a time. Hashing takes little
memory beyond a few values per word, whatever the longest word is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"

_BLOCK = 1 << 17
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(2 * _BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(2 * _BLOCK, pow(_BASE, -1, 2**64), np.uint64))


class Words(NamedTuple):
    """Words of a batch of texts: row r has the words rows[r] up to rows[r + 1]."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()) if pa.types.is_null(texts.type) else texts
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8))[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; `lower` folds A-Z first."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data] if lower else data
    inside = ~_IS_SEPARATOR[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    stops = inside
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(data), _BLOCK):
        i, j = np.searchsorted(starts, [a, a + _BLOCK])
        if i == j:
            continue
        s = starts[i:j] - a
        e = np.minimum(ends[i:j] - a, s + _BLOCK)
        values = _BYTE_VALUES[data[a : a + e[-1]]] * _POWERS[: e[-1]]
        sums = np.cumsum(values)
        hashes[i:j] = (sums[e - 1] - sums[s] + values[s]) * _INVERSES[s]
    for i in np.flatnonzero(ends - starts > _BLOCK):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "big")
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def hash_runs(hashes: np.ndarray, n: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Hash of every run of n neighbouring values; run i starts at value i."""
    whole, size = None, 0
    part, width = hashes, 1
    while n > size:
        if (n - size) & width:
            if whole is None:
                whole, size = part, width
            else:
                count = len(hashes) - size - width + 1
                whole = whole[: max(count, 0)] * np.uint64(pow(base, width, 2**64)) + part[size : size + max(count, 0)]
                size += width
        count = max(len(hashes) - 2 * width + 1, 0)
        part = part[:count] * np.uint64(pow(base, width, 2**64)) + part[width : width + count]
        width *= 2
    return mix(whole)


def whole_runs(rows: np.ndarray, n: int) -> np.ndarray:
    """Starts of the runs of n words that lie inside one row."""
    counts = np.maximum(np.diff(rows) - n + 1, 0)
    return np.repeat(rows[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def small_batches(batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut column batches into slices of about max_bytes of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text_col))
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1, at + 1)
            yield batch.slice(at, to - at)
            at = to
