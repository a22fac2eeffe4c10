"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern. Pieces not met before in the task are
encoded together: pieces of similar length form a padded matrix with a row per
piece, and in every round each row merges its leftmost pair of lowest rank.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.words import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int32).max
_REMEMBERED = 200_000


class Vocabulary:
    """Ranks of a .tiktoken file, with a hash table from token pairs to their merged rank."""

    def __init__(self, ranks_text: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks_text.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        left, right, merged = np.array(pairs, np.int64).T
        self.bits = int(4 * len(pairs)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE, np.int32)
        keys = left << 32 | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            self.keys[slots[free]] = keys[free]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
        self.merged[slots] = merged
        self.known: dict[str, bytes] = {}

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token; the highest integer if there is none."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(keys.shape, _NONE, np.int32)
        todo = np.nonzero((left >= 0) & (right >= 0))
        keys = keys[todo]
        slots = self._slot(keys)
        while len(keys):
            found = self.keys[slots]
            hit = found == keys
            out[tuple(t[hit] for t in todo)] = self.merged[slots[hit]]
            on = ~hit & (found != -1)
            todo, keys, slots = tuple(t[on] for t in todo), keys[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of similar length."""
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < lengths[:, None], self.single[data], -1)
        ranks = np.full(ids.shape, _NONE, np.int32)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            lowest = ranks[every, at]
            over = lowest == _NONE
            for i in np.flatnonzero(over):
                out[rows[i]] = ids[i, : lengths[rows[i]]].astype(np.int32)
            if over.any():
                rows, ids, ranks, at, lowest = (x[~over] for x in (rows, ids, ranks, at, lowest))
                if not len(rows):
                    break
                every = np.arange(len(rows))
            lengths[rows] -= 1
            width = lengths[rows].max()
            if len(rows) == 1:
                i = at[0]
                ids[0, i + 1 : -1], ranks[0, i + 1 : -1] = ids[0, i + 2 :].copy(), ranks[0, i + 2 :].copy()
                ids, ranks = ids[:, :width], ranks[:, :width]
            else:
                source = np.arange(width) + (np.arange(width) > at[:, None])
                ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[every, at] = lowest
            after = np.where(at + 1 < lengths[rows], ids[every, np.minimum(at + 1, width - 1)], -1)
            before = np.where(at > 0, ids[every, at - 1], -1)
            ranks[every, at] = self.pair_ranks(ids[every, at], after)
            some = at > 0
            ranks[every[some], at[some] - 1] = self.pair_ranks(before, ids[every, at])[some]
        return out

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are new, by length. Ids are kept as bytes of int32, the most compact form."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if piece not in self.known:
                data = piece.encode()
                if data in self.ranks:
                    self.known[piece] = self.ranks[data].to_bytes(4, "little")
                else:
                    size = len(data) if len(data) < 24 else 1 << len(data).bit_length()
                    buckets.setdefault(size, []).append((piece, data))
        for size, some in buckets.items():
            step = max(1, (1 << 18) // size)
            for i in range(0, len(some), step):
                part = some[i : i + step]
                self.known.update(zip((p for p, _ in part), (ids.tobytes() for ids in self.merge([d for _, d in part])), strict=True))


@lru_cache(maxsize=2)
def vocabulary(ranks_text: str) -> Vocabulary:
    """One vocabulary per Python worker."""
    return Vocabulary(ranks_text)


def share_ranks(docs: DataFrame, path: str) -> Broadcast:
    """Send a local rank file, under a megabyte, to every executor."""
    return docs.sparkSession.sparkContext.broadcast(Path(path).read_text())


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids (array<int>) of every whole text.

    The ids are those of an ordinary encoding without special tokens. A null or
    empty text has an empty array. A column named as `ids_col` is replaced.
    """
    shared = share_ranks(docs, ranks_path)
    docs = docs.drop(ids_col)
    split = regex.compile(PATTERN).findall

    def run(batches):
        known = vocabulary(shared.value)
        for batch in small_batches(batches, text_col, 1 << 20):
            texts = [split(t or "") for t in batch.column(text_col).to_pylist()]
            known.learn(set().union(*texts))
            coded = [b"".join(map(known.known.__getitem__, pieces)) for pieces in texts]
            ids = np.frombuffer(b"".join(coded), np.int32)
            offsets = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; a null array gives none.

    An id outside the vocabulary is an error. A column named as `bytes_col` is
    replaced.
    """
    shared = share_ranks(tokens, ranks_path)
    tokens = tokens.drop(bytes_col)

    def run(batches):
        token = vocabulary(shared.value).tokens.__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, bytes_col])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField(bytes_col, T.BinaryType())]))
