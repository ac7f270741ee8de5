"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern, and each match is merged on its
own. A segment tree over the byte positions of a match keeps the lowest pair rank,
leftmost first; a merge changes the pairs of the live neighbours only, so a match
of n bytes takes O(n log n) steps however long it is. Words recur, so each Python
worker remembers the ids of what it has encoded, up to ``MEMORY`` entries.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scanfleet.llm.textblocks import map_batches, text_steps

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY = 300_000


class _Memory(dict):
    """Results by key; computed when missing, forgotten when there are too many."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMORY:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class ByteBpe:
    """A vocabulary of byte strings by rank; ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._pieces = regex.compile(split_pattern).findall
        self._ids = _Memory(lambda piece: struct.pack(f"<{len(ids := self.merge(piece.encode()))}I", *ids))

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        leaves = 1 << (n - 1).bit_length()
        none = len(self.tokens) * n
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                tree[leaves + i] = rank * n + i
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 2)), list(range(-1, n))

        def put(i: int, value: int) -> None:
            node = leaves + i
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        def put_pair(i: int) -> None:
            middle = after[i]
            rank = ranks.get(piece[i : after[middle]]) if middle < n else None
            put(i, none if rank is None else rank * n + i)

        while tree[1] < none:
            i = tree[1] % n
            gone = after[i]
            after[i] = after[gone]
            before[after[gone]] = i
            put(gone, none)
            put_pair(i)
            if before[i] >= 0:
                put_pair(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._ids.__getitem__, self._pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _load(rank_file: str) -> ByteBpe:
    return ByteBpe.from_file(rank_file)


def _append(df: DataFrame, source: str, convert, made: dict[str, tuple[T.DataType, pa.DataType]]) -> DataFrame:
    """``df`` with columns computed from ``source``; columns with their names are replaced."""
    kept = [c for c in df.columns if c not in made]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, t) for n, (t, _) in made.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch, values in text_steps(batches, source):
            columns = zip(*map(one, values))
            arrays = [pa.array(column, type=t) for column, (_, t) in zip(columns, made.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays], [*kept, *made])

    return map_batches(df, run, schema)


def encode_texts(
    df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", restored: str | None = None
) -> DataFrame:
    """Add the token ids of every text, as little-endian unsigned 32-bit integers.

    ``restored`` names a further column, which says whether the ids decode to the text
    again. All rows and columns stay; a column that already has the name of a result is
    replaced. A null text has no ids, as an empty one. ``rank_file`` is readable on
    every worker.
    """

    def convert():
        bpe = _load(rank_file)

        def one(value: bytes) -> tuple:
            made = bpe.encode(value.decode())
            return (made, bpe.decode(made) == value) if restored else (made,)

        return one

    made = {ids: (T.BinaryType(), pa.binary())} | ({restored: (T.BooleanType(), pa.bool_())} if restored else {})
    return _append(df, text, convert, made)


def decode_texts(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of every row stand for; null ids give none."""
    return _append(
        df, ids, lambda: lambda value, bpe=_load(rank_file): (bpe.decode(value),), {decoded: (T.BinaryType(), pa.binary())}
    )
