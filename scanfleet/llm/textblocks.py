"""Words of many documents at once, as numpy arrays.

Operators that look at every word of a corpus handle a few megabytes of text per
step inside a task: the texts are joined with a separator, and words, their
64-bit hashes and the hashes of word windows are computed for all of them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def column(name: str) -> Column:
    """The column with exactly this name, which may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """``df.mapInArrow`` for columns of any name; by itself it finds none with a dot."""
    names = df.columns

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(pa.RecordBatch.from_arrays(batch.columns, names) for batch in batches)

    return df.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(renamed, schema)


def byte_set(members: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Bytes of words separated by ASCII white space.
PLAIN_WORD = ~byte_set(WHITE_SPACE)


def text_steps(
    batches: Iterator[pa.RecordBatch], column: str, step_bytes: int = STEP_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8, null as empty.

    A slice ends once it holds ``step_bytes`` of text; a longer text is a slice of
    its own, never cut.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        start = size = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if size and size + length > step_bytes:
                yield batch.slice(start, i - start), [t or b"" for t in texts[start:i].to_pylist()]
                start, size = i, 0
            size += length
        if start < len(texts):
            yield batch.slice(start), [t or b"" for t in texts[start:].to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """The words of some texts.

    ``starts`` and ``ends`` are byte offsets into ``data``; the words of text ``d``
    are those from ``first[d]`` up to ``first[d + 1]``.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = PLAIN_WORD):
        self.raw = b"\n" + b"\n".join(texts) + b"\n" + bytes(8)
        self.data = np.frombuffer(self.raw, dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_starts = 1 + np.concatenate(([0], np.cumsum(sizes + 1)))
        self.inside = word_bytes[self.data]
        self.inside[-8:] = False
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        if not len(self):
            return np.zeros(0, dtype=np.int64)
        return np.add.reduceat(flags[: self.text_starts[-1]], self.text_starts[:-1], dtype=np.int64)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        eight = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.raw, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        hashes = left.astype(np.uint64) * _ODD
        todo = slice(None)
        while len(at):
            hashes[todo] = mix((hashes[todo] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)])) + _ODD)
            more = left > 8
            todo = np.flatnonzero(more) if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """Indexes of the words at which a window of ``length`` words of one text starts."""
        last = np.repeat(self.first[1:], self.n_words)
        return np.flatnonzero(np.arange(len(last)) + length <= last)


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``length`` words, from one running sum.

    Entry ``i`` is the polynomial of the word hashes ``i`` to ``i + length - 1``
    modulo 2**64, so equal runs have equal hashes wherever they stand.
    """
    n = len(word_hashes)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    down = np.full(n, _BASE_INVERSE, dtype=np.uint64)
    up = np.full(n - length + 1, _BASE, dtype=np.uint64)
    down[0] = up[0] = 1
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(word_hashes * np.cumprod(down))))
    return mix((sums[length:] - sums[:-length]) * np.cumprod(up))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``length`` words from one of the starts."""
    change = np.zeros(n_words + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:n_words]) > 0
