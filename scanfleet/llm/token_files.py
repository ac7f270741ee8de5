"""Token ids of a corpus in compressed files, in the order of the documents.

Documents are sorted by id, encoded, and written as segments of about a million ids.
A segment packs its ids in blocks of ``BLOCK`` by patched frame of reference: the
block's minimum is subtracted, the rest is packed at a width that holds most values,
and the few that need more bits are kept in an exception list. An index of block starts
lets a reader take any range of ids without unpacking the rest.

The files are Parquet with one row per segment, so every store that Spark writes to
can hold them.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from scanfleet.llm.linear_bpe import byte_letters
from scanfleet.llm.textblocks import text_steps
from scanfleet.session import materialize

BLOCK = 256
#: The share of a block's values that the packed width holds.
PERCENTILE = 90
SEGMENT_IDS = 1 << 20
MEMORY = 600_000
#: What the vocabulary merges on its own, in lower case.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
#: Words without combining marks, all letters of which have one lower-case letter.
COMPOSED = regex.compile(r"[\x00-\u012f\u0131-\u02ff]*").fullmatch


def pack_ids(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids; ``unpack_ids`` restores all of them or a range."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.resize(ids.astype(np.uint32), n_blocks * BLOCK) if len(ids) else np.zeros(0, np.uint32)
    values[len(ids) :] = ids[-1] if len(ids) else 0
    values = values.reshape(n_blocks, BLOCK)
    base = values.min(axis=1, initial=2**32 - 1)
    values = values - base[:, None]
    limit = np.partition(values, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint8)
    large = (values.astype(np.uint64) >> widths.astype(np.uint64)[:, None]) > 0
    rows, places = np.nonzero(large)
    exceptions = values[rows, places]
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 32))))
    packed = np.zeros(starts[-1], dtype=np.uint32)
    for width in map(int, np.unique(widths[widths > 0])):
        own = np.flatnonzero(widths == width)
        low = (values[own].T & np.uint32((1 << width) - 1)).copy()
        words = np.zeros((width * BLOCK // 32, len(own)), dtype=np.uint32)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 32)
            words[word] |= low[i] << np.uint32(shift)
            if shift + width > 32:
                words[word + 1] |= low[i] >> np.uint32(32 - shift)
        packed[(starts[own] + np.arange(len(words))[:, None]).ravel()] = words.ravel()
    head = np.array([len(ids), len(exceptions)], dtype="<u4")
    ends = np.cumsum(large.sum(axis=1))
    parts = (head, starts.astype("<u4"), base, ends.astype("<u4"), exceptions, packed, widths, places.astype(np.uint8))
    return b"".join(part.tobytes() for part in parts)


def unpack_ids(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, reading their blocks only."""
    n, n_exceptions = map(int, np.frombuffer(packed, dtype="<u4", count=2))
    n_blocks, at = -(-n // BLOCK), 8

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(packed, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found

    starts, base, ends = take(n_blocks + 1, "<u4"), take(n_blocks, "<u4"), take(n_blocks, "<u4")
    exceptions, words = take(n_exceptions, "<u4"), take(int(starts[-1]), "<u4")
    widths, places = take(n_blocks, "u1"), take(n_exceptions, "u1")
    stop = n if stop is None else min(stop, n)
    first, last = start // BLOCK, -(-stop // BLOCK)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    values = np.zeros((BLOCK, last - first), dtype=np.uint32)
    for width in map(int, np.unique(widths[first:last])):
        if not width:
            continue
        own = np.flatnonzero(widths[first:last] == width)
        from_words = words[starts[first + own].astype(np.int64) + np.arange(width * BLOCK // 32)[:, None]]
        for i in range(BLOCK):
            word, shift = divmod(i * width, 32)
            value = from_words[word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | (from_words[word + 1] << np.uint32(32 - shift))
            values[i, own] = value & np.uint32((1 << width) - 1)
    a, b = (int(ends[i - 1]) if i else 0 for i in (first, last))
    block_of = np.searchsorted(ends, np.arange(a, b), side="right") - first
    values[places[a:b], block_of] = exceptions[a:b]
    return (values + base[first:last]).T.ravel()[start - first * BLOCK : stop - first * BLOCK]


class _Recent(dict):
    """Results by key, made when missing. Each time ``MEMORY`` are new, those not asked for since go."""

    def __init__(self, make: Callable[[Any], bytes]):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, key):
        if len(self) >= MEMORY:
            self.older = dict(self)
            self.clear()
        made = self.older.pop(key, None)
        if made is None:
            made = self.make(key)
        self[key] = made
        return made


class WordEncoder:
    """Token ids of words between ASCII white space, which the vocabulary never joins.

    It ignores case and merges the matches of ``PIECES`` on their own. Where composing
    letters and marks changes nothing, the words are so cut here, and only new pieces are
    merged. Other words go through the whole tokenizer. Words and pieces are remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.words = _Recent(self._encode_word)
        self.pieces = _Recent(self._merge_piece)

    def _merge_piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.merge(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if COMPOSED(text):
            lower = text.lower()
            return self.pieces[lower] if text.isalpha() else b"".join(map(self.pieces.__getitem__, PIECES(lower)))
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # without offsets
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already share the cores
    return WordEncoder(vocabulary)


def write_token_files(
    df: DataFrame, path: str, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each, and write them to a new folder.

    The vocabulary must drop white space and case, and split words by ``PIECES``. A null text is
    an empty one. Null ids come first; rows with equal ids stand next to each other.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        owners, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.fromiter((len(t) // 4 for t in texts), dtype=np.int64, count=len(texts))
            data = pack_ids(np.frombuffer(b"".join(texts), dtype="<u4"))
            columns = ([part], [segment], [int(lengths.sum())], [owners], [lengths], [data])
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, arrow)]
            return pa.RecordBatch.from_arrays(arrays, [f.name for f in arrow])

        arrow = None
        for batch, step in text_steps(batches, "text"):
            if arrow is None:
                id_type = batch.schema.field("id").type
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary())
                arrow = [pa.field(n, k) for n, k in zip(schema.names, kinds)]
            for owner, own in zip(batch.column("id").to_pylist(), step):
                owners.append(owner)
                texts.append(encoder.encode(own) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield flush()
                    owners, texts, size, segment = [], [], 0, segment + 1
        if texts:
            yield flush()

    schema = T.StructType().add("part", "integer").add("segment", "integer").add("n_ids", "long")
    schema = schema.add("doc_ids", T.ArrayType(df.schema[doc_id].dataType)).add("lengths", T.ArrayType(T.LongType()))
    schema = schema.add("data", "binary")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` of every document in the files.

    ``start`` counts the ids of all documents before it. Ids are little-endian unsigned
    32-bit integers.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))  # one row for each file
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = files.select("part", "segment", within.alias("within"))
    starts = starts.join(sizes.select("part", before.alias("before")), "part")
    starts = starts.select("part", "segment", (F.col("before") + F.col("within")).alias("start"))
    # One narrow row for each segment. They are written first: Spark then knows how few they are, and sends
    # them to the files instead of shuffling the token ids.
    starts = materialize(starts, "segment-starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = unpack_ids(batch.column("data")[i].as_buffer()).astype("<u4")
                lengths = np.array(batch.column("lengths")[i].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                first = batch.column("start")[i].as_py()
                own = pa.array([ids[b - n : b].tobytes() for n, b in zip(lengths, ends)], type=pa.binary())
                columns = [batch.column("doc_ids")[i].values, pa.array(first + ends - lengths), pa.array(lengths), own]
                yield pa.RecordBatch.from_arrays(columns, [doc_id, "start", "n_tokens", "token_ids"])

    result = T.StructType().add(doc_id, files.schema["doc_ids"].dataType.elementType)
    result = result.add("start", "long").add("n_tokens", "long").add("token_ids", "binary")
    return files.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "data").mapInArrow(run, result)
