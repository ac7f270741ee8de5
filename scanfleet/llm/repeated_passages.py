"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows are dealt to
buckets by hash and counted there; the windows of a hash seen twice or more merge into
maximal intervals, which are cut from their documents.

A bucket receives its windows packed, a hash and a short place each, one row for each
few megabytes of text. A window that recurs within those megabytes is sent once and its
places, already settled, go straight to their group of documents, so a passage that half
the corpus shares arrives as one entry per row, not one per occurrence. The number of buckets follows the size of the
corpus; as a bucket is chosen by bits that the 64-bit hash lacks, chance collisions
stay out of reach at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.textblocks import TextBlock, covered, mix, repeated, text_steps, window_hashes

BUCKET_BYTES = 16 << 20


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes apart, so that the zeros of small ones compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def pack_places(keys: np.ndarray, positions: np.ndarray) -> bytes:
    """Places in the order of their documents: each document's key once, then small steps."""
    n = len(keys)
    heads = np.flatnonzero(np.concatenate((np.ones(min(n, 1), dtype=bool), keys[1:] != keys[:-1])))
    positions = positions.astype(np.uint32)
    steps = np.diff(positions, prepend=np.uint32(0))
    steps[heads] = positions[heads]
    size = np.array([len(heads)], dtype="<u4").tobytes()
    return size + keys[heads].tobytes() + _planes(np.diff(heads, append=n)) + _planes(steps)


def unpack_places(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and positions, as given to ``pack_places``."""
    n = int(np.frombuffer(packed, dtype="<u4", count=1)[0])
    keys = np.frombuffer(packed, dtype=np.int64, count=n, offset=4)
    rest = np.frombuffer(packed, dtype=np.uint8, offset=4 + 8 * n)
    counts, steps = _numbers(rest[: 4 * n]).astype(np.int64), _numbers(rest[4 * n :])
    heads = np.cumsum(counts) - counts
    sums = np.cumsum(steps, dtype=np.uint32)
    return np.repeat(keys, counts), sums - np.repeat(sums[heads] - steps[heads], counts)


def _deal(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for each step of text: hashes and their places for each bucket, and settled places.

    Settled places have no hashes; their group of documents is numbered from ``buckets`` on.
    """
    for batch, texts in text_steps(batches, "text"):
        block = TextBlock(texts)
        starts = block.windows(window)
        if not len(starts):
            continue
        hashes = window_hashes(block.word_hashes(), window)[starts]
        owner = np.repeat(np.arange(len(block)), block.n_words)[starts]
        keys, positions = batch.column("key").to_numpy()[owner], starts - block.first[owner]
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        again = np.zeros(len(hashes), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        once = np.ones(len(hashes), dtype=bool)
        once[order[1:][same]] = False
        bucket = (mix(hashes ^ np.uint64(0xA0761D6478BD642F)) % np.uint64(buckets)).astype(np.int32)
        group = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        rows = []
        for chosen, home, first in ((once, bucket, 0), (again, group, buckets)):
            homes = np.where(chosen, home, buckets)
            part = np.argsort(homes, kind="stable")
            ends = np.searchsorted(homes[part], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)):
                at = part[ends[b] : ends[b + 1]]
                rows.append((first + int(b), None if first else hashes[at].tobytes(), pack_places(keys[at], positions[at])))
        types = [pa.int32(), pa.binary(), pa.binary()]
        columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "hashes", "places"])


def _joined(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    places = [unpack_places(p.as_buffer()) for p in packed]
    return tuple(np.concatenate(column) for column in zip(*places))


def _count(table: pa.Table, buckets: int) -> pa.Table:
    """The places of all windows of a bucket that occur twice or more, by groups of documents."""
    settled = table.column("bucket")[0].as_py() - buckets
    if settled >= 0:
        return pa.table({"group": pa.array([settled] * len(table), type=pa.int32()), "places": table.column("places")})
    again = repeated(np.concatenate([np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in table.column("hashes")]))
    keys, starts = (found[again] for found in _joined(table.column("places")))
    group = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((keys, group))
    groups, heads = np.unique(group[order], return_index=True)
    packed = [pack_places(keys[own], starts[own]) for own in np.split(order, heads[1:]) if len(own)]
    return pa.table({"group": pa.array(groups, type=pa.int32()), "places": pa.array(packed, type=pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    """The places of a group of documents, one row for each document."""
    keys, starts = _joined(table.column("places"))
    order = np.argsort(keys, kind="stable")
    keys, heads = np.unique(keys[order], return_index=True)
    ends = np.append(heads, len(starts)).astype(np.int32) * 4
    lists = pa.Array.from_buffers(
        pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(starts[order].astype("<u4"))]
    )
    return pa.table({"key": pa.array(keys, type=pa.int64()), "starts": lists})


def remove_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    Each word covered by a window of ``window`` words that also starts anywhere else,
    in the same document or another, is removed. Words are what ASCII white space
    separates; the kept ones are joined by one space. A null text has no words.
    Repeated rows are copies of each other and lose their passages as such.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    documents = df.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), key.alias("key"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, size // BUCKET_BYTES)

    dealt = documents.select("key", "text").mapInArrow(
        lambda batches: _deal(batches, window, buckets), "bucket int, hashes binary, places binary"
    )
    found = dealt.groupBy("bucket").applyInArrow(lambda rows: _count(rows, buckets), "group int, places binary")
    by_document = found.groupBy("group").applyInArrow(_gather, "key long, starts binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch, texts in text_steps(batches, "text"):
            packed = pa.array([squeeze(t) for t in texts], type=pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), packed], ["id", "key", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for packed, found in zip(batch.column("packed").to_pylist(), batch.column("starts").to_pylist()):
                words = unpack(packed).split()
                n_words.append(len(words))
                if found:
                    gone = covered(np.frombuffer(found, dtype="<u4").astype(np.int64), window, len(words))
                    words = [words[i] for i in np.flatnonzero(~gone)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, "n_words", "n_removed", "kept_text"])

    id_type = df.schema[doc_id].dataType
    packed_type = T.StructType().add("id", id_type).add("key", "long").add("packed", "binary")
    result = T.StructType().add(doc_id, id_type).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    packed = documents.mapInArrow(pack, packed_type)
    return packed.join(by_document, "key", "left").select("id", "packed", "starts").mapInArrow(cut, result)
