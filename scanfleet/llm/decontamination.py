"""Documents that contain passages of a benchmark.

Each run of ``window`` words of a benchmark item is looked for in every document (an
item with fewer words is one run). The words of a run are ordered by how rare they are
in the corpus. A document that contains the run contains its rarest word, so that word
alone is joined; the word's place in the run says where the run would start, which must
lie inside the document, and only then are all words compared.

The benchmark is the query set. It is read in blocks of at most ``BLOCK_WORDS`` words,
so what is sent to the workers at a time has a fixed bound however large it grows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.textblocks import TextBlock, byte_set, column, covered, map_batches, text_steps, window_hashes
from scanfleet.session import materialize

BLOCK_WORDS = 1_000_000
#: Digits, letters after lower-casing, and all that is not ASCII.
WORD_BYTES = byte_set([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SPANS = "array<struct<start:long,end:long>>"


def text_words(text: bytes) -> list[bytes]:
    """The lower-case words of one text."""
    block = TextBlock([text.lower()], WORD_BYTES)
    return [block.raw[a:b] for a, b in zip(block.starts, block.ends)]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        words = text_words((row[1] or "").encode())
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    if block:
        yield block


def _count_words(documents: DataFrame, vocabulary: np.ndarray) -> list[Row]:
    """How often the corpus has each of the given word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), dtype=np.int64)
        for _, texts in text_steps(batches, "text"):
            hashes = TextBlock([t.lower() for t in texts], WORD_BYTES).word_hashes()
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            totals += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["word", "n"])

    return documents.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()


class PassageIndex:
    """The runs of one block of items, by their rarest word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int, documents: DataFrame):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, words in items:
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                owners[b" ".join(words[i : i + length])].add(item)
        self.runs = list(owners)
        self.items = [sorted(x for x in owners[run] if x is not None) for run in self.runs]
        block = TextBlock(self.runs, WORD_BYTES)
        hashes = block.word_hashes()
        vocabulary = np.unique(hashes)
        frequency = np.zeros(len(vocabulary), dtype=np.int64)
        for row in _count_words(documents, vocabulary) if self.runs else ():
            frequency[row.word] = row.n
        self.lengths = block.n_words
        word_rank = frequency[np.searchsorted(vocabulary, hashes)]
        spans = list(zip(block.first[:-1], block.first[1:]))
        rarest = np.array([a + int(np.argmin(word_rank[a:b])) for a, b in spans], dtype=np.int64)
        self.offsets = rarest - block.first[:-1]
        self.hashes = np.array([window_hashes(hashes[a:b], b - a)[0] for a, b in spans], dtype=np.uint64)
        order = np.argsort(hashes[rarest], kind="stable")
        self.order, self.prefixes = order, hashes[rarest][order]

    def find(self, texts: list[bytes]) -> tuple[TextBlock, np.ndarray, np.ndarray]:
        """The texts' words, and the runs found among them with their first words."""
        block = TextBlock([t.lower() for t in texts], WORD_BYTES)
        if not self.runs:
            return block, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        hashes = block.word_hashes()
        low = np.searchsorted(self.prefixes, hashes)
        joined = np.flatnonzero(self.prefixes[np.minimum(low, len(self.prefixes) - 1)] == hashes)
        low = low[joined]
        counts = np.searchsorted(self.prefixes, hashes[joined], side="right") - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = self.order[np.repeat(low, counts) + within]
        words = np.repeat(joined, counts)
        starts = words - self.offsets[runs]
        owner = np.searchsorted(block.first, words, side="right") - 1
        fits = (starts >= block.first[owner]) & (starts + self.lengths[runs] <= block.first[owner + 1])
        runs, starts = runs[fits], starts[fits]
        equal = np.zeros(len(runs), dtype=bool)
        for length in np.unique(self.lengths[runs]):
            own = np.flatnonzero(self.lengths[runs] == length)
            equal[own] = window_hashes(hashes, int(length))[starts[own]] == self.hashes[runs[own]]
        runs, starts = runs[equal], starts[equal]
        ends = starts + self.lengths[runs]
        same = [
            b" ".join(block.raw[block.starts[i] : block.ends[i]] for i in range(a, b)) == self.runs[run]
            for run, a, b in zip(runs, starts, ends)
        ]
        return block, runs[same], starts[same]


def _mark(df: DataFrame, text: str, index: PassageIndex, names: tuple[str, str, str]) -> DataFrame:
    """Fill in the word count and add one block's finds to the spans and items so far."""
    schema = df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, text):
            block, runs, starts = index.find(texts)
            spans, items = (batch.column(n).to_pylist() for n in names[1:])
            for d in np.unique(np.searchsorted(block.first, starts, side="right") - 1):
                first, last = block.first[d], block.first[d + 1]
                own = (starts >= first) & (starts < last)
                inside = np.zeros(last - first + 2, dtype=bool)
                for length in np.unique(index.lengths[runs[own]]):
                    at = starts[own & (index.lengths[runs] == length)] - first
                    inside[1:-1] |= covered(at, int(length), last - first)
                for span in spans[d]:
                    inside[span["start"] + 1 : span["end"] + 1] = True
                edges = np.flatnonzero(inside[1:] != inside[:-1])
                spans[d] = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                items[d] = sorted({*items[d], *(x for r in runs[own] for x in index.items[r])})
            made = {names[0]: block.n_words, names[1]: spans, names[2]: items}
            columns = [
                pa.array(made[f.name], type=f.type) if f.name in made else batch.column(f.name) for f in batch.schema
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_batches(df, run, schema)


def unused_names(df: DataFrame) -> tuple[str, str, str]:
    """Names for the results that no column of ``df`` has."""
    prefix = "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))
    return f"{prefix}n_words", f"{prefix}hit_spans", f"{prefix}hit_items"


def find_benchmark_passages(
    df: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    names: tuple[str, str, str] = ("n_words", "hit_spans", "hit_items"),
) -> DataFrame:
    """``df`` with its word count, the word spans that items cover, and those items' ids.

    All rows and columns stay; columns with the names of the results are replaced. Null
    texts have no words. Ids are given as sorted strings; an item without an id marks
    words, but isn't listed. Without items nothing is marked.
    """
    documents = df.select(column(text).alias("text"))
    made = dict(zip(names, (F.lit(0).cast("long"), F.array().cast(SPANS), F.array().cast("array<string>"))))
    marked = df.drop(*names).withColumns(made)
    marked = marked.to(T.StructType([T.StructField(f.name, f.dataType, True) for f in marked.schema.fields]))
    for number, block in enumerate(_blocks(items, item_id, item_text) if items.take(1) else [[("", [])]]):
        if number:
            marked = materialize(marked, "marked")  # so that one block is held at a time
        marked = _mark(marked, text, PassageIndex(block, window, documents), names)
    return marked
