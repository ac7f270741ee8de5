"""How the tokens of two tokenizers correspond, and how usual each correspondence is.

A text is encoded by both. Where a token of each ends at the same byte, both are cut, and
tokens between two cuts are linked. A pair of tokens counts once for each document that
links it.

The counts are kept by a minimal perfect hash of the distinct pairs: every pair has a place
in a dense vector, with no room between and nothing to search. Tasks first count their own
documents. The hash is built from the pairs they found, in ``BUCKETS`` independent parts by
first token; their counts then become vectors, which are summed in a tree. A second pass
aligns the documents again and looks their pairs up, checked against the hashed pairs. It
takes the table in blocks of at most ``TABLE_PAIRS`` pairs or one bucket, so what workers
hold stays bounded however many pairs a corpus has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from scanfleet.llm.linear_bpe import SPLIT_PATTERN, byte_letters, token_bytes
from scanfleet.llm.textblocks import column, mix, text_steps
from scanfleet.session import materialize

BUCKETS = 256
TABLE_PAIRS = 1 << 22
#: Partial results that one step of a tree combines.
FAN = 64
#: Distinct words whose alignment a worker remembers.
MEMORY = 600_000
#: Distinct pairs that a task counts before it hands them on.
TASK_PAIRS = 1 << 22

_SALT = 0xA0761D6478BD642F
#: From here on, libraries differ in which characters they know as letters.
_LATER_SCRIPTS = regex.compile("[\u0530-\U0010ffff]").search
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )").search
_WORD_END = re.compile(r"(?<=\S) (?!\Z)")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[heads], np.add.reduceat(counts, heads) if len(keys) else counts


# ------------------------------------------------------------ alignment

class Vocabulary:
    """The bytes of each token by id, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spells(self, ids: np.ndarray, owner: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words their tokens spell; ``data`` holds the words' bytes, ``owner`` each token's word."""
        same = np.bincount(owner, self.sizes[ids], len(sizes)) == sizes
        ids = ids[same[owner]]
        made = self.data[_ranges(self.starts[ids], self.sizes[ids])]
        at = _ranges((np.cumsum(sizes) - sizes)[same], sizes[same])
        wrong = np.repeat(np.flatnonzero(same), sizes[same])[made != data[at]]
        same[wrong] = False
        return same


class Aligner:
    """Alignments of words, remembered by word.

    Neither tokenizer joins what stands before a space to what follows it, so a text is
    aligned word by word. A word here is a space and all up to the next space that
    follows no white space and ends no text.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str, with_texts: bool = True):
        """``with_texts`` says whether alignments are written out; counting pairs needs no text."""
        self.with_texts = with_texts
        with open(byte_vocabulary, encoding="utf-8") as file:
            names = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        ranks = {token_bytes(name, letters): n for name, n in names.items() if all(c in letters for c in name)}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_file(byte_vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        spelled = {n: token for token, n in ranks.items()}
        self.first = Vocabulary([spelled.get(i, b"") for i in range(self.tokenizer.get_vocab_size())])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("this vocabulary has pieces that reach over a space")
        self.second = Vocabulary([
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ])
        self.forgotten = 0
        self.forget()

    def forget(self) -> None:
        self.forgotten += 1
        self.numbers: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.stats = np.zeros((0, 5), dtype=np.int64)
        self.pairs, self.weights = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.pair_ends = np.zeros(1, dtype=np.int64)

    def _first_ids(self, words: list[str]) -> list[list[int]]:
        """Token ids by the byte-level vocabulary. Its own library is asked where splits could differ."""
        later = [i for i, word in enumerate(words) if _LATER_SCRIPTS(word)]
        asked = self.tokenizer.encode_batch([words[i] for i in later], add_special_tokens=False) if later else []
        found = {i: encoding.ids for i, encoding in zip(later, asked)}
        return [found[i] if i in found else self.bytes.encode_ordinary(word) for i, word in enumerate(words)]

    def _learn(self, parts: list[str]) -> None:
        """Align new words and remember what the texts that have them need."""
        words = [" " + part for part in parts]
        encoded = [word.encode() for word in words]
        sizes = np.array(list(map(len, encoded)), dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        sides, good = [], np.ones(len(words), dtype=bool)
        for vocabulary, lists in (
            (self.first, self._first_ids(words)), (self.second, self.pieces.encode(parts, num_threads=1))
        ):
            owner = np.repeat(np.arange(len(words)), np.array(list(map(len, lists)), dtype=np.int64))
            ids = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=len(owner))
            good &= vocabulary.spells(ids, owner, data, sizes)
            sides.append((vocabulary, ids, owner))
        kept = [(v, ids[good[owner]]) for v, ids, owner in sides]
        ends = [np.cumsum(v.sizes[ids]) for v, ids in kept]
        cuts = np.intersect1d(*ends, assume_unique=True)
        word_of = np.flatnonzero(good)[np.searchsorted(np.cumsum(sizes[good]), cuts)]
        counts = [np.bincount(np.searchsorted(cuts, e), minlength=len(cuts)) for e in ends]
        (_, first), (_, second) = kept
        uptos = [np.concatenate(([0], np.cumsum(n))) for n in counts]

        # all links of a group: each first token with every second one
        usual = counts[0] * counts[1] <= TASK_PAIRS
        wide = np.repeat(np.where(usual, counts[1], 0), counts[0])
        others = second[_ranges(np.repeat(uptos[1][:-1], counts[0]), wide)]
        pairs = np.repeat(first, wide) * len(self.second.sizes) + others
        weights, owner = np.ones(len(pairs), dtype=np.int64), np.repeat(np.repeat(word_of, counts[0]), wide)
        for group in np.flatnonzero(~usual):  # very long: distinct tokens only, with how often each stands there
            (a, na), (b, nb) = (
                np.unique(ids[upto[group] : upto[group + 1]], return_counts=True)
                for ids, upto in zip((first, second), uptos)
            )
            pairs = np.append(pairs, (a[:, None] * len(self.second.sizes) + b).ravel())
            weights = np.append(weights, (na[:, None] * nb).ravel())
            owner = np.append(owner, np.full(len(a) * len(b), word_of[group]))
        order = np.argsort(owner, kind="stable")

        if self.with_texts:
            x, y = (list(map(str, ids.tolist())) for ids in (first, second))
            a, b = (upto.tolist() for upto in uptos)
            groups = [
                f"{x[i]}|{y[k]}" if j - i == n - k == 1 else f"{','.join(x[i:j])}|{','.join(y[k:n])}"
                for i, j, k, n in zip(a, a[1:], b, b[1:])
            ]
            bounds = np.searchsorted(word_of, np.arange(len(words) + 1)).tolist()
            self.texts += [";".join(groups[i:j]).encode() for i, j in zip(bounds, bounds[1:])]
        tokens = [np.bincount(word_of, n, len(words)) for n in (*counts, np.ones(len(cuts)), counts[0] * counts[1])]
        self.stats = np.concatenate((self.stats, np.stack((*tokens, ~good), axis=1).astype(np.int64)))
        new_ends = self.pair_ends[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))
        self.pair_ends = np.concatenate((self.pair_ends, new_ends))
        self.pairs = np.concatenate((self.pairs, pairs[order].astype(np.uint64)))
        self.weights = np.concatenate((self.weights, weights[order]))
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of some texts, and the text that each is in.

        A text that a tokenizer does not spell has no words, as an empty one.
        """
        if len(self.numbers) > MEMORY:
            self.forget()
        parts = []
        for text in map(bytes.decode, texts):
            between_words = text[:1] != " " != text[-1:] and not _SPACE_AFTER_SPACE(text)
            parts.append([] if not text else text.split(" ") if between_words else _WORD_END.split(text))
        if new := set(chain.from_iterable(parts)).difference(self.numbers):
            self._learn(list(new))
        sizes = np.array(list(map(len, parts)), dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, count=len(owner))
        whole = np.bincount(owner, self.stats[words, 4], len(texts)) == 0
        return words[whole[owner]], owner[whole[owner]]


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str, with_texts: bool) -> Aligner:
    return Aligner(byte_vocabulary, piece_model, with_texts)


# ------------------------------------------------------------ the hash of distinct pairs

def _slots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    salt = np.uint64(_SALT * (2 * level + 1) % 2**64)
    return (mix(keys ^ salt) % sizes.astype(np.uint64)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys: the words of each level, and their bits.

    Keys alone in their slot of a level are settled there; the others go on to the next.
    """
    sizes, bits, level = [], [], 0
    while len(keys):
        words = -(-3 * len(keys) // 128)
        slots = _slots(keys, level, np.array(64 * words))
        taken = np.bincount(slots, minlength=64 * words)
        sizes.append(words)
        bits.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
        keys, level = keys[taken[slots] > 1], level + 1
    return np.array(sizes, dtype="<i8"), np.concatenate(bits) if bits else np.zeros(0, dtype="<u8")


class PairHash:
    """The hashes of some buckets as one: a place for each of their pairs, from zero on."""

    def __init__(self, parts: list[tuple[int, np.ndarray, np.ndarray]]):
        levels = max((len(sizes) for _, sizes, _ in parts), default=0)
        self.sizes, self.starts = np.zeros((2, levels, BUCKETS), dtype=np.int64)
        at = 0
        for bucket, sizes, _ in parts:
            self.sizes[: len(sizes), bucket] = 64 * sizes
            self.starts[: len(sizes), bucket] = at + 64 * (np.cumsum(sizes) - sizes)
            at += 64 * int(sizes.sum())
        self.bits = np.concatenate([np.zeros(0, dtype="<u8"), *(bits for _, _, bits in parts)])
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def places(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The place of each key; -1, or any, for a key that was not hashed."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            left = left[sizes[buckets[left]] > 0]
            own = buckets[left]
            slots = starts[own] + _slots(keys[left], level, sizes[own])
            word, bit = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            settled = (word >> bit) & np.uint64(1) > 0
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[settled]] = (self.before[slots >> 6] + below)[settled]
            left = left[~settled]
        return found


def _arrays(table: pa.Table | pa.RecordBatch, name: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=kind) for value in table.column(name).to_pylist()]


def _union(table: pa.Table) -> pa.Table:
    pairs = np.unique(np.concatenate(_arrays(table, "pairs", "<u8")))
    return table.slice(0, 1).select(["bucket", "part"]).append_column("pairs", pa.array([pairs.tobytes()], pa.binary()))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for bucket, pairs in zip(batch.column("bucket").to_pylist(), _arrays(batch, "pairs", "<u8")):
            sizes, bits = build_hash(pairs)
            places = PairHash([(bucket, sizes, bits)]).places(pairs, np.full(len(pairs), bucket))
            ordered = np.empty_like(pairs)
            ordered[places] = pairs
            rows.append((bucket, sizes.tobytes(), bits.tobytes(), ordered.tobytes()))
        types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "sizes", "bits", "pairs"])


def _vector(table: pa.Table) -> pa.Table:
    """The summed counts of some tasks, each pair's at its place."""
    head = table.slice(0, 1)
    bucket = head.column("bucket")[0].as_py()
    hashed = PairHash([(bucket, _arrays(head, "sizes", "<i8")[0], _arrays(head, "bits", "<u8")[0])])
    total = np.zeros(int(np.bitwise_count(hashed.bits).sum()), dtype="<i8")
    for pairs, counts in zip(_arrays(table, "pairs", "<u8"), _arrays(table, "counts", "<i8")):
        total[hashed.places(pairs, np.full(len(pairs), bucket))] += counts
    return head.select(["bucket", "part"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))


def _sum_vectors(table: pa.Table) -> pa.Table:
    total = np.sum(_arrays(table, "counts", "<i8"), axis=0)
    return table.slice(0, 1).select(["bucket", "part"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))


def _tree(rows: DataFrame, tasks: int, combine, schema: str, first=None) -> DataFrame:
    """Combine the rows of each bucket, those of ``FAN`` tasks at a time, until one is left."""
    step = first or combine
    while True:
        parts = rows.withColumn("part", F.floor(F.col("part") / FAN).cast("int"))
        rows, tasks, step = parts.groupBy("bucket", "part").applyInArrow(step, schema), -(-tasks // FAN), combine
        if tasks <= 1:
            return rows


# ------------------------------------------------------------ the two passes

def pair_counts(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """In how many documents each pair of tokens is linked: ``BUCKETS`` rows at most.

    ``pairs`` and ``counts`` are vectors in the order of the hash that ``sizes`` and
    ``bits`` describe. A pair is the first token's id times the second vocabulary's size,
    plus the second token's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = _aligner(byte_vocabulary, piece_model, False), TaskContext.get().partitionId()
        n_second = np.uint64(len(aligner.second.sizes))
        total = np.zeros(0, dtype="<u8"), np.zeros(0, dtype="<i8")
        steps: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> Iterator[pa.RecordBatch]:
            buckets = (total[0] // n_second % np.uint64(BUCKETS)).astype(np.int64)
            order = np.argsort(buckets, kind="stable")
            cuts = np.searchsorted(buckets[order], np.arange(BUCKETS + 1))
            made = [
                (b, part, *(values[order[cuts[b] : cuts[b + 1]]].tobytes() for values in total))
                for b in np.flatnonzero(np.diff(cuts)).tolist()
            ]
            if made:
                types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                columns = [pa.array(c, type=t) for c, t in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "part", "pairs", "counts"])

        for batch, texts in text_steps(batches, "text"):
            words, owner = aligner.words(texts)
            sizes = np.diff(aligner.pair_ends)[words]
            pairs = aligner.pairs[_ranges(aligner.pair_ends[words], sizes)]
            once = np.unique(pairs * np.uint64(len(texts)) + np.repeat(owner, sizes).astype(np.uint64))
            once //= np.uint64(len(texts))
            steps.append(_sums(once, np.ones(len(once), dtype="<i8")))
            if sum(len(keys) for keys, _ in steps) > TASK_PAIRS:
                total = _sums(*map(np.concatenate, zip(total, *steps)))
                steps = []
                if len(total[0]) > TASK_PAIRS:
                    yield from rows()
                    total = np.zeros(0, dtype="<u8"), np.zeros(0, dtype="<i8")
        total = _sums(*map(np.concatenate, zip(total, *steps)))
        yield from rows()

    counted = materialize(documents.mapInArrow(run, "bucket int, part int, pairs binary, counts binary"), "task-pairs")
    tasks = (counted.agg(F.max("part")).first()[0] or 0) + 1
    distinct = _tree(counted.drop("counts"), tasks, _union, "bucket int, part int, pairs binary")
    hashes = materialize(distinct.mapInArrow(_hashed, "bucket int, sizes binary, bits binary, pairs binary"), "pair-hash")
    rows = counted.join(hashes.drop("pairs"), "bucket")
    totals = _tree(rows, tasks, _sum_vectors, "bucket int, part int, counts binary", first=_vector)
    return materialize(hashes.join(totals.drop("part"), "bucket"), "pair-table")


class PairTable:
    """The counts of some buckets' pairs, and which are the highest of their first token."""

    def __init__(self, rows: list, n_second: int):
        self.n_second = np.uint64(n_second)
        self.buckets = np.zeros(BUCKETS, dtype=bool)
        self.buckets[[row.bucket for row in rows]] = True
        read = np.frombuffer
        self.hash = PairHash([(row.bucket, read(row.sizes, "<i8"), read(row.bits, "<u8")) for row in rows])
        self.pairs = np.concatenate([np.zeros(0, "<u8"), *(read(row.pairs, "<u8") for row in rows)])
        self.counts = np.concatenate([np.zeros(0, "<i8"), *(read(row.counts, "<i8") for row in rows)])
        first = (self.pairs // self.n_second).astype(np.int64)
        highest = np.zeros(int(first.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(highest, first, self.counts)
        self.best = self.counts == highest[first]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is its first token's highest; 0 and false if not in here."""
        buckets = (pairs // self.n_second % np.uint64(BUCKETS)).astype(np.int64)
        own = np.flatnonzero(self.buckets[buckets])
        places = self.hash.places(pairs[own], buckets[own])
        same = places >= 0
        same[same] = self.pairs[places[same]] == pairs[own[same]]
        counts, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        counts[own[same]], best[own[same]] = self.counts[places[same]], self.best[places[same]]
        return counts, best


def _blocks(table: DataFrame) -> list[list[int]]:
    """Buckets by blocks of at most ``TABLE_PAIRS`` pairs, or one bucket."""
    blocks, size = [[]], 0
    for bucket, n in sorted(map(tuple, table.select("bucket", F.octet_length("pairs") / 8).collect())):
        if blocks[-1] and size + n > TABLE_PAIRS:
            blocks.append([])
            size = 0
        blocks[-1].append(bucket)
        size += n
    return blocks


STATS = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"]


def align_tokens(
    df: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The alignment of every row's text, and how usual its links are over all rows.

    Both tokenizers encode the text after one space. ``alignment`` lists the groups between
    common cuts, as ``first ids|second ids`` with commas, and a semicolon between groups.
    ``n_links`` counts links, ``count_sum`` sums the number of documents that have each
    link's pair, and ``n_best`` counts the links whose number is the highest that their
    first token has with any other. A text that is null, empty, or not spelled by the
    tokens of both has no tokens. Both files are readable on every worker.
    """
    documents = df.select(column(doc_id).alias("id"), column(text).cast("string").alias("text"))
    table = pair_counts(documents.select("text"), byte_vocabulary, piece_model)
    n_second = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    id_type = df.schema[doc_id].dataType
    rows = documents.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = _blocks(table)
    for number, block in enumerate(blocks):
        last = number == len(blocks) - 1
        held = table.where(F.col("bucket").isin(block)).collect() if block else []
        sent = df.sparkSession.sparkContext.broadcast(PairTable(held, n_second))
        if last:
            schema = T.StructType().add(doc_id, id_type)
            for name in STATS:
                schema = schema.add(name, "long")
            schema = schema.add("alignment", "string")
        else:
            schema = rows.schema

        def run(batches: Iterator[pa.RecordBatch], sent=sent, last=last, names=schema.names) -> Iterator[pa.RecordBatch]:
            aligner, counts = _aligner(byte_vocabulary, piece_model, last), sent.value
            known, forgotten = np.zeros((0, 2), dtype=np.int64), aligner.forgotten
            for batch, texts in text_steps(batches, "text"):
                words, owner = aligner.words(texts)
                if forgotten != aligner.forgotten:
                    known, forgotten = known[:0], aligner.forgotten
                at = aligner.pair_ends[len(known)]
                count, best = counts.look_up(aligner.pairs[at:])
                weighted = np.stack((best, count), axis=1) * aligner.weights[at:, None]
                upto = np.concatenate((np.zeros((1, 2), dtype=np.int64), np.cumsum(weighted, axis=0)))
                known = np.concatenate((known, np.diff(upto[aligner.pair_ends[len(known) :] - at], axis=0)))

                def per_text(values: np.ndarray) -> np.ndarray:
                    total = np.concatenate(([0], np.cumsum(values)))
                    return np.diff(total[np.searchsorted(owner, np.arange(len(texts) + 1))])

                sums = [pa.array(per_text(known[words, i]) + batch.column(2 + i).to_numpy()) for i in (0, 1)]
                if not last:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sums], names)
                    continue
                stats = [pa.array(per_text(aligner.stats[words, i])) for i in range(4)]
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
                found = list(map(aligner.texts.__getitem__, words.tolist()))
                lines = pa.array([b";".join(found[a:b]).decode() for a, b in zip(cuts, cuts[1:])], type=pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *stats, *sums, lines], names)

        rows = rows.mapInArrow(run, schema)
        if not last:
            rows = materialize(rows, "aligned")  # so that one block is held at a time
    return rows
