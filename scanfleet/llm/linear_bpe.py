"""Byte-level BPE encoding in linear time, and decoding from one table.

Merging a text gives the only sequence of tokens in which every two neighbours are
compatible, that is, in which merging the two alone leaves them as they are. So nothing
is merged here. An Aho-Corasick automaton finds the longest token at every place; the
encoder takes it if it suits the token before, else tries its next shorter prefix, and
steps back where none is left. Places that lead nowhere are marked, so each is tried once.

The vocabulary is a tokenizer file in JSON, as the tokenizers library reads it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from scanfleet.llm.textblocks import column, text_steps

#: What byte-level vocabularies of this kind split texts by, before they merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers, and pairs of tokens whose compatibility it does.
MEMORY = 400_000
DECODE_STEP_IDS = 1 << 19
#: A private character, which is neither letter, number nor white space.
NO_CLASS = "\ue000"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable Latin-1 for itself, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


def _newer_letters(tokenizer: Tokenizer) -> str:
    """Characters that the pattern calls letters or numbers here, but the tokenizer's older Unicode doesn't."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    recent = [c for c in regex.findall(r"[\p{L}\p{N}\s]", every) if unicodedata.category(c) == "Cn"]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return "".join(c for c in recent if len(split(f"a{c}a1{c}1")) != len(regex.findall(SPLIT_PATTERN, f"a{c}a1{c}1")))


class LinearBpe:
    """A vocabulary whose tokens are numbered in the order of their merges, single bytes first."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            described = json.load(file)
        model, letters = described["model"], byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        names = [*letters, *("".join(m) for m in merges)]
        self.tokens = [token_bytes(name, letters) for name in names]
        self.numbers = {token: n for n, token in enumerate(self.tokens)}
        if len(self.numbers) != len(names):
            raise ValueError("a token of this vocabulary is formed by two merges")
        self.ids = np.array([model["vocab"][name] for name in names], dtype="<i4")
        parts = [tuple(self.numbers[token_bytes(half, letters)] for half in m) for m in merges]
        self.parts = [*((n, n) for n in range(256)), *parts]
        self.merged = {pair: 256 + n for n, pair in enumerate(parts)}
        self.sizes = list(map(len, self.tokens))
        self.suits = lru_cache(MEMORY)(self.compatible)
        self.piece_ids = lru_cache(MEMORY)(lambda piece: self.ids[self.encode_piece(piece.encode())].tobytes())

        # a token that its own bytes do not merge to is never used
        unused = {n for n, (a, b) in enumerate(self.parts) if n > 255 and not self.compatible(a, b, n)}
        self.numbers = {token: n for token, n in self.numbers.items() if n not in unused}
        self.shorter = [self._longest_prefix(token[:-1]) for token in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for token, n in self.numbers.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), n)
        self.automaton.make_automaton()

        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        names_of_special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._special = regex.compile(f"({names_of_special})") if self.special else None
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._newer = dict.fromkeys(map(ord, _newer_letters(Tokenizer.from_file(vocabulary))), NO_CLASS)
        self._may_be_newer = regex.compile(f"[{chr(min(self._newer, default=0x10FFFF))}-\U0010ffff]").search

        entries = {int(i): token for i, token in zip(self.ids, self.tokens)}
        entries |= {i: name.encode() for name, i in self.special.items()}
        table = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum(list(map(len, table)))))
        self.table = np.frombuffer(b"".join(table), dtype=np.uint8)

    def _longest_prefix(self, token: bytes) -> int:
        while token and token not in self.numbers:
            token = token[:-1]
        return self.numbers[token] if token else -1

    def compatible(self, left: int, right: int, before: int = 1 << 62) -> bool:
        """Whether merging two neighbours up to merge ``before`` leaves them as they are.

        The merges that made them are undone, the latest first. If the two tokens that
        touch then could be merged earlier than either was merged away, they would have been.
        """
        left_until = right_until = before
        while True:
            joined = self.merged.get((left, right))
            # of equal merges the one further left comes first
            if joined is not None and joined < left_until and joined <= right_until and joined != before:
                return False
            if max(left, right) < 256:
                return True
            if left > right:
                left_until, left = left, self.parts[left][1]
            else:
                right_until, right = right, self.parts[right][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if piece in self.numbers:
            return [self.numbers[piece]]
        size = len(piece)
        longest = [-1] * size
        for end, token in self.automaton.iter(piece[::-1].decode("latin-1")):
            start = size - 1 - end
            if longest[start] < 0 or self.sizes[token] > self.sizes[longest[start]]:
                longest[start] = token
        made: list[int] = []
        leads_nowhere = bytearray(size + 1)
        at, token = 0, longest[0]
        while at < size:
            while token >= 0 and (leads_nowhere[at + self.sizes[token]] or (made and not self.suits(made[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                made.append(token)
                at += self.sizes[token]
                token = longest[at] if at < size else -1
            else:
                leads_nowhere[at] = 1
                last = made.pop()
                at -= self.sizes[last]
                token = self.shorter[last]
        return made

    def split(self, text: str) -> list[str]:
        """The matches of the split pattern, as the vocabulary's library finds them."""
        if not self._may_be_newer(text):
            return self._pieces(text)
        ends = np.cumsum([len(piece) for piece in self._pieces(text.translate(self._newer))]).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; names of special tokens give their ids."""
        if self._special is None or not self._special.search(text):
            return b"".join(map(self.piece_ids, self.split(text)))
        parts = self._special.split(text)
        return b"".join(
            np.array(self.special[part], dtype="<i4").tobytes() if i % 2 else b"".join(map(self.piece_ids, self.split(part)))
            for i, part in enumerate(parts)
        )

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids laid end to end; bytes that form no character become U+FFFD."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        upto = np.concatenate(([0], np.cumsum(sizes)))
        found = self.table[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])].tobytes()
        cuts = upto[ends].tolist()
        return [found[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts)]


@lru_cache(maxsize=1)
def _load(vocabulary: str) -> LinearBpe:
    return LinearBpe(vocabulary)


def encode_texts(df: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``token_ids`` of every row; a null text has none, as an empty one.

    ``vocabulary`` is readable on every worker.
    """
    schema = T.StructType().add(doc_id, df.schema[doc_id].dataType).add("token_ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(vocabulary)
        for batch, texts in text_steps(batches, "text"):
            made = [bpe.encode(t.decode()) for t in texts]
            ends = np.cumsum([0, *(len(m) // 4 for m in made)])
            ids = pa.array(np.frombuffer(b"".join(made), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], schema.names)

    return df.select(column(doc_id).alias("id"), column(text).cast("string").alias("text")).mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``df`` with the text that every row's ids stand for, special tokens included; null ids give ''.

    All rows and columns stay; a column named ``decoded`` is replaced.
    """
    kept = [c for c in df.columns if c != decoded]
    schema = T.StructType([df.schema[c] for c in kept]).add(decoded, "string")
    place = kept.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(vocabulary)
        for batch in batches:
            sizes = np.diff(batch.column(place).offsets.to_numpy())
            steps = np.cumsum(sizes) // DECODE_STEP_IDS
            cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                lists = part.column(place)
                texts = bpe.decode(lists.flatten().to_numpy(), np.cumsum(sizes[a:b]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, type=pa.string())], schema.names)

    plain = df.select(*(column(c).alias(f"c{i}") for i, c in enumerate(kept)))  # names with dots can't enter
    return plain.mapInArrow(run, schema)
