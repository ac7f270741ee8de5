"""Secrets in texts, told from harmless look-alikes by a random forest.

Every run of key-like characters is a candidate. A forest then judges its length, how
its characters follow each other, how much of it is made of dictionary words, the words
of the file's path and those next to it. The forest learns from labelled findings, such
as those that people reviewed after an earlier scan.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.textblocks import text_steps
from scanfleet.session import materialize

#: The forest is fitted to so many labelled findings at most.
MAX_LABELLED = 20_000
#: How many characters before and after a candidate are searched for neighbouring words.
NEIGHBOURHOOD = 40
PATH_SLOTS, WORD_SLOTS = 8, 24

#: Signs of equality only end a value, so the name in ``NAME=value`` is a neighbour of the value.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_WORD = re.compile(r"[^\W\d_]{2,}")
_CLASSES = str.maketrans(
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 5
)


class Dictionary:
    """Words of a vocabulary file, and how often one letter follows another in them."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            tokens = [base64.b64decode(line.split()[0]).strip() for line in lines]
        words = {t.decode().lower() for t in tokens if len(t) >= 4 and t.isalpha()}
        pairs = Counter(word[i : i + 2] for word in words for i in range(len(word) - 1))
        total = sum(pairs.values())
        self.words, self.rarest = words, math.log(total + 1)
        self.rarity = {pair: math.log(total / n) for pair, n in pairs.items()}

    def coverage(self, text: str) -> float:
        """The share of characters in dictionary words, the longest word first."""
        text, i, inside = text.lower(), 0, 0
        while i < len(text):
            length = next((n for n in range(min(14, len(text) - i), 3, -1) if text[i : i + n] in self.words), 0)
            inside += length
            i += length or 1
        return inside / max(len(text), 1)

    def surprise(self, text: str) -> float:
        """How unlikely each character is to follow the one before, on average."""
        pairs = [text[i : i + 2].lower() for i in range(len(text) - 1)]
        return sum(self.rarity.get(pair, self.rarest) for pair in pairs) / max(len(pairs), 1)


@lru_cache(maxsize=1)
def _dictionary(rank_file: str) -> Dictionary:
    return Dictionary(rank_file)


def features(dictionary: Dictionary, candidate: str, path: str, before: str, after: str) -> list[float]:
    kinds = candidate.translate(_CLASSES)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    slots = [0.0] * (PATH_SLOTS + WORD_SLOTS)
    for word in _WORD.findall(path.lower()):
        slots[zlib.crc32(word.encode()) % PATH_SLOTS] = 1.0
    for word in (*_WORD.findall(before.lower())[-2:], *_WORD.findall(after.lower())[:1]):
        slots[PATH_SLOTS + zlib.crc32(word.encode()) % WORD_SLOTS] = 1.0
    shape = [len(candidate), changes / len(candidate), kinds.count("0") / len(candidate)]
    return [*map(float, shape), dictionary.surprise(candidate), dictionary.coverage(candidate), *slots]


def find_candidates(df: DataFrame, rank_file: str, doc_id: str, path: str, text: str) -> DataFrame:
    """Every candidate of every text: its document, place (code points), value and features.

    A candidate has a letter. Random keys can lack digits, so long words are candidates as
    well, which the labelled findings should have some of. A null text has none; a null path has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = _dictionary(rank_file)
        for batch, texts in text_steps(batches, "text"):
            owners, starts, values, vectors = [], [], [], []
            for i, (raw, where) in enumerate(zip(texts, batch.column("path").to_pylist())):
                own = raw.decode()
                for found in _CANDIDATE.finditer(own):
                    value, a, b = found[0], *found.span()
                    if not any(map(str.isalpha, value)):
                        continue
                    near = own[max(a - NEIGHBOURHOOD, 0) : a], own[b : b + NEIGHBOURHOOD]
                    owners.append(i)
                    starts.append(a)
                    values.append(value)
                    vectors.append(features(dictionary, value, where or "", *near))
            columns = [batch.column("id").take(pa.array(owners, pa.int64())), pa.array(starts, pa.int64())]
            columns += [pa.array(values, pa.string()), pa.array(vectors, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, "start", "value", "features"])

    schema = T.StructType().add(doc_id, df.schema[doc_id].dataType).add("start", "long")
    schema = schema.add("value", "string").add("features", T.ArrayType(T.DoubleType()))
    rows = df.select(F.col(doc_id).alias("id"), F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
    return rows.mapInArrow(run, schema)


def train(labelled: DataFrame, rank_file: str, seed: int = 7) -> RandomForestClassificationModel:
    """Fit a forest to findings with the columns ``value``, ``path``, ``before``, ``after``, ``is_secret``.

    Of more than ``MAX_LABELLED`` findings, those with the smallest hashes are used.
    Findings without a value or a label are left out.
    """
    columns = ["value", "path", "before", "after", F.col("is_secret").cast("int").alias("is_secret")]
    used = labelled.dropna(subset=["value", "is_secret"]).where("value <> ''").fillna("", ["path", "before", "after"])
    used = materialize(used.select(*columns, F.xxhash64("value", "path", "before", "after").alias("place")), "labelled")
    # thinned by hash to about twice what is used, so that no task is sent that many rows by every other
    share = min(1.0, 2 * MAX_LABELLED / max(used.count(), 1))
    if share < 1:
        used = used.where(F.col("place") < int((2 * share - 1) * 2**63))
    used = used.orderBy("place", "value").limit(MAX_LABELLED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = _dictionary(rank_file)
        for batch in batches:
            rows = [features(dictionary, r["value"], r["path"], r["before"], r["after"]) for r in batch.to_pylist()]
            made = [pa.array(rows, pa.list_(pa.float64())), batch.column("is_secret").cast(pa.float64())]
            yield pa.RecordBatch.from_arrays(made, ["features", "label"])

    # written once, as fitting reads the rows several times
    rows = materialize(used.drop("place").mapInArrow(run, "features array<double>, label double"), "labelled-findings")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
    return forest.fit(rows.select(array_to_vector("features").alias("features"), "label"))


def find_secrets(
    df: DataFrame,
    model: RandomForestClassificationModel,
    rank_file: str,
    doc_id: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """All candidates with the forest's ``probability`` that each is a secret."""
    found = find_candidates(df, rank_file, doc_id, path, text)
    judged = model.transform(found.withColumn("features", array_to_vector("features")))
    return judged.select(doc_id, "start", "value", F.element_at(vector_to_array("probability"), 2).alias("probability"))
