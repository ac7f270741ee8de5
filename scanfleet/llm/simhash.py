"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its shingle hashes have it.
Fingerprints within three bits are linked. Of two halves of 32 bits, one then differs
by one bit at most, so fingerprints are indexed by each half as it is and by each half
with one bit left out. Equal keys bring candidates together and their distance is
verified; links then grow into components.

A half that a great many fingerprints share is no cross join: each key yields fewer
links than members, enough to connect all that belong together (see ``forest``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.components import connected_components, smallest_root
from scanfleet.llm.textblocks import column, text_steps
from scanfleet.session import materialize

SEED = 42
MAX_DISTANCE = 3
#: Members of one key that are compared directly; more are looked up by flipped bits.
DIRECT = 32_768


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words, 0) + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(last)),
        dtype="<u8",
        count=last,
    )
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """``df`` with the ``fingerprint`` (long) of every text in its place; a null text counts as empty."""
    others = [f for f in df.schema if f.name != text]
    schema = T.StructType([*others, T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, text):
            made = pa.array([fingerprint(t, shingle_words) for t in texts], type=pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), made], schema.names)

    return df.mapInArrow(run, schema)


def _flips(distance: int, free: np.uint64) -> np.ndarray:
    """All values with exactly ``distance`` of the ``free`` bits set, by flipping one more bit each time."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    one = one[(one & free) > 0]
    found = np.zeros(1, dtype=np.uint64)
    for _ in range(distance):
        found = np.unique((found[:, None] ^ one).ravel())
        found = found[np.bitwise_count(found) > 0]
    return found[np.bitwise_count(found) == distance]


def forest(values: np.ndarray) -> list[tuple[int, int]]:
    """Links within ``MAX_DISTANCE`` bits that connect all values which such links connect.

    There are fewer links than values. Up to ``DIRECT`` values are compared directly.
    Among more, neighbours are looked up by flipping bits that not all values share,
    nearest first, and only for values outside the largest component so far: any link
    still missing has such an end. The work so grows in proportion to the members of a
    key, not their pairs.
    """
    values = np.unique(values)
    n = len(values)
    root = np.arange(n)
    links = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def link(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((int(values[i]), int(values[j])))

    if n <= DIRECT:
        for i in range(n - 1):
            near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= MAX_DISTANCE)
            for j in near[smallest_root(root, near + i + 1) != find(i)] if len(near) else ():
                link(i, int(j) + i + 1)
        return links
    free = np.bitwise_or.reduce(values ^ values[0])
    for distance in range(1, MAX_DISTANCE + 1):
        roots = smallest_root(root, np.arange(n))
        outside = np.flatnonzero(roots != np.bincount(roots).argmax())
        for flip in _flips(distance, free):
            other = values[outside] ^ flip
            at = np.minimum(np.searchsorted(values, other), n - 1)
            for i, j in zip(outside[values[at] == other], at[values[at] == other], strict=True):
                link(int(i), int(j))
    return links


def links_of(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``MAX_DISTANCE`` bits."""
    value = F.col("fingerprint")
    keys = []
    for half in (0, 1):
        own = F.shiftrightunsigned(value, 32) if half else value.bitwiseAND(F.lit(0xFFFFFFFF))
        for left_out in (0, *(1 << bit for bit in range(32))):
            kind = half * 33 + left_out.bit_length()
            keys.append(own.bitwiseAND(F.lit(0xFFFFFFFF ^ left_out)).bitwiseOR(F.lit(kind << 32)))
    # few bytes each, but many keys: spread over all tasks before they are multiplied
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        distinct.repartition(tasks)
        .select(value, F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            found = [x for a, b in zip(ends[:-1], ends[1:], strict=True) for x in forest(flat[a:b])]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def component_roots(distinct: DataFrame) -> DataFrame:
    """``distinct``, one row per fingerprint, with the ``root`` of the component each is in."""
    components = connected_components(links_of(distinct.select("fingerprint")))
    found = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return found.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links reach from the document, itself
    included. Equal fingerprints are linked, those of texts without words as well. A
    null id keeps its row; it is no component's id unless nothing else is there.
    """
    rows = df.select(column(doc_id).alias("id"), column(text).alias("text"))
    documents = materialize(fingerprints(rows, "text", shingle_words), "fingerprints")
    roots = component_roots(documents.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = roots.join(named, "root").select("fingerprint", "component_id")
    return documents.join(by_fingerprint, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def keep_first(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts that share an id, or have none,
    are judged each by itself. Null ids come last, and of equal rows one stays.
    """
    identity = {"id": column(doc_id), "digest": F.md5(F.coalesce(column(text), F.lit("")))}
    rows = df.select(*(c.alias(name) for name, c in identity.items()), column(text).alias("text"))
    documents = materialize(fingerprints(rows, "text", shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest"))
    roots = component_roots(documents.groupBy("fingerprint").agg(first.alias("first")))
    firsts = roots.groupBy("root").agg(F.min("first").alias("first")).select("first.id", "first.digest")
    row = F.struct(*map(column, df.columns)).alias("row")  # no name clashes in there
    kept = df.select(row, *(c.alias(name) for name, c in identity.items())).alias("d").join(
        firsts.alias("f"), F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.digest") == F.col("f.digest")), "left_semi"
    )
    return kept.dropDuplicates(["id", "digest"]).select("row.*")
