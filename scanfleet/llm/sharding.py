"""Shards of a corpus that are balanced in bytes, tokens and rows at once.

Copies of a text form a group that stays together. The groups are packed like vectors
into bins: the largest first, each into the shard where the dot product of its size and
the shard's free capacity is highest. Only a bounded number of items is packed, whatever
the size of the corpus: groups under a small share of a shard travel in bundles chosen
by hash, and a group too large for even shards is split into pieces. What counts is the
greatest of a group's shares, so many rows without text are a large group as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfleet.session import materialize

#: Bundles of small groups; fewer groups than this are larger in bytes, in tokens or in rows.
BUNDLES = 4096
#: A group over this share of a shard is split into pieces of about that size.
LARGEST_SHARE = 1 / 16
SLOTS_PER_TASK = 500_000
#: What bytes, tokens and rows count for when a shard is chosen. Bytes come first, as
#: shards should be even in size on disk; the others decide between shards that are.
WEIGHTS = np.array([1, 0.03, 0.03])


def choose_shards(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has a row of bytes, tokens and rows for each."""
    capacity = np.maximum(items.sum(axis=0), 1) / shards
    needs = items / capacity
    wanted = needs * WEIGHTS
    free = np.ones((shards, len(WEIGHTS)))
    chosen = np.zeros(len(items), dtype=np.int64)
    for i in np.lexsort((np.arange(len(items)), -wanted.sum(axis=1))):
        chosen[i] = best = int(np.argmax(free @ wanted[i]))
        free[best] -= needs[i]
    return chosen


def assign_shards(df: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one. Slots number a shard's rows from zero
    without gaps. A null text counts as empty; null ids and repeated rows are rows like
    any other.
    """
    spark = df.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(
        F.col(doc_id),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.regexp_count(body, F.lit(r"[^ \t-\r]+")).cast("long").alias("tokens"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(body.cast("binary"))).alias("copies_of"),
    )
    rows = materialize(rows.withColumn("piece_key", F.xxhash64(doc_id, F.monotonically_increasing_id())), "sizes")
    measures = (F.sum("size"), F.sum("tokens"), F.count("*"))
    totals = [max(total or 0, 1) for total in rows.agg(*measures).first()]
    share = F.greatest(*(measure / total for measure, total in zip(measures, totals)))
    groups = rows.groupBy("copies_of").agg(share.alias("share"))
    large = groups.where(F.col("share") > 1 / BUNDLES)  # fewer than BUNDLES rows for each measure
    pieces = F.ceil(F.col("share") * (shards / LARGEST_SHARE))
    bundle = F.pmod(F.xxhash64("copies_of"), F.lit(BUNDLES)).cast("string")
    piece = F.concat_ws("/", F.hex("copies_of"), F.pmod("piece_key", pieces))
    placed = rows.join(F.broadcast(large), "copies_of", "left").withColumn(
        "item", F.when(F.col("share").isNull(), bundle).otherwise(piece)
    )
    sizes = placed.groupBy("item").agg(*measures).orderBy("item").collect()
    chosen = choose_shards(np.array([tuple(r)[1:] for r in sizes], dtype=float).reshape(-1, len(WEIGHTS)), shards)
    homes = spark.createDataFrame([(r[0], int(s)) for r, s in zip(sizes, chosen)], "item string, shard int")
    tasks = totals[2] // (SLOTS_PER_TASK * shards) + 1
    placed = placed.join(F.broadcast(homes), "item").withColumn("part", F.pmod("piece_key", F.lit(tasks)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    offsets = counts.select("shard", "part", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(doc_id, "piece_key")) - 1
    return (
        placed.withColumn("own", own)
        .join(offsets, ["shard", "part"])
        .select(doc_id, "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot"))
    )
