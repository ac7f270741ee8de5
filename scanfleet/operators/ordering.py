"""Ordered output: newest-first order, row numbering and pages.

Numbering an unbounded ordered result must not funnel it through one task, as
a window with no partition key would. ``number_rows`` sorts with a range
partitioning (which splits even a single hot key across tasks), writes the
sorted rows once with their task number and position as columns, and then adds
to each row the number of rows held by earlier tasks. Only one small row per partition is aggregated and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfleet.session import materialize

# Newest first: latest created_at, ties broken by the larger id.
def newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").desc()]

MAX_PAGE_SIZE = 500
DEFAULT_LIST_LIMIT = 100
#: Pages further down are cut from rows numbered in parallel, as one task would hold all rows before them.
DEEP_OFFSET = 10_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which should be a total order)."""
    cols = df.columns
    ordered = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "numbered",
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_before", "_first")), "_part").withColumn(
        name, (F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(start)).cast("bigint")
    )
    return numbered.select(*cols, name)


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Row numbers for a result already bounded by a limit (at most a few hundred rows)."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint")).orderBy(name)


def check_page(limit: int | None, offset: int | None) -> None:
    if limit is not None and not (0 <= limit <= MAX_PAGE_SIZE):
        raise ValueError(f"limit must be between 0 and {MAX_PAGE_SIZE}, got {limit}")
    if offset is not None and offset < 0:
        raise ValueError(f"offset must be at least 0, got {offset}")


def page(df: DataFrame, order: Sequence[Column], limit: int | None, offset: int | None,
         name: str = "position") -> DataFrame:
    """Sort, skip ``offset`` rows, keep ``limit`` (None: all the rest); numbered from offset + 1.

    With a limit the page is a bounded top-k (TakeOrderedAndProject); without
    one the whole remainder is numbered in a distributed way.
    """
    check_page(limit, offset)
    skip = offset or 0
    if limit is None or skip > DEEP_OFFSET:
        numbered = number_rows(df, order, name).where(F.col(name) > F.lit(skip))
        return numbered if limit is None else numbered.where(F.col(name) <= F.lit(skip + limit))
    top = df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    return number_small(top, order, name, start=skip + 1)


def first_per_group(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group by ``order``.

    ``row_number() = 1`` plans as a partial WindowGroupLimit before the shuffle,
    so each map task sends at most one row per key and a hot key cannot
    overload the reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Exact 1-based rank of each row within its ``group`` following ``order`` (a total order).

    A window partitioned by the group would put a group holding a large share of
    all rows into one task. Instead the rows are range-sorted by (group, order),
    which splits a hot group across many tasks, and materialised once. Each
    (partition, group) piece then gets the number of the group's rows in earlier
    partitions -- a window over one small row per piece -- and each row adds its
    position inside its piece.
    """
    cols = df.columns
    ordered = materialize(
        df.orderBy(F.col(group).asc(), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "ranked",
    )
    pieces = ordered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = ordered.join(pieces.select("_part", group, "_before", "_first"), ["_part", group]).withColumn(
        name, (F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("bigint"))
    return ranked.select(*cols, name)
