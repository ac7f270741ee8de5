"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfleet.session import materialize


def smallest_root(root: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The roots of some members of a union-find forest, all at once."""
    found = root[members]
    while (above := root[found]).tobytes() != found.tobytes():
        found = above
    return found


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Link neighbours to the smallest of the neighbourhood instead.

    With ``smaller``, a node hands its smaller neighbours and itself to the smallest
    of them; without, its larger neighbours. ``a`` is above ``b`` in both results.
    """
    if smaller:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a")
        handed = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return handed.where("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct()
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every linked node.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Large-star and
    small-star steps alternate until the links no longer change; each pair of steps is
    written to the shared checkpoint folder, so a lost executor costs one step. A node
    with very many neighbours is spread by the join's skew handling, and minima are
    taken before rows move.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")  # each step reads its links more than once
    signature = None
    while True:
        links = materialize(_star(_star(links, smaller=False), smaller=True), "components")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == signature:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        signature = now
