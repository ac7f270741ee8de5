"""Distributed numbering and ranking agree with single-task windows, including hot groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from scanfleet.operators.ordering import number_rows, page, rank_in_groups


def _data(spark):
    # One hot group with most rows, several small ones, and ties on the first sort key.
    hot = [("hot", i % 7, f"id{i:05d}") for i in range(3000)]
    small = [(f"g{i % 13}", i % 3, f"s{i:05d}") for i in range(400)]
    return spark.createDataFrame(hot + small, "grp string, t int, id string").repartition(11)


def test_rank_in_groups_matches_window(spark):
    df = _data(spark)
    order = [F.col("t").desc(), F.col("id").desc()]
    got = {r.id: r.rank for r in rank_in_groups(df, "grp", order).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_number_rows_matches_window(spark):
    df = _data(spark)
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.position for r in number_rows(df, order).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_page_limits_and_offsets(spark):
    df = _data(spark)
    order = [F.col("id").asc()]
    ids = sorted(r.id for r in df.collect())
    assert [r.id for r in page(df, order, 5, 10).collect()] == ids[10:15]
    assert [r.position for r in page(df, order, 5, 10).collect()] == list(range(11, 16))
    assert page(df, order, 0, None).count() == 0
    assert page(df, order, None, 3395).count() == 5
    import pytest
    with pytest.raises(ValueError):
        page(df, order, 501, 0)
    with pytest.raises(ValueError):
        page(df, order, 10, -1)
