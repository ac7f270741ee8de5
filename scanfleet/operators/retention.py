"""Retention: which stored scans a policy deletes, and the links that go with them.

Every policy ranks an image's scans newest first across all its tags
(``rank_in_image``), then marks scans as deleted:

* by age: strictly older than ``now - age`` (a scan exactly at the cutoff stays),
  even an image's only scan;
* by count: outside the newest ``keep`` of its image name;
* by both: only scans that are too old *and* outside the newest ``keep``.

A policy is active only when its parameter is above zero.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfleet.operators.ordering import newest_first, rank_in_groups

POLICY_AGE = "age"
POLICY_COUNT = "count"
POLICY_AGE_AND_COUNT = "age_and_count"
POLICY_NONE = "none"


def choose_policy(age: timedelta | None, keep: int | None) -> str:
    age_on = age is not None and age > timedelta(0)
    keep_on = keep is not None and keep > 0
    if age_on and keep_on:
        return POLICY_AGE_AND_COUNT
    if age_on:
        return POLICY_AGE
    if keep_on:
        return POLICY_COUNT
    return POLICY_NONE


def rank_in_image(scans: DataFrame) -> DataFrame:
    """id, image_name, image_tag, created_at and the scan's 1-based rank within its image.

    Only the four narrow columns are ranked; the stored report never enters the
    sort. The ranking splits an image with a large share of all scans across
    tasks (see ``rank_in_groups``).
    """
    narrow = scans.select("id", "image_name", "image_tag", "created_at")
    return rank_in_groups(narrow, "image_name", newest_first(), "rank_in_image")


def mark_expired(scans: DataFrame, now: datetime, age: timedelta | None, keep: int | None,
                 policy: str | None = None) -> DataFrame:
    """One row per scan with ``rank_in_image`` and ``deleted`` under the chosen policy."""
    policy = policy or choose_policy(age, keep)
    ranked = rank_in_image(scans)
    too_old = F.col("created_at") < F.lit(now - age) if age is not None else F.lit(False)
    beyond = F.col("rank_in_image") > F.lit(keep) if keep is not None else F.lit(False)
    deleted = {
        POLICY_AGE: too_old,
        POLICY_COUNT: beyond,
        POLICY_AGE_AND_COUNT: too_old & beyond,
        POLICY_NONE: F.lit(False),
    }[policy]
    return ranked.withColumn("deleted", deleted)


def expire_by_age(scans: DataFrame, now: datetime, age: timedelta) -> DataFrame:
    return mark_expired(scans, now, age, None, POLICY_AGE)


def expire_by_count(scans: DataFrame, keep: int) -> DataFrame:
    return mark_expired(scans, datetime(1970, 1, 1), None, keep, POLICY_COUNT)


def expire_by_age_and_count(scans: DataFrame, now: datetime, age: timedelta, keep: int) -> DataFrame:
    return mark_expired(scans, now, age, keep, POLICY_AGE_AND_COUNT)


def cascade_delete_links(links: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Links whose scan is not deleted; links of scans absent from the store are kept."""
    gone = deleted_ids.select(F.col("id").alias("scan_id"))
    return links.join(gone, "scan_id", "left_anti")


def orphan_links(scans: DataFrame, links: DataFrame) -> DataFrame:
    """Links whose scan_id matches no stored scan."""
    return links.join(scans.select(F.col("id").alias("scan_id")), "scan_id", "left_anti")


def expiry_days(scans: DataFrame, reported: DataFrame, start: date, end: date, age: timedelta, keep: int) -> DataFrame:
    """The scans that daily passes from ``start`` to ``end`` delete, each with its ``day``.

    A pass at the midnight that ends a day deletes scans that are too old *and* outside the
    newest ``keep`` of their image. ``scans`` are those before ``start``, with a ``_key``;
    ``reported`` has ``_key``, ``image_name`` and ``first_day`` of every scan, known or new,
    that reports set in these days.

    No day needs the result of the one before. The days span at most ``age``, so a scan that is
    too old is older than all of them, and every scan reported meanwhile is newer. Scans beyond
    the newest ``keep`` therefore go once they are too old. Each of the newest goes once enough
    other scans were reported to push it out, which the first ``keep + 1`` of an image decide.
    A scan that is reported again before it would go, or on that day, stays.
    """
    if (end - start).days + 1 > age / timedelta(days=1) or keep < 1:
        raise ValueError("the days must span the retention age at most, and at least one scan be kept")
    by_image = Window.partitionBy("image_name")
    newest_order = [F.col("created_at").desc(), F.col("last_report_id").desc_nulls_last(), F.col("id").desc()]
    newest = scans.select("image_name", "_key", F.row_number().over(by_image.orderBy(*newest_order)).alias("rank")) \
        .where(F.col("rank") <= keep)
    earliest = reported.withColumn("n", F.row_number().over(by_image.orderBy("first_day", "_key"))) \
        .where(F.col("n") <= keep + 1) \
        .join(newest.select("_key", F.col("rank").alias("other_rank")), "_key", "left") \
        .select("image_name", "first_day", "other_rank")
    # at most keep * (keep + 1) pairs an image
    passing = newest.join(earliest, "image_name").where(F.col("other_rank").isNull() | (F.col("other_rank") > F.col("rank")))
    pushed_out = passing.groupBy("_key", "rank").agg(F.array_sort(F.collect_list("first_day")).alias("days")) \
        .select("_key", F.get("days", F.lit(keep) - F.col("rank")).alias("pushed_out"))
    ranked = newest.join(pushed_out, "_key", "left")

    too_old = F.greatest(F.to_date(F.col("created_at") + F.lit(age)), F.lit(start))
    day = F.when(F.col("rank").isNull(), too_old) \
        .when(F.col("pushed_out").isNotNull(), F.greatest(too_old, F.col("pushed_out")))
    return scans.select("id", "_key", "created_at") \
        .join(ranked.select("_key", "rank", "pushed_out"), "_key", "left") \
        .join(reported.select("_key", "first_day"), "_key", "left") \
        .withColumn("day", day) \
        .where((F.col("day") <= F.lit(end)) & (F.col("first_day").isNull() | (F.col("day") < F.col("first_day")))) \
        .select("id", "day")
