"""Scan history: lookups, filters, pages, and the latest scan per image or tag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions.severity import count_column_for
from scanfleet.functions.text import strip_space
from scanfleet.operators.ordering import (
    DEFAULT_LIST_LIMIT,
    newest_first,
    first_per_group,
    page,
)


def newest_page(scans: DataFrame, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """Scans newest first, numbered: all of them, or one page.

    Only ids and times are sorted; the reports join the chosen rows by id.
    """
    places = page(scans.select("id", "created_at"), newest_first(), limit, offset).drop("created_at")
    return scans.join(places, "id").select(*scans.columns, "position")


def scans_by_tag(scans: DataFrame, tag: str, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """Every scan with exactly this tag, across images, newest first, numbered."""
    return newest_page(scans.where(F.col("image_tag") == F.lit(tag)), limit, offset)


def scans_by_image(scans: DataFrame, image: str, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """One image's history across tags, newest first, numbered. The argument is trimmed."""
    return newest_page(scans.where(F.col("image_name") == F.lit(strip_space(image))), limit, offset)


def scans_by_image_severity(scans: DataFrame, image: str, severity: str, limit: int | None = None,
                            offset: int | None = None) -> DataFrame:
    """One image's scans whose stored count for ``severity`` is above zero, newest first."""
    column = count_column_for(severity)
    hits = scans.where((F.col("image_name") == F.lit(strip_space(image))) & (F.col(column) > 0))
    return newest_page(hits, limit, offset)


def list_scans(scans: DataFrame, image: str | None = None, tag: str | None = None,
               limit: int | None = None, offset: int | None = None) -> DataFrame:
    """The global scan list with optional image and tag filters (both must hold).

    With no paging arguments the first 100 scans are returned; an offset alone
    returns everything after it.
    """
    df = scans
    if image is not None and strip_space(image):
        df = df.where(F.col("image_name") == F.lit(strip_space(image)))
    if tag is not None and tag != "":
        df = df.where(F.col("image_tag") == F.lit(tag))
    if limit is None and offset is None:
        limit = DEFAULT_LIST_LIMIT
    return newest_page(df, limit, offset).orderBy("position")


def paginate_scans(scans: DataFrame, limit: int | None, offset: int | None) -> DataFrame:
    """One page of all scans newest first; positions count from offset + 1."""
    return newest_page(scans, limit, offset).orderBy("position")


def scan_by_id(scans: DataFrame, scan_id: str) -> DataFrame:
    return scans.where(F.col("id") == F.lit(scan_id))


def newest_scan_id(scans: DataFrame) -> DataFrame:
    """One-row DataFrame with the id of the newest scan (bounded top-1)."""
    return scans.select("id", "created_at").orderBy(*newest_first()).limit(1).select("id")


def scan_by_newest_id(scans: DataFrame) -> DataFrame:
    """The scan whose id comes first newest first, found with a semi-join on that id."""
    return scans.join(newest_scan_id(scans), "id", "left_semi")


def scope_scans(scans: DataFrame, image: str | None = None, start: datetime | None = None,
                end: datetime | None = None) -> DataFrame:
    """The analytics scope: optional exact image and optional time range, both ends inclusive."""
    if start is not None and end is not None and start > end:
        raise ValueError("the start of the range is after its end")
    df = scans
    if image is not None and image != "":
        df = df.where(F.col("image_name") == F.lit(image))
    if start is not None:
        df = df.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("created_at") <= F.lit(end))
    return df


def latest_per_tag(scans: DataFrame) -> DataFrame:
    """The newest scan of every (image_name, image_tag): the fleet's current state."""
    return first_per_group(scans, ["image_name", "image_tag"], newest_first())


def latest_per_tag_narrow(scans: DataFrame) -> DataFrame:
    """``latest_per_tag`` for use of the reports: only ids and times are ranked, and reports stay where they are
    as long as the chosen ids can be broadcast."""
    chosen = latest_per_tag(scans.select("id", "image_name", "image_tag", "created_at")).select("id")
    return scans.join(chosen, "id", "left_semi")


def day_bucket(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def week_bucket(ts: Column) -> Column:
    """Start of the ISO week (Monday 00:00) in the session time zone (UTC)."""
    return F.date_trunc("week", ts)


BUCKETS = {"day": day_bucket, "week": week_bucket}


def bucket_unit(unit: str | None) -> str:
    """Trimmed, lowercased unit; 'day' by default; anything but day or week is an error."""
    u = "day" if unit is None or strip_space(unit) == "" else strip_space(unit).lower()
    if u not in BUCKETS:
        raise ValueError(f"unknown trend unit {unit!r}; expected 'day' or 'week'")
    return u


def latest_per_tag_bucket(scans: DataFrame, unit: str = "day") -> DataFrame:
    """The newest scan of every (image_name, image_tag, bucket), with the bucket column."""
    u = bucket_unit(unit)
    with_bucket = scans.withColumn("bucket", BUCKETS[u](F.col("created_at")))
    return first_per_group(with_bucket, ["image_name", "image_tag", "bucket"], newest_first())


def latest_scan_by_image(scans: DataFrame) -> DataFrame:
    """Each image's newest scan, whatever its tag."""
    return first_per_group(scans, ["image_name"], newest_first())
