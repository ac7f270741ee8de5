"""Fleet analytics over the current scans.

"Current" means the newest scan of each (image_name, image_tag) among the
scans in scope: image and time filters apply *before* the latest scan is
chosen, severity, CVE and fix filters *after* it.

Joins of links to the catalog rely on adaptive execution: the catalog side
is broadcast when its measured size is under the broadcast threshold and is
otherwise joined by sort-merge with skewed partitions split. Where a result
only needs aggregates, links are pre-aggregated per (catalog id, severity,
image) before that join, so a catalog entry carried by a large share of all
links reaches the join as one row per image instead of one per link.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfleet.functions.severity import COUNT_COLUMNS, SEVERITIES, TOTAL_COLUMNS, severity_rank
from scanfleet.operators.ordering import number_rows, number_small
from scanfleet.operators.scans import latest_per_tag, latest_per_tag_bucket, scope_scans

DEFAULT_TOP_LIMIT = 10
MAX_TOP_LIMIT = 100


def current_scans(scans: DataFrame, image: str | None = None, start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    """Latest scan per (image, tag) within the scope."""
    return latest_per_tag(scope_scans(scans, image, start, end))


# ---------------------------------------------------------------- totals

def _severity_sums(df: DataFrame) -> list[Column]:
    return [
        F.coalesce(F.sum(F.col(COUNT_COLUMNS[s]).cast("bigint")), F.lit(0)).cast("bigint").alias(TOTAL_COLUMNS[s])
        for s in SEVERITIES
    ]


def vulnerability_totals(current: DataFrame) -> DataFrame:
    """One row: number of current (image, tag) pairs, total findings and five severity sums."""
    sums = current.agg(F.count(F.lit(1)).cast("bigint").alias("total_scans"), *_severity_sums(current))
    total = sum((F.col(TOTAL_COLUMNS[s]) for s in SEVERITIES), F.lit(0)).cast("bigint")
    return sums.select("total_scans", total.alias("total_vulnerabilities"), *[TOTAL_COLUMNS[s] for s in SEVERITIES])


def _breakdown_array(totals: DataFrame) -> Column:
    """ARRAY<STRUCT<severity, count>> of the nonzero totals in CRITICAL..UNKNOWN order."""
    items = F.array(*[
        F.struct(F.lit(s).alias("severity"), F.col(TOTAL_COLUMNS[s]).alias("count")) for s in SEVERITIES
    ])
    return F.filter(items, lambda x: x["count"] > 0)


def severity_breakdown(totals: DataFrame) -> DataFrame:
    """Totals in long form, zeros dropped, positions 1.. in severity order."""
    exploded = totals.select(F.posexplode(_breakdown_array(totals)).alias("pos", "item"))
    return exploded.select(
        F.col("item.severity").alias("severity"),
        F.col("item.count").alias("count"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )


# ---------------------------------------------------------------- top CVEs

def top_limit(limit: int | None) -> int:
    """10 when missing, invalid or not positive; at most 100."""
    try:
        n = int(limit) if limit is not None else DEFAULT_TOP_LIMIT
    except (TypeError, ValueError):
        n = DEFAULT_TOP_LIMIT
    if n <= 0:
        n = DEFAULT_TOP_LIMIT
    return min(n, MAX_TOP_LIMIT)


def current_links(current: DataFrame, links: DataFrame) -> DataFrame:
    """Links of the current scans, with the scan's image and tag."""
    cur = current.select(F.col("id").alias("scan_id"), "image_name", "image_tag", "created_at")
    return links.join(cur, "scan_id")


def cve_image_groups(current: DataFrame, links: DataFrame, catalog: DataFrame,
                     severity: str | None = None) -> DataFrame:
    """One row per (cve_id, severity, image_name) among current links, with the
    largest title and whether any link has a fix."""
    lk = current_links(current, links)
    if severity:  # none and empty: all
        lk = lk.where(F.col("severity") == F.lit(severity.upper()))
    per_vuln = lk.groupBy("vulnerability_id", "severity", "image_name").agg(
        F.max("title").alias("title"), F.max(F.col("fixed_version") != "").alias("fixable")
    )
    named = per_vuln.join(catalog.select(F.col("id").alias("vulnerability_id"), "cve_id"), "vulnerability_id")
    return named.groupBy("cve_id", "severity", "image_name").agg(
        F.max("title").alias("title"), F.max("fixable").alias("fixable")
    )


def top_cve_order() -> list[Column]:
    return [F.col("image_count").desc(), F.col("cve_id").asc(), F.col("severity").asc()]


def top_cves(scans: DataFrame, links: DataFrame, catalog: DataFrame, image: str | None = None,
             severity: str | None = None, limit: int | None = DEFAULT_TOP_LIMIT,
             start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """The CVEs present in the most images right now, per (cve_id, severity).

    image_count counts distinct image names (two tags of one image count once),
    title is the largest title, fixable is whether any link has a fix.
    """
    n = top_limit(limit)
    current = current_scans(scans, image, start, end)
    groups = cve_image_groups(current, links, catalog, severity)
    ranked = groups.groupBy("cve_id", "severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("image_count"),
        F.max("title").alias("title"),
        F.max("fixable").alias("fixable"),
    )
    top = ranked.orderBy(*top_cve_order()).limit(n)
    out = number_small(top, top_cve_order())
    return out.select("cve_id", "severity", "title", "image_count", "fixable",
                      F.col("position").cast("int").alias("position"))


def approx_top_cves(scans: DataFrame, links: DataFrame, catalog: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Every current (cve_id, severity) with an estimated count of distinct images.

    Images are folded into mergeable HLL sketches per (catalog id, severity)
    before the catalog join and merged per (cve_id, severity) after it, so no
    shuffle carries one row per (CVE, image). Small groups are counted exactly
    by the sketch; lg_config_k=14 gives about 0.8% relative error.
    """
    lk = current_links(latest_per_tag(scans), links)
    per_vuln = lk.groupBy("vulnerability_id", "severity").agg(
        F.hll_sketch_agg("image_name", lg_config_k).alias("images"),
        F.max("title").alias("title"),
        F.max(F.col("fixed_version") != "").alias("fixable"),
    )
    named = per_vuln.join(catalog.select(F.col("id").alias("vulnerability_id"), "cve_id"), "vulnerability_id")
    merged = named.groupBy("cve_id", "severity").agg(
        F.hll_union_agg("images", True).alias("images"),
        F.max("title").alias("title"),
        F.max("fixable").alias("fixable"),
    )
    return merged.select(
        "cve_id", "severity", "title",
        F.hll_sketch_estimate("images").cast("double").alias("approx_image_count"),
        "fixable",
    )


# ---------------------------------------------------------------- summary

def vulnerability_summary(scans: DataFrame, links: DataFrame, catalog: DataFrame, image: str | None = None,
                          start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """One nested row: totals, the severity breakdown and the top 10 CVEs of one scope."""
    current = current_scans(scans, image, start, end)
    totals = vulnerability_totals(current)
    head = totals.select("total_scans", "total_vulnerabilities",
                         _breakdown_array(totals).alias("severity_counts"), F.lit(1).alias("_k"))
    top = top_cves(scans, links, catalog, image=image, limit=DEFAULT_TOP_LIMIT, start=start, end=end)
    item = F.struct("cve_id", "severity", "title", "image_count", "fixable")
    top_arr = top.agg(F.sort_array(F.collect_list(F.struct("position", item.alias("item")))).alias("ranked"))
    top_arr = top_arr.select(F.transform("ranked", lambda r: r["item"]).alias("top_cves"), F.lit(1).alias("_k"))
    return head.join(top_arr, "_k").select("total_scans", "total_vulnerabilities", "severity_counts", "top_cves")


def summarize_all_images(current: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """``vulnerability_summary`` of the fleet and of every image, from one pick of the current scans.

    Grouping sets add the fleet to the images, for the totals and for the CVEs. The fleet
    has a row even without scans.
    """
    image, fleet = F.col("image_name"), F.grouping("image_name") == 1
    scope = [F.when(fleet, "fleet").otherwise("image").alias("scope"), F.when(fleet, "").otherwise(image).alias("name")]
    sums = current.rollup("image_name").agg(
        *scope, F.count(F.lit(1)).cast("bigint").alias("total_scans"), *_severity_sums(current)).drop("image_name")
    always = current.sparkSession.range(1).select(F.lit("fleet").alias("scope"), F.lit("").alias("name"))
    sums = always.union(sums.where("scope = 'image'").select("scope", "name")).join(sums, ["scope", "name"], "left")
    sums = sums.fillna(0)
    total = sum((F.col(TOTAL_COLUMNS[s]) for s in SEVERITIES), F.lit(0)).cast("bigint")

    groups = cve_image_groups(current, links, catalog)
    counted = groups.groupingSets([["cve_id", "severity", "image_name"], ["cve_id", "severity"]],
                                  "cve_id", "severity", "image_name")
    counted = counted.agg(*scope, F.count(F.lit(1)).cast("bigint").alias("image_count"), F.max("title").alias("title"),
                          F.max("fixable").alias("fixable")).drop("image_name")
    place = F.row_number().over(Window.partitionBy("scope", "name").orderBy(*top_cve_order()))
    item = F.struct("cve_id", "severity", "title", "image_count", "fixable")
    top = counted.withColumn("place", place).where(F.col("place") <= DEFAULT_TOP_LIMIT)
    top = top.groupBy("scope", "name").agg(F.sort_array(F.collect_list(F.struct("place", item.alias("item")))).alias("top"))
    no_cves = F.array().cast(top.select(F.col("top.item")).schema["item"].dataType)
    return sums.join(top, ["scope", "name"], "left").select(
        "scope", F.col("name").alias("image_name"), "total_scans", total.alias("total_vulnerabilities"),
        _breakdown_array(sums).alias("severity_counts"), F.coalesce("top.item", no_cves).alias("top_cves"))


# ---------------------------------------------------------------- trends

def vulnerability_trends(scans: DataFrame, unit: str = "day", image: str | None = None,
                         start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Severity sums per day or week over the last scan of each (image, tag) in each bucket.

    No gap filling: a pair counts only in buckets where it has a scan. Rows with a
    zero sum are dropped; severities sort alphabetically within a bucket.
    """
    kept = latest_per_tag_bucket(scope_scans(scans, image, start, end), unit)
    sums = kept.groupBy("bucket").agg(*_severity_sums(kept))
    items = F.array(*[F.struct(F.lit(s).alias("severity"), F.col(TOTAL_COLUMNS[s]).alias("count")) for s in SEVERITIES])
    long = sums.select("bucket", F.explode(F.filter(items, lambda x: x["count"] > 0)).alias("item"))
    return long.select("bucket", F.col("item.severity").alias("severity"), F.col("item.count").alias("count")) \
        .orderBy("bucket", "severity")


# ---------------------------------------------------------------- fixes and exposure

def fixable_summary(scans: DataFrame, links: DataFrame, image: str | None = None,
                    start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """One row: links of current scans, how many have a fixed version, and the percentage."""
    current = current_scans(scans, image, start, end).select(F.col("id").alias("scan_id"))
    lk = links.join(current, "scan_id", "left_semi")
    agg = lk.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_vulns"),
        F.count_if(F.col("fixed_version") != "").cast("bigint").alias("fixable"),
    )
    return agg.select(
        "total_vulns", "fixable",
        (F.col("total_vulns") - F.col("fixable")).alias("not_fixable"),
        F.coalesce(F.try_divide(F.col("fixable"), F.col("total_vulns")) * F.lit(100.0), F.lit(0.0))
        .cast("double").alias("fixable_pct"),
    )


def fixable_order() -> list[Column]:
    return [F.col("_rank").asc(), F.col("cve_id").asc(), F.col("image_name").asc(), F.col("image_tag").asc(),
            F.col("pkg_name").asc(), F.col("pkg_version").asc(), F.col("fixed_version").asc(),
            F.col("severity").asc(), F.col("title").asc()]


def fixable_rows(current: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every finding of the current scans that has a fix, with its image and tag."""
    lk = current_links(current, links.where(F.col("fixed_version") != ""))
    cat = catalog.select(F.col("id").alias("vulnerability_id"), "cve_id", "pkg_name", "pkg_version")
    return lk.join(cat, "vulnerability_id").select(
        "cve_id", "pkg_name", "pkg_version", "fixed_version", "severity", "title", "image_name", "image_tag")


def fixable_items(scans: DataFrame, links: DataFrame, catalog: DataFrame, image: str | None = None,
                  start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Every current finding with a fix within the scope, most severe first."""
    rows = fixable_rows(current_scans(scans, image, start, end), links, catalog)
    return number_rows(rows.withColumn("_rank", severity_rank(F.col("severity"))), fixable_order()).drop("_rank")


def affected_images(scans: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each current (CVE, image, tag, package, version) with its fix and scan time."""
    cat = catalog.withColumnRenamed("id", "vulnerability_id")
    return current_links(latest_per_tag(scans), links).join(cat, "vulnerability_id").select(
        "cve_id", "image_name", "image_tag", "pkg_name", "pkg_version", "fixed_version",
        F.col("created_at").alias("scanned_at"))


def affected_order() -> list[Column]:
    return [F.col("image_name").asc(), F.col("image_tag").asc(), F.col("pkg_name").asc(), F.col("pkg_version").asc()]


def cve_affected_images(scans: DataFrame, links: DataFrame, catalog: DataFrame, cve: str) -> DataFrame:
    """Each (image, tag, package, version) whose latest scan carries the CVE (exact id)."""
    cat = catalog.where(F.col("cve_id") == F.lit(cve)).select(
        F.col("id").alias("vulnerability_id"), "pkg_name", "pkg_version")
    hits = links.join(cat, "vulnerability_id")
    lk = current_links(latest_per_tag(scans), hits)
    rows = lk.select("image_name", "image_tag", "pkg_name", "pkg_version", "fixed_version",
                     F.col("created_at").alias("scanned_at"))
    return number_rows(rows, affected_order())


# ---------------------------------------------------------------- fleet boards

def image_exposure(scans: DataFrame) -> DataFrame:
    """Per image over its current tags: how many tags, how many carry critical or high
    findings, the summed stored counts and the newest scan time, worst images first."""
    current = current_scans(scans)
    per_image = current.groupBy("image_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("tags"),
        F.count_if(F.col("vuln_critical") > 0).cast("bigint").alias("tags_with_critical"),
        F.count_if(F.col("vuln_high") > 0).cast("bigint").alias("tags_with_high"),
        *_severity_sums(current),
        F.max("created_at").alias("latest_scan_at"),
    )
    order = [F.col("critical").desc(), F.col("high").desc(), F.col("image_name").asc()]
    return number_rows(per_image, order)


def severity_disagreements(scans: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog entries that current scans report with more than one severity.

    One (CVE, package, version) should carry one severity; differing values point
    at scanner database drift between scans. Severities are pre-aggregated per
    (catalog id, severity) before the catalog join.
    """
    lk = current_links(latest_per_tag(scans), links)
    per_sev = lk.groupBy("vulnerability_id", "severity").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    per_vuln = per_sev.groupBy("vulnerability_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("severity_count"),
        F.sum("n").cast("bigint").alias("scans"),
        F.array_sort(F.collect_list("severity")).alias("severities"),
    ).where(F.col("severity_count") > 1)
    cat = catalog.select(F.col("id").alias("vulnerability_id"), "cve_id", "pkg_name", "pkg_version")
    return per_vuln.join(cat, "vulnerability_id").select(
        "vulnerability_id", "cve_id", "pkg_name", "pkg_version", "severity_count", "severities", "scans")
